"""Scheduled refresh job: load, publish views, export both report sets and run the forecast."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillhouse.plans.analysis import run_analysis
from tillhouse.plans.forecast import FORECAST_FILE, run_forecast
from tillhouse.plans.load import full_load, audit_load, load_reports
from tillhouse.quality.validation import Screened
from tillhouse.sources import files
from tillhouse.sources.csv_reports import export_reports
from tillhouse.sources.scratch import scratch_scope
from tillhouse.warehouse.saved import SavedWarehouse
from tillhouse.warehouse.views import are_views_published, publish_views

RowCounts = dict[str, int]


@dataclass(frozen=True)
class RefreshSettings:
    """Output locations and date parameters for a refresh.

    Attributes:
        root: base directory for ``warehouse``, each export stage's output and the ``runs`` journal.
        database: catalog database in which the views are published.
        as_of: reference date for recency. The forecast starts in this date's month.
        start_year: first year included in the growth view.
        allow_empty: whether an extract with no valid lines may overwrite a non-empty warehouse.
    """

    root: str
    database: str
    as_of: date
    start_year: int | None = None
    allow_empty: bool = False

    @property
    def analysis_reports(self) -> str:
        """Output directory for the six analysis reports."""
        return f"{self.root}/analysis_reports"


class RunJournal:
    """Tracks the completed stages of a run and their row counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def run_once(self, stage: str, stage_fn: Callable[[], RowCounts]) -> RowCounts:
        """Run the stage unless it is marked complete, and return its recorded row counts."""
        path = f"{self._folder}/{stage}.json"
        marker_path = f"{self._folder}/_{stage}.done"
        if not files.exists(self._spark, marker_path):
            files.write_text(
                self._spark, path, json.dumps({"stage": stage, "rows": stage_fn()})
            )
            files.touch(self._spark, marker_path)
        return json.loads(files.read_text(self._spark, path))["rows"]


def run_refresh(
    spark: SparkSession,
    extract_fn: Callable[[], Screened],
    settings: RefreshSettings,
    run_id: str,
) -> dict[str, RowCounts]:
    """Run all stages in order and return the row counts for each.

    Rerunning with the same ``run_id`` resumes at the first incomplete stage. Every stage
    overwrites its own output, so an interrupted stage is safe to retry.

    Args:
        extract_fn: returns the validated extract. Not called if the load stage is already complete.
    """
    root = settings.root
    store = SavedWarehouse(spark, f"{root}/warehouse")

    def load_warehouse() -> RowCounts:
        extract = extract_fn()
        full_load(extract, store, allow_empty=settings.allow_empty)
        return dict(audit_load(extract, store).collect())

    def create_views() -> RowCounts:
        publish_views(spark, settings.database, store.paths, settings.start_year)
        # Views are not materialised, so there are no row counts to record.
        return {}

    def export_load_reports() -> RowCounts:
        return export_reports(load_reports(store.read()), f"{root}/load_reports")

    def export_analysis_reports() -> RowCounts:
        if not are_views_published(spark, settings.database):
            # Without a metastore, views do not persist across sessions.
            create_views()
        out_dir = settings.analysis_reports
        return run_analysis(store.read(), settings.database, out_dir, settings.as_of)

    def export_forecast() -> RowCounts:
        forecasts = run_forecast(
            store.read(), f"{root}/forecast", settings.as_of.replace(day=1)
        )
        return {FORECAST_FILE: forecasts.filter(col("actual").isNull()).count()}

    stages = {
        "load": load_warehouse,
        "views": create_views,
        "load_reports": export_load_reports,
        "analysis_reports": export_analysis_reports,
        "forecast": export_forecast,
    }
    journal = RunJournal(spark, f"{root}/runs/{run_id}")
    with scratch_scope(spark):
        return {
            stage: journal.run_once(stage, stage_fn)
            for stage, stage_fn in stages.items()
        }
