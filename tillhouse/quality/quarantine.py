"""Quarantine tables that store complete rejected records and rejection reasons pending repair."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.execution import run_concurrently
from tillhouse.quality.validation import Screened
from tillhouse.schemas import (
    REJECTED_CSV_FILES_SCHEMA,
    REJECTED_CSV_LINES_SCHEMA,
    REJECTED_ROWS_SCHEMA,
)
from tillhouse.sources.tables import Table

_SCHEMAS = {
    "rows": REJECTED_ROWS_SCHEMA,
    "csv_lines": REJECTED_CSV_LINES_SCHEMA,
    "csv_files": REJECTED_CSV_FILES_SCHEMA,
}


class Quarantine:
    """The ``rows``, ``csv_lines`` and ``csv_files`` tables in a job's ``quarantine`` directory."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.folder = f"{job_dir}/quarantine"
        self._spark = spark
        self._tables = {
            name: Table(spark, f"{self.folder}/{name}", schema)
            for name, schema in _SCHEMAS.items()
        }

    def read(self, table_name: str) -> DataFrame:
        """Read a quarantine table by name."""
        return self._tables[table_name].read()

    def append(self, extract: Screened, batch: str) -> None:
        """Append an extract's rejected records. Idempotent per batch name."""
        rejects = extract.rejects().items()
        writes = (partial(self._tables[name].append, df, batch) for name, df in rejects)
        run_concurrently(self._spark, writes)

    def replace(self, extract: Screened) -> None:
        """Overwrite the previous rejected records with those from a full load."""
        rejects = extract.rejects().items()
        writes = (partial(self._tables[name].replace, df) for name, df in rejects)
        run_concurrently(self._spark, writes)


def write_validated_extract(
    extract: Screened, target: Table, quarantine: Quarantine, batch: str
) -> None:
    """Append an extract's typed lines to ``target`` and its rejected records to ``quarantine``."""
    writes = partial(target.append, extract.lines, batch), partial(
        quarantine.append, extract, batch
    )
    run_concurrently(target.spark, writes)
