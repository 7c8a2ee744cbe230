"""Quarantine rows that cannot be loaded yet, and load them exactly once when repairs arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, min_by, struct, when

from tillhouse.operators.lookup import join_lookups
from tillhouse.quality.validation import is_valid, rejection_reason, typed_columns
from tillhouse.schemas import (
    DATE,
    REJECTED_ROWS_SCHEMA,
    SALES_LINES_SCHEMA,
    SALES_REPAIRS_SCHEMA,
    TEXT,
    make_schema,
)
from tillhouse.sources.scratch import materialise, scratch_scope
from tillhouse.sources.tables import Table
from tillhouse.warehouse.incremental import append_lines
from tillhouse.warehouse.saved import SavedWarehouse


class QuarantineGate:
    """Data quality gate for warehouse loads that quarantines rejected rows pending repair.

    Invalid rows are always quarantined. From ``strict_from`` onwards, one invalid row quarantines
    every row with the same export date. State is stored in three append-only tables: quarantined
    rows, valid repairs and released rows. Each step writes one named batch, so calls are
    idempotent and safe to retry after an interruption.
    """

    def __init__(self, store: SavedWarehouse, strict_from: date = date.max):
        self._store = store
        self._strict_from = strict_from
        spark = store.spark
        folder = f"{store.root}/quarantine"
        self._held = Table(
            spark, f"{folder}/held", make_schema(REJECTED_ROWS_SCHEMA, load=TEXT)
        )
        self._repairs = Table(spark, f"{folder}/repairs", SALES_REPAIRS_SCHEMA)
        self._released = Table(
            spark, f"{folder}/released", make_schema(SALES_LINES_SCHEMA, load=TEXT)
        )

    def held(self) -> DataFrame:
        """Return the rows still in quarantine, with their original values.

        ``reason`` is null for valid rows quarantined because their export date was rejected.
        """
        return self._held.read().join(self._released.read(), ["load", "row_id"], "anti")

    def load(self, extract: DataFrame, batch: str) -> None:
        """Append a flat extract's accepted rows to the warehouse and quarantine the rest."""
        with scratch_scope(self._store.spark):
            flagged = self._with_verdict(extract)
            audit_columns = {"reason": rejection_reason(), "load": lit(batch)}
            self._held.append(
                flagged.filter("NOT passes").withColumns(audit_columns), batch
            )
            append_lines(
                self._store,
                flagged.filter("passes").withColumns(typed_columns()),
                batch,
            )

    def replay(self, repairs: DataFrame, batch: str) -> None:
        """Apply a batch of repairs and append the rows that now pass validation to the warehouse.

        An invalid row takes its date and amount from the earliest valid repair for its ``row_id``,
        in this batch or a previous one. Repairs for any other row are ignored.
        """
        self._repairs.append(repairs.filter(is_valid()), batch)
        if not self._released.holds(batch):
            with scratch_scope(self._store.spark):
                accepted = self._with_verdict(materialise(self._repaired())).filter(
                    "passes"
                )
                self._released.append(accepted.withColumns(typed_columns()), batch)
        append_lines(
            self._store, self._released.read_batches([batch]), f"released-{batch}"
        )

    def _repaired(self) -> DataFrame:
        values = struct("order_date", "sales")
        first_repair = min_by(values, "repair_id").alias("repair")
        repairs = materialise(self._repairs.read().groupBy("row_id").agg(first_repair))
        repaired_values = coalesce(when(~is_valid(), col("repair")), values)
        return join_lookups(self.held(), {"row_id": repairs}).withColumns(
            {name: repaired_values[name] for name in ("order_date", "sales")}
        )

    def _with_verdict(self, df: DataFrame) -> DataFrame:
        dated_rows = df.withColumn("day", col("exported_at").cast(DATE))
        violations = dated_rows.filter((col("day") >= self._strict_from) & ~is_valid())
        rejected_days = materialise(
            violations.select("day", lit(True).alias("refused")).distinct()
        )
        return join_lookups(
            dated_rows, {"day": rejected_days}, calendars=["day"]
        ).withColumn("passes", is_valid() & isnull("refused"))
