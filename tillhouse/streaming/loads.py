"""Streaming jobs that append sales lines to tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, pmod

from tillhouse.plans.load import incremental_load
from tillhouse.quality.quarantine import Quarantine, write_validated_extract
from tillhouse.quality.validation import screen, get_valid_lines
from tillhouse.schemas import (
    BIGINT,
    BOOLEAN,
    CSV_SALES_LINES_SCHEMA,
    SALES_LINES_SCHEMA,
    TEXT,
    make_schema,
)
from tillhouse.sources.csv_extracts import CsvExtract, Dialect, parse_csv_lines
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.tables import Table
from tillhouse.streaming.job import StreamingJob
from tillhouse.warehouse.saved import SavedWarehouse

_LEDGER_SCHEMA = make_schema(
    source_file=TEXT, accepted=BOOLEAN, loaded_rows=BIGINT, rejected_rows=BIGINT
)
# Id ranges share partitions beyond this limit, so sparse ids cannot each create a directory.
_MAX_ID_PARTITIONS = 4093


class WarehouseLoad(StreamingJob):
    """Load the star schema continuously. Dimension members keep their first-seen attributes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = SavedWarehouse(spark, folder, keep_row_ids=True)

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        incremental_load(screen(batch_df), self.store, batch)

    def read(self) -> DataFrame:
        """Return all stored facts with the date and natural keys joined from their dimensions."""
        natural_keys = "fulldate", "customerid", "productid"
        facts_df = self.store.read().facts_with(*natural_keys, how="left")
        return facts_df.select(
            "row_id",
            "orderid",
            "totalsales",
            "customerkey",
            "productkey",
            *natural_keys,
        )


class DeduplicatedLines(StreamingJob):
    """Load the valid rows of an at-least-once feed, deduplicated by ``row_id``.

    A duplicate can arrive arbitrarily late, so ids must never expire. Loaded ids are stored in a
    table partitioned into ranges of ``ids_per_range``, and a batch reads only its own ranges.
    """

    def __init__(self, spark: SparkSession, folder: str, ids_per_range: int = 1 << 22):
        super().__init__(spark, folder)
        self.lines = Table(spark, f"{folder}/lines", SALES_LINES_SCHEMA)
        self.quarantine = Quarantine(spark, folder)
        id_range = pmod(expr(f"row_id DIV {ids_per_range:d}"), _MAX_ID_PARTITIONS)
        self.ids = KeyedTable(
            spark, f"{folder}/ids", make_schema(row_id=BIGINT), ["row_id"], id_range
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        seen_ids_df = self.ids.read(self.ids.partitions_of(batch_df))
        new_lines_df = (
            get_valid_lines(batch_df)
            .select(*SALES_LINES_SCHEMA.names)
            .distinct()
            .join(seen_ids_df, "row_id", "anti")
        )
        write_validated_extract(
            replace(screen(batch_df), lines=new_lines_df),
            self.lines,
            self.quarantine,
            batch,
        )
        self.ids.upsert(self.lines.read_batches([batch]), batch)

    def read(self) -> DataFrame:
        """Return the deduplicated, typed sales lines."""
        return self.lines.read()


class CsvLanding(StreamingJob):
    """Ingest each CSV extract exactly once as it arrives, and record the files in a ledger."""

    def __init__(self, spark: SparkSession, folder: str, dialect: Dialect = Dialect()):
        super().__init__(spark, folder)
        self.dialect = dialect
        self.lines = Table(spark, f"{folder}/lines", CSV_SALES_LINES_SCHEMA)
        self.ledger = Table(spark, f"{folder}/ledger", _LEDGER_SCHEMA)
        self.quarantine = Quarantine(spark, folder)

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        if self.ledger.holds(batch):
            return
        extract = parse_csv_lines(batch_df, self.dialect)
        write_validated_extract(extract, self.lines, self.quarantine, batch)
        self.ledger.append(_build_ledger_entries(extract), batch)

    def read(self) -> DataFrame:
        """Return the ingestion ledger. A file is listed only once all its lines are stored."""
        return self.ledger.read()


def _build_ledger_entries(extract: CsvExtract) -> DataFrame:
    def count_by_file(lines_df: DataFrame, count_column: str) -> DataFrame:
        return lines_df.groupBy("source_file").agg(count("*").alias(count_column))

    return (
        extract.files.join(
            count_by_file(extract.lines, "loaded_rows"), "source_file", "left"
        )
        .join(count_by_file(extract.rejected, "rejected_rows"), "source_file", "left")
        .fillna(0, ["loaded_rows", "rejected_rows"])
    )
