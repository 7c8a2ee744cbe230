"""Streaming jobs that maintain one current row per customer id.

Their tables are hash-partitioned by id into ``num_buckets`` buckets, and a batch touches only its
customers' buckets. Use about one bucket per million customers; the bucket count cannot change
after the first batch.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    inline,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillhouse.customers.rfm import with_recency
from tillhouse.functions.money import total, sum_or_zero
from tillhouse.quality.validation import get_valid_lines
from tillhouse.schemas import BIGINT, DATE, TEXT, TOTAL, make_schema
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.scratch import materialise
from tillhouse.streaming.job import RunningAggregate, StreamingJob

_METRICS_SCHEMA = make_schema(
    customerid=TEXT, region=TEXT, last_purchase=DATE, frequency=BIGINT, monetary=TOTAL
)
_SESSION_SCHEMA = make_schema(
    first_date=DATE, last_date=DATE, line_count=BIGINT, revenue=TOTAL
)
_CUSTOMER_SESSIONS_SCHEMA = make_schema(
    customerid=TEXT, spells=ArrayType(_SESSION_SCHEMA)
)
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _customer_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("customerid"), num_buckets)


class RfmMetrics(RunningAggregate):
    """Every customer's recency, frequency and spend, with the region of their lowest ``row_id``."""

    def __init__(self, spark: SparkSession, folder: str, num_buckets: int = 16):
        super().__init__(
            spark,
            folder,
            _METRICS_SCHEMA,
            ["customerid"],
            _customer_bucket(num_buckets),
        )

    def settings(self) -> dict[str, object]:
        # State grows with the number of customers, so use RocksDB to keep it off the JVM heap.
        return {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            get_valid_lines(stream_df)
            .groupBy(col("customer_id").alias("customerid"))
            .agg(
                min_by("region", "row_id").alias("region"),
                F.max("order_date").alias("last_purchase"),
                count("*").alias("frequency"),
                total("sales").alias("monetary"),
            )
        )

    def read(self, as_of: date | None = None) -> DataFrame:
        """Return the metrics, with recency measured from ``as_of`` (default: today)."""
        return with_recency(self.table.read(), as_of).select(
            "customerid",
            "region",
            "last_purchase",
            "recency_days",
            "frequency",
            "monetary",
        )


class ActivitySpells(StreamingJob):
    """Sessionise each customer's purchases; more than ``gap_days`` without a sale ends a session.

    A late-arriving row can merge two existing sessions, which Spark's session windows allow only
    within a watermark. Instead, each batch merges its daily totals into the stored sessions of the
    affected customers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_days: int = 90,
        num_buckets: int = 16,
    ):
        super().__init__(spark, folder)
        self.quiet_days = gap_days
        self.table = KeyedTable(
            spark,
            f"{folder}/spells",
            _CUSTOMER_SESSIONS_SCHEMA,
            ["customerid"],
            _customer_bucket(num_buckets),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lines_df = get_valid_lines(stream_df).filter(col("customer_id").isNotNull())
        return lines_df.select(
            col("customer_id").alias("customerid"), "order_date", "sales"
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        daily_df = materialise(
            batch_df.groupBy("customerid", col("order_date").alias("first_date"))
            .agg(count("*").alias("line_count"), sum_or_zero("sales").alias("revenue"))
            .withColumn("last_date", col("first_date"))
        )
        affected_df = self.table.read(self.table.partitions_of(daily_df)).join(
            daily_df, "customerid", "semi"
        )
        stored_sessions_df = affected_df.select("customerid", inline("spells"))
        self.table.upsert(self._merged(daily_df.unionByName(stored_sessions_df)), batch)

    def read(self, as_of: date | None = None) -> DataFrame:
        """Return one row per session, flagged ``lapsed`` if ended by ``as_of`` (default: today)."""
        days_inactive = datediff(lit(as_of or date.today()), "last_date")
        sessions_df = self.table.read().select("customerid", inline("spells"))
        return sessions_df.withColumn("lapsed", days_inactive > self.quiet_days)

    def _merged(self, intervals_df: DataFrame) -> DataFrame:
        """Merge each customer's date intervals that overlap or fall within the session gap.

        The number of intervals per customer is bounded by the number of calendar days.
        """
        customer_window = Window.partitionBy("customerid").orderBy("first_date")
        max_prior_end = F.max("last_date").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals_df.withColumn(
                "opens", datediff("first_date", max_prior_end) > self.quiet_days
            )
            .withColumn("spell", count_if("opens").over(customer_window))
            .groupBy("customerid", "spell")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("line_count").alias("line_count"),
                total("revenue").alias("revenue"),
            )
            .groupBy("customerid")
            .agg(
                sort_array(collect_list(struct(*_SESSION_SCHEMA.names))).alias("spells")
            )
        )
