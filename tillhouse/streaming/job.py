"""Base classes for streaming jobs.

Spark's checkpoint guarantees that a batch id always maps to the same input, and the tables skip
batches they have already committed. Together these make every job exactly-once across restarts.

No job uses a watermark: lines are exported up to months after the sale, and none may be dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.execution import with_isolated_session
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.scratch import scratch_scope


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint in one directory on shared storage."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def settings(self) -> dict[str, object]:
        """Return Spark configuration overrides that apply only to this stream."""
        return {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: str) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or else as ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        if settings := self.settings():
            stream_df = with_isolated_session(stream_df, settings)
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, f"stream-{batch_id}")


class RunningAggregate(StreamingJob):
    """A job that aggregates in Spark's state store, and upserts its output into a table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        partition: Column | None = None,
    ):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/totals", schema, key, partition)

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        if self.table.holds(batch):
            # Force evaluation on replay: the state store commits only after the rows are computed.
            batch_df.write.format("noop").mode("append").save()
        self.table.upsert(batch_df, batch)
