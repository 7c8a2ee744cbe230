"""Merge-on-read tables with one current row per key, where upserts only touch affected partitions.

A table is partitioned, for example by month or hash bucket, and each partition has a few *slots*,
which are Parquet directories. An upsert writes its rows to a free slot in each affected partition.
When that is the last free slot, the partition's other slots are compacted into it and released.
This bounds the directory count for any number of batches, and nothing else is read or rewritten.

A small manifest lists the active slots. The next manifest is written alongside it and takes effect
once its batch's commit marker exists, so a job can safely fail at any point. Only one job may write
at a time.
"""

import json
from collections.abc import Iterable, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, from_json, lit, max_by
from pyspark.sql.types import StructType

from tillhouse.schemas import BIGINT, make_schema
from tillhouse.sources import files
from tillhouse.sources.scratch import materialise, scratch_scope
from tillhouse.sources.tables import validate_batch_name, conform_to_schema

_DEFAULT_PARTITION = "all"


class KeyedTable:
    """A table maintained by idempotent batch upserts.

    Args:
        partition: a non-null numeric or date expression derived from the key, with bounded
            cardinality. It cannot be changed later. Small tables can omit it.
        merge_every: the maximum number of active slots per partition before compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition: Column | None = None,
        merge_every: int = 8,
    ):
        self.key = list(key)
        self.values = [name for name in schema.names if name not in key]
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = None if partition is None else partition.cast("string")
        self._merge_every = merge_every

    def holds(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        return files.exists(self._spark, self._marker(batch))

    def partitions_of(self, keys_df: DataFrame) -> list[str]:
        """Return the partitions that the given keys belong to."""
        if self._partition is None:
            return [_DEFAULT_PARTITION]
        return [row[0] for row in keys_df.select(self._partition).distinct().collect()]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows, optionally for specific partitions. Call again after an upsert."""
        active_slots = self._note()["slots"]
        if partitions is not None:
            active_slots = {
                partition: active_slots.get(partition, []) for partition in partitions
            }
        df = self._rows_in(active_slots)
        needs_deduplication = any(len(slots) > 1 for slots in active_slots.values())
        return (self._newest(df) if needs_deduplication else df).select(
            *self._schema.names
        )

    def upsert(self, df: DataFrame, batch: str) -> None:
        """Insert or replace rows by key, unless this batch has already been committed."""
        if self.holds(batch):
            return
        with scratch_scope(self._spark):
            if self._partition is not None:
                df = materialise(conform_to_schema(df, self._schema))
            self._apply(df, self.partitions_of(df), batch)

    def accumulate(self, increments_df: DataFrame, batch: str) -> list[str]:
        """Add increments to stored values by key, once per batch; return affected partitions."""
        sums = (F.sum(name).alias(name) for name in self.values)
        with scratch_scope(self._spark):
            increments_df = materialise(increments_df)
            partitions = self.partitions_of(increments_df)
            if not self.holds(batch):
                totals_df = (
                    increments_df.withColumn("_changed", lit(True))
                    .unionByName(
                        self.read(partitions).withColumn("_changed", lit(False))
                    )
                    .groupBy(*self.key)
                    .agg(*sums, bool_or("_changed").alias("_changed"))
                )
                self._apply(totals_df.filter("_changed"), partitions, batch)
        return partitions

    def _apply(self, df: DataFrame, partitions: list[str], batch: str) -> None:
        manifest = self._note()
        version = manifest["version"] + 1
        active_slots = {name: manifest["slots"].get(name, []) for name in partitions}
        target_slots = {
            name: min(set(range(len(slots) + 1)) - set(slots))
            for name, slots in active_slots.items()
        }
        to_compact = {
            name: slots
            for name, slots in active_slots.items()
            if len(slots) >= self._merge_every
        }

        df = conform_to_schema(df, self._schema).withColumn(
            "_version", lit(version).cast(BIGINT)
        )
        self._write(
            (
                self._newest(df.unionByName(self._rows_in(to_compact)))
                if to_compact
                else df
            ),
            target_slots,
        )
        updated_slots = {
            name: [
                *([] if name in to_compact else active_slots[name]),
                target_slots[name],
            ]
            for name in partitions
        }
        manifest |= {
            "version": version,
            "batch": batch,
            "slots": manifest["slots"] | updated_slots,
        }
        files.write_text(self._spark, self._note_path(version), json.dumps(manifest))
        files.touch(self._spark, self._marker(batch))

    def _write(self, df: DataFrame, target_slots: dict[str, int]) -> None:
        if self._partition is None:
            df.write.parquet(
                self._folder(*next(iter(target_slots.items()))), "overwrite"
            )
            return
        slot_map = from_json(lit(json.dumps(target_slots)), "map<string,int>")
        output_df = df.withColumns(
            {"part": self._partition, "slot": slot_map[self._partition]}
        )
        writer = output_df.hint("rebalance", "part").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._path, "overwrite", ["part", "slot"])

    def _note(self) -> dict:
        """Return the latest committed manifest from the two alternating manifest files."""
        latest = {"version": 0, "slots": {}, "partition": str(self._partition)}
        for path in map(self._note_path, range(2)):
            # A manifest truncated by a failure has no commit marker, so it is safe to skip.
            with suppress(json.JSONDecodeError):
                if files.exists(self._spark, path):
                    manifest = json.loads(files.read_text(self._spark, path))
                    if manifest["version"] > latest["version"] and self.holds(
                        manifest["batch"]
                    ):
                        latest = manifest
        if latest["partition"] != str(self._partition):
            raise ValueError(f"{self._path} is partitioned by {latest['partition']}")
        return latest

    def _rows_in(self, active_slots: dict[str, list[int]]) -> DataFrame:
        paths = (
            self._folder(name, slot)
            for name, slots in active_slots.items()
            for slot in slots
        )
        return self._spark.read.schema(
            make_schema(self._schema, _version=BIGINT)
        ).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_values = (
            max_by(name, "_version").alias(name) for name in (*self.values, "_version")
        )
        return df.groupBy(*self.key).agg(*latest_values)

    def _folder(self, partition: str, slot: int) -> str:
        return f"{self._path}/part={partition}/slot={slot}"

    def _note_path(self, version: int) -> str:
        return f"{self._path}/_slots-{version % 2}.json"

    def _marker(self, batch: str) -> str:
        return f"{self._path}/_applied/{validate_batch_name(batch)}"
