"""Parquet tables with idempotent batch writes, so a restarted job does not create duplicates.

A table is a plain Parquet directory partitioned by ``batch``. Each batch is written to a hidden
staging directory, which a retry overwrites, and is published with a single rename. A batch is
therefore atomic for this class, the catalog views and any other reader of the directory. Only one
job may write to a table at a time.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.schemas import TEXT, make_schema
from tillhouse.sources import files

BASE_BATCH = "base"
_COMMIT_MARKER = "_COMPLETE"
_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class Table:
    """A fixed-schema table that is written in named batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def folder_of(self, batch: str) -> str:
        """Return the path of a batch's partition directory."""
        return f"{self.path}/batch={validate_batch_name(batch)}"

    def batches(self) -> list[str]:
        """Return the sorted names of the committed batches."""
        folders = files.list_folders_containing(self.spark, self.path, _COMMIT_MARKER)
        return [folder.removeprefix("batch=") for folder in folders]

    def holds(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        return files.exists(self.spark, f"{self.folder_of(batch)}/{_COMMIT_MARKER}")

    def exists(self) -> bool:
        """Return whether any batch is committed. Checks the base batch first to avoid a listing."""
        return self.holds(BASE_BATCH) or bool(self.batches())

    def read(self) -> DataFrame:
        """Read all currently committed batches."""
        return self.read_batches(self.batches()).drop("batch")

    def read_batches(self, batches: Sequence[str]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        reader = self.spark.read.schema(make_schema(self.schema, batch=TEXT))
        if batches:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self.folder_of, batches))

    def append(self, df: DataFrame, batch: str) -> None:
        """Append rows, matching columns by name. Does nothing if the batch is already committed."""
        if not self.holds(batch):
            self._write(df, batch)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not be derived from this table."""
        if files.list_replaceable_names(self.spark, self.path, ("batch=",)):
            empty_df = self.read_batches([])
            writer = empty_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(self.path, "overwrite", "batch")
            # An empty file keeps the schema visible to other readers, even if the job fails.
            empty_df.drop("batch").write.parquet(f"{self.path}/batch=-")
        self._write(df, BASE_BATCH)

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        self.replace(self.read_batches([]))

    def _write(self, df: DataFrame, batch: str) -> None:
        final_path = self.folder_of(batch)
        staging_path = f"{self.path}/_unfinished/{batch}"
        conform_to_schema(df, self.schema).write.parquet(staging_path, mode="overwrite")
        files.touch(self.spark, f"{staging_path}/{_COMMIT_MARKER}")
        files.publish_folder(self.spark, staging_path, final_path)


def validate_batch_name(batch: str) -> str:
    """Return the batch name, or raise ``ValueError`` if it is not safe to use in a path."""
    if not _BATCH_NAME_PATTERN.fullmatch(batch):
        raise ValueError(
            f"A batch name takes letters, digits, '_', '.' and '-': {batch!r}"
        )
    return batch


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))
