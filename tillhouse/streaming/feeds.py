"""Streaming file sources for landing directories. Files must be complete when they appear there."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.schemas import RAW_SALES_SCHEMA
from tillhouse.sources.csv_extracts import Dialect, with_split_metadata

# By default Spark ignores files over a week older than the newest, which would skip backfills.
_MAX_FILE_AGE = "365000d"


def extract_feed(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the flat extract from Parquet files arriving in a directory or its subdirectories."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(RAW_SALES_SCHEMA)
        .parquet(folder)
    )


def csv_feed(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = 1000,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Stream CSV extract lines from a directory tree. Each micro-batch contains whole files."""
    return with_split_metadata(
        _create_stream_reader(spark, files_per_batch).text(
            folder, lineSep=dialect.line_separator
        )
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )
