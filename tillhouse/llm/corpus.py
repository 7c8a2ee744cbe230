"""Corpus table schemas, document keys, and a decorator that materializes expensive steps."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit, struct, xxhash64

from tillhouse.sources.scratch import create_scratch_folder, scratch_scope

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def document_key() -> Column:
    """Build a non-null key that identifies and sorts documents, even with null or duplicate ids."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("version"),
    )


def row_struct() -> Column:
    """Pack all input columns into a struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("document")


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to write its result to shared scratch storage and free its temporary files.

    A job's peak disk usage is then that of its largest step rather than the sum, and executor loss
    never forces a completed step to be recomputed. The step's first argument must be a DataFrame.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = f"{create_scratch_folder(spark)}/rows"
        with scratch_scope(spark):
            result = step(df, *args, **kwargs)
            result.write.parquet(path)
        # Spark drops a finished job's shuffle files only once its plan has been garbage-collected.
        spark._jvm.System.gc()
        return spark.read.schema(result.schema).parquet(path)

    return wrapper
