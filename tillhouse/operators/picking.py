"""First-row and top-k selection per group. Both reduce the data map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, min_by, row_number, struct, xxhash64


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the full row with the lowest ``order_by`` per key, keeping null values and keys."""
    values = struct(*(column for column in df.columns if column != key))
    # This is a sort aggregate, and a leading hash sorts faster than IDs with a common prefix.
    grouped = df.groupBy(xxhash64(key), key)
    return grouped.agg(min_by(values, order_by).alias("first")).select(key, "first.*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based ``position`` column."""
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)
