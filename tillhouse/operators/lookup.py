"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from collections.abc import Collection, Mapping
from functools import cache
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)

from tillhouse.execution import get_shuffle_partitions, estimate_num_tasks
from tillhouse.operators.skew import find_hot_key_hashes, is_hot_key
from tillhouse.sources.scratch import materialise


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size, threshold = _get_size_and_broadcast_threshold(df)
    return size <= threshold


def select_hot_lookup_rows(df: DataFrame, key: str, lookup_df: DataFrame) -> DataFrame:
    """Return the most frequently referenced lookup rows that fit within the broadcast threshold."""
    size, threshold = _get_size_and_broadcast_threshold(lookup_df)
    key_counts_df = df.groupBy(key).agg(count("*").alias("_uses"))
    counted_df = materialise(lookup_df.join(key_counts_df, key, "left"))
    row_bytes = octet_length(concat_ws("", *lookup_df.columns)) + 8 * len(
        lookup_df.columns
    )
    # Safe to collect: n rows have at most sqrt(2n) distinct key frequencies.
    bins = (
        counted_df.groupBy("_uses")
        .agg(F.sum(row_bytes))
        .orderBy(desc("_uses"))
        .collect()
    )
    bin_sizes = [bin_size for _, bin_size in bins]
    budget = sum(bin_sizes) * threshold / max(size, 1)
    hot_freqs = [
        freq
        for (freq, _), total in zip(bins, accumulate(bin_sizes))
        if freq and total <= budget
    ]
    is_hot = col("_uses") >= min(hot_freqs) if hot_freqs else lit(False)
    return counted_df.filter(is_hot).drop("_uses")


def _get_size_and_broadcast_threshold(df: DataFrame) -> tuple[int, int]:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()),
        threshold,
    )


def join_lookups(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "left",
    nulls_match: bool = False,
    calendars: Collection[str] = (),
    sized_by_rows: bool = False,
) -> DataFrame:
    """Enrich ``df`` with the columns of the lookup tables.

    Tables within the session's broadcast threshold are broadcast. Larger ones use a shuffle join,
    with hot keys salted to spread their rows across all tasks.

    Args:
        lookups: maps each join key of ``df`` to a table that is unique on a column of that name.
        how: ``"left"`` keeps unmatched rows, ``"inner"`` drops them.
        nulls_match: whether to compare join keys with null-safe equality.
        calendars: join keys whose tables have one row per day, and so can always be broadcast.
        sized_by_rows: count the rows before a shuffle and repartition to bound the rows per task.
    """
    joined_df, get_row_count = df, cache(df.count)
    for key, table in lookups.items():
        lookup_df = table.withColumnRenamed(key, "_member")
        left_key, right_key = col(key), col("_member")
        condition = (
            left_key.eqNullSafe(right_key) if nulls_match else left_key == right_key
        )
        if key in calendars or fits_broadcast(lookup_df):
            lookup_df = broadcast(lookup_df)
        else:
            joined_df, lookup_df = _salt_hot_keys(
                joined_df, lookup_df, key, find_hot_key_hashes(df, key)
            )
            condition &= col("_salt") == col("_member_salt")
            if sized_by_rows:
                num_tasks = estimate_num_tasks(df.sparkSession, get_row_count())
                joined_df = joined_df.repartition(num_tasks, key, "_salt")
                lookup_df = lookup_df.repartition(num_tasks, "_member", "_member_salt")
        joined_df = joined_df.join(lookup_df, condition, how).drop(
            "_member", "_salt", "_member_salt"
        )
    return joined_df


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_hashes: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``df`` and replicate their lookup rows once per salt value.

    The salt comes from the input partition ID. Unlike a row hash it also spreads duplicate rows,
    and unlike a random number it is stable across task retries.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salt = when(
        is_hot_key(key, hot_hashes), spark_partition_id() % num_salts
    ).otherwise(0)
    max_salt = when(is_hot_key("_member", hot_hashes), num_salts - 1).otherwise(0)
    return (
        df.withColumn("_salt", salt),
        lookup_df.withColumn("_member_salt", explode(sequence(lit(0), max_salt))),
    )
