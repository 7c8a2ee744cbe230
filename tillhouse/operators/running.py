"""Running totals that scale to groups of any size, including an entire table."""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, log1p, signum, when

from tillhouse.execution import get_shuffle_partitions
from tillhouse.operators.skew import (
    SAMPLE_FRACTION,
    find_hot_key_hashes_in_sample,
    is_hot_key,
)
from tillhouse.sources.scratch import materialise

_SLICES_PER_PARTITION = 8
_MAX_SLICES = 2000


def approx_sort_position(integer_key: Column, tie_breaker: Column) -> Column:
    """Combine an integer sort key and a bigint tie-breaker into one non-decreasing double."""
    # The logarithm of a bigint is below 44, so the tie-breaker shifts the sum by less than 1/2.
    offset = signum(tie_breaker) * log1p(F.abs(tie_breaker.cast("double"))) / 100
    return integer_key.cast("double") + offset


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    position: Column,
    totals: Mapping[str, Column],
    by: str | None = None,
    previous: str | None = None,
) -> DataFrame:
    """Add running totals up to and including the current row.

    A plain window sorts each group in a single task. Instead, this splits the largest groups into
    slices at quantiles of the sort order, applies the window per slice, and adds the subtotals of
    the preceding slices. The input is shuffled once but scanned three times, so materialise it
    first if it is expensive to compute.

    Args:
        order_by: ascending sort columns; must be non-null and unique within a group.
        position: numeric slicing key; must be non-decreasing in sort order and have few ties.
        totals: maps each output column to the non-null expression to sum.
        by: the column to group by; nulls form their own group.
        previous: the name of an output column for the lag of the first sort column.
    """
    positioned_df = df.withColumn("_position", position.cast("double"))
    sample_cols = ["_position", by] if by else ["_position"]
    sample_df = materialise(
        positioned_df.select(sample_cols).sample(SAMPLE_FRACTION, seed=0)
    )
    sliced_df = _assign_slices(positioned_df, sample_df)
    group_key, is_large = lit(0), lit(True)
    if by:
        group_key = col(by)
        is_large = is_hot_key(by, find_hot_key_hashes_in_sample(sample_df, by))
    # Materialise the offsets so Spark knows their size and only broadcasts them if they are small.
    offsets_df = materialise(
        _compute_slice_offsets(
            sliced_df.filter(is_large), group_key, order_by[0], totals
        )
    )
    join_condition = group_key.eqNullSafe(col("_group")) & (
        col("_slice") == col("_into")
    )

    slice_window = Window.partitionBy(group_key, "_slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_cols = {
        name: F.sum(value).over(running_window) for name, value in totals.items()
    }
    output_cols = {
        name: coalesce(col(name) + col(f"_carried_{name}"), name) for name in totals
    }
    if previous:
        slice_cols[previous] = lag(order_by[0]).over(slice_window)
        output_cols[previous] = coalesce(previous, "_carried_last")
    return (
        sliced_df.withColumn("_slice", when(is_large, col("_slice")))
        .withColumns(slice_cols)
        .join(offsets_df, join_condition, "left")
        .withColumns(output_cols)
        .select(*df.columns, *output_cols)
    )


def _assign_slices(df: DataFrame, sample_df: DataFrame) -> DataFrame:
    num_slices = min(
        get_shuffle_partitions(sample_df.sparkSession) * _SLICES_PER_PARTITION,
        _MAX_SLICES,
    )
    probabilities = [i / num_slices for i in range(1, num_slices)]
    quantiles = sample_df.approxQuantile("_position", probabilities, 0.1 / num_slices)
    splits = sorted({-inf, 0.0, *quantiles, inf})
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol="_slice")
    return bucketizer.transform(df).withColumn("_slice", col("_slice").cast("int"))


def _compute_slice_offsets(
    sliced_df: DataFrame, group_key: Column, sort_col: str, totals: Mapping[str, Column]
) -> DataFrame:
    """For each group and slice, return the totals and last sort value of the preceding slices."""
    subtotals_df = sliced_df.groupBy(
        group_key.alias("_group"), col("_slice").alias("_into")
    ).agg(
        F.max(sort_col).alias("_last"),
        *(F.sum(value).alias(name) for name, value in totals.items()),
    )
    group_window = Window.partitionBy("_group").orderBy("_into")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return subtotals_df.select(
        "_group",
        "_into",
        F.max("_last").over(preceding_window).alias("_carried_last"),
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in totals
        ),
    )
