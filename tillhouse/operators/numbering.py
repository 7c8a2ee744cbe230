"""Consecutive global row numbers without moving the table to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.sources.scratch import materialise

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROWS_PER_PARTITION = 2**33


def row_index_in_partition() -> Column:
    """Return the row's zero-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND(ROWS_PER_PARTITION - 1)


def add_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers starting at ``after + 1``.

    Rows are range-partitioned, sorted and materialised once to fix their partition and index.
    Each row number is then derived from that index plus the sizes of the preceding partitions.

    Ties in ``order_by`` get consecutive numbers in arbitrary order, so they should be exact
    duplicates. A long run of duplicates is spread across several partitions.
    """
    indexed_df = materialise(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
        .withColumns(
            {"_partition": spark_partition_id(), "_place": row_index_in_partition()}
        )
    )
    # Safe to collect: one row per shuffle partition.
    sizes = dict(indexed_df.groupBy("_partition").count().collect())
    preceding_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0))
    )
    offsets_json = json.dumps(list(accumulate(preceding_sizes, initial=after + 1)))
    offset = from_json(lit(offsets_json), "array<bigint>")[col("_partition")]
    return indexed_df.select((offset + col("_place")).alias(output_col), *df.columns)
