"""HyperLogLog sketches of distinct values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)

# 2^14 registers: a standard error of 0.8% in at most 16 kB. Small sets are counted almost exactly.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's distinct non-null values into a mergeable sketch."""
    # Values are hashed first because the sketch itself would skip the empty string.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _REGISTER_BITS
    )


def distinct_estimate(column: str) -> Column:
    """Aggregate the column into an approximate count of its distinct non-null values."""
    return hll_sketch_estimate(distinct_sketch(column))
