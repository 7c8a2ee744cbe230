"""Sort orders shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    desc_nulls_first,
    lit,
)


def order_by_measure_desc(measure: str, *tiebreakers: str) -> list[Column]:
    """Return sort keys: measure descending, nulls first, then tiebreakers ascending, nulls last."""
    return [
        desc_nulls_first(measure),
        *(asc_nulls_last(column) for column in tiebreakers),
    ]


def position_in_list(values: Sequence[str], column: str) -> Column:
    """Return the 1-based position of the column's value in a fixed list."""
    return array_position(lit(list(values)), col(column))
