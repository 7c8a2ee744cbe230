"""Row validation and type conversion for the extract.

A row is valid if its order date is a valid day-first date and its amount is null or a plain
number. Zero and negative amounts, nulls in other columns and duplicate rows are all valid.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillhouse.functions.parsing import (
    is_readable_amount,
    is_readable_date,
    to_cents,
    parse_day_first_date,
)


def has_valid_date() -> Column:
    """Return whether the row's ``order_date`` passes validation."""
    return is_readable_date(col("order_date"))


def has_valid_amount() -> Column:
    """Return whether the row's ``sales`` amount passes validation."""
    return is_readable_amount(col("sales"))


def is_valid() -> Column:
    """Return whether the row passes all validation rules."""
    return has_valid_date() & has_valid_amount()


def rejection_reason() -> Column:
    """Return the first validation rule the row fails, or null if it is valid."""
    return (
        when(col("order_date").isNull(), "missing_date")
        .when(~has_valid_date(), "bad_date")
        .when(~has_valid_amount(), "bad_amount")
    )


def typed_columns() -> dict[str, Column]:
    """Return ``withColumns`` expressions that parse ``order_date`` and round ``sales`` to cents."""
    return {
        "order_date": parse_day_first_date(col("order_date")),
        "sales": to_cents(col("sales")),
    }


def get_valid_lines(extract: DataFrame) -> DataFrame:
    """Return the valid rows of a batch or streaming extract, with date and amount parsed.

    Other columns pass through unchanged.
    """
    return extract.filter(is_valid()).withColumns(typed_columns())


def get_rejected_rows(extract: DataFrame) -> DataFrame:
    """Return the invalid rows with their original values and a rejection ``reason``."""
    return extract.filter(~is_valid()).withColumn("reason", rejection_reason())


@dataclass(frozen=True)
class Screened:
    """An extract of any format, split into valid and rejected records.

    Attributes:
        records: one row per source record.
        lines: valid, typed records, with a ``row_id`` that increases in file order.
        rejected: complete invalid records, each with a rejection ``reason``.
    """

    records: DataFrame
    lines: DataFrame
    rejected: DataFrame
    quarantine_table: ClassVar[str] = "rows"

    def rejects(self) -> dict[str, DataFrame]:
        """Return all rejected records, keyed by quarantine table name."""
        return {self.quarantine_table: self.rejected}


def screen(extract: DataFrame) -> Screened:
    """Validate a flat extract and split it into valid and rejected rows."""
    return Screened(extract, get_valid_lines(extract), get_rejected_rows(extract))
