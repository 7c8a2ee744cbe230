"""Tests for column expressions, using Python's dates, fractions and CSV writer as references."""

import csv
import io
import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform, when

from tillhouse.functions.csv_text import parse_cell, header_names, split_cells
from tillhouse.functions.dates import shift_months
from tillhouse.functions.labels import currency_label, orders_label
from tillhouse.functions.money import growth_pct
from tillhouse.functions.parsing import (
    is_readable_amount,
    is_readable_date,
    to_cents,
    parse_day_first_date,
)


def evaluate_column_function(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


def test_padded_and_unpadded_day_first_dates_match_python_dates(spark):
    def to_date_or_none(day, month, year):
        try:
            return date(year, month, day) if 1900 <= year <= 2099 else None
        except ValueError:
            return None

    expected = {
        text: to_date_or_none(day, month, year)
        for year in range(1899, 2101)
        for month in range(14)
        for day in range(33)
        for text in (f"{day}/{month}/{year}", f"{day:02}/{month:02}/{year}")
    }
    parsed = evaluate_column_function(
        spark,
        lambda text: when(is_readable_date(text), parse_day_first_date(text)),
        expected,
    )
    assert parsed == list(expected.values())


def test_rejects_malformed_dates_and_amounts(spark):
    dates = [
        None,
        "",
        " 1/2/2020",
        "1/2/2020\n",
        "001/2/2020",
        "1/2/20",
        "2020-02-01",
        "١/2/2020",
    ]
    amounts = [
        "",
        "tbd",
        "1,204.50",
        "1e3",
        "5 ",
        "5\n",
        "+5",
        ".5",
        "5.",
        "1" * 13,
        "NaN",
    ]
    assert set(evaluate_column_function(spark, is_readable_date, dates)) == {False}
    assert set(evaluate_column_function(spark, is_readable_amount, amounts)) == {False}


def test_amounts_round_half_away_from_zero_without_double_rounding(spark):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "2.004999999999999999": "2.00",
        "999999999999.995": "1000000000000.00",
    }
    assert evaluate_column_function(spark, to_cents, expected) == list(
        map(Decimal, expected.values())
    )


CENTS = st.integers(-(10**18), 10**18)


@settings(max_examples=10)
@given(pairs=st.lists(st.tuples(CENTS, CENTS), min_size=50, max_size=100))
@example(
    pairs=[
        (20001, 20000),
        (19999, 20000),
        (5, 0),
        (0, -5),
        (10**18 + 5 * 10**13 - 1, 10**18),
    ]
)
def test_growth_is_rounded_exactly_once(spark, pairs):
    def compute_expected_growth(current, previous):
        basis_points = Fraction(current - previous, previous) * 10_000
        rounded = math.floor(abs(basis_points) + Fraction(1, 2))
        return Decimal(rounded if basis_points > 0 else -rounded) / 100

    amounts = [
        (Decimal(current) / 100, Decimal(previous) / 100) for current, previous in pairs
    ]
    df = spark.createDataFrame(amounts, "a decimal(28, 2), b decimal(28, 2)")
    growth_rates = [row[0] for row in df.select(growth_pct("a", "b")).collect()]
    assert growth_rates == [
        compute_expected_growth(*pair) if pair[1] else None for pair in pairs
    ]


def test_formats_currency_and_order_labels(spark):
    amounts = map(Decimal, ["12345.50", "12346.50", "-1200.00", "-0.30", "0.00"])
    labels = evaluate_column_function(spark, currency_label, amounts, "decimal(28, 2)")
    assert labels == ["$12,346", "$12,346", "$-1,200", "$-0", "$0"]
    assert evaluate_column_function(spark, orders_label, [4321, 1], "bigint") == [
        "4,321 orders",
        "1 orders",
    ]


@settings(max_examples=10)
@given(
    records=st.lists(
        st.lists(st.text('a,"\\ é🌿\n\r'), min_size=1), min_size=20, max_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
@example(records=[['a",' * 100_000], ['"'] * 20_000], quoting=csv.QUOTE_MINIMAL)
def test_csv_cells_round_trip(spark, records, quoting):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    def parse_line(text):
        return transform(split_cells(text), lambda cell: parse_cell(cell))

    cells = evaluate_column_function(spark, parse_line, map(to_csv_line, records))
    assert cells == [[cell or None for cell in record] for record in records]


def test_split_cells_returns_null_for_malformed_quoting(spark):
    lines = ['"open', 'in"side', '"a"b', ' "a"', '"a" ,b', 'a,"""']
    assert evaluate_column_function(spark, split_cells, lines) == [None] * len(lines)


def test_header_names_are_normalised_without_collapsing_repeated_separators(spark):
    expected = {
        '\ufeff"Order ID", Sub-Category\t,\u00a0SALES': [
            "order_id",
            "sub_category",
            "sales",
        ],
        'Order  ID,"a, b"': ["order__id", "a,_b"],
        "": [],
        '"open': [],
    }
    assert evaluate_column_function(spark, header_names, expected) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "months, expected",
    [(1, date(2020, 2, 29)), (-1, date(2019, 12, 31)), (13, date(2021, 2, 28))],
)
def test_shift_months_clamps_to_month_end(months, expected):
    assert shift_months(date(2020, 1, 31), months) == expected
