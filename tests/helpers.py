"""Helpers for building small test inputs and comparing Spark results with DuckDB."""

import csv
import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import Warehouse
from tillhouse.sources import files
from tillhouse.sources.inputs import INPUT_TABLES as TABLES

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=200)
    return str(data_dir)


def make_dataframe(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def make_raw_row(
    row_id: int, order_date="1/2/2022", sales="1", customer="C1", product="P1", **cells
):
    """Build a row of the raw sales extract."""
    return {
        "row_id": row_id,
        "order_id": f"O-{row_id}",
        "order_date": order_date,
        "customer_id": customer,
        "product_id": product,
        "sales": sales,
        "exported_at": datetime(2022, 2, 1),
    } | cells


def date_row(day: date, key: int | None = None) -> dict:
    return {
        "datekey": key or int(f"{day:%Y%m%d}"),
        "fulldate": day,
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "monthofyear": day.month,
        "monthname": f"{day:%B}",
        "dayofweek": f"{day:%A}",
        "isweekend": day.weekday() >= 5,
    }


def make_warehouse(spark, sales: list[tuple]) -> Warehouse:
    """Build a warehouse from (day, customer key, product key, amount) tuples.

    All sales share one region and category.
    """
    facts = [
        {
            "saleskey": key,
            "datekey": date_row(day)["datekey"],
            "customerkey": customer_key,
            "productkey": product_key,
            "totalsales": None if amount is None else Decimal(amount),
        }
        for key, (day, customer_key, product_key, amount) in enumerate(sales, 1)
    ]
    days, customer_keys, product_keys = (
        {sale[i] for sale in sales} - {None} for i in range(3)
    )
    tables = {
        "factsales": facts,
        "dimdate": [date_row(day) for day in days],
        "dimcustomer": [
            {"customerkey": key, "customerid": f"C{key}"} for key in customer_keys
        ],
        "dimproduct": [
            {"productkey": key, "productid": f"P{key}"} for key in product_keys
        ],
    }
    return Warehouse.of(
        **{name: make_dataframe(spark, name, rows) for name, rows in tables.items()}
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by their non-float values."""
    return _sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def read_csv_rows(report_dir: Path) -> list[list[str]]:
    """Read the header and all records of an exported CSV report without Spark."""
    parts = []
    for path in sorted(report_dir.glob("*.csv")):
        with path.open(newline="") as part:
            parts.append(list(csv.reader(part)))
    return [parts[0][0], *(record for part in parts for record in part[1:])]


@contextmanager
def stopped_at(path_part: str, after_marking: bool = False):
    """Inject a failure at a batch or stage completion marker and assert that the block raises.

    Applies to markers whose path contains ``path_part``. If ``after_marking`` is true, the marker
    is written before the failure.
    """
    original_touch = files.touch

    def touch_with_failure(spark, path: str) -> None:
        if after_marking or path_part not in path:
            original_touch(spark, path)
        if path_part in path:
            raise RuntimeError("stopped by the test")

    with patch.object(files, "touch", touch_with_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(sql)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the schema and rows match the DuckDB query, with a tolerance for floats."""
    cursor = run_sql(sql, data_dir)
    column_types = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    assert df.dtypes == [
        (name, _DUCKDB_TYPES.get(dtype, dtype.lower())) for name, dtype in column_types
    ]
    actual = list(map(tuple, df.collect()))
    expected = cursor.fetchall()
    if not ordered:
        actual = _sort_rows(actual)
        expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
