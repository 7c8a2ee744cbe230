"""Tests for reading CSV extracts and writing CSV reports. All malformed input is synthetic."""

import csv
import gzip
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import read_csv_rows, collect_sorted_rows
from tillhouse.plans.flat_export import export_flat_sales
from tillhouse.schemas import BIGINT, SALES_COLUMNS, TEXT, make_schema
from tillhouse.sources.csv_extracts import Dialect, read_csv_extracts
from tillhouse.sources.csv_reports import read_csv, write_csv
from tillhouse.warehouse.star import Warehouse

HEADER = ",".join(SALES_COLUMNS)


def make_csv_line(order_id: str, columns=SALES_COLUMNS, **cells: str) -> str:
    cells = {"order_id": order_id, "order_date": "1/2/2022", "sales": "1.005"} | cells
    return ",".join(cells.get(name, "") for name in columns)


def write(path: Path, *lines: str, ending: str = "\n") -> None:
    path.write_bytes(ending.join(lines).encode())


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    reordered_columns = ["note", *SALES_COLUMNS[::-1]]
    write(
        tmp_path / "a.csv",
        "\ufeff" + HEADER,
        make_csv_line("A", city=" Ulm "),
        ending="\r\n",
    )
    write(
        tmp_path / "b.csv",
        ",".join(reordered_columns).upper(),
        make_csv_line("B", reordered_columns, city="NA", note="x"),
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{make_csv_line('C', city='-')}".encode())
    )
    lines_df = read_csv_extracts(
        spark, str(tmp_path), Dialect(null_tokens=("-",))
    ).lines
    parsed_values = date(2022, 2, 1), Decimal("1.01")
    assert collect_sorted_rows(lines_df, "order_id", "city", "order_date", "sales") == [
        ("A", " Ulm ", *parsed_values),
        ("B", "NA", *parsed_values),
        ("C", None, *parsed_values),
    ]


def test_custom_date_pattern_overrides_day_first_default(spark, tmp_path):
    raw_dates = ["2/13/2022", "13/2/2022", "2/30/2022", ""]
    write(
        tmp_path / "a.csv",
        HEADER,
        *(make_csv_line("A", order_date=raw_date) for raw_date in raw_dates),
    )
    extract = read_csv_extracts(spark, str(tmp_path), Dialect(date_pattern="M/d/yyyy"))
    assert collect_sorted_rows(extract.lines, "order_date") == [(date(2022, 2, 13),)]
    reasons = dict(collect_sorted_rows(extract.rejected, "line_no", "reason"))
    assert reasons == {3: "bad_date", 4: "bad_date", 5: "missing_date"}


def test_rejected_lines_include_line_number_and_reason(spark, tmp_path):
    invalid_lines = {
        make_csv_line('"open'): "bad_quoting",
        make_csv_line("long") + ",": "bad_cell_count",
        HEADER: "bad_date",
        make_csv_line("undated", order_date='""'): "missing_date",
        make_csv_line("unpriced", sales="tbd"): "bad_amount",
    }
    write(tmp_path / "a.csv", HEADER, "", *invalid_lines, make_csv_line("good"))
    write(tmp_path / "b.csv", HEADER + ",Sales", make_csv_line("refused") + ",1")
    extract = read_csv_extracts(spark, str(tmp_path))
    assert collect_sorted_rows(extract.lines, "line_no", "order_id") == [(8, "good")]
    assert collect_sorted_rows(extract.refused_files, "missing", "repeated") == [
        ("", "sales")
    ]
    assert collect_sorted_rows(extract.rejected, "line_no", "line_text", "reason") == [
        (2, make_csv_line("refused") + ",1", "refused_file"),
        *((line_no, *entry) for line_no, entry in enumerate(invalid_lines.items(), 3)),
    ]


@pytest.mark.usefixtures("large_data_plans")
def test_row_order_is_preserved_across_file_splits(spark, tmp_path):
    sizes = {"a": 40, "b": 3000, "c": 700}
    for name, size in sizes.items():
        write(
            tmp_path / f"{name}.csv",
            HEADER,
            *(make_csv_line(f"{name}{line_no}") for line_no in range(2, size)),
        )
    lines_df = read_csv_extracts(spark, str(tmp_path)).lines.orderBy("row_id")
    expected = [
        (f"{name}{line_no}", line_no)
        for name, size in sizes.items()
        for line_no in range(2, size)
    ]
    assert [(row.order_id, row.line_no) for row in lines_df.collect()] == expected


@pytest.mark.usefixtures("large_data_plans")
def test_multiline_records_are_reassembled_across_file_splits(spark, tmp_path):
    names = [
        "plain",
        'two\nlines, "quoted"',
        "\n\n",
        '"\n"\n"',
        "a long one\n" * 900,
    ] * 6
    for filename in ("a.csv", "b.csv"):
        with (tmp_path / filename).open("w", newline="") as csv_file:
            writer = csv.DictWriter(csv_file, SALES_COLUMNS)
            writer.writeheader()
            writer.writerows(
                {"order_date": "1/2/2022", "product_name": name} for name in names
            )
    extract = read_csv_extracts(spark, str(tmp_path), Dialect(multiline=True))
    rows = extract.lines.orderBy("row_id").collect()
    assert [row.product_name for row in rows] == names * 2
    assert [row.line_no for row in rows[:5]] == [2, 3, 5, 8, 11]
    assert extract.rejected.isEmpty()


@pytest.mark.usefixtures("large_data_plans")
def test_record_boundaries_depend_only_on_file_content(spark, tmp_path):
    embedded_csv = "\n".join([make_csv_line("inside", sales="999")] * 5000)
    inch_mark_line = make_csv_line("inch", product_name='24" wide')
    records = [
        *(inch_mark_line, *[make_csv_line("good")] * 1100, inch_mark_line),
        make_csv_line("long", product_name=f'"{embedded_csv}"'),
        make_csv_line("trailing", product_name='"a\nb" 24" wide'),
        make_csv_line("last"),
        *(make_csv_line('"never closed'), make_csv_line("swallowed")),
    ]
    write(
        tmp_path / "a.csv",
        '\ufeff"\norder id"' + HEADER.removeprefix("order_id"),
        *records,
    )
    extract = read_csv_extracts(spark, str(tmp_path), Dialect(multiline=True))
    assert collect_sorted_rows(
        extract.lines.groupBy("order_id", "product_name").count()
    ) == [
        ("good", None, 1100),
        ("inch", '24" wide', 2),
        ("last", None, 1),
        ("long", embedded_csv, 1),
    ]
    reasons = dict(collect_sorted_rows(extract.rejected, "line_no", "reason"))
    assert reasons == {
        6105: "bad_quoting",
        6108: "unclosed_quote",
        6109: "unclosed_quote",
    }


CELLS = st.none() | st.text('a,"\\ \t\n\r#\0\ufeff\u2028🌿', max_size=6)


@settings(max_examples=15)
@given(cells=st.lists(st.tuples(CELLS, CELLS), min_size=100, max_size=200))
def test_arbitrary_text_round_trips_through_export(spark, tmp_path, cells):
    schema = make_schema(first=TEXT, number=BIGINT, last=TEXT)
    rows = [(first, number, last) for number, (first, last) in enumerate(cells)]
    assert write_csv(spark.createDataFrame(rows, schema), f"{tmp_path}/report") == len(
        rows
    )
    assert read_csv(spark, f"{tmp_path}/report", schema).orderBy(
        "number"
    ).collect() == [
        (first or None, number, last or None) for first, number, last in rows
    ]


@pytest.mark.usefixtures("large_data_plans")
def test_export_preserves_order_across_part_files_and_avoids_scientific_notation(
    spark, tmp_path
):
    df = spark.range(500).selectExpr("id * 1e9 + 0.25 AS amount")
    write_csv(df.orderBy("amount", ascending=False), f"{tmp_path}/report")
    expected = [[f"{number * 10**9}.25"] for number in reversed(range(500))]
    assert read_csv_rows(tmp_path / "report") == [["amount"], *expected]


def test_flat_export_partitions_by_year_and_overwrites_previous_export(
    spark, tmp_path, awkward_dir, sample_dir
):
    for data_dir in (awkward_dir, sample_dir):
        export_flat_sales(Warehouse.read(spark, data_dir), str(tmp_path))
    partitions = {
        path.name.split("=")[1]
        for path in (tmp_path / "flat_sales").glob("sales_year=*")
    }
    assert partitions == {"2014", "2015", "2016", "2017", "2018", "undated"}
