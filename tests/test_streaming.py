"""Tests for streaming jobs: late-arriving data, restarts, and mid-batch failures."""

import os
from datetime import date, datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_arrow_table,
    make_dataframe,
    make_raw_row,
    collect_sorted_rows,
    stopped_at,
)
from tillhouse import Warehouse
from tillhouse.schemas import SALES_COLUMNS
from tillhouse.sources.keyed import KeyedTable
from tillhouse.streaming.customers import ActivitySpells, RfmMetrics
from tillhouse.streaming.feeds import csv_feed, extract_feed
from tillhouse.streaming.loads import CsvLanding, DeduplicatedLines, WarehouseLoad
from tillhouse.streaming.revenue import (
    CumulativeRevenue,
    RegionCategoryRevenue,
    TopProducts,
    WeeklyClose,
)

FEBRUARY = date(2022, 2, 1)
INVALID_ROW = make_raw_row(99, sales="tbd")


@pytest.fixture(params=["before_marking", "after_marking"])
def stop(request):
    """Inject a failure in the second micro-batch, just before or after a table commits it."""
    return stopped_at("/stream-1", after_marking=request.param == "after_marking")


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def run(spark, tmp_path, landing, stop):
    """Run a job on two batches, failing and retrying the second, with a new instance per start."""

    def run_with_restart(
        job_class, first_batch: list[dict], second_batch: list[dict], *job_args
    ):
        def run_job():
            job = job_class(spark, f"{tmp_path}/job", *job_args)
            job.catch_up(extract_feed(spark, str(landing)))
            return job

        pq.write_table(
            make_arrow_table("raw_sales", first_batch), landing / "first.parquet"
        )
        run_job()
        pq.write_table(
            make_arrow_table("raw_sales", [*second_batch, INVALID_ROW]),
            landing / "second.parquet",
        )
        with stop:
            run_job()
        return run_job()

    return run_with_restart


def test_warehouse_load_preserves_surrogate_keys_and_first_seen_attributes(run):
    first_batch = [make_raw_row(5, region="North"), make_raw_row(6, customer=None)]
    second_batch = [
        make_raw_row(1, customer="C0"),
        make_raw_row(2, region="South"),
        first_batch[1],
    ]
    job = run(WarehouseLoad, first_batch, second_batch)
    assert collect_sorted_rows(job.read(), "row_id", "customerkey", "customerid") == [
        (1, 3, "C0"),
        (2, 1, "C1"),
        (5, 1, "C1"),
        (6, 2, None),
        (6, 2, None),
    ]
    customers_df = job.store.tables["dimcustomer"].read()
    assert collect_sorted_rows(customers_df, "customerkey", "region")[0] == (1, "North")


def test_deduplicates_across_restarts(run):
    new_id_row = make_raw_row(1) | {"row_id": 3}
    job = run(
        DeduplicatedLines,
        [make_raw_row(1), make_raw_row(1), make_raw_row(2)],
        [make_raw_row(1), new_id_row, new_id_row],
    )
    assert collect_sorted_rows(job.read(), "row_id", "order_id") == [
        (1, "O-1"),
        (2, "O-2"),
        (3, "O-1"),
    ]
    assert collect_sorted_rows(job.quarantine.read("rows"), "row_id", "reason") == [
        (99, "bad_amount")
    ]


def test_late_row_updates_cumulative_revenue_for_later_days(run):
    first_batch = [make_raw_row(1, "1/2/2022", None), make_raw_row(2, "3/2/2022", "10")]
    second_batch = [make_raw_row(3, "2/2/2022", "5"), make_raw_row(4, "3/2/2022", "1")]
    assert collect_sorted_rows(
        run(CumulativeRevenue, first_batch, second_batch).read()
    ) == [
        (FEBRUARY, 1, None, None),
        (date(2022, 2, 2), 1, 5, 5),
        (date(2022, 2, 3), 2, 11, 16),
    ]


def test_dimension_attributes_take_precedence_even_if_null(spark, run):
    customers = [
        {"customerkey": 1, "customerid": "C1"},
        {"customerkey": 2, "region": "Till"},
    ]
    products = [{"productkey": 1, "productid": "P1", "category": "Garden"}]
    duplicate_product = {"productkey": 2, "productid": "P1", "category": "Kitchen"}
    lookup_warehouse = Warehouse.of(
        dimcustomer=make_dataframe(spark, "dimcustomer", customers),
        dimproduct=make_dataframe(spark, "dimproduct", [duplicate_product, *products]),
    )
    row_attrs = {"region": "West", "category": "Tools"}
    first_batch = [
        make_raw_row(1, **row_attrs),
        make_raw_row(2, customer=None, product="P9", **row_attrs),
    ]
    second_batch = [
        make_raw_row(3, **row_attrs),
        make_raw_row(4, customer="C9", sales=None, **row_attrs),
    ]
    assert collect_sorted_rows(
        run(
            RegionCategoryRevenue, first_batch, second_batch, lambda: lookup_warehouse
        ).read()
    ) == [
        (FEBRUARY, "Till", "Tools", 1, 1, 1),
        (FEBRUARY, "West", "Garden", 1, 1, None),
        (FEBRUARY, None, "Garden", 2, 0, 2),
    ]


def test_region_uses_lowest_row_id_regardless_of_arrival_order(run):
    first_batch = [
        make_raw_row(5, "9/2/2022", "4", region="North"),
        make_raw_row(6, sales=None, customer=None),
    ]
    job = run(RfmMetrics, first_batch, [make_raw_row(2, region=None)])
    assert collect_sorted_rows(job.read(as_of=date(2022, 2, 5))) == [
        ("C1", None, date(2022, 2, 9), -4, 2, 5),
        (None, None, FEBRUARY, 4, 1, None),
    ]


def test_refund_promotes_another_product_into_top_n(run):
    first_batch = [
        make_raw_row(i, sales=str(10 * i), product=f"P{i}") for i in (1, 2, 3)
    ]
    refund_row = make_raw_row(5, "2/2/2022", "-25", product="P3")
    job = run(TopProducts, [*first_batch, make_raw_row(4, "1/1/2022")], [refund_row], 2)
    assert collect_sorted_rows(job.read()) == [
        (date(2022, 1, 1), 1, "P1", 1),
        (FEBRUARY, 1, "P2", 20),
        (FEBRUARY, 2, "P1", 10),
    ]


def test_week_closes_fourteen_days_after_week_start(run):
    on_time_row = make_raw_row(
        1, "6/2/2022", "3", exported_at=datetime(2022, 2, 13, 23, 59, 59)
    )
    late_row = make_raw_row(2, "31/1/2022", "4", exported_at=datetime(2022, 2, 14))
    job = run(WeeklyClose, [late_row], [on_time_row, late_row])
    assert collect_sorted_rows(job.read()) == [(date(2022, 1, 31), None, 1, 3, 2, 8)]
    assert collect_sorted_rows(job.late_lines.read(), "row_id") == [(2,), (2,)]


def test_late_row_merges_two_sessions(run):
    first_batch = [
        make_raw_row(i, day)
        for i, day in enumerate(["1/1/2021", "1/3/2021", "28/8/2021"])
    ]
    second_batch = [
        make_raw_row(i, day)
        for i, day in enumerate(["2/1/2021", "30/5/2021", "27/11/2021"], 5)
    ]
    assert collect_sorted_rows(
        run(ActivitySpells, first_batch, second_batch).read(as_of=date(2022, 1, 1))
    ) == [
        ("C1", date(2021, 1, 1), date(2021, 8, 28), 5, 5, True),
        ("C1", date(2021, 11, 27), date(2021, 11, 27), 1, 1, False),
    ]


def test_each_csv_file_is_loaded_once(spark, tmp_path, landing, stop):
    header = ",".join(SALES_COLUMNS)
    line = "O-1,1/2/2022" + "," * 11

    def run_job():
        job = CsvLanding(spark, f"{tmp_path}/job")
        job.catch_up(csv_feed(spark, str(landing)))
        return job

    (landing / "m.csv").write_text(f"{header}\n{line}\n\n{line}\ncut short\n")
    run_job()
    (landing / "a.csv").write_text(f"{header}\n{line}\n")
    (landing / "bare.csv").write_text(header)
    (landing / "refused.csv").write_text(f"{header},sales\n{line},\n")
    with stop:
        run_job()
    job = run_job()

    assert {Path(file).name: tuple(entry) for file, *entry in job.read().collect()} == {
        "m.csv": (True, 2, 1),
        "a.csv": (True, 1, 0),
        "bare.csv": (True, 0, 0),
        "refused.csv": (False, 0, 1),
    }
    output_dfs = (
        job.read(),
        job.lines.read(),
        *map(job.quarantine.read, ["csv_lines", "csv_files"]),
    )
    assert [df.count() for df in output_dfs] == [4, 3, 2, 1]


@pytest.mark.parametrize(
    "feed, job_class", [(extract_feed, DeduplicatedLines), (csv_feed, CsvLanding)]
)
def test_file_with_old_modification_time_is_loaded_once(
    spark, tmp_path, landing, feed, job_class
):
    job = job_class(spark, f"{tmp_path}/job")
    for i, year in enumerate([2022, 2021]):
        path = landing / f"delivery-{i}"
        if feed is csv_feed:
            path.write_text(",".join(SALES_COLUMNS) + f"\nO-{i},1/2/2022" + "," * 11)
        else:
            pq.write_table(make_arrow_table("raw_sales", [make_raw_row(i)]), path)
        os.utime(path, (datetime(year, 1, 1).timestamp(),) * 2)
        job.catch_up(feed(spark, str(landing)))
    job.catch_up(feed(spark, str(landing)))
    assert collect_sorted_rows(job.lines.read(), "order_id") == [("O-0",), ("O-1",)]


@pytest.mark.parametrize(
    "job_class", [partial(DeduplicatedLines, ids_per_range=200), ActivitySpells]
)
def test_small_batch_reads_only_affected_partitions(spark, tmp_path, job_class):
    job = job_class(spark, f"{tmp_path}/job")
    rows = [make_raw_row(i, customer=f"C{i}") for i in range(3201)]
    job.apply(job.prepare(make_dataframe(spark, "raw_sales", rows[:-1])), "history")
    original_read, rows_read = KeyedTable.read, []

    def read_spy(table, partitions):
        rows_read.append(
            spark.read.parquet(*original_read(table, partitions).inputFiles()).count()
        )
        return original_read(table, partitions)

    with patch.object(KeyedTable, "read", read_spy):
        job.apply(
            job.prepare(make_dataframe(spark, "raw_sales", [rows[0], rows[-1]])),
            "two-rows",
        )
    assert 0 < sum(rows_read) < 500 and job.read().count() == 3201


def test_job_config_applies_to_stream_without_changing_session(
    spark, tmp_path, landing
):
    original_conf = spark.conf.getAll
    pq.write_table(
        make_arrow_table("raw_sales", [make_raw_row(1)]), landing / "first.parquet"
    )
    RfmMetrics(spark, f"{tmp_path}/job").catch_up(extract_feed(spark, str(landing)))
    assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/0").read_text()
    assert spark.conf.getAll == original_conf
