"""Tests for persisted tables and scratch directories."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, year

from tests.helpers import collect_sorted_rows, stopped_at
from tillhouse.execution import run_concurrently
from tillhouse.schemas import BIGINT, DATE, TEXT, make_schema
from tillhouse.sources.csv_reports import write_csv
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.scratch import create_scratch_folder, scratch_scope
from tillhouse.sources.tables import Table

SCHEMA = make_schema(month=DATE, shop=TEXT, sold=BIGINT)
MAY, JUNE = date(2022, 5, 1), date(2022, 6, 1)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table", SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, f"{tmp_path}/keyed", SCHEMA, ["month", "shop"], col("month"), 3
    )


def test_append_matches_columns_by_name_and_is_idempotent(table, rows):
    table.append(rows((MAY, "a", 1)), "one")
    table.append(rows((MAY, "b", 2)).select("sold", "shop", "month"), "two")
    table.append(rows((MAY, "c", 3)), "one")
    assert collect_sorted_rows(table.read()) == [(MAY, "a", 1), (MAY, "b", 2)]


def test_uncommitted_batch_is_not_visible_and_can_be_retried(table, rows):
    with stopped_at("/one/"):
        table.append(rows((MAY, "a", 1)), "one")
    assert (
        table.read().isEmpty()
        and table.spark.read.schema(SCHEMA).parquet(table.path).isEmpty()
    )
    table.append(rows((MAY, "a", 1)), "one")
    assert collect_sorted_rows(table.read()) == [(MAY, "a", 1)]


def test_exists_skips_batch_listing_when_table_has_base(table, rows):
    assert not table.exists()
    table.append(rows((MAY, "a", 1)), "one")
    assert table.exists()
    table.truncate()
    table.batches = Mock()
    assert table.exists() and not table.batches.called


def test_replace_drops_all_batches_regardless_of_overwrite_mode(spark, table, rows):
    table.append(rows((MAY, "a", 1)), "one")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        table.replace(rows((JUNE, "b", 2)))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert collect_sorted_rows(table.read()) == [(JUNE, "b", 2)]


def test_truncate_preserves_schema_for_external_readers(spark, table, rows):
    table.append(rows((MAY, "a", 1)), "one")
    table.truncate()
    parquet_df = spark.read.parquet(table.path).drop("batch")
    assert parquet_df.schema == SCHEMA and parquet_df.isEmpty()


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path), SCHEMA).replace(rows())
    with pytest.raises(FileExistsError):
        write_csv(rows(), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_append_rejects_path_traversal_in_batch_name(table, rows):
    with pytest.raises(ValueError, match="batch name"):
        table.append(rows(), "x/../../elsewhere")


def test_upsert_keeps_latest_row_across_compactions(keyed, rows):
    expected = {}
    for i in range(8):
        updates = {(MAY, [None, "a", "b"][i % 3]): i or None, (JUNE, str(i)): 1}
        keyed.upsert(
            rows(*((*key, sold) for key, sold in updates.items())), f"batch-{i}"
        )
        expected |= updates
        assert {
            (month, shop): sold for month, shop, sold in keyed.read().collect()
        } == expected
    assert (
        len({Path(file).parent for file in keyed.read(["2022-05-01"]).inputFiles()})
        <= 3
    )


def test_directory_count_is_bounded_and_unaffected_partitions_are_not_rewritten(
    keyed, rows, tmp_path
):
    keyed.upsert(rows((JUNE, "a", 1)), "june")
    june_files = keyed.read().inputFiles()
    for i in range(50):
        keyed.upsert(rows((MAY, str(i % 7), i)).coalesce(1), f"batch-{i}")
    assert sum(path.is_dir() for path in (tmp_path / "keyed").rglob("*")) <= 8
    assert keyed.read(["2022-06-01"]).inputFiles() == june_files
    assert collect_sorted_rows(keyed.read(), "sold") == [
        (sold,) for sold in (1, *range(43, 50))
    ]


def test_changing_partition_expression_raises(spark, keyed, rows, tmp_path):
    keyed.upsert(rows((JUNE, "a", 1)), "june")
    with pytest.raises(ValueError, match="is partitioned by"):
        KeyedTable(spark, f"{tmp_path}/keyed", SCHEMA, keyed.key, year("month")).read()


def test_accumulate_is_idempotent_and_preserves_null_sums(keyed, rows):
    keyed.accumulate(rows((MAY, None, 1), (MAY, "a", None), (JUNE, "a", None)), "one")
    for _ in range(2):
        affected_partitions = keyed.accumulate(
            rows((MAY, None, 2), (MAY, "a", 5)), "two"
        )
    assert affected_partitions == ["2022-05-01"]
    assert collect_sorted_rows(keyed.read()) == [
        (MAY, "a", 5),
        (MAY, None, 3),
        (JUNE, "a", None),
    ]


def test_scratch_scope_deletes_only_directories_created_in_scope(spark):
    unscoped_dir = Path(create_scratch_folder(spark))
    with scratch_scope(spark):
        scoped_dirs = [
            create_scratch_folder(spark),
            *run_concurrently(spark, [lambda: create_scratch_folder(spark)]),
        ]
    assert unscoped_dir.exists() and unscoped_dir.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert not any(Path(directory).exists() for directory in scoped_dirs)


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
