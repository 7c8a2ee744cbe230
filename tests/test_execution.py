"""Tests for running Spark actions concurrently or in isolated sessions."""

from functools import partial
from threading import Barrier

from pyspark.sql import SparkSession

from tillhouse.execution import (
    SHUFFLE_PARTITIONS_KEY,
    with_isolated_session,
    run_concurrently,
)


def test_concurrent_actions_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_action(name: str) -> tuple[str, str]:
        sc.setLocalProperty("action", name)
        barrier.wait()
        return sc.getLocalProperty("caller"), sc.getLocalProperty("action")

    sc.setLocalProperty("caller", "export")
    results = run_concurrently(
        spark, [partial(run_action, "totals"), partial(run_action, "scores")]
    )
    sc.setLocalProperty("caller", None)
    assert results == [("export", "totals"), ("export", "scores")]


def test_isolated_session_inherits_checkpoint_dir_set_at_runtime(spark, tmp_path):
    checkpoint_key = "spark.checkpoint.dir"
    original_dir = spark.conf.get(checkpoint_key)
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    shared_session = SparkSession.builder.config(
        checkpoint_key, str(tmp_path)
    ).getOrCreate()
    try:
        df = with_isolated_session(shared_session.range(5), {SHUFFLE_PARTITIONS_KEY: 3})
    finally:
        SparkSession.builder.config(checkpoint_key, original_dir).getOrCreate()
    isolated_conf = df.sparkSession.conf
    assert (
        isolated_conf.get(checkpoint_key),
        isolated_conf.get(SHUFFLE_PARTITIONS_KEY),
    ) == (str(tmp_path), "3")
    assert (
        df.count() == 5
        and shared_session.conf.get(SHUFFLE_PARTITIONS_KEY) == original_partitions
    )
