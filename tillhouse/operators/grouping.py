"""Aggregation over high-cardinality keys, such as order IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, spark_partition_id

from tillhouse.execution import estimate_num_tasks
from tillhouse.operators.skew import SAMPLE_FRACTION


def aggregate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    sums: Sequence[Column] = (),
    within: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Aggregate rows in tasks of bounded size. All groups of a key end up in the same partition.

    A plain ``groupBy`` first builds a hash table per input split. For high-cardinality keys, that
    table is as large as the split and barely reduces the shuffle, so this repartitions first. A
    sample determines the number of tasks and whether key skew calls for salted pre-aggregation.

    Args:
        sums: sum expressions, each aliased to its input column. If empty, the distinct groups are
            returned.
        within: additional columns to group by.
        source: a DataFrame with the same keys that is cheaper to sample, such as a join's input.
    """

    def aggregate(partitioned_df: DataFrame, *salt_cols: str) -> DataFrame:
        group_cols = [*key_cols, *within, *salt_cols]
        return (
            partitioned_df.groupBy(group_cols).agg(*sums)
            if sums
            else partitioned_df.select(group_cols).distinct()
        )

    sample_df = (
        (df if source is None else source)
        .select(*key_cols)
        .sample(SAMPLE_FRACTION, seed=0)
    )
    key_counts = sample_df.groupBy(*key_cols).agg(count("*").alias("_rows"))
    sample_size, max_key_count = (
        key_counts.agg(F.sum("_rows"), F.max("_rows")).fillna(0).first()
    )
    num_tasks = estimate_num_tasks(df.sparkSession, sample_size / SAMPLE_FRACTION)
    if max_key_count > 2 * sample_size / num_tasks:
        # Salt by input partition ID to spread each key round-robin across tasks.
        target_partition = pmod(
            F.hash(*key_cols) % num_tasks + spark_partition_id(), lit(num_tasks)
        )
        df = aggregate(
            df.withColumn("_part", target_partition).repartitionById(
                num_tasks, "_part"
            ),
            "_part",
        )
    return aggregate(df.repartition(num_tasks, *key_cols))
