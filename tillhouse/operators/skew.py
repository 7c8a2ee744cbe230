"""Hot key detection for skewed data.

Sampling only affects how work is distributed across tasks. Every row is still processed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, xxhash64

from tillhouse.execution import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1000


def find_hot_key_hashes(df: DataFrame, key: str) -> list[int]:
    """Return hashes of the n most frequent keys. Any other key has at most 1/n of the rows."""
    return find_hot_key_hashes_in_sample(
        df.select(key).sample(SAMPLE_FRACTION, seed=0), key
    )


def find_hot_key_hashes_in_sample(sample_df: DataFrame, key: str) -> list[int]:
    """Return hashes of the most frequent keys in an existing sample."""
    num_keys = min(get_shuffle_partitions(sample_df.sparkSession), _MAX_HOT_KEYS)
    counts_df = sample_df.groupBy(xxhash64(key).alias("hash")).count()
    return [row.hash for row in counts_df.orderBy(desc("count")).take(num_keys)]


def is_hot_key(key: str, hot_hashes: list[int]) -> Column:
    """Return a predicate that matches rows whose key hash is in ``hot_hashes``."""
    return xxhash64(key).isin(hot_hashes)
