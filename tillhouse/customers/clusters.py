"""K-means customer segmentation, as an alternative to rule-based RFM segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lit, log, log1p, stddev_pop

from tillhouse.operators.kmeans import assign_clusters
from tillhouse.sources.scratch import materialise


def cluster_customers(metrics_df: DataFrame, k: int = 5) -> DataFrame:
    """Add a ``cluster`` column to RFM metrics, where cluster 1 has the highest spenders.

    Frequency and spend are log-transformed so that a few large accounts do not form their own
    clusters. All three features are standardised to give them equal weight.
    """
    customers_df = materialise(metrics_df)
    features = {
        "_recency": col("recency_days").cast("double"),
        "_frequency": log("frequency"),
        "_spend": log1p(greatest(col("monetary").cast("double"), lit(0.0))),
    }
    # Round for reproducibility: floating-point sums vary slightly with the partitioning.
    feature_stats = customers_df.agg(
        *(
            array(F.round(avg(x), 8), F.round(stddev_pop(x), 8))
            for x in features.values()
        )
    ).first()

    def standardise(
        feature: Column, mean: float | None, stddev: float | None
    ) -> Column:
        return (feature - mean) / stddev if stddev else lit(0.0)

    scaled_df = customers_df.withColumns(
        {
            name: standardise(features[name], *stats)
            for name, stats in zip(features, feature_stats)
        }
    )
    cluster = assign_clusters(scaled_df, list(features), k)
    return scaled_df.select(*metrics_df.columns, cluster.alias("cluster"))
