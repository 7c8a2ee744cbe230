"""Named customer analytics queries over the star schema in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.customers import clusters, lifetime, predictions, rfm, segment_reports
from tillhouse.functions.dates import shift_months
from tillhouse.periods import LAST_HALF_START, WAREHOUSE_CLOSE
from tillhouse.warehouse.star import Warehouse


def rfm_metrics(
    spark: SparkSession, data_dir: str, as_of: date = WAREHOUSE_CLOSE
) -> DataFrame:
    """Return recency, frequency and monetary value for each customer."""
    return rfm.rfm_metrics(Warehouse.read(spark, data_dir), as_of)


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = WAREHOUSE_CLOSE
) -> DataFrame:
    """Return each customer's exact RFM quartile scores (1 is best)."""
    return rfm.sort_by_spend(rfm.rfm_scores(rfm_metrics(spark, data_dir, as_of)))


def rfm_segments(
    spark: SparkSession, data_dir: str, as_of: date = WAREHOUSE_CLOSE
) -> DataFrame:
    """Return the exported segment report: RFM scores (1 is best) and their segment labels."""
    scores = rfm.rfm_scores(rfm_metrics(spark, data_dir, as_of))
    return rfm.sort_by_spend(rfm.assign_rfm_segments(scores))


def rfm_segments_best_high(
    spark: SparkSession, data_dir: str, as_of: date = WAREHOUSE_CLOSE
) -> DataFrame:
    """Return segments scored with 4 as best, so that "Champions" labels the best customers."""
    scores = rfm.rfm_scores(rfm_metrics(spark, data_dir, as_of), best_is_high=True)
    return rfm.sort_by_spend(rfm.assign_rfm_segments(scores))


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count for each segment of the exported report."""
    return rfm.count_customers_by_segment(
        rfm.assign_rfm_segments(rfm.rfm_scores(rfm_metrics(spark, data_dir)))
    )


def rfm_scores_by_region(
    spark: SparkSession, data_dir: str, as_of: date = WAREHOUSE_CLOSE
) -> DataFrame:
    """Return each customer's RFM quartile scores, ranked within their region."""
    return rfm.compute_regional_scores(Warehouse.read(spark, data_dir), as_of)


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = WAREHOUSE_CLOSE
) -> DataFrame:
    """Return RFM scores based on approximate quartiles. Tied customers get the same score."""
    return rfm.compute_approximate_scores(rfm_metrics(spark, data_dir, as_of))


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, end: date = WAREHOUSE_CLOSE
) -> DataFrame:
    """Return customer count and revenue per segment transition in the year before ``end``."""
    warehouse = Warehouse.read(spark, data_dir)
    return segment_reports.segment_migration(warehouse, shift_months(end, -12), end)


def rfm_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's customer count and lifetime spend at every quarter end."""
    return segment_reports.segment_history(Warehouse.read(spark, data_dir))


def rfm_segment_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by segment and product category."""
    return segment_reports.segment_category_revenue(Warehouse.read(spark, data_dir))


def rfm_clusters(
    spark: SparkSession, data_dir: str, as_of: date = WAREHOUSE_CLOSE
) -> DataFrame:
    """Cluster customers into five segments using k-means instead of fixed rules."""
    return clusters.cluster_customers(rfm_metrics(spark, data_dir, as_of))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first purchase month."""
    return lifetime.cohort_retention(Warehouse.read(spark, data_dir))


def customer_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchases with a running total of spend."""
    return lifetime.compute_cumulative_spend(Warehouse.read(spark, data_dir))


def customer_lapse_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_HALF_START
) -> DataFrame:
    """Return predicted and actual customer churn (no purchase in the 6 months after the cutoff)."""
    return predictions.predict_churn(Warehouse.read(spark, data_dir), cutoff)


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_HALF_START
) -> DataFrame:
    """Return each customer's predicted and actual spend in the 6 months after the cutoff."""
    return predictions.predict_spend(Warehouse.read(spark, data_dir), cutoff)
