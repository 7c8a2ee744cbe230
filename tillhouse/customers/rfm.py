"""Recency, frequency and monetary value (RFM): metrics, quartile scores and segment labels."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    current_date,
    datediff,
    expr,
    lit,
    percentile_approx,
    row_number,
    size,
    struct,
    when,
)

from tillhouse.functions.money import total
from tillhouse.functions.ordering import order_by_measure_desc, position_in_list
from tillhouse.operators.tiles import NtileRanker
from tillhouse.sources.scratch import materialise
from tillhouse.warehouse.star import Warehouse

QUARTILES = 4
# Ascending sort key per score: the most recent, frequent and valuable customers rank first.
SCORE_SORT_KEYS = {
    "r_score": "recency_days",
    "f_score": "-frequency",
    "m_score": "-monetary",
}
QUARTILE_SCORES = NtileRanker(SCORE_SORT_KEYS, key="customerkey", tiles=QUARTILES)

# Segment labels, in display order.
SEGMENTS = (
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "At Risk",
    "Lost / Inactive",
)

_PERCENTILE_ACCURACY = 10_000


def purchase_aggregates() -> list[Column]:
    """Return RFM aggregates for facts with ``fulldate``. Frequency counts lines, not orders."""
    return [
        F.max("fulldate").alias("last_purchase"),
        count("*").alias("frequency"),
        total("totalsales").alias("monetary"),
    ]


def with_recency(customers: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``recency_days``, the days from ``last_purchase`` to ``as_of`` (default: today)."""
    reference_date = current_date() if as_of is None else lit(as_of)
    return customers.withColumn(
        "recency_days", datediff(reference_date, "last_purchase")
    )


def rfm_metrics(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Compute RFM metrics for each customer key with dated facts, including the null key.

    ``as_of`` does not filter the facts, so recency is negative for a customer who purchased
    after that date.
    """
    customers = (
        warehouse.facts_with("fulldate")
        .groupBy("customerkey")
        .agg(*purchase_aggregates())
    )
    return with_recency(customers, as_of)


def rfm_scores(
    metrics: DataFrame, best_is_high: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Add the three exact quartile scores and their concatenation, ``rfm_segment``.

    Quartiles are equal in size, so tied customers can get different scores; ties are broken by
    ascending customer key. Customers with a null monetary value rank first by spend.

    Args:
        best_is_high: score the best quartile 4 instead of 1.
        by: columns to partition by; each group is scored independently.
    """
    scores = replace(QUARTILE_SCORES, by=by).apply(metrics)
    if best_is_high:
        scores = scores.withColumns(
            {name: QUARTILES + 1 - col(name) for name in SCORE_SORT_KEYS}
        )
    return scores.withColumn("rfm_segment", concat_ws("", *SCORE_SORT_KEYS))


def assign_rfm_segments(scores: DataFrame) -> DataFrame:
    """Add each customer's ``segment_label``. Null scores are filled with 1.

    The rules treat 3 and 4 as good scores, so the labels are only accurate for scores computed
    with ``best_is_high``. On the default scale, which the exported segment report has always
    used, "Champions" are the least recent, least frequent and lowest-spending customers.
    """
    champions, loyal, potential, at_risk, lost = SEGMENTS
    recency, frequency, monetary = map(col, SCORE_SORT_KEYS)
    label = (
        when((recency >= 3) & (frequency >= 3) & (monetary >= 3), champions)
        .when((recency >= 3) & (frequency >= 2), loyal)
        .when(recency >= 3, potential)
        .when(frequency >= 3, at_risk)
        .otherwise(lost)
    )
    return scores.fillna(1, list(SCORE_SORT_KEYS)).withColumn("segment_label", label)


def sort_by_spend(customers: DataFrame) -> DataFrame:
    """Sort customers by descending spend, the order used in reports."""
    return customers.orderBy(order_by_measure_desc("monetary", "customerkey"))


def count_customers_by_segment(segments: DataFrame) -> DataFrame:
    """Count the customers in each non-empty segment, in display order."""
    counts = segments.groupBy(col("segment_label").alias("segment")).count()
    position = row_number().over(Window.orderBy(position_in_list(SEGMENTS, "segment")))
    return counts.select(
        "segment", position.alias("position"), col("count").alias("customer_count")
    ).orderBy("position")


def compute_regional_scores(
    warehouse: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Compute quartile scores within each region, so every region has its own top quartile."""
    regions = warehouse.table("dimcustomer").select("customerkey", "region")
    scores = rfm_scores(
        rfm_metrics(warehouse, as_of).join(regions, "customerkey"), by=["region"]
    )
    return scores.select(
        "customerkey",
        "region",
        "recency_days",
        "frequency",
        "monetary",
        *SCORE_SORT_KEYS,
    )


def compute_approximate_scores(metrics: DataFrame) -> DataFrame:
    """Compute scores (1 is best) from approximate quartile boundaries. Ties get the same score."""
    metrics = materialise(metrics)
    sort_values = {
        name: coalesce(expr(sort_key).cast("double"), lit(float("-inf")))
        for name, sort_key in SCORE_SORT_KEYS.items()
    }
    probabilities = [quartile / QUARTILES for quartile in range(1, QUARTILES)]
    boundary_exprs = (
        percentile_approx(value, probabilities, _PERCENTILE_ACCURACY).alias(name)
        for name, value in sort_values.items()
    )

    def compute_score(name: str) -> Column:
        return 1 + size(
            F.filter(f"cut_offs.{name}", lambda bound: bound < sort_values[name])
        )

    return (
        metrics.withColumn("cut_offs", metrics.agg(struct(*boundary_exprs)).scalar())
        .withColumns({name: compute_score(name) for name in sort_values})
        .drop("cut_offs")
    )
