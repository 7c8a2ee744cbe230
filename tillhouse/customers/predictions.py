"""Customer churn and spend prediction.

To avoid data leakage, both models are trained on earlier cutoffs whose labels were already known
at the prediction cutoff. Facts on or after that cutoff only populate the actual outcome columns.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from tillhouse.customers.lifetime import get_purchases
from tillhouse.functions.dates import shift_months
from tillhouse.functions.money import total, sum_or_zero
from tillhouse.operators.regression import fit_linear, fit_logistic
from tillhouse.sources.scratch import materialise
from tillhouse.warehouse.star import Warehouse

# Added to a customer's active days so that a single visit does not imply one visit per day.
_VISIT_RATE_SMOOTHING_DAYS = 90
# Number of visits at which a customer's spend per visit and the overall mean have equal weight.
_SHRINKAGE_PRIOR_VISITS = 30


def predict_churn(
    warehouse: Warehouse, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Predict each existing customer's probability of making no purchase within the horizon."""
    histories_df = _build_customer_histories(
        warehouse,
        cutoff,
        horizon_months,
        [horizon_months * lag for lag in (1, 2, 3, 4)],
    )
    train_df = histories_df.filter(col("origin") < cutoff)
    is_churned = col("next_visits") == 0
    features = [
        log1p(col("recency_days") / 30),
        log(_visit_rate()),
        log("visits"),
        log1p("recent_visits"),
        log1p("year_visits"),
        log1p(_missed_visits()),
        least(_missed_visits(), lit(10.0)),
    ]
    probability = (
        lit(0.5) if train_df.isEmpty() else fit_logistic(train_df, features, is_churned)
    )
    return histories_df.filter(col("origin") == cutoff).select(
        "customerkey",
        "recency_days",
        is_churned.alias("lapsed"),
        probability.alias("lapse_probability"),
    )


def predict_spend(
    warehouse: Warehouse, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Predict each existing customer's spend over the horizon as visits times spend per visit.

    The visit model is trained on the same months of two prior years to capture seasonality.
    """
    years_back = -(-horizon_months // 12)
    histories_df = _build_customer_histories(
        warehouse, cutoff, horizon_months, [12 * years_back, 12 * (years_back + 1)]
    )
    train_df = histories_df.filter(col("origin") < cutoff)
    scoring_df = histories_df.filter(col("origin") == cutoff)

    # Sigmoid that decays from 1 to 0, with its midpoint at three missed visits.
    activity_score = 1 / (1 + exp(_missed_visits() - 3))
    recency_score = activity_score * exp(-col("recency_days") / 180)
    baseline_visits = _visit_rate() * 30 * horizon_months
    predicted_visits = baseline_visits * activity_score
    if not train_df.isEmpty():
        features = [
            baseline_visits * activity_score,
            baseline_visits * recency_score,
            sqrt(baseline_visits) * activity_score,
            recency_score,
            col("recent_visits"),
            col("year_visits") * activity_score,
        ]
        predicted_visits = fit_linear(
            train_df, features, col("next_visits"), weight=1 / (1 + predicted_visits)
        )

    mean_spend_per_visit = scoring_df.agg(
        avg(col("spend") / col("visits")).cast("double")
    ).scalar()
    spend_per_visit = (
        col("spend") + _SHRINKAGE_PRIOR_VISITS * mean_spend_per_visit
    ) / (col("visits") + _SHRINKAGE_PRIOR_VISITS)
    predicted_spend = greatest(predicted_visits, lit(0.0)) * greatest(
        spend_per_visit, lit(0.0)
    )
    return scoring_df.select(
        "customerkey",
        col("recent_spend").alias("previous_spend"),
        col("next_spend").alias("actual_spend"),
        F.round(predicted_spend, 2).alias("predicted_spend"),
    )


def _build_customer_histories(
    warehouse: Warehouse, cutoff: date, horizon_months: int, lag_months: Sequence[int]
) -> DataFrame:
    """Build point-in-time features and labels per customer at the cutoff and at earlier origins.

    A visit is a day with a purchase. Order lines are aggregated to visits first, so the number of
    calendar days bounds the row count of even the most active customer.
    """
    origins = [cutoff, *(shift_months(cutoff, -lag) for lag in lag_months)]
    visit_date = col("fulldate")
    origin = col("origin")
    spend = col("spend")
    is_past = visit_date < origin
    is_recent = is_past & (visit_date >= add_months(origin, -horizon_months))
    visits_df = (
        get_purchases(warehouse)
        .groupBy("customerkey", "fulldate")
        .agg(total("totalsales").alias("spend"))
        .repartition("customerkey")
        .withColumn("origin", explode(lit(origins)))
        .filter(visit_date < add_months(origin, horizon_months))
    )
    histories_df = visits_df.groupBy("customerkey", "origin").agg(
        datediff(origin, F.max(when(is_past, visit_date))).alias("recency_days"),
        datediff(F.max(when(is_past, visit_date)), F.min(visit_date)).alias(
            "active_days"
        ),
        count_if(is_past).alias("visits"),
        count_if(is_recent).alias("recent_visits"),
        count_if(is_past & (visit_date >= add_months(origin, -12))).alias(
            "year_visits"
        ),
        count_if(~is_past).alias("next_visits"),
        sum_or_zero(when(is_past, spend)).alias("spend"),
        sum_or_zero(when(is_recent, spend)).alias("recent_spend"),
        sum_or_zero(when(~is_past, spend)).alias("next_spend"),
    )
    return materialise(histories_df.filter(col("visits") > 0))


def _visit_rate() -> Column:
    return col("visits") / (col("active_days") + _VISIT_RATE_SMOOTHING_DAYS)


def _missed_visits() -> Column:
    """Return the expected number of visits since the last one, at the customer's usual rate."""
    return _visit_rate() * col("recency_days")
