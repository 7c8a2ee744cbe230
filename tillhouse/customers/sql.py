"""Reference DuckDB SQL that the tests compare the customer queries against."""

from tillhouse.reports.sql import FACTS_WITH_DATE, REVENUE, REVENUE_OR_ZERO


def build_scores_sql(
    metrics_sql: str, partition_by: str = "", best_is_high: bool = False
) -> str:
    """Build SQL that adds quartile scores to a customer metrics query."""
    sort_columns = {"r": "last_purchase", "f": "frequency", "m": "monetary"}
    score_exprs = ", ".join(f"""({"5 - " if best_is_high else ""}ntile(4) OVER (
            {partition_by} ORDER BY {measure} DESC NULLS FIRST, customerkey NULLS LAST
        ))::INT AS {prefix}_score""" for prefix, measure in sort_columns.items())
    segment_expr = "r_score::TEXT || f_score || m_score"
    return (
        f"SELECT *, {score_exprs}, {segment_expr} AS rfm_segment FROM ({metrics_sql})"
    )


def build_segments_sql(scores_sql: str) -> str:
    """Build SQL that adds the segment label to an RFM scores query."""
    return f"""
        SELECT *,
            CASE WHEN least(r_score, f_score, m_score) >= 3 THEN 'Champions'
                WHEN r_score >= 3 AND f_score >= 2 THEN 'Loyal Customers'
                WHEN r_score >= 3 THEN 'Potential Loyalists'
                WHEN f_score >= 3 THEN 'At Risk'
                ELSE 'Lost / Inactive' END AS segment_label
        FROM ({scores_sql})
    """


def _build_segments_as_of_sql(dates_sql: str) -> str:
    metrics_sql = f"""
        SELECT as_of, customerkey, {_MEASURES}
        FROM {FACTS_WITH_DATE} JOIN ({dates_sql}) days (as_of) ON fulldate <= as_of GROUP BY ALL
    """
    return build_segments_sql(
        build_scores_sql(metrics_sql, "PARTITION BY as_of", best_is_high=True)
    )


_MEASURES = (
    f"max(fulldate) AS last_purchase, count(*) AS frequency, {REVENUE} AS monetary"
)
_ORDER_BY_SPEND = "ORDER BY monetary DESC NULLS FIRST, customerkey"

RFM_METRICS = f"""
    SELECT customerkey, {_MEASURES}, (DATE '2019-01-01' - last_purchase)::INT AS recency_days
    FROM {FACTS_WITH_DATE} GROUP BY customerkey
"""

RFM_SCORES = f"{build_scores_sql(RFM_METRICS)} {_ORDER_BY_SPEND}"

RFM_SEGMENTS = f"{build_segments_sql(build_scores_sql(RFM_METRICS))} {_ORDER_BY_SPEND}"

RFM_SEGMENTS_BEST_HIGH = f"{build_segments_sql(build_scores_sql(RFM_METRICS, best_is_high=True))} {_ORDER_BY_SPEND}"

RFM_SEGMENT_COUNTS = f"""
    SELECT segment_label AS segment,
        (row_number() OVER (ORDER BY list_position(
            ['Champions', 'Loyal Customers', 'Potential Loyalists', 'At Risk', 'Lost / Inactive'],
            segment_label
        )))::INT AS position,
        count(*) AS customer_count
    FROM ({RFM_SEGMENTS}) GROUP BY segment_label ORDER BY position
"""

_REGIONAL_METRICS = f"FROM ({RFM_METRICS}) JOIN dimcustomer USING (customerkey)"
RFM_SCORES_BY_REGION = f"""
    SELECT customerkey, region, recency_days, frequency, monetary, r_score, f_score, m_score
    FROM ({build_scores_sql(_REGIONAL_METRICS, "PARTITION BY region")})
"""

RFM_SEGMENT_MIGRATION = f"""
    SELECT coalesce(earlier.segment_label, 'New') AS from_segment,
        later.segment_label AS to_segment,
        count(*) AS customer_count, coalesce(sum(spent), 0)::DECIMAL(28, 2) AS revenue
    FROM ({_build_segments_as_of_sql("SELECT DATE '2018-12-31'")}) later
    LEFT JOIN ({_build_segments_as_of_sql("SELECT DATE '2017-12-31'")}) earlier
        ON later.customerkey IS NOT DISTINCT FROM earlier.customerkey
    LEFT JOIN (
        SELECT customerkey, {REVENUE} AS spent FROM {FACTS_WITH_DATE} WHERE year(fulldate) = 2018 GROUP BY ALL
    ) spending ON later.customerkey IS NOT DISTINCT FROM spending.customerkey
    GROUP BY ALL
"""

_QUARTER_ENDS = f"""
    SELECT DISTINCT (date_trunc('quarter', fulldate) + INTERVAL 3 MONTH)::DATE - 1 FROM {FACTS_WITH_DATE}
"""
RFM_SEGMENT_HISTORY = f"""
    SELECT as_of AS quarter_end, segment_label, count(*) AS customer_count,
        coalesce(sum(monetary), 0)::DECIMAL(28, 2) AS monetary
    FROM ({_build_segments_as_of_sql(_QUARTER_ENDS)}) GROUP BY ALL
"""

RFM_SEGMENT_CATEGORY_REVENUE = f"""
    SELECT segment_label, category, count(DISTINCT [factsales.customerkey]) AS buyers,
        {REVENUE_OR_ZERO} AS revenue,
        100 * revenue::DOUBLE / nullif(sum({REVENUE_OR_ZERO}) OVER (PARTITION BY segment_label), 0)
            AS share_pct
    FROM {FACTS_WITH_DATE} JOIN dimproduct USING (productkey)
    JOIN ({RFM_SEGMENTS_BEST_HIGH}) segments
        ON factsales.customerkey IS NOT DISTINCT FROM segments.customerkey
    GROUP BY segment_label, category
"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH purchases AS (
        SELECT *, date_trunc('month', min(fulldate) OVER (PARTITION BY customerkey))::DATE
            AS cohort_month
        FROM {FACTS_WITH_DATE} WHERE customerkey IS NOT NULL
    ),
    sizes AS (
        SELECT cohort_month, count(DISTINCT customerkey) AS cohort_size FROM purchases GROUP BY ALL
    )
    SELECT cohort_month, date_diff('month', cohort_month, fulldate)::INT AS months_since,
        cohort_size, count(DISTINCT customerkey) AS active_customers,
        100 * active_customers / cohort_size AS retention_pct, {REVENUE_OR_ZERO} AS revenue
    FROM purchases JOIN sizes USING (cohort_month)
    GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMER_CUMULATIVE_SPEND = f"""
    SELECT saleskey, customerkey, fulldate, row_number() OVER account AS line_number,
        (sum(coalesce(totalsales, 0)) OVER account)::DECIMAL(28, 2) AS cumulative_spend,
        (fulldate - lag(fulldate) OVER account)::INT AS days_since_previous
    FROM {FACTS_WITH_DATE} WHERE customerkey IS NOT NULL
    WINDOW account AS (PARTITION BY customerkey ORDER BY fulldate, saleskey)
"""

# Ground truth for testing the churn and spend models.
SECOND_HALF_OUTCOMES = f"""
    SELECT customerkey,
        (DATE '2018-07-01' - max(fulldate) FILTER (fulldate < '2018-07-01'))::INT AS recency_days,
        NOT bool_or(fulldate BETWEEN '2018-07-01' AND '2018-12-31') AS lapsed,
        coalesce(sum(totalsales) FILTER (fulldate BETWEEN '2018-01-01' AND '2018-06-30'), 0)
            AS previous_spend,
        coalesce(sum(totalsales) FILTER (fulldate BETWEEN '2018-07-01' AND '2018-12-31'), 0)
            AS actual_spend
    FROM {FACTS_WITH_DATE} WHERE customerkey IS NOT NULL
    GROUP BY customerkey HAVING min(fulldate) < '2018-07-01'
"""
