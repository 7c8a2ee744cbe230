"""DuckDB reference queries that the tests use to verify the output of the Spark jobs."""

from tillhouse.customers.sql import build_segments_sql, build_scores_sql
from tillhouse.quality.sql import (
    IS_VALID_AMOUNT,
    PARSED_AMOUNT,
    PARSED_DATE,
    TYPED_ROWS,
    VALID_LINES,
)
from tillhouse.reports.sql import (
    FACTS_WITH_CUSTOMER,
    FACTS_WITH_PRODUCT,
    FACTS_WITH_DATE,
)
from tillhouse.warehouse.sql import (
    FIRST_CUSTOMER_LINES,
    FIRST_PRODUCT_LINES,
    DEDUPLICATED_DIMENSION_JOINS,
)

EXTRACT_LOAD_REPORTS = f"""
    WITH lines AS (
        SELECT order_id, amount, unnest([
            ['by_category', p.category],
            ['by_region', c.region],
            ['monthly_trend', strftime(day, '%Y-%m')],
            ['top_customers', c.customername, c.segment, c.region],
            ['top_products', p.productname, p.category, p.subcategory]
        ]) AS labels
        FROM {VALID_LINES}
        JOIN {FIRST_CUSTOMER_LINES} c ON customer_id IS NOT DISTINCT FROM customerid
        JOIN {FIRST_PRODUCT_LINES} p ON product_id IS NOT DISTINCT FROM productid
    ),
    totals AS (
        SELECT labels[1] AS report, labels[2] AS label_1, labels[3] AS label_2,
            labels[4] AS label_3, sum(amount)::DECIMAL(28, 2) AS revenue,
            if(report IN ('by_category', 'by_region'), count(order_id), NULL) AS total_orders
        FROM lines GROUP BY labels
    )
    SELECT report,
        (row_number() OVER (
            PARTITION BY report
            ORDER BY if(report = 'monthly_trend', 0, revenue) DESC NULLS FIRST,
                label_1, label_2, label_3
        ))::INT AS position,
        * EXCLUDE (report)
    FROM totals
    QUALIFY position <= 10 OR report NOT IN ('top_customers', 'top_products')
"""

FULL_RELOAD_AUDIT = f"""
    WITH lines AS {VALID_LINES}
    SELECT 'extracted' AS table_name, NULL::BIGINT AS rows_before, count(*) AS row_count
    FROM raw_sales
    UNION ALL
    SELECT 'rejected', NULL, (SELECT count(*) FROM raw_sales) - count(*) FROM lines
    UNION ALL
    SELECT 'factsales', (SELECT count(*) FROM factsales), count(*) FROM lines
    UNION ALL
    SELECT 'dimdate', (SELECT count(*) FROM dimdate), count(DISTINCT day) FROM lines
    UNION ALL
    SELECT 'dimcustomer', (SELECT count(*) FROM dimcustomer), count(DISTINCT [customer_id])
    FROM lines
    UNION ALL
    SELECT 'dimproduct', (SELECT count(*) FROM dimproduct), count(DISTINCT [product_id]) FROM lines
"""

# Existing dimension members are identified by surrogate key, new ones by business ID.
MONTHS_AFTER_INCREMENTAL_LOAD = f"""
    SELECT date_trunc('month', fulldate)::DATE AS period_start, count(*) AS line_count,
        sum(totalsales)::DECIMAL(28, 2) AS revenue, count(DISTINCT customer) AS customers,
        count(DISTINCT product) AS products
    FROM (
        SELECT fulldate, totalsales, 'key ' || customerkey AS customer,
            'key ' || productkey AS product
        FROM {FACTS_WITH_DATE}
        UNION ALL
        SELECT day, amount, coalesce('key ' || customerkey, 'id ' || customer_id, 'no id'),
            coalesce('key ' || productkey, 'id ' || product_id, 'no id')
        FROM {VALID_LINES}
        {DEDUPLICATED_DIMENSION_JOINS}
    )
    GROUP BY ALL
"""

_ANALYSIS_REPORTS = {
    "report_revenue_by_category": (FACTS_WITH_PRODUCT, "[category]"),
    "report_by_region": (FACTS_WITH_CUSTOMER, "[region]"),
    "report_monthly_trend": (FACTS_WITH_DATE, "(year, monthofyear, monthname)"),
    "report_mom_revenue": (
        f"{FACTS_WITH_DATE} WHERE year >= 2016",
        "(year, monthofyear, monthname)",
    ),
    "report_cumulative_revenue": (FACTS_WITH_DATE, "fulldate"),
    "report_rfm_segments": (FACTS_WITH_DATE, "[customerkey]"),
}
ANALYSIS_EXPORT_TOTALS = " UNION ALL ".join(f"""
    SELECT '{report}' AS report, count(DISTINCT {group_key}) AS row_count,
        coalesce(sum(totalsales), 0)::DOUBLE AS total_revenue
    FROM {facts}
    """ for report, (facts, group_key) in _ANALYSIS_REPORTS.items())

FLAT_SALES = """
    SELECT saleskey, nullif(orderid, '') AS orderid, fulldate, year,
        nullif(customername, '') AS customername, nullif(segment, '') AS segment,
        nullif(region, '') AS region, nullif(productname, '') AS productname,
        nullif(category, '') AS category, nullif(subcategory, '') AS subcategory, totalsales
    FROM factsales
    LEFT JOIN dimdate USING (datekey)
    LEFT JOIN dimcustomer USING (customerkey)
    LEFT JOIN dimproduct USING (productkey)
"""

_EXTRACT_CUSTOMER_METRICS = f"""
    SELECT min(row_id) AS customerkey, max(day) AS last_purchase, count(*) AS frequency,
        sum(amount) AS monetary
    FROM {VALID_LINES} GROUP BY customer_id
"""
REFRESHED_SEGMENTS = f"""
    SELECT segment_label, count(*) AS customer_count, sum(frequency)::BIGINT AS line_count,
        sum(monetary)::DECIMAL(28, 2) AS revenue
    FROM ({build_segments_sql(build_scores_sql(_EXTRACT_CUSTOMER_METRICS))}) GROUP BY segment_label
"""

EXTRACT_CHARTS = f"""
    WITH lines AS (
        SELECT day, amount, c.region, p.category
        FROM {VALID_LINES}
        JOIN {FIRST_CUSTOMER_LINES} c ON customer_id IS NOT DISTINCT FROM customerid
        JOIN {FIRST_PRODUCT_LINES} p ON product_id IS NOT DISTINCT FROM productid
    ), months AS (
        SELECT date_trunc('month', day) AS month, coalesce(sum(amount), 0) AS revenue
        FROM lines GROUP BY ALL
    )
    SELECT chart, x, coalesce(y, 0)::DOUBLE AS y FROM (
        SELECT 'category' AS chart, category AS x, sum(amount) AS y FROM lines GROUP BY category
        UNION ALL SELECT 'region', region, sum(amount) FROM lines GROUP BY region
        UNION ALL SELECT 'monthly', strftime(month, '%Y-%m'), revenue FROM months
        UNION ALL SELECT 'cumulative_revenue', day::TEXT, sum(sum(amount)) OVER (ORDER BY day)
        FROM lines GROUP BY day
        UNION ALL SELECT 'mom_growth', monthname(month), avg(revenue)
        FROM months WHERE year(month) >= 2016 GROUP BY monthname(month)
        UNION ALL SELECT 'rfm_segments', segment_label, customer_count FROM ({REFRESHED_SEGMENTS})
    )
"""

DAYS_AROUND_REPLAY = f"""
    WITH repairs AS (
        SELECT row_id, {PARSED_DATE} AS new_day, {PARSED_AMOUNT} AS new_amount
        FROM sales_repairs WHERE new_day IS NOT NULL AND {IS_VALID_AMOUNT}
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY repair_id) = 1
    ), extracted AS (
        SELECT *, day IS NOT NULL AND good_amount AS was_valid,
            was_valid OR new_day IS NOT NULL AS is_valid, exported_at >= '2020-07-01' AS is_strict
        FROM {TYPED_ROWS} LEFT JOIN repairs USING (row_id)
    ), lines AS (
        SELECT if(was_valid, day, new_day) AS fulldate, if(was_valid, amount, new_amount) AS amount,
            if(is_strict, bool_and(was_valid) OVER export_day, was_valid) AS was_in,
            if(is_strict, bool_and(is_valid) OVER export_day, is_valid) AS is_in
        FROM extracted WINDOW export_day AS (PARTITION BY exported_at::DATE)
        UNION ALL SELECT fulldate, totalsales, true, true FROM {FACTS_WITH_DATE}
    )
    SELECT fulldate, count(*) FILTER (was_in) AS lines_before, count(*) AS lines_after,
        sum(amount)::DECIMAL(28, 2) AS revenue
    FROM lines WHERE is_in GROUP BY fulldate
    UNION ALL SELECT NULL, count(*) FILTER (NOT was_in), count(*) FILTER (NOT is_in), NULL
    FROM lines
"""
