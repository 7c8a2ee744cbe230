"""The revenue reports stated in plain DuckDB SQL, for the tests to compare the queries with."""

FACTS_WITH_DATE = "factsales JOIN dimdate USING (datekey)"
FACTS_WITH_CUSTOMER = "factsales JOIN dimcustomer USING (customerkey)"
FACTS_WITH_PRODUCT = "factsales JOIN dimproduct USING (productkey)"
FACTS_WITH_ALL_DIMENSIONS = f"{FACTS_WITH_DATE} JOIN dimcustomer USING (customerkey) JOIN dimproduct USING (productkey)"
REVENUE = "sum(totalsales)::DECIMAL(28, 2)"
REVENUE_OR_ZERO = "coalesce(sum(totalsales), 0)::DECIMAL(28, 2)"


def _growth_pct_sql(current: str, previous: str) -> str:
    """Growth in percent from whole cents, because DuckDB divides decimals as floats."""
    change = f"(({current} - {previous}) * 100)::HUGEINT"
    base = f"({previous} * 100)::HUGEINT"
    hundredths = f"(20000 * abs({change}) + abs({base})) // nullif(2 * abs({base}), 0)"
    signed = f"sign({change}) * sign({base}) * ({hundredths})"
    return f"(({signed})::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)"


def _monthly_growth_sql(condition: str) -> str:
    return f"""
        SELECT *, {_growth_pct_sql("revenue", "prev_month_revenue")} AS mom_growth_pct
        FROM (
            SELECT year, monthofyear, monthname, {REVENUE} AS revenue,
                lag({REVENUE}) OVER (ORDER BY year, monthofyear, monthname) AS prev_month_revenue
            FROM {FACTS_WITH_DATE} WHERE {condition} GROUP BY year, monthofyear, monthname
        )
        ORDER BY year, monthofyear, monthname
    """


REVENUE_BY_CATEGORY = f"""
    SELECT category, {REVENUE} AS total_revenue, sum(totalprofit)::DECIMAL(28, 2) AS total_profit,
        count(*) AS total_orders
    FROM {FACTS_WITH_PRODUCT} GROUP BY ALL
    ORDER BY total_revenue DESC NULLS FIRST, category
"""

REVENUE_BY_REGION = f"""
    SELECT region, {REVENUE} AS total_revenue, count(orderid) AS total_orders
    FROM {FACTS_WITH_CUSTOMER} GROUP BY ALL
    ORDER BY total_revenue DESC NULLS FIRST, region
"""

TOP_CUSTOMERS = f"""
    SELECT customername, segment, region, {REVENUE} AS total_spent
    FROM {FACTS_WITH_CUSTOMER} GROUP BY ALL
    ORDER BY total_spent DESC NULLS FIRST, customername, segment, region LIMIT 10
"""

TOP_PRODUCTS = f"""
    SELECT productname, category, subcategory, {REVENUE} AS total_revenue
    FROM {FACTS_WITH_PRODUCT} GROUP BY ALL
    ORDER BY total_revenue DESC NULLS FIRST, productname, category, subcategory LIMIT 10
"""

TOP_PRODUCTS_BY_REGION = f"""
    SELECT region, year,
        (row_number() OVER (
            PARTITION BY region, year
            ORDER BY sum(totalsales) DESC, productname, category, subcategory
        ))::INT AS position,
        productname, category, subcategory, {REVENUE} AS total_revenue
    FROM {FACTS_WITH_ALL_DIMENSIONS} WHERE totalsales IS NOT NULL
    GROUP BY region, year, productname, category, subcategory
    QUALIFY position <= 10
"""

_SHARE_PCT = "100 * sum(totalsales)::DOUBLE / nullif(sum(sum(totalsales)) OVER (), 0)"

CATEGORY_CONTRIBUTION = f"""
    SELECT category, subcategory, {REVENUE} AS total_revenue, {_SHARE_PCT} AS share_pct
    FROM {FACTS_WITH_PRODUCT} GROUP BY category, subcategory
"""

REGION_CONTRIBUTION = f"""
    SELECT region, {REVENUE} AS total_revenue, {_SHARE_PCT} AS share_pct,
        if(total_revenue IS NULL, NULL, rank() OVER (ORDER BY sum(totalsales) DESC))::INT
            AS revenue_rank
    FROM {FACTS_WITH_CUSTOMER} GROUP BY region
"""

PRODUCT_REVENUE_CONCENTRATION = f"""
    SELECT * EXCLUDE (overall), 100 * cumulative_revenue::DOUBLE / overall AS cumulative_share_pct,
        CASE WHEN cumulative_revenue - revenue < 0.80 * overall THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * overall THEN 'B' ELSE 'C' END AS tier
    FROM (
        SELECT productkey, {REVENUE} AS revenue, row_number() OVER best_first AS position,
            (sum({REVENUE}) OVER best_first)::DECIMAL(28, 2) AS cumulative_revenue,
            sum({REVENUE}) OVER () AS overall
        FROM factsales WHERE productkey IS NOT NULL GROUP BY productkey HAVING revenue > 0
        WINDOW best_first AS (ORDER BY sum(totalsales) DESC, productkey)
    )
"""

WEEKDAY_REVENUE = f"""
    SELECT segment, dayofweek, isweekend, count(*) AS line_count, {REVENUE_OR_ZERO} AS revenue,
        trading_days, revenue::DOUBLE / trading_days AS revenue_per_day
    FROM {FACTS_WITH_CUSTOMER} JOIN (
        SELECT *, count(*) OVER (PARTITION BY dayofweek, isweekend) AS trading_days FROM dimdate
    ) USING (datekey)
    GROUP BY segment, dayofweek, isweekend, trading_days
"""

MONTHLY_TREND = f"""
    SELECT year, monthofyear, monthname, {REVENUE_OR_ZERO}::DOUBLE AS monthly_revenue,
        printf('%04d-%02d', year, monthofyear) AS period
    FROM {FACTS_WITH_DATE} GROUP BY ALL ORDER BY ALL
"""

MOM_GROWTH = _monthly_growth_sql("true")

MOM_REPORT = f"""
    SELECT year, monthofyear, monthname, coalesce(revenue, 0)::DOUBLE AS revenue,
        prev_month_revenue::DOUBLE AS prev_month_revenue,
        coalesce(mom_growth_pct, 0)::DOUBLE AS mom_growth_pct
    FROM ({_monthly_growth_sql("year >= 2016")}) ORDER BY ALL
"""

SEASONALITY = f"""
    SELECT monthofyear, monthname, avg(revenue) AS revenue, median(mom_growth_pct) AS mom_growth_pct
    FROM ({MOM_REPORT}) GROUP BY ALL ORDER BY ALL
"""

CUMULATIVE_REVENUE = f"""
    SELECT *, (sum(daily_revenue) OVER (ORDER BY fulldate))::DECIMAL(28, 2) AS cumulative_revenue
    FROM (SELECT fulldate, {REVENUE} AS daily_revenue FROM {FACTS_WITH_DATE} GROUP BY ALL)
    ORDER BY ALL
"""

PRODUCT_MOM_GROWTH = f"""
    SELECT *, {_growth_pct_sql("revenue", "prev_revenue")} AS growth_pct
    FROM (
        SELECT *, lag(period_start) OVER months AS prev_period_start,
            lag(revenue) OVER months AS prev_revenue
        FROM (
            SELECT productkey, date_trunc('month', fulldate)::DATE AS period_start,
                {REVENUE} AS revenue
            FROM {FACTS_WITH_DATE} WHERE productkey IS NOT NULL GROUP BY ALL
        )
        WINDOW months AS (PARTITION BY productkey ORDER BY period_start)
    )
"""

STATE_YOY_GROWTH = f"""
    WITH quarters AS (
        SELECT region, state, year, quarter, {REVENUE} AS revenue
        FROM {FACTS_WITH_DATE} JOIN dimcustomer USING (customerkey) GROUP BY ALL
    )
    SELECT this.*, earlier.revenue AS prior_revenue,
        {_growth_pct_sql("this.revenue", "earlier.revenue")} AS yoy_growth_pct
    FROM quarters this LEFT JOIN quarters earlier
        ON this.region IS NOT DISTINCT FROM earlier.region
        AND this.state IS NOT DISTINCT FROM earlier.state
        AND this.quarter = earlier.quarter AND this.year = earlier.year + 1
"""

REVENUE_CUBE = f"""
    SELECT grouping(year, region, segment, category)::INT AS level, year, region, segment, category,
        {REVENUE} AS revenue, count(*) AS line_count, count(DISTINCT orderid) AS order_count
    FROM {FACTS_WITH_ALL_DIMENSIONS}
    GROUP BY CUBE (year, region, segment, category)
    HAVING line_count > 0
"""

ORDER_VALUE_SUMMARY = f"""
    SELECT date_trunc('month', fulldate)::DATE AS period_start, segment, count(*) AS order_count,
        sum(lines)::BIGINT AS line_count, avg(value) AS mean_value,
        median((value * 100)::DOUBLE) / 100 AS median_value, max(value) AS max_value
    FROM (
        SELECT orderid, customerkey, fulldate, segment, count(*) AS lines,
            {REVENUE_OR_ZERO} AS value
        FROM {FACTS_WITH_DATE} JOIN dimcustomer USING (customerkey) WHERE orderid IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
"""

CHART_BAR_LABELS = f"""
    WITH bars AS (
        SELECT 'category' AS chart, category AS name, {REVENUE} AS amount, count(*) AS lines
        FROM {FACTS_WITH_PRODUCT} GROUP BY category
        UNION ALL
        SELECT 'region', region, {REVENUE}, NULL FROM {FACTS_WITH_CUSTOMER} GROUP BY region
    ),
    whole AS (
        SELECT *, (abs(coalesce(amount, 0)) * 100)::HUGEINT AS cents,
            ((cents + 49 + cents // 100 % 2) // 100)::BIGINT AS dollars
        FROM bars
    )
    SELECT chart,
        (row_number() OVER (PARTITION BY chart ORDER BY amount DESC NULLS FIRST, name))::INT
            AS position,
        name, coalesce(amount, 0)::DOUBLE AS revenue,
        if(amount < 0, '$-', '$') || format('{{:,}}', dollars) AS revenue_label,
        format('{{:,}} orders', lines) AS count_label
    FROM whole ORDER BY chart, position
"""

EXACT_MONTHLY_BUYERS = f"""
    SELECT date_trunc('month', fulldate)::DATE AS period_start, category, count(*) AS line_count,
        {REVENUE} AS revenue, count(DISTINCT customerkey) AS buyers,
        count(DISTINCT orderid) AS order_count
    FROM {FACTS_WITH_DATE} JOIN dimproduct USING (productkey) GROUP BY ALL
"""

EXACT_ROLLING_ACTIVE_CUSTOMERS = f"""
    SELECT fulldate, count(DISTINCT customerkey) FILTER (fulldate - day < 30) AS active_30d,
        count(DISTINCT customerkey) FILTER (fulldate - day < 90) AS active_90d,
        count(DISTINCT customerkey) AS active_365d
    FROM dimdate LEFT JOIN (SELECT DISTINCT fulldate AS day, customerkey FROM {FACTS_WITH_DATE})
        ON day BETWEEN fulldate - 364 AND fulldate
    GROUP BY fulldate
"""

PRODUCT_PAIRS = """
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY productkey) AS orders
        FROM (SELECT DISTINCT orderid, productkey FROM factsales)
        WHERE orderid IS NOT NULL AND productkey IS NOT NULL
    )
    SELECT *, pair_orders / orders_a AS confidence_a, pair_orders / orders_b AS confidence_b,
        pair_orders * (SELECT count(DISTINCT orderid) FROM items) / (orders_a * orders_b) AS lift
    FROM (
        SELECT a.productkey AS product_a, b.productkey AS product_b, count(*) AS pair_orders,
            a.orders AS orders_a, b.orders AS orders_b
        FROM items a JOIN items b USING (orderid) WHERE a.productkey < b.productkey GROUP BY ALL
    )
    WHERE pair_orders >= 3
"""
