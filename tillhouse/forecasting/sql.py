"""Series and forecasts stated in plain DuckDB SQL, for the tests to compare the queries with."""

from tillhouse.reports.sql import FACTS_WITH_DATE, FACTS_WITH_ALL_DIMENSIONS


def _build_series_sql(sales: str, by: str, grain: str) -> str:
    return f"""
        WITH sales AS (
            SELECT {by}, date_trunc('{grain}', fulldate)::DATE AS period_start, totalsales
            FROM {sales}
        ),
        calendar AS (
            SELECT {by}, unnest(generate_series(
                min(period_start), (SELECT max(period_start) FROM sales), INTERVAL 1 {grain}
            ))::DATE AS period_start, 0 AS totalsales
            FROM sales GROUP BY {by}
        )
        SELECT {by}, period_start,
            (row_number() OVER (PARTITION BY {by} ORDER BY period_start) - 1)::INT AS t,
            sum(totalsales)::DECIMAL(28, 2) AS revenue
        FROM (FROM sales UNION ALL FROM calendar)
        GROUP BY {by}, period_start
    """


def _snap_to_zero_sql(value: str) -> str:
    return f"if(abs({value}) < 1e-6, 0, {value})::DOUBLE"


_STEPS = "unnest(range(1, 13))::INT AS step"
_STEP_MONTH = "(last_month + INTERVAL (step) MONTH)::DATE AS period_start"
_PRODUCT_SALES = f"{FACTS_WITH_DATE} WHERE productkey IS NOT NULL"

MONTHLY_SALES_SERIES = _build_series_sql(
    f"{FACTS_WITH_ALL_DIMENSIONS} WHERE fulldate < '2019-01-01'",
    "state, subcategory",
    "month",
)

WEEKLY_PRODUCT_SERIES = _build_series_sql(
    f"{_PRODUCT_SALES} AND fulldate < '2018-12-31'", "productkey", "week"
)

DAILY_REVENUE_SPIKES = f"""
    SELECT subcategory, period_start AS fulldate, revenue,
        if(t >= 27, avg(revenue) OVER (PARTITION BY subcategory ORDER BY t ROWS 27 PRECEDING), NULL)
            AS mean_28d,
        if(t >= 49, quantile_disc(revenue, 0.5) OVER (
            PARTITION BY subcategory, t % 7 ORDER BY t ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ), NULL) AS usual_revenue,
        coalesce(usual_revenue > 0 AND revenue > 2 * usual_revenue, false) AS is_spike
    FROM ({_build_series_sql(f"{FACTS_WITH_DATE} JOIN dimproduct USING (productkey)", "subcategory", "day")})
"""

FORECAST_TREND_SEASONAL = f"""
    WITH fitted AS (
        SELECT *, max(t) OVER series AS last_t, max(period_start) OVER series AS last_month,
            if(last_t = 0, 0, regr_slope(revenue, t) OVER series) AS slope,
            avg(revenue) OVER series - slope * last_t / 2 AS intercept
        FROM ({MONTHLY_SALES_SERIES})
        WINDOW series AS (PARTITION BY state, subcategory)
    ),
    forecasts AS (
        SELECT state, subcategory, last_month, step,
            any_value(intercept + slope * (last_t + step)) + coalesce(
                avg(revenue - intercept - slope * t) FILTER (t % 12 = (last_t + step) % 12), 0
            ) AS forecast
        FROM (SELECT *, {_STEPS} FROM fitted) GROUP BY ALL
    )
    SELECT state, subcategory, {_STEP_MONTH}, step, {_snap_to_zero_sql("forecast")} AS forecast
    FROM forecasts
"""

FORECAST_SEASONAL_NAIVE = f"""
    SELECT productkey, {_STEP_MONTH}, step, y[if(len(y) >= 12, step - 13, -1)] AS forecast
    FROM (
        SELECT productkey, max(period_start) AS last_month, list(revenue ORDER BY t) AS y, {_STEPS}
        FROM ({_build_series_sql(f"{_PRODUCT_SALES} AND fulldate < '2019-01-01'", "productkey", "month")})
        GROUP BY productkey
    )
"""

FORECAST_BACKTEST = f"""
    WITH blocks AS (
        SELECT *, length - unnest([3, 6, 9, 12]) AS known
        FROM (
            SELECT *, count(*) OVER (PARTITION BY state, subcategory) AS length,
                lag(revenue, 12) OVER (PARTITION BY state, subcategory ORDER BY t) AS year_before
            FROM ({MONTHLY_SALES_SERIES})
        )
    ),
    fitted AS (
        SELECT *, regr_intercept(revenue, t) FILTER (t < known) OVER block
            + t * regr_slope(revenue, t) FILTER (t < known) OVER block AS on_line
        FROM blocks WHERE known >= 12
        WINDOW block AS (PARTITION BY state, subcategory, known)
    ),
    errors AS (
        SELECT state, subcategory, (year_before - revenue)::DOUBLE AS seasonal_naive,
            on_line - revenue + avg(revenue - on_line) FILTER (t < known)
                OVER (PARTITION BY state, subcategory, known, t % 12) AS trend_seasonal
        FROM fitted QUALIFY t BETWEEN known AND known + 2
    )
    SELECT state, subcategory, method, count(*)::INT AS months,
        {_snap_to_zero_sql("avg(abs(error))")} AS mae,
        {_snap_to_zero_sql("sqrt(avg(error * error))")} AS rmse,
        {_snap_to_zero_sql("avg(error)")} AS bias
    FROM errors UNPIVOT (error FOR method IN (seasonal_naive, trend_seasonal))
    GROUP BY ALL
"""

FORECAST_HOLT_WINTERS = f"""
    WITH RECURSIVE series AS (
        SELECT state, subcategory, max(period_start) AS last_month,
            list(revenue::DOUBLE ORDER BY t) AS y
        FROM ({MONTHLY_SALES_SERIES}) GROUP BY ALL HAVING count(*) >= 24
    ),
    smoothing AS (
        SELECT *, 12 AS seen, list_avg(y[1:12]) AS level,
            (list_avg(y[13:24]) - level) / 12 AS trend,
            [value - level FOR value IN y[1:12]] AS seasons
        FROM series
        UNION ALL
        SELECT state, subcategory, last_month, y, seen + 1, moved,
            0.05 * (moved - level) + 0.95 * trend,
            list_append(seasons, 0.2 * (y[seen + 1] - moved) + 0.8 * seasons[-12])
        FROM (
            SELECT *, 0.3 * (y[seen + 1] - seasons[-12]) + 0.7 * (level + trend) AS moved
            FROM smoothing WHERE seen < len(y)
        )
    )
    SELECT state, subcategory, {_STEP_MONTH}, step,
        {_snap_to_zero_sql("level + step * trend + seasons[step - 13]")} AS forecast
    FROM (SELECT *, {_STEPS} FROM smoothing WHERE seen = len(y))
"""

FORECAST_SPARSE_PRODUCTS = f"""
    SELECT productkey, count(*)::INT AS selling_weeks, sum(weight * revenue) AS sale_size,
        sum(weight * gap) AS gap_weeks, sale_size / gap_weeks AS weekly_forecast
    FROM (
        SELECT productkey, revenue, t - lag(t, 1, -1) OVER weeks AS gap,
            if(row_number() OVER weeks = 1, 1, 0.1)
                * pow(0.9, count(*) OVER (PARTITION BY productkey) - row_number() OVER weeks)
                AS weight
        FROM ({WEEKLY_PRODUCT_SERIES}) WHERE revenue > 0
        WINDOW weeks AS (PARTITION BY productkey ORDER BY t)
    )
    GROUP BY productkey
"""
