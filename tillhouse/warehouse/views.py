"""Catalog views over a persisted warehouse, for the analysis job and for SQL clients.

The views store only SQL text and list the table directories on every query, so subsequent loads
are visible in every session without a refresh.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.customers.rfm import QUARTILE_SCORES, SCORE_SORT_KEYS
from tillhouse.functions.money import growth_pct_sql
from tillhouse.schemas import STAR_TABLE_SCHEMAS
from tillhouse.sources.files import qualify_path

MOM_REVENUE = "vw_mom_revenue"
CUMULATIVE_REVENUE = "vw_cumulative_revenue"
RFM_SEGMENTS = "vw_rfm_segments"


def publish_views(
    spark: SparkSession,
    database: str,
    table_paths: Mapping[str, str],
    start_year: int | None = None,
    as_of: date | None = None,
) -> None:
    """Create or replace the month-over-month growth, cumulative revenue and RFM views.

    Args:
        table_paths: paths to the ``factsales`` and ``dimdate`` Parquet tables, keyed by name.
        start_year: the growth view filters out earlier years before comparing months.
        as_of: reference date for recency; defaults to the current date at query time.
    """
    facts, dates = (
        _parquet_source_sql(spark, table_paths[name])
        for name in ("factsales", "dimdate")
    )
    # Broadcast the date dimension (always small: one row per day) to avoid skew on the join key.
    facts_with_dates = (
        f"{facts} JOIN (SELECT /*+ BROADCAST */ * FROM {dates}) USING (datekey)"
    )
    views = {
        MOM_REVENUE: _mom_revenue_sql(facts_with_dates, start_year),
        CUMULATIVE_REVENUE: _cumulative_revenue_sql(facts_with_dates),
        RFM_SEGMENTS: _rfm_scores_sql(facts_with_dates, as_of),
    }
    _create_views(spark, database, views)


def publish_tables(
    spark: SparkSession, database: str, table_paths: Mapping[str, str]
) -> None:
    """Register the four star schema tables as catalog views for ad hoc SQL queries."""
    views = {
        name: f"SELECT {', '.join(schema.names)} FROM {_parquet_source_sql(spark, table_paths[name])}"
        for name, schema in STAR_TABLE_SCHEMAS.items()
    }
    _create_views(spark, database, views)


def are_views_published(spark: SparkSession, database: str) -> bool:
    """Return whether all three analysis views exist in the session's catalog."""
    names = MOM_REVENUE, CUMULATIVE_REVENUE, RFM_SEGMENTS
    return all(
        spark.catalog.tableExists(f"{_quote_identifier(database)}.{name}")
        for name in names
    )


def read_view(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Return a published view as a DataFrame over the current data."""
    return spark.table(f"{_quote_identifier(database)}.{name}")


def _create_views(spark: SparkSession, database: str, views: Mapping[str, str]) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, query in views.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS {query}"
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _parquet_source_sql(spark: SparkSession, path: str) -> str:
    return f"parquet.{_quote_identifier(qualify_path(spark, path))}"


def _mom_revenue_sql(facts_with_dates: str, start_year: int | None) -> str:
    return f"""
        SELECT *, {growth_pct_sql("revenue", "prev_month_revenue")} AS mom_growth_pct
        FROM (
            SELECT year, monthofyear, monthname, sum(totalsales) AS revenue,
                lag(sum(totalsales)) OVER (ORDER BY year, monthofyear, monthname)
                    AS prev_month_revenue
            FROM {facts_with_dates}
            {"" if start_year is None else f"WHERE year >= {start_year:d}"}
            GROUP BY year, monthofyear, monthname
        )
    """


def _cumulative_revenue_sql(facts_with_dates: str) -> str:
    return f"""
        SELECT fulldate, sum(totalsales) AS daily_revenue,
            CAST(sum(sum(totalsales)) OVER (ORDER BY fulldate) AS DECIMAL(28, 2))
                AS cumulative_revenue
        FROM {facts_with_dates}
        GROUP BY fulldate
    """


def _rfm_scores_sql(facts_with_dates: str, as_of: date | None) -> str:
    as_of_sql = "current_date()" if as_of is None else f"DATE '{as_of.isoformat()}'"
    # A view cannot cache the customers CTE across scoring passes. Distributing by every column makes
    # the shuffle identical in each pass, so Spark reuses the exchange and scans the facts only once.
    return f"""
        WITH customers AS (
            SELECT customerkey, max(fulldate) AS last_purchase, count(*) AS frequency,
                sum(totalsales) AS monetary, datediff({as_of_sql}, max(fulldate)) AS recency_days
            FROM {facts_with_dates}
            GROUP BY customerkey
            DISTRIBUTE BY xxhash64(customerkey, last_purchase, frequency, monetary, recency_days)
        )
        SELECT *, concat_ws('', {", ".join(SCORE_SORT_KEYS)}) AS rfm_segment
        FROM ({QUARTILE_SCORES.sql("customers", groups=1)})
    """
