"""Load jobs: load extracts into the star schema and build the five post-load reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number

from tillhouse.execution import run_concurrently
from tillhouse.functions.labels import period_label
from tillhouse.functions.ordering import order_by_measure_desc
from tillhouse.quality.quarantine import Quarantine
from tillhouse.quality.validation import Screened
from tillhouse.reports import revenue, trends
from tillhouse.sources.csv_extracts import Dialect, read_csv_extracts
from tillhouse.sources.csv_reports import export_reports
from tillhouse.warehouse.incremental import append_lines
from tillhouse.warehouse.saved import SavedWarehouse, table_summary
from tillhouse.warehouse.star import Warehouse

Reports = dict[str, DataFrame]


class RejectedInputError(ValueError):
    """Raised when a load rejects its input. The warehouse is left unchanged."""


def full_load(
    extract: Screened,
    store: SavedWarehouse,
    strict: bool = False,
    allow_empty: bool = False,
) -> None:
    """Overwrite the warehouse with an extract's valid lines and quarantine the rest.

    Args:
        strict: load nothing and raise :class:`RejectedInputError` if any record is rejected.
        allow_empty: allow a fully rejected extract to truncate a non-empty warehouse. This usually
            indicates a bad source delivery, so by default it raises the same error.
    """
    quarantine = Quarantine(store.spark, store.root)
    quarantine.replace(extract)

    def has_rejects() -> bool:
        return not all(quarantine.read(table).isEmpty() for table in extract.rejects())

    if strict and has_rejects():
        raise RejectedInputError(
            f"Part of the extract is invalid; see {quarantine.folder}"
        )
    prevent_truncation = not allow_empty and not store.read().facts.isEmpty()
    if prevent_truncation and extract.lines.isEmpty() and has_rejects():
        raise RejectedInputError(
            f"The extract has no valid line; see {quarantine.folder}"
        )
    store.reload(extract.lines)


def incremental_load(extract: Screened, store: SavedWarehouse, batch: str) -> None:
    """Append an extract to the existing warehouse, exactly once per batch name."""
    quarantine = Quarantine(store.spark, store.root)
    run_concurrently(
        store.spark,
        [
            lambda: quarantine.append(extract, batch),
            lambda: append_lines(store, extract.lines, batch),
        ],
    )


def load_reports(warehouse: Warehouse) -> Reports:
    """Return the post-load reports keyed by file name, with exact amounts."""
    warehouse = warehouse.with_stored_totals()
    categories_df = revenue.revenue_by_category(warehouse, with_order_id_only=True)
    monthly_df = trends.monthly_revenue(warehouse).select(
        "year", "monthname", "monthofyear", "monthly_revenue"
    )
    return {
        "report_revenue_by_category": categories_df.drop("total_profit"),
        "report_by_region": revenue.revenue_by_region(warehouse),
        "report_monthly_trend": monthly_df,
        "report_top_customers": revenue.top_customers(warehouse),
        "report_top_products": revenue.top_products(warehouse),
    }


def run_load(
    extract: Screened,
    store: SavedWarehouse,
    out_dir: str,
    strict: bool = False,
    allow_empty: bool = False,
) -> Reports:
    """Run a full load, export the five reports as CSV and return them."""
    full_load(extract, store, strict, allow_empty)
    reports = load_reports(store.read())
    export_reports(reports, out_dir)
    return reports


def run_csv_load(
    input_dir: str,
    store: SavedWarehouse,
    out_dir: str,
    dialect: Dialect = Dialect(),
    strict: bool = False,
) -> Reports:
    """Run a full load from a directory of CSV extracts and export the reports."""
    return run_load(
        read_csv_extracts(store.spark, input_dir, dialect), store, out_dir, strict
    )


def build_report_overview(reports: Reports) -> DataFrame:
    """Union the five load reports, giving each row its position and up to three labels."""

    def build_section(
        name: str,
        df: DataFrame,
        labels: Sequence[str],
        measure: str,
        order_by: Sequence = (),
    ) -> DataFrame:
        position = row_number().over(
            Window.orderBy(*(order_by or order_by_measure_desc(measure, *labels)))
        )
        label_cols = [*map(col, labels), lit(None), lit(None)][:3]
        total_orders = (
            col("total_orders") if "total_orders" in df.columns else lit(None)
        )
        return df.select(
            lit(name).alias("report"),
            position.alias("position"),
            *(
                column.cast("string").alias(f"label_{i}")
                for i, column in enumerate(label_cols, 1)
            ),
            col(measure).alias("revenue"),
            total_orders.cast("bigint").alias("total_orders"),
        )

    categories_df, regions_df, monthly_df, customers_df, products_df = reports.values()
    monthly_df = monthly_df.withColumn("period", period_label("year", "monthofyear"))
    sections = [
        build_section("by_category", categories_df, ["category"], "total_revenue"),
        build_section("by_region", regions_df, ["region"], "total_revenue"),
        build_section(
            "monthly_trend", monthly_df, ["period"], "monthly_revenue", trends.MONTH
        ),
        build_section(
            "top_customers", customers_df, revenue.CUSTOMER_LABELS, "total_spent"
        ),
        build_section(
            "top_products", products_df, revenue.PRODUCT_LABELS, "total_revenue"
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def audit_load(extract: Screened, store: SavedWarehouse) -> DataFrame:
    """Return row counts after a full load: ``extracted``, ``rejected`` and each saved table."""
    rejected_df = Quarantine(store.spark, store.root).read(extract.quarantine_table)
    inputs = {"extracted": extract.records, "rejected": rejected_df}
    input_counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in inputs.items()
    )
    table_counts_df = table_summary(store.read()).select("table_name", "row_count")
    return reduce(DataFrame.unionByName, [*input_counts, table_counts_df])
