"""Data quality checks as named queries over a data directory. Writes go to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import audits
from tillhouse.quality.gate import (
    GATED_LINES_SCHEMA,
    REJECTED_BATCH_ROWS_SCHEMA,
    load_clean_days,
)
from tillhouse.quality.product_identity import find_identity_groups
from tillhouse.quality.quarantine import Quarantine, write_validated_extract
from tillhouse.quality.validation import screen, get_valid_lines
from tillhouse.schemas import SALES_LINES_SCHEMA
from tillhouse.sources.csv_extracts import validate_archived_headers
from tillhouse.sources.inputs import read_extract, read_input
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import BASE_BATCH, Table
from tillhouse.warehouse.star import Warehouse


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV extract's header and report any missing or duplicate columns."""
    return validate_archived_headers(read_input(spark, data_dir, "raw_csv_lines"))


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid typed lines, quarantine the rest and return rejected rows with reasons."""
    scratch_dir = create_scratch_folder(spark)
    target = Table(spark, f"{scratch_dir}/lines", SALES_LINES_SCHEMA)
    quarantine = Quarantine(spark, scratch_dir)
    write_validated_extract(
        screen(read_extract(spark, data_dir)), target, quarantine, BASE_BATCH
    )
    return quarantine.read("rows").select("row_id", "order_date", "sales", "reason")


def extract_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the export days with no invalid rows and return each day's validation result."""
    scratch_dir = create_scratch_folder(spark)
    target = Table(spark, f"{scratch_dir}/lines", GATED_LINES_SCHEMA)
    quarantine = Table(spark, f"{scratch_dir}/refused_days", REJECTED_BATCH_ROWS_SCHEMA)
    return load_clean_days(
        read_extract(spark, data_dir), target, quarantine, BASE_BATCH
    )


def approx_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extract: null count, max length and estimated cardinality per column."""
    return audits.profile_extract(read_extract(spark, data_dir))


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product attributes with conflicting values in the extract."""
    return audits.find_dimension_conflicts(
        get_valid_lines(read_extract(spark, data_dir))
    )


def repeated_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines in the extract and the excess revenue they add."""
    return audits.find_duplicate_lines(read_extract(spark, data_dir))


def region_attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revenue a load attributes to a region other than the order region."""
    return audits.audit_region_attribution(
        get_valid_lines(read_extract(spark, data_dir))
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the extract's product IDs that resolve to the same product through shared names."""
    return find_identity_groups(read_extract(spark, data_dir))


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched facts and revenue for each dimension of the existing warehouse."""
    return audits.reconcile_warehouse(Warehouse.read(spark, data_dir))
