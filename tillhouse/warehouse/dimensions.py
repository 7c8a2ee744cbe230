"""Build and extend the date, customer and product dimensions from typed sales lines.

Business IDs are compared exactly, and all null IDs map to one member. A member's attributes come
from its first line in file order (the lowest ``row_id``). Surrogate keys follow the same order.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by, struct, when

from tillhouse.functions.dates import calendar_attributes, date_key
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.operators.picking import first_per_key
from tillhouse.schemas import DIM_DATE_SCHEMA
from tillhouse.sources.scratch import materialise

_MAX_CALENDAR_KEY = 9999_12_31


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension with surrogate keys.

    Attributes:
        sources: maps the business ID and each attribute to its source column in the extract.
    """

    table: str
    key: str
    business_id: str
    sources: Mapping[str, str]

    @property
    def attributes(self) -> list[str]:
        """The attribute column names, excluding the business ID."""
        return [column for column in self.sources if column != self.business_id]

    def offered_by(self, lines: DataFrame) -> DataFrame:
        """Select the source columns under their dimension column names, plus ``row_id``."""
        renamed = (col(source).alias(column) for column, source in self.sources.items())
        return lines.select(*renamed, "row_id")


CUSTOMERS = Dimension(
    table="dimcustomer",
    key="customerkey",
    business_id="customerid",
    sources={
        "customerid": "customer_id",
        "customername": "customer_name",
        "segment": "segment",
        "region": "region",
        "state": "state",
        "city": "city",
    },
)
PRODUCTS = Dimension(
    table="dimproduct",
    key="productkey",
    business_id="productid",
    sources={
        "productid": "product_id",
        "productname": "product_name",
        "category": "category",
        "subcategory": "sub_category",
    },
)


def build_date_dimension(lines: DataFrame) -> DataFrame:
    """Build the date dimension with one row per order date, keyed as yyyymmdd."""
    dates = lines.select(col("order_date").alias("fulldate")).distinct()
    columns = {"datekey": date_key("fulldate"), **calendar_attributes("fulldate")}
    return dates.withColumns(columns).select(*DIM_DATE_SCHEMA.names)


def build_dimension(lines: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension from scratch, with first-seen attributes and keys starting at 1."""
    return _assign_surrogate_keys(
        _get_first_seen_members(lines, dimension), dimension, after=0
    )


def build_new_dates(
    lines: DataFrame, existing_df: DataFrame, used_keys: DataFrame
) -> DataFrame:
    """Build rows for dates missing from the existing date dimension.

    If a date's yyyymmdd key collides with a ``datekey`` in ``existing_df`` or ``used_keys``, it
    is offset to be greater than all of those keys and every possible calendar key.
    """
    reserved_keys = (
        existing_df.select("datekey").union(used_keys.select("datekey")).distinct()
    )
    key_offset = greatest(
        reserved_keys.agg(F.max("datekey")).scalar(), lit(_MAX_CALENDAR_KEY)
    )
    return (
        build_date_dimension(lines)
        .join(existing_df, "fulldate", "left_anti")
        .join(reserved_keys.withColumn("taken", lit(True)), "datekey", "left")
        .withColumn(
            "datekey", col("datekey") + when(col("taken"), key_offset).otherwise(0)
        )
        .select(*DIM_DATE_SCHEMA.names)
    )


def build_new_members(
    lines: DataFrame, dimension: Dimension, existing_df: DataFrame, after: int
) -> DataFrame:
    """Build rows for IDs missing from ``existing_df``, with keys starting at ``after + 1``."""
    return _assign_surrogate_keys(
        _filter_new_members(
            _get_first_seen_members(lines, dimension), dimension, existing_df
        ),
        dimension,
        after,
    )


def upserted_members(
    lines: DataFrame, dimension: Dimension, existing_df: DataFrame
) -> DataFrame:
    """Return the full dimension after upserting each ID's last line (SCD Type 1).

    Existing keys are preserved and new keys continue from the maximum. The ``action`` column
    marks each row as ``inserted``, ``updated`` or ``unchanged``.
    """
    attributes = struct(*dimension.attributes)
    latest_members = materialise(
        dimension.offered_by(lines)
        .groupBy(dimension.business_id)
        .agg(
            max_by(attributes, "row_id").alias("offer"), F.min("row_id").alias("row_id")
        )
    )
    inserts_df = _assign_surrogate_keys(
        _filter_new_members(latest_members, dimension, existing_df),
        dimension,
        get_max_key(existing_df, dimension.key),
    ).withColumn("action", lit("inserted"))

    updates_df = latest_members.select(
        col(dimension.business_id).alias("offered_id"), "offer"
    )
    action = when(attributes == col("offer"), "unchanged").otherwise("updated")
    merged_df = (
        existing_df.join(
            updates_df, col(dimension.business_id).eqNullSafe(col("offered_id")), "left"
        )
        .withColumn("offer", coalesce("offer", attributes))
        .withColumn("action", action)
    )
    columns = dimension.key, dimension.business_id, "offer.*", "action"
    return merged_df.select(*columns).unionByName(inserts_df.select(*columns))


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of a key column, or 0 if there is none."""
    return df.agg(coalesce(F.max(key), lit(0))).first()[0]


def _get_first_seen_members(lines: DataFrame, dimension: Dimension) -> DataFrame:
    return first_per_key(dimension.offered_by(lines), dimension.business_id, "row_id")


def _filter_new_members(
    members: DataFrame, dimension: Dimension, existing_df: DataFrame
) -> DataFrame:
    existing_ids = existing_df.select(col(dimension.business_id).alias("known_id"))
    join_condition = col(dimension.business_id).eqNullSafe(col("known_id"))
    return members.join(existing_ids, join_condition, "left_anti")


def _assign_surrogate_keys(
    members: DataFrame, dimension: Dimension, after: int
) -> DataFrame:
    return add_row_numbers(members, dimension.key, ["row_id"], after).drop("row_id")
