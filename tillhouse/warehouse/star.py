"""Read interface to the star schema for reports: one fact table and three dimensions."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.money import total
from tillhouse.operators.lookup import join_lookups
from tillhouse.schemas import DIMENSION_SCHEMAS, KEY_COLUMNS
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import materialise


def _sales_measures() -> list[Column]:
    return [
        total("totalsales").alias("revenue"),
        total("totalprofit").alias("profit"),
        count("*").alias("line_count"),
        count("orderid").alias("order_lines"),
    ]


class Warehouse:
    """The four star schema tables, independent of storage. Each is loaded lazily on first use.

    Facts join to dimensions by key. A fact with a null or unmatched key is excluded only from
    analyses that need that dimension.
    """

    def __init__(self, table_loader: Callable[[str], DataFrame]):
        self.table = cache(table_loader)
        self._stored_totals: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **tables: DataFrame) -> "Warehouse":
        """Create a warehouse from DataFrames passed by table name."""
        return cls(tables.__getitem__)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Read a warehouse from the ``<name>.parquet`` tables in a data directory."""
        return cls(partial(read_input, spark, data_dir))

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> "Warehouse":
        """Read a warehouse from the tables registered in a catalog database."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    @property
    def facts(self) -> DataFrame:
        """All rows of ``factsales``."""
        return self.table("factsales")

    def with_facts(self, facts: DataFrame) -> "Warehouse":
        """Return a warehouse with the same dimensions and the given fact table."""
        return Warehouse(
            lambda name: facts if name == "factsales" else self.table(name)
        )

    def facts_with(self, *attributes: str, how: str = "inner") -> DataFrame:
        """Join the facts to the dimensions that contain ``attributes`` and add those columns.

        With ``how="left"``, unmatched facts are kept with null attributes.
        """
        dimensions = self._dimensions_with(attributes)
        return join_lookups(
            self.facts, dimensions, how, calendars=["datekey"], sized_by_rows=True
        )

    def key_totals(self, key: str) -> DataFrame:
        """Aggregate the sales measures by one fact key column, including null keys.

        ``revenue`` and ``profit`` are null if all their amounts are null. ``line_count`` counts
        all facts and ``order_lines`` counts those with an order ID.
        """
        if key in self._stored_totals:
            return self._stored_totals[key]
        return self.facts.groupBy(key).agg(*_sales_measures())

    def with_stored_totals(self) -> "Warehouse":
        """Return a warehouse with all key totals materialised in one scan, for reuse by reports."""
        if self._stored_totals:
            return self
        keys = [KEY_COLUMNS[name] for name in DIMENSION_SCHEMAS]
        unpivoted_df = self.facts.unpivot(
            ["totalsales", "totalprofit", "orderid"], keys, "by", "member"
        )
        totals = materialise(
            unpivoted_df.groupBy("by", "member").agg(*_sales_measures())
        )
        warehouse = Warehouse(self.table)
        warehouse._stored_totals = {
            key: totals.filter(col("by") == key)
            .drop("by")
            .withColumnRenamed("member", key)
            for key in keys
        }
        return warehouse

    def totals_by(self, *attributes: str) -> DataFrame:
        """Aggregate the :meth:`key_totals` measures by attributes of a single dimension.

        Facts are pre-aggregated to one row per key, so hot keys do not skew the join.
        """
        dimensions = self._dimensions_with(attributes)
        if len(dimensions) != 1:
            raise ValueError(
                f"Expected attributes of exactly one dimension, got {attributes}"
            )
        key, dimension_df = dimensions.popitem()
        return (
            self.key_totals(key)
            .join(dimension_df, key)
            .groupBy(*attributes)
            .agg(
                total("revenue").alias("revenue"),
                total("profit").alias("profit"),
                F.sum("line_count").alias("line_count"),
                F.sum("order_lines").alias("order_lines"),
            )
        )

    def _dimensions_with(self, attributes: tuple[str, ...]) -> dict[str, DataFrame]:
        """Select the key and requested attributes from each relevant dimension, by key name."""
        unknown = set(attributes).difference(
            *(schema.names[1:] for schema in DIMENSION_SCHEMAS.values())
        )
        if unknown:
            raise ValueError(f"No dimension has the attributes {sorted(unknown)}")
        return {
            KEY_COLUMNS[name]: self.table(name).select(
                KEY_COLUMNS[name], *selected_columns
            )
            for name, schema in DIMENSION_SCHEMAS.items()
            if (
                selected_columns := [
                    column for column in attributes if column in schema.names
                ]
            )
        }
