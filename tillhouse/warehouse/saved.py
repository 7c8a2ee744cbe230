"""File-based storage and full reload of the star schema."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.execution import run_concurrently
from tillhouse.functions.money import total
from tillhouse.schemas import (
    BIGINT,
    DIMENSION_SCHEMAS,
    FACT_SALES_SCHEMA,
    KEY_COLUMNS,
    STAR_TABLE_SCHEMAS,
    TOTAL,
    make_schema,
)
from tillhouse.sources.scratch import materialise, scratch_scope
from tillhouse.sources.tables import Table
from tillhouse.warehouse.dimensions import (
    CUSTOMERS,
    PRODUCTS,
    build_date_dimension,
    build_dimension,
)
from tillhouse.warehouse.facts import build_facts, numbered_lines
from tillhouse.warehouse.star import Warehouse


class SavedWarehouse:
    """The four star schema tables, each stored at ``<root>/<table name>``.

    Args:
        keep_row_ids: whether to store each fact with the ``row_id`` of its source line.
    """

    def __init__(self, spark: SparkSession, root: str, keep_row_ids: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        fact_schema = (
            make_schema(FACT_SALES_SCHEMA, row_id=BIGINT)
            if keep_row_ids
            else FACT_SALES_SCHEMA
        )
        self.paths = {name: f"{self.root}/{name}" for name in STAR_TABLE_SCHEMAS}
        self.tables = {
            name: Table(spark, self.paths[name], schema)
            for name, schema in (DIMENSION_SCHEMAS | {"factsales": fact_schema}).items()
        }

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "SavedWarehouse":
        """Open a warehouse, raising if a table is missing so a wrong path is not read as empty."""
        warehouse = cls(spark, root)
        if missing := [
            name for name, table in warehouse.tables.items() if not table.exists()
        ]:
            raise FileNotFoundError(f"{root} holds no complete {', '.join(missing)}")
        return warehouse

    def read(self) -> Warehouse:
        """Read the current tables. Call again after a load to see the new rows."""
        return Warehouse(lambda name: self.tables[name].read())

    def create(self) -> None:
        """Create any missing tables as empty tables."""
        missing = (table for table in self.tables.values() if not table.exists())
        run_concurrently(self.spark, (table.truncate for table in missing))

    def reset(self) -> None:
        """Truncate all tables, starting with the fact table, and keep their schemas."""
        self.tables["factsales"].truncate()
        run_concurrently(
            self.spark, (self.tables[name].truncate for name in DIMENSION_SCHEMAS)
        )

    def append(self, source: Warehouse, batch: str) -> None:
        """Append rows to the dimensions and then the fact table, matching columns by name."""
        run_concurrently(
            self.spark,
            (
                partial(self.tables[name].append, source.table(name), batch)
                for name in DIMENSION_SCHEMAS
            ),
        )
        self.tables["factsales"].append(source.facts, batch)

    def replace(self, source: Warehouse) -> None:
        """Replace all tables.

        The fact table is truncated first and written last. During a load or after an interrupted
        one, readers may see no facts, but never facts with dimensions from a different load.
        """
        fact_table = self.tables["factsales"]
        if fact_table.exists():
            fact_table.truncate()
        run_concurrently(
            self.spark,
            (
                partial(self.tables[name].replace, source.table(name))
                for name in DIMENSION_SCHEMAS
            ),
        )
        fact_table.replace(source.facts)

    def reload(self, lines: DataFrame) -> None:
        """Rebuild the warehouse from typed lines. No table is modified until all lines are read."""
        with scratch_scope(self.spark):
            self.replace(build_warehouse(lines))


def build_warehouse(lines: DataFrame) -> Warehouse:
    """Build a star schema from typed sales lines, backed only by scratch tables.

    The date dimension and key lookups use a materialised projection to avoid rescanning the extract.
    """
    numbered_df, customers, products = run_concurrently(
        lines.sparkSession,
        [
            lambda: numbered_lines(lines),
            lambda: build_dimension(lines, CUSTOMERS),
            lambda: build_dimension(lines, PRODUCTS),
        ],
    )
    dates = materialise(build_date_dimension(numbered_df))
    dimensions = {"dimdate": dates, "dimcustomer": customers, "dimproduct": products}
    return Warehouse.of(
        **dimensions, factsales=build_facts(numbered_df, Warehouse.of(**dimensions))
    )


def table_summary(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and key range, plus total sales for the fact table."""

    def summarise_table(name: str) -> DataFrame:
        sales = total("totalsales") if name == "factsales" else lit(None).cast(TOTAL)
        return warehouse.table(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(KEY_COLUMNS[name]).alias("min_key"),
            F.max(KEY_COLUMNS[name]).alias("max_key"),
            sales.alias("total_sales"),
        )

    return reduce(DataFrame.unionByName, map(summarise_table, STAR_TABLE_SCHEMAS))
