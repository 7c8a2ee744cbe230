"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date

from tillhouse.schemas import (
    RAW_CSV_LINES_SCHEMA,
    RAW_SALES_SCHEMA,
    SALES_REPAIRS_SCHEMA,
    STAR_TABLE_SCHEMAS,
)
from tillhouse.sources.files import exists
from tillhouse.sources.tables import Table

INPUT_TABLES = {
    "raw_sales": RAW_SALES_SCHEMA,
    "raw_csv_lines": RAW_CSV_LINES_SCHEMA,
    "raw_csv_multiline": RAW_CSV_LINES_SCHEMA,
    "sales_repairs": SALES_REPAIRS_SCHEMA,
    **STAR_TABLE_SCHEMAS,
}


def input_paths(data_dir: str) -> dict[str, str]:
    """Return the path of each input table, keyed by table name."""
    return {name: f"{data_dir}/{name}.parquet" for name in INPUT_TABLES}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. ``data_dir`` may also be a saved warehouse."""
    parquet_path = input_paths(data_dir)[name]
    table_path = f"{data_dir}/{name}"
    if not exists(spark, parquet_path) and exists(spark, table_path):
        return Table(spark, table_path, INPUT_TABLES[name]).read()
    return spark.read.schema(INPUT_TABLES[name]).parquet(parquet_path)


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat extract: one sales line per row, with cells as unparsed strings."""
    return read_input(spark, data_dir, "raw_sales")


def split_into_yearly_batches(extract_df: DataFrame) -> dict[str, DataFrame]:
    """Split the extract by calendar year of ``exported_at``, keyed by batch name, oldest first."""
    exported_at = col("exported_at")
    years = sorted(
        row[0] for row in extract_df.select(F.year(exported_at)).distinct().collect()
    )

    def get_year_start(year: int) -> Column:
        return make_date(lit(year), lit(1), lit(1)).cast("timestamp_ntz")

    # A range predicate, unlike a filter on year(), lets Parquet skip the other years' row groups.
    return {
        f"exported-{year}": extract_df.filter(
            (exported_at >= get_year_start(year))
            & (exported_at < get_year_start(year + 1))
        )
        for year in years
    }
