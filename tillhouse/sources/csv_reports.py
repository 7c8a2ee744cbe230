"""CSV output with headers that round-trips losslessly: quotes doubled, null as an empty cell."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from tillhouse.execution import run_concurrently
from tillhouse.sources.files import list_replaceable_names

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Cap the file size: cells may contain line breaks, so each file is read by a single task.
_ROWS_PER_FILE = 1_000_000
# Avoid scientific notation: by default Spark writes ten million as 1.0E7.
_PLAIN_FLOAT = "0.0" + "#" * 30


def write_csv(rows: DataFrame, path: str, folder_per: str | None = None) -> int:
    """Write the rows as CSV part files, overwriting any previous export, and return the row count.

    Sort order is preserved when the part files are read in file name order.
    """
    list_replaceable_names(
        rows.sparkSession, path, (f"{folder_per}=" if folder_per else "part-",)
    )
    double_columns = (name for name, dtype in rows.dtypes if dtype == "double")
    rows = rows.withColumns(
        {
            name: expr(f"format_number(`{name}`, '{_PLAIN_FLOAT}')")
            for name in double_columns
        }
    )
    observation = Observation()
    writer = rows.observe(observation, count("*").alias("rows")).write.options(
        **_DIALECT,
        emptyValue="",
        maxRecordsPerFile=_ROWS_PER_FILE,
        partitionOverwriteMode="static",
    )
    writer.save(path, format="csv", mode="overwrite", partitionBy=folder_per)
    return observation.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on records that do not match the schema."""
    return spark.read.options(**_DIALECT, multiLine=True, mode="FAILFAST").csv(
        path, schema
    )


def export_reports(reports: Mapping[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Write each report to ``<out_dir>/<name>`` and return the row counts by report name."""
    spark = next(iter(reports.values())).sparkSession
    write_tasks = (
        partial(write_csv, df, f"{out_dir}/{name}") for name, df in reports.items()
    )
    return dict(zip(reports, run_concurrently(spark, write_tasks)))
