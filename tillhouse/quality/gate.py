"""Strict loading: a daily export batch is accepted only if all of its rows are valid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillhouse.execution import run_concurrently
from tillhouse.functions.money import zero_if_null, total
from tillhouse.operators.lookup import join_lookups
from tillhouse.quality.validation import (
    has_valid_amount,
    has_valid_date,
    rejection_reason,
    typed_columns,
)
from tillhouse.schemas import (
    DATE,
    REJECTED_ROWS_SCHEMA,
    SALES_LINES_SCHEMA,
    make_schema,
)
from tillhouse.sources.scratch import materialise
from tillhouse.sources.tables import Table

GATED_LINES_SCHEMA = make_schema(SALES_LINES_SCHEMA, batch_date=DATE)
REJECTED_BATCH_ROWS_SCHEMA = make_schema(REJECTED_ROWS_SCHEMA, batch_date=DATE)


def load_clean_days(
    extract: DataFrame, target: Table, quarantine: Table, batch: str
) -> DataFrame:
    """Append fully valid days to ``target`` as typed rows, and all other days to ``quarantine``.

    Returns each day's validation result, with its row count and sales in ``target`` after the load.
    """
    dated_rows = extract.withColumn("batch_date", col("exported_at").cast(DATE))
    daily_results = materialise(
        dated_rows.groupBy("batch_date")
        .agg(
            count("*").alias("row_count"),
            count_if(~has_valid_date()).alias("bad_dates"),
            count_if(~has_valid_amount()).alias("bad_amounts"),
        )
        .withColumn("accepted", col("bad_dates") + col("bad_amounts") == 0)
    )
    lookups = {"batch_date": daily_results.select("batch_date", "accepted")}
    flagged = join_lookups(dated_rows, lookups, calendars=["batch_date"])
    accepted = flagged.filter("accepted").withColumns(typed_columns())
    rejected = flagged.filter("NOT accepted").withColumn("reason", rejection_reason())
    run_concurrently(
        extract.sparkSession,
        [
            lambda: target.append(accepted, batch),
            lambda: quarantine.append(rejected, batch),
        ],
    )

    loaded_totals = (
        target.read()
        .groupBy("batch_date")
        .agg(count("*").alias("loaded_rows"), total("sales").alias("loaded_sales"))
    )
    return daily_results.join(loaded_totals, "batch_date", "left").withColumns(
        {
            "loaded_rows": coalesce("loaded_rows", lit(0)),
            "loaded_sales": zero_if_null("loaded_sales"),
        }
    )
