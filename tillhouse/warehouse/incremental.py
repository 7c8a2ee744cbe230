"""Incremental loads for a saved warehouse.

Each step writes one named batch to one table and is skipped if that batch is already committed.
Loads are therefore idempotent, and an interrupted load resumes where it stopped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently
from tillhouse.schemas import BIGINT, KEY_COLUMNS, make_schema
from tillhouse.sources import files
from tillhouse.sources.scratch import materialise, scratch_scope
from tillhouse.sources.tables import BASE_BATCH, Table
from tillhouse.warehouse.dimensions import (
    CUSTOMERS,
    PRODUCTS,
    Dimension,
    get_max_key,
    build_new_dates,
    build_new_members,
    upserted_members,
)
from tillhouse.warehouse.facts import build_facts, numbered_lines
from tillhouse.warehouse.saved import SavedWarehouse

_USED_KEYS_SCHEMA = make_schema(**dict.fromkeys(KEY_COLUMNS.values(), BIGINT))


def append_lines(warehouse: SavedWarehouse, lines: DataFrame, batch: str) -> None:
    """Append a batch of typed lines: new dates, customers and products first, then facts.

    Existing rows never change. New keys avoid those used by either the dimension or the facts,
    so an existing orphaned fact is never attributed to a new member.
    """
    fact_table = warehouse.tables["factsales"]
    date_table = warehouse.tables["dimdate"]
    if fact_table.holds(batch):
        return
    used_keys = _get_used_keys(fact_table)
    max_keys = (
        used_keys.agg(*(F.max(key).alias(key) for key in used_keys.columns))
        .fillna(0)
        .first()
    )
    with scratch_scope(warehouse.spark):
        merge_tasks = (
            partial(
                merge_members,
                warehouse.tables[dimension.table],
                lines,
                dimension,
                batch,
                max_keys[dimension.key],
            )
            for dimension in (CUSTOMERS, PRODUCTS)
        )
        numbering_task = partial(numbered_lines, lines, max_keys["saleskey"])
        numbered_df, *_ = run_concurrently(
            warehouse.spark, [numbering_task, *merge_tasks]
        )
        date_table.append(
            build_new_dates(numbered_df, date_table.read(), used_keys), batch
        )
        fact_table.append(build_facts(numbered_df, warehouse.read()), batch)


def merge_members(
    table: Table,
    lines: DataFrame,
    dimension: Dimension,
    batch: str,
    max_used_key: int | None = None,
) -> None:
    """Append new business IDs to a saved dimension, with their first-seen attributes.

    Keys continue from the table's maximum key or ``max_used_key``, whichever is greater.
    """
    if table.holds(batch):
        return
    existing_df = table.read()
    max_key = get_max_key(existing_df, dimension.key)
    if max_used_key is not None:
        max_key = max(max_key, max_used_key)
    table.append(build_new_members(lines, dimension, existing_df, max_key), batch)


def upsert_members(table: Table, lines: DataFrame, dimension: Dimension) -> DataFrame:
    """Upsert the latest attributes into a saved dimension and return it with an ``action`` column.

    The table has to be rewritten, so the result is first written to a staging table. If a run
    stops before the target is replaced, the next run completes the replacement from staging.
    """
    spark = table.spark
    staging_table = Table(spark, f"{table.path}_next", table.schema)
    # Keep the marker inside the staging batch so that rewriting the staging table also clears it.
    applied_marker = f"{staging_table.folder_of(BASE_BATCH)}/_APPLIED"

    def promote_staging() -> None:
        table.replace(staging_table.read())
        files.touch(spark, applied_marker)

    if staging_table.holds(BASE_BATCH) and not files.exists(spark, applied_marker):
        promote_staging()
    upserted_df = materialise(upserted_members(lines, dimension, table.read()))
    staging_table.replace(upserted_df)
    promote_staging()
    return upserted_df


def _get_used_keys(fact_table: Table) -> DataFrame:
    """Return each fact batch's date keys, with the maximum of every other key column.

    Each batch is summarised once, so a load does not have to scan the whole fact table. The
    summaries are stored in a hidden folder inside the table, so a full reload also clears them.
    """
    summary = Table(
        fact_table.spark, f"{fact_table.path}/_summaries/keys", _USED_KEYS_SCHEMA
    )
    max_key_exprs = [
        F.max(key).alias(key) for key in _USED_KEYS_SCHEMA.names if key != "datekey"
    ]
    for batch in sorted(set(fact_table.batches()) - set(summary.batches())):
        summary.append(
            fact_table.read_batches([batch]).groupBy("datekey").agg(*max_key_exprs),
            batch,
        )
    return summary.read()
