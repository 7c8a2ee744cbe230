"""Deduplicate runs of lines across a corpus using only built-in DataFrame functions.

Each sliding window of consecutive lines is hashed. Only the hashes are shuffled to find each
window's first occurrence, and skewed hashes are salted when the result is joined back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    flatten,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    covered_length,
    uncovered_spans,
    let,
    merge_spans,
    positions_in,
    span,
)
from tillhouse.llm.corpus import document_key, stored_step, text_or_empty, row_struct
from tillhouse.operators.lookup import join_lookups
from tillhouse.sources.scratch import materialise


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every line that belongs to a previously seen run of ``window`` lines.

    Occurrences are ordered by ``doc_id``, then line number, so duplicates within a document count
    too. Windows overlap and are evaluated on the original input. Lines are split on line feeds and
    compared exactly. All-blank windows are ignored, and texts shorter than a window are unchanged.
    Duplicate rows are treated as one document, so they are not deduplicated against each other.

    Returns one row per input row: ``document``, ``n_lines``, ``n_removed``, the ``removed`` line
    spans and the remaining ``text``. A null or empty text has no lines and yields an empty string.
    """
    keyed_docs = docs.select(row_struct(), document_key().alias("key"))
    text = text_or_empty("document.text")
    removed_spans = coalesce("removed", array())

    def rebuild_text(lines: Column) -> Column:
        retained_indices = flatten(
            transform(uncovered_spans(removed_spans, size(lines)), positions_in)
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    # Spans grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting text.
    repeated_spans = _find_repeated_spans(docs, window).hint("shuffle_hash")
    lines = split(text, "\n")
    return keyed_docs.join(repeated_spans, "key", "left").select(
        "document",
        when(text == "", 0).otherwise(size(lines)).cast("bigint").alias("n_lines"),
        covered_length(removed_spans).alias("n_removed"),
        removed_spans.alias("removed"),
        when(size(removed_spans) == 0, text)
        .otherwise(let(lines, rebuild_text))
        .alias("text"),
    )


def deduplicate_document_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Return the documents with repeated lines removed and ``n_chars`` updated, if present.

    Documents left blank by the removal are dropped. Documents with nothing removed are unchanged.
    """
    has_removals = col("n_removed") > 0
    updated_doc = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", length)
    return (
        remove_repeated_lines(docs, window)
        .filter(~has_removals | col("text").rlike(r"\S"))
        .select(
            when(has_removals, updated_doc).otherwise(col("document")).alias("document")
        )
        .select("document.*")
    )


@stored_step
def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    hashes = let(
        split(text_or_empty(), "\n"), lambda lines: _window_hashes(lines, window)
    )
    windows = materialise(
        docs.select(document_key().alias("key"), "text")
        .select("key", posexplode(hashes).alias("line", "hash"))
        .filter(isnotnull("hash"))
    )
    position = struct("key", "line")
    duplicate_hashes = materialise(
        windows.groupBy("hash")
        .agg(F.min(position).alias("first"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    window_span = span(col("line"), col("line") + window)
    return (
        join_lookups(windows, {"hash": duplicate_hashes}, "inner")
        .filter(position != col("first"))
        .groupBy("key")
        .agg(merge_spans(collect_set(window_span)).alias("removed"))
    )


def _window_hashes(lines: Column, window: int) -> Column:
    """Return a 128-bit hash of the window starting at each line, or null if blank or incomplete."""

    def hash_window(_: Column, start: Column) -> Column:
        window_lines = [get(lines, start + offset) for offset in range(window)]
        is_valid = window_lines[-1].isNotNull() & exists(
            array(*window_lines), lambda line: line.rlike(r"\S")
        )
        high, low = (xxhash64(lit(seed), *window_lines) for seed in range(2))
        return when(is_valid, struct(high.alias("high"), low.alias("low")))

    return transform(lines, hash_window)
