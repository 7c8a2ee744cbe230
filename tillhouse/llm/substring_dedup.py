"""Deduplicate long substrings using longest-previous-factor arrays on a partitioned suffix array.

A single task cannot sort the suffixes of a whole corpus, and shuffling each suffix would multiply
the data by the match length. Suffixes are therefore partitioned by an *anchor*, a minimizer of
their leading bytes, which matching suffixes always share. Adjacent suffixes usually share it too,
and are shuffled together as one *segment* of text.

1. Count anchors without their text. A segment with a unique anchor cannot have a match.
2. Deduplicate identical segments and sort the suffixes in each anchor bucket by their bytes. The
   previous and next smaller positions in that order give each suffix's longest earlier match.
3. Salt anchors that are too frequent for one sort across several buckets. Their suffixes with no
   earlier match repeat these steps with longer anchors, up to the full match length. This keeps
   every group small enough for one task, however repetitive the corpus is.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    md5,
    pmod,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from tillhouse.llm.arrays import covered_length, uncovered_spans, let, merge_spans, span
from tillhouse.llm.corpus import document_key, stored_step, text_or_empty, row_struct
from tillhouse.llm.suffixes import (
    split_by_anchor,
    longest_previous_factors,
    build_suffix_array,
)
from tillhouse.llm.words import get_bytes_and_offsets, concat_ranges
from tillhouse.operators.lookup import join_lookups
from tillhouse.sources.scratch import materialise


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    sort_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove repeated substrings of at least ``min_bytes`` UTF-8 bytes.

    Repeats are exact matches in the original input. They may overlap or occur within one document,
    but never cross document boundaries. Duplicate rows count as one document, so they do not match
    each other. Nothing is removed from null, empty or short text.

    Returns one row per input row: ``document``, ``n_bytes``, ``n_removed``, the maximal ``removed``
    byte spans, the ``kept`` bytes, and their decoded ``text``, with U+FFFD for partial characters.

    Args:
        keep_first: whether to keep a substring's first occurrence, by ``doc_id`` and position.
        sort_bytes: approximate size limit for one suffix sort. Does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    suffixes_per_sort = max(sort_bytes // min_bytes, 1)
    spans = _find_repeated_spans(docs, min_bytes, keep_first, suffixes_per_sort)
    content = text_or_empty("document.text").cast("binary")
    removed = col("removed")

    def remove_spans(text_bytes: Column) -> Column:
        kept_slices = transform(
            uncovered_spans(removed, length(text_bytes)),
            lambda gap: _slice_content(text_bytes, gap),
        )
        # array_join only accepts strings; casting between binary and string preserves the bytes.
        return array_join(kept_slices.cast("array<string>"), "").cast("binary")

    return (
        docs.select(row_struct(), document_key().alias("key"))
        .join(spans, "key", "left")
        .withColumn("removed", coalesce(removed, array()))
        .select(
            "document",
            length(content).cast("bigint").alias("n_bytes"),
            covered_length(removed).alias("n_removed"),
            "removed",
            let(content, remove_spans).alias("kept"),
        )
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
    )


def _slice_content(content: Column, byte_span: Column) -> Column:
    return substring(
        content, byte_span["start"] + 1, byte_span["end"] - byte_span["start"]
    )


@stored_step
def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, keep_first: bool, suffixes_per_sort: int
) -> DataFrame:
    texts = docs.select(
        document_key().alias("key"),
        lit(0).alias("start"),
        text_or_empty().cast("binary").alias("content"),
    ).filter(length("content") >= min_bytes)
    repeat_dfs = []
    # Maximum offset of an anchor within its suffix. At 0, only matching suffixes share an anchor.
    for max_offset in (min_bytes * 2 // 3, min_bytes // 8, min_bytes // 64, 0):
        segments = _find_shared_segments(texts, min_bytes, min_bytes - max_offset)
        spans = _classify_segments(segments, min_bytes, keep_first, suffixes_per_sort)
        repeat_dfs.append(spans.filter(isnull("content")))
        texts = spans.filter(isnotnull("content")).drop("end")
        if texts.isEmpty():
            break
    return (
        reduce(DataFrame.union, repeat_dfs)
        .groupBy("key")
        .agg(merge_spans(collect_set(span(col("start"), col("end")))).alias("removed"))
    )


@stored_step
def _find_shared_segments(
    texts: DataFrame, min_bytes: int, anchor_length: int
) -> DataFrame:
    """Extract the segments whose anchor occurs more than once."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = batch.select(["key", "start"])
            chunks = list(
                split_by_anchor(
                    *get_bytes_and_offsets(batch["content"]), min_bytes, anchor_length
                )
            )
            if chunks:
                row_indices, *columns = map(np.concatenate, zip(*chunks))
                names = [
                    *locations.column_names,
                    "first",
                    "suffixes",
                    "anchor",
                    "places",
                ]
                yield pa.record_batch(
                    [*locations.take(row_indices).columns, *columns], names
                )

    run_schema = "first bigint, suffixes bigint, anchor bigint, places bigint"
    runs = materialise(
        texts.mapInArrow(
            find_runs, f"{_schema_ddl(texts, 'key', 'start')}, {run_schema}"
        )
    )
    shared_anchors = materialise(
        runs.groupBy("anchor")
        .agg(F.sum("places").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    run_start = col("first").cast("int")
    run_span = span(
        run_start, run_start + col("suffixes").cast("int") + (min_bytes - 1)
    )
    shared_runs = (
        join_lookups(runs, {"anchor": shared_anchors}, "inner")
        .groupBy("key", "start")
        .agg(collect_set(run_span.withField("anchor", col("anchor"))).alias("runs"))
    )

    def make_segment(content: Column, run: Column) -> Column:
        return struct(
            run["anchor"].alias("anchor"),
            (col("start") + run["start"]).alias("start"),
            (col("start") + run["end"]).alias("end"),
            _slice_content(content, run).alias("content"),
        )

    segments = let(
        col("content"),
        lambda content: transform("runs", lambda run: make_segment(content, run)),
    )
    return (
        texts.join(shared_runs, ["key", "start"])
        .select("key", inline(segments))
        .withColumn("digest", unhex(md5("content")))
    )


@stored_step
def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    location = struct("key", "start")
    return segments.groupBy(
        "anchor", "digest", (col("end") - col("start")).alias("size")
    ).agg(
        F.min(location).alias("first"),
        (F.min(location) != F.max(location)).alias("is_copied"),
    )


@stored_step
def _classify_segments(
    segments: DataFrame, min_bytes: int, keep_first: bool, suffixes_per_sort: int
) -> DataFrame:
    """Return repeated spans (null ``content``) and unresolved spans (with their ``content``)."""
    location = struct("key", "start")
    distinct_segments = _deduplicate_segments(segments)
    # Every suffix of a duplicated segment has a match in the other copies, so no sort is needed.
    duplicate_digests = distinct_segments.filter("is_copied").select("digest", "first")
    duplicates = join_lookups(
        segments.drop("content"), {"digest": duplicate_digests}, "inner"
    )
    if keep_first:
        duplicates = duplicates.filter(location != col("first"))

    num_suffixes = F.sum(col("size") - (min_bytes - 1))
    salt_counts = distinct_segments.groupBy("anchor").agg(
        ceil(num_suffixes / suffixes_per_sort).alias("salts")
    )
    num_buckets = (
        2 * (distinct_segments.agg(num_suffixes).first()[0] or 0) // suffixes_per_sort
        + 1
    )
    salt = pmod(xxhash64("content"), col("salts"))

    def find_repeats(bucket: pa.Table) -> pa.Table:
        return _find_bucket_repeats(bucket, min_bytes, keep_first)

    return (
        join_lookups(segments, {"anchor": materialise(salt_counts.filter("salts > 1"))})
        .groupBy("anchor", "salts", "content")
        .agg(F.min(location).alias("first"))
        .withColumn("bucket", pmod(xxhash64("anchor", salt), num_buckets))
        .select("bucket", "first.*", "content", isnotnull("salts").alias("is_salted"))
        .groupBy("bucket")
        .applyInArrow(
            find_repeats,
            f"{_schema_ddl(segments, 'key', 'start', 'end')}, content binary",
        )
        .unionByName(duplicates.select("key", "start", "end"), allowMissingColumns=True)
    )


def _find_bucket_repeats(
    segments: pa.Table, min_bytes: int, keep_first: bool
) -> pa.Table:
    locations = segments.select(["key", "start"]).flatten()
    corpus_order = [(name, "ascending") for name in locations.column_names]
    segments = segments.take(pc.sort_indices(locations, corpus_order))
    data, bounds = get_bytes_and_offsets(segments["content"].combine_chunks())
    suffix_counts = np.diff(bounds) - (min_bytes - 1)
    row_indices = np.repeat(np.arange(len(suffix_counts)), suffix_counts)
    offsets = concat_ranges(suffix_counts)
    starts = bounds[row_indices] + offsets

    # Suffixes are listed in corpus order, so their indices serve as positions.
    positions, lcp = build_suffix_array(data, starts, min_bytes)
    has_earlier, has_later = np.zeros((2, len(positions)), bool)
    has_earlier[positions] = (
        longest_previous_factors(positions, lcp, min_bytes) >= min_bytes
    )
    if not keep_first:
        has_later[positions] = (
            longest_previous_factors(-positions, lcp, min_bytes) >= min_bytes
        )

    def build_spans(mask: np.ndarray, with_content: bool) -> pa.Table:
        selected = np.flatnonzero(mask)
        is_span_start = (np.diff(selected, prepend=-2) > 1) | (offsets[selected] == 0)
        first_indices = selected[is_span_start]
        last_indices = selected[np.roll(is_span_start, -1)]
        segment_starts = segments["start"].to_numpy()[row_indices[first_indices]]
        contents = (
            data[first : last + min_bytes].tobytes() if with_content else None
            for first, last in zip(starts[first_indices], starts[last_indices])
        )
        return pa.table(
            {
                "key": segments["key"].take(row_indices[first_indices]),
                "start": (segment_starts + offsets[first_indices]).astype(np.int32),
                "end": (segment_starts + offsets[last_indices] + min_bytes).astype(
                    np.int32
                ),
                "content": pa.array(contents, pa.binary()),
            }
        )

    repeats = build_spans(has_earlier | has_later, with_content=False)
    unresolved = build_spans(
        segments["is_salted"].to_numpy()[row_indices] & ~has_earlier, with_content=True
    )
    return pa.concat_tables([repeats, unresolved])


def _schema_ddl(df: DataFrame, *columns: str) -> str:
    return df.select(*columns).schema.toDDL()
