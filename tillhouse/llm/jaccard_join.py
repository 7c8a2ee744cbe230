"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

Spark splits the corpus into small candidate blocks with no false negatives, and ``divide_skip.py``
searches each block's inverted lists for documents that meet the required overlap.

1. Deduplicate identical texts into a single node.
2. Prune nodes that have too many unshared shingles to match any other node.
3. Order shingles by ascending document frequency. Matching sets share a prefix shingle (the prefix
   filter), so both land in that shingle's block. The block key is the smallest node containing the
   shingle, so a cluster of near-duplicates produces a few blocks instead of one per shingle.
4. Split large blocks into tiles. Each tile emits a match count and one spanning edge per node, so
   the pairs in a large cluster are counted but never materialised.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.corpus import document_key, stored_step, text_or_empty, row_struct
from tillhouse.llm.divide_skip import InvertedLists
from tillhouse.llm.words import iter_shingle_sets, iter_slices
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import join_lookups
from tillhouse.sources.scratch import materialise

# Screening sample size, as a multiple of the number of unmatched shingles a set is allowed.
_SCREENING_FACTOR = 1.6
# When sizing tiles, a set with more shingles than this counts as proportionally more than one set.
_TYPICAL_SET_SIZE = 2000


def find_near_duplicate_groups(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, tile_size: int = 256
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words``
    words has one shingle. A text with no words has no shingles and never matches. Shingles are
    compared by 64-bit hash. The threshold comparison is exact and inclusive.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component), ``n_links`` (the number of other rows it matches, including duplicate
    rows) and ``is_first``, which is true for the component's representative document.

    Args:
        tile_size: approximate number of sets along each side of a tile when a large block is
            split. Does not affect the result.
    """
    return _group_documents(docs, words, similarity, tile_size).select(
        "key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "n_links",
        (col("key") == col("first")).alias("is_first"),
    )


def remove_near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, tile_size: int = 256
) -> DataFrame:
    """Return the first document of each group unchanged, keeping one copy of duplicate rows."""
    first_docs = _group_documents(docs, words, similarity, tile_size).filter(
        col("key") == col("first")
    )
    dedup_window = Window.partitionBy("key").orderBy(
        col("document").dropFields("text").cast("string")
    )
    return (
        docs.select(row_struct(), document_key().alias("key"))
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .join(first_docs, "key", "semi")
        .select("document.*")
    )


def _text_digest() -> Column:
    return unhex(md5(text_or_empty())).alias("digest")


def _max_unmatched_shingles(threshold: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a matching set."""
    unmatched_numerator = threshold.denominator - threshold.numerator
    return floor(col("n_shingles") * unmatched_numerator / threshold.denominator)


def _group_documents(
    docs: DataFrame, words: int, similarity: float, tile_size: int
) -> DataFrame:
    if not 0 < similarity <= 1 or words < 1:
        raise ValueError("similarity must be above 0 and at most 1, and words positive")
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    text_groups = _group_distinct_texts(docs, words, threshold, tile_size)
    doc_digests = materialise(docs.select(document_key().alias("key"), _text_digest()))
    has_words = col("n_shingles") > 0
    return join_lookups(doc_digests, {"digest": text_groups}).select(
        "key",
        "n_shingles",
        when(has_words, col("first")).otherwise(col("key")).alias("first"),
        when(has_words, col("n_links")).otherwise(0).alias("n_links"),
    )


@stored_step
def _group_distinct_texts(
    docs: DataFrame, words: int, threshold: Fraction, tile_size: int
) -> DataFrame:
    nodes = _screen_candidate_nodes(docs, words, threshold)
    shingle_sets = _build_candidate_sets(docs, nodes, words)
    edges = _search_tiles(
        shingle_sets,
        _build_prefix_blocks(shingle_sets, threshold),
        threshold,
        tile_size,
    )

    components = connected_components(edges.select("node", "partner").toDF("a", "b"))
    matched_nodes = materialise(
        edges.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
        .join(nodes.select("node", "key"), "node")
    )
    first_keys = materialise(
        matched_nodes.groupBy("component").agg(F.min("key").alias("first"))
    )
    return nodes.join(
        join_lookups(matched_nodes.drop("key"), {"component": first_keys}),
        "node",
        "left",
    ).select(
        "digest",
        "n_shingles",
        coalesce("first", "key").alias("first"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )


def _shingle_texts(
    texts: DataFrame, words: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace ``text`` with its shingle count and a sample from the low end of the hash range."""
    max_hash = min(int(sample_fraction * 2**64) - 2**63, 2**63 - 1)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("text")
            offset = 0
            for chunk in iter_slices(batch["text"]):
                shingle_sets = list(iter_shingle_sets(chunk, words))
                sampled = pa.array(
                    [hashes[hashes <= max_hash] for hashes in shingle_sets],
                    pa.list_(pa.int64()),
                )
                sizes = pa.array(map(len, shingle_sets), pa.int64())
                rows = passthrough.take(
                    np.arange(offset, offset := offset + len(chunk))
                )
                yield rows.append_column("n_shingles", sizes).append_column(
                    "shingles", sampled
                )

    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        shingle_batches, f"{passthrough_ddl}, n_shingles bigint, shingles array<bigint>"
    )


@stored_step
def _screen_candidate_nodes(
    docs: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return one ``node`` per distinct text, with ``hopeful`` false if it provably has no match.

    The same hash range is sampled from every text. The sample's unshared shingle count is a lower
    bound on the true count, so most texts are pruned with a smaller shuffle and no false negatives.
    """
    texts = docs.select(
        document_key().alias("key"), _text_digest(), text_or_empty().alias("text")
    )
    sampled_sets = materialise(
        _shingle_texts(texts, words, _SCREENING_FACTOR * float(1 - threshold))
    )
    unshared_counts = (
        sampled_sets.select("key.version", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("version").alias("version"), F.max("version").alias("last"))
        .filter("version = last")
        .groupBy("version")
        .agg(count("*").alias("unshared"))
    )
    # Texts that collide on the short version hash share one count, so they cannot be pruned safely.
    has_hash_collision = count("*").over(Window.partitionBy("version")) > 1
    is_candidate = (
        zeroifnull("unshared") <= _max_unmatched_shingles(threshold)
    ) | has_hash_collision
    return (
        sampled_sets.groupBy("digest", "key.version", "n_shingles")
        .agg(F.min("key").alias("key"), count("*").alias("copies"))
        .join(unshared_counts, "version", "left")
        .withColumn("hopeful", is_candidate & (col("n_shingles") > 0))
        .withColumn("node", monotonically_increasing_id())
        .drop("version", "unshared")
    )


@stored_step
def _build_candidate_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """Build full shingle sets for candidate nodes. Deduplication and the join share one shuffle."""
    candidates = (
        docs.select(_text_digest(), text_or_empty().alias("text"))
        .withColumn(
            "copy", row_number().over(Window.partitionBy("digest").orderBy("digest"))
        )
        .filter("copy = 1")
        .join(nodes.filter("hopeful"), "digest")
    )
    return _shingle_texts(candidates.select("node", "copies", "text"), words)


@stored_step
def _find_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    return (
        shingle_sets.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("leader"))
        .filter(col("holders") > 1)
    )


@stored_step
def _build_prefix_blocks(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each node's prefix blocks, ordering shingles by document frequency, then block key."""
    postings = shingle_sets.select(
        "node", "n_shingles", explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("leader")
    )
    n_rarer_shingles = col("n_shingles") - F.sum("count").over(frequency_window)
    return (
        join_lookups(
            postings, {"shingle": _find_shared_shingles(shingle_sets)}, "inner"
        )
        .groupBy("node", "n_shingles", "holders", "leader")
        .count()
        .withColumn("rarer", n_rarer_shingles)
        .filter(col("rarer") <= _max_unmatched_shingles(threshold))
        .groupBy("node")
        .agg(
            collect_set("leader").alias("blocks"),
            F.max("n_shingles").alias("n_shingles"),
        )
    )


@stored_step
def _search_tiles(
    shingle_sets: DataFrame, blocks: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Return a spanning edge to ``partner`` and ``n_links`` for each matched node in each tile."""
    block_members = blocks.withColumn("block", explode("blocks"))
    weighted_size = F.sum(greatest(col("n_shingles") / _TYPICAL_SET_SIZE, lit(1)))
    partition_counts = materialise(
        block_members.groupBy("block")
        .agg(count("*").alias("sets"), ceil(weighted_size / tile_size).alias("parts"))
        .filter(col("sets") > 1)
        .select("block", least("sets", "parts").alias("parts"))
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, threshold)

    return (
        join_lookups(
            block_members.drop("n_shingles"), {"block": partition_counts}, "inner"
        )
        .join(shingle_sets, "node")
        .withColumn("part", pmod(xxhash64("node"), col("parts")))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .withColumn("earlier", F.filter("blocks", lambda block: block < col("block")))
        .drop("blocks", "parts", "other")
        .groupBy("block", "low", "high")
        .applyInArrow(search_tile, "node bigint, partner bigint, n_links bigint")
    )


def _find_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Match each set in the tile's ``high`` partition against the preceding sets in ``low``."""
    tile = tile.sort_by("part")
    nodes, copy_counts, sizes, partition_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "n_shingles", "part")
    )
    earlier_blocks = [set(blocks) for blocks in tile["earlier"].to_pylist()]
    index = InvertedLists(tile["shingles"].combine_chunks().flatten().to_numpy(), sizes)
    n_low_sets = np.count_nonzero(partition_ids == tile["low"][0].as_py())
    numerator = threshold.numerator
    denominator = threshold.denominator
    match_counts = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))

    for query in np.flatnonzero(partition_ids == tile["high"][0].as_py()).tolist():
        other_sizes = sizes[: min(query, n_low_sets)]
        min_overlaps = -(
            -numerator * (other_sizes + sizes[query]) // (numerator + denominator)
        )
        size_filtered = np.flatnonzero(
            min_overlaps <= np.minimum(other_sizes, sizes[query])
        ).tolist()
        # Skip pairs that share an earlier block to avoid double counting.
        candidates = [
            other
            for other in size_filtered
            if earlier_blocks[query].isdisjoint(earlier_blocks[other])
        ]
        if not candidates:
            continue
        hits, overlaps = index.divide_skip(
            query, int(min_overlaps[candidates].min()), candidates
        )
        matches = hits[overlaps >= min_overlaps[hits]]
        match_counts[matches] += copy_counts[query]
        match_counts[query] += copy_counts[matches].sum()
        should_merge = np.zeros(len(nodes), bool)
        should_merge[labels[matches]] = True
        labels[should_merge[labels]] = query

    return pa.table(
        {"node": nodes, "partner": nodes[labels], "n_links": match_counts}
    ).filter(match_counts > 0)
