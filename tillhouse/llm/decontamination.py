"""Detect benchmark contamination in a corpus, including copies with word-level edits.

The benchmark is indexed as described in ``cgk.py`` and broadcast, so the corpus is scanned without
a shuffle. A benchmark too large for one broadcast is searched block by block.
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
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tillhouse.llm.cgk import ItemIndex, MatchTolerance
from tillhouse.llm.corpus import document_key, text_or_empty, row_struct
from tillhouse.llm.words import NOT_ASCII_PUNCTUATION, iter_slices, hash_words
from tillhouse.sources.scratch import materialise

# In scripts without spaces, each character is a word; other non-ASCII punctuation is a delimiter.
_NON_ASCII_BOUNDARY = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pN\pM]"
)
_LEAK_FIELDS = ("item_id", "edits", "end_word")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``document`` and its benchmark ``leaks`` for each input row.

    Each leak holds an ``item_id``, ``edits`` (the exact word-level edit distance to the closest
    match found) and ``end_word`` (the word offset at which that match ends). Words are
    case-insensitive runs of letters and digits. Texts and items without words never match.
    Benchmark rows are deduplicated; distinct items with identical text are all reported.

    Args:
        benchmark: benchmark items, with ``item_id`` and ``text`` columns.
        block_bytes: approximate limit on the bytes of benchmark text per broadcast index.
    """
    items = benchmark.select("item_id", "text").filter(col("text") != "").distinct()
    num_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    if num_blocks == 1:
        return docs.select(
            row_struct(), _find_block_leaks(items, tolerance).alias("leaks")
        )

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(pmod(xxhash64("item_id", "text"), num_blocks) == block_id)
        leaks = _find_block_leaks(block, tolerance)
        return materialise(
            docs.select(document_key().alias("key"), explode(leaks).alias("leak"))
        )

    matches = reduce(DataFrame.union, map(search_block, range(num_blocks)))
    leaks_by_doc = matches.groupBy("key").agg(
        sort_array(collect_set("leak")).alias("leaks")
    )
    return (
        docs.select(row_struct(), document_key().alias("key"))
        .join(leaks_by_doc, "key", "left")
        .select("document", coalesce("leaks", array()).alias("leaks"))
    )


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop rows that match a benchmark item and return the rest unchanged."""
    return (
        find_leaks(docs, benchmark, tolerance)
        .filter(size("leaks") == 0)
        .select("document.*")
    )


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_BOUNDARY, r" \1 "
    )
    return hash_words(normalized, NOT_ASCII_PUNCTUATION)


def _find_block_leaks(block: DataFrame, tolerance: MatchTolerance) -> Column:
    """Build a column of leaks from one benchmark block; Spark broadcasts the index with the UDF."""
    table = block.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    index = ItemIndex(
        *_hash_normalized_words(table["text"].combine_chunks()), tolerance
    )
    item_ids = table["item_id"].combine_chunks().cast("int64")

    def search(texts: pa.Array) -> pa.Array:
        rows, items, edits, ends = index.search(*_hash_normalized_words(texts)).T
        leaks = pa.StructArray.from_arrays(
            [item_ids.take(items), edits, ends], _LEAK_FIELDS
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), leaks
        )

    @arrow_udf("array<struct<item_id:bigint,edits:bigint,end_word:bigint>>")
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(search, iter_slices(texts))

    return find_leaks_udf(text_or_empty())
