import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    index_by_document,
    documents,
    sort_distinct_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.queries import repeated_substrings
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.suffixes import longest_previous_factors, build_suffix_array


def brute_force_substring_dedup(
    rows: list[tuple], length: int, keep_first: bool
) -> dict[tuple, tuple]:
    """Return the retained bytes and the number of removed spans for each document."""

    def hash_windows(text):
        data = text.encode()
        return (
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        )

    corpus = sort_distinct_documents(rows)
    counts = Counter(h for _, text in corpus for h in hash_windows(text))
    seen = set()
    result = {}
    for doc_id, text in corpus:
        data = np.frombuffer(text.encode(), np.uint8)
        drop_mask = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                drop_mask[start : start + length] |= (
                    window_hash in seen or not keep_first
                )
                seen.add(window_hash)
        result[doc_id, text] = data[~drop_mask].tobytes(), np.sum(
            np.diff(drop_mask, prepend=False) & drop_mask
        )
    return result


@given(st.text("ab", min_size=8, max_size=60), st.integers(1, 8))
def test_longest_previous_factors_match_brute_force(text, min_length):
    starts = np.arange(len(text) - 7)
    positions, lcp = build_suffix_array(
        np.frombuffer(text.encode(), np.uint8), starts, 8
    )
    for start, factor in zip(
        positions, longest_previous_factors(positions, lcp, min_length)
    ):
        prefixes = (
            commonprefix([text[start : start + 8], text[prev_start:]])
            for prev_start in range(start)
        )
        longest = max(map(len, prefixes), default=0)
        assert factor == (longest if longest >= min_length else 0)


@pytest.mark.parametrize(
    ("length", "keep_first", "sort_bytes"),
    [(40, True, 1 << 20), (130, False, 130 * 200)],
)
def test_substring_dedup_matches_brute_force(spark, length, keep_first, sort_bytes):
    rng = random.Random(length)
    passage = generate_text(0, 60)
    rows = []
    for n in range(1, 40):
        prefix = generate_text(n, rng.randint(0, 25))
        shared = passage[rng.randint(0, 9) : rng.randint(30, 420)]
        rows.append((n, prefix + shared + generate_text(n, 20)))
    rows += [
        (50, "é" * 900),
        (51, "abc" * 30_000),
        (52, passage * 3),
        (53, passage[:length]),
    ]
    rows += [
        *((n, generate_text(60, 80)) for n in (60, 61, None)),
        *make_edge_case_rows(20_000 * keep_first),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = remove_repeated_substrings(docs, length, keep_first, sort_bytes)
    rows_by_doc = index_by_document(result_df)
    assert result_df.count() == len(rows)
    actual = {
        document: (row.kept, len(row.removed)) for document, row in rows_by_doc.items()
    }
    assert actual == brute_force_substring_dedup(rows, length, keep_first)
    assert all(
        row.n_bytes - row.n_removed == len(row.kept) for row in rows_by_doc.values()
    )
    assert all(
        row.text == row.kept.decode(errors="replace") for row in rows_by_doc.values()
    )


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_query_removes_all_occurrences(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        doc_id: (n_spans, sha256(kept_bytes).hexdigest())
        for (doc_id, _), (kept_bytes, n_spans) in brute_force_substring_dedup(
            rows, 400, keep_first=False
        ).items()
    }
    result = repeated_substrings(spark, sample_dir).collect()
    assert {row.doc_id: (row.n_spans, row.kept_sha256) for row in result} == expected
