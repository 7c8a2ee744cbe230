from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.corpora import (
    index_by_document,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint_documents,
)


def make_paragraphs(seeds) -> str:
    return "\n".join(generate_text(seed, 4) + str(seed) for seed in seeds)


def test_compare_versions_recovers_diffs_of_any_size(spark):
    pairs = [
        (make_paragraphs(range(5)), make_paragraphs(range(5))),
        (make_paragraphs(range(3000)), make_paragraphs(range(2, 3003))),
        (make_paragraphs(range(900)), make_paragraphs(range(600, 2000))),
        (make_paragraphs([1, 1, 1, 2]), make_paragraphs([2, 1, 2])),
        (None, ""),
        *((text, make_paragraphs([7])) for _, text in make_edge_case_rows()),
    ]
    versions = with_conflicting_columns(
        spark.createDataFrame(pairs, "text string, new string")
    )
    rows = compare_versions(versions, ["new"]).collect()
    for row, pair in zip(rows, pairs, strict=True):
        old, new = (Counter(filter(None, (text or "").split("\n"))) for text in pair)
        assert len(row.new.removed) == (old - new).total()
        assert len(row.new.added) == (new - old).total()
        similarity = (old & new).total() / (old | new).total() if old | new else 1
        assert row.new.likeness == pytest.approx(similarity)
        assert (row.fingerprint == row.new.fingerprint) == (old == new)
    assert [row.new.retries > 0 for row in rows[:3]] == [False, False, True]


def test_comparing_stored_fingerprints_returns_changed_paragraph_hashes(spark):
    shared_text = make_paragraphs(range(500))
    texts = [
        f"gone\n{shared_text}",
        f"{shared_text}\nnew",
        make_paragraphs(range(500, 900)),
    ]
    docs = documents(spark, list(enumerate(texts)))
    fingerprints = [row.fingerprint for row in fingerprint_documents(docs).collect()]
    other_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints[1:]], "other string"
    )
    small_diff, large_diff = other_df.select(
        compare_fingerprints(lit(fingerprints[0]), col("other")).alias("change"),
        xxhash64(lit("gone")).alias("gone"),
        xxhash64(lit("new")).alias("new"),
    ).collect()
    assert tuple(small_diff.change) == ([small_diff.gone], [small_diff.new], True)
    assert not large_diff.change.complete
    assert all(fingerprint.count(",") < 48 for fingerprint in fingerprints)


def test_edge_case_and_empty_tables(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    rows_by_doc = index_by_document(fingerprint_documents(docs))
    assert rows_by_doc[901, ""].fingerprint == rows_by_doc[902, ""].fingerprint == "16:"
    assert fingerprint_documents(docs.limit(0)).collect() == []
