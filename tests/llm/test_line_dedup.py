import random

import pytest

from tests.llm.corpora import (
    assert_equals_sql,
    index_by_document,
    documents,
    sort_distinct_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tillhouse.llm.line_dedup import remove_repeated_lines, deduplicate_document_lines
from tillhouse.llm.queries import deduplicated_lines
from tillhouse.llm.sql import DEDUPLICATED_LINES


@pytest.mark.parametrize("window", [1, 3])
def test_line_deduplication_matches_brute_force(spark, large_data_plans, window):
    rng = random.Random(window)
    choices = ["a", "b", "ab", "é", "", " "]
    rows = [
        (n, "\n".join(rng.choices(choices, k=rng.randint(1, 12)))) for n in range(60)
    ]
    rows += [
        *make_edge_case_rows(),
        (70, "\n".join(str(n % 7001) for n in range(20_000))),
        rows[3],
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(documents(spark, rows)), window
    )
    rows_by_doc = index_by_document(result)
    seen = set()
    assert result.count() == len(rows)
    for doc_id, text in sort_distinct_documents(rows):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines) - window + 1):
            window_lines = tuple(lines[start : start + window])
            if window_lines in seen and "".join(window_lines).strip():
                removed_indices.update(range(start, start + window))
            seen.add(window_lines)
        expected_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        assert (
            rows_by_doc[doc_id, text].text,
            rows_by_doc[doc_id, text].n_removed,
        ) == (expected_text, len(removed_indices))


def test_drops_emptied_documents_and_preserves_unaffected_documents(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "a\nb\nc\n"),
        (3, "x\na\nb\nc\ny"),
        (4, None),
        (None, "a\nb\nc"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = deduplicate_document_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    actual = sorted(deduped_df.select("doc_id", "text", "n_chars").collect())
    assert actual == [(1, "a\nb\nc", 5), (3, "x\ny", 3), (4, None, 0)]
    assert deduplicate_document_lines(docs.limit(0)).collect() == []


def test_query_matches_sql(spark, sample_dir):
    assert_equals_sql(
        deduplicated_lines(spark, sample_dir), DEDUPLICATED_LINES, sample_dir
    )
