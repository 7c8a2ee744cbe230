import random

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.cgk import ItemIndex, MatchTolerance
from tillhouse.llm.decontamination import find_leaks, drop_contaminated_documents
from tillhouse.llm.queries import benchmark_leaks


def min_substring_edit_distance(item: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def hash_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    words = np.array([word for sequence in sequences for word in sequence], np.uint64)
    return words, np.cumsum([0, *map(len, sequences)])


@pytest.mark.parametrize("edit_share", [0.0, 0.1, 0.2])
def test_recall_and_distances_against_brute_force(edit_share):
    rng = random.Random(5)
    vocabulary = [rng.getrandbits(64) for _ in range(3000)]
    items = [rng.choices(vocabulary, k=rng.randint(3, 70)) for _ in range(150)]
    texts = []
    for item in items * 4:
        edited = list(item)
        for _ in range(int(len(item) * edit_share)):
            pos = rng.randrange(len(edited))
            num_deleted, num_inserted = rng.choice([(1, 0), (1, 1), (0, 1)])
            edited[pos : pos + num_deleted] = rng.choices(vocabulary, k=num_inserted)
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.randint(0, 15)) for _ in range(2)
        )
        texts.append(prefix + edited + suffix)

    matches = ItemIndex(*hash_sequences(items), MatchTolerance()).search(
        *hash_sequences(texts)
    )
    for text, item, edits, _ in matches:
        assert (
            edits
            == min_substring_edit_distance(items[item], texts[text])
            <= 0.2 * len(items[item]) + 1e-9
        )
    recall = sum(text % len(items) == item for text, item, *_ in matches) / len(texts)
    assert recall >= {0.0: 1, 0.1: 0.99, 0.2: 0.95}[edit_share]


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_finds_leaks_regardless_of_formatting_with_edge_case_rows(spark, block_bytes):
    question = generate_text(1, 30)
    long_item = generate_text(2, 60)
    items = [
        (1, question),
        (1, question),
        (2, long_item),
        (3, None),
        (4, " ?! "),
        (5, "哪条河最长"),
    ]
    halves = question.split()[:15], question.split()[15:]
    rows = [
        (1, f"{generate_text(10, 5000)} {question}"),
        (2, " | ".join(question.upper().split()) + f"—{long_item}"),
        (3, " ".join([*halves[0], "inserted", "words", *halves[1]])),
        (4, " ".join(halves[0])),
        (5, " ".join(halves[1])),
        (6, "请问哪条河最长？"),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).coalesce(1)
    benchmark = with_conflicting_columns(table(spark, "benchmark", items))
    result = find_leaks(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(result) == len(rows)
    assert {
        row.document.doc_id: list(map(tuple, row.leaks)) for row in result if row.leaks
    } == {
        1: [(1, 0, 5030)],
        2: [(1, 0, 30), (2, 0, 90)],
        3: [(1, 2, 32)],
        6: [(5, 0, 7)],
    }


def test_empty_tables(spark):
    docs = documents(spark, make_edge_case_rows())
    benchmark = table(spark, "benchmark", [(1, "one two")])
    assert (
        drop_contaminated_documents(docs, benchmark.limit(0)).collect()
        == docs.collect()
    )
    assert drop_contaminated_documents(docs.limit(0), benchmark).collect() == []


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        row.text
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    verbatim_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    result = benchmark_leaks(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
