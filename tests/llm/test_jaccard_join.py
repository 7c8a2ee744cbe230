import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_equals_sql,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.divide_skip import InvertedLists
from tillhouse.llm.jaccard_join import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from tillhouse.llm.queries import near_duplicates
from tillhouse.llm.sql import NEAR_DUPLICATES


def brute_force_jaccard_groups(
    texts: list, width: int, similarity: float
) -> list[tuple]:
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    sets = list(map(get_shingles, texts))
    threshold = Fraction(str(similarity))
    adjacency = [
        [
            j
            for j, b in enumerate(sets)
            if j != i and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]
    group_ids = list(range(len(sets)))
    for _ in sets:
        group_ids = [
            min(group_ids[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    return [
        (i, len(sets[i]), group_ids[i], len(neighbors), group_ids[i] == i)
        for i, neighbors in enumerate(adjacency)
    ]


@settings(max_examples=400)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2, max_size=14),
    st.data(),
)
def test_divide_skip_finds_sets_meeting_min_overlap(sets, data):
    min_overlap = data.draw(st.integers(1, len(sets[-1])))
    candidates = sorted(data.draw(st.sets(st.integers(0, len(sets) - 2), min_size=1)))
    index = InvertedLists(
        np.concatenate([list(tokens) for tokens in sets]), np.array([*map(len, sets)])
    )
    overlaps = {set_id: len(sets[set_id] & sets[-1]) for set_id in candidates}
    actual = dict(zip(*index.divide_skip(len(sets) - 1, min_overlap, candidates)))
    assert actual == {
        set_id: overlap
        for set_id, overlap in overlaps.items()
        if overlap >= min_overlap
    }


@pytest.mark.parametrize(
    ("width", "similarity", "tile_sets"), [(5, 0.8, 4), (1, 0.85, 256)]
)
def test_near_duplicate_groups_match_brute_force(spark, width, similarity, tile_sets):
    rng = random.Random(width)
    variants = [generate_text(n, rng.choice([30, 90, 200])).split() for n in range(4)]
    for edit in range(120):
        words = list(rng.choice(variants))
        words[rng.randrange(len(words))] = f"edit{edit}"
        variants.append(words[rng.randint(0, 2) :])
    boundary_words = generate_text(9, 19 + width).split()
    texts = [
        " ".join(words)
        for words in [*variants, *(boundary_words[n:] for n in (0, 3, 4))]
    ]
    texts += [
        None,
        "",
        " ",
        "",
        "Few words",
        "few\tWORDS",
        "few words É",
        "few words é",
        texts[5],
    ]
    rng.shuffle(texts)
    docs = documents(spark, list(enumerate(texts)))
    result = find_near_duplicate_groups(docs, width, similarity, tile_sets)
    assert sorted(map(tuple, result.collect())) == brute_force_jaccard_groups(
        texts, width, similarity
    )


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    rows = make_edge_case_rows()
    duplicates = [(None, rows[4][1] + " more"), (950, rows[4][1]), (951, "")]
    docs = with_conflicting_columns(documents(spark, rows + duplicates))
    deduped_df = remove_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    actual = [(row.doc_id, row.text) for row in deduped_df.collect()]
    assert len(actual) == len(set(actual)) and set(actual) == {*rows, (951, "")}
    assert remove_near_duplicates(docs.limit(0)).collect() == []


def test_query_matches_sql(spark, sample_dir):
    assert_equals_sql(near_duplicates(spark, sample_dir), NEAR_DUPLICATES, sample_dir)
