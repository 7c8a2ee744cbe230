from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.mixing import MixtureConfig, mix_sources, plan_mixture

# Maps each source to (language, number of ten-word documents).
SOURCES = {
    "blog": ("en", 5),
    "forum": ("en", 400),
    "foro": ("es", 400),
    "novel": ("en", 10),
    "wire": ("en", 400),
}
RECIPE = MixtureConfig(
    domains={"novel": "books", "wire": "news"},
    domain_weights={"web": 2, "books": 1, "news": 1},
    language_weights={"en": 3},
    total_tokens=3200,
)


@pytest.fixture
def docs(spark):
    leaves = [
        (lang, source)
        for source, (lang, count) in SOURCES.items()
        for _ in range(count)
    ]
    return documents(
        spark, [(n, generate_text(n, 10), *leaf) for n, leaf in enumerate(leaves)]
    )


def test_unused_budget_is_redistributed_to_siblings_before_ancestors(docs):
    budgets = {
        row.leaf.source: row.budget for row in plan_mixture(docs, RECIPE).collect()
    }
    # Books can supply only 200 tokens, so web and news split the remaining 3,000 in a 2:1 ratio.
    # The unused part of the blog's 750-token budget is reallocated to the English forum only.
    assert budgets == {
        "novel": 200,
        "wire": 1000,
        "foro": 500,
        "blog": 100,
        "forum": 1400,
    }


def test_each_leaf_samples_shortest_prefix_that_meets_its_budget(
    docs, large_data_plans
):
    config = replace(RECIPE, total_tokens=9000)
    token_count = col("doc_id") % 13
    budgets = {
        row.leaf.source: row.budget
        for row in plan_mixture(docs, config, token_count).collect()
    }
    all_samples = mix_sources(
        docs, replace(config, total_tokens=10**9), token_count
    ).collect()
    tokens_by_source, expected = Counter(), []
    for sample in sorted(all_samples, key=lambda sample: (sample.epoch, sample.draw)):
        if tokens_by_source[sample.document.source] < budgets[sample.document.source]:
            tokens_by_source[sample.document.source] += sample.n_tokens
            expected.append(sample)
    assert sorted(
        mix_sources(docs.repartition(3), config, token_count).collect()
    ) == sorted(expected)
    assert sum(budgets.values()) == pytest.approx(9000, abs=3)
    assert {
        sample.epoch for sample in expected if sample.document.source == "forum"
    } == {0, 1}


def test_edge_case_rows_and_zero_weight_sources(spark):
    rows = [
        *((*row, None, None) for row in make_edge_case_rows()),
        (1, "barred", "en", "spam"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    config = replace(
        RECIPE, source_weights={"spam": 0}, total_tokens=10**6, max_epochs=1
    )
    sample_counts = Counter(
        row.document.doc_id for row in mix_sources(docs, config).collect()
    )
    assert sample_counts == {904: 1, 905: 1, 906: 3, None: 1}
    assert mix_sources(docs.limit(0), MixtureConfig()).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig(language_weights={"en": -1})
