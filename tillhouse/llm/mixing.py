"""Mix sources to target weights by allocating token budgets down a domain-language-source tree.

Each node splits its budget among its children by weight. If a child cannot fill its allocation
within the allowed epochs, the shortfall is redistributed to its siblings. It only moves to the
parent's siblings once all children are exhausted. Each leaf then samples its documents epoch by
epoch, in a different seeded order each time, until it reaches its budget.

Sources are never fully sorted. The final epoch's tokens are summed by hash bucket, and only the
cutoff bucket is sorted. Text is never shuffled as long as the leaves can be broadcast.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.corpus import document_key, stored_step, text_or_empty, row_struct
from tillhouse.operators.lookup import join_lookups
from tillhouse.sources.scratch import materialise

_LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture. Weights are relative to siblings and default to 1; 0 excludes a node.

    Attributes:
        domains: source-to-domain mapping; unlisted sources belong to ``other_domain``.
        total_tokens: token budget for the whole mixture; defaults to the corpus token count.
        max_epochs: maximum number of times a document may be sampled.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        all_weights = [
            weight for level in self.weights().values() for weight in level.values()
        ]
        if self.max_epochs < 1 or min(self.total_tokens or 0, 0, *all_weights) < 0:
            raise ValueError(
                "A recipe needs an epoch or more, and no negative weight or budget"
            )

    def weights(self) -> dict[str, Mapping[str, float]]:
        """Return the weights for each level of the tree."""
        return dict(
            zip(
                _LEVELS,
                (self.domain_weights, self.language_weights, self.source_weights),
            )
        )


def word_count() -> Column:
    """Count whitespace-delimited words, the default token count for a document."""
    return regexp_count(text_or_empty(), lit(r"\S+"))


def mix_sources(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sample: ``document``, ``domain``, ``epoch``, ``draw``, ``n_tokens``.

    The input also needs ``lang`` and ``source`` columns, where null is a distinct value. Epochs are
    zero-based, and ``draw`` orders a leaf's documents within an epoch. Each leaf contributes the
    shortest prefix of whole documents that reaches its budget. Duplicate rows all count and are
    included or excluded together. Documents with no tokens are never sampled. If the budget exceeds
    the corpus capacity, the corpus is used ``max_epochs`` times. The output is deterministic for a
    given seed, regardless of partitioning.

    Args:
        token_count: tokens per document, for example from a tokenizer; null is treated as 0.
    """
    epoch = col("epoch")
    sampling_hash = _sampling_hash(config, col("epoch"))
    return (
        join_lookups(
            _with_token_counts(docs, config, token_count),
            {"leaf": plan_mixture(docs, config, token_count)},
        )
        .withColumn("epoch", explode(sequence(lit(0), col("full_epochs"))))
        .filter((epoch < col("full_epochs")) | (sampling_hash <= col("last_draw")))
        .select(
            "document", "leaf.domain", "epoch", sampling_hash.alias("draw"), "n_tokens"
        )
    )


@stored_step
def plan_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Compute ``supply``, ``budget``, ``full_epochs`` and the ``last_draw`` cutoff per ``leaf``."""
    doc_sizes = materialise(
        _with_token_counts(docs, config, token_count).drop("document")
    )
    leaf_totals = doc_sizes.groupBy("leaf").agg(
        F.sum("n_tokens").alias("supply"), ceil(sqrt(count("*"))).alias("slices")
    )
    leaves = materialise(
        _allocate_budgets(materialise(leaf_totals), config).withColumns(
            {
                "full_epochs": expr("budget div supply").cast("int"),
                "rest": col("budget") % col("supply"),
            }
        )
    )
    bucketed_docs = (
        join_lookups(doc_sizes, {"leaf": leaves})
        .withColumn("draw", _sampling_hash(config, col("full_epochs")))
        .withColumn("slice", floor(col("draw") / 2.0**64 * col("slices")))
    )
    cutoff_buckets = materialise(
        _find_remainder_cutoffs(bucketed_docs, "slice").toDF(
            "leaf", "last_slice", "rest"
        )
    )
    boundary_docs = join_lookups(
        bucketed_docs.drop("rest"), {"leaf": cutoff_buckets}
    ).filter("slice = last_slice")
    cutoff_hashes = _find_remainder_cutoffs(boundary_docs, "draw").toDF(
        "leaf", "last_draw", "unused"
    )
    return leaves.join(cutoff_hashes, "leaf", "left").select(
        "leaf", "supply", "budget", "full_epochs", "last_draw"
    )


def _lookup_or_default(mapping: Mapping, key: Column, default) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(try_element_at(lookup_map, key), lit(default))


def _with_token_counts(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    domain = _lookup_or_default(config.domains, col("source"), config.other_domain)
    has_tokens = (
        text_or_empty().rlike(r"\S") if token_count is None else token_count > 0
    )
    return docs.filter(has_tokens).select(
        row_struct(),
        struct(domain.alias("domain"), "lang", "source").alias("leaf"),
        xxhash64(document_key()).alias("identity"),
        (word_count() if token_count is None else token_count)
        .cast("bigint")
        .alias("n_tokens"),
    )


def _sampling_hash(config: MixtureConfig, epoch: Column) -> Column:
    return xxhash64(lit(config.seed), epoch, "identity")


def _allocate_budgets(leaf_totals: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each leaf's budget by aggregating capacity bottom-up and allocating tokens top-down."""
    weights = {
        level: _lookup_or_default(mapping, col(level), 1.0)
        for level, mapping in config.weights().items()
    }
    is_included = least(*weights.values()) > 0
    leaves = leaf_totals.select(
        "*", "leaf.*", (col("supply") * config.max_epochs).alias("capacity")
    )
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = leaf_totals.agg(F.sum("supply")).first()[0] or 0

    parent_budgets = None
    for depth, level in enumerate(_LEVELS):
        nodes = (
            leaves.filter(is_included)
            .groupBy(*_LEVELS[: depth + 1])
            .agg(F.sum("capacity").alias("capacity"))
            .withColumns({"weight": weights[level], "parent": array(*_LEVELS[:depth])})
        )
        nodes = (
            nodes.join(parent_budgets, "parent")
            if depth
            else nodes.withColumn("shared", lit(total_budget))
        )
        parent_budgets = _allocate_sibling_budgets(nodes).select(
            array(*_LEVELS[: depth + 1]).alias("parent"), col("budget").alias("shared")
        )
    return (
        leaves.withColumn("parent", array(*_LEVELS))
        .join(parent_budgets, "parent", "left")
        .select(
            *leaf_totals.columns,
            zeroifnull(F.round("shared")).cast("bigint").alias("budget")
        )
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate sibling budgets in proportion to weight, capped at capacity (water-filling).

    Siblings saturate in order of capacity per unit weight. Each row's rate assumes that only the
    preceding siblings saturate. This never overestimates and is exact for the first unsaturated one.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(
        col("capacity") / col("weight"), "capacity"
    )
    preceding_capacity = F.sum("capacity").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_weight = F.sum("weight").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum("weight").over(sibling_window) - zeroifnull(
        preceding_weight
    )
    rate = (col("shared") - zeroifnull(preceding_capacity)) / greatest(
        remaining_weight, col("weight")
    )
    return nodes.withColumn("rate", rate).withColumn(
        "budget",
        least(col("capacity"), F.max("rate").over(sibling_window) * col("weight")),
    )


def _find_remainder_cutoffs(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's cumulative tokens reach ``rest``.

    The returned ``rest`` is the budget remaining before that value's tokens are counted.
    """
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("n_tokens")
    return (
        df.groupBy("leaf", order_col, "rest")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("rest", col("rest") - preceding_tokens)
        .filter(col("rest").between(1, col("n_tokens")))
        .drop("n_tokens")
    )
