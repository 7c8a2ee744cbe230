"""Score toxicity with a learned lexicon that also matches misspellings.

Spark counts words in the labelled examples, and those associated with the toxic class form the
lexicon. ``abuse.py`` finds their spelling variants in a text and down-weights quoted ones. A
logistic regression maps the diversity and density of the hits to a probability. The model is small
and bounded in size, so scoring is a single scan with no shuffle.
"""

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    length,
    lit,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.abuse import (
    MIN_STRENGTH,
    AbuseDetector,
    ContextConfig,
    Lexicon,
    extract_features,
    tokenize,
)
from tillhouse.llm.corpus import text_or_empty, row_struct
from tillhouse.llm.words import iter_shingle_sets
from tillhouse.sources.scratch import materialise, scratch_scope

TOXICITY_THRESHOLD = 0.3
_ASSESSMENT_SCHEMA = (
    "struct<score:double,hits:array<struct<"
    "position:int,word:string,term:string,edits:int,context:string,weight:double>>>"
)
# Prior mean of the coefficients. With these, one direct insult is enough to reject a short text.
_PRIOR_COEFFICIENTS = (-4.0, 1.5, 4.5)
_PRIOR_PRECISION = 0.5
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, context rules and regression coefficients for ``abuse.extract_features``."""

    lexicon: Lexicon
    context: ContextConfig = ContextConfig()
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Collection[str] = (),
    context: ContextConfig = ContextConfig(),
    max_examples: int = 50_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` as 0 or 1) and the matching document texts.

    Labels with a null or no matching document are ignored. An ID with both labels counts as toxic.
    Duplicates and near-duplicates count roughly once; otherwise all their words would look abusive.
    With no labels, the model contains only the seed terms.

    Args:
        seed_terms: words treated as abusive regardless of the labels.
        max_examples: maximum number of labelled IDs to train on, sampled by hash.
        max_terms: maximum lexicon size. Up to 20 times as many similarly spelled non-toxic words
            are also stored.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialise(_build_training_examples(docs, labels, max_examples))
        lexicon = _fit_lexicon(
            examples, frozenset(map(str.lower, seed_terms)), max_terms
        )
        return ToxicityModel(
            lexicon, context, _fit_coefficients(examples, lexicon, context)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``document``, its ``score`` from 0 to 1 and its lexicon ``hits`` for each input row.

    The score depends only on the text. Null or empty text scores the same as text with no hits.
    """
    result_type = DataType.fromDDL(_ASSESSMENT_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        detector = AbuseDetector(model.lexicon, model.context)

        def score_text(text: str) -> tuple:
            hits = detector.hits(tokens := tokenize(text))
            return (
                _sigmoid(
                    np.dot(model.coefficients, extract_features(hits, len(tokens)))
                ),
                hits,
            )

        for texts in batches:
            yield pa.array([score_text(text.as_py()) for text in texts], arrow_type)

    scored_df = docs.select(
        row_struct(), score_batches(text_or_empty()).alias("assessment")
    )
    return scored_df.select("document", "assessment.*")


def remove_toxic_docs(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return (
        score_toxicity(docs, model).where(col("score") < threshold).select("document.*")
    )


def _sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", (col("toxic") != 0).cast("int").alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )

    @arrow_udf("bigint")
    def min_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles[0] if len(shingles) else 0
                for shingles in iter_shingle_sets(texts, 3)
            ],
            pa.int64(),
        )

    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("family", min_hash("text"))
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clean_counts, toxic_counts = counters = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
            counters[label].update(set(tokenize(text.as_py())))
        words = list(clean_counts.keys() | toxic_counts.keys())
        yield pa.record_batch(
            {
                "word": pa.array(words, pa.string()),
                "toxic": pa.array(
                    [toxic_counts.get(word, 0) for word in words], pa.int64()
                ),
                "clean": pa.array(
                    [clean_counts.get(word, 0) for word in words], pa.int64()
                ),
            }
        )


def _fit_lexicon(
    examples: DataFrame, seed_terms: frozenset[str], max_terms: int
) -> Lexicon:
    toxic, clean = col("toxic"), col("clean")
    sums = F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    word_counts = examples.mapInArrow(
        _count_words, "word string, toxic bigint, clean bigint"
    )
    vocabulary = materialise(
        word_counts.where(length("word") > 1).groupBy("word").agg(*sums)
    )
    totals = vocabulary.agg(*sums).fillna(0).first()
    lexicon = Lexicon(
        {}, (totals.toxic + 1) / (totals.toxic + totals.clean + 2), seed_terms
    )

    def build_lexicon(rows: list) -> Lexicon:
        return replace(
            lexicon, counts={row.word: (row.toxic, row.clean) for row in rows}
        )

    # Leave-one-out scoring also needs the words that would qualify with one fewer clean example.
    log_odds = lexicon.log_odds(toxic, greatest(clean - 1, lit(0)))
    ranked_terms = vocabulary.where(log_odds >= log(MIN_STRENGTH)).orderBy(
        log_odds.desc(), "word"
    )
    terms = ranked_terms.take(max_terms)
    term_lexicon = build_lexicon(terms)

    @arrow_udf("boolean")
    def is_fuzzy_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        detector = AbuseDetector(term_lexicon)
        for batch in batches:
            spellings = detector.spellings(words := batch.to_pylist())
            yield pa.array([word in spellings for word in words], pa.bool_())

    benign_matches = vocabulary.where(clean > toxic).where(is_fuzzy_match("word"))
    return build_lexicon(
        terms + benign_matches.orderBy(clean.desc(), "word").take(20 * max_terms)
    )


def _fit_coefficients(
    examples: DataFrame, lexicon: Lexicon, context: ContextConfig
) -> tuple[float, ...]:
    """Fit the regression on leave-one-out features, so each example is treated as unseen text."""

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = AbuseDetector(lexicon, context)
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
                tokens = tokenize(text.as_py())
                rows.append(
                    np.round(
                        extract_features(detector.hits(tokens, label), len(tokens)), 2
                    )
                )
            feature_array = pa.array(rows, pa.list_(pa.float64()))
            yield pa.record_batch({"features": feature_array, "toxic": batch["toxic"]})

    # Rounding features to two decimals leaves few groups to collect, for any number of examples.
    features_df = examples.mapInArrow(
        compute_features, "features array<double>, toxic int"
    )
    groups = sorted(features_df.groupBy("features", "toxic").count().collect())
    if not groups:
        return _PRIOR_COEFFICIENTS
    features, labels, counts = (np.array(column) for column in zip(*groups))
    coefficients = prior = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        prior_gradient = _PRIOR_PRECISION * (prior - coefficients)
        gradient = features.T @ (counts * (labels - probs)) + prior_gradient
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(prior)), gradient
        )
        coefficients = coefficients + step / max(np.abs(step).max(), 1)
    return tuple(coefficients.round(6).tolist())
