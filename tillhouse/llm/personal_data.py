"""Detect personal data (PII) by bootstrapping from validated identifiers.

The method follows Agichtein and Gravano, "Snowball" (2000). Well-formed email addresses, IP
addresses, card numbers and phone numbers are the seeds. Patterns are the context words around a
mention, and distinct patterns and entities form a bipartite graph. A pattern's confidence comes
from the entities it matches, and an entity's confidence comes from its patterns. Spark alternates
between scoring the two sides, so ``call me on <number>`` can detect numbers in formats that no rule
covers, which in turn yield new patterns.

Text is read once and never shuffled. The graph stores entity digests rather than raw values.
"""

from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    isnull,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    product,
    regexp_replace,
    sort_array,
    sqrt,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.identifiers import VALIDATED_KINDS, extract_mentions
from tillhouse.operators.lookup import join_lookups
from tillhouse.sources.scratch import materialise

_MENTIONS_SCHEMA = (
    "array<struct<kind:string,start:int,end:int,entity:string,patterns:array<string>>>"
)
# z-score for the 95% Wilson interval around a pattern's precision.
_WILSON_Z = 1.96


class PersonalDataResult(NamedTuple):
    """Result of ``find_personal_data``.

    Attributes:
        documents: ``doc_id`` and ``spans`` for each input row. A span has ``kind``, ``start`` and
            ``end`` (code point offsets), ``confidence`` and ``learned`` (false if validated).
            Spans are ordered by kind, with validated kinds first, and then by start offset.
        patterns: each accepted ``pattern`` with its ``kind`` and ``confidence``, for review.
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.6,
    max_passes: int | None = None,
) -> PersonalDataResult:
    """Find validated identifiers and other entities that appear in similar contexts.

    A null or empty text has no spans. Document ids are only passed through. Scores count distinct
    entities, so duplicate rows and boilerplate add no weight. If two kinds tie for an entity, the
    one whose name sorts last is used.

    Args:
        seeds: additional known identifiers, such as staff numbers, with ``kind`` and ``entity``
            columns. Rows with a null are ignored.
        min_confidence: minimum Wilson lower bound on a pattern's precision for a single kind.
        max_passes: maximum number of bootstrapping passes, which limits semantic drift. By default,
            passes continue until no pattern or entity gains confidence.
    """
    if not 0.5 < min_confidence <= 1 or (max_passes is not None and max_passes < 1):
        raise ValueError(
            "min_confidence must be above 0.5 and at most 1, and max_passes positive"
        )
    scanned_docs = materialise(_scan_mentions(docs))
    mentions = scanned_docs.select("row", inline("mentions"))
    seed_entities = mentions.select("kind", "entity")
    if seeds is not None:
        seed_entities = seed_entities.union(
            seeds.select("kind", _entity_digest(col("entity")))
        )
    seed_entities = (
        seed_entities.dropna().groupBy("entity").agg(F.min("kind").alias("kind"))
    )
    edges = mentions.select("entity", explode("patterns").alias("pattern")).distinct()
    trusted_entities, patterns = _bootstrap_entities_and_patterns(
        materialise(edges),
        materialise(seed_entities.withColumn("confidence", lit(1.0))),
        min_confidence,
        max_passes,
    )

    candidates = mentions.where(isnull("kind")).select("row", "start", "end", "entity")
    learned_mentions = (
        join_lookups(candidates, {"entity": trusted_entities}, "inner")
        .groupBy("row")
        .agg(
            collect_list(struct("kind", "start", "end", "confidence")).alias("learned")
        )
    )
    validated_mentions = F.filter(
        "mentions", lambda mention: mention["kind"].isNotNull()
    )
    spans = concat(
        transform(
            validated_mentions,
            lambda mention: _ranked_span(mention, lit(1.0), learned=False),
        ),
        transform(
            coalesce("learned", array()),
            lambda mention: _ranked_span(mention, mention["confidence"], learned=True),
        ),
    )
    documents = scanned_docs.join(learned_mentions, "row", "left").select(
        "doc_id", sort_array(spans)["span"].alias("spans")
    )
    return PersonalDataResult(documents, patterns)


def _entity_digest(entity: Column) -> Column:
    return unhex(md5(lower(entity)))


def _scan_mentions(docs: DataFrame) -> DataFrame:
    result_type = DataType.fromDDL(_MENTIONS_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def extract_mentions_udf(texts: pa.Array) -> pa.Array:
        return pa.array([extract_mentions(text.as_py()) for text in texts], arrow_type)

    def hash_entity(mention: Column) -> Column:
        return mention.withField("entity", _entity_digest(mention["entity"]))

    return docs.select(
        "doc_id", extract_mentions_udf(text_or_empty()).alias("mentions")
    ).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        transform("mentions", hash_entity).alias("mentions"),
    )


def _bootstrap_entities_and_patterns(
    edges: DataFrame, seeds: DataFrame, min_confidence: float, max_passes: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted entities and accepted patterns, each with a kind and a confidence."""
    trusted_entities, best_scores = seeds, None
    for _ in count() if max_passes is None else range(max_passes):
        patterns = materialise(
            _score_patterns(edges, trusted_entities).where(
                col("confidence") >= min_confidence
            )
        )
        # Entity scores only improve through patterns. Comparing each pattern with its best score so
        # far ensures termination even when an entity oscillates between two kinds.
        scores = patterns.withColumn("is_gain", lit(True))
        if best_scores is not None:
            scores = materialise(
                scores.unionByName(best_scores.withColumn("is_gain", lit(False)))
                .groupBy("pattern", "kind")
                .agg(
                    F.max(struct("confidence", (~col("is_gain")).alias("old"))).alias(
                        "top"
                    )
                )
                .select(
                    "pattern",
                    "kind",
                    "top.confidence",
                    (~col("top.old")).alias("is_gain"),
                )
            )
        if scores.where("is_gain").isEmpty():
            break
        learned_entities = materialise(
            _score_entities(edges, patterns).join(seeds, "entity", "anti")
        )
        trusted_entities = seeds.unionByName(learned_entities)
        best_scores = scores
    return trusted_entities, patterns


def _score_patterns(edges: DataFrame, trusted_entities: DataFrame) -> DataFrame:
    """Return each pattern's dominant kind and the Wilson lower bound on its precision."""
    support = col("best.support")
    n_entities = col("entities")
    z = _WILSON_Z
    margin = z * sqrt(support * (1 - support / n_entities) + z * z / 4)
    return (
        join_lookups(edges, {"entity": trusted_entities})
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("support"), F.count("*").alias("entities"))
        .groupBy("pattern")
        .agg(
            F.max(struct("support", "kind")).alias("best"),
            F.sum("entities").alias("entities"),
        )
        .select(
            "pattern",
            "best.kind",
            F.round((support + z * z / 2 - margin) / (n_entities + z * z), 6).alias(
                "confidence"
            ),
        )
    )


def _score_entities(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each entity's most likely kind, scored by a noisy-OR of its pattern confidences."""
    noisy_or = F.round(1 - product(1 - col("confidence")), 6)
    # Typed and untyped variants of a pattern are the same evidence, so use only the higher score.
    context = regexp_replace("pattern", "<[a-z]+>", "<>").alias("context")
    return (
        join_lookups(edges, {"pattern": patterns}, "inner")
        .groupBy("entity", "kind", context)
        .agg(F.max("confidence").alias("confidence"))
        .groupBy("entity", "kind")
        .agg(noisy_or.alias("confidence"))
        .groupBy("entity")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select("entity", "best.kind", "best.confidence")
    )


def _ranked_span(mention: Column, confidence: Column, learned: bool) -> Column:
    kind_rank = array_position(
        array(*map(lit, VALIDATED_KINDS), mention["kind"]), mention["kind"]
    )
    span = struct(
        *(mention[name].alias(name) for name in ("kind", "start", "end")),
        confidence.alias("confidence"),
        lit(learned).alias("learned"),
    )
    return struct(kind_rank.alias("place"), span.alias("span"))
