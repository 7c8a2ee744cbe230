"""Named queries that run each operator on a corpus directory with its production settings.

Results contain counts and digests instead of full text, so two runs are cheap to compare.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.llm.corpus import read_table, text_or_empty
from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.fingerprints import compare_versions
from tillhouse.llm.identifiers import VALIDATED_KINDS
from tillhouse.llm.jaccard_join import find_near_duplicate_groups
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.mixing import MixtureConfig, mix_sources
from tillhouse.llm.personal_data import find_personal_data
from tillhouse.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, find_secrets
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity

# 1/2 web, 1/3 books and 1/6 news. Within each domain, English has 3x the weight of other languages.
TRAINING_MIX = MixtureConfig(
    domains={
        f"src{number}": "books" if number < 17 else "news" for number in range(12, 20)
    },
    domain_weights={"web": 3.0, "books": 2.0, "news": 1.0},
    language_weights={"en": 3.0},
)


def is_held_out() -> Column:
    """Flag the 25% of document ids held out from training to measure accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def compute_version_similarity(versions: DataFrame) -> DataFrame:
    """Compute the similarity of each ``text`` to its ``edited`` version and the ``next`` document."""
    return compare_versions(versions, ["edited", "next"]).select(
        "document.doc_id",
        length(text_or_empty("document.text")).cast("bigint").alias("n_chars"),
        sha2(text_or_empty("document.edited"), 256).alias("edited_sha256"),
        "fingerprint",
        col("edited.fingerprint").alias("edited_fingerprint"),
        col("edited.likeness").alias("near_edited"),
        col("next.likeness").alias("near_next"),
        size("edited.removed").alias("paragraphs_removed"),
        size("edited.added").alias("paragraphs_added"),
        col("edited.retries").alias("retries"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the validated spans."""
    doc_spans = find_personal_data(read_table(spark, data_dir, "documents")).documents
    return _summarize_spans(
        doc_spans, VALIDATED_KINDS, F.filter("spans", lambda span: ~span["learned"])
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of known-pattern matches."""
    doc_spans = find_secrets(read_table(spark, data_dir, "documents"))
    return _summarize_spans(
        doc_spans,
        SECRET_PATTERNS,
        F.filter("spans", lambda span: span["kind"] != RANDOM_KIND),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items; ``leaks`` lists them as ``item_id:edits``."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "document.doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        _format_structs(col("leaks"), "item_id", "edits").alias("leaks"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three or more lines that appeared earlier in the corpus from each document."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "document.doc_id",
        "n_lines",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        "text",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all copies of repeated substrings of 400+ bytes."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_substrings(docs, min_bytes=400, keep_first=False).select(
        "document.doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture using ``TRAINING_MIX``, with one row per sample."""
    return mix_sources(read_table(spark, data_dir, "documents"), TRAINING_MIX).select(
        "document.doc_id",
        "domain",
        "document.lang",
        "document.source",
        "epoch",
        "draw",
        "n_tokens",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard threshold on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, words=4, similarity=0.85).drop("is_first")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scored_docs.select("document.doc_id", "score", "hits").select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("hits").cast("bigint").alias("n_hits"),
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    formatted = transform(
        structs, lambda item: concat_ws(":", *(item[name] for name in fields))
    )
    return array_join(formatted, ",")


def _summarize_spans(
    doc_spans: DataFrame, kinds: Iterable[str], base_spans: Column
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("bigint")

    return doc_spans.withColumn("base", base_spans).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(_format_structs(col("base"), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(col("spans"), "kind", "start", "end").alias("spans"),
    )
