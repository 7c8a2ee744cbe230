"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All
stages except the last preserve the input schema, including any extra columns. Null and empty texts
pass every filter but are excluded from the mixture because they have no tokens. Null ids,
languages and sources are treated as ordinary values. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.llm.corpus import read_table, stored_step
from tillhouse.llm.decontamination import drop_contaminated_documents
from tillhouse.llm.jaccard_join import remove_near_duplicates
from tillhouse.llm.line_dedup import deduplicate_document_lines
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.queries import TRAINING_MIX, read_training_labels
from tillhouse.llm.toxicity import fit_toxicity, remove_toxic_docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the corpus labels.

    Duplicate rows receive the same classification.
    """
    return remove_toxic_docs(
        docs, fit_toxicity(docs, read_training_labels(spark, sf_dir))
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents this leaves blank."""
    return deduplicate_document_lines(docs, window=3)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group and deduplicate identical rows."""
    return remove_near_duplicates(docs, words=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or approximate match of a benchmark item."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the weighted training mixture, with one row for each time a document is sampled.

    Adds ``domain``, ``epoch``, ``draw`` and ``n_tokens``, overwriting any input columns with the
    same names.
    """
    mixture = mix_sources(docs, TRAINING_MIX)
    document = col("document")
    for name in mixture.drop("document").columns:
        document = document.withField(name, col(name))
    return mixture.select(document.alias("used")).select("used.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""

    @stored_step
    def apply_stage(docs: DataFrame, stage) -> DataFrame:
        return stage(spark, docs, sf_dir)

    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = apply_stage(docs, stage)
    return docs
