"""Small test corpora with synthetic text generated from random syllables."""

import random

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.llm.corpus import SCHEMAS

_SYLLABLES = "ba ke di mo lu ré sä ti po zu ne ga".split()
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "document key row score hits leaks leaf epoch draw domain n_tokens identity hash line removed "
    "digest digests node first start end content anchor mentions tokens known spans repeat a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def table(spark, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, language, source) tuples."""
    full_rows = [(*row, "en", "web")[:4] + (len(row[1] or ""),) for row in rows]
    return table(spark, "documents", full_rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Build rows with null, empty, whitespace-only, non-BMP Unicode and long texts.

    Also includes a duplicate row, a duplicate id with different text, and a null id.
    """
    return [
        (901, None),
        (902, ""),
        (903, " \n\n\t\n\n\n"),
        (904, "😀 𝔘ñí\u2028code\x00"),
        (905, generate_text(905, long_text_words)),
        (906, generate_text(906, 120)),
        (906, generate_text(906, 120)),
        (906, generate_text(907, 120)),
        (None, generate_text(908, 120)),
    ]


def sort_distinct_documents(rows: list[tuple]) -> list[tuple]:
    """Return distinct documents sorted by id, nulls last.

    Rows that share an id must not have overlapping text.
    """
    distinct = {(doc_id, text or "") for doc_id, text in rows}
    return sorted(distinct, key=lambda row: (row[0] is None, row[0] or 0, row[1]))


def index_by_document(df: DataFrame) -> dict[tuple, object]:
    """Index rows by (doc_id, text), asserting that rows with the same key are identical."""
    rows_by_doc = {}
    for row in df.collect():
        assert (
            rows_by_doc.setdefault((row.document.doc_id, row.document.text or ""), row)
            == row
        )
    return rows_by_doc


def assert_equals_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert sorted(map(tuple, df.collect())) == sorted(expected.fetchall())
