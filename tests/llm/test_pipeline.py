"""Tests for the corpus pipeline. All toxic examples and benchmark items are synthetic."""

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.sources.scratch import materialise


def write_corpus(spark, corpus_dir, **tables: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        table(spark, name, tables.get(name, [])).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    footer = "\n".join(generate_text(n, 6) for n in range(700, 703))
    benchmark_item = generate_text(800, 25)
    toxic_rows = [
        (n, f"{generate_text(n, 40)} you nitwit, you buffoon") for n in range(10)
    ]
    clean_rows = [(n, generate_text(n, 150)) for n in range(10, 90)]
    stage_test_rows = [
        (100, f"{generate_text(100, 50)}\n{footer}"),
        (101, f"{generate_text(101, 50)}\n{footer}"),
        (102, footer),
        (103, generate_text(10, 150) + " again"),
        (104, f"{generate_text(104, 90)} {benchmark_item}"),
        (105, generate_text(105, 30), None, None),
    ]
    labels = [(n, int(n < 10)) for n in range(90)]
    corpus_dir = write_corpus(
        spark, tmp_path, labels=labels, benchmark=[(1, benchmark_item)]
    )
    docs = with_conflicting_columns(
        documents(
            spark, toxic_rows + clean_rows + stage_test_rows + make_edge_case_rows(5000)
        )
    )

    def collect_ids(df):
        return {row.doc_id for row in df.select("doc_id").collect()}

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(10)), {102}, {103}, {104}]
    ):
        filtered_df = materialise(stage(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert collect_ids(docs) - collect_ids(filtered_df) == dropped_ids
        docs = filtered_df
    assert docs.filter("doc_id = 101").first().text == generate_text(101, 50)

    mixture = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert mixture.columns == docs.columns and dict(mixture.dtypes)["epoch"] == "int"
    assert {105} <= collect_ids(mixture) <= collect_ids(docs) - {901, 902, 903}


def test_empty_corpus(spark, tmp_path):
    mixture = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    assert mixture.collect() == [] and "epoch" in mixture.columns
