from pyspark.sql.functions import array, col, lit

from tillhouse.llm.arrays import uncovered_spans, merge_spans, prefix_sums, span


def test_merges_nested_and_adjacent_spans_and_finds_gaps(spark):
    spans = [(30, 31), (2, 20), (3, 5), (8, 9), (20, 22), (25, 40), (26, 27)]
    merged = merge_spans(array(*(span(lit(start), lit(end)) for start, end in spans)))
    result = spark.range(1).select(merged, uncovered_spans(merged, lit(40))).first()
    assert tuple(result) == ([(2, 22), (25, 40)], [(0, 2), (22, 25)])


def test_prefix_sums(spark):
    df = spark.createDataFrame(
        [([],), ([4],), ([1, 2, 3, 4, 5],)], "numbers array<int>"
    )
    sums = df.select(prefix_sums(col("numbers"))).collect()
    assert [row[0] for row in sums] == [[], [4], [1, 3, 6, 10, 15]]
