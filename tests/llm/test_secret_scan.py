"""All keys and passwords here are synthetic test data, mostly from a seeded generator."""

import random
import re
from hashlib import sha256

from pyspark.sql.functions import col

from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tillhouse.llm.queries import secret_spans
from tillhouse.llm.randomness import ENCODINGS, score_randomness
from tillhouse.llm.secret_scan import find_secrets

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
IDENTIFIER_PARTS = "abstract factory request handler service manager default builder context stream".split()


def find_reference_spans(text: str) -> list[tuple]:
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_patterns_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["Token", "API_KEY=", "secret: ", *"=\"' \n😀ſ"]
    fragments += ["AKIA", "EXAMPLE7", "0123abcd", "x" * 6]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    rows = [
        *enumerate(texts),
        (400, "é 0123456789abcdef" * 5000),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    results = find_secrets(docs).collect()
    text_by_id = dict(rows)
    assert len(results) == len(rows)
    for row in results:
        pattern_spans = [tuple(span) for span in row.spans if span.kind != "random"]
        assert pattern_spans == find_reference_spans(text_by_id[row.doc_id] or "")
    assert find_secrets(docs.limit(0)).collect() == []


def test_p_values_of_random_tokens_are_calibrated(spark):
    rng = random.Random(2)
    tokens = [
        (name, "".join(rng.choices(alphabet, k=length)))
        for name, _, alphabet in ENCODINGS
        for length in [24, 40, 400] * 100
    ]
    scored_df = spark.createDataFrame(tokens, "made string, token string").select(
        "*", score_randomness(col("token")).alias("result")
    )
    rows = scored_df.collect()
    assert 0.02 < sum(row.result.p_value < 0.05 for row in rows) / len(rows) < 0.07
    assert all(row.result.encoding == row.made for row in rows if len(row.token) == 400)


def test_detects_random_keys_and_ignores_identifiers(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 64)))
        for _, _, alphabet in ENCODINGS[1:] * 50
    ]
    identifiers = [
        separator.join(map(case_fn, rng.choices(IDENTIFIER_PARTS, k=rng.randint(4, 7))))
        for separator, case_fn in [
            ("", str.title),
            ("_", str.upper),
            ("/", str),
            ("", str),
        ]
        * 75
    ]
    texts = [f"é {token} end" for token in [*keys, *identifiers, "AB12" * 10]]
    results = sorted(find_secrets(documents(spark, list(enumerate(texts)))).collect())
    detected = [
        row.spans == [("random", 2, len(text) - 4)] for row, text in zip(results, texts)
    ]
    assert sum(detected[: len(keys)]) >= 0.97 * len(keys)
    assert sum(detected[len(keys) :]) <= 0.03 * len(identifiers) and not detected[-1]


def test_detects_short_keys_and_ignores_short_words(spark):
    rng = random.Random(4)
    alphabets = [
        alphabet for name, _, alphabet in ENCODINGS if name in ("base32", "base62")
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in [12, 16, 19] * 40
    ]
    words = [
        "understanding",
        "Switzerland",
        "getRequest",
        "well-known-fact",
        "2020-01-01",
    ]
    texts = [f"é {token} end" for token in [*keys, *words]]
    results = sorted(find_secrets(documents(spark, list(enumerate(texts)))).collect())
    detected = [
        row.spans == [("random", 2, len(text) - 4)] for row, text in zip(results, texts)
    ]
    assert sum(detected[: len(keys)]) >= 0.93 * len(keys)
    assert not any(row.spans for row in results[len(keys) :])


def test_query_hashes_known_pattern_spans(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for row in secret_spans(spark, sample_dir).join(docs, "doc_id").collect():
        serialized = ",".join(
            ":".join(map(str, span)) for span in find_reference_spans(row.text)
        )
        assert row.base_sha256 == sha256(serialized.encode()).hexdigest()
        assert row.n_hex == serialized.count("hex")
