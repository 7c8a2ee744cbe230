"""Tests for PII detection. All addresses and numbers are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tillhouse.llm.identifiers import find_validated_spans
from tillhouse.llm.personal_data import find_personal_data
from tillhouse.llm.queries import personal_data_spans

NUMBERS = ["12", "255", "256", "1.2", "4111 1111 1111 1111", "+44 20 7946"]
FRAGMENTS = [*"a@._-+ ()0é", "@b.c", *NUMBERS]


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    def passes_luhn(number):
        doubled = (
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
        )
        return sum(map(int, "".join(doubled))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts: list[str], **options) -> list[list[tuple]]:
    df = find_personal_data(
        documents(spark, list(enumerate(texts))), **options
    ).documents
    return [
        [
            (span.kind, texts[row.doc_id][span.start : span.end], span.learned)
            for span in row.spans
        ]
        for row in sorted(df.collect())
    ]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_validated_spans_match_reference_regexes(text):
    assert list(find_validated_spans(text)) == find_reference_spans(text)


def test_long_runs_take_linear_time():
    assert (
        list(find_validated_spans("a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1"))
        == []
    )


def test_learned_patterns_detect_unseen_formats_and_bootstrap_new_patterns(spark):
    local_numbers = [f"555-01{number:02}" for number in range(40)]
    texts = [
        "Her pager reads 77 88 99 now",
        "The invoice total 4455-6677 is due",
        *(f"Please ring {number} tonight" for number in local_numbers),
        *(f"His pager reads {number} today" for number in local_numbers),
        *(f"Please ring +1 202 555 0{number:03} tonight" for number in range(160)),
    ]
    spans = collect_pii_spans(spark, texts)
    assert spans[0] == [("phone", "77 88 99", True)]
    assert spans[1] == []
    assert spans[2] == [("phone", "555-0100", True)]
    assert spans[-1] == [("phone", "+1 202 555 0159", False)]
    assert collect_pii_spans(spark, texts, max_passes=1)[0] == []


def test_context_learned_from_numbers_detects_codes_without_double_counting(spark):
    texts = ["ring AB-1234/5", "order CD-6789/0", "ring 555-0100"]
    texts += [f"ring +1 202 555 0{number:03}" for number in range(40)]
    result = find_personal_data(documents(spark, list(enumerate(texts))), max_passes=1)
    (code_span,), order_spans, (number_span,), *_ = (
        row.spans for row in sorted(result.documents.collect())
    )
    assert code_span[:3] == ("phone", 5, 14) and code_span.learned and order_spans == []
    assert number_span.confidence == max(
        row.confidence for row in result.patterns.collect()
    )


def test_frequent_pattern_does_not_stop_bootstrapping_of_rare_patterns(spark):
    texts = ["Her beeper shows 77 88 99 again"]
    for number in range(20):
        first_phone = f"555-01{number:02}"
        second_phone = f"555-02{number:02}"
        texts += [
            f"Please ring {first_phone} tonight",
            f"Her beeper shows {second_phone} again",
        ]
        texts += [
            f"His pager reads 555-{number + offset:04} today"
            for offset in (100, 1000, 1020)
        ]
        texts += [f"His pager reads {second_phone} today"]
    texts += [f"Please ring 555-{number} tonight" for number in range(1000, 5000)]
    texts += [f"Please ring +1 202 55{number:05} tonight" for number in range(24_000)]
    assert collect_pii_spans(spark, texts)[0] == [("phone", "77 88 99", True)]


def test_custom_seeds_bootstrap_new_pii_type_and_duplicates_add_no_weight(
    spark, large_data_plans
):
    badges = [("badge", f"EMP-{number:04}") for number in range(20)]
    seeds = spark.createDataFrame([*badges, (None, "x")], "kind string, entity string")
    texts = ["staff badge ZX-99120", "fax 555-0199", *["fax +1 202 555 0100"] * 50]
    spans = collect_pii_spans(
        spark, texts + [f"staff badge {code}" for _, code in badges], seeds=seeds
    )
    assert spans[:2] == [[("badge", "ZX-99120", True)], []]
    assert spans[-1] == [("badge", "EMP-0019", True)]


def test_edge_case_and_empty_tables(spark):
    rows = [*make_edge_case_rows(), (1, "😀 10.0.0.1 a@example.com")]
    docs = with_conflicting_columns(documents(spark, rows))
    result = find_personal_data(docs).documents.collect()
    assert len(result) == len(rows)
    assert [span[:3] for row in result for span in row.spans] == [
        ("email", 11, 24),
        ("ip", 2, 10),
    ]
    assert find_personal_data(docs.limit(0)).documents.collect() == []


def test_query_returns_all_validated_spans(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for row in personal_data_spans(spark, sample_dir).join(docs, "doc_id").collect():
        expected = find_reference_spans(row.text)
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert {":".join(map(str, span)) for span in expected} <= set(
            row.spans.split(",")
        )
