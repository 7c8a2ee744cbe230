"""The insults here are synthetic test data and are not directed at anyone."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.abuse import AbuseDetector, Lexicon, tokenize
from tillhouse.llm.lexicon import FuzzyLexicon, allowed_edits
from tillhouse.llm.queries import is_held_out, toxicity_scores, read_training_labels
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity, remove_toxic_docs

INSULTS = ["numbskull", "nitwit", "dimwit", "buffoon"]
WORDS = st.text("abc", min_size=1, max_size=11)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(max_examples=300)
@given(st.sets(WORDS, max_size=12), st.lists(WORDS, max_size=12))
def test_automaton_finds_terms_within_allowed_edit_distance(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in [*words, *(term[1:] + "a" for term in terms)]:
        distances = ((term, edit_distance(word, term)) for term in sorted(terms))
        expected = [
            (term, edits) for term, edits in distances if edits <= allowed_edits(term)
        ]
        assert lexicon.near(word) == expected


def test_detector_matches_spelling_variants_and_classifies_context():
    detector = AbuseDetector(Lexicon({"buffoons": (0, 9)}, 0.1, frozenset(INSULTS)))
    cases = {
        "You NUMSKUL!": [("numbskull", 2, "addressed")],
        "what a n1tw1t, a d*mwit": [("nitwit", 0, "plain"), ("dimwit", 1, "plain")],
        "The sign read “go home, you nitwit” in red": [("nitwit", 0, "quoted")],
        "The paper called the mayor a buffoon": [("buffoon", 0, "reported")],
        'A 24" screen for a dimwit': [("dimwit", 0, "plain")],
        "The opera has two buffoons": [],
    }
    for text, expected in cases.items():
        assert [hit[2:5] for hit in detector.hits(tokenize(text))] == expected


def test_fuzzy_lookup_matches_brute_force_after_random_edits():
    rng = random.Random(2)
    terms = {"".join(rng.choices("abcdé", k=length)) for length in [*range(2, 15)] * 3}
    lexicon = FuzzyLexicon(terms)
    for word in sorted(terms) * 10:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "a", "x"])
                + word[pos + rng.randint(0, 1) :]
            )
        distances = ((term, edit_distance(word, term)) for term in sorted(terms))
        expected = [
            (term, edits) for term, edits in distances if edits <= allowed_edits(term)
        ]
        assert lexicon.near(word) == expected


def test_misspellings_of_often_quoted_and_rare_terms_are_weighted_by_term_strength():
    lexicon = Lexicon({"numbskull": (80, 20), "nitwit": (3, 0)}, 0.1)
    hits = AbuseDetector(lexicon).hits(tokenize("numskull numb5ku1l nitwitt n1tw1t"))
    assert [hit.term for hit in hits] == ["numbskull", "numbskull", "nitwit", "nitwit"]
    assert all(
        0 < hit.weight <= lexicon.strength(*lexicon.counts[hit.term]) < 0.9
        for hit in hits
    )


def test_trained_model_rejects_misspelled_abuse_but_keeps_quotations(spark):
    rng = random.Random(1)
    labels = [(n, int(n % 8 == 0)) for n in range(400)]
    rows = [
        (n, " ".join([generate_text(n, 80), *rng.sample(INSULTS, 2 * is_toxic)]))
        for n, is_toxic in labels
    ]
    labels += [(None, 1), (3, None), (5000, 1), labels[0]]
    model = fit_toxicity(documents(spark, rows), table(spark, "labels", labels))
    texts = [
        "you numskull, you nitwitt",
        'he wrote "you numbskull, you nitwit"',
        "good morning",
    ]
    unseen_docs = documents(
        spark, [(n, f"{generate_text(999, 60)} {text}") for n, text in enumerate(texts)]
    )
    assert [row.doc_id for row in remove_toxic_docs(unseen_docs, model).collect()] == [
        1,
        2,
    ]


def test_handles_edge_case_rows_and_empty_labels(spark):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (1, "you dimwit")])
    )
    model = fit_toxicity(
        docs, with_conflicting_columns(table(spark, "labels", [])), ["Dimwit"]
    )
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert len(set(scores[:-1])) == 1 and 0 < scores[0] < 0.3 < scores[-1] < 1
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_held_out_precision_and_recall(spark, large_sample_dir):
    assert read_training_labels(spark, large_sample_dir).filter(is_held_out()).isEmpty()
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives = F.sum(col("toxic") * col("predicted"))
    precision, recall = held_out_df.agg(
        true_positives / F.sum("predicted"), true_positives / F.sum("toxic")
    ).first()
    assert precision >= 0.9 and recall >= 0.85
