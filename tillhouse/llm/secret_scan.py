"""Detect credentials by known patterns and by randomness, using only DataFrame functions.

Long tokens, and shorter ones that mix character classes, go through the tests in
``randomness.py``. A token is flagged as a secret unless the tests reject randomness. The
Benjamini-Hochberg procedure controls the false discovery rate of those rejections over the corpus'
distinct tokens, stratified by encoding and length band. The tests are therefore strict where most
tokens are words and lenient where most are keys. Texts are read once and never shuffled, and no
token text is written to scratch storage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    create_map,
    desc,
    exists,
    floor,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.arrays import let, prefix_sums, span
from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.randomness import score_randomness
from tillhouse.sources.scratch import materialise

# Known secret formats: kind -> (regex, capture group of the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
RANDOM_KIND = "random"

_SYMBOL = "[A-Za-z0-9+/_-]"
_JOINED_WORDS = f"(?:[A-Z]?[a-z]{{2,}}+|[+/_-])++(?!{_SYMBOL})"
# Matches tokens that mix letters and digits, or that mix case without being camelCase words.
_MIXED_CLASS_LOOKAHEAD = f"(?={_SYMBOL}*[0-9])(?={_SYMBOL}*[A-Za-z])|(?={_SYMBOL}*[a-z][A-Z])(?!{_JOINED_WORDS})"

_BANDS_PER_DOUBLING = 2
# P-values are bucketed on a log scale so that Benjamini-Hochberg needs no global sort.
_LEVELS_PER_HALVING = 8
_MIN_P_VALUE = 2.0**-60


def find_secrets(
    docs: DataFrame,
    min_length: int = 20,
    false_discovery_rate: float = 0.01,
    min_mixed_length: int = 10,
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``) for each input row.

    Spans use code point offsets and are sorted by start. Each known pattern yields its full,
    leftmost non-overlapping matches, except those whose secret is too short. A random token is
    added as ``"random"`` unless one of those matches contains it. Null or empty text has no spans.
    IDs are passed through, and duplicate rows or tokens do not affect classification.

    Args:
        min_length: minimum length at which every token is tested. Below 20 symbols, the tests
            alone cannot distinguish words from keys.
        false_discovery_rate: expected fraction of truly random tokens among those classified as
            non-random.
        min_mixed_length: minimum length for testing tokens that mix letters and digits, or that
            mix case without being camelCase words. These get separate length bands.
    """
    min_token_length = min(min_length, min_mixed_length)
    if min_token_length < 10:
        raise ValueError("Tokens of under 10 symbols cannot be tested for randomness")
    text = text_or_empty()
    known_spans = concat(
        *(
            _find_pattern_spans(text, kind, *spec)
            for kind, spec in SECRET_PATTERNS.items()
        )
    )
    start_pattern = f"(?<!{_SYMBOL})(?={_SYMBOL}{{{min_token_length}}})(?:(?={_SYMBOL}{{{min_length}}})|{_MIXED_CLASS_LOOKAHEAD})"
    tokens = _find_matches(text, f"{start_pattern}{_SYMBOL}+={{0,2}}")
    scanned_df = materialise(
        docs.select(
            "doc_id", known_spans.alias("known"), tokens.alias("tokens")
        ).withColumn(
            "tokens", transform("tokens", lambda token: _score_token(token, min_length))
        )
    )
    thresholds = _compute_fdr_thresholds(
        scanned_df.select(inline("tokens")), false_discovery_rate
    )

    def is_new_secret(token: Column) -> Column:
        is_non_random = token["level"] >= try_element_at(thresholds, token["stratum"])
        is_known = exists(
            "known",
            lambda match: (match["start"] <= token["start"])
            & (token["end"] <= match["end"]),
        )
        return ~coalesce(is_non_random, lit(False)) & ~is_known

    random_spans = transform(
        F.filter("tokens", is_new_secret), lambda token: _make_span(RANDOM_KIND, token)
    )
    # The sort is stable, so spans with the same start keep the order of their kinds.
    sorted_spans = array_sort(
        concat("known", random_spans), lambda a, b: a["start"] - b["start"]
    )
    return scanned_df.select("doc_id", sorted_spans.alias("spans"))


def _make_span(kind: str, match: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``text`` of each match, deriving offsets from gap lengths."""

    def make_match_span(match: Column, end: Column) -> Column:
        return span(end - length(match), end).withField("text", match)

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(zip_with(gaps, matches, lambda a, b: length(a) + length(b)))
        return when(
            size(matches) > 0, zip_with(matches, ends, make_match_span)
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, group: int, min_length: int
) -> Column:
    valid_matches = F.filter(
        _find_matches(text, pattern),
        lambda match: length(regexp_extract(match["text"], pattern, group))
        >= min_length,
    )
    return transform(valid_matches, lambda match: _make_span(kind, match))


def _score_token(token: Column, min_length: int) -> Column:
    def make_token_struct(result: Column) -> Column:
        length_band = floor(log2(length(token["text"])) * _BANDS_PER_DOUBLING)
        short_tag = when(
            length(translate(token["text"], "=", "")) < min_length, "short"
        )
        neg_log2_p = -log2(greatest(result["p_value"], lit(_MIN_P_VALUE)))
        return struct(
            token["start"].alias("start"),
            token["end"].alias("end"),
            xxhash64(token["text"]).alias("hash"),
            concat_ws("/", result["encoding"], length_band, short_tag).alias("stratum"),
            floor(neg_log2_p * _LEVELS_PER_HALVING).alias("level"),
        )

    return let(score_randomness(token["text"]), make_token_struct)


def _compute_fdr_thresholds(tokens: DataFrame, fdr: float) -> Column:
    """Return a map from each stratum to the minimum level at which its tokens are non-random.

    The collected result is small: seven encodings and the possible length bands give at most 400
    strata, each with at most 481 levels.
    """
    stratum_window = Window.partitionBy("stratum")
    cumulative_count = F.sum("count").over(stratum_window.orderBy(desc("level")))
    thresholds = (
        tokens.groupBy("stratum", "level")
        .agg(count_distinct("hash").alias("count"))
        .withColumn(
            "allowed", fdr * cumulative_count / F.sum("count").over(stratum_window)
        )
        .filter(F.pow(0.5, col("level") / _LEVELS_PER_HALVING) <= col("allowed"))
        .groupBy("stratum")
        .agg(F.min("level"))
        .collect()
    )
    return create_map(*(lit(value) for row in thresholds for value in row)).cast(
        "map<string,bigint>"
    )
