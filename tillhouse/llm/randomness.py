"""Statistical randomness tests for encoded tokens, implemented as column expressions.

The null hypothesis of every test is that the symbols were drawn independently and uniformly from
the token's alphabet, as in a generated key. Words, paths and identifiers get small p-values.
"""

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    cbrt,
    ceil,
    coalesce,
    exp,
    floor,
    get,
    greatest,
    instr,
    isnotnull,
    least,
    lit,
    signum,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from tillhouse.llm.arrays import let, equal_value_spans

_BASE62 = digits + ascii_uppercase + ascii_lowercase
# (name, token regex, alphabet), smallest alphabet first. The single-case base32 and base36
# patterns require a digit; otherwise every long word would match one of them.
ENCODINGS = (
    ("hex", "[0-9a-f]+", digits + "abcdef"),
    ("hex_upper", "[0-9A-F]+", digits + "ABCDEF"),
    ("base32", "(?=.*[2-7])[A-Z2-7]+", "234567" + ascii_uppercase),
    ("base36", "(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    ("base36_upper", "(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    ("base62", "[0-9A-Za-z]+", _BASE62),
    ("base64", "[0-9A-Za-z+/]+", _BASE62 + "+/"),
)
# Adjacent alphabet symbols are pooled until each chi-squared bin has this expected count.
_MIN_EXPECTED_PER_BIN = 5
# Scale and coefficients of the normal tail approximation (Abramowitz and Stegun, 26.2.17).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
_INV_SQRT_2PI = 0.3989422804014327


def score_randomness(token: Column) -> Column:
    """Return a struct of the token's inferred ``encoding`` and its randomness ``p_value``.

    The token must have at least ten standard or URL-safe base64 symbols; padding is ignored.
    The p-values are combined with Simes' method, which allows for correlation between the tests.
    """

    def score_symbols(symbols: Column, encoding: Column) -> Column:
        def run_tests(values: Column) -> Column:
            return array(*(test(values, encoding) for test in _TESTS))

        alphabet = encoding["alphabet"]
        values = transform(
            split(symbols, ""), lambda symbol: instr(alphabet, symbol) - 1
        )
        p_values = sort_array(let(values, run_tests))
        adjusted = transform(p_values, lambda p, rank: p * len(_TESTS) / (rank + 1))
        return struct(
            encoding["name"].alias("encoding"), array_min(adjusted).alias("p_value")
        )

    return let(
        translate(token, "-_=", "+/"),
        lambda symbols: let(
            _infer_encoding(symbols), lambda encoding: score_symbols(symbols, encoding)
        ),
    )


def _infer_encoding(symbols: Column) -> Column:
    def make_encoding_struct(name: str, alphabet: str) -> Column:
        num_digits = sum(map(str.isdigit, alphabet))
        fields = {
            "name": name,
            "alphabet": alphabet,
            "size": len(alphabet),
            "numerals": num_digits,
        }
        return struct(*(lit(value).alias(field) for field, value in fields.items()))

    return coalesce(
        *(
            when(symbols.rlike(f"^{pattern}$"), make_encoding_struct(name, alphabet))
            for name, pattern, alphabet in ENCODINGS
        )
    )


def _symbol_uniformity_test(values: Column, encoding: Column) -> Column:
    """Run a chi-squared test on symbol frequencies, pooled into even bins for short tokens."""
    size = encoding["size"]
    num_bins = least(size, floor(F.size(values) / _MIN_EXPECTED_PER_BIN))
    bin_ids = transform(values, lambda value: floor(value * num_bins / size))
    return _chi_squared_test(
        bin_ids, num_bins, lambda bin_id: ceil(bin_id * size / num_bins) / size
    )


def _class_uniformity_test(values: Column, encoding: Column) -> Column:
    """Run a chi-squared test on character class frequencies, which are skewed in identifiers.

    The classes are digits, uppercase letters, lowercase letters and punctuation.
    """
    size = encoding["size"]
    num_digits = encoding["numerals"]
    num_letters = len(ascii_lowercase)

    def get_class_id(value: Column) -> Column:
        return floor((value - num_digits) / num_letters) + 1

    def cumulative_prob(class_id: Column) -> Column:
        return (
            least(greatest(num_digits + (class_id - 1) * num_letters, lit(0)), size)
            / size
        )

    return _chi_squared_test(
        transform(values, get_class_id), get_class_id(size - 1) + 1, cumulative_prob
    )


def _chi_squared_test(
    bin_ids: Column, num_bins: Column, cumulative_prob: Callable[[Column], Column]
) -> Column:
    """Return the p-value of Pearson's chi-squared test, using the Wilson-Hilferty approximation.

    ``cumulative_prob(i)`` is the total expected probability of the bins before bin ``i``.
    """

    def compute_statistic(sorted_bins: Column) -> Column:
        def compute_term(run: Column) -> Column:
            bin_id = sorted_bins[run["start"]]
            expected = (cumulative_prob(bin_id + 1) - cumulative_prob(bin_id)) * F.size(
                sorted_bins
            )
            return F.pow(run["end"] - run["start"], 2) / expected

        return _array_sum(
            transform(equal_value_spans(sorted_bins), compute_term)
        ) - F.size(sorted_bins)

    variance = 2 / (9 * (num_bins - 1))
    cube_root = cbrt(let(sort_array(bin_ids), compute_statistic) / (num_bins - 1))
    return _normal_survival((cube_root - 1 + variance) / sqrt(variance))


def _runs_test(values: Column, encoding: Column) -> Column:
    """Return the p-value of a runs test on the lower and upper halves of the alphabet."""
    size = encoding["size"]
    return _lag1_p_value(transform(values, lambda value: signum(2 * value + 1 - size)))


def _serial_correlation_test(values: Column, encoding: Column) -> Column:
    """Test for correlation between the alphabet indices of consecutive symbols."""
    size = encoding["size"]
    mean = (size - 1) / 2
    stddev = sqrt((size * size - 1) / 12)
    return _lag1_p_value(transform(values, lambda value: (value - mean) / stddev))


_TESTS = (
    _symbol_uniformity_test,
    _class_uniformity_test,
    _runs_test,
    _serial_correlation_test,
)


def _lag1_p_value(scores: Column) -> Column:
    """Return the two-sided lag-1 autocorrelation p-value for scores with mean 0 and variance 1."""

    def compute_z_score(values: Column) -> Column:
        products = transform(values, lambda score, i: score * get(values, i + 1))
        return _array_sum(F.filter(products, isnotnull)) / sqrt(F.size(values) - 1)

    return 2 * _normal_survival(F.abs(let(scores, compute_z_score)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normal_survival(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z_score``."""

    def approximate_survival(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        polynomial = reduce(
            lambda acc, coef: (acc + coef) * t, reversed(_TAIL_COEFFICIENTS), 0.0
        )
        tail_prob = _INV_SQRT_2PI * exp(-z * z / 2) * polynomial
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, approximate_survival)
