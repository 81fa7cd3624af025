"""Statistical tests of whether a token was drawn uniformly at random from its alphabet, as column expressions."""

from __future__ import annotations

import re
from functools import reduce
from math import log, pi
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.llm.expressions import let

# Alphabets of common encodings, smallest first, each ordered by symbol value.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
_CHAR_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")
# Matches plain numbers and words, including those joined by hyphens, underscores or slashes.
_PLAIN_WORD_PATTERN = "^(?:[^A-Za-z]*+|[^a-z0-9]*+|[A-Z]?[^A-Z0-9]*+)$"


def infer_encoding(token: Column) -> Column:
    """Return the matching encoding with the smallest alphabet, or null if none matches or the token is a plain word."""
    candidates = [
        F.when(token.rlike(f"^[{re.escape(symbols)}]++$"), name)
        for name, symbols in ALPHABETS.items()
    ]
    return F.when(~token.rlike(_PLAIN_WORD_PATTERN), F.coalesce(*candidates))


def log_p_values(token: Column, encoding: Column) -> Column:
    """Return the natural logs of four p-values under the null hypothesis of independent, uniform symbols.

    - ``symbols``: chi-squared test that all symbols of the alphabet are equally frequent.
    - ``classes``: chi-squared test on uppercase, lowercase and other characters, which has power for short tokens.
    - ``runs``: runs test on the lower and upper halves of the alphabet.
    - ``serial``: serial correlation test on the values of adjacent symbols.
    """
    alphabet = F.create_map(
        *(F.lit(text) for pair in ALPHABETS.items() for text in pair)
    )[encoding]
    alphabet_size = F.length(alphabet)
    token_length = F.length(token)

    def chi_squared_term(observed: Column, probability: Column) -> Column:
        return F.coalesce(
            F.try_divide(
                F.pow(observed - token_length * probability, 2),
                token_length * probability,
            ),
            F.lit(0.0),
        )

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    def count_occurrences(symbol: Column) -> Column:
        return token_length - F.length(F.replace(token, symbol))

    symbol_statistic = sum_array(
        F.transform(
            F.split(alphabet, ""),
            lambda symbol: chi_squared_term(
                count_occurrences(symbol), 1 / alphabet_size
            ),
        )
    )
    class_probs = [
        F.regexp_count(alphabet, F.lit(pattern)) / alphabet_size
        for pattern in _CHAR_CLASSES
    ]
    class_terms = [
        chi_squared_term(F.regexp_count(token, F.lit(pattern)), prob)
        for pattern, prob in zip(_CHAR_CLASSES, class_probs)
    ]
    class_count = reduce(add, (F.signum(prob) for prob in class_probs))

    # The mean product of adjacent z-scores is the serial correlation, and a negative product marks the end of a run.
    stddev = F.sqrt((alphabet_size * alphabet_size - 1) / 12)
    z_scores = F.transform(
        F.split(token, ""),
        lambda symbol: (F.instr(alphabet, symbol) - (alphabet_size + 1) / 2) / stddev,
    )
    lag_products = let(
        z_scores,
        lambda scores: F.transform(
            F.slice(scores, 2, token_length - 1), lambda z, i: z * scores[i]
        ),
    )
    return let(
        lag_products,
        lambda products: F.struct(
            _log_chi_squared_tail(symbol_statistic, alphabet_size - 1).alias("symbols"),
            _log_chi_squared_tail(reduce(add, class_terms), class_count - 1).alias(
                "classes"
            ),
            _log_two_sided_p_value(
                sum_array(F.transform(products, lambda product: F.signum(product)))
                / F.sqrt(token_length - 1)
            ).alias("runs"),
            _log_two_sided_p_value(
                sum_array(products) / F.sqrt(token_length - 1)
            ).alias("serial"),
        ),
    )


def p_value(token: Column, encoding: Column) -> Column:
    """Combine the four tests by Fisher's method. The result is small for structured tokens, uniform for random ones."""
    test_results = log_p_values(token, encoding)
    neg_log_sum = let(
        test_results,
        lambda log_p: -(log_p.symbols + log_p.classes + log_p.runs + log_p.serial),
    )
    return let(neg_log_sum, lambda x: F.exp(-x) * (1 + x + x * x / 2 + x * x * x / 6))


def _log_chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the log of the chi-squared upper-tail probability with the Wilson-Hilferty cube-root transform."""
    variance = 2 / (9 * degrees_of_freedom)
    return let(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance),
        lambda z: F.when(z >= 0, _log_normal_tail(z)).otherwise(
            F.log1p(-F.exp(_log_normal_tail(-z)))
        ),
    )


def _log_two_sided_p_value(statistic: Column) -> Column:
    return let(
        F.abs(statistic), lambda z: F.least(log(2) + _log_normal_tail(z), F.lit(0.0))
    )


def _log_normal_tail(z: Column) -> Column:
    """Return the log of the normal upper-tail probability for z >= 0 (Borjesson-Sundberg, accurate to 1.2%)."""
    return (
        -z * z / 2
        - log(2 * pi) / 2
        - F.log((1 - 1 / pi) * z + F.sqrt(z * z + 2 * pi) / pi)
    )
