"""Column expressions that test whether a token is consistent with uniform random sampling from an alphabet."""

from __future__ import annotations

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Alphabets of common key encodings, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
    "mixed": ascii_uppercase + ascii_lowercase + digits + "+/-_",
}
CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
# P-values are rounded up to a log-scale grid with this many bins per factor of two, to keep the histogram size fixed.
GRID_STEPS = 8
MIN_P_VALUE = 2.0**-64

# Scale and coefficients for the rational approximation of the normal tail (Abramowitz and Stegun 26.2.17).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def infer_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that contains every character of ``token``.

    Letters alone are not evidence of a single-case encoding, so tokens with only letters are classified as base62.
    """
    candidates = []
    for name, alphabet in ENCODINGS.items():
        matches_alphabet = token.rlike(f"^[{re.escape(alphabet)}]+$")
        is_single_case = alphabet in (alphabet.lower(), alphabet.upper())
        candidates.append(
            F.when(
                (
                    matches_alphabet & token.rlike("[0-9]")
                    if is_single_case
                    else matches_alphabet
                ),
                name,
            )
        )
    return F.coalesce(*candidates)


def normal_survival(z: Column) -> Column:
    """Approximate the standard normal survival function, P(Z > ``z``)."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    polynomial = F.lit(0.0)
    for coefficient in reversed(_TAIL_COEFFICIENTS):
        polynomial = (polynomial + coefficient) * t
    tail_probability = polynomial * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return F.when(z >= 0, tail_probability).otherwise(1 - tail_probability)


def with_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add each ``token``'s ``encoding`` and p-values under the null hypothesis of uniform randomness in that encoding.

    * ``p_symbols``: chi-squared test on symbol counts.
    * ``p_classes``: chi-squared test on counts pooled by character class, which retains power on short tokens.
    * ``p_runs``: two-sided runs test on the lower and upper halves of the alphabet.
    * ``p_serial``: two-sided serial correlation test on adjacent symbols.
    * ``p_value``: the minimum of the four, with Bonferroni correction.

    Tokens must have at least two characters, all from the largest alphabet. Null tokens produce nulls.
    """
    token = F.col("token")
    alphabet = F.col("alphabet")
    centred = F.col("centred")
    length = F.length(token)
    alphabet_size = F.length(alphabet)
    midpoint = (alphabet_size + 1) / 2
    alphabet_map = F.create_map(
        *(F.lit(part) for entry in ENCODINGS.items() for part in entry)
    )
    prepared = (
        tokens.withColumn("encoding", infer_encoding(token))
        .withColumn("alphabet", alphabet_map[F.col("encoding")])
        .withColumn(
            "centred",
            F.transform(
                F.split(token, ""), lambda char: F.instr(alphabet, char) - midpoint
            ),
        )
        .withColumn(
            "products",
            F.zip_with(
                F.slice(centred, 1, length - 1), F.slice(centred, 2, length), _multiply
            ),
        )
    )

    def chi_squared_term(observed: Column, class_size: Column) -> Column:
        expected = length / alphabet_size * class_size
        return F.coalesce(
            F.try_divide(F.pow(observed - expected, 2), expected), F.lit(0.0)
        )

    def symbol_chi_squared_term(symbol: Column) -> Column:
        return chi_squared_term(length - F.length(F.replace(token, symbol)), F.lit(1))

    class_counts = [
        (F.regexp_count(token, pattern), F.regexp_count(alphabet, pattern))
        for pattern in map(F.lit, CHARACTER_CLASSES)
    ]
    n_classes = sum((class_size > 0).cast("int") for _, class_size in class_counts)
    n_sign_changes = F.size(F.filter("products", lambda product: product < 0))
    z_scores = {
        "symbols": _chi_squared_to_z_score(
            _total(F.transform(F.split(alphabet, ""), symbol_chi_squared_term)),
            alphabet_size - 1,
        ),
        "classes": _chi_squared_to_z_score(
            sum(chi_squared_term(*counts) for counts in class_counts), n_classes - 1
        ),
        "runs": F.abs(2.0 * n_sign_changes - (length - 1)) / F.sqrt(length - 1),
        "serial": F.abs(_total(F.col("products")))
        / ((alphabet_size * alphabet_size - 1) / 12)
        / F.sqrt(length - 1),
    }
    n_tails = {"symbols": 1, "classes": 1, "runs": 2, "serial": 2}
    p_values = {
        f"p_{test}": n_tails[test] * normal_survival(F.col(f"z_{test}"))
        for test in z_scores
    }
    scored_tokens = prepared.withColumns(
        {f"z_{test}": z_score for test, z_score in z_scores.items()}
    ).withColumns(p_values)
    combined_p_value = F.when(
        token.isNotNull(), F.least(len(p_values) * F.least(*p_values), F.lit(1.0))
    )
    return scored_tokens.select(
        *tokens.columns, "encoding", *p_values, combined_p_value.alias("p_value")
    )


def filter_random_tokens(
    scored_tokens: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Keep rows where randomness is not rejected. Requires ``token_hash``, ``length``, ``encoding`` and ``p_value``.

    Rejection uses the Benjamini-Hochberg procedure, so the expected fraction of dropped tokens that are truly random
    is at most ``false_discovery_rate``. Test power grows with token length, so thresholds are stratified by encoding
    and length bucket (two buckets per doubling). Each distinct token in the corpus is counted once. There are fewer
    than 600 strata, so the thresholds are broadcast.
    """
    stratum_cols = ["encoding", "length_class"]
    binned = scored_tokens.withColumns(
        {
            "length_class": F.floor(2 * F.log2("length")),
            "surprise": F.floor(
                -GRID_STEPS * F.log2(F.greatest("p_value", F.lit(MIN_P_VALUE)))
            ),
        }
    )
    histogram = binned.groupBy(*stratum_cols, "surprise").agg(
        F.count_distinct("token_hash").alias("tokens")
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    cumulative_fraction = F.sum("tokens").over(
        stratum_window.orderBy(F.desc("surprise"))
    ) / F.sum("tokens").over(stratum_window)
    thresholds = (
        histogram.withColumn(
            "significant",
            F.pow(2.0, -F.col("surprise") / GRID_STEPS)
            <= false_discovery_rate * cumulative_fraction,
        )
        .filter("significant")
        .groupBy(*stratum_cols)
        .agg(F.min("surprise").alias("threshold"))
    )
    with_thresholds = binned.join(F.broadcast(thresholds), stratum_cols, "left")
    return with_thresholds.filter("threshold IS NULL OR surprise < threshold").select(
        *scored_tokens.columns
    )


def _chi_squared_to_z_score(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)


def _multiply(left: Column, right: Column) -> Column:
    return left * right


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
