"""Test secret scanning. All credentials in this file are fake."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm.randomness import (
    ENCODINGS,
    filter_random_tokens,
    with_randomness_tests,
)
from spendlens.llm.secret_scan import find_secrets
from tests.llm.support import (
    assert_jvm_only_plan,
    assert_per_row,
    make_corpus,
    sort_distinct_documents,
    make_edge_case_rows,
)
from tests.support import table

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_expected_spans(text):
    spans = [
        (match.start(), 0, "assign", match.end())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    for rank, (kind, pattern, min_length) in enumerate(
        [("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)], 1
    ):
        spans += [
            (match.start(), rank, kind, match.end())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def run_randomness_tests(spark, tokens):
    return with_randomness_tests(
        table(spark, "token string", [(token,) for token in tokens])
    ).toPandas()


def test_finds_known_patterns_at_code_point_offsets(spark, capsys):
    rng = random.Random(1)
    parts = [
        "Token",
        "api_key",
        "PASSWD'",
        " = ",
        ":",
        '"',
        "AKIA",
        "ABCDEFGH2345",
        "0123456789ab",
    ]
    parts += ["é😀", " ", "\n", "ſecret"]
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(200)] + [
        "token=token: abcdefg",
        "secret=abcdef, " * 5000,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        *make_edge_case_rows(rng),
    ]
    known_spans_sql = "transform(filter(secrets, s -> s.kind != 'random'), s -> concat_ws(':', s.kind, s.start, s.end))"
    result = find_secrets(
        make_corpus(spark, rows).withColumn("secrets", F.lit(1))
    ).withColumn("known", F.expr(known_spans_sql))
    assert_jvm_only_plan(result, capsys)
    assert_per_row(
        result,
        rows,
        {row: (find_expected_spans(row[1]),) for row in sort_distinct_documents(rows)},
        "known",
    )


def test_reports_random_keys_but_not_benign_long_tokens(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(32, 64)))
        for alphabet in ENCODINGS.values()
        for _ in range(50)
    ]
    benign_tokens = [
        *(
            "internationalizations",
            "Donaudampfschifffahrtsgesellschaft",
            "getUserAccountBalanceByIdentifier",
        ),
        *(
            "usr/local/share/applications/editor",
            "MAXIMUM_NUMBER_OF_RETRIES",
            "a-rather-long-article-title",
        ),
        *("-" * 40, "0" * 32, "a1" * 16, "12345678901234567890123456"),
    ]
    result = find_secrets(
        make_corpus(
            spark, [(i, f"é {token}.") for i, token in enumerate(keys + benign_tokens)]
        )
    )
    spans = (
        result.select("text", F.inline("secrets")).where("kind = 'random'").collect()
    )
    reported = {span.text[span.start : span.end] for span in spans}
    assert reported <= set(keys) and len(reported) >= 0.97 * len(keys)


def test_p_values_are_calibrated_on_random_tokens(spark):
    rng = random.Random(3)
    result = run_randomness_tests(
        spark, ["".join(rng.choices(ENCODINGS["hex"], k=200)) for _ in range(2000)]
    )
    assert set(result.encoding) == {"hex"}
    for column in ("p_symbols", "p_classes", "p_runs", "p_serial"):
        assert (result[column] < 0.1).mean() == pytest.approx(0.1, abs=0.03), column


def test_each_randomness_test_detects_its_target_pattern(spark):
    rng = random.Random(4)
    few_symbols = "".join(rng.choices("0169bf", k=96))
    sorted_symbols = "".join(sorted(ENCODINGS["hex"] * 6))
    result = run_randomness_tests(
        spark,
        [few_symbols, sorted_symbols, "".join(rng.sample(string.ascii_lowercase, 26))],
    )
    assert result.p_symbols[0] < 1e-6 and result.p_runs[0] > 0.01
    assert (
        result.p_symbols[1] > 0.99 and max(result.p_runs[1], result.p_serial[1]) < 1e-6
    )
    assert result.p_symbols[2] > 0.5 and result.p_classes[2] < 1e-6


def test_step_up_threshold_is_computed_per_length_bucket(spark):
    p_values = {20: [2.0**-7] * 9 + [0.5], 80: [2.0**-7] + [0.5] * 9}
    rows = [
        (i, length, "hex", p)
        for length, values in p_values.items()
        for i, p in enumerate(values)
    ]
    random_tokens = filter_random_tokens(
        table(
            spark, "token_hash long, length int, encoding string, p_value double", rows
        ),
        0.01,
    )
    assert np.bincount([row.length for row in random_tokens.collect()])[
        [20, 80]
    ].tolist() == [1, 10]


def test_handles_empty_input(spark):
    assert find_secrets(make_corpus(spark, [])).collect() == []
