"""Detect credentials in text, using regex patterns for known formats and randomness tests for unknown ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.corpus import document_key, join_result_columns, sanitised_text
from spendlens.llm.randomness import filter_random_tokens, with_randomness_tests
from spendlens.runtime import checkpoint

# Regex for each kind of secret. The order here breaks ties between spans with the same start offset.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,}={0,2}",
}
KNOWN_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_VALUE_LENGTH = 6
FALSE_DISCOVERY_RATE = 0.01


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add ``secrets``, an array of suspected credential spans (start, kind, end, encoding, p_value) sorted by start.

    Offsets are zero-based code point positions, with an exclusive end. Each pattern is matched independently against
    the full text, using leftmost non-overlapping matches. Matches of ``KNOWN_KINDS`` are always reported. Any long
    token is reported as ``random``, with its encoding and p-value, unless the tests in ``randomness`` reject it as
    non-random. Only offsets and statistics are checkpointed, never the secret values.

    Null or empty text has no spans, duplicate rows get the same spans, and null ids are allowed. An existing
    ``secrets`` column is replaced. Empty input returns no rows.
    """
    is_candidate = F.col("kind") == "random"
    tokens = _find_pattern_matches(documents).withColumn(
        "token", F.when(is_candidate, F.rtrim("match", F.lit("=")))
    )
    fingerprint_cols = F.xxhash64("token").alias("token_hash"), F.length("token").alias(
        "length"
    )
    scored_tokens = with_randomness_tests(tokens).select(
        "doc", "start", "kind", "end", "encoding", "p_value", *fingerprint_cols
    )
    scored_tokens = checkpoint(scored_tokens)
    spans = scored_tokens.filter(~is_candidate).unionByName(
        filter_random_tokens(scored_tokens.filter(is_candidate), false_discovery_rate)
    )
    kind_rank = F.array_position(F.lit(list(PATTERNS)), F.col("kind")).alias("rank")
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct("start", kind_rank, "kind", "end", "encoding", "p_value")
        )
    )
    findings = spans.groupBy("doc").agg(
        F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias("spans")
    )
    return join_result_columns(
        documents,
        findings,
        lambda result: {"secrets": F.coalesce(result.spans, F.array())},
    )


def _find_pattern_matches(documents: DataFrame) -> DataFrame:
    """Return one row per pattern match, with columns ``doc``, ``kind``, ``start``, ``end`` and ``match``.

    Spark's regex extraction does not return offsets, so they are derived from a running sum of match and gap lengths.
    """

    def build_match_structs(kind: str) -> Column:
        gaps = F.when(
            F.size(kind) > 0, F.slice(F.split("text", PATTERNS[kind]), 1, F.size(kind))
        ).otherwise(F.array())
        return F.transform(
            F.arrays_zip(F.col(kind).alias("match"), gaps.alias("gap")),
            lambda pair, index: F.struct(
                F.lit(kind).alias("kind"),
                index.alias("index"),
                pair.match.alias("match"),
                (F.length(pair.gap) + F.length(pair.match)).alias("advance"),
            ),
        )

    texts = documents.select(
        document_key().alias("doc"), sanitised_text().alias("text")
    )
    extracted = texts.withColumns(
        {
            kind: F.regexp_extract_all("text", F.lit(pattern), 0)
            for kind, pattern in PATTERNS.items()
        }
    )
    matches = extracted.select(
        "doc", F.inline(F.concat(*map(build_match_structs, PATTERNS)))
    ).distinct()
    assigned_value = F.regexp_extract("match", PATTERNS["assign"], 2)
    return (
        matches.withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy("doc", "kind").orderBy("index")),
        )
        .filter(
            (F.col("kind") != "assign")
            | (F.length(assigned_value) >= MIN_ASSIGNED_VALUE_LENGTH)
        )
        .select(
            "doc",
            "kind",
            (F.col("end") - F.length("match")).alias("start"),
            "end",
            "match",
        )
    )
