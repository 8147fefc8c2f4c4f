"""Corpus reports. Each takes a Spark session and a data directory and returns one row per document.

The directory contains ``documents.parquet`` and, where needed, ``labels.parquet`` and ``benchmark.parquet``. Large
outputs are reported as digests so that runs can be compared; call the underlying operators for the full outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.bpe import BytePairTokenizer
from spendlens.llm.corpus import fold, read_corpus_table, sanitised_text
from spendlens.llm.decontamination import flag_contamination
from spendlens.llm.exact_dedup import DigestIndex
from spendlens.llm.language import fit_language_model
from spendlens.llm.line_dedup import deduplicate_lines
from spendlens.llm.near_dedup import cluster_near_duplicates
from spendlens.llm.quality import QualityModel, fit_quality_model
from spendlens.llm.secret_scan import KNOWN_KINDS, find_secrets
from spendlens.llm.sharding import assign_shards
from spendlens.llm.suffix_dedup import remove_repeated_spans
from spendlens.runtime import resolve_output_folder

NUM_SHARDS = 40
QUALITY_METADATA = ("n_chars",)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and report each text with its removed line count."""
    return deduplicate_lines(_read_texts(spark, data_dir))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, and report the count and ids of the matching benchmark items."""
    flagged = flag_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.col("overlaps.item_id").cast("array<string>"), ",")
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("overlaps").alias("n_items"),
        item_ids.alias("items"),
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of 40 shards balanced by byte size. The slot map is stored in ``output_dir``.

    ``law`` is the balancing metric. ``grown_shard`` is null because a row's shard depends on the sizes of other rows.
    """
    assigned = assign_shards(
        _read_texts(spark, data_dir),
        NUM_SHARDS,
        resolve_output_folder(spark, output_dir, "slot_map"),
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_metric,
        "shard",
        "slot",
        grown_shard,
        "virtual_slot",
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each text is covered by previously seen 100-byte substrings, with a digest of the rest."""
    n_bytes = F.octet_length(sanitised_text()).cast("long")
    return remove_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Report each text's BPE token count, with digests of the token ids and the decoded bytes."""
    tokenizer = BytePairTokenizer.load(spark, rank_file)
    return tokenizer.round_trip(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts by kind and a digest of known-pattern spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, KNOWN_KINDS),
        F.sha2(format_spans(filter_by_kind(*KNOWN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans("random"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on a data directory, holding out one third of the labels."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_quality_holdout()
    )
    return fit_quality_model(
        read_corpus_table(spark, data_dir), train_labels, QUALITY_METADATA
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and predicted label, and whether it is in the holdout set."""
    scored = quality_model(spark, data_dir).score(read_corpus_table(spark, data_dir))
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and whether it is in the 20% holdout set."""
    documents = read_corpus_table(spark, data_dir)
    is_holdout = fold(5).eqNullSafe(0)
    predictions = fit_language_model(documents.filter(~is_holdout)).predict(documents)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the one kept among its exact duplicates. The digest index is stored in ``output_dir``."""
    index = DigestIndex.open(
        spark, resolve_output_folder(spark, output_dir, "digest_index")
    )
    return index.deduplicate(_read_texts(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return cluster_near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id", "class_id", "kept"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _is_quality_holdout() -> Column:
    return fold(3).eqNullSafe(1)
