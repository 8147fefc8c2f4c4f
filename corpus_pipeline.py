"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with ``documents``, ``labels`` and
``benchmark``. All stages but the last preserve the input columns, regardless of their names. Null ids and texts are
allowed throughout, texts are never truncated, and an empty input gives an empty output.
"""

from __future__ import annotations

import argparse
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.bpe import BytePairTokenizer
from spendlens.llm.corpus import read_corpus_table
from spendlens.llm.decontamination import decontaminate
from spendlens.llm.line_dedup import deduplicate_lines
from spendlens.llm.near_dedup import drop_near_duplicates
from spendlens.llm.queries import quality_model
from spendlens.runtime import build_session, resolve_output_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5.

    Duplicate rows are kept or dropped together. If there are no labels, all documents are kept.
    """
    return quality_model(spark, sf_dir).keep_good(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars``, and drop documents that lose all their lines.

    Texts that were already null or blank are left unchanged, and duplicate rows get the same text.
    """
    deduped = deduplicate_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    remaining = deduped.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return remaining.select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text overlaps a benchmark item. Null and empty texts never match."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

    A null text has no tokens. Input columns with those three names are overwritten, and ``decoded`` is dropped.
    """
    round_trip = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return (
        BytePairTokenizer.load(spark)
        .round_trip(docs)
        .withColumn("round_trip", round_trip)
        .drop("text", "decoded")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``output_dir`` and reading it back."""
    folder = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Clean and tokenize the documents of a data folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output-dir", required=True, help="new folder for one table per stage"
    )
    options = parser.parse_args()
    tokens = run(build_session("corpus_pipeline"), options.data_dir, options.output_dir)
    tokens.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
