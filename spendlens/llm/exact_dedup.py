"""Exact deduplication against a persistent index of digests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.llm.corpus import sanitised_text
from spendlens.llm.workspace import workspace
from spendlens.operators.skew import salted_join
from spendlens.runtime import checkpoint
from spendlens.sources.buckets import BucketSpec

WHITESPACE = r"[\x20\x09-\x0D]"


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, which need no replacement."""
    return F.regexp_replace(
        sanitised_text(), rf"{WHITESPACE}(?:{WHITESPACE}+|(?<!\x20))", " "
    )


@dataclass(frozen=True)
class DigestIndex:
    """Index mapping the SHA-256 ``digest`` of every text seen so far to the ``keep_id`` of its canonical document.

    The index is append-only. Its Parquet files are bucketed and sorted by digest, so a new batch can be sort-merge
    joined without shuffling the index. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    layout: BucketSpec

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> DigestIndex:
        """Open the index in ``folder``, or create one with ``buckets`` buckets (default: one per shuffle partition)."""
        return cls(
            spark, folder, BucketSpec.of_folder(spark, folder, "digest", buckets)
        )

    def entries(self) -> DataFrame:
        """Read the current contents of the index."""
        return self.layout.read(
            self.spark, self.folder, StructType.fromDDL("digest binary, keep_id long")
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Deduplicate a batch against the index and append its new digests.

        Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with the same text),
        ``kept`` and ``text_sha256``. Texts are compared in full after ``normalised_text``, with null treated as empty.
        An already indexed text retains its canonical document; otherwise the smallest ``doc_id`` is kept, nulls last.
        If that row is duplicated, exactly one copy is kept. Other columns are ignored, and an empty batch returns no
        rows. The operation is idempotent: rerunning a batch returns the same result and appends nothing.
        """
        digest = F.unhex(F.sha2(normalised_text(), 256)).alias("digest")
        doc_id = F.col("doc_id").cast("long")
        sort_key = F.struct(
            doc_id.isNull().alias("anonymous"),
            doc_id.alias("id"),
            F.monotonically_increasing_id(),
        )
        with workspace(self.spark) as work:
            hashed = checkpoint(documents.select(digest, sort_key.alias("place")))
            groups = work.stage(
                hashed.groupBy("digest").agg(
                    F.min("place").alias("first"), F.count("*").alias("count")
                )
            )
            bucketed = self.layout.arrange(groups)
            new_digests = bucketed.join(
                self.entries().hint("merge"), "digest", "left_anti"
            )
            self.layout.write(
                new_digests.select("digest", F.col("first.id").alias("keep_id")),
                self.folder,
            )
            resolved = checkpoint(bucketed.join(self.entries().hint("merge"), "digest"))
        return salted_join(hashed, resolved, ["digest"], sizes=resolved).select(
            F.col("place.id").alias("doc_id"),
            "keep_id",
            F.col("count").alias("group_size"),
            (
                (F.col("place") == F.col("first"))
                & F.col("place.id").eqNullSafe(F.col("keep_id"))
            ).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
