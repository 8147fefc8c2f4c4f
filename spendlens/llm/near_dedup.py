"""Near-duplicate detection using weighted MinHash LSH, with candidates verified by weighted Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.blocks import BLOCK_BYTES, CountLookup, TextBlocks
from spendlens.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    join_result_columns,
    temp_column_name,
)
from spendlens.llm.groups import connected_components, tiled_join
from spendlens.llm.weighted_minhash import (
    WeightedMinHashSampler,
    hash_bands,
    scaled_idf,
    count_shingles,
)
from spendlens.llm.workspace import Workspace, workspace
from spendlens.operators.skew import salted_join
from spendlens.runtime import checkpoint

_VECTOR_COLUMNS = (
    f"doc {DOCUMENT_KEY_TYPE}, weight double, rarity double, "
    "shingles array<long>, weights array<double>, bands array<long>"
)
_COMPARISON_COLUMNS = "linked boolean, shortfall double, missing double, surplus double, edits array<long>, amounts array<double>"
# Number of bins per log unit when binning texts by how much they differ from their pivot.
_GRADES_PER_UNIT = 4


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate matching settings. The default bands miss about 1 in 14,000 pairs at similarity 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.samples_per_band) < 1
        ):
            raise ValueError(
                "Need a threshold above 0 and up to 1, and at least one word, band and sample"
            )

    @property
    def lowest(self) -> float:
        """The threshold minus a floating-point tolerance, so that pairs exactly at the threshold match."""
        return self.threshold * (1 - 1e-9)

    @property
    def share(self) -> float:
        """The minimum intersection weight of a matching pair, as a fraction of the sum of both texts' weights."""
        return self.lowest / (1 + self.lowest)


def cluster_near_duplicates(
    documents: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in the document's cluster, and ``kept``, which flags that document.

    A shingle is ``shingle_words`` consecutive words of the full text, lowercased and without punctuation. Its weight is
    its count in the text times its ``scaled_idf`` across all distinct texts. Two documents match if their weighted
    Jaccard similarity (sum of minimum weights over sum of maximum weights) reaches the threshold. Clusters are the
    connected components of the matches.

    Every row is returned, and existing columns with the output names are overwritten. Identical texts always share a
    cluster, with null treated as empty; a text with no words matches only identical texts. Null ids sort last, and
    different texts with the same id are ordered by hash. Duplicate rows get the same result. Empty input returns no rows.
    """
    return join_result_columns(
        documents,
        _find_duplicate_docs(documents, settings, block_bytes),
        lambda result: {
            "class_id": F.when(result.isNull(), F.col("doc_id")).otherwise(
                result.root.id
            ),
            "kept": result.isNull(),
        },
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster, even if rows repeat. Preserves the input schema."""
    key_col = temp_column_name()
    duplicates = _find_duplicate_docs(documents, settings, BLOCK_BYTES).select(
        F.col("doc").alias(key_col)
    )
    return (
        documents.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(duplicates, key_col, "left_anti")
        .drop(key_col)
    )


def _find_duplicate_docs(
    documents: DataFrame, settings: SimilaritySettings, block_bytes: int
) -> DataFrame:
    """Map each duplicate ``doc`` to its ``root``, the first document in its cluster."""
    with workspace(documents.sparkSession) as work:
        blocks = TextBlocks.of(work, documents, block_bytes)
        roots = _build_clusters(
            work, work.stage(_build_shingle_vectors(blocks, settings)), settings
        )
        exact_duplicates = salted_join(
            blocks.copies,
            roots.withColumnRenamed("node", "original"),
            ["original"],
            "left",
        )
        return checkpoint(
            exact_duplicates.select(
                "doc", F.coalesce("root", "original").alias("root")
            ).union(roots)
        )


def _build_shingle_vectors(
    blocks: TextBlocks, settings: SimilaritySettings
) -> DataFrame:
    """Compute the LSH band hashes and shared-shingle weights of each text that could have a match.

    Only shingles shared with other texts can be in an intersection, so a text is skipped if their fraction of its weight
    is below the threshold. ``rarity`` is the text's mean IDF, which is lowest for the most typical text in a cluster.
    """
    n_texts = blocks.n_texts
    driver_sampler = WeightedMinHashSampler.create(
        settings.bands * settings.samples_per_band, settings.seed
    )
    broadcast_variates = blocks.texts.sparkSession.sparkContext.broadcast(
        vars(driver_sampler)
    )

    def extract_distinct_shingles(texts: pa.ChunkedArray) -> np.ndarray:
        return np.concatenate(
            [shingles for shingles, _ in count_shingles(texts, settings.shingle_words)]
        )

    def vectorise_block(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        sampler = WeightedMinHashSampler(**broadcast_variates.value)
        row_indices, records = [], []
        for row_index, (shingles, term_frequency) in enumerate(
            count_shingles(block["text"], settings.shingle_words)
        ):
            doc_frequency = lookup_counts(shingles)
            weights = term_frequency * scaled_idf(doc_frequency, n_texts)
            is_shared = doc_frequency > 1
            total_weight = weights.sum()
            if weights[is_shared].sum() >= settings.lowest * total_weight > 0:
                bands = hash_bands(
                    sampler.sample(shingles, weights), settings.bands
                ).view(np.int64)
                mean_idf = total_weight / term_frequency.sum()
                row_indices.append(row_index)
                records.append(
                    (
                        total_weight,
                        mean_idf,
                        shingles[is_shared].view(np.int64),
                        weights[is_shared],
                        bands,
                    )
                )
        float_type = pa.float64()
        float_list_type = pa.list_(pa.float64())
        hash_list_type = pa.list_(pa.int64())
        fields = {
            "weight": float_type,
            "rarity": float_type,
            "shingles": hash_list_type,
            "weights": float_list_type,
            "bands": hash_list_type,
        }
        table = pa.Table.from_struct_array(pa.array(records, pa.struct(fields)))
        return table.add_column(
            0, "doc", block["doc"].take(pa.array(row_indices, pa.int64()))
        )

    return blocks.map_with_counts(
        extract_distinct_shingles, vectorise_block, _VECTOR_COLUMNS
    )


def _build_clusters(
    work: Workspace, vectors: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return clusters as (node, root) rows, covering every match within an LSH bucket without enumerating all pairs.

    Each bucket member is first compared with the bucket's ``pivot``, its most typical member. This merges a group of
    near-duplicates of any size with one comparison per member. Texts that share a pivot are then compared with each other
    only if they are still in different clusters.
    """
    members = vectors.select("doc", "rarity", F.explode("bands").alias("band"))
    pivot = F.min(F.struct("rarity", "doc")).doc
    buckets = members.groupBy("band").agg(
        pivot.alias("pivot"), F.count("*").alias("count")
    )
    buckets = work.stage(buckets.filter(F.col("count") > 1))
    members = salted_join(members, buckets.drop("count"), ["band"], sizes=buckets)
    members = work.stage(
        members.filter(F.col("doc") != F.col("pivot")).select("doc", "pivot").distinct()
    )
    compared = work.stage(_compare_with_pivots(members, vectors, settings))
    roots = connected_components(work, compared.filter("linked").select("doc", "pivot"))

    with_roots = compared.join(roots.withColumnRenamed("node", "doc"), "doc", "left")
    candidates = _prune_candidates(
        work, with_roots.withColumn("root", F.coalesce("root", "doc"))
    )
    cross_edges = work.stage(_find_cross_cluster_edges(work, candidates))
    return (
        roots
        if cross_edges.isEmpty()
        else connected_components(work, roots.union(cross_edges))
    )


def _prune_candidates(work: Workspace, members: DataFrame) -> DataFrame:
    """Keep the members that could match another cluster with the same pivot, without pairwise comparisons.

    Members are binned on a log scale by ``missing`` and ``surplus``, so even large groups have few bins. The edits two
    texts share are bounded by the smaller ``missing`` plus the smaller ``surplus``, and must cover both shortfalls. Each
    bin stores an upper bound for each of the four cases in which it supplies neither, one or both of those minimums. A
    text whose shortfall exceeds the bound of every bin cannot match, so it is safe to prune.
    """
    missing, surplus, shortfall = map(F.col, ("missing", "surplus", "shortfall"))
    amounts = {
        "neither": F.lit(0.0),
        "missing": missing,
        "surplus": surplus,
        "both": missing + surplus,
    }
    bound_aggs = (
        F.max(amount - shortfall).alias(name) for name, amount in amounts.items()
    )
    sole_cluster = F.when(F.min("root") == F.max("root"), F.min("root")).alias(
        "sole_class"
    )
    binned = members.groupBy(
        "pivot",
        *(F.floor(F.log1p(amount) * _GRADES_PER_UNIT) for amount in (missing, surplus)),
    )
    bins = binned.agg(
        F.struct(*bound_aggs, sole_cluster).alias("grade"), F.count("*").alias("count")
    )
    pivot_groups = bins.groupBy("pivot").agg(
        F.collect_list("grade").alias("grades"), F.sum("count").alias("count")
    )
    pivot_groups = work.stage(pivot_groups.filter(F.col("count") > 1))

    def may_match_bin(bounds: Column) -> Column:
        upper_bound = F.least(
            bounds.neither + missing + surplus,
            bounds.missing + surplus,
            bounds.surplus + missing,
            bounds.both,
        )
        return (upper_bound >= shortfall) & ~bounds.sole_class.eqNullSafe(F.col("root"))

    members = salted_join(
        members, pivot_groups.drop("count"), ["pivot"], sizes=pivot_groups
    )
    return work.stage(members.filter(F.exists("grades", may_match_bin)).drop("grades"))


def _find_cross_cluster_edges(work: Workspace, members: DataFrame) -> DataFrame:
    """Return edges between cluster roots that connect all clusters with matching members under a shared pivot.

    Members of a pivot's largest cluster are never compared with each other. The remaining (minority) members are
    semi-joined against that cluster, and only those with no match are then compared with the other minority members.
    """
    cluster_sizes = members.groupBy("pivot", "root").agg(F.count("*").alias("size"))
    pivot_groups = cluster_sizes.groupBy("pivot").agg(
        F.max(F.struct("size", "root")).root.alias("largest"),
        F.sum("size").alias("count"),
        (F.sum("size") - F.max("size")).alias("left_rows"),
        F.max("size").alias("right_rows"),
    )
    mixed_groups = work.stage(pivot_groups.filter(F.col("left_rows") > 0))
    members = work.stage(
        salted_join(members, mixed_groups.drop("count"), ["pivot"], sizes=mixed_groups)
    )
    is_in_largest = F.col("root") == F.col("largest")
    minority = members.filter(~is_in_largest)
    matched = tiled_join(
        minority,
        members.filter(is_in_largest),
        "pivot",
        "doc",
        _is_similar_by_pivot_diffs(),
        "left_semi",
    )
    matched = work.stage(matched.select("doc", "pivot", "root", "largest").distinct())

    minority = minority.withColumn("right_rows", F.col("left_rows"))
    unmatched = minority.join(matched, ["doc", "pivot"], "left_anti")
    is_cross_cluster_match = (
        F.col("a.root") != F.col("b.root")
    ) & _is_similar_by_pivot_diffs()
    minority_pairs = tiled_join(
        unmatched, minority, "pivot", "doc", is_cross_cluster_match, "inner"
    )
    return (
        matched.select("root", "largest")
        .union(minority_pairs.select("a.root", "b.root"))
        .distinct()
    )


def _is_similar_by_pivot_diffs() -> Column:
    """Return whether texts ``a`` and ``b``, which share a pivot, reach the threshold. Checks two cheap bounds first."""

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"a.{name}"), F.col(f"b.{name}")

    def min_or_zero(_: Column, left: Column, right: Column) -> Column:
        return F.when(
            left.isNotNull() & right.isNotNull(), F.least(left, right)
        ).otherwise(0.0)

    required_overlap = sum(get_column_pair("shortfall"))
    passes_upper_bound = (
        F.least(*get_column_pair("missing")) + F.least(*get_column_pair("surplus"))
        >= required_overlap
    )
    edit_maps = map(
        F.map_from_arrays, get_column_pair("edits"), get_column_pair("amounts")
    )
    edit_overlap = F.aggregate(
        F.map_values(F.map_zip_with(*edit_maps, min_or_zero)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return (required_overlap <= 0) | (
        passes_upper_bound
        & F.arrays_overlap(*get_column_pair("edits"))
        & (edit_overlap >= required_overlap)
    )


def _compare_with_pivots(
    members: DataFrame, vectors: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Compare each ``doc`` with its ``pivot`` by exact weighted Jaccard similarity, returning ``linked`` and their diff.

    ``edits`` holds each shared shingle with a higher weight in the text than in the pivot, and the bitwise complement of
    each with a lower weight; their ``amounts`` sum to ``surplus`` and ``missing`` respectively. The intersection of two
    texts is the pivot's shared weight, minus each text's ``missing``, plus their common edits. They therefore match if
    and only if those edits cover their combined ``shortfall``, so their vectors need not be joined again.
    """

    def compare_pair(*pair: pa.StructScalar) -> tuple:
        doc_shingles, pivot_shingles = (
            side["shingles"].values.to_numpy() for side in pair
        )
        doc_residual, pivot_residual = (
            side["weights"].values.to_numpy().copy() for side in pair
        )
        doc_weight, pivot_weight = (side["weight"].as_py() for side in pair)
        _, doc_indices, pivot_indices = np.intersect1d(
            doc_shingles, pivot_shingles, assume_unique=True, return_indices=True
        )
        overlap = np.minimum(doc_residual[doc_indices], pivot_residual[pivot_indices])
        doc_residual[doc_indices] -= overlap
        pivot_residual[pivot_indices] -= overlap
        intersection = overlap.sum()
        missing = pivot_residual.sum()
        is_match = intersection >= settings.share * (doc_weight + pivot_weight)
        shortfall = settings.share * doc_weight - (intersection - missing) / 2
        edits = np.concatenate([doc_shingles, ~pivot_shingles])
        amounts = np.concatenate([doc_residual, pivot_residual])
        return (
            is_match,
            shortfall,
            missing,
            doc_residual.sum(),
            edits[amounts > 0],
            amounts[amounts > 0],
        )

    @F.arrow_udf(_COMPARISON_COLUMNS)
    def compare_vectors(doc_vectors: pa.Array, pivot_vectors: pa.Array) -> pa.Array:
        float_fields = dict.fromkeys(("shortfall", "missing", "surplus"), pa.float64())
        fields = {
            "linked": pa.bool_(),
            **float_fields,
            "edits": pa.list_(pa.int64()),
            "amounts": pa.list_(pa.float64()),
        }
        return pa.array(
            map(compare_pair, doc_vectors, pivot_vectors), pa.struct(fields)
        )

    with_vectors = members
    for side in ("doc", "pivot"):
        vector = F.struct("weight", "shingles", "weights").alias(f"{side}_vector")
        lookup = vectors.select(F.col("doc").alias(side), vector)
        with_vectors = salted_join(
            with_vectors, lookup, [side], sizes=members.groupBy(side).count()
        )
    return with_vectors.withColumn(
        "compared", compare_vectors("doc_vector", "pivot_vector")
    ).select("doc", "pivot", "compared.*")
