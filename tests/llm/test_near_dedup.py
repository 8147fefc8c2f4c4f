"""Tests that compare weighted MinHash clusters with the connected components of a brute-force all-pairs search."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import near_dedup
from spendlens.llm.corpus import read_corpus_table
from spendlens.llm.groups import connected_components, tiled_join
from spendlens.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from spendlens.llm.weighted_minhash import WeightedMinHashSampler
from spendlens.llm.workspace import workspace
from tests.llm.support import (
    assert_per_row,
    make_corpus,
    sort_distinct_documents,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import table


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    )


def brute_force_near_dedup(rows):
    documents = sort_distinct_documents(rows)
    counts = {text: shingles(text) for _, text in documents}
    doc_freq = Counter(
        shingle for shingle_counts in counts.values() for shingle in shingle_counts
    )
    weights = {
        text: {
            shingle: count * (2 - math.log(doc_freq[shingle], len(counts)))
            for shingle, count in shingle_counts.items()
        }
        for text, shingle_counts in counts.items()
    }
    totals = {
        text: sum(shingle_weights.values()) for text, shingle_weights in weights.items()
    }
    cluster_ids = list(range(len(documents)))
    for (i, (_, left)), (j, (_, right)) in combinations(enumerate(documents), 2):
        if cluster_ids[i] == cluster_ids[j]:
            continue
        intersection = sum(
            min(weights[left][key], weights[right][key])
            for key in counts[left].keys() & counts[right].keys()
        )
        if (
            left == right
            or intersection >= 0.8 * (totals[left] + totals[right] - intersection) > 0
        ):
            merged_ids = cluster_ids[i], cluster_ids[j]
            cluster_ids = [
                min(merged_ids) if cluster_id in merged_ids else cluster_id
                for cluster_id in cluster_ids
            ]
    return {
        document: (documents[cluster_ids[idx]][0], cluster_ids[idx] == idx)
        for idx, document in enumerate(documents)
    }


def mutate_words(rng, text, num_changes):
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = make_random_text(rng, 1)
    return " ".join(words)


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=1500, dtype=np.uint64)
    left, right = rng.uniform(1, 9, (2, len(keys)))
    sampler = WeightedMinHashSampler.create(2000, seed=1)
    collision_rate = (sampler.sample(keys, left) == sampler.sample(keys, right)).mean()
    assert collision_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.035
    )


def test_matches_brute_force_on_clusters_chains_borderline_pairs_and_edge_cases(
    spark, many_partitions
):
    rng = random.Random(1)
    base = make_random_text(rng, 150)
    omitted_base = make_random_text(rng, 120)
    texts = [
        base,
        base.upper(),
        *[mutate_words(rng, base, rng.randint(1, 4)) for _ in range(500)],
    ]
    texts += [mutate_words(rng, omitted_base, rng.randint(1, 2)) for _ in range(60)]
    texts += [make_random_text(rng, 100)]
    for _ in range(40):
        texts.append(mutate_words(rng, texts[-1], 1))
    texts += [make_random_text(rng, 20)] * 300 + [
        "one two",
        "One, two!",
        "?!",
        "!?",
        "go " * 50,
        "go " * 55,
        "go " * 99,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(rng)]
    result = cluster_near_duplicates(make_corpus(spark, rows), block_bytes=50_000)
    assert_per_row(result, rows, brute_force_near_dedup(rows), "class_id", "kept")


def test_links_variants_through_shared_edits_when_original_is_missing(
    spark, many_partitions
):
    rng = random.Random(4)
    repeated_phrase = make_random_text(rng, 12)
    words = f"{repeated_phrase} {make_random_text(rng, 60)} {repeated_phrase}".split()
    deletions = [
        rng.sample(range(5, len(words) - 5), rng.randint(1, 3)) for _ in range(700)
    ]
    texts = [
        " ".join(word for i, word in enumerate(words) if i not in deleted_indices)
        for deleted_indices in deletions
    ]
    rows = list(enumerate(mutate_words(rng, text, rng.randint(0, 1)) for text in texts))
    expected = brute_force_near_dedup(rows)
    assert 20 < sum(kept for _, kept in expected.values()) < 500
    assert_per_row(
        cluster_near_duplicates(make_corpus(spark, rows)),
        rows,
        expected,
        "class_id",
        "kept",
    )


def test_texts_just_below_threshold_are_not_compared_with_cluster_members(
    spark, monkeypatch
):
    rng = random.Random(5)
    segments = [make_random_text(rng, 50) for _ in range(3)]
    near_duplicates = [mutate_words(rng, " ".join(segments), 1) for _ in range(200)]
    near_misses = [
        " ".join(mutate_words(rng, segment, 1) for segment in segments)
        for _ in range(200)
    ]
    rows = list(enumerate([" ".join(segments), *near_duplicates, *near_misses]))
    expected = brute_force_near_dedup(rows)
    probe_doc_counts = []
    assert sum(kept for _, kept in expected.values()) > 150

    def spy_tiled_join(left, *args):
        probe_doc_counts.append(left.select("doc").distinct().count())
        return tiled_join(left, *args)

    monkeypatch.setattr(near_dedup, "tiled_join", spy_tiled_join)
    assert_per_row(
        cluster_near_duplicates(make_corpus(spark, rows)),
        rows,
        expected,
        "class_id",
        "kept",
    )
    assert max(probe_doc_counts) < 10


def test_matches_brute_force_on_real_corpus(spark, small_dir):
    rows = read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    assert_per_row(
        cluster_near_duplicates(make_corpus(spark, rows)),
        rows,
        brute_force_near_dedup(rows),
        "class_id",
        "kept",
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    rng = random.Random(2)
    text = make_random_text(rng, 200)
    other_text = make_random_text(rng, 200)
    rows = [
        (5, text),
        (5, text),
        (7, mutate_words(rng, text, 1)),
        (None, text),
        (None, other_text),
        (9, None),
        (10, ""),
    ]
    documents = make_corpus(spark, rows).withColumn("kept", F.lit("own"))
    result = drop_near_duplicates(documents)
    assert result.dtypes == documents.dtypes
    assert Counter(map(tuple, result.select("doc_id", "text").collect())) == Counter(
        [rows[0], rows[4], rows[5]]
    )


def test_handles_empty_input(spark):
    assert (
        cluster_near_duplicates(make_corpus(spark, []))
        .select("class_id", "kept")
        .collect()
        == []
    )


def test_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(3).sample(range(1, 1000), 40)
    edges = table(
        spark, "a long, b long", [*zip(nodes, nodes[1:]), (2000, 2001), (3000, 3000)]
    )
    with workspace(spark) as ws:
        roots = dict(connected_components(ws, edges).collect())
    assert roots == {
        **{node: min(nodes) for node in nodes if node != min(nodes)},
        2001: 2000,
    }
