"""Test shard balance, row positions and slot map rebalancing."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendlens.llm.sharding import SlotMap, assign_shards, balance_slots, write_shards
from tests.llm.support import (
    assert_jvm_only_plan,
    assert_per_row,
    make_corpus,
    sort_distinct_documents,
    make_edge_case_rows,
)


def compute_shard_loads(sizes, assignments):
    totals = Counter()
    for size, shard in zip(sizes, assignments):
        totals[shard] += size
    return totals


@pytest.mark.parametrize("shards", [39, 41])
def test_resharding_limits_data_movement_and_stays_balanced(shards):
    sizes = random.Random(1).choices(range(500, 1500), k=8192)
    before = balance_slots(sizes, 40)
    after = balance_slots(sizes, shards, before)
    assert sorted(compute_shard_loads(sizes, after)) == list(range(shards))
    assert max(compute_shard_loads(sizes, after).values()) < 1.03 * min(
        compute_shard_loads(sizes, after).values()
    )
    assert sum(
        size for size, old, new in zip(sizes, before, after) if old != new
    ) < 0.035 * sum(sizes)


def test_assigns_row_sizes_and_contiguous_positions(spark, tmp_path, capsys):
    rows = [
        *enumerate(["one text in many copies"] * 500),
        *make_edge_case_rows(random.Random(2)),
    ]
    result = assign_shards(
        make_corpus(spark, rows).withColumn("shard", F.lit("old")), 5, str(tmp_path)
    )
    assert_jvm_only_plan(result, capsys)
    expected = {
        row: (len(row[1].encode()) + 16, zlib.crc32(row[1].encode()))
        for row in sort_distinct_documents(rows)
    }
    assert_per_row(result, rows, expected, "size", "text_crc32")
    positions = dict(
        result.groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect()
    )
    assert sorted(positions) == list(range(5))
    assert all(slots == list(range(len(slots))) for slots in positions.values())


def test_slot_map_versions_are_retained_and_added_only_on_change(spark, tmp_path):
    documents = make_corpus(
        spark, [(doc_id, "x" * (doc_id % 50)) for doc_id in range(4000)]
    )
    map_dir = str(tmp_path)

    def collect_assignments(num_shards):
        return (
            assign_shards(documents, num_shards, map_dir, 1024)
            .orderBy("doc_id")
            .select("shard", "map_version")
            .collect()
        )

    initial = collect_assignments(8)
    rerun = collect_assignments(8)
    resharded = collect_assignments(9)
    assert initial == rerun and (initial[0].map_version, resharded[0].map_version) == (
        1,
        2,
    )
    assert sum(
        old.shard != new.shard for old, new in zip(initial, resharded)
    ) < 0.2 * len(initial)
    assert (
        SlotMap.load(spark, map_dir, 1).shards,
        SlotMap.load(spark, map_dir).shards,
    ) == (8, 9)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    assigned = assign_shards(
        make_corpus(spark, [(doc_id, "text") for doc_id in range(90)]),
        3,
        str(tmp_path / "map"),
    )
    write_shards(assigned, str(tmp_path / "shards"))
    parts = sorted((tmp_path / "shards" / "shard=1").glob("part-*"))
    assert [
        row.slot for part in parts for row in spark.read.parquet(str(part)).collect()
    ] == list(range(30))


def test_handles_empty_input(spark, tmp_path):
    assert assign_shards(make_corpus(spark, []), 4, str(tmp_path)).collect() == []
