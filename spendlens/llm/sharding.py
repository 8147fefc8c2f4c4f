"""Shard records using a fixed set of virtual slots.

Each record hashes to a permanent virtual slot, and a small versioned map assigns slots to shards. When the data or the
shard count changes, rebalancing reassigns whole slots, and records in all other slots stay on their current shard.
"""

from __future__ import annotations

import heapq
import json
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.corpus import temp_column_name, sanitised_text
from spendlens.sources import files

VIRTUAL_SLOTS = 8192
MAX_VIRTUAL_SLOTS = 2**20
RECORD_OVERHEAD_BYTES = 16
# Rebalance only if the largest shard exceeds the largest shard after rebalancing by more than this fraction.
BALANCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping. ``owners[slot]`` is the shard assigned to that virtual slot."""

    version: int
    shards: int
    owners: tuple[int, ...]

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> SlotMap | None:
        """Load ``version`` (default: the latest complete version) from ``map_dir``, or return None if not found."""
        for candidate_version in sorted(_list_versions(spark, map_dir), reverse=True):
            path = _version_path(map_dir, candidate_version)
            if version in (None, candidate_version) and "_SUCCESS" in files.list_names(
                spark, path
            ):
                rows = sorted(
                    spark.read.parquet(path)
                    .select("virtual_slot", "shard", "shards")
                    .collect()
                )
                return cls(
                    candidate_version, rows[0].shards, tuple(row.shard for row in rows)
                )
        return None

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version to ``map_dir``, keeping earlier versions."""
        entries = F.posexplode(_array_literal(self.owners, "int")).alias(
            "virtual_slot", "shard"
        )
        map_df = spark.range(1, numPartitions=1).select(
            entries, F.lit(self.shards).alias("shards")
        )
        map_df.write.parquet(_version_path(map_dir, self.version))


def balance_slots(
    slot_sizes: Sequence[int], num_shards: int, current_owners: Sequence[int] = ()
) -> tuple[int, ...]:
    """Assign slots to shards so that shard sizes are roughly equal, with few changes to ``current_owners``.

    Each shard keeps its current slots, largest first, as long as they fit within the mean shard size. The remaining
    slots are assigned greedily, largest first, to the least-loaded shard.
    """
    target_size = sum(slot_sizes) / num_shards
    loads = [0] * num_shards
    assignments = {}
    slots_by_size_desc = sorted(
        range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot]
    )
    for slot in slots_by_size_desc if current_owners else ():
        shard = current_owners[slot]
        if shard < num_shards and (
            loads[shard] + slot_sizes[slot] <= target_size
            or 0 in (loads[shard], slot_sizes[slot])
        ):
            assignments[slot] = shard
            loads[shard] += slot_sizes[slot]
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in slots_by_size_desc:
        if slot not in assignments and slot_sizes[slot]:
            load, assignments[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_sizes[slot], assignments[slot]))
    return tuple(
        assignments.get(slot, slot % num_shards) for slot in range(len(slot_sizes))
    )


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    map_dir: str,
    num_virtual_slots: int = VIRTUAL_SLOTS,
) -> DataFrame:
    """Assign each row to one of ``num_shards`` shards, balanced by byte size.

    The latest slot map in ``map_dir`` is rebalanced for these documents and saved as a new version if it changes.
    ``num_virtual_slots`` is ignored once a map exists. Only per-slot totals are collected to the driver.

    Adds or replaces ``size`` (UTF-8 bytes of the full text, 0 for null, plus 16), ``text_crc32``, ``virtual_slot``,
    ``shard``, ``slot`` (the row's contiguous, zero-based position within its shard) and ``map_version``.
    The id and text are hashed together, so duplicate texts and rows with null ids are spread across slots. Duplicate
    rows get adjacent positions. Empty input returns no rows.
    """
    spark = documents.sparkSession
    slot_map = SlotMap.load(spark, map_dir)
    num_virtual_slots = len(slot_map.owners) if slot_map else num_virtual_slots
    if not 1 <= num_shards <= num_virtual_slots <= MAX_VIRTUAL_SLOTS:
        raise ValueError(f"Need 1 <= shards <= virtual slots <= {MAX_VIRTUAL_SLOTS}")
    record_size = F.octet_length(sanitised_text()).cast("long") + RECORD_OVERHEAD_BYTES
    record_hash = F.xxhash64(F.col("doc_id").cast("long"), "text_crc32")
    records = documents.withColumns(
        {"size": record_size, "text_crc32": F.crc32(sanitised_text())}
    )
    records = records.withColumn(
        "virtual_slot", F.pmod(record_hash, F.lit(num_virtual_slots)).cast("int")
    )

    slot_sizes = [0] * num_virtual_slots
    row_counts = [0] * num_virtual_slots
    for slot, slot_bytes, slot_rows in (
        records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    ):
        slot_sizes[slot], row_counts[slot] = slot_bytes, slot_rows
    new_owners = balance_slots(
        slot_sizes, num_shards, slot_map.owners if slot_map else ()
    )
    rebalance_threshold = (1 + BALANCE_TOLERANCE) * _max_shard_size(
        slot_sizes, new_owners
    )
    if (
        slot_map is None
        or slot_map.shards != num_shards
        or _max_shard_size(slot_sizes, slot_map.owners) > rebalance_threshold
    ):
        slot_map = SlotMap(
            max(_list_versions(spark, map_dir), default=0) + 1, num_shards, new_owners
        )
        slot_map.save(spark, map_dir)

    lookup_col = temp_column_name()
    slot_offsets = F.broadcast(
        _compute_slot_offsets(spark, slot_map, row_counts).select(
            F.struct("*").alias(lookup_col)
        )
    )
    index_in_slot = (
        F.row_number().over(
            Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
        )
        - 1
    )
    assignment_cols = {
        "shard": F.col(lookup_col).shard,
        "slot": F.col(lookup_col).first_position + index_in_slot,
        "map_version": F.lit(slot_map.version),
    }
    return (
        records.join(
            slot_offsets, F.col("virtual_slot") == F.col(lookup_col).virtual_slot
        )
        .withColumns(assignment_cols)
        .drop(lookup_col)
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, sorted by ``slot`` across its files."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _compute_slot_offsets(
    spark: SparkSession, slot_map: SlotMap, row_counts: Sequence[int]
) -> DataFrame:
    """Return one row per virtual slot, with its shard and the offset of its first record within that shard."""
    shard_row_counts = [0] * slot_map.shards
    start_offsets = []
    for shard, count in zip(slot_map.owners, row_counts):
        start_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += count
    columns = _array_literal(slot_map.owners, "int").alias("shard"), _array_literal(
        start_offsets, "long"
    ).alias("first_position")
    entries = F.posexplode(F.arrays_zip(*columns)).alias("virtual_slot", "entry")
    return (
        spark.range(1, numPartitions=1)
        .select(entries)
        .select("virtual_slot", "entry.*")
    )


def _max_shard_size(slot_sizes: Sequence[int], owners: Sequence[int]) -> int:
    loads = [0] * (max(owners) + 1)
    for shard, size in zip(owners, slot_sizes):
        loads[shard] += size
    return max(loads)


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array literal from a single JSON string instead of passing each element to Spark separately."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _list_versions(spark: SparkSession, map_dir: str) -> list[int]:
    names = files.list_names(spark, map_dir)
    return [
        int(name.removeprefix("version="))
        for name in names
        if name.startswith("version=")
    ]


def _version_path(map_dir: str, version: int) -> str:
    return posixpath.join(map_dir, f"version={version}")
