"""Assign indivisible groups to size-balanced shards using Karmarkar-Karp differencing.

A partial partition has one subset per shard, and each group starts as a partial partition with one non-empty subset.
The two with the largest difference between their heaviest and lightest subsets are merged, pairing the heaviest subsets
of one with the lightest of the other, until a single partition remains.

Each task processes at most one batch of partial partitions. The largest groups are merged first to set the initial
shard loads. The rest are merged in batches, whose results become the next level's partial partitions. Each batch
includes its share of the initial loads, so all batches help offset a group that is too large for one batch to balance.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Sequence
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod

from patchrank.llm.batches import TEXT_DIGEST, prepare_workers
from patchrank.operators.ordering import with_rank
from patchrank.operators.relational import look_up
from patchrank.sources.scratch import materialize

# Document size in bytes, plus one for the trailing separator.
TEXT_SIZE = "coalesce(octet_length(text), 0) + 1L"

Subset = tuple[int, list[int]]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group: str,
    size: str,
    order: str,
    batch_size: int = 2048,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row number within the shard sorted by ``order``. Both are zero-based.

    ``group``, ``size`` and ``order`` are SQL expressions. A group is never split, even if it exceeds the average shard
    size; the remaining shards are then balanced among themselves. Null keys form one group, and a null or negative
    size counts as 0. Ties in size or order are broken by group, so shards and slots are independent of the input
    partitioning. Duplicate rows get separate slots. With fewer groups than shards, some shards are empty. Existing
    ``shard`` and ``slot`` columns are overwritten, and empty input produces empty output.
    """
    if num_shards < 1 or batch_size < 2:
        raise ValueError("there must be at least one shard, and two groups in a batch")
    prepare_workers(df.sparkSession)
    output_cols = df.drop("shard", "slot").columns
    aliases = [f"column_{index}" for index in range(len(df.columns))]
    output_aliases = [
        alias for alias, name in zip(aliases, df.columns) if name in output_cols
    ]
    df = df.selectExpr(
        f"struct({group} AS value)", f"greatest(bigint({size}), 0L)", order, "*"
    )
    df = df.toDF("item", "weight", "order", *aliases)

    groups = materialize(
        df.groupBy("item").agg(F.sum("weight").alias("weight"))
    ).withColumn("part", col("item"))
    largest = groups.orderBy(desc("weight"), "item").limit(batch_size)
    largest = materialize(_merge_partition_batches(largest, 1, [0] * num_shards, 0))
    loads = dict(largest.groupBy("subset").sum("weight").collect())
    remaining = groups.join(broadcast(largest), "item", "left_anti")
    count, total_weight = remaining.selectExpr(
        "count(*)", "coalesce(sum(weight), 0)"
    ).first()
    remaining = _merge_partitions_by_level(
        remaining,
        count,
        batch_size,
        [loads.get(shard, 0) for shard in range(num_shards)],
        total_weight,
    )

    assignments = remaining.unionByName(largest.select("item", "subset")).selectExpr(
        "item", "int(subset) AS shard"
    )
    ranked = with_rank(
        look_up(df, assignments, ["item"]), ["shard", "order", "item"], "number"
    )
    shard_offsets = ranked.groupBy("shard").agg(F.min("number").alias("first"))
    with_slots = ranked.join(broadcast(shard_offsets), "shard").selectExpr(
        *output_aliases, "shard", "number - first"
    )
    return with_slots.toDF(*output_cols, "shard", "slot")


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write documents to new ``<path>/shard=<n>`` directories balanced by byte size, co-locating identical texts."""
    sharded = assign_shards(documents, num_shards, TEXT_DIGEST, TEXT_SIZE, "doc_id")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def karmarkar_karp_merge(
    partitions: Iterable[list[Subset]], num_shards: int
) -> list[Subset]:
    """Merge partial partitions into one. Each is a list of its non-empty subsets as ``(weight, members)`` tuples."""

    def make_heap_entry(
        subsets: list[Subset], index: int
    ) -> tuple[int, int, list[Subset]]:
        subsets.sort(key=itemgetter(0), reverse=True)
        min_weight = subsets[-1][0] if len(subsets) == num_shards else 0
        return min_weight - subsets[0][0], index, subsets

    heap = [make_heap_entry(subsets, index) for index, subsets in enumerate(partitions)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        # The heaviest subsets on each side pair with empty subsets on the other, so they carry over unchanged.
        left_split = num_shards - len(right)
        right_split = num_shards - len(left)
        merged = map(_merge_subsets, left[left_split:], reversed(right[right_split:]))
        heapq.heappush(
            heap,
            make_heap_entry([*left[:left_split], *right[:right_split], *merged], index),
        )
    return heap[0][2] if heap else []


def _merge_subsets(one: Subset, other: Subset) -> Subset:
    smaller, larger = sorted((one[1], other[1]), key=len)
    larger += smaller
    return one[0] + other[0], larger


def _merge_partitions_by_level(
    items: DataFrame,
    num_parts: int,
    batch_size: int,
    loads: Sequence[int],
    total_weight: int,
) -> DataFrame:
    """Merge recursively and return the final ``(item, subset)`` rows. Items sharing a ``part`` form a partial partition."""
    num_batches = max(1, ceil(num_parts / batch_size))
    assignments = materialize(
        _merge_partition_batches(items, num_batches, loads, total_weight)
    )
    if num_batches == 1:
        return assignments.select("item", "subset")
    subsets = assignments.groupBy(col("subset").alias("item")).agg(
        F.sum("weight").alias("weight")
    )
    subsets = subsets.withColumn("part", expr(f"item div {len(loads)}"))
    next_level = _merge_partitions_by_level(
        subsets, num_batches, batch_size, loads, total_weight
    ).toDF("subset", "final")
    return assignments.join(next_level, "subset").selectExpr("item", "final AS subset")


def _merge_partition_batches(
    items: DataFrame, num_batches: int, loads: Sequence[int], total_weight: int
) -> DataFrame:
    """Merge the partial partitions within each batch and return ``(item, weight, subset)`` rows.

    A batch's subsets are numbered in the order of the ``loads`` they were paired with. ``total_weight`` is the combined
    weight of all batches and determines each batch's share of the loads.
    """
    num_shards = len(loads)

    def merge_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("part_hash", "ascending"), ("item_hash", "ascending")])
        weights = batch["weight"].to_pylist()
        partitions = defaultdict(list)
        for row_index, part_hash in enumerate(batch["part_hash"].to_pylist()):
            partitions[part_hash].append((weights[row_index], [row_index]))
        scaled_loads = [
            (load * sum(weights) // max(total_weight, 1), [len(batch) + shard])
            for shard, load in enumerate(loads)
        ]
        subset_ids = np.full(
            len(batch) + num_shards, batch["batch"][0].as_py() * num_shards
        )
        for _, members in karmarkar_karp_merge(
            [scaled_loads, *partitions.values()], num_shards
        ):
            subset_ids[members] += max(members) - len(batch)
        return batch.select(["item", "weight"]).append_column(
            "subset", pa.array(subset_ids[: len(batch)])
        )

    hashed = items.selectExpr(
        "item", "weight", "xxhash64(item) AS item_hash", "xxhash64(part) AS part_hash"
    )
    batched = hashed.withColumn("batch", pmod("part_hash", lit(num_batches))).groupBy(
        "batch"
    )
    return batched.applyInArrow(
        merge_batch, items.selectExpr("item", "weight", "weight AS subset").schema
    )
