"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh, SODA 2016).

Each bit position is assigned a non-zero label of ``radius + 1`` bits. There is one hash table per label, keyed by the
positions whose labels have an odd inner product with it. Any ``radius`` labels are orthogonal to some table's label,
so two fingerprints within the Hamming radius share a bucket in that table and there are no false negatives.

Oversized buckets are split recursively by applying the same scheme to the bits in which their members still differ.
Each level roughly halves the number of such bits, so a few levels bring any bucket within the size limit. Each bucket
emits one edge per linked member rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit
from xxhash import xxh64_intdigest

from patchrank.functions.expressions import columns, sql_literal_list
from patchrank.llm.batches import (
    TEXT,
    with_computed_columns,
    unpack_list_array,
    prepare_workers,
    concat_ranges,
    iter_slices,
)
from patchrank.operators.graphs import connected_components
from patchrank.operators.relational import look_up, union_all
from patchrank.sources.scratch import materialize

MAX_RADIUS = 8

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**21


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the bitwise majority of the text's shingle hashes.

    Text is split on ASCII whitespace, only A to Z are lowercased, and repeated shingles count once per occurrence.
    Text shorter than a shingle is treated as a single shingle, and long text is not truncated. Tied bits are 0, and
    null or blank text has fingerprint 0. All rows are preserved.
    """
    if shingle_words < 1:
        raise ValueError("a shingle must have a word")

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        fingerprints = [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return [np.frombuffer(b"".join(fingerprints), "<i8")]

    return with_computed_columns(
        documents, TEXT, "fingerprint BIGINT", fingerprint_batch
    )


def find_simhash_components(
    documents: DataFrame,
    radius: int = 3,
    shingle_words: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labeling each connected component by its minimum id.

    Rows are linked if their fingerprints (see ``with_fingerprints``) differ in at most ``radius`` bits, so all null
    and blank texts are linked to each other. Rows with a null id are linked as usual, and ``component_id`` is null
    only if every id in the component is null. Duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output. ``bucket_size`` limits the work per step and does not affect the result.
    """
    fingerprinted = materialize(
        with_fingerprints(documents.select("doc_id", "text"), shingle_words).drop(
            "text"
        )
    )
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(expr("min(doc_id) AS first_id"))
    )
    roots = connected_components(build_covering_edges(nodes, radius, bucket_size)).toDF(
        "fingerprint", "root"
    )
    members = roots.union(roots.select("root", "root").distinct()).join(
        nodes, "fingerprint"
    )
    labeled = look_up(
        members,
        members.groupBy("root").agg(expr("min(first_id) AS least_id")),
        ["root"],
    )
    components = nodes.join(
        labeled.select("fingerprint", "least_id"), "fingerprint", "left"
    )
    return look_up(fingerprinted, components, ["fingerprint"]).selectExpr(
        "doc_id", "fingerprint", "coalesce(least_id, first_id) AS component_id"
    )


def drop_simhash_duplicates(
    documents: DataFrame, radius: int = 3, shingle_words: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping the minimum id in each component from ``find_simhash_components``.

    All columns are preserved. Rows that share an id are all kept if any of them is, and rows with a null id are
    always kept.
    """
    is_first = expr("bool_or(doc_id = component_id) AS is_first")
    duplicates = (
        find_simhash_components(documents, radius, shingle_words)
        .groupBy("doc_id")
        .agg(is_first)
        .where("NOT is_first")
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def build_covering_edges(
    fingerprints: DataFrame, radius: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Build ``(node, other)`` edges over distinct ``fingerprint`` values.

    The edges produce the same connected components as linking every pair within Hamming distance ``radius``.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"the radius must lie from 0 to {MAX_RADIUS}, since each further bit doubles the tables"
        )
    prepare_workers(fingerprints.sparkSession)
    # Any larger bucket varies in more than ``radius`` bits, so every table's mask includes at least one of them.
    bucket_size = max(bucket_size, 2**radius)
    bucket_aggs = columns(
        "count(*) AS members", "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"
    )
    initial_masks = fingerprints.sparkSession.sql(
        f"SELECT {build_covering_masks('-1L', radius)}"
    ).first()[0]

    entries = fingerprints.select(
        "fingerprint", explode(lit(np.array(initial_masks))).alias("mask")
    )
    levels = []
    while True:
        keyed = entries.withColumn("key", expr("fingerprint & mask"))
        split_masks = f"IF(members > {bucket_size}, {build_covering_masks('varying', radius)}, NULL) AS finer_masks"
        collisions = (
            keyed.groupBy("mask", "key")
            .agg(*bucket_aggs)
            .where("members > 1")
            .selectExpr("mask", "key", split_masks)
        )
        bucketed = materialize(look_up(keyed, collisions, ["mask", "key"]))
        within_limit = bucketed.where("finer_masks IS NULL")
        oversized = bucketed.where("finer_masks IS NOT NULL")
        levels.append(
            within_limit.groupBy("mask", "key").agg(
                expr("collect_list(fingerprint) AS bucket")
            )
        )
        if oversized.isEmpty():
            break
        entries = oversized.selectExpr(
            "fingerprint", "explode(finer_masks) AS mask"
        ).distinct()

    def build_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets in iter_slices(
                batch["bucket"], max(1, 2 * _PAIR_BATCH_SIZE // bucket_size)
            ):
                yield pa.record_batch(
                    _build_star_edges(buckets, radius), names=["node", "other"]
                )

    return (
        union_all(levels)
        .select("bucket")
        .mapInArrow(build_bucket_edges, "node BIGINT, other BIGINT")
    )


def build_covering_masks(varying_bits: str, radius: int) -> str:
    """Build a SQL expression for the array of bit masks, one per hash table.

    Each mask selects that table's subset of the bits set in ``varying_bits``, plus all non-varying bits.
    """
    labels = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    positions = (
        f"filter(sequence(0, 63), position -> getbit({varying_bits}, position) = 1)"
    )
    parity = f"bit_count(array({sql_literal_list(labels)})[place % {len(labels)}] & own_label) % 2"
    bits = f"transform({positions}, (position, place) -> shiftleft(bigint({parity}), position))"
    mask = (
        f"aggregate({bits}, ~({varying_bits}), (taken, next_bit) -> taken | next_bit)"
    )
    return f"transform(sequence(1, {len(labels)}), own_label -> {mask})"


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the 64-bit SimHash of ``text`` as little-endian bytes."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _build_star_edges(buckets: pa.ListArray, radius: int) -> list[np.ndarray]:
    """Return edges from each non-root fingerprint to its component's minimum, using only links within ``buckets``."""
    offsets, members = unpack_list_array(buckets)
    indices = np.arange(len(members))
    pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - indices - 1
    src = np.repeat(indices, pair_counts)
    dst = concat_ranges(indices + 1, pair_counts)
    within_radius = (
        np.bitwise_count((members[src] ^ members[dst]).view(np.uint64)) <= radius
    )
    nodes, node_indices = np.unique(members, return_inverse=True)

    roots = np.arange(len(nodes))
    src = node_indices[src[within_radius]]
    dst = node_indices[dst[within_radius]]
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_leaf = roots != np.arange(len(nodes))
    return [nodes[is_leaf], nodes[roots[is_leaf]]]
