"""Find near-duplicate candidates with a MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each text has a label of MinHash digits in every tree, and two texts with Jaccard similarity s share their first d
digits with probability s^d. Sorting a tree's labels gives its prefix trie, with each node as a contiguous range of
rows. The search for a text starts at its leaves and ascends all tries in lockstep, one digit at a time, until it is
expected to have found all of the text's matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, greatest, lit, when

from patchrank.functions.expressions import columns
from patchrank.llm.batches import (
    with_computed_columns,
    to_list_array,
    lengths_to_offsets,
)
from patchrank.llm.words import TokenizedTexts, rolling_hashes
from patchrank.operators.relational import look_up
from patchrank.sources.scratch import materialize

# A label consists of a stem (a hash of the first ``min_depth`` digits) and a tail (one byte per remaining digit).
_TAIL_DIGITS = 4


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity and recall settings for the LSH forest.

    ``recall`` is the probability of finding *all* matches of a text, even if each is exactly at the ``threshold``.
    Texts in dense leaves have more matches to miss, so they use shorter prefixes, but never shorter than ``min_depth``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    min_depth: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.min_depth > 0
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and shingle_words and min_depth above 0"
            )
        if not self.depths:
            raise ValueError("this recall needs more trees or a lower min_depth")

    @property
    def max_depth(self) -> int:
        return self.min_depth + _TAIL_DIGITS

    @property
    def depths(self) -> list[int]:
        """The prefix lengths that meet the recall target for a single match, longest first."""
        lengths = range(self.max_depth, self.min_depth - 1, -1)
        return [
            depth for depth in lengths if self.miss_chance(depth) <= 1 - self.recall
        ]

    def miss_chance(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no prefix of length ``depth`` in any tree."""
        return (1 - self.threshold**depth) ** self.trees

    def labels(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Compute each text's stems and tails, one per tree. Texts without words get empty lists."""
        words = TokenizedTexts.split(texts).padded(self.shingle_words)
        offsets, starts = words.window_starts(self.shingle_words)
        shingles = (
            rolling_hashes(words.hashes(), self.shingle_words)[starts] >> 32
        ).astype(np.uint32) | 1
        has_words = words.counts > 0
        text_starts = offsets[:-1][has_words]
        permuted = np.empty_like(shingles)

        rng = np.random.default_rng(self.seed)
        factors = (
            rng.integers(2**32, size=self.trees * self.max_depth, dtype=np.uint32) | 1
        )
        minhashes = np.stack(
            [
                np.minimum.reduceat(np.multiply(shingles, f, out=permuted), text_starts)
                for f in factors
            ],
            1,
        )
        digits = minhashes * (
            rng.integers(2**64, size=len(factors), dtype=np.uint64) | 1
        )
        digits = digits.reshape(-1, self.max_depth)
        stems = digits[:, : self.min_depth].sum(axis=1).view(np.int64)
        tails = (
            (digits[:, self.min_depth :] >> 56)
            .astype(np.uint8)
            .ravel()
            .view(">i4")
            .astype(np.int32)
        )
        label_offsets = lengths_to_offsets(has_words * self.trees)
        return to_list_array(label_offsets, stems), to_list_array(label_offsets, tails)


def with_lsh_labels(texts: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Add ``stems`` and ``tails`` for the non-null column ``text``."""
    return with_computed_columns(
        texts, "text", "stems ARRAY<BIGINT>, tails ARRAY<INT>", config.labels
    )


def find_shared_nodes(labelled: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return ``(node, digest, anchor)`` for the texts under each shared trie node.

    A node is shared if it holds multiple texts and is at the stopping depth of at least one of them. ``labelled`` must
    have one row per ``digest``. ``anchor`` is the minimum digest hash under the node.
    """
    leaves = labelled.selectExpr(
        "digest", "inline(arrays_zip(stems, tails)) AS (stem, tail)"
    )
    sorted_leaves = leaves.orderBy("stem", "tail", "digest")
    leaves = materialize(
        sorted_leaves.mapInArrow(_drop_singleton_branches, leaves.schema)
    )

    prefix = f"shiftright(bigint(tail) & {2**32 - 1}, 8 * ({config.max_depth} - depth))"
    paths = (
        leaves.join(_compute_stopping_depths(leaves, config), "digest")
        .withColumn("depth", explode(lit(config.depths)))
        .selectExpr(
            f"xxhash64(stem, depth, {prefix}) AS node",
            "digest",
            "depth = stop AS stops",
        )
    )
    agg_exprs = columns(
        "count(*) > 1 AND bool_or(stops) AS is_shared",
        "min(xxhash64(digest)) AS anchor",
    )
    nodes = paths.groupBy("node").agg(*agg_exprs).where("is_shared")
    return look_up(paths, nodes, ["node"]).select("node", "digest", "anchor")


def _drop_singleton_branches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop sorted leaves whose stem matches neither adjacent row, which removes nearly all of them.

    The first and last rows of a batch are always kept, since they may match a row in another batch.
    """
    for batch in batches:
        stems = batch["stem"].to_numpy()
        matches_previous = np.ones(len(stems) + 1, bool)
        matches_previous[1:-1] = stems[1:] == stems[:-1]
        yield batch.filter(matches_previous[:-1] | matches_previous[1:])


def _compute_stopping_depths(leaves: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return ``(digest, stop)``, the longest prefix length at which a text's expected misses meet the recall target.

    A match shares at least ``trees * threshold^max_depth`` leaves on average, so a text's leaf collision count bounds
    its expected number of matches.
    """
    leaf_sizes = leaves.groupBy("stem", "tail").count()
    collisions = (
        look_up(leaves, leaf_sizes, ["stem", "tail"])
        .groupBy("digest")
        .agg(expr("sum(count - 1) AS company"))
    )
    expected_matches = greatest(
        lit(1.0), col("company") / (config.trees * config.threshold**config.max_depth)
    )
    valid_depths = [
        when(expected_matches * config.miss_chance(depth) <= 1 - config.recall, depth)
        for depth in config.depths
    ]
    return collisions.select(
        "digest", coalesce(*valid_depths, lit(config.min_depth)).alias("stop")
    )
