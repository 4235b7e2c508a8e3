"""Prune skewed LSH forest nodes without losing matches, using prefix filtering (Chaudhuri et al., 2006).

Pages that share a template collide in the forest even when they are not similar. With a text's shingles sorted by
descending document frequency, the leading ones are too few to reach the similarity threshold, so any match must share
one of the rest. If those are all rare, the text can be removed from its nodes and compared only with the few texts
that contain them. If no other text contains any, it has no candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from patchrank.functions.expressions import columns
from patchrank.llm.batches import (
    with_computed_columns,
    to_list_array,
    lengths_to_offsets,
)
from patchrank.llm.lsh_forest import LSHForestConfig
from patchrank.llm.words import TokenizedTexts, rolling_hashes
from patchrank.operators.relational import look_up, split_by_keys, union_all
from patchrank.sources.scratch import materialize


def prune_skewed_nodes(
    nodes: DataFrame,
    skewed_nodes: DataFrame,
    texts: DataFrame,
    config: LSHForestConfig,
    max_doc_freq: int,
) -> DataFrame:
    """Return pruned ``(node, digest, anchor)`` rows. Matching texts that shared a node in ``nodes`` still share one.

    Every node that shares a text with one of ``skewed_nodes`` is pruned, since a template also fills many small nodes.
    ``texts`` has one ``text`` per ``digest``. A shingle is rare if it occurs in at most ``max_doc_freq`` texts of the
    affected nodes. Shingles that occur in the same set of texts are grouped into one new node.
    """
    skewed_digests = (
        look_up(nodes, skewed_nodes, ["node"], "left_semi").select("digest").distinct()
    )
    affected, unaffected = split_by_keys(
        nodes,
        materialize(
            nodes.join(skewed_digests, "digest", "left_semi").select("node").distinct()
        ),
    )

    def compute_shingle_sets(batch: pa.Array) -> list[pa.Array]:
        words = TokenizedTexts.split(batch).padded(config.shingle_words)
        offsets, starts = words.window_starts(config.shingle_words)
        hashes = rolling_hashes(words.hashes(), config.shingle_words)[starts].view(
            np.int64
        )
        shingle_sets = [
            np.unique(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        return [
            to_list_array(
                lengths_to_offsets(np.array(list(map(len, shingle_sets)))),
                np.concatenate(shingle_sets),
            )
        ]

    affected_texts = texts.join(
        affected.select("digest").distinct(), "digest", "left_semi"
    )
    shingle_sets = with_computed_columns(
        affected_texts, "text", "shingles ARRAY<BIGINT>", compute_shingle_sets
    )
    with_ids = shingle_sets.selectExpr(
        "digest", "shingles", "monotonically_increasing_id() AS member"
    )
    shingle_sets = materialize(with_ids.withColumn("size", size("shingles")))
    postings = shingle_sets.selectExpr("member", "explode(shingles) AS shingle")
    doc_freqs = postings.groupBy("shingle").agg(
        *columns("count(*) AS owners", "bit_xor(xxhash64(member)) AS node")
    )
    overlaps = (
        look_up(postings, doc_freqs.where("owners > 1"), ["shingle"])
        .groupBy("member", "node", "owners")
        .count()
    )
    in_prefix_expr = f"sum(count) OVER (PARTITION BY member ORDER BY owners DESC, node) / size >= {config.threshold}D AS tells"
    overlaps = materialize(
        overlaps.join(shingle_sets.drop("shingles"), "member").selectExpr(
            "digest", "node", "owners", in_prefix_expr
        )
    )

    unprunable = (
        overlaps.where(f"tells AND owners > {max_doc_freq}").select("digest").distinct()
    )
    prefix_nodes = (
        overlaps.where("tells")
        .join(unprunable, "digest", "left_anti")
        .select("node")
        .distinct()
    )
    candidates = look_up(overlaps, prefix_nodes, ["node"], "left_semi").select(
        "node", "digest"
    )
    anchored = candidates.withColumn(
        "anchor", expr("min(xxhash64(digest)) OVER (PARTITION BY node)")
    )
    return materialize(
        union_all(
            [unaffected, affected.join(unprunable, "digest", "left_semi"), anchored]
        )
    )
