"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Exact duplicates are collapsed first. The LSH forest then generates candidates, and texts that share only boilerplate
are pruned from its skewed nodes. The remaining candidates are partitioned into blocks of bounded size. Each pair of
blocks that share a node forms a tile, whose exact similarities are computed in one step. A pair of texts belongs to
only one tile, and a tile returns one row per text rather than per pair. A large group of near duplicates is therefore
spread over many tasks, and its links are counted without materializing an edge list.

Counting links requires every tile of a group, but clustering does not. When only clusters are needed, the blocks of a
large group are first compared along a tree, and texts that land in the same cluster are not compared with each other
afterwards.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length, xxhash64

from patchrank.functions.expressions import columns
from patchrank.llm.batches import TEXT, TEXT_DIGEST
from patchrank.llm.lsh_forest import LSHForestConfig, find_shared_nodes, with_lsh_labels
from patchrank.llm.rare_shingles import prune_skewed_nodes
from patchrank.llm.sifting import sift
from patchrank.llm.words import TokenizedTexts
from patchrank.operators.graphs import connected_components
from patchrank.operators.relational import find_skewed_keys, look_up, union_all
from patchrank.session import measured_broadcasts
from patchrank.sources.scratch import materialize

_SHINGLE_BATCH_SIZE = 2048
_MIN_BLOCK_TEXTS = 128
# Sentinel ``crowd`` value for a text not yet assigned to a large cluster. Any other value is a cluster member's digest.
_NO_LARGE_CLUSTER = "X''"


def cluster_by_jaccard(
    documents: DataFrame,
    config: LSHForestConfig = LSHForestConfig(),
    block_texts: int = 1024,
    block_bytes: int = 2**21,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, digest, class_id, links, similarity)`` for each row.

    Two rows are linked if the Jaccard similarity of their shingle sets, built from lower-cased, whitespace-delimited
    words, is at least ``config.threshold``. ``links`` counts a row's matches, including exact duplicates, and
    ``similarity`` is the highest similarity among them, or null. ``class_id`` is the minimum id in the row's connected
    component. ``digest`` is the hash of the text. ``block_texts`` and ``block_bytes`` limit memory per tile and do not
    affect the result. With ``count_links=False`` the clusters are the same, but ``links`` and ``similarity`` are
    omitted and the comparisons needed only for them are skipped.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. A null or blank text has no
    links and forms a singleton cluster. Rows with a null id are not compared and get a null ``class_id``. Duplicate
    rows are treated like any other exact duplicate. Other columns are ignored, and empty input gives empty output.
    """
    texts = documents.selectExpr(
        "doc_id", f"{TEXT_DIGEST} AS digest", f"{TEXT} AS text"
    )
    rows = materialize(
        with_lsh_labels(texts, config)
        .withColumn("bytes", octet_length("text"))
        .drop("text")
    )
    is_eligible = "doc_id IS NOT NULL AND size(stems) > 0"
    eligible = rows.where(is_eligible)
    agg_exprs = columns(
        "min(doc_id) AS doc_id", "count(*) AS copies", "max(bytes) AS bytes"
    )
    distinct = materialize(eligible.groupBy("digest").agg(*agg_exprs))

    labelled = eligible.select("digest", "stems", "tails").dropDuplicates(["digest"])
    with measured_broadcasts(documents.sparkSession):
        linked, roots = _link_similar_texts(
            texts, labelled, distinct, config, block_texts, block_bytes, count_links
        )

    link_stats = linked.groupBy("node").agg(
        *columns("sum(links) AS links", "max(similarity) AS similarity")
    )
    clusters = (
        distinct.selectExpr("struct(doc_id, digest) AS node", "copies")
        .join(link_stats.join(roots, "node", "full"), "node", "left")
        .where("copies > 1 OR links > 0 OR root IS NOT NULL")
        .selectExpr(
            "node.digest",
            "true AS takes_part",
            "coalesce(root, node).doc_id AS class_id",
            "copies - 1 + coalesce(links, 0) AS links",
            "IF(copies > 1, 1D, similarity) AS similarity",
        )
    )
    rows = rows.selectExpr("doc_id", "digest", f"{is_eligible} AS takes_part")
    link_cols = ["coalesce(links, 0) AS links", "similarity"] if count_links else []
    return look_up(rows, clusters, ["digest", "takes_part"], "left").selectExpr(
        "doc_id", "digest", "coalesce(class_id, doc_id) AS class_id", *link_cols
    )


def drop_near_duplicates(
    documents: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each ``cluster_by_jaccard`` cluster, deduplicating repeated rows.

    Rows with a null id belong to no cluster and are all kept.
    """
    duplicates = (
        cluster_by_jaccard(documents, config, count_links=False)
        .where("doc_id <> class_id")
        .select("doc_id", "digest")
    )
    original_cols = documents.columns
    temp_cols = [f"column_{i}" for i in range(len(original_cols))]
    rows = documents.selectExpr("doc_id", TEXT_DIGEST, "*").toDF(
        *duplicates.columns, *temp_cols
    )
    deduped = (
        rows.where("doc_id IS NOT NULL")
        .join(duplicates, duplicates.columns, "left_anti")
        .dropDuplicates(duplicates.columns)
    )
    return (
        deduped.unionByName(rows.where("doc_id IS NULL"))
        .select(temp_cols)
        .toDF(*original_cols)
    )


def _link_similar_texts(
    texts: DataFrame,
    labelled: DataFrame,
    distinct: DataFrame,
    config: LSHForestConfig,
    block_texts: int,
    block_bytes: int,
    count_links: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return per-tile matches among the ``distinct`` texts and their ``(node, root)`` clusters, both materialized."""
    nodes = materialize(find_shared_nodes(labelled, config))
    texts = _select_candidate_texts(texts, distinct, nodes)
    skew_threshold = min(block_texts, _MIN_BLOCK_TEXTS)
    if (skewed_nodes := find_skewed_keys(nodes, "node", skew_threshold)) is not None:
        nodes = prune_skewed_nodes(nodes, skewed_nodes, texts, config, skew_threshold)
    anchored = materialize(
        nodes.groupBy("digest")
        .agg(expr("min(anchor) AS anchor"))
        .join(distinct, "digest")
    )
    anchored = anchored.withColumn("crowd", expr(_NO_LARGE_CLUSTER))
    initial_edges = []
    skewed_anchors = (
        None if count_links else find_skewed_keys(anchored, "anchor", block_texts)
    )
    if skewed_anchors is not None:
        tree_pairs = _pair_blocks_as_tree(
            look_up(anchored, skewed_anchors, ["anchor"]), block_texts, block_bytes
        )
        roots = connected_components(
            _verify_candidates(texts, materialize(tree_pairs), config)
        )
        anchored = _isolate_large_clusters(anchored, roots, skew_threshold)
        initial_edges = [roots.toDF("node", "other")]
    assignments = _assign_partner_blocks(
        nodes, anchored, block_texts, block_bytes
    ).join(distinct, "digest")
    linked = _verify_candidates(texts, assignments, config)
    return linked, connected_components(union_all([linked, *initial_edges]))


def _select_candidate_texts(
    texts: DataFrame, distinct: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return one row per text that shares an LSH node with another, filtering out most others before the shuffle."""
    candidates = materialize(
        distinct.join(nodes.select("digest").distinct(), "digest").select(
            "digest", "doc_id"
        )
    )
    prefiltered, _ = sift(texts, candidates.select("doc_id"))
    return materialize(
        prefiltered.dropDuplicates(candidates.columns).join(
            candidates, candidates.columns
        )
    )


def _assign_blocks(
    anchored: DataFrame, block_texts: int, block_bytes: int
) -> DataFrame:
    """Hash-partition each anchor's texts into blocks, adding ``blocks`` (count), ``number`` (index) and ``block``."""
    num_blocks = expr(
        f"ceil(greatest(count(*) / {block_texts}, sum(bytes) / {block_bytes})) AS blocks"
    )
    with_counts = look_up(
        anchored, anchored.groupBy("anchor").agg(num_blocks), ["anchor"]
    )
    numbered = with_counts.withColumn("number", expr("pmod(hash(digest), blocks)"))
    return numbered.withColumn("block", xxhash64("anchor", "number"))


def _pair_blocks_as_tree(
    anchored: DataFrame, block_texts: int, block_bytes: int
) -> DataFrame:
    """Build small blocks with their binary-tree parent and children as ``partner``, giving one tile per block."""
    neighbours = "filter(array_distinct(array(number div 2, 2 * number, 2 * number + 1)), other -> other < blocks)"
    partner_expr = (
        f"explode(transform({neighbours}, other -> xxhash64(anchor, other))) AS partner"
    )
    blocks = _assign_blocks(anchored, min(block_texts, _MIN_BLOCK_TEXTS), block_bytes)
    return blocks.selectExpr("digest", "doc_id", "copies", "block", partner_expr)


def _isolate_large_clusters(
    anchored: DataFrame, roots: DataFrame, min_texts: int
) -> DataFrame:
    """Assign a ``crowd`` id and a dedicated anchor to each cluster with more than ``min_texts`` members."""
    roots = roots.selectExpr("node.digest", "root.digest AS crowd")
    large_clusters = (
        roots.groupBy("crowd").count().where(f"count >= {min_texts}").select("crowd")
    )
    members = look_up(roots, large_clusters, ["crowd"]).unionByName(
        large_clusters.withColumn("digest", col("crowd"))
    )
    updated_cols = {
        "anchor": expr("IF(crowd IS NULL, anchor, xxhash64('crowd', crowd))"),
        "crowd": expr(f"coalesce(crowd, {_NO_LARGE_CLUSTER})"),
    }
    return materialize(
        anchored.drop("crowd").join(members, "digest", "left").withColumns(updated_cols)
    )


def _assign_partner_blocks(
    nodes: DataFrame, anchored: DataFrame, block_texts: int, block_bytes: int
) -> DataFrame:
    """Return ``(digest, block, partner)``, pairing each text with blocks that hold a candidate outside its ``crowd``.

    Similar texts usually have the same minimum anchor, so most have only their own block as a partner. A text is
    shuffled once per partner, so blocks are made as large as possible while still leaving a tile for every task.
    """
    num_pairs = (
        anchored.groupBy("anchor")
        .count()
        .selectExpr("coalesce(sum(pow(count, 2) / 2), 0)")
        .first()[0]
    )
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_texts = min(
        block_texts, max(_MIN_BLOCK_TEXTS, round(sqrt(num_pairs / num_partitions)))
    )
    blocks = materialize(
        _assign_blocks(anchored, block_texts, block_bytes).select(
            "digest", "crowd", "block"
        )
    )
    return find_candidate_blocks(nodes.select("node", "digest").join(blocks, "digest"))


def find_candidate_blocks(assignments: DataFrame) -> DataFrame:
    """Return ``(digest, block, partner)`` for each block that shares a ``node`` with a text, but not its ``crowd``.

    A node's blocks are never collected into one row, so their number is unbounded. Near duplicates collide with the
    same blocks in most trees, so those nodes share one partner set, identified by a hash of its blocks (``circle``).
    Each text gets the partners in its largest set, plus the difference between each of its other sets and the largest.
    Each difference is computed once for all texts with that pair of sets. A hash collision only merges the partners of
    the two sets.
    """
    group_keys = ["node", "crowd"]
    node_blocks = materialize(assignments.select(*group_keys, "block").distinct())
    pairs = look_up(
        node_blocks.toDF("node", "other_crowd", "partner"),
        node_blocks.select(group_keys).distinct(),
        ["node"],
    )
    candidates = pairs.where(f"crowd = {_NO_LARGE_CLUSTER} OR crowd <> other_crowd")
    partner_sets = materialize(
        candidates.groupBy(group_keys).agg(
            *columns("bit_xor(partner) AS circle", "count(*) AS width")
        )
    )
    partners = materialize(
        look_up(candidates, partner_sets, group_keys)
        .select("circle", "partner")
        .distinct()
    )
    members = look_up(assignments, partner_sets, group_keys).select(
        "digest", "block", "circle", "width"
    )
    largest_set_expr = (
        "max(struct(width, circle)) OVER (PARTITION BY digest, block).circle AS widest"
    )
    members = materialize(
        members.selectExpr("digest", "block", "circle", largest_set_expr).distinct()
    )

    set_pair_keys = ["widest", "circle"]
    output_cols = ["digest", "block", "partner"]
    other_sets = members.where("circle <> widest")
    other_partners = look_up(
        other_sets.select(set_pair_keys).distinct(), partners, ["circle"]
    )
    extra_partners = other_partners.join(
        partners.toDF("widest", "partner"), ["widest", "partner"], "left_anti"
    )
    base_partners = look_up(
        members.where("circle = widest"), partners, ["circle"]
    ).select(output_cols)
    return base_partners.union(
        look_up(other_sets, extra_partners, set_pair_keys)
        .select(output_cols)
        .distinct()
    )


def _verify_candidates(
    texts: DataFrame, assignments: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Compute exact similarities and return ``(node, other, links, similarity)`` per tile and linked text.

    ``other`` is the representative of the text's connected component within the tile.
    """
    tiles = texts.join(assignments, ["digest", "doc_id"]).selectExpr(
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block <= partner AS is_left",
        "block >= partner AS is_right",
        "struct(doc_id, digest) AS node",
        "copies",
        "text",
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        # Sort by node so that a cluster contained in one tile is emitted as an already converged star graph.
        tile = tile.sort_by("node")
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
        )
        scores = compute_jaccard_similarities(
            tile["text"].combine_chunks(), left, right, config.shingle_words
        )
        scores[left[:, None] == right] = 0
        is_link = scores >= config.threshold
        copies = tile["copies"].to_numpy()
        # When a block is paired with itself, both sides hold the same texts and are assigned the same values.
        links = np.zeros(len(tile), np.int64)
        max_scores = np.zeros(len(tile))
        links[left], links[right] = is_link @ copies[right], copies[left] @ is_link
        max_scores[left], max_scores[right] = scores.max(axis=1, initial=0), scores.max(
            axis=0, initial=0
        )
        roots = _connected_components(is_link, left, right, len(tile))
        result = {
            "node": tile["node"],
            "other": tile["node"].take(roots),
            "links": links,
            "similarity": max_scores,
        }
        return pa.table(result).filter(links > 0)

    schema = tiles.selectExpr(
        "node", "node AS other", "copies AS links", "double(copies) AS similarity"
    ).schema
    return materialize(tiles.groupBy("low", "high").applyInArrow(verify_tile, schema))


def compute_jaccard_similarities(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Return the exact Jaccard similarity matrix between the texts indexed by ``left`` and ``right``.

    Shingles are compared by their words, not by hashes.
    """
    words = TokenizedTexts.split(texts).padded(shingle_words)
    offsets, starts = words.window_starts(shingle_words)
    shingles = words.codes[starts]
    radix = max(len(words.vocabulary), len(texts))
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    for digits in [
        *(words.codes[starts + step] for step in range(1, shingle_words)),
        text_indices,
    ]:
        if shingles.max() >= 2**62 // radix:
            shingles = np.unique(shingles, return_inverse=True)[1]
        shingles = shingles * radix + digits
    shingles.sort()
    shingles, text_indices = np.divmod(
        shingles[np.diff(shingles, prepend=-1) > 0], radix
    )
    set_sizes = np.bincount(text_indices, minlength=len(texts))

    # Only shingles found in multiple texts affect intersections. They form the columns of a binary incidence matrix,
    # which is processed in column batches.
    is_first = np.diff(shingles, prepend=-1) > 0
    is_shared = ~(is_first & np.append(is_first[1:], True))
    col_indices = np.cumsum(is_first[is_shared]) - 1
    text_indices = text_indices[is_shared]
    num_cols = col_indices.max(initial=-1) + 1
    intersections = np.zeros((len(left), len(right)))
    for batch_start in range(0, num_cols, _SHINGLE_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(
                col_indices, [batch_start, batch_start + _SHINGLE_BATCH_SIZE]
            )
        )
        incidence = np.zeros(
            (len(texts), min(_SHINGLE_BATCH_SIZE, num_cols - batch_start)), np.float32
        )
        incidence[text_indices[batch], col_indices[batch] - batch_start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)


def _connected_components(
    is_link: np.ndarray, left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the minimum index in its connected component."""
    labels = np.arange(num_nodes)
    while True:
        updated = labels.copy()
        np.minimum.at(
            updated,
            left,
            np.where(is_link, labels[right], num_nodes).min(axis=1, initial=num_nodes),
        )
        np.minimum.at(
            updated,
            right,
            np.where(is_link, updated[left, None], num_nodes).min(
                axis=0, initial=num_nodes
            ),
        )
        if np.array_equal(updated, labels):
            return labels
        labels = updated[updated]
