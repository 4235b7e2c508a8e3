"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

A tile is a contiguous word sequence shared by a document and a benchmark item. Tiles never overlap and are selected
longest first. They can appear in any order, so an item is detected even if its sentences were reordered or separated.

A seed is a hashed n-gram of the minimum tile length. A single pass over the corpus prefilters seeds with a fixed-size
Bloom filter, and those that pass are joined to the benchmark's seeds. Candidate generation skips an item's most
frequent seeds as long as they cannot reach the coverage threshold on their own (prefix filtering), so a phrase common
to most items and documents does not cause a join explosion.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchrank.functions.expressions import columns
from patchrank.llm.batches import (
    TEXT,
    TEXT_DIGEST,
    with_computed_columns,
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    concat_ranges,
    unpack_string_array,
)
from patchrank.llm.sifting import sift
from patchrank.llm.words import TokenizedTexts, rolling_hashes
from patchrank.operators.relational import look_up
from patchrank.sources.scratch import materialize

_TILES_TYPE = "ARRAY<STRUCT<item_word: INT, text_word: INT, words: INT>>"
_MATCH_SCHEMA = f"digest BINARY, item_id BIGINT, coverage DOUBLE, tiles {_TILES_TYPE}"
_SEEDS_SCHEMA = "seeds ARRAY<STRUCT<seed: BIGINT, starts: ARRAY<INT>>>"

_BLOOM_BYTES_PER_SEED = 16
# A seed's high bits select a 64-bit block of the Bloom filter; the six bits at each shift select a bit in that block.
_BLOOM_HASH_SHIFTS = (16, 22, 28)
_ASCII_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_PUNCTUATION_AND_SYMBOLS = r"\p{P}\p{S}"
# Scripts written without spaces between words.
_UNSEGMENTED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    min_tile: int = 4,
    filter_bytes: int = 2**25,
) -> DataFrame:
    """Add ``matches`` (items with tile coverage of at least ``threshold``) and ``contaminated`` (true if any match).

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each match contains ``item_id``, ``coverage`` and
    ``tiles``. A tile holds its zero-based start positions in the item and the text, and its length in ``words``, which
    is at least ``min_tile``. Shorter items must match in full. Matching is case-insensitive, punctuation and symbols
    are word delimiters, and each character of an unsegmented script counts as a word. Ties between equal-length tiles
    are broken by earliest position in the item, then in the text. ``filter_bytes`` caps the size of the broadcast Bloom
    filter and does not affect the result.

    All rows are preserved, existing columns with these two names are replaced, and texts are never truncated. Null and
    empty texts are clean, as are all texts if the benchmark is empty. Items with no words never match, duplicate items
    count once, and items without an id are reported with a null id. Empty input produces empty output.
    """
    input_df = documents.drop("matches", "contaminated")
    keyed_df, aliases = _with_text_digest(input_df)
    joined_df = look_up(
        keyed_df,
        _find_matches(documents, benchmark, threshold, min_tile, filter_bytes),
        ["digest"],
        "left",
    )
    result_df = joined_df.selectExpr(
        *aliases, "matches IS NOT NULL", "coalesce(matches, array())"
    )
    return result_df.toDF(*input_df.columns, "contaminated", "matches")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    min_tile: int = 4,
    filter_bytes: int = 2**25,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns. Most clean rows avoid a shuffle."""
    contaminated_df = _find_matches(
        documents, benchmark, threshold, min_tile, filter_bytes
    ).select("digest")
    keyed_df, aliases = _with_text_digest(documents)
    candidates_df, clean_df = sift(keyed_df, contaminated_df)
    return (
        clean_df.unionByName(
            look_up(candidates_df, contaminated_df, ["digest"], "left_anti")
        )
        .select(aliases)
        .toDF(*documents.columns)
    )


def _with_text_digest(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add a text ``digest`` and alias the input columns to avoid name collisions. Return the DataFrame and aliases."""
    aliases = [f"column_{i}" for i in range(len(rows.columns))]
    return rows.selectExpr(TEXT_DIGEST, "*").toDF("digest", *aliases), aliases


def _find_matches(
    rows: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    min_tile: int,
    filter_bytes: int,
) -> DataFrame:
    """Return ``(digest, matches)`` for each distinct text that matches a benchmark item."""
    if not (0 < threshold <= 1 and min_tile > 0):
        raise ValueError(
            "the threshold must lie above 0 and up to 1, and a tile must have a word"
        )
    items_df = benchmark.selectExpr(
        "bigint(item_id) AS item_id", f"{TEXT} AS text"
    ).distinct()
    items_df = with_computed_columns(
        items_df,
        "text",
        f"words ARRAY<BIGINT>, {_SEEDS_SCHEMA}",
        partial(_extract_item_seeds, min_tile=min_tile),
    )
    span_expr = f"least(size(words), {min_tile}) AS span"
    items_df = materialize(
        items_df.selectExpr(
            "* EXCEPT (text)", "monotonically_increasing_id() AS item", span_expr
        )
    )
    item_seeds_df = items_df.selectExpr(
        "item", "size(words) AS length", "span", "inline(seeds) AS (seed, in_item)"
    )
    text_seeds_df = _extract_text_seeds(
        rows.selectExpr(f"{TEXT_DIGEST} AS digest", "text"), item_seeds_df, filter_bytes
    )

    candidates_df = look_up(
        _find_shared_seeds(item_seeds_df, text_seeds_df, threshold),
        items_df.drop("seeds"),
        ["item"],
    )
    tiled_df = candidates_df.mapInArrow(
        partial(_tile_pairs, fields=to_arrow_schema(StructType.fromDDL(_MATCH_SCHEMA))),
        _MATCH_SCHEMA,
    )
    grouped_matches = tiled_df.where(f"coverage >= {threshold}D").groupBy("digest")
    return materialize(
        grouped_matches.agg(
            expr("sort_array(collect_set(struct(item_id, coverage, tiles))) AS matches")
        )
    )


def _extract_text_seeds(
    texts: DataFrame, item_seeds_df: DataFrame, filter_bytes: int
) -> DataFrame:
    """Return ``(digest, seed, in_text)``: each distinct text's positions of seeds passing the benchmark Bloom filter."""
    span_counts = dict(item_seeds_df.groupBy("span").count().collect())
    index_bits = max(
        1,
        (
            min(filter_bytes, 2 * _BLOOM_BYTES_PER_SEED * sum(span_counts.values()))
            // 8
        ).bit_length()
        - 1,
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    blocks_df = item_seeds_df.groupBy(
        expr(f"shiftrightunsigned(seed, {64 - index_bits})")
    ).agg(expr(f"bit_or({mask_expr})"))
    block_indices, masks = (column.to_numpy() for column in blocks_df.toArrow().columns)
    bloom = np.zeros(2**index_bits, np.uint64)
    bloom[block_indices] = masks.view(np.uint64)
    bloom_bc = texts.sparkSession.sparkContext.broadcast(bloom)

    def extract_candidate_seeds(batch: pa.Array) -> list[pa.Array]:
        words = _tokenize_words(batch)
        hashes, seed_chunks = words.hashes(), []
        for span in span_counts:
            seeds = rolling_hashes(hashes, span)
            blocks = bloom_bc.value[(seeds >> 64 - index_bits).view(np.int64)]
            starts = np.flatnonzero(blocks >> (seeds >> _BLOOM_HASH_SHIFTS[0] & 63) & 1)
            for shift in _BLOOM_HASH_SHIFTS[1:]:
                starts = starts[
                    blocks[starts] >> (seeds[starts] >> shift & 63) & 1 == 1
                ]
            starts = starts[
                starts + span
                <= words.offsets[np.searchsorted(words.offsets, starts, "right")]
            ]
            seed_chunks.append((seeds[starts], starts))
        return [_build_seed_lists(words.offsets, seed_chunks)]

    seeds_df = with_computed_columns(
        texts, TEXT, _SEEDS_SCHEMA, extract_candidate_seeds
    ).selectExpr("digest", "inline(seeds) AS (seed, in_text)")
    return materialize(seeds_df.distinct())


def _find_shared_seeds(
    item_seeds_df: DataFrame, text_seeds_df: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(digest, item, shared)`` with all shared seeds of each text-item pair that could reach ``threshold``.

    An item's words are ranked by the highest document frequency of any seed covering them, descending. A match must
    cover a word at or after the rank where the cumulative share reaches ``threshold``, so it must share a seed whose
    frequency is at most the frequency at that rank.
    """
    seed_freq_df = materialize(
        look_up(
            item_seeds_df,
            text_seeds_df.groupBy("seed").agg(expr("count(*) AS texts")),
            ["seed"],
        )
    )
    covered_words_df = seed_freq_df.withColumn(
        "word",
        expr("explode(flatten(transform(in_item, i -> sequence(i, i + span - 1))))"),
    )
    word_freq_df = covered_words_df.groupBy("item", "length", "word").agg(
        expr("max(texts) AS texts")
    )
    ranked_df = word_freq_df.withColumn(
        "share",
        expr("row_number() OVER (PARTITION BY item ORDER BY texts DESC) / length"),
    )
    cutoffs_df = (
        ranked_df.where(f"share >= {threshold}D")
        .groupBy("item")
        .agg(expr("max(texts) AS most_texts"))
    )
    selective_seeds_df = materialize(
        seed_freq_df.join(cutoffs_df, "item")
        .where("texts <= most_texts")
        .select("seed", "item")
    )

    candidates_df = (
        look_up(text_seeds_df, selective_seeds_df, ["seed"])
        .select("digest", "item")
        .distinct()
    )
    grouped_seeds = (
        look_up(candidates_df, seed_freq_df, ["item"])
        .join(text_seeds_df, ["digest", "seed"])
        .groupBy("digest", "item")
    )
    may_match_expr = (
        f"sum(size(in_item) * span) / max(length) >= {threshold}D AS may_match"
    )
    return grouped_seeds.agg(
        *columns("collect_list(struct(in_item, in_text)) AS shared", may_match_expr)
    ).where("may_match")


def _extract_item_seeds(texts: pa.Array, min_tile: int) -> list[pa.Array]:
    words = _tokenize_words(texts)
    hashes = words.hashes()
    spans = np.minimum(words.counts, min_tile)
    seed_chunks = []
    for span in np.unique(spans[spans > 0]).tolist():
        starts = concat_ranges(
            words.offsets[:-1], np.where(spans == span, words.counts - span + 1, 0)
        )
        seed_chunks.append((rolling_hashes(hashes, span)[starts], starts))
    return [
        to_list_array(words.offsets, hashes.view(np.int64)),
        _build_seed_lists(words.offsets, seed_chunks),
    ]


def _build_seed_lists(
    offsets: np.ndarray, found: Sequence[tuple[np.ndarray, np.ndarray]]
) -> pa.Array:
    """Group a flattened batch's ``(seeds, starts)`` arrays into per-text lists of distinct seeds and their positions."""
    seeds, starts = map(
        np.concatenate, zip((np.empty(0, np.uint64), np.empty(0, np.int64)), *found)
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    order = np.lexsort((starts, seeds, row_indices))
    seeds = seeds[order]
    starts = (starts - offsets[row_indices])[order].astype(np.int32)
    row_indices = row_indices[order]
    group_starts = np.flatnonzero(
        (np.diff(row_indices, prepend=-1) > 0) | (seeds != np.roll(seeds, 1))
    )
    fields = [
        seeds[group_starts].view(np.int64),
        to_list_array(np.append(group_starts, len(seeds)), starts),
    ]
    distinct_seeds = pa.StructArray.from_arrays(fields, ["seed", "starts"])
    return to_list_array(
        np.searchsorted(row_indices[group_starts], np.arange(len(offsets))),
        distinct_seeds,
    )


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], fields: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Compute the tiles and coverage of each candidate pair.

    Tiles consist only of shared seeds, whose words can be recovered from the item, so the document is not read again.
    """
    for batch in batches:
        matches = []
        for pair in batch.to_pylist():
            item = np.array(pair["words"], np.int64).view(np.uint64)
            span_offsets = np.arange(pair["span"])
            starts = np.array(
                [
                    (seed["in_item"][0], start)
                    for seed in pair["shared"]
                    for start in seed["in_text"]
                ]
            )
            positions, first_indices = np.unique(
                starts[:, 1:] + span_offsets, return_index=True
            )
            text = np.zeros(positions[-1] + 1, np.uint64)
            text[positions] = item[starts[:, :1] + span_offsets].ravel()[first_indices]
            tiles = greedy_string_tiling(item, text, pair["span"], positions)
            matches.append(
                pair
                | {
                    "coverage": sum(length for _, _, length in tiles) / len(item),
                    "tiles": tiles,
                }
            )
        yield pa.RecordBatch.from_pylist(matches, fields)


def greedy_string_tiling(
    item: np.ndarray,
    text: np.ndarray,
    min_tile: int,
    positions: np.ndarray | None = None,
) -> list[tuple[int, int, int]]:
    """Return the greedy tiling of two word hash sequences as ``(item_start, text_start, length)`` tuples.

    The longest unmarked match is found by binary search on length, with one Karp-Rabin scan per step. Matching windows
    are never enumerated pairwise, so a text that repeats one word costs no more than any other. ``positions``
    optionally restricts which words of the text can be part of a tile.
    """
    positions = np.arange(len(text)) if positions is None else positions
    unmarked = [
        np.flatnonzero(np.isin(item, text[positions])),
        positions[np.isin(text[positions], item)],
    ]
    tiles, max_length = [], len(item)
    while True:
        tile, low, high = None, min_tile, min(max_length, *map(len, unmarked))
        length = high
        while low <= high:
            if starts := _find_first_match(item, text, *unmarked, length):
                tile, low = (*starts, length), length + 1
            else:
                high = length - 1
            length = (low + high) // 2
        if not tile:
            return sorted(tiles)
        tiles.append(tile)
        max_length = tile[2]
        unmarked = [
            indices[(indices < start) | (indices >= start + max_length)]
            for indices, start in zip(unmarked, tile)
        ]


def _find_first_match(
    item: np.ndarray,
    text: np.ndarray,
    item_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    length: int,
) -> tuple[int, int] | None:
    item_starts, item_hashes = _hash_unmarked_windows(item, item_unmarked, length)
    text_starts, text_hashes = _hash_unmarked_windows(text, text_unmarked, length)
    is_shared = np.isin(item_hashes, text_hashes)
    for item_start, window_hash in zip(item_starts[is_shared], item_hashes[is_shared]):
        for text_start in text_starts[text_hashes == window_hash]:
            if np.array_equal(
                item[item_start : item_start + length],
                text[text_start : text_start + length],
            ):
                return int(item_start), int(text_start)
    return None


def _hash_unmarked_windows(
    words: np.ndarray, unmarked: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = unmarked[: len(unmarked) - length + 1]
    is_contiguous = unmarked[length - 1 :] - starts == length - 1
    return starts[is_contiguous], rolling_hashes(words[unmarked], length)[is_contiguous]


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words, replacing ASCII delimiters bytewise and scanning only the vocabulary for Unicode ones."""
    offsets, content = unpack_string_array(texts)
    words = TokenizedTexts.split(
        to_string_array(offsets, _ASCII_PUNCTUATION_TO_SPACE[content])
    )
    non_ascii_words = words.vocabulary.filter(
        pc.invert(pc.string_is_ascii(words.vocabulary))
    )
    if not pc.match_substring_regex(
        non_ascii_words, f"[{_PUNCTUATION_AND_SYMBOLS}{_UNSEGMENTED_SCRIPTS}]"
    ).true_count:
        return words
    cleaned_vocab = pc.replace_substring_regex(
        words.vocabulary, f"[{_PUNCTUATION_AND_SYMBOLS}]", " "
    )
    subtokens = TokenizedTexts.split(
        pc.replace_substring_regex(cleaned_vocab, f"[{_UNSEGMENTED_SCRIPTS}]", r" \0 ")
    )
    lengths = subtokens.counts[words.codes]
    codes = subtokens.codes[concat_ranges(subtokens.offsets[words.codes], lengths)]
    return TokenizedTexts(
        lengths_to_offsets(lengths)[words.offsets], codes, subtokens.vocabulary
    )
