"""Align the output of two tokenizers on the same text by merging overlapping byte intervals.

A is a byte-level ``tokenizers`` file and B is a SentencePiece model. Tokens from both are sorted by start offset. When
a token starts at the running maximum end offset, both tokenizers share a boundary and a new group begins. Within a
group, each token is linked to the other tokenizer's token that covers its start offset, so each overlap is listed once.

Alignment runs map-side. Only id pair counts are shuffled, after partial aggregation within each task.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id
from tokenizers.pre_tokenizers import ByteLevel

from patchrank.functions.expressions import columns
from patchrank.llm.batches import (
    TEXT,
    with_computed_columns,
    to_list_array,
    to_string_array,
    unpack_list_array,
    iter_slices,
    unpack_string_array,
)
from patchrank.llm.piece_model import SPACE_MARK, SentencePieceModel
from patchrank.llm.sentence_pieces import piece_encoder
from patchrank.llm.token_store import text_encoder
from patchrank.llm.word_cache import SLICE_BYTES
from patchrank.operators.relational import look_up
from patchrank.sources.scratch import materialize

LINK_RULES = ("overlap", "same_end")
OUTPUTS = {
    "a_ids": "ARRAY<INT>",
    "b_ids": "ARRAY<INT>",
    "groups": "ARRAY<STRUCT<a_end: INT, b_end: INT, byte_end: INT>>",
    "links": "ARRAY<STRUCT<a_place: INT, b_place: INT>>",
    "pairs": "ARRAY<STRUCT<a_id: INT, b_id: INT, links: INT>>",
    "sizes": "STRUCT<n_a: BIGINT, n_b: BIGINT, n_groups: BIGINT, n_links: BIGINT>",
    "notation": "STRING",
}

_ALIGN_BATCH_BYTES = 2**17
# Separators that follow an id in the notation: between ids, between A and B, between groups, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    model_path: str,
    link_rule: str = "overlap",
    outputs: Sequence[str] = ("a_ids", "b_ids", "groups", "links", "pairs"),
) -> DataFrame:
    """Align each full ``text`` and add the requested ``outputs``, replacing existing columns with the same names.

    - ``a_ids``, ``b_ids``: token ids. Special tokens are encoded as plain text, and A is given B's dummy prefix space.
    - ``groups``: the number of A tokens, B tokens and bytes before each boundary shared by both tokenizers.
    - ``links``: zero-based positions of tokens that overlap ('overlap') or end at the same offset ('same_end').
    - ``pairs``: the link count for each id pair.
    - ``sizes``: token, group and link counts.
    - ``notation``: the grouped ids as a string, such as ``11,12|7;13|8,9``.

    A text has no tokens if it is null or empty, or if either tokenization does not decode back to it. All rows are
    preserved, identical texts produce identical results, and empty input produces empty output.
    """
    if link_rule not in LINK_RULES or not outputs or set(outputs) - set(OUTPUTS):
        raise ValueError(
            f"choose a link rule from {LINK_RULES} and outputs from {tuple(OUTPUTS)}"
        )
    tokenizer_data = (
        _load_tokenizer_without_special_tokens(tokenizer_path),
        Path(model_path).read_bytes(),
    )
    _build_vocabularies(*tokenizer_data)
    tokenizers_bc = documents.sparkSession.sparkContext.broadcast(tokenizer_data)
    schema = ", ".join(f"`{name}` {OUTPUTS[name]}" for name in outputs)
    return with_computed_columns(
        documents,
        TEXT,
        schema,
        lambda batch: _align_batch(batch, *tokenizers_bc.value, link_rule, outputs),
        SLICE_BYTES,
    )


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Aggregate ``pairs`` to ``(a_id, b_id, count, is_best)``, flagging the top count per ``b_id``, including ties."""
    counts_df = (
        aligned_df.selectExpr("inline(pairs)")
        .groupBy("a_id", "b_id")
        .agg(expr("sum(links) AS count"))
    )
    # Each window partition has at most one row per a_id, so A's vocabulary bounds its size.
    return counts_df.selectExpr(
        "*", "count = max(count) OVER (PARTITION BY b_id) AS is_best"
    )


def score_links(aligned_df: DataFrame, broadcast_pairs: int = 2**21) -> DataFrame:
    """Score each row's ``pairs`` by corpus frequency, adding or replacing ``n_best`` and ``count_sum``.

    ``n_best`` counts the row's links that ``count_pairs`` flags as best, and ``count_sum`` sums the corpus counts of
    all its links. Both are 0 for rows with no links. All rows are preserved, and duplicate rows are counted each time.

    Pair counts are broadcast if there are at most ``broadcast_pairs`` distinct pairs; otherwise a shuffle join is used.
    Under 'same_end', one linked token is a suffix of the other, so the vocabularies bound the number of distinct pairs
    regardless of corpus size.
    """
    input_df = aligned_df.drop("n_best", "count_sum")
    aliases = [
        "pairs" if name == "pairs" else f"column_{i}"
        for i, name in enumerate(input_df.columns)
    ]
    indexed_df = materialize(
        input_df.toDF(*aliases).withColumn("row_no", monotonically_increasing_id())
    )
    counts_df = materialize(count_pairs(indexed_df))
    pairs_df = indexed_df.selectExpr("row_no", "inline(pairs)")
    join_keys = ["a_id", "b_id"]
    joined_df = (
        pairs_df.join(broadcast(counts_df), join_keys)
        if counts_df.count() <= broadcast_pairs
        else look_up(pairs_df, counts_df, join_keys)
    )
    totals_df = joined_df.groupBy("row_no").agg(
        *columns("sum(IF(is_best, links, 0)) AS best", "sum(links * count) AS total")
    )
    scored_df = indexed_df.join(totals_df, "row_no", "left").selectExpr(
        *aliases, "coalesce(best, 0)", "coalesce(total, 0)"
    )
    return scored_df.toDF(*input_df.columns, "n_best", "count_sum")


@dataclass(frozen=True)
class Tokens:
    """One tokenizer's flattened output for a batch of texts. Token ``i`` spans bytes ``bounds[i]:bounds[i + 1]``."""

    offsets: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray
    content: np.ndarray

    @classmethod
    def of(cls, id_lists: pa.ListArray, vocabulary: pa.Array) -> Tokens:
        offsets, ids = unpack_list_array(id_lists)
        return cls(offsets, ids, *unpack_string_array(vocabulary.take(ids)))

    def spell(self, texts: pa.Array) -> pa.BooleanArray:
        decoded = to_string_array(self.bounds[self.offsets], self.content)
        return pc.equal(decoded.view(pa.large_binary()), texts.cast(pa.large_binary()))


class Alignment:
    """Groups and links between two tokenizations of the same texts. Each key in ``OUTPUTS`` names a method."""

    def __init__(self, a: Tokens, b: Tokens, link_rule: str) -> None:
        self._a = a
        self._b = b
        self._link_rule = link_rule
        starts = np.concatenate([a.bounds[:-1], b.bounds[:-1]])
        ends = np.concatenate([a.bounds[1:], b.bounds[1:]])
        is_b = np.arange(len(starts)) >= len(a.ids)
        self._order = np.lexsort((is_b, starts))
        self._is_b = is_b[self._order]
        self._opens = np.ones(len(starts), bool)
        self._opens[1:] = starts[self._order[1:]] >= np.maximum.accumulate(
            ends[self._order[:-1]]
        )

        # In sort order, each group starts with its first A token, followed by its first B token.
        group_starts = np.flatnonzero(self._opens)
        self._a_cuts = np.append(self._order[group_starts], len(a.ids))
        self._b_cuts = np.append(self._order[group_starts + 1] - len(a.ids), len(b.ids))
        self._group_offsets = np.searchsorted(self._a_cuts, a.offsets)

    def a_ids(self) -> pa.Array:
        return to_list_array(self._a.offsets, self._a.ids)

    def b_ids(self) -> pa.Array:
        return to_list_array(self._b.offsets, self._b.ids)

    def groups(self) -> pa.Array:
        a = self._a
        b = self._b
        row_indices = _offsets_to_row_indices(self._group_offsets)
        return _to_struct_lists(
            self._group_offsets,
            a_end=self._a_cuts[1:] - a.offsets[row_indices],
            b_end=self._b_cuts[1:] - b.offsets[row_indices],
            byte_end=a.bounds[self._a_cuts[1:]] - a.bounds[a.offsets[row_indices]],
        )

    def links(self) -> pa.Array:
        offsets, a_indices, b_indices = self._linked
        row_indices = _offsets_to_row_indices(offsets)
        return _to_struct_lists(
            offsets,
            a_place=a_indices - self._a.offsets[row_indices],
            b_place=b_indices - self._b.offsets[row_indices],
        )

    def pairs(self) -> pa.Array:
        (offsets, a_indices, b_indices), bits = self._linked, self._id_bits
        keys = (
            _offsets_to_row_indices(offsets) << bits | self._a.ids[a_indices]
        ) << bits | self._b.ids[b_indices]
        keys, link_counts = np.unique(keys, return_counts=True)
        pair_offsets = np.searchsorted(keys, np.arange(len(offsets)) << 2 * bits)
        id_mask = 2**bits - 1
        return _to_struct_lists(
            pair_offsets,
            a_id=keys >> bits & id_mask,
            b_id=keys & id_mask,
            links=link_counts,
        )

    def sizes(self) -> pa.Array:
        offsets = (
            self._a.offsets,
            self._b.offsets,
            self._group_offsets,
            self._linked[0],
        )
        return pa.StructArray.from_arrays(
            list(map(np.diff, offsets)), ["n_a", "n_b", "n_groups", "n_links"]
        )

    def notation(self) -> pa.Array:
        a_boundaries = self._a_cuts
        b_boundaries = self._b_cuts
        num_separators = len(_SEPARATORS)
        run_lengths = np.column_stack(
            [np.diff(a_boundaries), np.diff(b_boundaries)]
        ).ravel()
        is_b = np.repeat(np.tile([False, True], len(a_boundaries) - 1), run_lengths)
        symbols = np.empty(len(is_b), np.int32)
        symbols[~is_b], symbols[is_b] = (
            self._a.ids * num_separators,
            self._b.ids * num_separators,
        )
        offsets = self._a.offsets + self._b.offsets
        symbols[a_boundaries[1:] + b_boundaries[:-1] - 1] += _SEPARATORS.index("|")
        symbols[a_boundaries[1:] + b_boundaries[1:] - 1] += _SEPARATORS.index(";")
        symbols[np.unique(offsets)[1:] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        bounds, content = unpack_string_array(
            _build_id_strings(self._id_bits).take(symbols)
        )
        return to_string_array(bounds[offsets], content).cast(pa.string())

    @cached_property
    def _linked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per-text link offsets, and the A and B token indices of each link."""
        inner_positions = np.flatnonzero(~self._opens)
        b_indices = np.cumsum(self._is_b, dtype=np.int32)[inner_positions] - 1
        a_indices = inner_positions - b_indices - 1
        if self._link_rule == "same_end":
            same_end = np.flatnonzero(
                self._a.bounds[1:][a_indices] == self._b.bounds[1:][b_indices]
            )
            a_indices = a_indices[same_end]
            b_indices = b_indices[same_end]
        return np.searchsorted(a_indices, self._a.offsets), a_indices, b_indices

    @cached_property
    def _id_bits(self) -> int:
        return int(
            max(self._a.ids.max(initial=1), self._b.ids.max(initial=1))
        ).bit_length()


def _align_batch(
    texts: pa.Array,
    definition: str,
    model: bytes,
    link_rule: str,
    outputs: Sequence[str],
) -> list[pa.Array]:
    """Encode the whole batch at once for throughput, then align it in slices that fit the CPU cache."""
    prefix, *vocabularies = _build_vocabularies(definition, model)
    prefixed_texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, prefix)
    )
    encoded = text_encoder(definition)(prefixed_texts), piece_encoder(model)(texts)
    results, start = [], 0
    for chunk in iter_slices(prefixed_texts, _ALIGN_BATCH_BYTES):
        id_lists, start = [
            ids.slice(start, len(chunk)) for ids in encoded
        ], start + len(chunk)
        a, b = map(Tokens.of, id_lists, vocabularies)
        is_lossless = pc.and_(a.spell(chunk), b.spell(chunk))
        if is_lossless.false_count:
            a, b = map(
                Tokens.of,
                (pc.if_else(is_lossless, ids, None) for ids in id_lists),
                vocabularies,
            )
        alignment = Alignment(a, b, link_rule)
        results.append([getattr(alignment, name)() for name in outputs])
    return [pa.concat_arrays(chunks) for chunks in zip(*results)]


def _load_tokenizer_without_special_tokens(tokenizer_path: str) -> str:
    """Return the tokenizer JSON with special tokens removed, so their strings are encoded as plain text."""
    definition = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    if (definition.get("decoder") or {}).get("type") != "ByteLevel":
        raise ValueError("the first tokenizer must be a byte-level one")
    regular_tokens = [
        token for token in definition["added_tokens"] if not token["special"]
    ]
    return json.dumps(definition | {"added_tokens": regular_tokens})


@lru_cache(maxsize=1)
def _build_vocabularies(
    definition: str, model: bytes
) -> tuple[str, pa.Array, pa.Array]:
    """Return B's dummy prefix and the id-to-bytes lookup arrays for A and B."""
    tokenizer = json.loads(definition)
    sp_model = SentencePieceModel.parse(model)
    # Printable bytes map to themselves; the rest map to consecutive code points starting at U+0100.
    alphabet = sorted(ByteLevel.alphabet())
    ordered_bytes = sorted(range(256), key=lambda byte: chr(byte) not in alphabet)
    char_to_byte = {
        ord(character): byte
        for character, byte in zip(alphabet, ordered_bytes, strict=True)
    }
    entries = tokenizer["model"]["vocab"].items()
    a_vocab = {
        token_id: entry.translate(char_to_byte).encode("latin-1", "replace")
        for entry, token_id in entries
    }
    a_vocab |= {
        token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]
    }
    b_vocab = {
        token_id: piece.replace(SPACE_MARK, " ").encode()
        for token_id, piece in enumerate(sp_model.pieces)
    }
    b_vocab |= {
        token_id: bytes([byte]) for byte, token_id in sp_model.byte_ids().items()
    }
    lookup_arrays = (
        pa.array(
            [vocab.get(token_id, b"") for token_id in range(max(vocab) + 1)],
            pa.large_binary(),
        )
        for vocab in (a_vocab, b_vocab)
    )
    return " " * sp_model.dummy_prefix, *lookup_arrays


@lru_cache
def _build_id_strings(id_bits: int) -> pa.Array:
    """Build a string lookup array with every combination of token id and trailing separator."""
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(2**id_bits) for sep in _SEPARATORS],
        pa.large_binary(),
    )


def _offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _to_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    int32_arrays = [values.astype(np.int32) for values in fields.values()]
    return to_list_array(
        offsets, pa.StructArray.from_arrays(int32_arrays, list(fields))
    )
