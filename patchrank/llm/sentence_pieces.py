"""Backtracking SentencePiece encoder and a decoder, both matching the output of the sentencepiece library.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is reproduced when its characters
are merged again. The encoder therefore never runs merges on the full text. It tries the longest piece at the current
position, then shorter ones, until one is compatible with the previous piece. If none is, it marks the position as
failed and backtracks by one piece. Each position fails at most once, so the running time is linear in the text length.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise, product
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from patchrank.llm.batches import (
    TEXT,
    with_computed_columns,
    unpack_list_array,
    iter_slices,
    unpack_string_array,
)
from patchrank.llm.piece_model import SPACE_MARK, PieceType, SentencePieceModel
from patchrank.llm.word_cache import SLICE_BYTES, WordCache

_PAIR_CACHE_SIZE = 2**17
_ID_BATCH_SIZE = 2**18
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode the full ``text`` into an ``ids`` column, without BOS or EOS ids.

    Null or empty text produces an empty list. Out-of-vocabulary characters fall back to bytes, or to the unknown piece
    if the model has no byte fallback. Merges with equal scores are applied leftmost first. All rows are preserved, an
    existing ``ids`` column is overwritten, and empty input produces empty output.
    """
    model_bc = _share(documents, model_path)
    return with_computed_columns(
        documents,
        TEXT,
        "ids ARRAY<INT>",
        lambda texts: [piece_encoder(model_bc.value)(texts)],
        SLICE_BYTES,
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column.

    A null or empty list decodes to an empty string. Control ids produce no text, null or unknown ids decode to the
    model's unknown surface string, and each invalid UTF-8 byte becomes U+FFFD. All rows are preserved, an existing
    ``decoded`` column is overwritten, and empty input produces empty output.
    """
    model_bc = _share(df, model_path)
    return with_computed_columns(
        df,
        "CAST(ids AS ARRAY<INT>)",
        "decoded STRING",
        lambda ids: [_load_decoder(model_bc.value)(ids)],
        _ID_BATCH_SIZE,
    )


def round_trip(documents: DataFrame, model_path: str) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces``, using one Python worker per task instead of two."""
    model_bc = _share(documents, model_path)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = piece_encoder(model_bc.value)(texts)
        return [
            ids,
            [
                text
                for chunk in iter_slices(ids, _ID_BATCH_SIZE)
                for text in _load_decoder(model_bc.value)(chunk)
            ],
        ]

    return with_computed_columns(
        documents,
        TEXT,
        "ids ARRAY<INT>, decoded STRING",
        encode_and_decode,
        SLICE_BYTES,
    )


class Encoder:
    """Encodes a batch of texts into lists of piece ids."""

    def __init__(self, model: SentencePieceModel) -> None:
        self._dummy_prefix = model.dummy_prefix
        self._ids = model.of_kind(PieceType.NORMAL)
        self._byte_ids = model.byte_ids()
        self._unknown_id = model.kinds.index(PieceType.UNKNOWN)
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in self._ids.items()
        }
        self._shorter = {piece: self._longest_prefix(piece) for piece in self._ids}
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self._ids:
            self._matcher.add_word(piece)
        self._matcher.make_automaton()
        self._go_together = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)
        self._can_cut = _build_safe_split_table(
            self._ids, has_bytes=bool(self._byte_ids)
        )
        self._cache = WordCache(self._encode_words, self._starts_word)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return self._cache.encode(texts)

    def ids_of(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in self.split(text.replace(" ", SPACE_MARK)):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids

    def split(self, text: str) -> list[str]:
        """Split a text into pieces. Each out-of-vocabulary character becomes a separate piece."""
        max_lengths = [1] * (len(text) + 1)
        # Matches are ordered by end position, so the last match for a given start is the longest.
        for match_end, length in self._matcher.iter(text):
            max_lengths[match_end + 1 - length] = length
        failed_bitset = bytearray(len(text) // 8 + 1)
        pieces = [""]
        pos = 0
        piece = text[: max_lengths[0]]
        while pos < len(text):
            if not piece:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
            end = pos + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and self._go_together(
                pieces[-1], piece
            ):
                pieces.append(piece)
                pos = end
                piece = text[end : end + max_lengths[end]]
            else:
                piece = self._shorter.get(piece, "")
        return pieces[1:]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.array(
            [self.ids_of(word) for word in words.to_numpy(zero_copy_only=False)],
            pa.list_(pa.int32()),
        )

    def _starts_word(self, content: np.ndarray) -> np.ndarray:
        return self._can_cut.take(np.roll(content, 1).astype(np.uint16) << 8 | content)

    def _longest_prefix(self, piece: str) -> str:
        return next(
            (
                piece[:end]
                for end in range(len(piece) - 1, 0, -1)
                if end == 1 or piece[:end] in self._ids
            ),
            "",
        )

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether running BPE on both pieces' characters reproduces the same pair. ``left`` may be empty."""
        symbols = ["", *left, *right, ""]
        get_score = self._scores.get
        merge_scores = [
            -inf,
            *(
                get_score(first + second, -inf)
                for first, second in pairwise(symbols[1:-1])
            ),
            -inf,
        ]
        while (best_score := max(merge_scores)) > -inf:
            pos = merge_scores.index(best_score)
            symbols[pos] += symbols.pop(pos + 1)
            del merge_scores[pos]
            merge_scores[pos - 1] = (
                get_score(symbols[pos - 1] + symbols[pos], -inf)
                if symbols[pos - 1]
                else -inf
            )
            merge_scores[pos] = (
                get_score(symbols[pos] + symbols[pos + 1], -inf)
                if symbols[pos + 1]
                else -inf
            )
        return symbols[-3:-1] == [left, right]


class Decoder:
    """Decodes a batch of piece id lists into texts."""

    def __init__(self, model: SentencePieceModel) -> None:
        self._unknown_id = model.kinds.index(PieceType.UNKNOWN)
        self._is_control = np.array(model.kinds) == PieceType.CONTROL
        self._has_prefix = [
            model.dummy_prefix and piece.startswith(SPACE_MARK)
            for piece in model.pieces
        ]
        surfaces = [piece.replace(SPACE_MARK, " ").encode() for piece in model.pieces]
        surfaces[self._unknown_id] = model.unknown_surface.encode()
        for byte, piece_id in model.byte_ids().items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def __call__(self, id_lists: pa.ListArray) -> list[str]:
        offsets, ids = unpack_list_array(id_lists, self._unknown_id)
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        byte_offsets, content = unpack_string_array(self._surfaces.take(ids))
        control_positions = np.flatnonzero(self._is_control[ids])
        texts = []
        for (row_start, row_end), row_controls in zip(
            pairwise(offsets),
            np.split(
                control_positions, np.searchsorted(control_positions, offsets[1:-1])
            ),
        ):
            # A UTF-8 sequence cannot cross a control id, so decode the spans between control ids separately.
            spans = [
                (before + 1, after)
                for before, after in pairwise([row_start - 1, *row_controls, row_end])
                if before + 1 < after
            ]
            text = "".join(
                _decode_utf8(
                    content[byte_offsets[start] : byte_offsets[stop]].tobytes()
                )
                for start, stop in spans
            )
            texts.append(
                text[1:] if spans and self._has_prefix[ids[spans[0][0]]] else text
            )
        return texts


def _build_safe_split_table(pieces: Iterable[str], has_bytes: bool) -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split: the second starts a character and no piece spans both."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    if not has_bytes:
        # Consecutive unknown characters collapse into one piece, so it is only safe to split before a space.
        can_split[:, np.arange(256) != ord(" ")] = False
    for first, second in {pair for piece in pieces for pair in pairwise(piece)}:
        for left, right in product(
            *({char, char.replace(SPACE_MARK, " ")} for char in (first, second))
        ):
            can_split[left.encode()[-1], right.encode()[0]] = False
    return can_split.ravel()


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _share(df: DataFrame, model_path: str) -> Broadcast[bytes]:
    """Validate that the model file is supported, then broadcast it to the executors."""
    content = Path(model_path).read_bytes()
    _load_model(content)
    return df.sparkSession.sparkContext.broadcast(content)


@lru_cache(maxsize=1)
def _load_model(content: bytes) -> SentencePieceModel:
    return SentencePieceModel.parse(content)


@lru_cache(maxsize=1)
def piece_encoder(content: bytes) -> Encoder:
    """Return this worker's encoder, which is reused across tasks along with its caches."""
    return Encoder(_load_model(content))


@lru_cache(maxsize=1)
def _load_decoder(content: bytes) -> Decoder:
    return Decoder(_load_model(content))
