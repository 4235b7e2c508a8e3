"""Split a batch of texts into dictionary-encoded words, so that expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from patchrank.llm.batches import (
    to_string_array,
    lengths_to_offsets,
    concat_ranges,
    unpack_string_array,
)

# The base of the Karp-Rabin hash. It is odd, and so has an inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase the texts and split them on whitespace, dropping empty words."""
        word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        words = cls._encode(word_lists.offsets.to_numpy(), word_lists.values)
        return words.only(pc.binary_length(words.vocabulary).to_numpy() > 0)

    @classmethod
    def cut(
        cls, texts: pa.Array, starts_word: Callable[[np.ndarray], np.ndarray]
    ) -> TokenizedTexts:
        """Split the texts losslessly before each byte flagged by ``starts_word``."""
        offsets, content = unpack_string_array(texts)
        is_boundary = np.append(starts_word(content), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls._encode(
            np.searchsorted(boundaries, offsets), to_string_array(boundaries, content)
        )

    @classmethod
    def _encode(cls, offsets: np.ndarray, words: pa.Array) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(
            offsets.astype(np.int64),
            encoded.indices.to_numpy().astype(np.intp),
            encoded.dictionary,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def only(self, vocab_mask: np.ndarray) -> TokenizedTexts:
        """Filter the texts to the words whose vocabulary entry is selected by ``vocab_mask``."""
        word_mask = vocab_mask[self.codes]
        dropped_before = np.searchsorted(np.flatnonzero(~word_mask), self.offsets)
        return TokenizedTexts(
            self.offsets - dropped_before, self.codes[word_mask], self.vocabulary
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence. Hashes are deterministic across processes."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def window_starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and start indices of all ``length``-word windows that fit within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return lengths_to_offsets(counts), concat_ranges(self.offsets[:-1], counts)

    def padded(self, length: int) -> TokenizedTexts:
        """Right-pad each non-empty text with empty strings to at least ``length`` words."""
        pad_counts = np.where(self.counts > 0, np.maximum(length - self.counts, 0), 0)
        codes = np.insert(
            self.codes, np.repeat(self.offsets[1:], pad_counts), len(self.vocabulary)
        )
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        return TokenizedTexts(
            lengths_to_offsets(self.counts + pad_counts), codes, vocabulary
        )


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window of ``length`` values, in time independent of ``length``."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), _BASE, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    return (prefix_sums[length:] - prefix_sums[:count]) * np.full(
        count, _INVERSE_BASE, np.uint64
    ).cumprod()
