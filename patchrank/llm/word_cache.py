"""Word-level token cache for tokenizers that never merge across word boundaries.

Words repeat often, so nearly all lookups are cache hits. The token ids match those from encoding the full text.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patchrank.llm.batches import to_list_array, iter_slices
from patchrank.llm.words import TokenizedTexts

# Larger slices have fewer distinct words per byte.
SLICE_BYTES = 5 * 2**20

_CACHE_BYTES = 32 * 2**20
_ENCODE_BATCH_BYTES = 2**16


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class WordCache:
    """Encodes texts by splitting before each byte flagged by ``starts_word`` and caching ``encode_words`` results."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        starts_word: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        self._encode_words = encode_words
        self._starts_word = starts_word
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # As the cache grows it frees buffers of varying sizes, which Arrow's memory pool would otherwise retain.
        pa.default_memory_pool().release_unused()
        words = TokenizedTexts.cut(texts, self._starts_word)
        cache_indices = self._look_up(words.vocabulary)
        ids_by_word = self._ids.take(cache_indices).take(words.codes)
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget_rare_words()
        return to_list_array(
            ids_by_word.offsets.to_numpy()[words.offsets], ids_by_word.values
        )

    def _look_up(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(vocab_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *map(self._encode_words, iter_slices(new_words, _ENCODE_BATCH_BYTES)),
            ]
        )
        self._uses = np.pad(self._uses, (0, len(new_words)))
        return cache_indices

    def _forget_rare_words(self) -> None:
        """Evict words with a hit count of zero, and halve the other counts so that stale words eventually expire."""
        has_hits = self._uses > 0
        self._words, self._ids, self._uses = (
            self._words.filter(has_hits),
            self._ids.filter(has_hits),
            self._uses[has_hits] // 2,
        )
