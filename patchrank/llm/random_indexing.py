"""Train word vectors with random indexing (Sahlgren, 2005) and pool them into one vector per document.

Each word has a fixed, sparse index vector with a few +1 and -1 entries. Its learned vector is the sum of the index
vectors of its context words, so words used in similar contexts get similar vectors. Words are hashed into a fixed
number of buckets, which bounds the model size for any corpus. Case is preserved, and line breaks and runs of digits or
punctuation count as words because they are strong quality signals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from patchrank.llm.batches import TEXT, prepare_workers, iter_slices
from patchrank.llm.words import TokenizedTexts

_INDEX_VECTOR_SIGNS = (1, -1, 1, -1)

_BLANK, _BREAK, _DIGIT, _LETTER, _SIGN = range(5)
_BYTE_CLASSES = np.full(256, _SIGN, np.uint8)
_BYTE_CLASSES[list(b" \t\r")] = _BLANK
_BYTE_CLASSES[ord("\n")] = _BREAK
_BYTE_CLASSES[list(b"0123456789")] = _DIGIT
_BYTE_CLASSES[[byte for byte in range(256) if byte > 127 or chr(byte).isalpha()]] = (
    _LETTER
)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit vector per hash bucket, or a zero vector if no context was observed."""

    table: np.ndarray

    @property
    def pooled_size(self) -> int:
        return 2 * self.table.shape[1] + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return the mean and standard deviation of each text's word vectors, or zeros if it has no words.

        Three features that averaging would lose are appended: the log word count, the ratio of distinct words,
        and the ratio of words that repeat the previous word.
        """
        offsets, buckets = _hash_words_to_buckets(texts, len(self.table))
        pooled = np.zeros((len(texts), self.pooled_size), np.float32)
        for vector, (start, end) in zip(pooled, pairwise(offsets)):
            if start < end:
                words = buckets[start:end]
                distinct, counts = np.unique(words, return_counts=True)
                embeddings = self.table[distinct]
                weights = (counts / len(words)).astype(np.float32)
                mean = weights @ embeddings
                std = np.sqrt(weights @ np.square(embeddings - mean))
                ratios = np.array(
                    [len(distinct), np.count_nonzero(words[1:] == words[:-1])]
                ) / len(words)
                vector[:] = np.concatenate([mean, std, [np.log1p(len(words))], ratios])
        return pooled


def train_word_vectors(
    documents: DataFrame,
    table_size: int = 2**15,
    dimensions: int = 64,
    window: int = 2,
    seed: int = 0,
) -> WordVectors:
    """Train word vectors on each document's full ``text``, with ``window`` context words on each side.

    Each task aggregates into a local table. The sums are integers, so the result is independent of partitioning.
    """
    prepare_workers(documents.sparkSession)
    sum_cols = [f"sum_{dimension}" for dimension in range(dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_dims = np.random.default_rng(seed).integers(
            dimensions, size=(len(_INDEX_VECTOR_SIGNS), table_size + 1)
        )
        # Padding tokens keep context windows from spanning texts. They map to an extra row and column, dropped below.
        index_dims[:, table_size] = dimensions
        sums = np.zeros((table_size + 1, dimensions + 1), np.int64)
        for texts in (
            chunk for batch in batches for chunk in iter_slices(batch["text"])
        ):
            offsets, buckets = _hash_words_to_buckets(texts, table_size)
            buckets = np.insert(buckets, np.repeat(offsets[1:], window), table_size)
            row_offsets = buckets * sums.shape[1]
            for sign, dim_by_bucket in zip(_INDEX_VECTOR_SIGNS, index_dims):
                context_dims = dim_by_bucket[buckets]
                for distance in range(1, window + 1):
                    np.add.at(
                        sums.ravel(),
                        row_offsets[distance:] + context_dims[:-distance],
                        sign,
                    )
                    np.add.at(
                        sums.ravel(),
                        row_offsets[:-distance] + context_dims[distance:],
                        sign,
                    )
        seen = np.flatnonzero(sums[:-1, :-1].any(axis=1))
        yield pa.record_batch(
            [seen, *np.ascontiguousarray(sums[seen, :-1].T)], names=["word", *sum_cols]
        )

    schema = ", ".join(f"{name} BIGINT" for name in ["word", *sum_cols])
    totals = (
        documents.selectExpr(f"{TEXT} AS text")
        .mapInArrow(sum_contexts, schema)
        .groupBy("word")
        .sum(*sum_cols)
    )
    seen, *sums = (
        column.to_numpy() for column in totals.toArrow().sort_by("word").columns
    )
    table = np.zeros((table_size, dimensions), np.float32)
    if len(seen):
        # Frequent words co-occur with every word. Subtract the mean direction to remove this common component.
        directions = _l2_normalize(np.stack(sums, axis=1).astype(np.float32))
        table[seen] = _l2_normalize(directions - directions.mean(axis=0))
    return WordVectors(table)


def _hash_words_to_buckets(
    texts: pa.Array, table_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.cut(texts, _starts_word)
    words = replace(words, vocabulary=pc.ascii_rtrim(words.vocabulary, " \t\r"))
    words = words.only(pc.binary_length(words.vocabulary).to_numpy() > 0)
    return words.offsets, (words.hashes() % table_size).astype(np.intp)


def _starts_word(content: np.ndarray) -> np.ndarray:
    byte_classes = _BYTE_CLASSES[content]
    is_word_start = byte_classes != _BLANK
    is_word_start[1:] &= byte_classes[1:] != byte_classes[:-1]
    return is_word_start


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
