"""Identify the languages of a document with a mixture model (based on Lui, Lau and Baldwin, TACL 2014).

Each language is a distribution over hashed character n-grams, and a word's likelihood is computed from its n-grams.
Each word in a document is drawn from one of the document's languages, whose proportions are estimated by
expectation-maximisation (EM). Languages are then added in descending order of proportion, refitting at each step, and
the set with the best penalised likelihood is selected. An extra background component, uniform over n-grams, accounts
for words in languages not seen during training.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchrank.llm.batches import (
    DEFAULT_SLICE_SIZE,
    TEXT,
    with_computed_columns,
    to_list_array,
    lengths_to_offsets,
    prepare_workers,
    iter_slices,
)
from patchrank.llm.words import TokenizedTexts

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SMOOTHING = 0.02
# Caps how much a single word can count against a language, in nats.
_MAX_LOG_LIKELIHOOD_RATIO = 20.0

_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed character n-gram model for language identification.

    ``log_odds[i, bucket]`` is the log ratio of an n-gram's probability in ``languages[i]`` to the uniform probability.
    """

    languages: tuple[str, ...]
    log_odds: np.ndarray


def train_language_model(
    documents: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model from n-gram counts over the full ``text`` of every row with a non-null ``lang``.

    Languages whose texts contain no letters are skipped. Counts are pre-aggregated within each task. The model uses
    half a megabyte per language regardless of corpus size. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    prepare_workers(documents.sparkSession)
    labelled = documents.where("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{TEXT} AS text"
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(_NUM_BUCKETS + 1))
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    words = TokenizedTexts.split(texts)
                    lengths, code_points = _to_code_points(words.vocabulary)
                    weights = np.repeat(
                        np.bincount(words.codes, minlength=len(lengths)).astype(float),
                        lengths,
                    )
                    for buckets in _ngram_buckets(code_points):
                        counts_by_lang[lang.as_py()] += np.bincount(
                            buckets, weights, _NUM_BUCKETS + 1
                        )
        for lang, totals in counts_by_lang.items():
            nonzero = np.flatnonzero(totals[:_NUM_BUCKETS])
            yield pa.record_batch(
                {
                    "cell": languages.index(lang) * _NUM_BUCKETS + nonzero,
                    "uses": totals[nonzero],
                }
            )

    cells = (
        labelled.mapInArrow(count_ngrams, "cell BIGINT, uses DOUBLE")
        .groupBy("cell")
        .agg(F.sum("uses"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    trained = np.flatnonzero(counts.any(axis=1))
    odds = counts[trained] * (_NUM_BUCKETS / counts[trained].sum(axis=1, keepdims=True))
    return LanguageModel(
        tuple(languages[i] for i in trained),
        np.log((1 - _SMOOTHING) * odds + _SMOOTHING),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    word_penalty: float = 0.1,
    iterations: int = 12,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, predicted from the full ``text`` and no other column.

    ``languages`` lists the selected languages with their share of the words, in descending order; ``und`` represents
    languages not in the model. Each additional language must raise the log-likelihood of n words by
    ``ln(n) / 2 + n * word_penalty``. ``lang_pred`` is the trained language with the largest share, with ties broken by
    likelihood and then by name. ``score`` is its share multiplied by its posterior against the unselected languages.

    A null text, a text without letters or an empty model gives ``und``, score 0 and an empty list. All rows are
    returned, existing columns with these names are replaced, and identical texts get identical results. Memory use for
    a long text depends only on its distinct words. Empty input gives empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    slice_size = min(
        DEFAULT_SLICE_SIZE, 8 * DEFAULT_SLICE_SIZE // (len(model.languages) + 1)
    )
    return with_computed_columns(
        documents,
        TEXT,
        _RESULT_SCHEMA,
        lambda texts: _identify_batch(
            texts, broadcast_model.value, word_penalty, iterations
        ),
        slice_size,
    )


def _identify_batch(
    texts: pa.Array, model: LanguageModel, word_penalty: float, iterations: int
) -> tuple:
    labels = pa.array([*model.languages, UNDETERMINED])
    predicted = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    shares = np.zeros((len(texts), len(labels)))

    words, word_loglik = _compute_word_log_likelihoods(texts, model)
    nonempty = np.flatnonzero(words.counts)
    if len(nonempty) and model.languages:
        doc_indices = np.arange(len(nonempty))
        vocab_size = len(words.vocabulary)
        doc_word_keys, term_freqs = np.unique(
            np.repeat(doc_indices * vocab_size, words.counts[nonempty]) + words.codes,
            return_counts=True,
        )
        (word_doc_indices, codes), term_freqs = np.divmod(
            doc_word_keys, vocab_size
        ), term_freqs.astype(np.float32)
        terms_per_doc = np.bincount(word_doc_indices)
        mixture = choose_mixture(
            np.exp(word_loglik).take(codes, axis=1),
            term_freqs,
            terms_per_doc,
            word_penalty,
            iterations,
        )
        doc_loglik = np.add.reduceat(
            word_loglik.take(codes, axis=1) * term_freqs,
            lengths_to_offsets(terms_per_doc)[:-1],
            axis=1,
            dtype=np.float64,
        )
        best = np.lexsort((-doc_loglik[:-1], -mixture[:-1]), axis=0)[0]
        candidate_loglik = np.where(mixture > 0, -np.inf, doc_loglik)
        candidate_loglik[best, doc_indices] = doc_loglik[best, doc_indices]
        posterior = np.exp(
            doc_loglik[best, doc_indices]
            - np.logaddexp.reduce(candidate_loglik, axis=0)
        )
        predicted[nonempty], scores[nonempty], shares[nonempty] = (
            best,
            mixture[best, doc_indices] * posterior,
            mixture.T,
        )

    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1).round(6)
    selected = pa.StructArray.from_arrays(
        [labels.take(order[shares > 0]), shares[shares > 0]], ["lang", "share"]
    )
    return (
        labels.take(predicted),
        scores.clip(0, 1).round(6),
        to_list_array(lengths_to_offsets((shares > 0).sum(axis=1)), selected),
    )


def choose_mixture(
    likelihoods: np.ndarray,
    term_freqs: np.ndarray,
    terms_per_doc: np.ndarray,
    word_penalty: float,
    iterations: int,
) -> np.ndarray:
    """Select each document's components by penalised likelihood and return a component-by-document proportion matrix.

    ``likelihoods`` has one row per component and one column per distinct (document, word) pair. ``term_freqs`` holds
    each pair's frequency, and ``terms_per_doc`` the number of columns per document. Unselected components get zero.
    """
    num_components = len(likelihoods)
    proportions, _ = fit_mixture(
        likelihoods,
        term_freqs,
        terms_per_doc,
        np.ones((num_components, len(terms_per_doc))),
        iterations,
    )
    ranks = np.argsort(np.argsort(-proportions, axis=0, kind="stable"), axis=0)
    doc_lengths = np.add.reduceat(
        term_freqs, lengths_to_offsets(terms_per_doc)[:-1], dtype=np.float64
    )
    penalty = np.log(doc_lengths) / 2 + word_penalty * doc_lengths
    upper_bound = np.add.reduceat(
        np.log(likelihoods.max(axis=0)) * term_freqs,
        lengths_to_offsets(terms_per_doc)[:-1],
        dtype=np.float64,
    )

    best_mixture = np.zeros(proportions.shape)
    best_scores = np.full(len(terms_per_doc), -np.inf)
    for size in range(1, num_components + 1):
        # Assigning each word its most likely language bounds any mixture's likelihood, so most documents stop early.
        is_active = upper_bound - size * penalty > best_scores
        if not is_active.any():
            break
        active_inputs = [
            values.compress(np.repeat(is_active, terms_per_doc), axis=-1)
            for values in (likelihoods, term_freqs)
        ]
        mixture, scores = fit_mixture(
            *active_inputs,
            terms_per_doc[is_active],
            ranks[:, is_active] < size,
            iterations if size > 1 else 0,
        )
        scores -= size * penalty[is_active]
        is_improved = scores > best_scores[is_active]
        improved_docs = np.flatnonzero(is_active)[is_improved]
        best_mixture[:, improved_docs], best_scores[improved_docs] = (
            mixture[:, is_improved],
            scores[is_improved],
        )
    return best_mixture


def fit_mixture(
    likelihoods: np.ndarray,
    term_freqs: np.ndarray,
    terms_per_doc: np.ndarray,
    allowed: np.ndarray,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's ``allowed`` components and return the proportions and log-likelihoods."""
    doc_starts = lengths_to_offsets(terms_per_doc)[:-1]
    doc_lengths = np.add.reduceat(term_freqs, doc_starts)
    proportions = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(iterations):
        joint = np.repeat(proportions, terms_per_doc, axis=1)
        joint *= likelihoods
        joint *= term_freqs / joint.sum(axis=0)
        proportions = np.add.reduceat(joint, doc_starts, axis=1) / doc_lengths
        # Flush tiny proportions to zero, because arithmetic on subnormal floats is very slow.
        proportions[proportions < 1e-12] = 0
    marginal = (np.repeat(proportions, terms_per_doc, axis=1) * likelihoods).sum(axis=0)
    return proportions, np.add.reduceat(
        np.log(marginal) * term_freqs, doc_starts, dtype=np.float64
    )


def _compute_word_log_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the words that contain a letter, and each distinct word's log-likelihood per component.

    Log-likelihoods are relative to the word's most likely component.
    """
    words = TokenizedTexts.split(texts)
    lengths, code_points = _to_code_points(words.vocabulary)
    word_starts = lengths_to_offsets(lengths)[:-1]
    word_loglik = np.zeros((len(model.languages) + 1, len(lengths)), np.float32)
    ngrams = list(_ngram_buckets(code_points))
    for row, log_odds in zip(word_loglik, model.log_odds):
        log_odds = np.append(log_odds, np.float32(0))
        # Average over the n-gram orders, since they all cover the same letters.
        row[:] = (
            np.add.reduceat(
                sum(log_odds.take(buckets) for buckets in ngrams), word_starts
            )
            / _MAX_NGRAM_ORDER
        )
    has_letter = np.logical_or.reduceat(
        _unicode_categories()[code_points] == ord("L"), word_starts
    )
    return words.only(has_letter), np.maximum(
        word_loglik - word_loglik.max(axis=0), -_MAX_LOG_LIKELIHOOD_RATIO
    )


def _to_code_points(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's length and code points, both including a leading 0 separator.

    Characters other than letters and combining marks are replaced with 0.
    """
    joined = " ".join(["", *vocabulary.to_numpy(zero_copy_only=False)])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    categories = _unicode_categories()[code_points]
    return pc.utf8_length(vocabulary).to_numpy() + 1, code_points * (
        (categories == ord("L")) | (categories == ord("M"))
    )


def _ngram_buckets(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each n-gram order, the hash bucket of the n-gram at each position.

    N-grams that contain no letter or span two words get the sentinel ``_NUM_BUCKETS``.
    """
    padded = np.append(code_points, np.zeros(_MAX_NGRAM_ORDER, np.uint32))
    hashes = np.ones_like(code_points)
    has_letter = False
    is_within_word = True
    for order in range(_MAX_NGRAM_ORDER):
        last_chars = padded[order : order + len(code_points)]
        hashes = ((hashes ^ (hashes >> 15)) + last_chars) * _HASH_FACTOR
        has_letter = has_letter | (last_chars > 0)
        yield np.where(
            has_letter & is_within_word, hashes >> (32 - _BUCKET_BITS), _NUM_BUCKETS
        ).astype(np.intp)
        if order:
            is_within_word = is_within_word & (last_chars > 0)


@cache
def _unicode_categories() -> np.ndarray:
    """Return a lookup table from each code point to the first letter of its Unicode category."""
    return np.fromiter(
        (ord(unicodedata.category(chr(code))[0]) for code in range(sys.maxunicode + 1)),
        np.uint8,
    )
