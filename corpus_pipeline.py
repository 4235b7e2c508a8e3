"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output, and the input directory. Every stage except the last
preserves its input columns, regardless of their names, and empty input produces empty output. No stage truncates
long texts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from patchrank.llm.decontamination import drop_contaminated
from patchrank.llm.jaccard_join import drop_near_duplicates
from patchrank.llm.languages import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from patchrank.llm.line_chunks import remove_repeated_chunks
from patchrank.llm.queries import PIECE_MODEL, compute_round_trip_digests
from patchrank.llm.word_cache import resolve_tokenizer_path
from patchrank.sources.inputs import read_input
from patchrank.sources.scratch import new_scratch_path, temporary_tables

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    min_share: float = 0.5,
    require_labels: bool = False,
) -> DataFrame:
    """Train a model on ``lang`` and keep documents with at least ``min_share`` of their words in known languages.

    Texts that mix known languages are kept. Texts that are null, empty or contain no letters are dropped. A null
    ``lang`` or id does not cause a row to be dropped, and duplicate rows are treated identically. If no language can
    be learned, keep every text that contains a letter and log a warning, or raise ``ValueError`` if
    ``require_labels`` is set.
    """
    model = train_language_model(docs)
    if not model.languages:
        docs_with_letters = docs.where(r"text RLIKE '\\p{L}'")
        if not docs_with_letters.isEmpty():
            if require_labels:
                raise ValueError("no language can be learned, since no text has a lang")
            log.warning("no text has a lang, so none is dropped for its language")
        return docs_with_letters
    identified_df = identify_languages(
        docs.selectExpr("text", "struct(*) AS row"), model
    )
    known_share = f"aggregate(languages, 0D, (total, one) -> total + IF(one.lang = '{UNDETERMINED}', 0, one.share))"
    return identified_df.where(
        f"size(languages) > 0 AND {known_share} >= {min_share}"
    ).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines, update ``n_chars``, and drop documents that become blank.

    Rows with no lines removed, including null and empty texts, pass through unchanged. Duplicate rows are treated
    identically.
    """
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    deduped_df = remove_repeated_chunks(docs.toDF(*aliases)).where(
        r"removed_lines = 0 OR text RLIKE '\\S'"
    )
    overrides = {"n_chars": "IF(removed_lines > 0, length(text), n_chars)"}
    return deduped_df.selectExpr(
        *(overrides.get(alias, alias) for alias in aliases)
    ).toDF(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact or near duplicates.

    Duplicate rows collapse to one. Null or blank texts and rows without an id never match another row and are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a ``benchmark`` item, or all of an item shorter than four words.

    Null and empty texts are kept, and duplicate rows are treated identically.
    """
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids, with digests of the ids and the decoded text.

    Null and empty texts produce no ids. Duplicate rows are each encoded.
    """
    return compute_round_trip_digests(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{new_scratch_path(spark)}-{name}"
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
