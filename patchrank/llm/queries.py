"""Queries that run each corpus operator on a full table from an input directory and return comparable results."""

from __future__ import annotations

import zlib
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from patchrank.functions.expressions import sql_literal_list, sql_literal
from patchrank.llm.alignment import align_tokens, score_links
from patchrank.llm.batches import TEXT_DIGEST, with_computed_columns, unpack_list_array
from patchrank.llm.decontamination import find_contamination
from patchrank.llm.jaccard_join import cluster_by_jaccard
from patchrank.llm.languages import identify_languages, train_language_model
from patchrank.llm.line_chunks import remove_repeated_chunks
from patchrank.llm.quality import train_quality_model, score_quality
from patchrank.llm.random_indexing import train_word_vectors
from patchrank.llm.sentence_pieces import round_trip
from patchrank.llm.sharding import TEXT_SIZE, assign_shards
from patchrank.llm.simhash import find_simhash_components
from patchrank.llm.token_store import read_tokens, write_tokens
from patchrank.llm.top_k import quantize, top_k
from patchrank.llm.warc import read_warc, resolve_revisits, write_warc
from patchrank.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    whiten,
)
from patchrank.llm.word_cache import resolve_tokenizer_path
from patchrank.operators.relational import compute_once
from patchrank.sources.inputs import read_input
from patchrank.sources.scratch import materialize, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.weights, v.weights), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND v.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen chunks of lines from each document and report what was removed."""
    return remove_repeated_chunks(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 over five-word shingles."""
    return cluster_by_jaccard(read_input(spark, data_dir, "documents")).drop("digest")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    vectors = read_input(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("weights")
    )
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = read_input(spark, data_dir, "documents")
    is_holdout = _is_in_fold(2, of=4)
    predictions = identify_languages(
        documents, train_language_model(documents.where(f"NOT {is_holdout}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{is_holdout} AS held_out", "lang_pred", "score", "languages"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back, and return each document's position, length and checksum."""
    documents = read_input(spark, data_dir, "documents")
    store_path = new_scratch_path(spark)
    write_tokens(
        documents,
        store_path,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        end_id=2,
    )
    return with_computed_columns(
        read_tokens(spark, store_path), "ids", "ids_crc32 BIGINT", _checksums
    ).drop("ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    documents = read_input(spark, data_dir, "documents")
    is_holdout = _is_in_fold(0, of=5)
    labels = read_input(spark, data_dir, "labels").where(f"NOT {is_holdout}")
    scored = score_quality(
        documents, train_quality_model(documents, labels, train_word_vectors(documents))
    )
    return scored.selectExpr(
        "doc_id", f"{is_holdout} AS held_out", "score", "int(score >= 0.3) AS predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, co-locating identical texts."""
    document_sizes = read_input(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"{TEXT_SIZE} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        f"{TEXT_DIGEST} AS digest",
    )
    return assign_shards(
        materialize(document_sizes), 16, group="digest", size="size", order="doc_id"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item and report the match locations."""
    flagged = find_contamination(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )
    coverage_expr = "coalesce(array_max(matches.coverage), 0D) AS coverage"
    return flagged.selectExpr("doc_id", "contaminated", coverage_expr, "matches")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read back each page's record."""
    archive_dir = new_scratch_path(spark)
    write_warc(read_input(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    records = materialize(
        read_warc(spark, archive_dir).drop("file", "url", "headers", "payload")
    )
    resolved = resolve_revisits(records, ["payload_bytes", "payload_digest"])
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    documents = read_input(spark, data_dir, "documents")
    return compute_round_trip_digests(
        documents, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).drop("ids")


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the minimum id in its connected component.

    Two documents are linked if their fingerprints are within Hamming distance 3.
    """
    components = find_simhash_components(read_input(spark, data_dir, "documents"))
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, scoring pairs that share an end offset by frequency."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer_paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_MODEL)
    )
    aligned = align_tokens(
        documents,
        *tokenizer_paths,
        link_rule="same_end",
        outputs=("sizes", "notation", "pairs"),
    )
    digest_expr = "IF(notation = '', '', sha2(notation, 256)) AS groups_sha256"
    return score_links(
        aligned.selectExpr("doc_id", "sizes", digest_expr, "pairs")
    ).select("doc_id", "sizes.*", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each valid embedding using the top 16 principal components of the deduplicated vectors.

    Embeddings are first quantized to steps of 1/64 with a zero point of 1,000,000. ``deviation`` is the squared distance
    from the mean of the distinct vectors, multiplied by their count squared. It is exact, or null on BIGINT overflow.
    """
    zero_point = 1_000_000
    embeddings = read_input(spark, data_dir, "embeddings").where(
        is_valid_vector("embedding")
    )
    quantized = embeddings.selectExpr(
        "vec_id",
        f"transform(embedding, c -> floor(64 * double(c)) + {zero_point}) AS steps",
    )
    distinct = materialize(quantized.select("steps").distinct())
    model = fit_whitening(distinct, 16, "steps", fill=zero_point)

    by_dimension = (
        distinct.selectExpr("posexplode(steps)")
        .selectExpr("pos", f"col - {zero_point} AS col")
        .groupBy("pos")
    )
    sums_expr = f"CAST(array({sql_literal_list(total for _, total in sorted(by_dimension.sum('col').collect()))}) AS ARRAY<BIGINT>)"
    diff_expr = f"try_subtract(try_multiply(coalesce(x - {zero_point}, 0), {model.count}L), total)"
    deviation_expr = f"aggregate(zip_with(steps, {sums_expr}, (x, total) -> {diff_expr}), 0L, (a, b) -> try_add(a, try_multiply(b, b)))"
    with_deviation = compute_once(
        whiten(quantized, model, "steps"), deviation=deviation_expr
    )
    return with_deviation.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    ).selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{model.count}L AS n",
        "deviation",
        "whitened",
        f"CAST(array({sql_literal_list(model.explained.tolist())}) AS ARRAY<DOUBLE>)[place] AS explained",
        f"{sql_literal(identity_error(distinct, model, 'steps'))} AS identity_error",
    )


def compute_round_trip_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)``, hashing the ids as comma-separated decimals."""
    return round_trip(documents.select("doc_id", "text"), model_path).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def _is_in_fold(fold: int, of: int) -> str:
    return f"(crc32(string(doc_id)) % {of} <=> {fold})"


def _checksums(lists: pa.ListArray) -> list[list[int]]:
    offsets, ids = unpack_list_array(lists)
    ids = ids.astype("<u4")
    return [[zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]]
