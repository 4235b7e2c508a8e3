"""Deduplicate runs of lines with content-defined chunking, using only built-in Spark functions.

A rolling hash of the surrounding line hashes is computed at each line break, and chunk boundaries are placed at its
strict local minima. A boundary depends only on a few nearby lines, so a shared passage is chunked the same way wherever
it appears. Boundaries are never adjacent: chunks have at least two lines, and three on average. Blank lines are not
counted and are attached to the preceding line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from patchrank.operators.relational import compute_once, look_up
from patchrank.sources.scratch import materialize

_LINES = r"split({}, '\n')"
# Distinguishes rows even when ids are null or duplicated, and sorts null ids last.
_DOCUMENT_KEY = (
    "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash) AS document"
)


def remove_repeated_chunks(
    documents: DataFrame, window: int = 2, min_lines: int = 2
) -> DataFrame:
    """Remove duplicate chunks, keeping the first occurrence by ``doc_id`` and then by position in the text.

    Rewrites ``text`` and adds ``removed_lines`` and ``removed``. The latter lists each removed chunk's zero-based
    ``first_line``, its ``line_count``, and the id of the document that retains it (``kept_in``). ``window`` is the
    number of lines in the rolling hash. Chunks with fewer than ``min_lines`` lines are always kept.

    Hashes only identify candidates; a chunk is removed only if it matches the retained one byte for byte. All rows are
    returned. Null, empty and single-line texts are unchanged, and a text with all its lines removed becomes empty.
    Runtime is linear in text length. Rows with the same id and text count as one document and get the same result;
    null ids sort last. The added columns replace existing ones with the same names, and empty input gives empty output.
    """
    rows = documents.drop("removed", "removed_lines")
    candidates = _find_duplicate_candidates(
        materialize(split_into_chunks(rows, window, min_lines))
    )
    duplicates = _verify_duplicates(
        candidates.join(rows.selectExpr(_DOCUMENT_KEY, "text"), "document")
    )

    # Rename pass-through columns by position to avoid collisions with intermediate columns. If there are none, both
    # joins reuse the same shuffle of the texts.
    col_names = [name.lower() for name in rows.columns]
    temp_cols = [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(col_names)
    ]
    joined = (
        rows.selectExpr(_DOCUMENT_KEY, "*")
        .toDF("document", *temp_cols)
        .join(duplicates, "document", "left")
    )
    joined = joined.withColumn("doc_id", col("document.doc_id"))
    joined = compute_once(
        joined, lines=_LINES.format("IF(removed IS NULL, NULL, text)")
    )
    span_start = "IF(i = 0, 0, removed[i - 1].first_line + removed[i - 1].line_count)"
    span_end = "IF(i = size(removed), size(lines), removed[i].first_line)"
    kept_lines = f"flatten(transform(sequence(0, size(removed)), i -> {_slice_array('lines', span_start, span_end)}))"
    rewritten = joined.withColumn(
        "text", expr(rf"IF(removed IS NULL, text, array_join({kept_lines}, '\n'))")
    )
    return rewritten.selectExpr(
        *temp_cols,
        "coalesce(aggregate(removed, 0, (total, chunk) -> total + chunk.line_count), 0)",
        "coalesce(removed, array())",
    ).toDF(*rows.columns, "removed_lines", "removed")


def split_into_chunks(
    documents: DataFrame, window: int = 2, min_lines: int = 2
) -> DataFrame:
    """Return ``(document, first_line, line_count, chunk_hash)`` per chunk of at least ``min_lines`` non-blank lines."""
    if not (1 <= window <= 64 and min_lines >= 2):
        raise ValueError("the window must hold 1 to 64 lines, and a chunk at least two")
    line_hashes = rf"transform({_LINES.format('text')}, line -> IF(line RLIKE '\\S', xxhash64(line), 0L))"
    texts = compute_once(
        documents.selectExpr(_DOCUMENT_KEY, "text"), hashes=line_hashes
    ).drop("text")
    non_blank = "filter(transform(hashes, (hash, line) -> struct(hash AS hash, line AS line)), entry -> entry.hash <> 0)"
    texts = compute_once(texts, filled=non_blank).where(f"size(filled) >= {min_lines}")
    # Cyclic polynomial hash (Buzhash): rotate each line's hash by its distance from the line after the break.
    lagged = {
        lag: f"coalesce(get(filled, i - {lag}).hash, 0L)" for lag in range(window)
    }
    rolling_hash = " ^ ".join(
        f"(shiftleft({h}, {lag}) | shiftrightunsigned({h}, {64 - lag}))"
        for lag, h in lagged.items()
    )
    texts = compute_once(
        texts,
        rolling=f"transform(filled, (entry, i) -> {rolling_hash})",
        last="size(filled)",
    )
    is_local_min = "i BETWEEN 2 AND last - 2 AND get(rolling, i) < least(get(rolling, i - 1), get(rolling, i + 1))"
    texts = compute_once(
        texts, cuts=f"filter(sequence(0, last), i -> i IN (0, last) OR {is_local_min})"
    )

    start = "IF(i = 1, 0, filled[cuts[i - 1]].line)"
    end = "coalesce(get(filled, cuts[i]).line, size(hashes))"
    chunk = f"struct({start} AS first_line, cuts[i] - cuts[i - 1] AS lines, {_slice_array('hashes', start, end)} AS members)"
    chunks = texts.selectExpr(
        "document", f"inline(transform(sequence(1, size(cuts) - 1), i -> {chunk}))"
    )
    return chunks.where(f"lines >= {min_lines}").selectExpr(
        "document",
        "first_line",
        "size(members) AS line_count",
        "xxhash64(members) AS chunk_hash",
    )


def _find_duplicate_candidates(chunks: DataFrame) -> DataFrame:
    """Collect each document's chunks whose hash occurs more than once in the corpus, without shuffling any text."""
    duplicate_hashes = (
        chunks.groupBy("chunk_hash").count().where("count > 1").select("chunk_hash")
    )
    candidates = look_up(chunks, duplicate_hashes, ["chunk_hash"])
    return candidates.groupBy("document").agg(
        expr("collect_set(struct(first_line, line_count)) AS suspects")
    )


def _verify_duplicates(texts: DataFrame) -> DataFrame:
    """Collect each document's candidate chunks that duplicate an earlier chunk.

    The raw bytes are the grouping and join key, so the comparison is exact.
    """
    content = rf"binary(array_join({_slice_array('lines', 's.first_line', 's.first_line + s.line_count')}, '\n'))"
    chunks = compute_once(texts, lines=_LINES.format("text")).selectExpr(
        "document",
        f"""inline(transform(suspects,
            s -> struct(s.first_line AS first_line, s.line_count AS line_count, {content} AS content)))""",
    )
    first_occurrences = chunks.groupBy("content").agg(
        expr("min(struct(document, first_line)) AS first")
    )
    duplicates = look_up(chunks, first_occurrences, ["content"]).where(
        "struct(document, first_line) > first"
    )
    removed = "sort_array(collect_set(struct(first_line, line_count, first.document.doc_id AS kept_in))) AS removed"
    return duplicates.groupBy("document").agg(expr(removed))


def _slice_array(array: str, start: str, end: str) -> str:
    """Build SQL for ``array[start:end]``. Avoids ``slice``, which would copy the whole array inside a lambda."""
    return f"IF({start} < {end}, transform(sequence({start}, {end} - 1), at -> {array}[at]), array())"
