"""Bloom filter pre-filtering to keep non-matching wide rows out of a selective join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get

from patchrank.operators.relational import compute_once
from patchrank.sources.scratch import materialize

_BLOOM_KEYS_PER_WORD = 4
# Each key sets three bits in one 64-bit word. The low 18 bits of its hash select the bits, and the rest select the word.
_BLOOM_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_sift_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


def sift(
    rows: DataFrame, keys: DataFrame, filter_bytes: int = 2**23
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling either.

    The split uses a Bloom filter, so possible matches still need an exact join. The false positive rate is about 1% and
    rises once ``filter_bytes`` allows fewer than two bytes per key. Each row is in exactly one output, even with nulls.
    """
    num_words = max(1, min(filter_bytes // 8, keys.count() // _BLOOM_KEYS_PER_WORD))
    hash_expr = f"xxhash64({', '.join(keys.columns)})"
    slot_expr = f"int(shiftrightunsigned(_sift_hash, 18) % {num_words})"
    key_masks = keys.selectExpr(f"{hash_expr} AS _sift_hash").selectExpr(
        f"{slot_expr} AS slot", f"{_BLOOM_BIT_MASK} AS marks"
    )
    zero_words = rows.sparkSession.range(num_words, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    filter_words = (
        key_masks.union(zero_words).groupBy("slot").agg(expr("bit_or(marks) AS marks"))
    )
    bloom_filter = materialize(
        filter_words.agg(
            expr("sort_array(collect_list(struct(slot, marks))).marks AS words")
        )
    ).scalar()

    hashed_rows = compute_once(rows, _sift_hash=hash_expr)
    bit_mask = expr(_BLOOM_BIT_MASK)
    might_match = get(bloom_filter, expr(slot_expr)).bitwiseAND(bit_mask) == bit_mask
    return hashed_rows.where(might_match).drop("_sift_hash"), hashed_rows.where(
        ~might_match
    ).drop("_sift_hash")
