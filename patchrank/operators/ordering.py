"""Exact ranking and range joins that never sort an entire table or group in a single task.

These operators range-partition on the full sort key, count within each partition, and add the counts of the preceding
partitions as an offset. Range partitioning breaks ties on the later keys, so hot values do not cause skew. The sorted
rows are materialized once because partition bounds are sampled and must not be resampled after an executor is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from patchrank.functions.expressions import columns
from patchrank.operators.relational import (
    find_skewed_keys,
    look_up,
    split_by_keys,
    union_all,
)
from patchrank.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33
_PARTITION = f"int(shiftright(_id, {_ROW_BITS}))"


def with_rank(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` should end in a unique key; ``drop`` lists sort-only columns."""
    indexed = materialize(
        rows.orderBy(*order_by)
        .withColumn("_id", monotonically_increasing_id())
        .drop(*drop)
    )
    offset_expr = _partition_offset_expr(indexed, _PARTITION, "count(*)")
    return indexed.withColumn(
        rank_col, expr(f"{offset_expr} + (_id & {2**_ROW_BITS - 1}) + 1")
    ).drop("_id")


def rank_subset(
    rows: DataFrame,
    subset: DataFrame,
    group: str,
    key: str,
    label: str,
    block_size: int = 2**16,
    broadcast_keys: int = 2**22,
) -> DataFrame:
    """Return ``(group, label, rank, size)``, ranking each ``subset`` row by ``key`` among all rows in its group.

    ``key`` must be unique within a group. In ``rows``, ``label`` must be non-null only for members of ``subset``.

    Only ``subset`` is sorted, into blocks of at most ``block_size`` keys. Binary search assigns each row a block and
    a position within it, and rows are counted per position. One boundary key per block is broadcast. If the blocks
    total at most ``broadcast_keys`` keys, they are broadcast too and only counts are shuffled; otherwise rows are.
    """
    ordered = subset.orderBy(group, key).withColumn(
        "_id", monotonically_increasing_id()
    )
    block_aggs = columns(
        "min(_id) AS _block", f"sort_array(collect_list({key})) AS _keys"
    )
    blocks = materialize(
        ordered.groupBy(group, expr(f"_id div {block_size} AS _run")).agg(*block_aggs)
    )
    ends_expr = "sort_array(collect_list(struct(_block, element_at(_keys, -1) AS last))) AS ends"
    bounds = blocks.groupBy(group).agg(expr(ends_expr))
    bounds = bounds.selectExpr(
        group, "ends._block AS _blocks", "slice(ends.last, 1, size(ends) - 1) AS _keys"
    )
    sizes = blocks.selectExpr(group, "size(_keys)").collect()
    max_bounds = (
        max(Counter(group_value for group_value, _ in sizes).values(), default=1) - 1
    )
    max_block_size = max((size for _, size in sizes), default=0)

    bucketed = _with_search_position(
        rows.join(broadcast(bounds), group), key, max_bounds
    )
    bucketed = bucketed.selectExpr(group, key, label, "_blocks[_place] AS _sought")
    can_broadcast = sum(size for _, size in sizes) <= broadcast_keys
    lookup = blocks.select("_block", "_keys").hint(
        "broadcast" if can_broadcast else "shuffle_hash"
    )
    # After an outer join, no later step can rely on the partitioning of ``_block``, so Spark can split a skewed block.
    positions = _with_search_position(
        bucketed.join(lookup, expr("_sought = _block"), "left"), key, max_block_size
    )
    block_sum = "sum(count) OVER (PARTITION BY _block"
    sum_exprs = (
        f"{block_sum} ORDER BY _place, {label} NULLS FIRST) AS _within",
        f"{block_sum}) AS _total",
    )
    counts = (
        positions.groupBy(group, "_block", "_place", label)
        .count()
        .selectExpr("*", *sum_exprs)
    )
    counts = materialize(counts.where(f"{label} IS NOT NULL"))

    group_sum = f"sum(_total) OVER (PARTITION BY {group}"
    offsets = counts.where("_place = 0").selectExpr(
        "_block",
        f"{group_sum} ORDER BY _block) - _total AS _ahead",
        f"{group_sum}) AS size",
    )
    return counts.join(broadcast(offsets), "_block").selectExpr(
        group, label, "_ahead + _within AS rank", "size"
    )


def _with_search_position(rows: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Replace sorted ``_keys`` with ``_place``, the insertion index of ``key``. The search is unrolled for codegen."""
    input_cols = rows.columns
    rows = rows.selectExpr("*", "0 AS _place")
    for step in (2**power for power in reversed(range(max_keys.bit_length()))):
        rows = rows.selectExpr(
            *input_cols,
            f"_place + IF(get(_keys, _place + {step - 1}) < {key}, {step}, 0) AS _place",
        )
    return rows.drop("_keys")


def with_group_rank(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size. The grouping ``keys`` must be non-null."""
    ranked = with_rank(rows, [*keys, *order_by], "_overall")
    group_starts = ranked.groupBy(*keys).agg(expr("min(_overall) AS _first"))
    return look_up(ranked, group_starts, keys).selectExpr(
        *rows.columns, f"_overall - _first + 1 AS {rank_col}"
    )


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    on: str,
    value: str,
    low: str,
    high: str,
    block_size: int = 256,
) -> DataFrame:
    """Join on the key ``on`` and ``low <= value < high``, at a cost that scales with the number of matches.

    A plain join compares every point with every interval of the same key in a single task, so it is used only for
    keys with at most ``block_size`` points. For skewed keys, points and bounds are sorted together, which maps each
    interval to a range of point positions. These ranges are split into blocks and joined to the points by block.
    """
    skewed_keys = find_skewed_keys(points, on, block_size)
    in_range = f"{low} <= {value} AND {value} < {high}"
    if skewed_keys is None:
        return look_up(intervals, points, [on]).where(in_range)
    skewed_points, other_points = split_by_keys(points, skewed_keys)
    skewed_intervals, other_intervals = split_by_keys(intervals, skewed_keys)
    skewed_matches = _join_by_position(
        skewed_points, skewed_intervals, on, value, low, high, block_size
    )
    return (
        look_up(other_intervals, other_points, [on])
        .where(in_range)
        .unionByName(skewed_matches)
    )


def _join_by_position(
    points: DataFrame,
    intervals: DataFrame,
    on: str,
    value: str,
    low: str,
    high: str,
    block_size: int,
) -> DataFrame:
    """Join by sorted position. Bounds sort before equal points, so ``_seen`` at a bound counts the points below it."""
    interval_cols = [column for column in intervals.columns if column != on]
    point_events = points.where(f"{on} IS NOT NULL AND {value} IS NOT NULL").selectExpr(
        on, f"{value} AS _at", "1 AS _is_point", "struct(*) AS _point"
    )
    bound_events = intervals.where(f"{low} < {high}").selectExpr(
        on,
        f"explode(array({low}, {high})) AS _at",
        "0 AS _is_point",
        "struct(*) AS _interval",
    )
    events = with_running_total(
        union_all([point_events, bound_events]),
        [on, "_at", "_is_point"],
        "_is_point",
        "_seen",
    )

    positions = events.where("_is_point = 1").selectExpr(
        "_point", "_seen", f"_seen div {block_size} AS _block"
    )
    position_ranges = (
        events.where("_is_point = 0")
        .groupBy("_interval")
        .agg(
            *columns(
                "min(_seen) + 1 AS _first",
                "max(_seen) AS _last",
                "count(*) div 2 AS _copies",
            )
        )
        .where("_first <= _last")
        .selectExpr("*", "explode(sequence(1, _copies)) AS _copy")
        .selectExpr(
            "*",
            f"explode(sequence(_first div {block_size}, _last div {block_size})) AS _block",
        )
    )
    matches = position_ranges.join(positions, "_block").where(
        "_seen BETWEEN _first AND _last"
    )
    return matches.selectExpr(
        "_point.*", *(f"_interval.{column}" for column in interval_cols)
    )


def with_running_total(
    rows: DataFrame, order_by: Sequence[str], value_col: str, total_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` ordered by ``order_by``, including the current row."""
    window = f"PARTITION BY _partition ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        "_partition", spark_partition_id()
    )
    local_totals = materialize(
        partitioned.withColumn("_local", expr(f"sum({value_col}) OVER ({window})"))
    )
    offset_expr = _partition_offset_expr(
        local_totals, "_partition", f"sum({value_col})"
    )
    return local_totals.withColumn(total_col, expr(f"{offset_expr} + _local")).drop(
        "_partition", "_local"
    )


def _partition_offset_expr(df: DataFrame, partition_expr: str, total_expr: str) -> str:
    """Build a SQL expression for the total of all preceding partitions. Collects one value per partition."""
    totals = dict(df.groupBy(expr(partition_expr)).agg(expr(total_expr)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
