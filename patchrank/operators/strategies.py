"""Patching strategies and exact candidate ranking.

Each candidate gets one binary sort key per strategy: the strategy's keys followed by the tie-breaker. Ranks are needed
for only a few candidates, so the rest are never sorted. Work is range-partitioned on that key, which avoids skew even
when one date holds a third of the candidates or most of them tie on one value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from patchrank.functions.expressions import columns, sql_literal_list, ordinal_position
from patchrank.functions.sort_keys import (
    decode_big_endian,
    encode_big_endian,
    encode_sort_key,
)
from patchrank.operators.decisions import TIER
from patchrank.operators.ordering import rank_subset, with_group_rank
from patchrank.operators.relational import look_up
from patchrank.sources.decision_tables import FORENSIC
from patchrank.sources.scratch import materialize

# Break ties on a hash of the ID, which is uncorrelated with a CVE's age or risk.
TIE_BREAK = "md5(cve_id)"

# The longest key prefix that a double can represent exactly.
_KEY_PREFIX_BYTES = 6
_KEY_PREFIX = f"substr(key, 1, {_KEY_PREFIX_BYTES})"
_SKETCH_ACCURACY = 2048
_SKETCH_QUANTILES = [2.0**power for power in range(-9, 1)]


class SortKey(NamedTuple):
    """A numeric or boolean expression over the candidate columns. Nulls sort last in either direction."""

    expression: str
    descending: bool = False


@dataclass(frozen=True)
class Strategy:
    """A patching order defined by sort keys. Remaining ties are broken by ``TIE_BREAK``."""

    name: str
    keys: tuple[SortKey, ...]


_EPSS = SortKey("epss", descending=True)
_CVSS = SortKey("cvss_score", descending=True)
_TIER = SortKey(TIER)
_DECISION = SortKey(ordinal_position("ssvc_decision", ("act", "attend", "track*")))
_DEADLINE = SortKey(
    ordinal_position("remediation", (FORENSIC, "3 days", "14 days", "60 days"))
)

STRATEGIES = (
    Strategy("random", ()),
    Strategy("cvss", (_CVSS,)),
    Strategy("epss", (_EPSS,)),
    Strategy("timeline_first", (_DEADLINE, _TIER, _EPSS, _CVSS)),
    Strategy("track_star_first", (_DECISION, _EPSS)),
    Strategy("priority", (_TIER, _EPSS, _CVSS)),
)


def rank_exploited_candidates(
    candidates: DataFrame,
    strategies: Sequence[Strategy] = STRATEGIES,
    exploited: DataFrame | None = None,
) -> DataFrame:
    """Rank each exploited candidate among all candidates for its decision date, per strategy.

    Returns ``(decision_date, cve_id, strategy, rank, candidates)``. If the ``exploited`` subset is passed separately,
    ``candidates`` is scanned only once and does not need to be materialized.
    """
    encoded = _encode_sort_keys(candidates, strategies, "IF(exploited, cve_id, NULL)")
    exploited = materialize(
        candidates.where("exploited") if exploited is None else exploited
    )
    ranked = rank_subset(
        encoded, _encode_sort_keys(exploited, strategies), "ranking", "key", "cve_id"
    )
    return _named(ranked, strategies).selectExpr(
        "decision_date", "cve_id", "strategy", "rank", "size AS candidates"
    )


def get_top_candidates(
    candidates: DataFrame,
    strategies: Sequence[Strategy],
    limit_expr: str,
    exclusions: DataFrame,
) -> DataFrame:
    """Return ``(decision_date, cve_id, strategy, rank)`` for the top N candidates per date and strategy.

    ``limit_expr`` gives N for each date. ``(strategy, cve_id)`` pairs in ``exclusions`` are dropped before ranking.
    A quantile sketch, adjusted for its error bound, gives each ranking a cutoff key that retains enough candidates.
    Only candidates at or below the cutoff are shuffled and ranked exactly.
    """
    encoded = _encode_sort_keys(candidates, strategies)
    encoded = look_up(
        _named(encoded, strategies), exclusions, ["strategy", "cve_id"], "left_anti"
    ).select(encoded.columns)
    sketch = f"percentile_approx({decode_big_endian(_KEY_PREFIX)}, array({sql_literal_list(_SKETCH_QUANTILES)}), {_SKETCH_ACCURACY}) AS heads"
    ranking_stats = _named(
        encoded.groupBy("ranking").agg(*columns("count(*) AS size", sketch)), strategies
    )
    quantiles_below_limit = f"filter(array({sql_literal_list(_SKETCH_QUANTILES)}), share -> (share - 2 / {_SKETCH_ACCURACY}) * size - 1 < {limit_expr})"
    cutoff_prefix = encode_big_endian(
        f"get(heads, size({quantiles_below_limit}))", _KEY_PREFIX_BYTES
    )
    # Small enough to broadcast: one row per date and strategy.
    bounds = broadcast(
        ranking_stats.selectExpr("ranking", f"{cutoff_prefix} AS last_head")
    )
    pruned = materialize(
        encoded.join(bounds, "ranking")
        .where(f"({_KEY_PREFIX} > last_head) IS NOT TRUE")
        .drop("last_head")
    )
    ranked = _named(with_group_rank(pruned, ["ranking"], ["key"], "rank"), strategies)
    return ranked.where(f"rank <= {limit_expr}").select(
        "decision_date", "cve_id", "strategy", "rank"
    )


def _encode_sort_keys(
    candidates: DataFrame, strategies: Sequence[Strategy], cve_id_expr: str = "cve_id"
) -> DataFrame:
    """Return ``(ranking, key, cve_id)`` per candidate and strategy. Keys shared by strategies are encoded once."""
    aliases = {
        key: f"key_{i}"
        for i, key in enumerate(
            dict.fromkeys(key for strategy in strategies for key in strategy.keys)
        )
    }
    key_schema = candidates.selectExpr(
        *(f"{key.expression} AS {alias}" for key, alias in aliases.items())
    ).schema
    encoded = candidates.selectExpr(
        f"{cve_id_expr} AS cve_id",
        f"unix_date(decision_date) * {len(strategies)} AS first_ranking",
        f"unhex({TIE_BREAK}) AS tie_break",
        *(
            f"{encode_sort_key(key.expression, key_schema[alias].dataType, key.descending)} AS {alias}"
            for key, alias in aliases.items()
        ),
    )
    key_columns = (
        ", ".join([*map(aliases.get, strategy.keys), "tie_break"])
        for strategy in strategies
    )
    stack_args = ", ".join(
        f"first_ranking + {i}, concat({cols})" for i, cols in enumerate(key_columns)
    )
    return encoded.selectExpr(
        f"stack({len(strategies)}, {stack_args}) AS (ranking, key)", "cve_id"
    )


def _named(df: DataFrame, strategies: Sequence[Strategy]) -> DataFrame:
    """Add the ``decision_date`` and ``strategy`` columns, decoded from the ``ranking`` ID."""
    return df.selectExpr(
        "*",
        f"date_from_unix_date(int(floor(ranking / {len(strategies)}))) AS decision_date",
        f"array({sql_literal_list(strategy.name for strategy in strategies)})[pmod(ranking, {len(strategies)})] AS strategy",
    )
