"""Maintain the advisory cache and group advisories by vulnerability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr

from patchrank.functions.expressions import columns
from patchrank.functions.text import CVE_PREFIX
from patchrank.operators.graphs import connected_components
from patchrank.operators.relational import look_up, nth_per_key


def refresh_cache(fetched: DataFrame, cache: DataFrame | None = None) -> DataFrame:
    """Upsert fetched advisories into the cache, returning one row per advisory.

    A fetch replaces the cached row only if its ``modified`` timestamp differs, whether newer or older. The result is
    the first fetch after the last one with a different timestamp. Finding it takes two aggregations rather than an
    ordered scan of each advisory's fetches, so skew from frequently fetched advisories is not a problem.
    """
    if cache is not None:
        cached = cache.selectExpr("osv_id AS cached_id", "fetched_at AS cached_at")
        already_processed = expr("osv_id = cached_id AND fetched_at <= cached_at")
        fetched = cache.unionByName(
            fetched.join(cached, already_processed, "left_anti")
        )
    versions = fetched.groupBy("osv_id", "modified").agg(
        expr("max(fetched_at) AS last_seen")
    )
    previous_versions = nth_per_key(
        versions, ["osv_id"], [desc("last_seen")], n=2
    ).drop("modified")
    joined = look_up(fetched, previous_versions, ["osv_id"], "left")
    current_fetches = joined.where("(fetched_at <= last_seen) IS NOT TRUE")
    return nth_per_key(current_fetches, ["osv_id"], [asc("fetched_at")]).select(
        fetched.columns
    )


def aggregate_vulnerabilities(advisories: DataFrame) -> DataFrame:
    """Aggregate advisories into one row per vulnerability.

    GHSA summaries are preferred for readability. Each CVSS vector is the first non-null value by advisory id.
    """

    def first_non_null_by(column: str, order_by: str) -> str:
        return f"min_by({column}, {order_by}) FILTER (WHERE {column} IS NOT NULL) AS {column}"

    return advisories.groupBy("vuln_key").agg(
        *columns(
            "sort_array(collect_list(osv_id)) AS osv_ids",
            first_non_null_by(
                "summary", "struct(NOT startswith(osv_id, 'GHSA-'), osv_id)"
            ),
            first_non_null_by("cvss3_vector", "osv_id"),
            first_non_null_by("cvss4_vector", "osv_id"),
        )
    )


def find_alias_groups(advisories: DataFrame) -> DataFrame:
    """Label each advisory with its connected component of shared aliases and its advisory and vulnerability counts."""

    def node_id_expr(id_col: str) -> str:
        """Prefix a digit so that CVE ids sort first, since a component is named after its smallest node."""
        return f"IF(startswith({id_col}, '{CVE_PREFIX}'), '0', '1') || {id_col}"

    node_aliases = advisories.selectExpr(
        f"{node_id_expr('vuln_key')} AS node", "explode(aliases) AS alias"
    )
    shared_aliases = (
        node_aliases.groupBy("alias")
        .agg(*columns("min(node) AS other", "max(node) AS last"))
        .where("other <> last")
    )
    roots = connected_components(
        look_up(node_aliases, shared_aliases, ["alias"]).select("node", "other")
    )
    members = (
        advisories.selectExpr(
            "osv_id", "vuln_key", f"{node_id_expr('vuln_key')} AS node"
        )
        .join(roots, "node", "left")
        .selectExpr(
            "osv_id", "vuln_key", "substr(coalesce(root, node), 2) AS group_key"
        )
    )
    sizes = members.groupBy("group_key")
    sizes = sizes.agg(
        *columns(
            "count(*) AS group_advisories", "count(DISTINCT vuln_key) AS group_flaws"
        )
    )
    return look_up(members, sizes, ["group_key"]).select(
        *members.columns, "group_advisories", "group_flaws"
    )
