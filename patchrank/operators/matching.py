"""Match installed package versions to advisories and find the releases that fix them.

The data is skewed: a few packages are installed on most assets. All version logic therefore runs on the distinct
(package, version) pairs, and only the final result is joined back to the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patchrank.functions.arrays import flatten_non_null
from patchrank.functions.expressions import columns, sql_literal
from patchrank.functions.text import canonicalize_package_name
from patchrank.functions.versions import (
    MAX_SORT_KEY,
    MIN_SORT_KEY,
    max_version,
    next_sort_key,
    parse_version,
)
from patchrank.operators.ordering import range_join, with_group_rank
from patchrank.operators.relational import compute_once, look_up


def installed_versions(packages: DataFrame) -> DataFrame:
    """Parse the distinct ``(package, version)`` pairs and count the ``assets`` that have each installed."""
    asset_counts = packages.groupBy("package", "version").agg(
        expr("count(*) AS assets")
    )
    parsed = compute_once(asset_counts, parsed=parse_version("version"))
    return parsed.selectExpr(
        "package",
        "version",
        "parsed.sort_key",
        "parsed.normal AS normal_version",
        "assets",
    )


def rank_versions(versions: DataFrame) -> DataFrame:
    """Dense-rank each package's versions in ascending order, starting at 1. Invalid versions get a null rank."""
    sort_keys = (
        versions.where("sort_key IS NOT NULL").select("package", "sort_key").distinct()
    )
    ranks = with_group_rank(sort_keys, ["package"], ["sort_key"], "version_rank")
    return versions.join(ranks, ["package", "sort_key"], "left").selectExpr(
        "package",
        "version",
        "normal_version",
        "int(version_rank) AS version_rank",
        "assets",
    )


def match_advisories(versions: DataFrame, advisories: DataFrame) -> DataFrame:
    """Return the advisories that affect each installed version, matched by exact version string or by range."""
    entries = _pypi_entries(advisories)
    explicit = entries.selectExpr(
        "osv_id", "vuln_key", "package", "explode(versions) AS version"
    )
    versions = versions.select("package", "version", "sort_key")
    in_range = range_join(
        versions,
        _intervals(entries),
        on="package",
        value="sort_key",
        low="low",
        high="high",
    )
    return (
        versions.join(explicit, ["package", "version"])
        .unionByName(in_range.drop("low", "high"))
        .distinct()
    )


def with_first_fix(matches: DataFrame, advisories: DataFrame) -> DataFrame:
    """Add ``fix``: the advisory's lowest fixed release of the package above the installed version, parsed."""
    # collect_list is bounded here because each list comes from a single advisory document.
    fixes = _fixed_events(advisories).groupBy("osv_id", "package")
    fixes = fixes.agg(expr(f"collect_list({parse_version('fixed')}) AS fixes"))
    return matches.join(fixes, ["osv_id", "package"], "left").selectExpr(
        *matches.columns,
        "array_min(filter(fixes, fix -> fix.sort_key > sort_key)) AS fix",
    )


def fix_releases(advisories: DataFrame) -> DataFrame:
    """Return the normalized ``(package, version, sort_key)`` of every valid release an advisory lists as a fix."""
    parsed = compute_once(
        _fixed_events(advisories).select("package", "fixed").distinct(),
        fix=parse_version("fixed"),
    )
    return (
        parsed.where("fix IS NOT NULL")
        .selectExpr("package", "fix.normal AS version", "fix.sort_key")
        .distinct()
    )


def version_flaws(matches_with_fix: DataFrame) -> DataFrame:
    """Return one row per installed version and vulnerability, taking the highest fix to cover all its advisories."""
    return matches_with_fix.groupBy("package", "version", "vuln_key").agg(
        *columns(
            "sort_array(collect_list(osv_id)) AS osv_ids",
            f"{max_version('fix')} AS fix",
        )
    )


def with_upgrade_target(packages: DataFrame, version_vulns: DataFrame) -> DataFrame:
    """Add ``upgrade_to``: the release that resolves every fixable vulnerability in the installed version."""
    targets = version_vulns.groupBy("package", "version").agg(
        expr(f"{max_version('fix')}.normal AS upgrade_to")
    )
    return look_up(packages, targets, ["package", "version"], "left").select(
        *packages.columns, "upgrade_to"
    )


def asset_flaws(packages: DataFrame, version_vulns: DataFrame) -> DataFrame:
    """Return one row per asset, package and vulnerability."""
    # Force a sort-merge join: the planner underestimates the packages exploded from reports and would broadcast them.
    return look_up(
        packages, version_vulns.hint("merge"), ["package", "version"]
    ).selectExpr(
        "asset", "package", "version", "vuln_key", "osv_ids", "fix.normal AS fixed_in"
    )


def approx_historical_exposure(
    scan_history: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return, per package, when a vulnerable version was first and last seen and the approximate asset count.

    The HyperLogLog sketch is nearly exact for small counts, within about 1% for large ones, and mergeable across tasks.
    """
    vulnerable = look_up(
        scan_history,
        matches.select("package", "version").distinct(),
        ["package", "version"],
    )
    return vulnerable.groupBy("package").agg(
        *columns(
            "min(scanned_at) AS first_seen",
            "max(scanned_at) AS last_seen",
            "hll_sketch_estimate(hll_sketch_agg(xxhash64(asset), 14)) AS assets_estimate",
        )
    )


def _pypi_entries(advisories: DataFrame) -> DataFrame:
    """Explode advisories into one row per affected PyPI package, with the event list of each version range."""
    entries = advisories.selectExpr("osv_id", "vuln_key", "explode(affected) AS entry")
    return entries.where(
        "entry.package.ecosystem = 'PyPI' AND entry.package.name IS NOT NULL"
    ).selectExpr(
        "osv_id",
        "vuln_key",
        f"{canonicalize_package_name('entry.package.name')} AS package",
        "entry.versions",
        "filter(entry.ranges, range -> range.type = 'ECOSYSTEM').events AS ranges",
    )


def _fixed_events(advisories: DataFrame) -> DataFrame:
    fixed = _pypi_entries(advisories).selectExpr(
        "osv_id", "package", f"explode({flatten_non_null('ranges')}.fixed) AS fixed"
    )
    return fixed.where("fixed IS NOT NULL")


def _intervals(entries: DataFrame) -> DataFrame:
    """Build half-open sort key intervals from each 'introduced' event to the next event, if that is an end event."""
    ranges_expr = flatten_non_null(
        """transform(ranges, events -> transform(events, (event, i) -> struct(
            event.introduced AS introduced,
            get(events, i + 1).fixed AS fixed,
            get(events, i + 1).last_affected AS last_affected)))"""
    )
    ranges = entries.selectExpr(
        "osv_id", "vuln_key", "package", f"inline({ranges_expr})"
    ).where("introduced IS NOT NULL")
    parsed = compute_once(
        ranges,
        low=f"IF(introduced = '0', {sql_literal(MIN_SORT_KEY)}, {parse_version('introduced')}.sort_key)",
        closing=f"{parse_version('coalesce(fixed, last_affected)')}.sort_key",
    )
    high_expr = f"""CASE WHEN fixed IS NOT NULL THEN closing
        WHEN last_affected IS NOT NULL THEN {next_sort_key("closing")}
        ELSE {sql_literal(MAX_SORT_KEY)} END"""
    return parsed.selectExpr(
        "package", "osv_id", "vuln_key", "low", f"{high_expr} AS high"
    )
