"""Asset inventory: installed packages, the requirement files that declare them, and scan status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patchrank.functions.expressions import columns, case_when, sql_literal_list
from patchrank.operators.graphs import reachable
from patchrank.operators.relational import latest_per_key
from patchrank.sources.requirements import ACCEPTABLE_KINDS
from patchrank.sources.resolver import readable_reports

FILE_LISTS = ("requirements", "direct_requirements")
MAX_REQUIREMENT_FILES = 50

ASSET_COLUMNS = (
    "asset",
    "location",
    "requirements",
    "python",
    "publicly_exposed",
    "mission_impact",
    "alerts",
    "scanned_at",
)
STATUS_COLUMNS = ("asset", "status", "files", "inventory_at")


def get_latest_valid_reports(reports: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the latest readable report for each valid asset, so a failed scan preserves the previous inventory."""
    latest = latest_per_key(readable_reports(reports), ["asset"], ["scanned_at"])
    return latest.join(assets.select("asset"), "asset")


def scanned_assets(assets: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the valid assets that have an inventory, with their settings and scan timestamp."""
    return assets.join(scans.select("asset", "scanned_at"), "asset").select(
        *ASSET_COLUMNS
    )


def requirement_closure(
    assets: DataFrame, lines: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the transitive closure of includes per asset and file list, with each file's depth and ``found`` flag."""
    stack_args = ", ".join(f"'{name}', {name}" for name in FILE_LISTS)
    traversals = assets.selectExpr(
        "asset", f"stack({len(FILE_LISTS)}, {stack_args}) AS (list_name, starts)"
    )
    includes = lines.where("kind = 'include'").selectExpr(
        "asset", "file AS node", "value AS target"
    )
    closure = reachable(
        traversals.where("size(starts) > 0"), includes, graph="asset"
    ).withColumnRenamed("node", "file")
    existing_files = files.selectExpr("asset", "file", "true AS found").distinct()
    return closure.join(existing_files, ["asset", "file"], "left").selectExpr(
        "asset", "list_name", "file", "depth", "found IS TRUE AS found"
    )


def declared_packages(closure: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct ``(asset, package)`` pairs declared in direct-requirement files or their includes."""
    direct_files = closure.where("list_name = 'direct_requirements'").select(
        "asset", "file"
    )
    declared = lines.where("kind = 'package'").join(
        direct_files, ["asset", "file"], "left_semi"
    )
    return declared.selectExpr("asset", "value AS package").distinct()


def mark_direct(
    packages: DataFrame, assets: DataFrame, declared: DataFrame
) -> DataFrame:
    """Add ``is_direct`` to distinguish direct from transitive dependencies.

    With a lock file the resolver marks every package as requested, so an asset's direct-requirement files, if it
    has any, take precedence over the resolver.
    """
    return (
        packages.join(
            assets.selectExpr("asset", "size(direct_requirements) > 0 AS has_own_list"),
            "asset",
        )
        .join(
            declared.selectExpr("*", "true AS declared"), ["asset", "package"], "left"
        )
        .withColumn("is_direct", expr("IF(has_own_list, declared IS TRUE, requested)"))
        .select(*packages.columns, "is_direct")
    )


def validate_requirement_trees(closure: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``(asset, files, tree_problem)``: each asset's reachable file count and first validation error."""
    bad_files = lines.where(
        f"kind NOT IN ({sql_literal_list(ACCEPTABLE_KINDS)})"
    ).selectExpr("asset", "file", "true AS is_bad")
    list_sizes = ", ".join(f"count_if(list_name = '{name}')" for name in FILE_LISTS)
    error_conditions = {
        "missing_file": "NOT bool_and(found)",
        "too_many_files": f"greatest({list_sizes}) > {MAX_REQUIREMENT_FILES}",
        "bad_line": "bool_or(is_bad)",
    }
    trees = closure.join(bad_files.distinct(), ["asset", "file"], "left").groupBy(
        "asset"
    )
    return trees.agg(
        *columns(
            "count(DISTINCT file) AS files",
            f"{case_when(error_conditions)} AS tree_problem",
        )
    )


def scan_status(
    trees: DataFrame, assets: DataFrame, reports: DataFrame, inventories: DataFrame
) -> DataFrame:
    """Return each asset's scan status: 'ok', the first failure reason, or 'removed' if it appears only in reports."""
    attempts = reports.groupBy("asset").agg(expr("max(scanned_at) AS last_attempt"))
    resolver_status = "IF(inventory_at >= last_attempt, 'ok', 'resolver_failed')"
    return (
        assets.selectExpr("asset", "true AS registered")
        .join(trees, "asset", "left")
        .join(
            inventories.selectExpr("asset", "scanned_at AS inventory_at"),
            "asset",
            "left",
        )
        .join(attempts, "asset", "full")
        .withColumn(
            "status",
            expr(
                f"IF(registered, coalesce(tree_problem, {resolver_status}), 'removed')"
            ),
        )
        .fillna(0, ["files"])
        .select(*STATUS_COLUMNS, "last_attempt", "tree_problem")
    )
