"""The dependency graph of derived tables, and selectors for choosing which to build."""

from __future__ import annotations

from collections.abc import Iterable

_RECORD_PARTS = (
    "chosen_cvss",
    "latest_ssvc",
    "cve_weaknesses",
    "cve_products",
    "cve_reference_flags",
)

# Each table's direct dependencies, with tables in topological order. All other inputs come from the loaded tables.
PARENTS: dict[str, tuple[str, ...]] = {
    **dict.fromkeys(_RECORD_PARTS, ()),
    "cve_profile": _RECORD_PARTS,
    "cve_priorities": ("cve_profile",),
    "backtest_dates": (),
    "backtest_candidates": ("cve_profile", "backtest_dates"),
    "backtest_ranks": ("backtest_candidates",),
    "backtest_coverage": ("backtest_ranks",),
    "backtest_by_year": ("backtest_ranks",),
    "backtest_by_period": ("backtest_ranks",),
    "backtest_reach": ("cve_profile", "backtest_dates"),
    "asset_findings": ("cve_priorities",),
    "asset_upgrades": ("asset_findings",),
    "asset_alerts": ("asset_findings",),
    "asset_summary": ("asset_findings",),
}

# The tables that a build writes, validates and publishes.
DERIVED_TABLES = tuple(PARENTS)

LAYERS = {
    "intermediate": _RECORD_PARTS,
    "marts": ("cve_profile", "cve_priorities"),
    "backtest": tuple(name for name in PARENTS if name.startswith("backtest_")),
    "assets": tuple(name for name in PARENTS if name.startswith("asset_")),
}


def ancestors(names: Iterable[str]) -> set[str]:
    """Return the direct and transitive upstream dependencies of the given tables."""
    return {
        ancestor
        for name in names
        for parent in PARENTS[name]
        for ancestor in (parent, *ancestors([parent]))
    }


def select_tables(selectors: Iterable[str]) -> list[str]:
    """Return the tables matched by ``selectors``, in build order.

    A selector names a table or a layer. A trailing ``+`` adds all downstream tables, and a leading ``+`` adds all
    upstream tables.
    """
    selected: set[str] = set()
    for selector in selectors:
        name = selector.removeprefix("+").removesuffix("+")
        if name not in PARENTS and name not in LAYERS:
            raise ValueError(
                f"cannot build {selector!r}; choose from {(*LAYERS, *PARENTS)}"
            )
        matched = set(LAYERS.get(name, [name]))
        selected |= matched
        if selector.startswith("+"):
            selected |= ancestors(matched)
        if selector.endswith("+"):
            selected |= {table for table in PARENTS if matched & ancestors([table])}
    if not selected:
        raise ValueError("no table is selected")
    return [name for name in PARENTS if name in selected]
