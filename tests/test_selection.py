"""Tests for selecting a subset of tables to build."""

from datetime import date

import pytest
from patchrank.plans.selection import DERIVED_TABLES, LAYERS, PARENTS, select_tables
from tests.support.tables import values


def test_patterns_select_descendants_ancestors_and_layers_in_topological_order():
    assert select_tables(["cve_priorities+"]) == ["cve_priorities", *LAYERS["assets"]]
    assert select_tables(["+cve_profile"]) == [*LAYERS["intermediate"], "cve_profile"]
    assert select_tables(["backtest_reach", "marts"]) == [
        "cve_profile",
        "cve_priorities",
        "backtest_reach",
    ]
    assert set(DERIVED_TABLES) - set(select_tables(["+cve_profile+"])) == {
        "backtest_dates"
    }
    assert select_tables(reversed(LAYERS)) == list(DERIVED_TABLES)
    assert all(
        set(PARENTS[name]) <= set(DERIVED_TABLES[:index])
        for index, name in enumerate(DERIVED_TABLES)
    )
    for invalid_patterns in ([], ["profile"], ["++marts"]):
        with pytest.raises(ValueError):
            select_tables(invalid_patterns)
