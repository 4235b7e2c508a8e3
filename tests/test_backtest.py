from datetime import date, datetime

import pytest

from patchrank.operators import backtest
from patchrank.operators.carry_over import simulate_carry_over
from patchrank.operators.relational import union_all
from patchrank.operators.strategies import (
    STRATEGIES,
    SortKey,
    Strategy,
    rank_exploited_candidates,
)
from patchrank.plans.tables import Tables
from patchrank.queries.backtest import backtest_by_year
from patchrank.sources.scratch import materialize
from tests.support import builders as b
from tests.support.odd_inputs import generate_edge_case_inputs
from tests.support.plain_feeds import group_rows
from tests.support.plans import capture_write_plans
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    settings_of,
    values,
    write_inputs,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
STRATEGIES_BY_NAME = {strategy.name: strategy for strategy in STRATEGIES}


@pytest.fixture(scope="module")
def candidates(spark, tmp_path_factory):
    """Return candidates for two decision dates, built from CVEs on both sides of every time boundary."""
    records = [
        b.make_nvd_record(1),
        b.make_nvd_record(2, published=datetime(2024, 1, 1)),
        b.make_nvd_record(
            3,
            [b.score(value=5.0, vector=b.LOW_LOCAL_VECTOR)],
            published=datetime(2023, 12, 31, 23, 59, 59),
        ),
        b.make_nvd_record(
            4,
            [b.score()],
            [b.make_assessment("2024-01-01T00:00:00Z", "active", "no", "total")],
        ),
        b.make_nvd_record(
            5,
            [b.score(value=7.0)],
            [b.make_assessment("2023-12-31T23:59:59Z", "active", "yes", "total")],
        ),
        b.make_nvd_record(6),
    ]
    kev_dates = {
        1: date(2023, 12, 31),
        3: JANUARY,
        5: date(2024, 1, 30),
        6: date(2024, 1, 31),
        9: date(2024, 3, 2),
    }
    january_epss = {1: 0.9, 2: 0.9, 3: 0.5, 4: 0.7, 5: 0.1, 6: 0.3}
    scores = [
        b.make_epss_score(number, JANUARY, epss)
        for number, epss in january_epss.items()
    ]
    scores += [
        b.make_epss_score(number, day, 0.99)
        for number in january_epss
        for day in (date(2024, 1, 15), FEBRUARY, date(2024, 3, 1))
    ]
    kev = [b.make_kev_entry(number, day) for number, day in kev_dates.items()]
    data_dir = write_inputs(
        tmp_path_factory.mktemp("inputs"),
        nvd_records=records,
        epss_scores=scores,
        kev_entries=kev,
    )
    return materialize(Tables(spark, data_dir).backtest_candidates)


@pytest.fixture(scope="module")
def crowd(spark):
    """Return candidates skewed towards one decision date, with a third of the scores tied."""
    return materialize(
        spark.range(6000).selectExpr(
            "add_months(DATE '2024-01-01', IF(id < 4000, 1, int(id div 1000) * 2 - 8)) AS decision_date",
            "'CVE-2024-' || IF(id < 4000, id, id % 1000) AS cve_id",
            "IF(id % 3 = 0, 0.5D, pmod(hash(id), 100) / 100) AS epss",
            "IF(id % 7 = 0, NULL, CAST(id % 11 AS DECIMAL(3, 1))) AS cvss_score",
            "get(array('act', 'attend', 'track*', 'track'), int(id % 5)) AS ssvc_decision",
            "get(array('3 days', '14 days', '60 days'), int(id % 4)) AS remediation",
            "id % 13 = 0 AS exploited",
            "IF(id % 13 = 0, DATE '2024-04-01', NULL) AS kev_date_added",
        )
    )


def test_candidates_use_only_data_known_before_decision_date(candidates):
    assert set(values(candidates, "decision_date")) == {(JANUARY,), (FEBRUARY,)}
    january_df = candidates.where("month(decision_date) = 1")
    assert values(
        january_df,
        "cve_id",
        "epss",
        "exploitation",
        "automatable",
        "ssvc_decision",
        "exploited",
    ) == [
        (b.cve(3), 0.5, "none", "no", "track", True),
        (b.cve(4), 0.7, "none", "yes", "track", False),
        (b.cve(5), 0.1, "active", "yes", "act", True),
        (b.cve(6), 0.3, "none", "no", "track", False),
    ]


def test_ranks_and_coverage_match_hand_computed_values(candidates):
    ranks = rank_exploited_candidates(
        candidates, [STRATEGIES_BY_NAME[name] for name in ("epss", "cvss", "priority")]
    )
    assert values(ranks, "strategy", "cve_id", "rank", "candidates") == [
        ("cvss", b.cve(3), 3, 4),
        ("cvss", b.cve(5), 2, 4),
        ("epss", b.cve(3), 2, 4),
        ("epss", b.cve(5), 4, 4),
        ("priority", b.cve(3), 3, 4),
        ("priority", b.cve(5), 1, 4),
    ]
    assert values(
        backtest.compute_coverage(ranks, candidates, [1, 3])
        .where("strategy = 'priority'")
        .drop("strategy")
    ) == [
        (1, 1, 2, 0.5, 0.5, 0.3333, 2),
        (3, 2, 2, 1.0, 0.333333, 1.0, 2),
    ]


def test_supports_custom_strategy(candidates):
    lowest_cvss_first = Strategy("mildest_first", (SortKey("cvss_score"),))
    assert values(
        rank_exploited_candidates(candidates, [lowest_cvss_first]), "cve_id", "rank"
    ) == [(b.cve(3), 1), (b.cve(5), 2)]


def rank_with_reference_window(candidates_df, strategy: Strategy):
    keys = [
        f"{key.expression} {'DESC' if key.descending else 'ASC'} NULLS LAST"
        for key in strategy.keys
    ]
    return candidates_df.selectExpr(
        "*",
        f"'{strategy.name}' AS strategy",
        f"row_number() OVER (PARTITION BY decision_date ORDER BY {', '.join([*keys, 'md5(cve_id)'])}) AS rank",
        "count(*) OVER (PARTITION BY decision_date) AS candidates",
    )


def test_ranks_match_row_number_with_skew_and_ties(spark, crowd):
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = rank_exploited_candidates(crowd)
    expected_df = union_all(
        rank_with_reference_window(crowd, strategy) for strategy in STRATEGIES
    ).where("exploited")
    assert ranked_df.count() == 462 * len(STRATEGIES)
    assert_same_rows(
        collect_rows(ranked_df), collect_rows(expected_df.select(ranked_df.columns))
    )


def test_ranks_match_row_number_for_any_sort_key_type_and_magnitude(spark):
    edge_values_sql = (
        "array(-1e300, -16D, -0.5D, 0D, 1e-12, 16D, 17D, double('-inf'), NULL)"
    )
    candidates_df = spark.range(3000).selectExpr(
        "date_add(DATE '1969-12-31', int(id % 3)) AS decision_date",
        "string(id) AS cve_id",
        "true AS exploited",
        "nullif(pmod(hash(id, 1), 41) - 20, 3) AS whole",
        "CAST(pmod(hash(id, 2), 5) / 100 AS DECIMAL(4, 2)) AS cents",
        f"{edge_values_sql}[pmod(hash(id, 3), 9)] AS odd",
    )
    int_key = SortKey("whole", True)
    decimal_key = SortKey("cents", True)
    double_key = SortKey("odd")
    bool_key = SortKey("whole > 0")
    strategies = [
        Strategy("one", (int_key, double_key)),
        Strategy("two", (bool_key, decimal_key)),
        Strategy("three", (double_key, int_key)),
    ]
    ranked_df = rank_exploited_candidates(candidates_df, strategies)
    expected_df = union_all(
        rank_with_reference_window(candidates_df, strategy) for strategy in strategies
    )
    assert_same_rows(
        collect_rows(ranked_df), collect_rows(expected_df.select(ranked_df.columns))
    )


def test_ranks_tens_of_thousands_of_exploited_cves_on_one_date(spark):
    date_sql = "DATE '2024-01-01'"
    candidates_df = spark.range(120_000).selectExpr(
        f"{date_sql} AS decision_date",
        f"{date_sql} AS kev_date_added",
        "string(id) AS cve_id",
        "id % 3 = 0 AS exploited",
    )
    ranks = rank_exploited_candidates(
        candidates_df, [Strategy("by_id", (SortKey("int(cve_id)"),))]
    )
    assert (
        ranks.where("rank = int(cve_id) + 1 AND candidates = 120000").count() == 40_000
    )


@pytest.mark.parametrize(
    ("budget", "most_shortlisted"), [(600, 10**6), (600, 2000), (600, 1), (7, 10**6)]
)
def test_carry_over_matches_sequential_simulation(crowd, budget, most_shortlisted):
    strategies = [STRATEGIES_BY_NAME["random"], STRATEGIES_BY_NAME["priority"]]
    expected = []
    for strategy in strategies:
        patched = set()
        ranked_rows = collect_rows(
            rank_with_reference_window(crowd, strategy).orderBy("decision_date", "rank")
        )
        for day, rows in group_rows(ranked_rows, "decision_date").items():
            unpatched = [row["cve_id"] for row in rows if row["cve_id"] not in patched]
            patched.update(unpatched[:budget])
            covered_flags = [
                row["cve_id"] in patched for row in rows if row["exploited"]
            ]
            workload_counts = len(unpatched[:budget]), len(unpatched[budget:])
            expected.append(
                (
                    strategy.name,
                    day,
                    *workload_counts,
                    len(covered_flags),
                    sum(covered_flags),
                )
            )
    assert {row[2] == budget for row in expected} == {True, budget < 600}
    assert values(
        simulate_carry_over(crowd, strategies, budget, most_shortlisted)
    ) == sorted(expected, key=repr)


def test_small_budget_materializes_small_fraction_of_candidates(crowd, written):
    simulate_carry_over(crowd, STRATEGIES, budget=5)
    assert (
        0 < max(df.count() for df in written) < 0.05 * crowd.count() * len(STRATEGIES)
    )


def test_yearly_coverage_shuffles_counts_instead_of_candidate_strategy_rows(
    spark, inputs, monkeypatch
):
    plans = capture_write_plans(spark, monkeypatch, "_within")
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert backtest_by_year(spark, inputs(**generate_edge_case_inputs(1))).collect()
    assert plans and not any("hashpartitioning(_sought" in plan for plan in plans)


def test_yearly_coverage_materializes_only_exploited_candidates(spark, inputs, written):
    data_dir = inputs(**generate_edge_case_inputs(1))
    by_year = values(backtest_by_year(spark, data_dir))
    (materialized_df,) = [df for df in written if "exploited" in df.columns]
    assert set(values(materialized_df, "exploited")) == {(True,)}
    materialized_tables = Tables(spark, data_dir).sharing("backtest_candidates")
    assert by_year == values(materialized_tables.backtest_by_year)
    assert values(Tables(spark, data_dir).backtest_ranks) == values(
        materialized_tables.backtest_ranks
    )
