"""Test sketch estimates against exact results and trained models against held-out labels."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime
from hashlib import md5
from random import Random

import pytest

from patchrank.operators import learning
from patchrank.plans import train
from patchrank.plans.tables import Tables
from patchrank.queries import backtest, cves, fleet
from tests.support import builders as b
from tests.support.expected import Expected
from tests.support.odd_inputs import generate_edge_case_inputs
from tests.support.plain_feeds import group_rows
from tests.support.tables import (
    assert_same_rows,
    read_inputs,
    reopen_warehouse,
    collect_rows,
    values,
    write_inputs,
)


@pytest.fixture(scope="module", params=["odd", "sample"])
def data(request, spark, tmp_path_factory):
    if request.param == "odd":
        data_dir = write_inputs(
            tmp_path_factory.mktemp("inputs"), **generate_edge_case_inputs(3)
        )
    else:
        data_dir = request.getfixturevalue("sample_dir")
    return data_dir, Expected(read_inputs(data_dir))


def test_approx_exposed_assets_is_within_tolerance(spark, data):
    data_dir, expected = data
    exact = expected.fleet.exact_exposure()
    estimates = values(fleet.approx_exposed_assets(spark, data_dir))
    assert exact and sorted(package for package, *_ in estimates) == sorted(exact)
    for package, first_seen, last_seen, asset_count in estimates:
        assert (first_seen, last_seen, pytest.approx(asset_count, rel=0.02)) == exact[
            package
        ]


def make_assessed_records(count: int, only: str | None = None) -> list[dict]:
    """Generate CVEs whose noisy labels follow the CVSS vector rule, except that race conditions are not automatable."""
    rng, records = Random(0), []
    for number in range(count):
        is_remote = rng.random() < 0.6
        is_race_condition = rng.random() < 0.3
        automatable = only or (
            "yes"
            if (is_remote and not is_race_condition) != (rng.random() < 0.05)
            else "no"
        )
        impact = "total" if is_remote != (rng.random() < 0.05) else "partial"
        assessments = [
            b.make_assessment(
                "2025-01-01T00:00:00Z",
                "none",
                automatable,
                "Odd" if number % 10 == 1 else impact,
            )
        ]
        records.append(
            b.make_nvd_record(
                number,
                [
                    b.score(
                        vector=(
                            b.CRITICAL_NETWORK_VECTOR
                            if is_remote
                            else b.LOW_LOCAL_VECTOR
                        )
                    )
                ]
                * (number != 2),
                assessments * (number % 10 != 0),
                description_en=(
                    "A Race in the parser."
                    if is_race_condition
                    else rng.choice([None, "An overflow in the parser."])
                ),
                published=(
                    datetime(2025, 1, 1) if number % 3 == 0 else datetime(2024, 12, 31)
                ),
            )
        )
    return records


def test_learned_ssvc_inputs_outperform_rule_on_held_out_cves(spark, inputs, warehouse):
    predictions = cves.learned_ssvc_inputs(
        spark, inputs(nvd_records=make_assessed_records(900)), warehouse.folder.path
    )
    assert values(predictions.groupBy("subset").count()) == [
        ("test", 240),
        ("train", 479),
        ("unlabelled", 180),
    ]
    reopened_warehouse = reopen_warehouse(warehouse)
    automatable, impact = sorted(reopened_warehouse.read(train.SSVC_ACCURACY).collect())
    assert automatable.model_accuracy > automatable.rule_accuracy + 0.1
    assert impact.model_accuracy == impact.rule_accuracy
    assert ("automatable", "yes", "race") in values(
        reopened_warehouse.read(train.SSVC_MODEL), "input_name", "rule", "clue"
    )


def test_single_class_labels_produce_no_rule_exceptions(spark, inputs):
    facts = Tables(
        spark, inputs(nvd_records=make_assessed_records(90, only="no"))
    ).live_facts
    model = learning.learn_rule_exceptions(
        learning.ssvc_examples(facts, date(2025, 1, 1))
    )
    assert model.where("input_name = 'automatable'").isEmpty()


def write_exploit_history(inputs, first_exploited_month: int) -> str:
    """Write synthetic monthly data in which severe CVEs are exploited far more often than EPSS predicts."""
    rng = Random(0)
    months = [
        date(2024, 10, 1),
        date(2024, 11, 1),
        date(2024, 12, 1),
        date(2025, 1, 1),
        date(2025, 2, 1),
    ]
    records = []
    scores = []
    kev = [b.make_kev_entry(9999, date(2025, 6, 1))]
    for number in range(2500):
        severity, epss = rng.choice([None, 3.0, 9.8]), rng.choice(
            [0.0, 0.01, 0.02, 0.05, 0.1, 0.2]
        )
        records.append(b.make_nvd_record(number, [b.score(value=severity)]))
        scores += [b.make_epss_score(number, month, epss) for month in months]
        exploited_months = [
            month
            for month in months[first_exploited_month:]
            if rng.random() < epss * (3 if severity == 9.8 else 0.3)
        ]
        kev += [b.make_kev_entry(number, month) for month in exploited_months[:1]]
    return inputs(nvd_records=records, epss_scores=scores, kev_entries=kev)


def compute_roc_auc(scores_and_labels: list[tuple[float, bool]]) -> float:
    negative_scores = sorted(
        score for score, exploited in scores_and_labels if not exploited
    )
    doubled_pairwise_wins = [
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for score, exploited in scores_and_labels
        if exploited
    ]
    return sum(doubled_pairwise_wins) / (
        2 * len(doubled_pairwise_wins) * len(negative_scores)
    )


def test_learned_ranking_outperforms_epss_on_held_out_dates_and_is_deterministic(
    spark, inputs, warehouse
):
    data_dir = write_exploit_history(inputs, first_exploited_month=0)
    rows = collect_rows(
        backtest.learned_exploit_ranking(spark, data_dir, warehouse.folder.path)
    )
    epss_by_cve = {
        row["cve_id"]: row["epss"] for row in read_inputs(data_dir)["epss_scores"]
    }
    model_auc = compute_roc_auc(
        [(row["probability"], row["exploited"]) for row in rows]
    )
    assert (
        model_auc
        > compute_roc_auc(
            [(epss_by_cve[row["cve_id"]], row["exploited"]) for row in rows]
        )
        + 0.03
    )

    rows_by_date = group_rows(rows, "decision_date")
    assert sorted(rows_by_date) == [date(2025, 1, 1), date(2025, 2, 1)]
    for ranked_rows in rows_by_date.values():
        ranked_rows.sort(
            key=lambda row: (
                -row["probability"],
                md5(row["cve_id"].encode()).hexdigest(),
            )
        )
        assert [row["rank"] for row in ranked_rows] == list(
            range(1, len(ranked_rows) + 1)
        )

    reopened_warehouse = reopen_warehouse(warehouse)
    assert {("learned",), ("epss",)} <= set(
        values(reopened_warehouse.read(train.EXPLOIT_COVERAGE), "strategy")
    )
    tables = Tables(spark, data_dir)
    train_df = tables.aged_candidates.where("year(decision_date) = 2024")
    assert_same_rows(
        collect_rows(learning.learn_exploit_model(train_df.repartition(5))),
        collect_rows(reopened_warehouse.read(train.EXPLOIT_MODEL)),
    )


def test_probability_falls_back_to_epss_without_positive_training_rows(spark, inputs):
    data_dir = write_exploit_history(inputs, first_exploited_month=3)
    epss_by_cve = {
        row["cve_id"]: row["epss"] for row in read_inputs(data_dir)["epss_scores"]
    }
    assert (
        dict(
            values(
                backtest.learned_exploit_ranking(spark, data_dir),
                "cve_id",
                "probability",
            )
        )
        == epss_by_cve
    )
