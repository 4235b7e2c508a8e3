from datetime import date

import pytest

from patchrank.queries import cves
from patchrank.settings import Settings
from patchrank.sources.decision_tables import DEADLINES, SSVC
from tests.support import builders as b
from tests.support.tables import values


@pytest.fixture
def data_dir(inputs):
    day = date(2025, 9, 14)
    return inputs(
        nvd_records=[
            b.make_nvd_record(
                1,
                [b.score()],
                [b.make_assessment("2024-01-01T00:00:00Z", "poc", "yes", "total")],
            ),
            b.make_nvd_record(
                2, [b.score("2.0", 7.5, "AV:N/AC:L/Au:N/C:P/I:P/A:P", "HIGH")]
            ),
            b.make_nvd_record(
                3,
                [b.score(value=7.8, vector="CVSS:3.1/AV:L/C:H/I:H")],
                refs=[{"tags": ["Exploit"]}],
            ),
            b.make_nvd_record(4),
        ],
        kev_entries=[b.make_kev_entry(1, known_ransomware_use="Known")],
        epss_scores=[
            b.make_epss_score(1, day, 0.5),
            b.make_epss_score(2, day, 0.99999),
            b.make_epss_score(3, day, 0.01),
        ],
    )


def test_known_exploited_cve_ranks_first_and_high_epss_outranks_track_star(
    spark, data_dir
):
    ranking = cves.cve_priorities(spark, data_dir)
    assert values(
        ranking, "priority_rank", "cve_id", "ssvc_decision", "remediation"
    ) == [
        (1, b.cve(1), "act", "3 days & forensic investigation"),
        (2, b.cve(2), "track", "14 days"),
        (3, b.cve(3), "track*", "14 days"),
        (4, b.cve(4), "track", "60 days"),
    ]
    assert values(ranking, "priority_rank", "priority_reason") == [
        (
            1,
            "exploited in the wild (KEV, ransomware); automatable; total control; EPSS 50.0%; CVSS 9.8",
        ),
        (2, "automatable; EPSS 99.9%; CVSS 7.5"),
        (
            3,
            "public exploit (nvd exploit reference); total control; EPSS 1.0%; CVSS 7.8",
        ),
        (4, ""),
    ]


def test_low_mission_impact_without_public_exposure_lowers_urgency(spark, data_dir):
    ranking = cves.cve_priorities(
        spark, data_dir, settings=Settings(mission_impact="low", publicly_exposed="no")
    )
    assert values(ranking, "priority_rank", "ssvc_decision", "remediation_days") == [
        (1, "attend", 3),
        (2, "track", 60),
        (3, "track", None),
        (4, "track", None),
    ]


@pytest.mark.parametrize(
    "choice",
    [
        {"mission_impact": "High"},
        {"publicly_exposed": "maybe"},
        {"window_days": 0},
        {"budgets": (5, 5)},
    ],
)
def test_invalid_settings_are_rejected(choice):
    with pytest.raises(ValueError):
        Settings(**choice)


def test_built_in_decision_tables_are_complete():
    assert (len(SSVC.rules), len(DEADLINES.rules)) == (36, 16)


def test_custom_decision_table_must_be_complete_and_valid(spark, data_dir, tmp_path):
    def make_decision_table(name: str, rows: list[tuple]):
        lines = [(*SSVC.inputs, SSVC.output), *rows]
        (tmp_path / name).write_text("\n".join(",".join(line) for line in lines))
        return SSVC.with_rules_from_csv(spark, str(tmp_path / name))

    rows = [(*key, "act") for key in SSVC.rules]
    assert set(
        values(
            cves.ssvc_decisions(spark, data_dir, make_decision_table("strict", rows)),
            "ssvc_decision",
        )
    ) == {("act",)}
    invalid_tables = {
        "short": rows[1:],
        "long": rows + rows[:1],
        "repeated": rows[1:] + rows[-1:],
        "invented_key": [*rows[1:], ("rumoured", *rows[0][1:])],
        "invented_outcome": [*rows[1:], (*rows[0][:-1], "panic")],
    }
    for name, invalid_rows in invalid_tables.items():
        with pytest.raises(ValueError):
            make_decision_table(name, invalid_rows)
