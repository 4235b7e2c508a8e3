"""Expected results for each query, computed from its SQL or a pure Python reference implementation."""

from __future__ import annotations

import re
from collections import Counter
from configparser import ConfigParser
from functools import cache, cached_property
from operator import itemgetter
from pathlib import Path

from patchrank.plans.selection import DERIVED_TABLES
from patchrank.queries import sql
from patchrank.schemas import CONTRACTS
from tests.support.plain_feeds import (
    NOW,
    ReferenceFeeds,
    ReferenceSync,
    group_rows,
    pick,
)
from tests.support.plain_fleet import ReferenceFleet
from tests.support.plain_operation import ReferenceOperation
from tests.support.tables import to_arrow_table, run_sql


def get_declared_types(name: str) -> dict[str, str]:
    config = ConfigParser()
    config.read(Path(__file__).with_name("result_columns.ini"))
    return dict(column.split() for column in re.split(r",\s", config["columns"][name]))


class Expected(ReferenceOperation):
    def __init__(self, inputs: dict[str, list[dict]]) -> None:
        tables = {name: to_arrow_table(name, rows) for name, rows in inputs.items()}
        self.inputs = {name: table.to_pylist() for name, table in tables.items()}
        self.sql = cache(lambda name: run_sql(name, tables))
        self.feeds = ReferenceFeeds(self.inputs)
        self.fleet = ReferenceFleet(self.inputs, self.sql)

    @classmethod
    def knows(cls, name: str) -> bool:
        return name in sql.names() or any(
            hasattr(source, name) for source in (ReferenceFeeds, ReferenceFleet, cls)
        )

    def rows(self, name: str) -> list[dict]:
        for source in (self.feeds, self.fleet, self):
            if hasattr(type(source), name):
                return getattr(source, name)
        return self.sql(name)

    @cached_property
    def backtest_carry_over(self):
        cycles = group_rows(
            sorted(
                self.sql("backtest_orders"), key=itemgetter("decision_date", "rank")
            ),
            "strategy",
            "decision_date",
        )
        patched = {"priority": set(), "epss": set(), "cvss": set()}
        rows = []
        for (strategy, day), candidates in cycles.items():
            if strategy in patched:
                unpatched = [
                    row["cve_id"]
                    for row in candidates
                    if row["cve_id"] not in patched[strategy]
                ]
                patched[strategy].update(unpatched[:100])
                exploited = {row["cve_id"] for row in candidates if row["exploited"]}
                patch_counts = {
                    "patched": len(unpatched[:100]),
                    "backlog": len(unpatched[100:]),
                }
                exploit_counts = {
                    "exploited": len(exploited),
                    "caught": len(exploited & patched[strategy]),
                }
                rows.append(
                    {"strategy": strategy, "decision_date": day}
                    | patch_counts
                    | exploit_counts
                )
        return rows

    @cached_property
    def check_output_contracts(self):
        results = []
        for contract in CONTRACTS:
            rows = self.rows(contract.name)
            counts = {
                f"not_null:{column}": sum(row[column] is None for row in rows)
                for column in contract.required
            }
            counts |= {
                "unique_key": sum(
                    len(group) > 1 for group in group_rows(rows, *contract.key).values()
                ),
                "schema": 0,
            }
            results += [
                {"table_name": contract.name, "rule_name": rule, "violations": n}
                for rule, n in counts.items()
            ]
        return results

    @cached_property
    def checks_passed(self) -> bool:
        return not (
            any(
                row["violations"]
                for row in self.rows("check_column_rules") + self.check_output_contracts
            )
            or self.rows("check_kev_in_profile")
            or self.rows("check_severity_labels")
            or not all(row["passed"] for row in self.rows("check_backtest_invariants"))
        )

    @cached_property
    def build_warehouse(self):
        return [
            {
                "table_name": name,
                "row_count": len(self.rows(name)),
                "checks_passed": self.checks_passed,
            }
            for name in DERIVED_TABLES
        ]

    @cached_property
    def ingest_all(self):
        def count_batches(source: str) -> tuple[int, int]:
            return len(self.feeds.accepted(source)), len(self.feeds.batches(source))

        status_counts = Counter(row["status"] for row in self.fleet.asset_scan_status)
        outcomes = [
            ("kev", *count_batches("kev"), "ingest_kev"),
            ("epss", *count_batches("epss"), "ingest_epss"),
            ("nvd", *count_batches("nvd_api"), "ingest_nvd_changes"),
            (
                "deps",
                status_counts["ok"],
                status_counts.total() - status_counts["removed"],
                "scan_dependencies",
            ),
        ]
        return [
            {
                "source": source,
                "loaded": succeeded,
                "failed": attempted - succeeded,
                "table_rows": len(self.rows(job)),
                "ok": succeeded == attempted,
            }
            for source, succeeded, attempted, job in outcomes
        ]

    @cached_property
    def rescan_fleet(self):
        return [
            row | {"change": "added", "cause": "registry"}
            for row in self.rows("scan_dependencies")
        ]

    @cached_property
    def daily_run(self):
        post_load = Expected(self.after_loading())
        previous_ranks = {
            row["cve_id"]: row["priority_rank"] for row in self.rows("cve_priorities")
        }
        return [
            pick(row, "cve_id priority_rank ssvc_decision remediation in_kev epss")
            | {
                "previous_rank": previous_ranks.get(row["cve_id"]),
                "checks_passed": post_load.checks_passed,
            }
            for row in post_load.rows("cve_priorities")
        ]

    @cached_property
    def bootstrap_warehouse(self):
        tables = dict.fromkeys(self.inputs, []) | {
            "landed_files": self.inputs["landed_files"]
        }
        feeds, nvd_sync, steps = (
            ReferenceFeeds(tables),
            ReferenceSync(tables["landed_files"]),
            [],
        )

        def apply_step(
            name: str, outcome: str, log_rows: list[dict], **updated_tables: list[dict]
        ) -> Expected:
            nonlocal tables
            tables = (
                tables | updated_tables | {"load_log": tables["load_log"] + log_rows}
            )
            state = Expected(tables)
            row = {
                "step": len(steps),
                "step_name": name,
                "outcome": outcome,
                "top_cves": None,
                "kev_missing": None,
            }
            steps.append(row | state.rows("warehouse_status")[0])
            return state

        def get_outcome(*sources: str) -> str:
            return (
                "ok"
                if all(
                    len(feeds.accepted(src)) == len(feeds.batches(src))
                    for src in sources
                )
                else "failed"
            )

        logs_by_source = group_rows(feeds.append_load_log, "source")
        apply_step("start", "ok", [])
        apply_step(
            "kev",
            get_outcome("kev"),
            logs_by_source["kev"],
            kev_entries=feeds.ingest_kev,
        )
        apply_step(
            "epss",
            get_outcome("epss"),
            logs_by_source["epss"],
            epss_scores=feeds.ingest_epss,
        )
        nvd_sync.run(NOW)
        nvd_tables = {
            "nvd_records": feeds.whole_records(nvd_sync.table),
            "nvd_syncs": nvd_sync.syncs,
        }
        apply_step(
            "nvd", get_outcome("nvd_feed", "nvd_api"), nvd_sync.log, **nvd_tables
        )
        final_state = apply_step("deps", "skipped", [])
        apply_step("build", "ok" if final_state.checks_passed else "failed", [])
        ranking = sorted(
            final_state.rows("cve_priorities"), key=itemgetter("priority_rank")
        )
        steps[-1]["top_cves"] = [row["cve_id"] for row in ranking[:20]]
        steps[-1]["kev_missing"] = len(final_state.rows("check_kev_in_profile"))
        return steps

    @cached_property
    def dashboard(self) -> dict[str, list[dict]]:
        """Return the dashboard datasets by name, with rows in the expected sort order."""

        def get_sorted_rows(name: str, *columns: str) -> list[dict]:
            return sorted(self.rows(name), key=itemgetter(*columns))

        priority_cols = "priority_rank cve_id vendor product remediation ssvc_decision priority_reason"
        return {
            "status": self.rows("warehouse_status"),
            "priorities": [
                pick(row, priority_cols)
                for row in get_sorted_rows("cve_priorities", "priority_rank")[:100]
            ],
            "not_yet_exploited": get_sorted_rows("top_not_exploited", "priority_rank"),
            "recent_kev": get_sorted_rows("recent_kev", "position"),
            "backtest_coverage": get_sorted_rows(
                "backtest_coverage", "strategy", "budget"
            ),
            "backtest_by_period": [
                row
                for row in get_sorted_rows("backtest_by_period", "period", "strategy")
                if row["budget"] == 1000
            ],
            "backtest_reach": get_sorted_rows("reach_summary", "reach"),
            "cvss_sources": get_sorted_rows("cvss_source_shares", "year"),
            "assets": sorted(
                get_sorted_rows("asset_summary", "asset"),
                key=itemgetter("findings"),
                reverse=True,
            ),
            "upgrades": get_sorted_rows("asset_upgrades", "priority_rank"),
        }

    @cached_property
    def export_dashboard(self):
        return [
            {"dataset": name, "records": len(rows)}
            for name, rows in self.dashboard.items()
        ]
