"""Python reference implementation of repeated runs and builds on one warehouse, and of its published outputs."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from functools import cached_property
from operator import itemgetter

import duckdb

from patchrank.queries import sql
from tests.support import builders as b
from tests.support.plain_feeds import NOW, ReferenceFeeds, group_rows, pick
from tests.support.plain_fleet import ReferenceFleet
from tests.support.tables import to_arrow_table, run_sql

PROFILE_COMPONENT_TABLES = (
    "chosen_cvss latest_ssvc cve_weaknesses cve_products cve_reference_flags"
)
RANK_TABLES = "backtest_candidates backtest_ranks backtest_coverage"
BACKTEST_TABLES = f"{RANK_TABLES} backtest_by_year backtest_by_period backtest_reach"
ASSET_TABLES = "asset_findings asset_upgrades asset_alerts asset_summary"
BUILDS = [
    f"{PROFILE_COMPONENT_TABLES} cve_profile cve_priorities backtest_dates {BACKTEST_TABLES} {ASSET_TABLES}",
    f"cve_priorities {ASSET_TABLES}",
    f"chosen_cvss cve_profile cve_priorities {BACKTEST_TABLES} {ASSET_TABLES}",
    f"{PROFILE_COMPONENT_TABLES} cve_profile backtest_dates {RANK_TABLES}",
]


class ReferenceOperation:
    """Mixin for ``Expected`` covering the queries that span multiple runs."""

    def after_loading(self, now: datetime = NOW) -> dict[str, list[dict]]:
        """Return the input tables after ingesting all landed KEV catalogs, EPSS scores and NVD change pages."""
        feeds = self.feeds
        records = self.feeds.current_records()
        watermark = max(
            (sync["covered_until"] for sync in self.inputs["nvd_syncs"]),
            default=datetime.min,
        )
        feeds.merge_changes(
            records, watermark if now - watermark <= timedelta(days=90) else None, now
        )
        return self.inputs | {
            "kev_entries": feeds.ingest_kev,
            "epss_scores": feeds.ingest_epss,
            "nvd_records": feeds.whole_records(records),
            "nvd_syncs": self.inputs["nvd_syncs"]
            + list(map(b.sync, feeds.accepted("nvd_api"))),
        }

    @cached_property
    def operate_warehouse(self):
        stored_tables, tickets, last_run_at = (
            self.inputs,
            self.inputs["open_tickets"],
            datetime.min,
        )
        source_ok = {"deps": self.rows("ingest_all")[-1]["ok"]}
        published = {"published_run": None, "top_cves": None}
        rows = []
        for run, now in enumerate(
            [b.at(15, 15, 6), b.at(15, 18), b.at(18, 18), NOW], 1
        ):
            new_files = [
                file
                for file in self.inputs["landed_files"]
                if last_run_at < file["fetched_at"] <= now
            ]
            pre_load = type(self)(stored_tables | {"landed_files": new_files})
            load_results = []
            for source in ("kev", "epss", "nvd_api"):
                for fetched_at in pre_load.feeds.batches(source):
                    load_results.append(fetched_at in pre_load.feeds.accepted(source))
                    source_ok[source.removesuffix("_api")] = load_results[-1]
            post_load = type(self)(
                pre_load.after_loading(now) | {"open_tickets": tickets}
            )
            stored_tables, last_run_at, actions = post_load.inputs, now, []
            if post_load.checks_passed:
                ranking = sorted(
                    post_load.rows("cve_priorities"), key=itemgetter("priority_rank")
                )
                published = {
                    "published_run": run,
                    "top_cves": [row["cve_id"] for row in ranking[:20]],
                }
                actions = post_load.rows("sync_alert_tickets")
            last_number = max((ticket["number"] for ticket in tickets), default=0)
            for new_number, action in enumerate(actions, last_number + 1):
                tickets = [
                    ticket for ticket in tickets if ticket["number"] != action["number"]
                ]
                if action["action"] != "close":
                    number = (
                        new_number if action["action"] == "create" else action["number"]
                    )
                    tickets.append(
                        pick(action, "title body")
                        | {"number": number, "is_pull_request": False}
                    )
            action_counts = Counter(action["action"] for action in actions)
            rows.append(
                {
                    "run": run,
                    "loaded": load_results.count(True),
                    "refused": load_results.count(False),
                }
                | {
                    "failed_sources": sorted(
                        source for source in source_ok if not source_ok[source]
                    )
                }
                | {"checks_passed": post_load.checks_passed, **published}
                | {
                    "created": action_counts["create"],
                    "updated": action_counts["update"],
                    "closed": action_counts["close"],
                }
            )
        return rows

    @cached_property
    def rebuild_selected_tables(self):
        materialized, table_stats, rows = {}, {}, []
        for run, table_names in enumerate(BUILDS, 1):
            raw_inputs = self.inputs if run == 1 else self.after_loading()
            input_tables = {
                name: to_arrow_table(name, content)
                for name, content in raw_inputs.items()
            }

            def get_or_build_table(name: str):
                if name in materialized:
                    return materialized[name]
                with duckdb.connect() as connection:
                    for table, content in (input_tables | materialized).items():
                        connection.register(table, content)
                    return connection.sql(
                        sql.build_statement(name, materialized)
                    ).to_arrow_table()

            fleet = ReferenceFleet(
                raw_inputs, lambda name: get_or_build_table(name).to_pylist()
            )
            for name in table_names.split():
                # vector_traits is derived from cve_profile's CVSS vectors, so the two are always refreshed together.
                for step in [name] * (name not in ASSET_TABLES) + ["vector_traits"] * (
                    name == "cve_profile"
                ):
                    materialized.pop(step, None)
                    materialized[step] = get_or_build_table(step)
                table_rows = (
                    getattr(fleet, name)
                    if name in ASSET_TABLES
                    else materialized[name].to_pylist()
                )
                act_count = sum(row.get("ssvc_decision") == "act" for row in table_rows)
                if (run, name) == (2, "cve_priorities"):
                    decisions = group_rows(
                        get_or_build_table("ssvc_decisions").to_pylist(),
                        "mission_impact",
                        "ssvc_decision",
                    )
                    act_count = len(decisions["high", "act"])
                has_decision = (
                    name
                    in "cve_priorities backtest_candidates asset_findings asset_upgrades asset_alerts"
                )
                table_stats[name] = {
                    "built_in": run,
                    "row_count": len(table_rows),
                    "act_rows": act_count if has_decision else None,
                }
            rows += [
                {"run": run, "table_name": name} | table_stats[name]
                for name in table_stats
            ]
        return rows

    @cached_property
    def site_documents(self) -> dict[str, list[dict]]:
        status = self.dashboard["status"][0]
        epss_dates = filter(None, group_rows(self.rows("cve_profile"), "epss_date"))
        stats = {
            "cves": status["live_cves"],
            "kev": status["kev_rows"],
            "epss_date": max(epss_dates, default=None),
        }
        documents = self.dashboard | {
            "status": [
                pick(status, "updated_at kev_version nvd_covered_until") | stats
            ],
            "alerts": sorted(
                self.rows("asset_alerts"), key=itemgetter("priority_rank")
            ),
            "cvss_sources": [
                {
                    name.removesuffix("_share").replace("unscored", "none"): value
                    for name, value in row.items()
                }
                for row in self.dashboard["cvss_sources"]
            ],
        }
        excluded_fields = {
            "recent_kev": "position high_epss",
            "backtest_coverage": "caught efficiency",
            "backtest_by_period": "budget caught",
            "backtest_reach": "late_share",
            "assets": "location direct_packages in_kev act_or_attend without_fix scanned_at",
            "upgrades": "in_kev priority_rank",
            "alerts": "cve_id epss priority_rank",
        }
        return {
            name: [
                {
                    field: row[field]
                    for field in row
                    if field not in excluded_fields.get(name, "").split()
                }
                for row in rows
            ]
            for name, rows in documents.items()
        }

    @cached_property
    def publish_site_documents(self):
        def to_typed_json_value(value) -> tuple:
            if isinstance(value, bool):
                return "boolean", str(value).lower(), None
            if isinstance(value, str | date):
                return (
                    "string",
                    value if isinstance(value, str) else value.isoformat(),
                    None,
                )
            return (
                ("null", None, None)
                if value is None
                else ("number", None, float(value))
            )

        columns = "dataset position field json_type text_value number_value".split()
        return [
            dict(zip(columns, (dataset, position, field, *to_typed_json_value(value))))
            for dataset, records in self.site_documents.items()
            for position, record in enumerate(records, 1)
            for field, value in record.items()
        ]

    @cached_property
    def stream_exploit_warnings(self):
        kev_by_cve = group_rows(self.inputs["kev_entries"], "cve_id")
        epss_history = self.feeds.score_history()
        latest_score_date = max(epss_history, default=date.min)
        baseline_high_epss_cves = {
            row["cve_id"]
            for row in epss_history.get(latest_score_date, [])
            if (row["percentile"] or 0) >= 0.9
        }
        exploitation_by_cve = {
            row["cve_id"]: row["ssvc_exploitation"] for row in self.rows("latest_ssvc")
        }

        def extract_signals(file: dict) -> list[tuple[str, str]]:
            file_feeds = ReferenceFeeds(
                {"landed_files": [file], "kev_entries": []}, min_score_rows=1
            )
            if not file_feeds.accepted(file["source"]):
                return []
            if file["source"] == "kev":
                return [
                    (row["cve_id"], "listed")
                    for row in file_feeds.read_kev_files
                    if row["cve_id"] not in kev_by_cve
                ]
            if file["source"] == "epss":
                newer_scores = [
                    row
                    for row in file_feeds.read_epss_files
                    if row["score_date"] > latest_score_date
                ]
                high_epss_cves = {
                    row["cve_id"]
                    for row in newer_scores
                    if (row["percentile"] or 0) >= 0.9
                }
                return [
                    (cve_id, "likely")
                    for cve_id in high_epss_cves - baseline_high_epss_cves
                ]
            records = file_feeds.whole_records(dict(enumerate(file_feeds.kept([file]))))
            return [
                (row["cve_id"], "assessed")
                for row in run_sql(
                    "latest_ssvc",
                    {"nvd_records": to_arrow_table("nvd_records", records)},
                )
                if row["ssvc_exploitation"] in ("poc", "active")
                and exploitation_by_cve.get(row["cve_id"])
                not in (row["ssvc_exploitation"], "active")
            ]

        warnings = {}
        ranks = {
            row["cve_id"]: row["priority_rank"] for row in self.rows("cve_priorities")
        }
        for file in self.feeds.files("kev", "epss", "nvd_feed", "nvd_api"):
            for cve_id, signal in extract_signals(file):
                initial_warning = {
                    "cve_id": cve_id,
                    "signal": signal,
                    "files": 0,
                    "priority_rank": ranks.get(cve_id),
                }
                warnings.setdefault(
                    (cve_id, signal), initial_warning | pick(file, "fetched_at path")
                )["files"] += 1
        return list(warnings.values())
