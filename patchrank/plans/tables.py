"""Definitions of all derived tables and their dependencies."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from patchrank.functions.expressions import sql_literal_list
from patchrank.operators import (
    advisories,
    alerts,
    backtest,
    decisions,
    findings,
    history,
    inventory,
    matching,
    priorities,
    profile,
    records,
    reports,
    strategies,
)
from patchrank.operators.relational import look_up
from patchrank.plans.lazy import LazyTables, table
from patchrank.plans.selection import DERIVED_TABLES, PARENTS
from patchrank.schemas import BACKTEST_CANDIDATES
from patchrank.session import run_concurrently
from patchrank.settings import Settings
from patchrank.sources import registry, requirements, resolver
from patchrank.sources.advisories import read_advisories
from patchrank.sources.inputs import (
    SCHEMAS,
    MissingTable,
    empty_table,
    literal_table,
    read_input,
)
from patchrank.sources.landing import Landed, LandedFolders, LandedRows, landing_folder
from patchrank.sources.warehouse import Warehouse

# Tables written by feed ingestion. LOADED_TABLES adds those written by the dependency scan; all others derive from these.
FEED_TABLES = ("kev_entries", "epss_scores", "nvd_records", "load_log", "nvd_syncs")
LOADED_TABLES = (
    *FEED_TABLES,
    "advisories",
    "scanned_assets",
    "asset_packages",
    "asset_flaws",
)

# Warehouse metadata key listing each stored score date with its load time and row count.
SCORE_DAYS = "score_days"


def _listed_score_days(warehouse: Warehouse) -> DataFrame:
    schema = "score_date DATE, loaded_at TIMESTAMP_NTZ, row_count BIGINT"
    return literal_table(warehouse.spark, schema, warehouse.mark(SCORE_DAYS, []))


def _input_table(name: str) -> property:
    return property(
        lambda tables: tables.resolve(
            name, lambda: read_input(tables.spark, tables.data_dir, name)
        )
    )


class Tables(LazyTables):
    """Lazy access to a directory's input tables and the tables derived from them with the given settings."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        settings: Settings = Settings(),
    ) -> None:
        super().__init__(spark)
        self.data_dir = data_dir
        self.settings = settings
        self._stored_scores: Warehouse | None = None

    @classmethod
    def loaded(
        cls,
        warehouse: Warehouse,
        data_dir: str | None = None,
        settings: Settings = Settings(),
    ) -> Tables:
        """Recompute from the warehouse's ingested tables, falling back to the input directory for missing ones."""
        tables = cls(warehouse.spark, data_dir, settings).reading(
            warehouse, list(filter(warehouse.has, LOADED_TABLES))
        )
        if warehouse.has("epss_scores"):
            tables._stored_scores = warehouse
            tables.given(score_days=_listed_score_days(warehouse))
        return tables

    @classmethod
    def published(
        cls,
        warehouse: Warehouse,
        data_dir: str | None = None,
        settings: Settings = Settings(),
    ) -> Tables:
        """Read the latest published tables. Unpublished ones are treated as missing to avoid serving unvalidated data."""
        return cls.loaded(warehouse, data_dir, settings).reading(
            warehouse, DERIVED_TABLES
        )

    def named(self, name: str) -> DataFrame:
        """Return a table defined on this class by name, falling back to a Parquet table in the input directory."""
        if isinstance(getattr(type(self), name, None), property):
            return getattr(self, name)
        return read_input(self.spark, self.data_dir, name)

    def or_empty(self, name: str) -> DataFrame:
        """Return an input table, or an empty DataFrame if it is missing, as it may be on an initial load."""
        try:
            return getattr(self, name)
        except MissingTable:
            return empty_table(self.spark, SCHEMAS[name])

    def optional(self, *names: str) -> Tables:
        """Default the named input tables to empty if missing, including when read by downstream tables."""
        self._known |= {name: self.or_empty(name) for name in names}
        return self

    # Inputs

    epss_scores = _input_table("epss_scores")
    nvd_records = _input_table("nvd_records")
    kev_entries = _input_table("kev_entries")
    landed_files = _input_table("landed_files")
    load_log = _input_table("load_log")
    nvd_syncs = _input_table("nvd_syncs")
    advisory_docs = _input_table("advisory_docs")
    asset_registry = _input_table("asset_registry")
    requirement_files = _input_table("requirement_files")
    resolver_reports = _input_table("resolver_reports")
    open_tickets = _input_table("open_tickets")

    def landed(self, *sources: str) -> Landed:
        """Return the given sources' downloaded files, preferring the input directory's ``landing`` folder if present."""
        if landing := landing_folder(self.spark, self.data_dir):
            return LandedFolders.under(self.spark, landing, sources)
        return LandedRows(
            self.landed_files.where(f"source IN ({sql_literal_list(sources)})")
        )

    # CVE records

    @table
    def current_records(self) -> DataFrame:
        """The latest record per CVE. The warehouse table is already deduplicated; the input directory's is not."""
        is_deduplicated = self.is_stored("nvd_records")
        return (
            self.nvd_records
            if is_deduplicated
            else records.current_records(self.nvd_records)
        )

    @table
    def record_facts(self) -> DataFrame:
        """One wide row per CVE with all attributes extracted from its record."""
        return records.record_facts(self.current_records)

    def facts_of(self, cve_ids: DataFrame) -> DataFrame:
        """Return the facts for the given CVEs, parsing only their records."""
        record_versions = look_up(
            self.nvd_records, cve_ids.toDF("cve_id"), ["cve_id"], "left_semi"
        )
        return records.record_facts(records.current_records(record_versions))

    @table
    def live_facts(self) -> DataFrame:
        """Record facts, excluding rejected CVEs."""
        return records.exclude_rejected(self.record_facts)

    @table
    def cvss_scores(self) -> DataFrame:
        return records.cvss_scores(self.record_facts)

    @table
    def ssvc_assessments(self) -> DataFrame:
        return records.ssvc_assessments(self.record_facts)

    @table
    def weakness_entries(self) -> DataFrame:
        return records.weakness_entries(self.record_facts)

    @table
    def reference_entries(self) -> DataFrame:
        return records.reference_entries(self.record_facts)

    @table
    def chosen_cvss(self) -> DataFrame:
        return records.chosen_cvss(self.record_facts)

    @table
    def latest_ssvc(self) -> DataFrame:
        return records.latest_ssvc(self.record_facts)

    @table
    def cve_weaknesses(self) -> DataFrame:
        return records.cve_weaknesses(self.record_facts)

    @table
    def cve_products(self) -> DataFrame:
        return records.cve_products(self.record_facts)

    @table
    def cve_reference_flags(self) -> DataFrame:
        return records.cve_reference_flags(self.record_facts)

    # EPSS scores

    @table
    def score_days(self) -> DataFrame:
        """The latest load per score date. A warehouse supplies this from metadata to avoid scanning the history."""
        return history.score_days(self.epss_scores)

    @table
    def epss_history(self) -> DataFrame:
        is_deduplicated = self.is_stored("epss_scores")
        return (
            self.epss_scores
            if is_deduplicated
            else history.get_current_scores(self.epss_scores, self.score_days)
        )

    @table
    def latest_scores(self) -> DataFrame:
        if self._stored_scores:
            return self._stored_scores.read(
                "epss_scores", self._stored_scores.parts("epss_scores")[-1:]
            )
        return history.latest_scores(self.epss_scores, self.score_days)

    # Profile and ranking

    @table
    def cve_evidence(self) -> DataFrame:
        """The CVE profile without the EPSS join, for queries that can skip the largest table."""
        if self.is_stored("cve_profile"):
            return self.cve_profile
        stored_parents = map(self.named, filter(self.is_stored, PARENTS["cve_profile"]))
        return profile.cve_evidence(
            reduce(records.with_stored_part, stored_parents, self.record_facts),
            self.kev_entries,
        )

    @table
    def cve_profile(self) -> DataFrame:
        return profile.cve_profile(self.cve_evidence, self.latest_scores)

    def profile_of(self, cve_ids: DataFrame) -> DataFrame:
        """Return the given CVEs' profiles, parsing only their records unless all records are materialized anyway."""
        if self.is_written("record_facts") or self.is_written("cve_profile"):
            return self.cve_profile.join(cve_ids.toDF("cve_id"), "cve_id", "left_semi")
        return profile.cve_profile(
            profile.cve_evidence(self.facts_of(cve_ids), self.kev_entries),
            self.latest_scores,
        )

    @table
    def cve_priorities(self) -> DataFrame:
        return self.ranked_cves()

    def ranked_cves(self, *columns: str) -> DataFrame:
        """Recompute the ranking. If ``columns`` are given, return only those and the rank."""
        cves = self.cve_profile
        if not self.is_written("cve_profile"):
            # A sort reads its input twice, first to sample it. Shuffle beforehand so records are parsed only once.
            cves = cves.hint("rebalance", "cve_id")
        return priorities.cve_priorities(cves, self.settings, columns)

    @table
    def recent_kev(self) -> DataFrame:
        return priorities.rank_exploited_by_recency(
            self.profile_of(priorities.get_recent_kev_additions(self.kev_entries))
        )

    @table
    def status(self) -> DataFrame:
        return reports.warehouse_status(
            self.record_facts,
            self.score_days,
            self.kev_entries,
            self.load_log,
            self.or_empty("nvd_syncs"),
        )

    # Backtest

    @table
    def decision_days(self) -> DataFrame:
        """The score dates used as backtest decision dates."""
        if self.is_stored("backtest_dates"):
            return self.score_days.join(
                self.backtest_dates.toDF("score_date", "window_end"), "score_date"
            )
        return backtest.decision_days(self.score_days, self.kev_entries, self.settings)

    @table
    def backtest_dates(self) -> DataFrame:
        return backtest.build_outcome_windows(self.decision_days)

    @table
    def decision_scores(self) -> DataFrame:
        self.keep("decision_days")
        if not self._stored_scores:
            return backtest.decision_scores(
                history.get_current_scores_pruned(self.epss_scores, self.decision_days)
            )
        partition_dates = [
            row.score_date.isoformat() for row in self.decision_days.collect()
        ]
        return backtest.decision_scores(
            self._stored_scores.read("epss_scores", partition_dates)
        )

    @table
    def cve_timelines(self) -> DataFrame:
        """The evidence for each CVE and when it became available."""
        return backtest.cve_timelines(self.cve_evidence)

    @table
    def aged_candidates(self) -> DataFrame:
        """The shared join of score history to CVEs. Materialize it with ``keep`` before reading it more than once."""
        return backtest.build_candidates(*self._candidate_inputs())

    def _candidate_inputs(self) -> tuple[DataFrame, DataFrame, Settings]:
        self.keep("decision_days", "cve_timelines")
        settings = self.settings
        if self.is_stored("backtest_dates") and (
            stored_window := self.backtest_dates.first()
        ):
            settings = replace(
                settings,
                window_days=(
                    stored_window.window_end - stored_window.decision_date
                ).days,
            )
        return self.decision_scores, self.cve_timelines, settings

    @table
    def backtest_candidates(self) -> DataFrame:
        return BACKTEST_CANDIDATES.conform(self.aged_candidates)

    @table
    def backtest_ranks(self) -> DataFrame:
        """Exploited CVEs' ranks per strategy. Candidates are counted directly from the join unless materialized."""
        is_materialized = self.is_written("backtest_candidates") or self.is_written(
            "aged_candidates"
        )
        exploited = (
            None
            if is_materialized
            else backtest.build_exploited_candidates(*self._candidate_inputs())
        )
        return strategies.rank_exploited_candidates(
            self.backtest_candidates, self.settings.strategies, exploited
        )

    @table
    def backtest_coverage(self) -> DataFrame:
        return backtest.compute_coverage(
            self.backtest_ranks, self.backtest_candidates, self.settings.budgets
        )

    @table
    def backtest_by_year(self) -> DataFrame:
        return backtest.compute_coverage_by_year(
            self.backtest_ranks, self.settings.headline_budget
        )

    @table
    def backtest_by_period(self) -> DataFrame:
        return backtest.compute_coverage_by_period(
            self.backtest_ranks, self.settings.budgets, self.settings.period_split
        )

    @table
    def backtest_reach(self) -> DataFrame:
        cves = self.cve_profile if self.is_stored("cve_profile") else self.live_facts
        return backtest.classify_rankability(
            self.decision_scores, self.backtest_dates, cves, self.kev_entries
        )

    # Assets and their packages

    @table
    def registered_assets(self) -> DataFrame:
        return registry.validate_registry(self.asset_registry)

    @table
    def valid_assets(self) -> DataFrame:
        return registry.valid_assets(self.registered_assets)

    @table
    def refused_assets(self) -> DataFrame:
        return registry.get_rejected_entries(self.registered_assets)

    @table
    def requirement_lines(self) -> DataFrame:
        return requirements.requirement_lines(self.requirement_files)

    @table
    def requirement_closure(self) -> DataFrame:
        self.keep("valid_assets", "requirement_lines")
        return inventory.requirement_closure(
            self.valid_assets, self.requirement_lines, self.requirement_files
        )

    @table
    def declared_packages(self) -> DataFrame:
        """The packages declared in each asset's direct-requirement files."""
        return inventory.declared_packages(
            self.requirement_closure, self.requirement_lines
        )

    @table
    def good_reports(self) -> DataFrame:
        """The latest parseable resolver report for each valid asset."""
        return inventory.get_latest_valid_reports(
            self.resolver_reports, self.valid_assets
        )

    @table
    def scanned_assets(self) -> DataFrame:
        return inventory.scanned_assets(self.valid_assets, self.good_reports)

    @table
    def asset_scan_status(self) -> DataFrame:
        trees = inventory.validate_requirement_trees(
            self.requirement_closure, self.requirement_lines
        )
        status = inventory.scan_status(
            trees, self.valid_assets, self.resolver_reports, self.good_reports
        )
        return status.select(*inventory.STATUS_COLUMNS)

    @table
    def resolved_packages(self) -> DataFrame:
        self.keep("good_reports")
        return resolver.explode_report_packages(self.good_reports)

    @table
    def installed_versions(self) -> DataFrame:
        """The distinct package versions in the fleet."""
        return matching.installed_versions(self.resolved_packages)

    # Advisories and findings

    @table
    def advisories(self) -> DataFrame:
        return advisories.refresh_cache(read_advisories(self.advisory_docs))

    @table
    def advisory_matches(self) -> DataFrame:
        self.keep("installed_versions", "advisories")
        return matching.match_advisories(self.installed_versions, self.advisories)

    @table
    def first_fixes(self) -> DataFrame:
        return matching.with_first_fix(self.advisory_matches, self.advisories)

    @table
    def version_flaws(self) -> DataFrame:
        """The vulnerabilities in each installed version, with their fixed versions."""
        return matching.version_flaws(self.first_fixes)

    @table
    def asset_flaws(self) -> DataFrame:
        """The vulnerabilities in each asset's packages."""
        self.keep("version_flaws")
        return matching.asset_flaws(self.resolved_packages, self.version_flaws)

    @table
    def upgradable_packages(self) -> DataFrame:
        """Each asset's packages with their upgrade targets. Does not depend on requirement files."""
        if self.is_stored("asset_packages"):
            return self.asset_packages
        self.keep("version_flaws")
        return matching.with_upgrade_target(self.resolved_packages, self.version_flaws)

    @table
    def asset_packages(self) -> DataFrame:
        self.keep("version_flaws", "declared_packages")
        flagged_packages = inventory.mark_direct(
            self.upgradable_packages, self.valid_assets, self.declared_packages
        )
        return flagged_packages.select(
            "asset", "package", "version", "is_direct", "upgrade_to"
        )

    @table
    def flaw_evidence(self) -> DataFrame:
        """The decision inputs for each vulnerability described by an advisory."""
        if self.is_stored("cve_priorities"):
            cves = self.cve_priorities.join(
                self.cve_profile.select("cve_id", "kev_date_added"), "cve_id", "left"
            )
        else:
            run_concurrently(
                self.spark, lambda: self.keep("advisories"), lambda: self.latest_scores
            )
            cves = decisions.with_decision_inputs(
                self.profile_of(self.advisories.select("vuln_key"))
            )
        return findings.flaw_evidence(self.advisories, cves)

    @table
    def ranked_findings(self) -> DataFrame:
        """The ranked findings before direct dependencies are flagged."""
        if self.is_stored("asset_findings"):
            return self.asset_findings
        vulnerabilities, _ = run_concurrently(
            self.spark, lambda: self.asset_flaws, lambda: self.keep("flaw_evidence")
        )
        return findings.ranked_findings(
            vulnerabilities, self.scanned_assets, self.flaw_evidence, self.settings
        )

    @table
    def asset_findings(self) -> DataFrame:
        return findings.asset_findings(
            *self.together("ranked_findings", "asset_packages")
        )

    @table
    def asset_upgrades(self) -> DataFrame:
        return findings.asset_upgrades(
            *self.together("ranked_findings", "asset_packages")
        )

    @table
    def asset_summary(self) -> DataFrame:
        return findings.asset_summary(
            *self.together("ranked_findings", "asset_packages"), self.scanned_assets
        )

    @table
    def asset_alerts(self) -> DataFrame:
        ranked = self.ranked_findings
        return alerts.asset_alerts(
            ranked, self.scanned_assets, self.upgradable_packages, self.flaw_evidence
        )

    @table
    def ticket_actions(self) -> DataFrame:
        return alerts.ticket_actions(
            alerts.alert_messages(self.asset_alerts), self.open_tickets
        )
