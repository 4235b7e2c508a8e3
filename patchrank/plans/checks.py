"""Data quality checks that a build must pass before it is published."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from patchrank.functions.expressions import sql_literal
from patchrank.operators import quality
from patchrank.operators.quality import Rule, accepted, between, not_null
from patchrank.operators.relational import union_all
from patchrank.plans.tables import Tables
from patchrank.schemas import CONTRACTS, TableContract
from patchrank.session import run_concurrently
from patchrank.sources.decision_tables import (
    AUTOMATABLE,
    EXPLOITATIONS,
    TECHNICAL_IMPACTS,
)

# Accepted values as documented upstream. If a new value appears, review the rules that depend on them.
STATUSES = (
    "Received",
    "Awaiting Analysis",
    "Undergoing Analysis",
    "Analyzed",
    "Modified",
    "Deferred",
    "Rejected",
)
COLUMN_RULES: Mapping[str, Sequence[Rule]] = {
    "kev_entries": [accepted("known_ransomware_use", ("Known", "Unknown"))],
    "epss_history": [between("epss", 0, 1), between("percentile", 0, 1)],
    "record_facts": [accepted("vuln_status", STATUSES)],
    "cvss_scores": [
        accepted("cvss_version", ("2.0", "3.0", "3.1", "4.0")),
        not_null("cvss_version"),
        accepted("source_type", ("Primary", "Secondary")),
        between("base_score", 0, 10),
        not_null("base_score"),
        accepted("base_severity", ("NONE", "LOW", "MEDIUM", "HIGH", "CRITICAL")),
    ],
    "ssvc_assessments": [
        accepted("exploitation", EXPLOITATIONS),
        accepted("automatable", AUTOMATABLE),
        accepted("technical_impact", TECHNICAL_IMPACTS),
    ],
    "weakness_entries": [not_null("cwe_id")],
    "reference_entries": [not_null("url")],
}

RAW_KEYS: Mapping[str, Sequence[str]] = {
    "nvd_records": ["cve_id"],
    "kev_entries": ["cve_id"],
    "epss_scores": ["score_date", "cve_id"],
    "advisory_docs": ["osv_id"],
    "requirement_files": ["asset", "file"],
    "open_tickets": ["number"],
}

# Assets and advisories are rewritten only when they change, so freshness checks do not apply to them.
DAILY_TABLES = ("kev_entries", "epss_scores", "nvd_records")

RESULT_SCHEMA = "check_name STRING, subject STRING, violations BIGINT"


class CheckResult(NamedTuple):
    """The violation count for one check and subject, such as a rule or a strategy."""

    check_name: str
    subject: str
    violations: int

    def describe(self) -> str:
        return f"{self.check_name} ({self.subject}): {self.violations} violations"


def unique_keys(
    tables: Tables, keys: Mapping[str, Sequence[str]] = RAW_KEYS
) -> DataFrame:
    """Find duplicate keys, given a mapping of table names to key columns."""
    return union_all(
        _with_table_name(name, quality.find_duplicate_keys(tables.named(name), key))
        for name, key in keys.items()
    )


def column_rules(
    tables: Tables, extra_rules: Mapping[str, Sequence[Rule]] | None = None
) -> DataFrame:
    """Count violations of the default column rules and any ``extra_rules``, which are keyed by table name."""
    extra_rules = extra_rules or {}
    rules = {
        name: [*COLUMN_RULES.get(name, ()), *extra_rules.get(name, ())]
        for name in {**COLUMN_RULES, **extra_rules}
    }
    return union_all(
        quality.count_violations(tables.named(name), rules[name]) for name in rules
    )


def output_contracts(
    tables: Tables, contracts: Sequence[TableContract] = CONTRACTS
) -> DataFrame:
    """Return violations of the main output tables' schema, not-null and key constraints."""
    return union_all(
        run_concurrently(
            tables.spark,
            *(partial(_check_contract, tables, contract) for contract in contracts),
        )
    )


def check_kev_in_profile(tables: Tables) -> DataFrame:
    """Return the KEV-listed CVEs that are missing from ``cve_profile``."""
    return quality.kev_missing_from_profile(
        tables.kev_entries, tables.cve_profile, tables.record_facts
    )


def check_ranking_row_count(tables: Tables) -> DataFrame:
    """Return a row if ``cve_priorities`` and ``cve_profile`` have different row counts."""
    return quality.check_row_count(tables.cve_priorities, tables.cve_profile.count())


def backtest_invariants(tables: Tables) -> DataFrame:
    """Check that the backtest tables are consistent with each other, per strategy."""
    strategy_names = [strategy.name for strategy in tables.settings.strategies]
    return quality.backtest_invariants(
        tables.backtest_ranks,
        tables.backtest_reach,
        tables.backtest_coverage,
        strategy_names,
    )


def check_source_freshness(
    tables: Tables, check_times: Sequence[datetime]
) -> DataFrame:
    """Check the freshness of each daily source. This check only warns and does not block publishing."""
    return union_all(
        _with_table_name(
            name, quality.check_freshness(tables.or_empty(name), check_times)
        )
        for name in DAILY_TABLES
    )


def run_checks(
    tables: Tables,
    built_tables: Collection[str],
    extra_rules: Mapping[str, Sequence[Rule]] | None = None,
) -> list[CheckResult]:
    """Run all blocking checks on the sources and on ``built_tables``, and return the results."""
    profile_exprs = ("'cve_profile'", "count(*)")
    checks = {
        "column_rules": lambda: column_rules(tables, extra_rules).select(
            "rule_name", "violations"
        )
    }
    if "cve_profile" in built_tables:
        checks["kev_in_profile"] = lambda: check_kev_in_profile(tables).selectExpr(
            *profile_exprs
        )
        checks["severity_labels"] = lambda: quality.find_severity_mismatches(
            tables.cve_profile
        ).selectExpr(*profile_exprs)
    if contracts := [
        contract for contract in CONTRACTS if contract.name in built_tables
    ]:
        contract_exprs = ("table_name || ' ' || rule_name", "violations")
        checks["output_contracts"] = lambda: output_contracts(
            tables, contracts
        ).selectExpr(*contract_exprs)
    if "cve_priorities" in built_tables:
        checks["row_count"] = lambda: check_ranking_row_count(tables).selectExpr(
            "'cve_priorities'", "count(*)"
        )
    if "backtest_ranks" in built_tables:
        checks["backtest_invariants"] = lambda: backtest_invariants(tables).selectExpr(
            "strategy", "int(NOT passed)"
        )

    def run_check(name: str) -> list[CheckResult]:
        return [
            CheckResult(name, subject, violations)
            for subject, violations in checks[name]().collect()
        ]

    return list(
        chain.from_iterable(
            run_concurrently(
                tables.spark, *(partial(run_check, name) for name in checks)
            )
        )
    )


def _check_contract(tables: Tables, contract: TableContract) -> DataFrame:
    return quality.contract_violations(tables.named(contract.name), contract)


def _with_table_name(name: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(f"{sql_literal(name)} AS table_name", "*")
