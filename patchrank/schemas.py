"""Schema contracts that downstream consumers of the main output tables can rely on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class TableContract:
    """A table's column types, primary key and non-nullable columns."""

    name: str
    types: dict[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...]

    def misfits(self, df: DataFrame) -> list[str]:
        """Return the columns that are missing, unexpected or of the wrong type."""
        actual = dict(df.dtypes)
        return sorted(
            column
            for column in actual | self.types
            if actual.get(column) != self.types.get(column)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns without casting. A type mismatch raises ``TypeError`` before any data is read."""
        selected_df = df.selectExpr(*self.types)
        if mismatched_columns := self.misfits(selected_df):
            raise TypeError(
                f"{self.name} would change the type of {', '.join(mismatched_columns)}"
            )
        return selected_df


def _parse_column_types(ddl: str) -> dict[str, str]:
    tokens = [token.rstrip(",") for token in ddl.split()]
    return dict(zip(tokens[::2], tokens[1::2], strict=True))


CVE_PROFILE = TableContract(
    "cve_profile",
    _parse_column_types("""
        cve_id string, published timestamp_ntz, last_modified timestamp_ntz, vuln_status string, description string,
        cve_tags array<string>, cvss_score decimal(3,1), cvss_severity string, cvss_family string,
        cvss3_score decimal(3,1), cvss3_severity string, cvss3_vector string, cvss3_provider string,
        cvss3_sources_disagree boolean, cvss4_score decimal(3,1), cvss4_severity string, cvss4_vector string,
        cvss2_score decimal(3,1), cvss2_vector string, cwe_ids array<string>, vendor string, product string,
        products array<string>, in_kev boolean, kev_date_added date, kev_due_date date, kev_ransomware boolean,
        has_exploit_reference boolean, has_patch_reference boolean, ssvc_exploitation string,
        ssvc_automatable string, ssvc_technical_impact string, ssvc_assessed_at timestamp_ntz, epss double,
        epss_percentile double, epss_date date"""),
    key=("cve_id",),
    required=("cve_id", "published", "in_kev"),
)

CVE_PRIORITIES = TableContract(
    "cve_priorities",
    _parse_column_types("""
        cve_id string, priority_rank bigint, remediation string, remediation_days int,
        forensic_investigation boolean, ssvc_decision string, priority_reason string, exploitation string,
        exploitation_evidence string, automatable string, automatable_source string, technical_impact string,
        technical_impact_source string, in_kev boolean, kev_ransomware boolean, epss double, epss_percentile double,
        cvss_score decimal(3,1), cvss_severity string, cvss3_provider string, vendor string, product string,
        published timestamp_ntz"""),
    key=("cve_id",),
    required=("cve_id", "priority_rank", "remediation", "ssvc_decision"),
)

ASSET_FINDINGS = TableContract(
    "asset_findings",
    _parse_column_types("""
        priority_rank bigint, asset string, package string, version string, is_direct boolean, fixed_in string,
        vuln_id string, cve_id string, osv_ids array<string>, summary string, ssvc_decision string,
        remediation string, remediation_days int, priority_reason string, exploitation string, automatable string,
        technical_impact string, in_kev boolean, epss double, cvss_score decimal(3,1), publicly_exposed string,
        mission_impact string"""),
    key=("asset", "package", "vuln_id"),
    required=("priority_rank", "asset", "package", "ssvc_decision", "remediation"),
)

BACKTEST_CANDIDATES = TableContract(
    "backtest_candidates",
    _parse_column_types("""
        decision_date date, cve_id string, epss double, cvss_score decimal(3,1), exploitation string,
        automatable string, technical_impact string, ssvc_decision string, remediation string, kev_date_added date,
        exploited boolean"""),
    key=("decision_date", "cve_id"),
    required=("epss", "ssvc_decision"),
)

CONTRACTS = (CVE_PROFILE, CVE_PRIORITIES, ASSET_FINDINGS, BACKTEST_CANDIDATES)
