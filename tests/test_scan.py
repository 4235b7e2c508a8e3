from patchrank.operators import matching
from patchrank.sources import advisories, resolver
from patchrank.sources.scratch import materialize
from tests.support.builders import at
from tests.support.plans import get_query_plan
from tests.support.tables import values


def test_asset_packages_are_not_broadcast_when_reports_are_highly_compressed(spark):
    entry_expr = "named_struct('package', 'p' || n, 'version', '1', 'requested', true)"
    array_expr = f"transform(sequence(1, 200), n -> {entry_expr}) AS packages"
    reports_df = materialize(
        spark.range(100, numPartitions=1).selectExpr(
            "id AS asset", "0 AS scanned_at", array_expr
        )
    )
    vuln_exprs = (
        "uuid() AS vuln_key",
        "array('GHSA-1') AS osv_ids",
        "struct('2' AS normal) AS fix",
    )
    vulns_df = materialize(
        spark.range(5000).selectExpr(
            "'p' || id AS package", "'1' AS version", *vuln_exprs
        )
    )
    findings_df = matching.asset_flaws(
        resolver.explode_report_packages(reports_df), vulns_df
    )
    assert "BuildLeft" not in get_query_plan(findings_df)
    assert findings_df.count() == 100 * 200
