"""Select findings to alert on, render them as tickets, and reconcile them with the issue tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, expr

from patchrank.functions.expressions import sql_literal
from patchrank.functions.text import NULL_PLACEHOLDER, format_code_span
from patchrank.operators.ordering import with_rank
from patchrank.operators.relational import compute_once, latest_per_key, nth_per_key

TITLE_LIMIT = 250

# A hidden HTML comment in the ticket body links the ticket to its alert.
_MARKER_START = "<!-- alert:"
_MARKER_END = " -->"


def asset_alerts(
    findings: DataFrame, assets: DataFrame, packages: DataFrame, evidence: DataFrame
) -> DataFrame:
    """Return findings that are in KEV or have an 'act' decision, for assets with alerts enabled.

    ``alert_key`` excludes version, decision and rank, so an alert keeps its ticket when those change.
    """
    return (
        findings.where("in_kev OR ssvc_decision = 'act'")
        .join(assets.where("alerts").select("asset"), "asset", "left_semi")
        .join(packages.select("asset", "package", "upgrade_to"), ["asset", "package"])
        .join(evidence.selectExpr("vuln_key AS vuln_id", "kev_date_added"), "vuln_id")
        .selectExpr(
            "concat_ws('|', asset, package, vuln_id) AS alert_key",
            "asset",
            "package",
            "version",
            "upgrade_to",
            "fixed_in",
            "vuln_id",
            "cve_id",
            "summary",
            "in_kev",
            "kev_date_added",
            "ssvc_decision",
            "remediation",
            "remediation_days",
            "epss",
            "priority_reason",
            "priority_rank",
        )
    )


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Render each alert as a ticket title and body, escaping free text as code spans."""
    urgency = "IF(in_kev, 'Exploited', 'Act now')"
    title = f"format_string('%s: %s in %s %s (%s)', {urgency}, vuln_id, package, version, asset)"
    deadline = "coalesce('fix within ' || remediation_days || ' days', 'fix at the next upgrade')"
    body = [
        f"'Decision: ' || coalesce(ssvc_decision, '{NULL_PLACEHOLDER}') || ', ' || {deadline}",
        f"'Upgrade to: ' || {format_code_span('coalesce(upgrade_to, fixed_in)')}",
        f"'In KEV since: ' || coalesce(string(kev_date_added), '{NULL_PLACEHOLDER}')",
        f"'Why: ' || {format_code_span('priority_reason')}",
        f"'Advisory: ' || {format_code_span('summary')}",
        f"'{_MARKER_START}' || alert_key || '{_MARKER_END}'",
    ]
    return alerts.selectExpr(
        "alert_key",
        f"left({title}, {TITLE_LIMIT}) AS title",
        f"concat_ws('\\n', {', '.join(body)}) AS body",
    )


def ticket_actions(messages: DataFrame, open_tickets: DataFrame) -> DataFrame:
    """Compute the 'create', 'update' and 'close' actions that sync open tickets with the current alerts.

    Pull requests and tickets without a marker are ignored. If an alert has several tickets, the oldest is used.
    """
    marker_pattern = sql_literal(rf"{_MARKER_START}([^\n]+?){_MARKER_END}")
    keyed_tickets = compute_once(
        open_tickets.where("NOT is_pull_request"),
        alert_key=f"regexp_extract(body, {marker_pattern}, 1)",
    )
    tickets = nth_per_key(
        keyed_tickets.where("alert_key <> ''"), ["alert_key"], [asc("number")]
    )
    tickets = tickets.selectExpr(
        "alert_key", "number", "title AS open_title", "body AS open_body"
    )
    return (
        messages.join(tickets, "alert_key", "full")
        .where("title IS DISTINCT FROM open_title OR body IS DISTINCT FROM open_body")
        .selectExpr(
            "alert_key",
            "CASE WHEN number IS NULL THEN 'create' WHEN title IS NULL THEN 'close' ELSE 'update' END AS action",
            "number",
            "title",
            "body",
        )
    )


def apply_ticket_actions(
    open_tickets: DataFrame, actions: DataFrame, last_number: int
) -> DataFrame:
    """Return the open tickets after applying ``actions``. New tickets are numbered from ``last_number + 1``."""
    created = with_rank(actions.where("action = 'create'"), ["alert_key"], "place")
    upserts = actions.where("action = 'update'").select("number", "title", "body")
    upserts = upserts.union(
        created.selectExpr(f"{last_number} + place", "title", "body")
    )
    unchanged = open_tickets.join(actions, "number", "left_anti")
    return unchanged.unionByName(upserts.selectExpr("*", "false AS is_pull_request"))


def filter_unqueued_actions(actions: DataFrame, outbox: DataFrame) -> DataFrame:
    """Drop actions that duplicate the latest queued action for the same alert.

    Only the latest is compared, because an alert that recurs after being closed needs an identical 'create' again.
    """
    latest_actions = latest_per_key(outbox, ["alert_key"], ["plan_no"])
    queued = latest_actions.selectExpr(
        "alert_key AS queued_key", "struct(action, number, title, body) AS queued"
    )
    is_duplicate = expr(
        "alert_key = queued_key AND struct(action, number, title, body) = queued"
    )
    return actions.join(queued, is_duplicate, "left_anti")
