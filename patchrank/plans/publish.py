"""Stage the warehouse outputs: dashboard data, alerts, ticket actions and the backtest report.

Each staging function writes to a ``Transaction`` or an ``Export``, so a caller can defer publishing the outputs and
their upstream tables until all writes have succeeded.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from patchrank.operators import alerts, backtest, priorities, reports
from patchrank.plans.tables import Tables
from patchrank.session import run_concurrently
from patchrank.sources.exports import Export
from patchrank.sources.inputs import MissingTable, empty_table, literal_table
from patchrank.sources.warehouse import Change, Warehouse

EXPORT_FOLDER = "dashboard"
ALERTS = "alerts"
OUTBOX = "ticket_outbox"
CARRIED_TICKETS = "carried_tickets"
BUDGET_TABLE = "report/budgets"
PERIOD_TABLE = "report/periods"
REACH_COUNTS = "report/reach"

_LAST_TICKET = "last_ticket_number"

DASHBOARD: dict[str, Callable[[Tables], DataFrame]] = {
    "status": lambda tables: tables.status,
    "priorities": lambda tables: priorities.get_top_ranked(tables.cve_priorities),
    "not_yet_exploited": lambda tables: priorities.top_not_exploited(
        tables.cve_priorities
    ),
    "recent_kev": lambda tables: tables.recent_kev.orderBy("position"),
    "backtest_coverage": lambda tables: tables.backtest_coverage.orderBy(
        "strategy", "budget"
    ),
    "backtest_by_period": lambda tables: (
        tables.backtest_by_period.where(
            f"budget = {tables.settings.period_budget}"
        ).orderBy("period", "strategy")
    ),
    "backtest_reach": lambda tables: backtest.reach_summary(
        tables.backtest_reach
    ).orderBy("reach"),
    "cvss_sources": lambda tables: reports.cvss_source_shares(
        tables.cve_profile
    ).orderBy("year"),
    "assets": lambda tables: tables.asset_summary.orderBy(desc("findings"), "asset"),
    "upgrades": lambda tables: tables.asset_upgrades.orderBy("priority_rank"),
}


def create_export(warehouse: Warehouse, export_dir: str | None = None) -> Export:
    """Create an export to ``export_dir``, which defaults to the warehouse's ``dashboard`` directory."""
    return Export(warehouse.spark, export_dir or warehouse.folder / EXPORT_FOLDER)


def stage_dashboard(export: Export, tables: Tables) -> DataFrame:
    """Write each dashboard dataset as JSON Lines and return ``(dataset, records)``."""
    row_counts = run_concurrently(
        tables.spark,
        *(
            partial(_write_dataset, export, tables, *dataset)
            for dataset in DASHBOARD.items()
        ),
    )
    return literal_table(
        tables.spark,
        "dataset STRING, records BIGINT",
        zip(DASHBOARD, row_counts, strict=True),
    )


def ranked_alerts(tables: Tables) -> DataFrame:
    """Return the alerts ordered by priority rank."""
    return tables.asset_alerts.orderBy("priority_rank")


def stage_alerts(export: Export, tables: Tables) -> int:
    """Write the alerts as JSON Lines in rank order and return the row count."""
    return _write_dataset(export, tables, ALERTS, ranked_alerts)


def _write_dataset(
    export: Export, tables: Tables, name: str, define: Callable[[Tables], DataFrame]
) -> int:
    """Write a dataset, or an empty one if its source is missing, so that the rest of the dashboard still works."""
    try:
        df = define(tables)
    except MissingTable:
        df = empty_table(tables.spark, "missing STRING")
    return export.write(name, df)


def stage_ticket_actions(change: Change, tables: Tables) -> DataFrame:
    """Append ticket actions that are not yet queued to the outbox, and return all planned actions.

    An issue tracker client consumes the outbox in order of ``plan_no``, which increases monotonically.
    """
    warehouse = change.warehouse
    tables.keep("ticket_actions")
    actions = tables.ticket_actions
    new_actions = (
        alerts.filter_unqueued_actions(actions, warehouse.read(OUTBOX))
        if warehouse.has(OUTBOX)
        else actions
    )
    change.append(
        OUTBOX, new_actions.selectExpr("*", f"{warehouse.commit_no + 1}L AS plan_no")
    )
    return actions


def stage_carried_tickets(change: Change, tables: Tables) -> DataFrame:
    """Run ``stage_ticket_actions`` against the warehouse's copy of the open tickets, then apply the actions to it.

    Use this when the issue tracker is exported only once. The copy is seeded from ``open_tickets`` in the input
    directory, or starts empty if that table is missing.
    """
    warehouse = change.warehouse
    tickets = (
        warehouse.read(CARRIED_TICKETS)
        if warehouse.has(CARRIED_TICKETS)
        else tables.or_empty("open_tickets")
    )
    ticket_tables = Tables(tables.spark).given(
        asset_alerts=tables.asset_alerts, open_tickets=tickets
    )
    actions = stage_ticket_actions(change, ticket_tables)
    if not actions.isEmpty() or not warehouse.has(CARRIED_TICKETS):
        last_number = max(
            tickets.agg(F.max("number")).first()[0] or 0,
            warehouse.mark(_LAST_TICKET, 0),
        )
        change.replace(
            CARRIED_TICKETS, alerts.apply_ticket_actions(tickets, actions, last_number)
        )
        change.mark(_LAST_TICKET, last_number)
    return actions


def stage_backtest_report(change: Change, tables: Tables) -> DataFrame:
    """Write the budget, period and rankability tables, and return the first two joined on ``strategy``."""
    settings = tables.settings
    period_args = settings.period_budget, settings.period_split
    budgets, periods, _ = run_concurrently(
        tables.spark,
        lambda: change.replace(
            BUDGET_TABLE,
            backtest.pivot_coverage_by_budget(
                tables.backtest_coverage, settings.report_budgets
            ),
        ),
        lambda: change.replace(
            PERIOD_TABLE,
            backtest.pivot_coverage_by_period(tables.backtest_by_period, *period_args),
        ),
        lambda: change.replace(
            REACH_COUNTS, backtest.reach_summary(tables.backtest_reach)
        ),
    )
    return budgets.join(periods, "strategy")
