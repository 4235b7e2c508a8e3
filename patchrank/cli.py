"""Command-line interface: ``python -m patchrank <command> --warehouse DIR [--input DIR] ...``.

Exits with status 1 if a source is failing or a data quality check failed, but only after all other work completes. A
rejected batch no longer counts as a failure once a later fetch from the same source has been accepted.
"""

from __future__ import annotations

import inspect
import sys
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from patchrank.operators import findings, gates, history, loads, priorities
from patchrank.plans import (
    bootstrap,
    build,
    checks,
    ingest,
    ledger,
    load_epss,
    load_nvd,
    publish,
    scan,
    site,
    train,
)
from patchrank.plans.operate import operate
from patchrank.plans.selection import DERIVED_TABLES, LAYERS
from patchrank.plans.tables import Tables
from patchrank.queries import get_queries
from patchrank.session import build_session
from patchrank.settings import Settings
from patchrank.sources.decision_tables import (
    DEADLINES,
    EXPOSURES,
    MISSION_IMPACTS,
    SSVC,
)
from patchrank.sources.inputs import MissingTable
from patchrank.sources.scratch import materialize, temporary_tables
from patchrank.sources.warehouse import Change, Warehouse
from patchrank.streaming.dependencies import stream_exploited_dependencies
from patchrank.streaming.increments import StreamOptions
from patchrank.streaming.records import stream_records
from patchrank.streaming.scores import stream_scores
from patchrank.streaming.warnings import get_ranked_warnings, stream_warnings

# A command returns its error messages, if any.
Command = Callable[[Warehouse, Namespace], list[str] | None]

STREAMS = {
    "records": stream_records,
    "scores": stream_scores,
    "dependencies": stream_exploited_dependencies,
    "warnings": stream_warnings,
}
MODEL_TRAINERS = {
    "ssvc": (train.train_ssvc_inputs, train.SSVC_ACCURACY),
    "exploit": (train.train_exploit_ranking, train.EXPLOIT_COVERAGE),
}
_QUERY_OPTIONS = {"now", "min_score_rows"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    try:
        with temporary_tables(spark):
            failures = args.command(Warehouse(spark, args.warehouse), args) or []
    except (MissingTable, ValueError) as error:
        failures = [str(error)]
    for failure in failures:
        print(f"failed: {failure}", file=sys.stderr)
    return 1 if failures else 0


def run_daily(warehouse: Warehouse, args: Namespace) -> list[str]:
    """Ingest landed files, rebuild and validate every table, and publish."""
    options = (
        _build_settings(warehouse, args),
        args.min_score_rows,
        _build_feed_options(args),
        args.out,
        args.carry_tickets,
    )
    run = operate(warehouse, args.input, args.now, *options).day
    failures = _describe_load_failures(run.outcomes) + _describe_build_failures(
        run.build
    )
    return failures + (
        run_site(warehouse, args) if args.site and run.build.passed else []
    )


def run_bootstrap(warehouse: Warehouse, args: Namespace) -> list[str]:
    """Build a warehouse from the landed files alone, and show the status after each step."""
    options = (
        _build_settings(warehouse, args),
        args.min_score_rows,
        _build_feed_options(args),
    )
    steps_df = materialize(
        bootstrap.bootstrap(
            warehouse, args.input, args.now, args.out, args.input, *options
        )
    )
    _show(steps_df.drop("top_cves").orderBy("step"), args)
    return [
        f"step {row.step_name}"
        for row in sorted(steps_df.where("outcome = 'failed'").collect())
    ]


def run_ingest(warehouse: Warehouse, args: Namespace) -> list[str]:
    """Ingest one or all sources. Rejected batches are retried when their files or the minimum row count change."""
    sources = None if args.source == "all" else [args.source]
    options = args.min_score_rows, _build_feed_options(args), args.day
    return _describe_load_failures(
        ingest.ingest(warehouse, args.input, args.now, sources, *options)
    )


def run_rescan(warehouse: Warehouse, args: Namespace) -> list[str]:
    """Refresh the stored asset inventory and show added, changed and removed vulnerabilities."""
    status_df, changes_df = scan.scan_dependencies(warehouse, args.input, args.now)
    _show(changes_df.orderBy("asset", "package", "vuln_key"), args)
    failure_counts_df = status_df.where("NOT accepted").groupBy("status").count()
    return [
        f"{reason}: {asset_count} assets"
        for reason, asset_count in sorted(failure_counts_df.collect())
    ]


def run_reload(warehouse: Warehouse, args: Namespace) -> list[str]:
    """Merge selected yearly feeds, or the CVE changes since a given timestamp."""
    if args.years:
        run = load_nvd.sync(
            warehouse, args.input, args.now, load_nvd.FeedOptions(args.years)
        )
        results, failure = run.verdicts, run.problem
    else:
        results = load_nvd.load_changes(warehouse, args.input, args.now, args.since)
        failure = (
            None
            if all(result.accepted for result in results)
            else "some change pages were refused"
        )
    _show(
        ledger.as_table(warehouse.spark, results).select(
            "fetched_at", "year", "accepted", "reason"
        ),
        args,
    )
    return [failure] if failure else []


def run_backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill each month that has no EPSS scores with one landed daily snapshot."""
    months_df = load_epss.backfill_months(
        warehouse, args.input, args.since, args.now.date(), args.min_score_rows
    )
    _show(months_df.orderBy("month_start"), args)


def run_prune(warehouse: Warehouse, args: Namespace) -> None:
    """Prune EPSS history, retaining recent daily snapshots and one snapshot per month."""
    _show(
        load_epss.prune_history(warehouse, args.input, args.keep_days).orderBy(
            "score_date"
        ),
        args,
    )


def run_build(warehouse: Warehouse, args: Namespace) -> list[str]:
    """Build the derived tables and publish them if all data quality checks pass."""
    return _describe_build_failures(
        build.build(
            warehouse, args.input, _build_settings(warehouse, args), args.select
        )
    )


def run_check(warehouse: Warehouse, args: Namespace) -> list[str]:
    """Rerun data quality checks on the published tables and check source freshness."""
    tables = build.published_tables(warehouse, args.input)
    freshness_df = checks.check_source_freshness(tables, [args.now])
    _show(freshness_df, args)
    failures = [
        f"{row.table_name} has stopped loading"
        for row in freshness_df.where("status = 'error'").collect()
    ]
    return failures + [
        result.describe()
        for result in checks.run_checks(tables, warehouse.names())
        if result.violations
    ]


def run_status(warehouse: Warehouse, args: Namespace) -> None:
    """Show the warehouse status, the latest load for each source, and the status of each yearly feed."""
    tables = build.published_tables(warehouse, args.input)
    _show(tables.status, args)
    _show(loads.latest_loads(tables.load_log).orderBy("source"), args)
    feed_status_df = ledger.as_table(
        warehouse.spark, load_nvd.feed_years(warehouse).values()
    )
    _show(
        feed_status_df.select("year", "fetched_at", "accepted", "reason").orderBy(
            "year"
        ),
        args,
    )


def run_top(warehouse: Warehouse, args: Namespace) -> None:
    """Show the CVEs to patch first."""
    ranking_df = warehouse.read("cve_priorities")
    priorities.search_priorities(
        ranking_df, args.vendor, args.product, args.since, args.limit
    ).show(args.limit, False)


def run_findings(warehouse: Warehouse, args: Namespace) -> None:
    """Show the required upgrades, highest-risk asset first."""
    worklist_df = findings.build_worklist(
        warehouse.read("asset_summary"), warehouse.read("asset_upgrades"), args.asset
    )
    _show(worklist_df.orderBy("asset_position", "step"), args)
    if args.details:
        _show(
            findings.search_findings(warehouse.read("asset_findings"), args.asset), args
        )


def run_report(warehouse: Warehouse, args: Namespace) -> None:
    """Save and show backtest results by budget and by period."""
    _show(
        _publish_stage(warehouse, args, publish.stage_backtest_report).orderBy(
            "strategy"
        ),
        args,
    )
    _show(warehouse.read(publish.REACH_COUNTS), args)


def run_export(warehouse: Warehouse, args: Namespace) -> None:
    """Export the dashboard's JSON datasets."""
    with publish.create_export(warehouse, args.out) as export:
        _show(
            publish.stage_dashboard(
                export, build.published_tables(warehouse, args.input)
            ),
            args,
        )


def run_alerts(warehouse: Warehouse, args: Namespace) -> None:
    """Export the findings that require a ticket as JSON."""
    with publish.create_export(warehouse, args.out) as export:
        count = publish.stage_alerts(
            export,
            Tables(warehouse.spark).given(asset_alerts=warehouse.read("asset_alerts")),
        )
    print(count, "alerts in", export.folder.path)


def run_site(warehouse: Warehouse, args: Namespace) -> list[str]:
    """Export the JSON documents that the static site and the ticket sync fetch by name."""
    with publish.create_export(warehouse, args.site) as export:
        documents = site.stage_documents(
            export, build.published_tables(warehouse, args.input)
        )
    print(len(documents.names), "documents in", export.folder.path)
    return [documents.problem] if documents.problem else []


def run_tickets(warehouse: Warehouse, args: Namespace) -> None:
    """Queue ticket create, update and close actions."""
    if args.dry_run:
        actions_df = build.published_tables(warehouse, args.input).ticket_actions
    else:
        actions_df = _publish_stage(warehouse, args, publish.stage_ticket_actions)
    _show(actions_df.drop("body").orderBy("action", "alert_key"), args)


def run_train(warehouse: Warehouse, args: Namespace) -> None:
    """Train and save a challenger model, and compare it with the rule-based baseline."""
    train_model, comparison_table = MODEL_TRAINERS[args.model]
    train_model(
        warehouse,
        Tables.loaded(warehouse, args.input, _build_settings(warehouse, args)),
    )
    results_df = warehouse.read(comparison_table)
    _show(results_df.orderBy(results_df.columns[:2]), args)


def run_stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming query over the landing directory or an input table."""
    options = StreamOptions(args.interval, args.files_per_batch, args.reclaim)
    STREAMS[args.stream](warehouse, args.input, options).awaitTermination()


def run_warnings(warehouse: Warehouse, args: Namespace) -> None:
    """Show exploitation warnings from the stream, newest first."""
    _show(
        get_ranked_warnings(warehouse, args.input).orderBy(
            ["fetched_at", "cve_id"], ascending=[False, True]
        ),
        args,
    )


def run_query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a predefined query on the input tables and save the result as query/<name>."""
    query = get_queries()[args.name]
    kwargs = {
        name: getattr(args, name)
        for name in inspect.signature(query).parameters.keys() & _QUERY_OPTIONS
    }
    with warehouse.change() as transaction:
        _show(
            transaction.replace(
                build.UNTESTED + args.name, query(warehouse.spark, args.input, **kwargs)
            ),
            args,
        )


def run_locate(warehouse: Warehouse, args: Namespace) -> None:
    """List table names, one table's directories, or directories no longer referenced by any table."""
    if args.superseded:
        print(*warehouse.superseded(), sep="\n")
    else:
        print(
            *(warehouse.locations(args.table) if args.table else warehouse.names()),
            sep="\n",
        )


def _build_feed_options(args: Namespace) -> load_nvd.FeedOptions:
    return load_nvd.FeedOptions(full=args.full, needed_years=args.feed_years)


def _build_settings(warehouse: Warehouse, args: Namespace) -> Settings:
    spark = warehouse.spark
    return Settings(
        mission_impact=args.mission_impact,
        publicly_exposed=args.publicly_exposed,
        decisions=(
            SSVC.with_rules_from_csv(spark, args.decision_table)
            if args.decision_table
            else SSVC
        ),
        deadlines=(
            DEADLINES.with_rules_from_csv(spark, args.deadline_table)
            if args.deadline_table
            else DEADLINES
        ),
        backtest_start=args.backtest_start,
        window_days=args.window_days,
        period_split=args.period_split,
        budgets=tuple(args.budgets),
    )


def _publish_stage(
    warehouse: Warehouse, args: Namespace, stage: Callable[[Change, Tables], DataFrame]
) -> DataFrame:
    with warehouse.change() as transaction:
        return stage(transaction, build.published_tables(warehouse, args.input))


def _describe_load_failures(outcomes: Sequence[ingest.Outcome]) -> list[str]:
    print(*(outcome.describe() for outcome in outcomes), sep="\n")
    return [outcome.describe() for outcome in outcomes if outcome.is_failing]


def _describe_build_failures(result: build.Build) -> list[str]:
    print(
        f"{len(result.names)} tables",
        "published" if result.passed else "written but not published",
    )
    return [failure.describe() for failure in result.failures]


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=False)


def _parse_positive_int(text: str) -> int:
    if not text.isdigit() or int(text) == 0:
        raise ArgumentTypeError(f"{text} is not a positive whole number")
    return int(text)


def _parse_utc_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="patchrank",
        description="Decide which software vulnerabilities to patch first.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser, needs_input: bool = False
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        sub.add_argument(
            "--warehouse", required=True, metavar="DIR", help="the output folder"
        )
        sub.add_argument(
            "--input",
            required=needs_input,
            metavar="DIR",
            help="the folder of input tables",
        )
        sub.add_argument(
            "--now",
            type=_parse_utc_datetime,
            default=datetime.now(UTC).isoformat(),
            help="the time of the run",
        )
        sub.add_argument(
            "--rows",
            type=_parse_positive_int,
            default=100,
            help="how many rows of a table to print",
        )
        sub.set_defaults(command=handler)
        return sub

    min_rows_options = ArgumentParser(add_help=False)
    min_rows_options.add_argument(
        "--min-score-rows",
        type=int,
        default=gates.EPSS_MIN_ROWS,
        help="refuse smaller score days",
    )
    load_options = ArgumentParser(add_help=False, parents=[min_rows_options])
    load_options.add_argument(
        "--full",
        action="store_true",
        help="merge the yearly feeds even after a recent sync",
    )
    load_options.add_argument(
        "--feed-years",
        type=int,
        nargs="+",
        help="the years that a rebuild needs, if not all",
    )
    export_options = ArgumentParser(add_help=False)
    export_options.add_argument(
        "--out",
        metavar="DIR",
        help="the export folder; by default dashboard/ in the warehouse",
    )
    settings_options = _build_settings_parser()

    sub = add_command(
        "daily",
        run_daily,
        load_options,
        settings_options,
        export_options,
        needs_input=True,
    )
    sub.add_argument(
        "--site", metavar="DIR", help="also publish the static page's documents there"
    )
    sub.add_argument(
        "--carry-tickets",
        action="store_true",
        help="take earlier runs' ticket actions as carried out",
    )
    add_command(
        "bootstrap",
        run_bootstrap,
        load_options,
        settings_options,
        export_options,
        needs_input=True,
    )
    sub = add_command("ingest", run_ingest, load_options, needs_input=True)
    sub.add_argument(
        "source", nargs="?", default="all", choices=["all", *ingest.SOURCES]
    )
    sub.add_argument(
        "--day", type=date.fromisoformat, help="load only the scores of this day"
    )
    add_command("rescan", run_rescan, needs_input=True)
    sub = add_command(
        "reload", run_reload, needs_input=True
    ).add_mutually_exclusive_group(required=True)
    sub.add_argument("--years", type=int, nargs="+")
    sub.add_argument("--since", type=_parse_utc_datetime)
    sub = add_command("backfill", run_backfill, min_rows_options, needs_input=True)
    sub.add_argument("--since", type=date.fromisoformat, required=True)
    add_command("prune", run_prune).add_argument(
        "--keep-days", type=int, default=history.KEEP_DAYS
    )
    sub = add_command("build", run_build, settings_options)
    select_help = f"a table or a layer ({', '.join(LAYERS)}); NAME+ adds its dependants, +NAME its ancestors"
    sub.add_argument(
        "--select", nargs="+", default=DERIVED_TABLES, metavar="NAME", help=select_help
    )
    add_command("check", run_check)
    add_command("status", run_status)
    sub = add_command("top", run_top)
    sub.add_argument("--vendor")
    sub.add_argument("--product")
    sub.add_argument(
        "--since", type=date.fromisoformat, help="only CVEs published from this day"
    )
    sub.add_argument("--limit", type=_parse_positive_int, default=20)
    sub = add_command("findings", run_findings)
    sub.add_argument("--asset", help="only assets whose name contains this")
    sub.add_argument("--details", action="store_true", help="also list each finding")
    add_command("report", run_report)
    add_command("export", run_export, export_options)
    add_command("alerts", run_alerts, export_options)
    add_command("site", run_site).add_argument(
        "--out", dest="site", metavar="DIR", required=True
    )
    add_command("tickets", run_tickets, needs_input=True).add_argument(
        "--dry-run", action="store_true"
    )
    add_command("train", run_train, settings_options).add_argument(
        "model", choices=MODEL_TRAINERS
    )
    sub = add_command("stream", run_stream, needs_input=True)
    sub.add_argument("stream", choices=STREAMS)
    sub.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, take what is there and stop",
    )
    sub.add_argument("--files-per-batch", type=_parse_positive_int)
    sub.add_argument(
        "--reclaim",
        action="store_true",
        help="remove this stream's folders once they are folded",
    )
    add_command("warnings", run_warnings)
    sub = add_command("query", run_query, min_rows_options, needs_input=True)
    sub.add_argument("name", choices=get_queries(), metavar="NAME")
    sub.formatter_class = RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in get_queries().items()
    )
    sub = add_command("locate", run_locate).add_mutually_exclusive_group()
    sub.add_argument("--table")
    sub.add_argument("--superseded", action="store_true")
    return parser


def _build_settings_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--mission-impact", choices=MISSION_IMPACTS, default=Settings.mission_impact
    )
    parser.add_argument(
        "--publicly-exposed", choices=EXPOSURES, default=Settings.publicly_exposed
    )
    parser.add_argument(
        "--decision-table", metavar="CSV", help="other rules for the SSVC decision"
    )
    parser.add_argument(
        "--deadline-table", metavar="CSV", help="other rules for the deadline"
    )
    parser.add_argument(
        "--backtest-start", type=date.fromisoformat, default=Settings.backtest_start
    )
    parser.add_argument("--window-days", type=int, default=Settings.window_days)
    parser.add_argument(
        "--period-split", type=date.fromisoformat, default=Settings.period_split
    )
    parser.add_argument("--budgets", type=int, nargs="+", default=Settings.budgets)
    return parser
