"""Queries that evaluate the ranking by replaying historical monthly decisions under several strategies."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from patchrank.operators import backtest
from patchrank.operators.carry_over import simulate_carry_over
from patchrank.plans import publish, train
from patchrank.plans.build import write_backtest
from patchrank.plans.tables import Tables
from patchrank.settings import Settings
from patchrank.sources.warehouse import Warehouse


def backtest_dates(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the monthly decision dates with a complete outcome window."""
    return Tables(spark, data_dir, settings).backtest_dates


def backtest_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return a point-in-time view of the open CVEs on each decision date, labelled with the exploitation outcome."""
    return Tables(spark, data_dir, settings).backtest_candidates


def backtest_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the rank of every subsequently exploited CVE under each of ``settings.strategies``."""
    return Tables(spark, data_dir, settings).backtest_ranks


def backtest_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run, validate and write the backtest, and return coverage of exploited CVEs by strategy and budget."""
    return write_backtest(
        Warehouse(spark, out_dir), data_dir, settings
    ).backtest_coverage


def backtest_by_year(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each strategy's coverage by year at the headline budget."""
    return Tables(spark, data_dir, settings).backtest_by_year


def backtest_by_period(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each strategy's coverage before and after the split date."""
    return Tables(spark, data_dir, settings).backtest_by_period


def backtest_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the formatted backtest report and return each strategy's coverage by budget and period."""
    tables = Tables(spark, data_dir, settings).sharing(
        "backtest_candidates", "backtest_ranks"
    )
    with Warehouse(spark, out_dir).change() as txn:
        return publish.stage_backtest_report(txn, tables)


def backtest_reach(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Classify each CVE exploited in an outcome window as rankable by a monthly cycle, or give the reason it was not."""
    return Tables(spark, data_dir, settings).backtest_reach


def reach_summary(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Summarize how many exploited CVEs a monthly patching cycle could not have ranked."""
    return backtest.reach_summary(Tables(spark, data_dir, settings).backtest_reach)


def backtest_decision_yield(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the exploitation yield by decision and deadline, showing which produce false positives."""
    return backtest.compute_decision_yield(
        Tables(spark, data_dir, settings).backtest_candidates
    )


def backtest_carry_over(
    spark: SparkSession,
    data_dir: str,
    budget: int = 100,
    strategies: Collection[str] = ("priority", "epss", "cvss"),
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the backtest with patches carried over, so each month's budget goes only to unpatched CVEs."""
    strategies_by_name = {strategy.name: strategy for strategy in settings.strategies}
    selected_strategies = [strategies_by_name[name] for name in strategies]
    tables = Tables(spark, data_dir, settings).sharing("backtest_candidates")
    return simulate_carry_over(tables.backtest_candidates, selected_strategies, budget)


def learned_exploit_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rank test-period candidates with a model trained on earlier dates, and store the model and its coverage."""
    return train.train_exploit_ranking(
        Warehouse(spark, out_dir), Tables(spark, data_dir, settings)
    )
