"""Train the challenger models and store each with its evaluation against the rule-based baselines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from patchrank.functions.expressions import sql_literal
from patchrank.operators import backtest, learning, strategies
from patchrank.operators.relational import union_all
from patchrank.plans.tables import Tables
from patchrank.session import run_concurrently
from patchrank.sources.scratch import materialize
from patchrank.sources.warehouse import Warehouse

SSVC_MODEL = "models/ssvc_rule_exceptions"
SSVC_ACCURACY = "models/ssvc_accuracy"
EXPLOIT_MODEL = "models/exploit_weights"
EXPLOIT_COVERAGE = "models/exploit_coverage"


def train_ssvc_inputs(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """Learn exceptions to the CVSS vector rule for automatability and impact, and return predictions for every CVE."""
    examples = materialize(
        learning.ssvc_examples(tables.live_facts, tables.settings.period_split)
    )
    with warehouse.change() as txn:
        model = txn.replace(SSVC_MODEL, learning.learn_rule_exceptions(examples))
        predictions = materialize(learning.predict_ssvc(examples, model))
        txn.replace(SSVC_ACCURACY, learning.ssvc_accuracy(predictions))
    return predictions


def train_exploit_ranking(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """Train on dates whose outcome window closed by the split date, then rank candidates from the split date onward."""
    settings = tables.settings
    tables.keep("aged_candidates")
    candidates = tables.aged_candidates
    last_training_date = settings.period_split - timedelta(days=settings.window_days)
    test_candidates = candidates.where(
        f"decision_date >= {sql_literal(settings.period_split)}"
    )

    with warehouse.change() as txn:

        def train_and_rank() -> DataFrame:
            model = learning.learn_exploit_model(
                candidates.where(f"decision_date <= {sql_literal(last_training_date)}")
            )
            return learning.predict_exploitation(
                test_candidates, txn.replace(EXPLOIT_MODEL, model)
            )

        model_ranks, baseline_ranks = run_concurrently(
            warehouse.spark,
            train_and_rank,
            lambda: strategies.rank_exploited_candidates(
                test_candidates, settings.strategies
            ),
        )
        ranks = union_all(
            [
                baseline_ranks,
                model_ranks.where("exploited").selectExpr(
                    "'learned' AS strategy", "rank"
                ),
            ]
        )
        txn.replace(
            EXPLOIT_COVERAGE,
            backtest.compute_coverage(ranks, test_candidates, settings.budgets),
        )
    return model_ranks
