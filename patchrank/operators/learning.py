"""Challenger models for the rule-based baselines.

Both models start from their baseline and deviate only where the training data gives strong evidence, which limits the
effect of small or imbalanced samples. Both are plain tables that can be stored, inspected and applied later.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from patchrank.functions import cvss
from patchrank.functions.expressions import columns, case_when, sql_literal, is_in
from patchrank.operators.ordering import with_group_rank
from patchrank.operators.relational import compute_once, look_up
from patchrank.operators.strategies import TIE_BREAK
from patchrank.sources.decision_tables import AUTOMATABLE, TECHNICAL_IMPACTS
from patchrank.sources.inputs import empty_table, literal_table
from patchrank.sources.scratch import materialize

# Z-score threshold: a feature overrides the rule when the rule's error rate exceeds 0.5 by this many standard errors.
_CONFIDENCE = 2.0
_FEATURE_KEY = ["input_name", "rule", "clue"]

_LOG_ODDS = "ln((epss + 1e-6) / (1 - epss + 1e-6))"
# Exploit model features. Each has low cardinality, so the grid of all combinations is bounded in size.
_EXPLOIT_FEATURES = {
    "epss_log_odds": "log_odds",
    "severity": "(coalesce(least(greatest(floor(cvss_score), 0), 10), 6) - 6) / 2D",
    "public_exploit": "double(exploitation = 'poc')",
    "active": "double(exploitation = 'active')",
    "is_automatable": "double(automatable <=> 'yes')",
    "total_impact": "double(technical_impact <=> 'total')",
    "age": "(floor(log2(age_days)) - 9) / 2D",
}
_INTERCEPT = "intercept"
_MODEL_SCHEMA = "feature STRING, weight DOUBLE"
_PRIOR_VARIANCE = 0.25


def ssvc_examples(cves: DataFrame, split_date: date) -> DataFrame:
    """Build one example per CVE with a CVSS vector: its ``subset``, features, rule predictions and coordinator labels.

    Features (``clues``) are the vector's tokens, the CWE IDs and the description's words. Labelled CVEs published
    before ``split_date`` form the training set; the remaining labelled CVEs form the test set.
    """
    is_labelled = f"{is_in('ssvc_automatable', AUTOMATABLE)} AND {is_in('ssvc_technical_impact', TECHNICAL_IMPACTS)}"
    subset = case_when(
        {
            "unlabelled": f"NOT ({is_labelled})",
            "train": f"published < {sql_literal(split_date)}",
        },
        "test",
    )
    words = rf"regexp_extract_all(lower(coalesce(description, '')), {sql_literal(r'\p{L}+')}, 0)"
    with_vector = compute_once(
        cves, vector="coalesce(cvss3_vector, cvss4_vector, cvss2_vector)"
    )
    return with_vector.where("vector IS NOT NULL").selectExpr(
        "cve_id",
        f"{subset} AS subset",
        f"array_distinct(split(vector, '/') || cwe_ids || {words}) AS clues",
        f"{cvss.derive_automatable()} AS rule_automatable",
        f"{cvss.derive_technical_impact()} AS rule_impact",
        "ssvc_automatable AS assessed_automatable",
        "ssvc_technical_impact AS assessed_impact",
    )


def learn_rule_exceptions(examples: DataFrame) -> DataFrame:
    """Find the features for which the CVSS vector rule's error rate is significantly above 50%.

    A common word can appear predictive only because it co-occurs with a predictive one. A second pass therefore
    attributes each CVE to its strongest feature alone, and a feature must remain significant on those CVEs. Both passes
    use only counts, which makes training exact and independent of partitioning.
    """

    def select_significant_features(occurrences: DataFrame) -> DataFrame:
        counts = occurrences.groupBy(*_FEATURE_KEY).agg(
            *columns("count(*) AS seen", "count_if(rule <> assessed) AS rule_wrong")
        )
        return counts.where(f"2 * rule_wrong - seen > {_CONFIDENCE} * sqrt(seen)")

    train = _unpivot_inputs(examples.where("subset = 'train'"), "rule", "assessed")
    occurrences = train.selectExpr(
        "cve_id", "input_name", "rule", "assessed", "explode(clues) AS clue"
    )
    top_features = (
        look_up(
            occurrences,
            materialize(select_significant_features(occurrences)),
            _FEATURE_KEY,
        )
        .groupBy("cve_id", "input_name", "rule", "assessed")
        .agg(
            F.expr(
                "max(struct((2 * rule_wrong - seen) / sqrt(seen), clue)).clue AS clue"
            )
        )
    )
    two_class_inputs = (
        train.groupBy("input_name")
        .agg(F.expr("min(assessed) <> max(assessed) AS varied"))
        .where("varied")
    )
    return select_significant_features(top_features).join(
        broadcast(two_class_inputs), "input_name", "left_semi"
    )


def predict_ssvc(examples: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Add ``predicted_automatable`` and ``predicted_impact``, flipping the rule's output where an exception matches."""
    overrides = (
        _unpivot_inputs(examples, "rule")
        .selectExpr("cve_id", "input_name", "rule", "explode(clues) AS clue")
        .join(exceptions, _FEATURE_KEY, "left_semi")
        .groupBy("cve_id")
        .agg(F.expr("collect_set(input_name) AS overruled"))
    )

    def prediction_expr(
        input_name: str, rule_column: str, labels: tuple[str, ...]
    ) -> str:
        opposite_label = (
            f"IF({rule_column} = '{labels[0]}', '{labels[1]}', '{labels[0]}')"
        )
        return f"IF(array_contains(overruled, '{input_name}'), {opposite_label}, {rule_column})"

    return examples.join(overrides, "cve_id", "left").selectExpr(
        "* EXCEPT (clues, overruled)",
        f"{prediction_expr('automatable', 'rule_automatable', AUTOMATABLE)} AS predicted_automatable",
        f"{prediction_expr('technical_impact', 'rule_impact', TECHNICAL_IMPACTS)} AS predicted_impact",
    )


def ssvc_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and of the CVSS vector rule on the test set."""
    test_predictions = _unpivot_inputs(
        predictions.where("subset = 'test'"), "rule", "predicted", "assessed"
    )
    return test_predictions.groupBy("input_name").agg(
        *columns(
            "count(*) AS tested",
            "avg(int(predicted = assessed)) AS model_accuracy",
            "avg(int(rule = assessed)) AS rule_accuracy",
        )
    )


def _unpivot_inputs(df: DataFrame, *prefixes: str) -> DataFrame:
    """Unpivot ``<prefix>_automatable`` and ``<prefix>_impact`` into ``<prefix>``, with one row per decision input."""
    automatable, impact = (
        ", ".join(f"{prefix}_{suffix}" for prefix in prefixes)
        for suffix in ("automatable", "impact")
    )
    stack_expr = f"stack(2, 'automatable', {automatable}, 'technical_impact', {impact})"
    return df.selectExpr("*", f"{stack_expr} AS (input_name, {', '.join(prefixes)})")


def learn_exploit_model(candidates: DataFrame) -> DataFrame:
    """Fit a logistic correction to the EPSS log-odds. Return ``(feature, weight)``, or no rows if a class is missing.

    Candidates are scanned once and aggregated to counts per feature combination. The model is fitted on those counts in
    a fixed order, so training is deterministic and the cost per iteration does not grow with the input.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    spark = candidates.sparkSession
    features = candidates.selectExpr(
        "*", f"rint({_LOG_ODDS} * 4) / 4 AS log_odds"
    ).selectExpr(
        "exploited", *(f"{expr} AS {name}" for name, expr in _EXPLOIT_FEATURES.items())
    )
    grid = features.groupBy(*_EXPLOIT_FEATURES).agg(
        *columns("count(*) AS seen", "count_if(exploited) AS exploited")
    )
    grid = materialize(grid.repartition(1).sortWithinPartitions(*_EXPLOIT_FEATURES))
    total_count, exploited_count = grid.selectExpr(
        "sum(seen)", "sum(exploited)"
    ).first()
    if not exploited_count or exploited_count == total_count:
        return empty_table(spark, _MODEL_SCHEMA)

    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="share",
        weightCol="seen",
        offsetCol="epss_log_odds",
        regParam=1
        / (_PRIOR_VARIANCE * exploited_count * (1 - exploited_count / total_count)),
        tol=1e-4,
    )
    assembler = VectorAssembler(inputCols=list(_EXPLOIT_FEATURES), outputCol="features")
    model = regression.fit(
        assembler.transform(grid.selectExpr("*", "exploited / seen AS share"))
    )
    weights = dict(zip(_EXPLOIT_FEATURES, model.coefficients.tolist(), strict=True)) | {
        _INTERCEPT: model.intercept
    }
    return literal_table(
        spark,
        _MODEL_SCHEMA,
        ((name, round(weight, 6)) for name, weight in weights.items()),
    )


def predict_exploitation(candidates: DataFrame, model: DataFrame) -> DataFrame:
    """Return each candidate's ``probability`` and ``rank`` per decision date. An empty model falls back to EPSS."""
    weights = dict(model.collect())
    terms = _EXPLOIT_FEATURES | {_INTERCEPT: "1"}
    correction = " + ".join(
        f"{sql_literal(weights[name])} * {terms[name]}" for name in sorted(weights)
    )
    probability = f"1 / (1 + exp(-(log_odds + {correction})))" if weights else "epss"
    scored = candidates.selectExpr("*", f"{_LOG_ODDS} AS log_odds").selectExpr(
        "decision_date",
        "cve_id",
        "exploited",
        f"{probability} AS probability",
        f"{TIE_BREAK} AS tie_break",
    )
    return with_group_rank(
        scored, ["decision_date"], [desc("probability"), "tie_break"], "rank"
    ).drop("tie_break")
