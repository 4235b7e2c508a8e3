"""Public decision tables for vulnerability response (SSVC) and remediation deadlines (BOD 26-04)."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from patchrank.functions.expressions import sql_literal

EXPLOITATIONS = ("none", "poc", "active")
AUTOMATABLE = ("no", "yes")
TECHNICAL_IMPACTS = ("partial", "total")
MISSION_IMPACTS = ("low", "medium", "high")
EXPOSURES = ("yes", "no")

FORENSIC = "3 days & forensic investigation"
ON_UPGRADE = "fix on system upgrade"
DEADLINE_DAYS = {
    FORENSIC: 3,
    "3 days": 3,
    "14 days": 14,
    "60 days": 60,
    ON_UPGRADE: None,
}

# CISA's SSVC coordinator table: maps (exploitation, automatable, technical impact) to the decisions for low, medium
# and high mission impact.
_DECISIONS = {
    ("none", "no", "partial"): ("track", "track", "track"),
    ("none", "no", "total"): ("track", "track", "track*"),
    ("none", "yes", "partial"): ("track", "track", "attend"),
    ("none", "yes", "total"): ("track", "track", "attend"),
    ("poc", "no", "partial"): ("track", "track", "track*"),
    ("poc", "no", "total"): ("track", "track*", "attend"),
    ("poc", "yes", "partial"): ("track", "track", "attend"),
    ("poc", "yes", "total"): ("track", "track*", "attend"),
    ("active", "no", "partial"): ("track", "track", "attend"),
    ("active", "no", "total"): ("track", "attend", "act"),
    ("active", "yes", "partial"): ("attend", "attend", "act"),
    ("active", "yes", "total"): ("attend", "act", "act"),
}

# CISA's BOD 26-04 timelines: maps (in KEV, publicly exposed, automatable) to deadlines for partial and total impact.
_DEADLINES = {
    ("no", "no", "no"): (ON_UPGRADE, ON_UPGRADE),
    ("no", "no", "yes"): ("60 days", "60 days"),
    ("no", "yes", "no"): ("60 days", "14 days"),
    ("no", "yes", "yes"): ("14 days", "3 days"),
    ("yes", "no", "no"): ("14 days", "14 days"),
    ("yes", "no", "yes"): ("14 days", FORENSIC),
    ("yes", "yes", "no"): ("14 days", FORENSIC),
    ("yes", "yes", "yes"): ("3 days", FORENSIC),
}


@dataclass(frozen=True, eq=False)
class DecisionTable:
    """A mapping from every combination of input values to an outcome. Completeness is validated on construction."""

    inputs: dict[str, tuple[str, ...]]
    output: str
    outcomes: tuple[str, ...]
    rules: dict[tuple[str, ...], str]

    def __post_init__(self) -> None:
        if mismatched_keys := set(product(*self.inputs.values())) ^ set(self.rules):
            raise ValueError(
                f"the {self.output} table lacks or invents the keys {sorted(mismatched_keys, key=str)}"
            )
        if unknown_outcomes := set(self.rules.values()) - set(self.outcomes):
            raise ValueError(
                f"the {self.output} table has the unknown outcomes {sorted(unknown_outcomes, key=str)}"
            )

    def with_rules(self, rules_df: DataFrame) -> DecisionTable:
        """Return a copy that uses the rules in ``rules_df``, which has one column per input and one for the output."""
        rows = (
            rules_df.select(*self.inputs, self.output)
            .limit(len(self.rules) + 1)
            .collect()
        )
        rules = {tuple(row[:-1]): row[-1] for row in rows}
        if not len(rows) == len(rules) == len(self.rules):
            raise ValueError(
                f"the {self.output} table needs exactly {len(self.rules)} rows and no key twice"
            )
        return replace(self, rules=rules)

    def with_rules_from_csv(self, spark: SparkSession, path: str) -> DecisionTable:
        """Return a copy that uses the rules in a CSV file, whose header must list the inputs and then the output."""
        schema = ", ".join(f"{name} STRING" for name in (*self.inputs, self.output))
        return self.with_rules(
            spark.read.csv(
                path, schema, header=True, enforceSchema=False, mode="FAILFAST"
            )
        )

    def lookup(self, **input_exprs: str) -> str:
        """Build a nested CASE expression for the outcome, null if no rule matches. This avoids a join and its shuffle.

        Each input is read from the column of the same name unless overridden in ``input_exprs``.
        """
        input_names = list(self.inputs)

        def build_case(key: tuple[str, ...]) -> str:
            if len(key) == len(input_names):
                return sql_literal(self.rules[key])
            name = input_names[len(key)]
            cases = " ".join(
                f"WHEN {sql_literal(value)} THEN {build_case((*key, value))}"
                for value in self.inputs[name]
            )
            return f"CASE {input_exprs.get(name, name)} {cases} END"

        return build_case(())


def _expand_outcomes(
    rows: dict[tuple[str, ...], tuple[str, ...]], last_input: tuple[str, ...]
) -> dict[tuple[str, ...], str]:
    return {
        (*key, value): outcome
        for key, row in rows.items()
        for value, outcome in zip(last_input, row, strict=True)
    }


SSVC = DecisionTable(
    inputs={
        "exploitation": EXPLOITATIONS,
        "automatable": AUTOMATABLE,
        "technical_impact": TECHNICAL_IMPACTS,
        "mission_impact": MISSION_IMPACTS,
    },
    output="ssvc_decision",
    outcomes=("track", "track*", "attend", "act"),
    rules=_expand_outcomes(_DECISIONS, MISSION_IMPACTS),
)

DEADLINES = DecisionTable(
    inputs={
        "in_kev": ("no", "yes"),
        "publicly_exposed": EXPOSURES,
        "automatable": AUTOMATABLE,
        "technical_impact": TECHNICAL_IMPACTS,
    },
    output="remediation",
    outcomes=tuple(DEADLINE_DAYS),
    rules=_expand_outcomes(_DEADLINES, TECHNICAL_IMPACTS),
)
