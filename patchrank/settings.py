"""Organisation-level settings for asset exposure, mission impact and backtesting."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from patchrank.operators.strategies import STRATEGIES, Strategy
from patchrank.sources.decision_tables import (
    DEADLINES,
    EXPOSURES,
    MISSION_IMPACTS,
    SSVC,
    DecisionTable,
)

_REPORT_BUDGETS = (100, 500, 1000, 5000, 10000)


@dataclass(frozen=True)
class Settings:
    """Build parameters, validated on construction so that invalid values fail fast."""

    mission_impact: str = "medium"
    publicly_exposed: str = "yes"
    decisions: DecisionTable = SSVC
    deadlines: DecisionTable = DEADLINES
    backtest_start: date = date(2022, 1, 1)
    window_days: int = 30
    period_split: date = date(2025, 1, 1)
    budgets: tuple[int, ...] = (100, 250, 500, 1000, 2500, 5000, 10000, 25000, 50000)
    headline_budget: int = 1000
    strategies: tuple[Strategy, ...] = STRATEGIES
    periods_compared_at: int | None = None

    def __post_init__(self) -> None:
        if self.mission_impact not in MISSION_IMPACTS:
            raise ValueError(
                f"mission impact must be one of {MISSION_IMPACTS}, not {self.mission_impact!r}"
            )
        if self.publicly_exposed not in EXPOSURES:
            raise ValueError(
                f"public exposure must be one of {EXPOSURES}, not {self.publicly_exposed!r}"
            )
        if self.window_days < 1:
            raise ValueError("the outcome window must be at least one day")
        if (
            not self.budgets
            or min(self.budgets) < 1
            or len(set(self.budgets)) < len(self.budgets)
        ):
            raise ValueError("budgets must be distinct positive numbers")
        if not self.strategies or len(
            {strategy.name for strategy in self.strategies}
        ) < len(self.strategies):
            raise ValueError("strategies must have distinct names")

    @property
    def report_budgets(self) -> tuple[int, ...]:
        """The budgets shown as report columns: the defaults if all are in ``budgets``, otherwise ``budgets``."""
        return (
            _REPORT_BUDGETS
            if set(_REPORT_BUDGETS) <= set(self.budgets)
            else self.budgets
        )

    @property
    def period_budget(self) -> int:
        """The budget used to compare periods. Defaults to the one closest to ``headline_budget``."""
        return self.periods_compared_at or min(
            self.budgets, key=lambda budget: abs(budget - self.headline_budget)
        )
