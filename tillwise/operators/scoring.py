"""Score KPIs against their targets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import target_status
from tillwise.settings import KPIS, PERIODS, Targets


@dataclass(frozen=True)
class Score:
    """Column expressions that score one KPI and period in the output of ``kpis.pivot_kpis``."""

    period: str
    kpi: str
    value: Column
    target: Column
    status: Column


def scores(targets: Targets, periods: Sequence[str] = PERIODS) -> list[Score]:
    """Build a ``Score`` for each period and KPI, in report display order."""

    def build_score(period: str, kpi: str) -> Score:
        value = F.col(f"{kpi}_{period}").cast("double")
        target = F.lit(targets.of(period, kpi))
        return Score(period, kpi, value, target, target_status(value, target))

    return [build_score(period, kpi) for period in periods for kpi in KPIS]


def unpivot_kpis(
    pivoted: DataFrame, id_cols: Sequence[str], targets: Targets
) -> DataFrame:
    """Unpivot each row into six, one per period and KPI, with its value, target and status."""
    score_structs = [
        F.struct(
            F.lit(score.period).alias("period"),
            F.lit(score.kpi).alias("kpi"),
            F.lit(KPIS.index(score.kpi) + 1).alias("kpi_order"),
            score.value.alias("value"),
            score.target.alias("target"),
            score.status.alias("status"),
        )
        for score in scores(targets)
    ]
    return pivoted.select(*id_cols, F.inline(F.array(*score_structs)))
