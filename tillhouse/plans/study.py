"""Campaign lift analysis: the reliable pairs with the highest and lowest lift."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, when, zeroifnull

from tillhouse.operators import lift
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


class LiftStudyResult(NamedTuple):
    """The top and bottom pairs by lift, with summary counts of data coverage."""

    extremes: DataFrame
    findings: dict[str, int]


def lift_study(
    sales: DataFrame,
    products: DataFrame,
    windows: DataFrame,
    k: int = 10,
    min_days: int = lift.MIN_DAYS,
) -> LiftStudyResult:
    """Rank the reliable pairs by lift per shopping day and report what was excluded.

    The summary counts and both rankings are derived from one materialized table of pair totals.
    """
    totals = materialize(
        lift.aggregate_pair_spend_and_active_days(sales, products, windows),
        "pair-totals",
    )
    candidates = lift.household_day_lift(totals, min_days)

    baseline_lines = zeroifnull("baseline_lines")
    campaign_lines = zeroifnull("campaign_lines")
    line_count_exprs = {
        "uncategorised_lines": when(
            isnull("category"), baseline_lines + campaign_lines
        ),
        "lines_inside_campaigns": campaign_lines,
        "lines_outside_campaigns": baseline_lines,
    }
    line_counts = totals.agg(
        *(
            zeroifnull(F.sum(expr)).alias(name)
            for name, expr in line_count_exprs.items()
        )
    )
    reliability = lift.reliability_summary(candidates, min_days)
    summary_counts = line_counts.first().asDict() | reliability.first().asDict()
    for name, count in summary_counts.items():
        log.info("lift study: %d %s", count, name.replace("_", " "))
    reliable_pairs = lift.reliable_lift(candidates, min_days)
    return LiftStudyResult(
        lift.extremes(reliable_pairs, "lift_per_day", k), summary_counts
    )
