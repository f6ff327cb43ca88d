"""Least-squares estimates of promotion effects, one fit per department or category.

A group's observations are never collected into a single task. Each fit is solved from sufficient
statistics that Spark aggregates across the cluster.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    covar_pop,
    expr,
    log,
    struct,
    var_pop,
)

from tillhouse.functions.days import CALENDAR_DAYS, is_in_calendar, day_to_week
from tillhouse.functions.money import CENTS_PER_UNIT
from tillhouse.functions.shipping import register_pickle_by_value
from tillhouse.operators.catalogue import inner_join_product_labels, sum_weighted_cents
from tillhouse.operators.exposure import flag_daily_totals
from tillhouse.reports.placements import CHANNELS, aggregate_store_week_sales

register_pickle_by_value(__name__)

# Variable order in the seasonal model: one indicator per week, then the campaign flag, then spend.
_NUM_WEEKS = math.ceil(CALENDAR_DAYS / 7)
_FLAG, _SPEND = _NUM_WEEKS, _NUM_WEEKS + 1
_NUM_VARIABLES = _NUM_WEEKS + 2
_COUNT_COLUMNS = ("observations", "campaign_observations", "household_count")


def _compute_within_household_sums(histories: pa.ListArray) -> np.ndarray:
    """Return the ``_COUNT_COLUMNS`` values, followed by the household-demeaned cross products."""
    household_idx = pc.list_parent_indices(histories).to_numpy()
    week, exposed, spend = (
        column.to_numpy() for column in histories.flatten().flatten()
    )
    flag_and_spend = np.column_stack([exposed, spend])

    cross_products = np.zeros((_NUM_VARIABLES, _NUM_VARIABLES))
    cross_products[:_NUM_WEEKS, :_NUM_WEEKS] = np.diag(
        np.bincount(week, minlength=_NUM_WEEKS)
    )
    cross_products[_FLAG:, _FLAG:] = flag_and_spend.T @ flag_and_spend
    totals = np.zeros((len(histories), _NUM_VARIABLES))
    np.add.at(totals, (household_idx, week), 1)
    for variable, values in ((_FLAG, exposed), (_SPEND, spend)):
        weekly_sums = np.bincount(week, values, _NUM_WEEKS)
        cross_products[:_NUM_WEEKS, variable] = cross_products[
            variable, :_NUM_WEEKS
        ] = weekly_sums
        totals[:, variable] = np.bincount(household_idx, values)
    cross_products -= totals.T @ (totals / np.bincount(household_idx)[:, None])
    return np.concatenate(
        [[len(week), exposed.sum(), len(histories)], cross_products.ravel()]
    )


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for department in batch["department"].unique():
            department_rows = batch.filter(pc.equal(batch["department"], department))
            sums = _compute_within_household_sums(department_rows["history"])
            (cells,) = sums.nonzero()
            departments = pa.repeat(department, len(cells))
            yield pa.record_batch(
                {"department": departments, "cell": cells, "sum": sums[cells]}
            )


def _solve_department(cells: pa.Table) -> pa.Table:
    """Partial out the week effects, then regress residual spend on the residual campaign flag."""
    sums = np.zeros(len(_COUNT_COLUMNS) + _NUM_VARIABLES**2)
    sums[cells["cell"].to_numpy()] = cells["sum"].to_numpy()
    counts = {name: round(count) for name, count in zip(_COUNT_COLUMNS, sums)}
    cross_products = sums[len(_COUNT_COLUMNS) :].reshape(_NUM_VARIABLES, _NUM_VARIABLES)

    tolerance = max(1e-7, 1e-13 * counts["observations"])
    eigenvalues, eigenvectors = np.linalg.eigh(cross_products[:_NUM_WEEKS, :_NUM_WEEKS])
    is_nonzero = eigenvalues > tolerance
    projection = (
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    ).T @ cross_products[:_NUM_WEEKS, _FLAG:]
    flag_variation, covariation = (
        cross_products[_FLAG:, _FLAG:] - projection.T @ projection
    )[0]
    lift = covariation / flag_variation if flag_variation > tolerance else None
    return pa.table(
        {
            "department": cells["department"][:1],
            **{name: [count] for name, count in counts.items()},
            "adjusted_lift": pa.array([lift], pa.float64()),
        }
    )


def season_adjusted_lift(
    sales: DataFrame,
    products: DataFrame,
    windows: DataFrame,
    min_observations: int = 100,
) -> DataFrame:
    """Estimate each department's lift in spend per purchase day, net of household and week effects.

    The lift is the exact coefficient of the campaign flag in a regression with household and week
    fixed effects. Household effects are removed by demeaning within each household, whose history
    holds at most one entry per calendar day. This leaves a linear system sized by the number of
    calendar weeks. The lift is null if the flag is collinear with the fixed effects. A department
    needs at least ``min_observations`` both inside and outside campaigns.
    """
    labelled_products_df = products.filter("department IS NOT NULL")
    observations_df = (
        inner_join_product_labels(
            sales.filter(is_in_calendar("day")), labelled_products_df, "department"
        )
        .groupBy("department", "household_key", "day")
        .agg((sum_weighted_cents("sales_value") / CENTS_PER_UNIT).alias("spend"))
    )
    history_entry = struct(
        (day_to_week(col("day")) - 1).alias("week"), "in_campaign", "spend"
    )
    counts_schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    min_group_size = expr(
        "least(campaign_observations, observations - campaign_observations)"
    )
    return (
        flag_daily_totals(observations_df, windows)
        .groupBy("department", "household_key")
        .agg(collect_list(history_entry).alias("history"))
        .sortWithinPartitions("department")
        .mapInArrow(_sum_batches, "department string, cell bigint, sum double")
        .groupBy("department", "cell")
        .agg(F.sum("sum").alias("sum"))
        .groupBy("department")
        .applyInArrow(
            _solve_department,
            f"department string, {counts_schema}, adjusted_lift double",
        )
        .filter(min_group_size >= min_observations)
    )


def promotion_response_model(
    sales: DataFrame,
    placements: DataFrame,
    products: DataFrame,
    min_observations: int = 30,
) -> DataFrame:
    """Estimate display and mailer effects on log units sold per store-week, for each category.

    An effect of 0.1 means about 10% more units. Only store-weeks with positive units are included.
    A category needs at least ``min_observations`` of them, and at least three of the four flag
    combinations; otherwise the two effects are not separately identifiable.
    """
    weekly_sales_df = aggregate_store_week_sales(sales, placements).filter("units > 0")
    known_products_df = products.filter("is_unknown_product = 0")
    observations_df = inner_join_product_labels(
        weekly_sales_df, known_products_df, "category"
    ).withColumn("response", log("units"))
    moments_df = observations_df.groupBy("category").agg(
        F.count("*").alias("observations"),
        expr(
            "bit_count(bit_or(shiftleft(1, 2 * on_display + in_mailer))) AS combinations"
        ),
        *(avg(variable).alias(variable) for variable in (*CHANNELS, "response")),
        var_pop("on_display").alias("dd"),
        var_pop("in_mailer").alias("mm"),
        covar_pop("on_display", "in_mailer").alias("dm"),
        covar_pop("on_display", "response").alias("dr"),
        covar_pop("in_mailer", "response").alias("mr"),
    )
    # Solve the normal equations using the covariances of display (d), mailer (m) and response (r).
    effects = {
        "display_effect": expr("(mm * dr - dm * mr) / (dd * mm - dm * dm)"),
        "mailer_effect": expr("(dd * mr - dm * dr) / (dd * mm - dm * dm)"),
    }
    intercept = "response - display_effect * on_display - mailer_effect * in_mailer AS intercept"
    return (
        moments_df.filter(
            (col("observations") >= min_observations) & (col("combinations") >= 3)
        )
        .withColumns(effects)
        .selectExpr("category", "observations", intercept, *effects)
    )
