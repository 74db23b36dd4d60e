"""A like-for-like electricity index that models log usage with unit and month fixed effects.

Demeaning by unit removes the unit effects, however many units there are. This reduces the
least-squares problem to one sparse equation per month, which Spark aggregates and NumPy solves by
conjugate gradients, without iterating over the data. The number of months bounds the system size.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.dates import month_number
from meterhouse.operators.staging import create_local_dataframe, run_concurrently, stage
from meterhouse.plans.meters.series import unit_month_usage
from meterhouse.session import get_shuffle_partitions

_TOLERANCE = 1e-14


class _MonthOverlaps(NamedTuple):
    """Weighted pairs of months that share units. A unit read in n months adds 1/n to each pair."""

    earlier: np.ndarray
    later: np.ndarray
    weight: np.ndarray

    def sums(
        self, earlier_values: np.ndarray, later_values: np.ndarray, num_months: int
    ) -> np.ndarray:
        """Sum the given values per month, over all pairs that include that month."""
        earlier_sums = np.bincount(self.earlier, earlier_values, num_months)
        return earlier_sums + np.bincount(self.later, later_values, num_months)


def _compute_month_overlaps(units: DataFrame) -> DataFrame:
    """Compute the rows of `_MonthOverlaps`, generating pairs once per distinct set of months."""
    month_sets = units.groupBy(F.sort_array("readings.number").alias("months")).count()
    return (
        month_sets.repartition(get_shuffle_partitions(units.sparkSession), "months")
        .selectExpr(
            "months",
            "count / size(months) AS weight",
            "posexplode(months) AS (at, month)",
        )
        .selectExpr(
            "month", "explode(slice(months, at + 2, size(months))) AS later", "weight"
        )
        .groupBy("month", "later")
        .agg(F.sum("weight"))
    )


def _find_connected_months(
    base_idx: int, overlaps: _MonthOverlaps, num_months: int
) -> np.ndarray:
    visited = frontier = np.arange(num_months) == base_idx
    while frontier.any():
        adjacent = (
            overlaps.sums(
                frontier[overlaps.later], frontier[overlaps.earlier], num_months
            )
            > 0
        )
        frontier = adjacent & ~visited
        visited = visited | frontier
    return visited


def _solve_month_effects(
    overlaps: _MonthOverlaps, deviation: np.ndarray, free_mask: np.ndarray
) -> np.ndarray:
    """Solve for the effects of the months in `free_mask`, fixing the others at zero."""
    num_months = len(free_mask)
    effects = np.zeros(len(free_mask))
    diagonal = overlaps.sums(overlaps.weight, overlaps.weight, num_months)
    preconditioner = np.divide(1, diagonal, where=free_mask, out=np.zeros(num_months))
    residual = deviation.copy()
    direction = preconditioner * deviation
    error = initial_error = residual @ direction
    while error > _TOLERANCE**2 * initial_error:
        weighted_diff = overlaps.weight * (
            direction[overlaps.earlier] - direction[overlaps.later]
        )
        matvec = overlaps.sums(weighted_diff, -weighted_diff, num_months)
        step_size = error / (direction @ matvec)
        effects += step_size * direction
        residual -= step_size * matvec
        error, previous_error = residual @ (preconditioner * residual), error
        direction = preconditioner * residual + error / previous_error * direction
    return effects


def like_for_like_index(usage: DataFrame) -> DataFrame:
    """Compute each month's usage relative to the base month, the one with the most readings.

    The index is null for months not connected to the base month through shared units.
    """
    spark = usage.sparkSession
    schema = "bill_month date, units bigint, usage_index double"
    month_num = month_number("bill_month").alias("number")
    log_kwh = F.log("kwh").alias("level")
    readings = F.collect_list(F.struct(month_num, "bill_month", log_kwh)).alias(
        "readings"
    )
    mean = F.avg(F.log("kwh")).alias("mean")
    units = stage(usage.filter("kwh > 0").groupBy("id_properti").agg(readings, mean))
    by_month = units.select("mean", F.inline("readings")).groupBy(
        "number", "bill_month"
    )
    by_month = by_month.agg(F.count("*"), F.sum(F.col("level") - F.col("mean")))
    equations, pairs = run_concurrently(
        spark, by_month.toArrow, _compute_month_overlaps(units).toArrow
    )
    if not len(equations):
        return create_local_dataframe(spark, [], schema)

    month_nums, months, counts, deviation = (
        c.to_numpy() for c in equations.sort_by("number").columns
    )
    *endpoints, weight = (column.to_numpy() for column in pairs.columns)
    overlaps = _MonthOverlaps(*np.searchsorted(month_nums, endpoints), weight)
    base_idx = counts.argmax()
    is_connected = _find_connected_months(base_idx, overlaps, len(months))
    effects = _solve_month_effects(
        overlaps, deviation, is_connected & (month_nums != month_nums[base_idx])
    )
    usage_index = np.where(is_connected, np.exp(effects), None)
    return create_local_dataframe(
        spark, zip(months.tolist(), counts, usage_index, strict=True), schema
    )


def monthly_usage_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly electricity index that controls for which units are occupied or read."""
    return like_for_like_index(unit_month_usage(spark, data_dir))
