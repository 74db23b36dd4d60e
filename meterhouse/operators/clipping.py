"""Sigma clipping: computes an upper outlier threshold that is not inflated by the outliers."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterhouse.operators.staging import create_local_dataframe, stage

_GROUPS_PER_PAGE = 50_000
# Prevents floating-point error from clipping a value that is mathematically equal to its limit.
_TOLERANCE = 1 + 1e-12


def _moments(value_counts: DataFrame, bounds: list[tuple]) -> list[Row]:
    """Return each group's count, mean, standard deviation and maximum for values up to its limit.

    Values are scaled to [0, 1] before squaring to avoid overflow and catastrophic cancellation.
    """
    limits = create_local_dataframe(
        value_counts.sparkSession, bounds, "group string, lowest double, limit double"
    )
    value = F.col("value")
    frequency = F.col("count")
    min_value = F.col("lowest")
    width = F.col("limit") - min_value
    scaled = F.zeroifnull(F.try_divide(value - min_value, width))
    mean, mean_square = (
        F.sum(power * frequency) / F.sum(frequency)
        for power in (scaled, scaled * scaled)
    )
    stddev = F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0.0)))
    return (
        value_counts.join(F.broadcast(limits), "group")
        .filter("value <= limit")
        .groupBy("group", "lowest", "limit")
        .agg(F.sum(frequency), min_value + mean * width, stddev * width, F.max(value))
        .drop("limit")
        .collect()
    )


def _clip_group_batch(value_counts: DataFrame, sigmas: float) -> DataFrame:
    """Clip a bounded batch of groups. Each pass runs one aggregation over the unconverged groups."""
    group_stats = (
        value_counts.groupBy("group")
        .agg(F.min("value"), F.max("value"), F.sum("count"))
        .collect()
    )
    sizes = {group: size for group, _, _, size in group_stats}
    pending = [row[:3] for row in group_stats]
    converged = []
    passes = 0
    while pending:
        moments = _moments(value_counts, pending)
        pending = []
        for group, min_value, inlier_count, mean, stddev, max_value in moments:
            limit = mean + sigmas * stddev
            if max_value > limit * _TOLERANCE:
                pending.append((group, min_value, limit * _TOLERANCE))
            else:
                converged.append(
                    (group, sizes[group], inlier_count, passes, mean, limit)
                )
        passes += 1
    schema = (
        "group string, size bigint, kept bigint, passes int, mean double, limit double"
    )
    return create_local_dataframe(value_counts.sparkSession, converged, schema)


def sigma_limits(
    df: DataFrame, group: str, column: str, sigmas: float = 3
) -> DataFrame:
    """Per group, remove values above the mean plus `sigmas` standard deviations until convergence.

    `group` must hold strings and `column` non-negative numbers. Returns each `group` with its
    `size`, the number `kept`, the `passes` that removed values, and the final `mean` and `limit`.
    """
    values = df.select(group, column).toDF("group", "value").dropna()
    value_counts = stage(values.groupBy("group", "value").count())
    num_batches = max(
        1, math.ceil(value_counts.select("group").distinct().count() / _GROUPS_PER_PAGE)
    )
    batch_id = F.pmod(F.xxhash64("group"), F.lit(num_batches))
    results = [
        stage(_clip_group_batch(value_counts.filter(batch_id == i), sigmas))
        for i in range(num_batches)
    ]
    return reduce(DataFrame.union, results)
