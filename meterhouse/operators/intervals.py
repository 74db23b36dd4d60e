"""Operators for date intervals from `first_day` to `last_day`, inclusive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import stage


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping intervals within each key.

    Intervals with the same start are aggregated first, so the window has at most one row per day.
    """
    window = Window.partitionBy(*keys).orderBy("first_day")
    previous_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, "first_day")
        .agg(F.max("last_day").alias("last_day"))
        .withColumn("after_gap", F.col("first_day") > previous_max_end)
        .withColumn("span", F.count_if("after_gap").over(window))
        .groupBy(*keys, "span")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("span")
    )


def _day_number(date_column: str) -> Column:
    return F.unix_date(date_column).cast("bigint") + (1 << 31)


def _assign_cells(
    intervals: DataFrame, days: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Bucket interval halves and distinct days into dyadic `cell`s on which they can be matched.

    A cell at a given `level` is an aligned block of `2 ** level` days. Each interval is split at
    the coarsest cell boundary within it. One half then runs from its `edge` to the end of a cell
    (`side` 1), and the other from the start of the next cell to its `edge` (`side` -1).
    """
    start = _day_number("first_day")
    end = _day_number("last_day")
    with_level = intervals.withColumn(
        "level", F.length(F.bin(start.bitwiseXOR(end))) - 1
    )
    sides = F.when(start < end, F.lit([1, -1])).otherwise(F.lit([1]))
    halves = with_level.withColumn("side", F.explode(sides))
    halves = halves.withColumn("edge", F.when(F.col("side") > 0, start).otherwise(end))

    levels = with_level.groupBy(key).agg(F.collect_set("level").alias("levels"))
    probes = days.select(key, "day").distinct().join(levels, key)
    probes = probes.select(key, "day", F.explode("levels").alias("level"))
    probes = probes.withColumn("edge", _day_number("day"))
    cell = F.expr("shiftright(edge, level)")
    return halves.withColumn("cell", cell), probes.withColumn("cell", cell)


def join_covered_days(
    intervals: DataFrame, days: DataFrame, key: str, *, spread_by: str
) -> DataFrame:
    """Range join each interval to every distinct `day` it covers for the same key.

    An interval is compared only with the days in its two cells, and hot keys are salted by
    `spread_by`.
    """
    halves, probes = _assign_cells(intervals, days, key)
    day_lookup = Lookup(stage(probes.drop("edge")), key, "level", "cell")
    candidates = day_lookup.join(halves, "inner", spread_by=spread_by, multiplies=True)
    covered = candidates.filter(
        F.col("day").between(F.col("first_day"), F.col("last_day"))
    )
    return covered.select(*intervals.columns, "day")


def max_claim_per_day(
    intervals: DataFrame, days: DataFrame, key: str, claim: Column
) -> DataFrame:
    """Return, for each key and distinct `day`, the maximum `claim` of the intervals covering it.

    Within a cell, halves with the same side share an endpoint, so a running maximum gives the
    result for each day. This avoids joining intervals to days, and each window partition has at
    most one row per day.
    """
    halves, probes = _assign_cells(intervals, days, key)
    partition_keys = [key, "level", "cell", "side"]
    events = halves.select(*partition_keys, "edge", claim.alias("claim")).unionByName(
        probes.withColumn("side", F.explode(F.lit([1, -1]))), allowMissingColumns=True
    )
    running_window = Window.partitionBy(*partition_keys).orderBy(
        F.col("side") * F.col("edge")
    )
    return (
        events.groupBy(*partition_keys, "edge")
        .agg(F.max("claim").alias("claim"), F.max("day").alias("day"))
        .withColumn("claim", F.max("claim").over(running_window))
        .dropna(subset=["day", "claim"])
        .groupBy(key, "day")
        .agg(F.max("claim").alias("claim"))
    )
