"""Exact medians and quantiles.

Unlike Spark's `median` and `percentile`, these don't hold all of a group's distinct values in a
single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterhouse.operators.running import running_totals

_BINS_PER_LOG_UNIT = 32
_REFINEMENT_BINS = 65_536


@dataclass(frozen=True)
class Median:
    """The median of a column, with its non-null (`known`) and null (`missing`) counts."""

    known: int
    missing: int
    value: float | None


class _MedianSearch:
    """Iteratively narrows the range that contains a column's one or two middle values."""

    def __init__(self, column: str):
        self.column = F.col(column)
        self.bounds: tuple[float, float] | None = None
        self.below = self.known = self.missing = 0
        self.result: Median | None = None

    def in_range(self) -> Column:
        return F.lit(True) if self.bounds is None else self.column.between(*self.bounds)

    def binned(self) -> Column:
        """Return an order-preserving bin index: log-scale at first, then linear within `bounds`."""
        value = self.column
        if self.bounds is None:
            return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
        low, high = self.bounds
        return F.when(
            self.in_range(), F.floor((value - low) / (high - low) * _REFINEMENT_BINS)
        )

    def narrow(self, histogram: list[Row]) -> None:
        bins = sorted(
            (row for row in histogram if row.bin is not None), key=lambda row: row.bin
        )
        if self.bounds is None:
            self.known = sum(row.rows for row in bins)
            self.missing = sum(row.rows for row in histogram) - self.known
        if not bins:
            self.result = Median(0, self.missing, None)
            return
        lower_bin, count_below = self._bin_of(bins, (self.known - 1) // 2)
        upper_bin, _ = self._bin_of(bins, self.known // 2)
        if lower_bin is upper_bin and lower_bin.low < lower_bin.high:
            self.bounds, self.below = (lower_bin.low, lower_bin.high), count_below
        else:
            median = (Decimal(repr(lower_bin.high)) + Decimal(repr(upper_bin.low))) / 2
            self.result = Median(self.known, self.missing, float(median))

    def _bin_of(self, bins: list[Row], rank: int) -> tuple[Row, int]:
        count_below = self.below
        for row in bins:
            if rank < count_below + row.rows:
                return row, count_below
            count_below += row.rows
        raise RuntimeError("The input changed between two passes of the median search.")


def exact_medians(df: DataFrame) -> dict[str, Median]:
    """Compute the exact median of every column. All values must be finite doubles or null.

    Each pass builds a bounded-size histogram of all columns and narrows the search to the bin with
    the middle rank. It usually converges in two or three passes, and only bin counts are shuffled.
    """
    searches = {name: _MedianSearch(name) for name in df.columns}
    while pending := [search for search in searches.values() if search.result is None]:
        binned_values = [
            F.struct(s.binned().alias("bin"), s.column.alias("value")) for s in pending
        ]
        histogram = (
            df.filter(reduce(or_, [search.in_range() for search in pending]))
            .select(F.posexplode(F.array(*binned_values)))
            .groupBy("pos", "col.bin")
            .agg(
                F.count("*").alias("rows"),
                F.min("col.value").alias("low"),
                F.max("col.value").alias("high"),
            )
            .collect()
        )
        for position, search in enumerate(pending):
            search.narrow([row for row in histogram if row.pos == position])
    return {name: search.result for name, search in searches.items()}


def grouped_quantiles(
    df: DataFrame, group: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles for each group that has a non-null value.

    Distinct values are counted and then ranked across range partitions, so this scales to any
    number and size of groups. `quantiles` maps each output column to its probability.
    """
    value, frequency = F.col(column), F.col("count")
    value_counts = df.filter(value.isNotNull()).groupBy(*group, column).count()
    ranked = running_totals(
        value_counts, group, [column], {"_through": frequency}, {"_size": frequency}
    )

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when((F.col("_through") - rank).between(1, frequency), value))

    aggregates = []
    for name, probability in quantiles.items():
        position = (F.col("_size") - 1) * probability
        lower = value_at_rank(F.floor(position))
        upper = value_at_rank(F.ceil(position))
        aggregates.append(
            (lower + (upper - lower) * F.max(position - F.floor(position))).alias(name)
        )
    return ranked.groupBy(*group).agg(*aggregates)
