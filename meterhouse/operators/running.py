"""Running totals and ranks over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.staging import stage


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add cumulative sums (`running`) and group totals (`totals`) to each row.

    A plain window would sort an entire group in one task. Instead, rows are range partitioned, each
    partition is summed independently, and groups that span partitions are offset by their subtotals
    from the others. At most two groups cross a partition's boundaries, which bounds the size of the
    broadcast offsets. A running sum of 1 gives a rank. `order` must be unique within a group; an
    empty `group` treats the whole table as one group.
    """
    sums = {**running, **(totals or {})}
    partitioned = stage(
        df.repartitionByRange(*group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumn("_share", F.struct("_range", *group))

    subtotals = partitioned.groupBy("_share").agg(
        *[F.sum(sums[name]).alias(name) for name in sums]
    )
    group_window = Window.partitionBy(*[f"_share.{name}" for name in group])
    preceding_window = group_window.orderBy("_share._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = [
        F.sum(name).over(preceding_window).alias(name) for name in running
    ] + [
        (F.sum(name).over(group_window) - F.zeroifnull(name)).alias(name)
        for name in totals or {}
    ]
    offsets = (
        subtotals.withColumns(
            {
                "_carry": F.struct(*offset_columns),
                "_of": F.count("*").over(group_window),
            }
        )
        .filter("_of > 1")
        .select("_share", "_carry")
    )

    partition_window = Window.partitionBy("_range", *group)
    running_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sum_columns = [
        (
            F.zeroifnull(
                F.sum(value).over(
                    running_window if name in running else partition_window
                )
            )
            + F.zeroifnull(f"_carry.{name}")
        ).alias(name)
        for name, value in sums.items()
    ]
    return partitioned.join(F.broadcast(offsets), "_share", "left").select(
        *df.columns, *sum_columns
    )
