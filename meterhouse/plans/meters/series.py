"""Monthly meter time series per unit, with gap interpolation and fault and spike detection.

A series has one row per month, so per-unit window partitions are bounded by the number of months.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.amounts import to_exact_decimal
from meterhouse.functions.dates import bill_month, month_number
from meterhouse.operators.dedup import keep_last
from meterhouse.plans.cleaning.bills import latest_bills
from meterhouse.rules import DEFAULT_RULES, BillingRules

METERS = ["kwh", "water"]


def monthly_readings(
    deduped_bills: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the last bill per unit and month, with invalid readings set to null."""
    kwh = F.abs("pemakaian_listrik")
    water = F.col("pemakaian_air")
    bills = deduped_bills.filter(
        "tanggal_tagihan IS NOT NULL AND id_properti IS NOT NULL"
    ).select(
        "id_properti",
        bill_month(),
        "src_pos",
        "trx_id",
        "id_tenant",
        F.when(kwh <= rules.kwh_cap, kwh).alias("kwh"),
        F.when(water >= 0, water).alias("water"),
    )
    return keep_last(bills, ["id_properti", "bill_month"], "src_pos").drop("src_pos")


def _series_window():
    return Window.partitionBy("id_properti").orderBy("month")


def _unpivot_by_meter(
    usage: DataFrame, **metrics: Callable[[str], Column]
) -> DataFrame:
    """Unpivot to one row per meter and month, with `metrics` computed over `_series_window`.

    The unpivot runs last, so that each bill is shuffled and sorted once, while rows are narrow.
    """
    metrics = {"reading": F.col, **metrics}
    columns = {
        f"{m}_{name}": metric_fn(m)
        for m in METERS
        for name, metric_fn in metrics.items()
    }
    readings = [
        F.struct(
            F.lit(m).alias("meter"),
            *[F.col(f"{m}_{name}").alias(name) for name in metrics],
        )
        for m in METERS
    ]
    by_unit = usage.repartition("id_properti").withColumn(
        "month", month_number("bill_month")
    )
    unpivot_expr = F.inline(F.array(*readings))
    return by_unit.withColumns(columns).select(
        "id_properti", "bill_month", "month", unpivot_expr
    )


def _meter_window():
    return Window.partitionBy("id_properti", "meter")


def _nearest_reading(window_fn: str) -> Callable[[str], Column]:
    """Return a column builder for a meter's nearest non-null `reading` and its `month`.

    `window_fn` is `last` to search backward from the current row, or `lead` to search after it.
    """

    def build_column(meter: str) -> Column:
        fields = {"month": f"if({meter} IS NULL, NULL, month)", "reading": meter}
        exprs = {
            name: F.expr(f"{window_fn}({value}) IGNORE NULLS")
            for name, value in fields.items()
        }
        return F.struct(
            *[value.over(_series_window()).alias(name) for name, value in exprs.items()]
        )

    return build_column


def estimate_gaps(usage: DataFrame) -> DataFrame:
    """Linearly interpolate unread or unbilled months between the nearest observed readings."""
    unbilled_months = F.zeroifnull(
        F.lead("month").over(_series_window()) - F.col("month") - 1
    )
    readings = _unpivot_by_meter(
        usage,
        before=_nearest_reading("last"),
        after=_nearest_reading("lead"),
        unbilled=lambda _: unbilled_months,
    )

    # Explode each row into its own month, if the reading is null, and the unbilled months after it.
    start_offset = F.isnotnull("reading").cast("int")
    gaps = readings.filter(start_offset <= F.col("unbilled")).withColumn(
        "ahead", F.explode(F.sequence(start_offset, "unbilled"))
    )
    before, after = F.col("before"), F.col("after")
    fraction = (F.col("month") + F.col("ahead") - before.month) / (
        after.month - before.month
    )
    interpolated = before.reading + (after.reading - before.reading) * fraction
    nearest = F.coalesce(before.reading, after.reading)
    basis = F.when(interpolated.isNotNull(), "between").when(
        nearest.isNotNull(), "nearest"
    )
    return gaps.select(
        "id_properti",
        "meter",
        F.add_months("bill_month", "ahead").alias("bill_month"),
        basis.otherwise("none").alias("basis"),
        F.coalesce(interpolated, nearest).alias("estimate"),
    )


def find_fault_runs(usage: DataFrame, min_run_months: int = 2) -> DataFrame:
    """Find runs of consecutive billed months in which a meter had no valid reading."""
    next_month = F.lead("bill_month").over(
        Window.partitionBy("id_properti").orderBy("bill_month")
    )
    unread_meters = F.array_compact(
        F.array(*[F.when(F.isnull(meter), meter) for meter in METERS])
    )
    faults = usage.withColumn("is_last", next_month.isNull()).withColumn(
        "meter", F.explode(unread_meters)
    )
    run_id = month_number("bill_month") - F.row_number().over(
        _meter_window().orderBy("bill_month")
    )
    return (
        faults.withColumn("run", run_id)
        .groupBy("id_properti", "meter", "run")
        .agg(
            F.min("bill_month").alias("first_month"),
            F.max("bill_month").alias("last_month"),
            F.count("*").cast("int").alias("run_months"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .filter(F.col("run_months") >= min_run_months)
        .drop("run")
    )


def _exceeds_sum(value: Column, left: Column, right: Column) -> Column:
    """Check `value > left + right`, using decimals where floating-point error could matter."""
    margin = value - left - right
    exact_result = to_exact_decimal(value) > to_exact_decimal(left) + to_exact_decimal(
        right
    )
    return F.when(F.abs(margin) > value * 1e-12, margin > 0).otherwise(exact_result)


def find_spikes(usage: DataFrame, months: int = 12, fewest: int = 6) -> DataFrame:
    """Find readings above twice the rolling median of the preceding `months` months.

    The lookback window must contain at least `fewest` non-null readings.
    """
    lookback_window = _series_window().rangeBetween(-months, -1)
    size = F.array_size("history")
    median_low, median_high = (
        F.get("history", F.floor(rank / 2).cast("int")) for rank in (size - 1, size)
    )
    return (
        _unpivot_by_meter(
            usage, history=lambda meter: F.collect_list(meter).over(lookback_window)
        )
        .filter("reading IS NOT NULL")
        .filter((size >= fewest) & (F.col("reading") >= 2 * F.array_min("history")))
        .withColumn("history", F.sort_array("history"))
        .filter(
            (median_high > 0) & _exceeds_sum(F.col("reading"), median_low, median_high)
        )
        .select(
            "id_properti",
            "meter",
            "bill_month",
            "reading",
            ((median_low + median_high) / 2).alias("baseline"),
            size.alias("history_months"),
        )
    )


def unit_month_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly series of valid readings per unit, the basis for meter analysis."""
    return monthly_readings(latest_bills(spark, data_dir))


def interpolate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate readings for the months in which a unit's meter wasn't read or billed."""
    return estimate_gaps(unit_month_usage(spark, data_dir))


def meter_fault_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that had no valid reading for consecutive months and need repair."""
    return find_fault_runs(unit_month_usage(spark, data_dir))


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely leaks and misreadings: months far above the unit's own recent usage."""
    return find_spikes(unit_month_usage(spark, data_dir))
