"""Bill arrival metrics: daily load reconciliation and the impact of late-arriving data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.amounts import total
from meterhouse.functions.dates import bill_month
from meterhouse.operators.constraints import Checked
from meterhouse.operators.dedup import keep_last
from meterhouse.plans.cleaning.bills import cap_kwh, parse_bills
from meterhouse.plans.star.build import build_star, read_star_inputs
from meterhouse.sources.landing import read_landing


def reconcile_arrivals(raw_bills: DataFrame, bills: Checked) -> DataFrame:
    """Count the superseded, rejected and loaded rows for each arrival date.

    The validated bills include `received_at`, so only daily aggregates need to be joined.
    """
    received_on = F.col("received_at").cast("date").alias("received_on")
    is_loaded = F.col("reasons") == ""
    raw_counts = raw_bills.groupBy(received_on).agg(F.count("*").alias("raw_rows"))
    load_metrics = bills.rows.groupBy(received_on).agg(
        F.count_if(~is_loaded).alias("rejected_rows"),
        F.count_if(is_loaded).alias("loaded_rows"),
        total(F.when(is_loaded, F.col("biaya_akhir"))).alias("loaded_revenue"),
    )
    return (
        raw_counts.join(load_metrics, "received_on", "left")
        .fillna(0)
        .selectExpr(
            "received_on",
            "raw_rows",
            "raw_rows - rejected_rows - loaded_rows AS superseded_rows",
            "rejected_rows",
            "loaded_rows",
            "loaded_revenue",
        )
    )


def compute_month_close_drift(raw_bills: DataFrame) -> DataFrame:
    """Compute each month's bill count and electricity usage as of month close and as of now.

    A version is valid from its arrival until the earliest arrival of a later version, so a single
    pass covers every month close. Deduplicating by id and arrival month first bounds the window.
    """
    arrival_month = F.trunc(F.col("received_at").cast("date"), "month").alias("arrived")
    kwh = cap_kwh(F.abs("pemakaian_listrik")).alias("kwh")
    bills = parse_bills(raw_bills, arrival_month).select(
        "trx_id", "arrived", "src_pos", bill_month(), kwh
    )

    newest_first = Window.partitionBy("trx_id").orderBy(F.desc("src_pos"))
    later_versions = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    versions = keep_last(bills, ["trx_id", "arrived"], "src_pos").withColumn(
        "replaced", F.min("arrived").over(later_versions)
    )

    month = F.col("bill_month")
    is_final = F.isnull("replaced")
    valid_at_close = (F.col("arrived") <= month) & (
        is_final | (F.col("replaced") > month)
    )
    aggs = []
    for name, condition in (("closed", valid_at_close), ("final", is_final)):
        aggs.append(F.count_if(condition).alias(f"{name}_bills"))
        aggs.append(
            F.zeroifnull(F.sum(F.when(condition, F.col("kwh")))).alias(f"{name}_kwh")
        )
    return (
        versions.filter(month.isNotNull() & (valid_at_close | is_final))
        .groupBy(month)
        .agg(*aggs)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts by arrival date and report the revenue loaded."""
    raw_bills, raw_tenants, raw_units = read_star_inputs(spark, data_dir)
    build = build_star(raw_bills, raw_tenants, raw_units, carried=["received_at"])
    return reconcile_arrivals(raw_bills, build.bills)


def month_close_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows and corrections changed each month's totals after close."""
    return compute_month_close_drift(read_landing(spark, data_dir, "raw_bills"))
