"""Aggregations for the dashboard's charts and filters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.amounts import safe_divide, total
from meterhouse.functions.dates import (
    month_number,
    period_label,
    explode_periods,
    quarter_label,
)
from meterhouse.plans.star.build import Star, build_star_from_landing
from meterhouse.plans.star.dimensions import build_unit_type_lookup
from meterhouse.plans.star.facts import revenue_by_month

_COMPONENTS = {
    "electricity": "tagihan_listrik",
    "water": "tagihan_air",
    "service": "service_charge",
    "tax": "pajak_pju",
    "revenue": "biaya_akhir",
}


def monthly_trend(star: Star) -> DataFrame:
    """Compute monthly and quarterly revenue with month-over-month and year-over-year ratios.

    The unpartitioned window is safe because its input has only one row per month.
    """
    monthly_revenue = revenue_by_month(star.fact_bills)
    quarter = quarter_label("bill_month")
    month_window = Window.orderBy(month_number("bill_month"))

    def ratio_to_prior(months_ago):
        prior_revenue = F.sum("revenue").over(
            month_window.rangeBetween(-months_ago, -months_ago)
        )
        return safe_divide(F.col("revenue"), prior_revenue)

    return monthly_revenue.select(
        "bill_month",
        quarter.alias("tahun_kuartal"),
        "bills",
        "revenue",
        F.sum("revenue").over(Window.partitionBy(quarter)).alias("quarter_revenue"),
        ratio_to_prior(1).alias("month_ratio"),
        ratio_to_prior(12).alias("year_ratio"),
    )


def shares_by_country(star: Star) -> DataFrame:
    """Compute each country's share of billed tenants and revenue per year."""

    def share(column):
        return safe_divide(
            F.col(column), F.sum(column).over(Window.partitionBy("tahun"))
        )

    return (
        star.fact_bills.groupBy("id_tenant", F.year("tanggal_tagihan").alias("tahun"))
        .agg(F.sum("biaya_akhir").alias("revenue"))
        .join(star.dim_tenant, "id_tenant")
        .groupBy("tahun", "asal_negara")
        .agg(F.count("*").alias("tenants"), total("revenue").alias("revenue"))
        .withColumns(
            {"tenant_share": share("tenants"), "revenue_share": share("revenue")}
        )
    )


def time_drilldown(star: Star) -> DataFrame:
    """Roll up bills, distinct tenants, electricity usage and revenue from day to grand total.

    Each tenant is counted on its first billing date in a period, so no task has to hold a row per
    tenant and period. The number of dates bounds both the per-tenant window and the five grains.
    """
    sums = [F.sum(name).alias(name) for name in ("bills", "kwh", "revenue")]
    tenant_window = Window.partitionBy("id_tenant").orderBy("tanggal_tagihan")
    is_first = F.isnull("billed_before") | (
        F.col("billed_before") < F.col("period_start")
    )
    return (
        star.fact_bills.selectExpr(
            "id_tenant",
            "tanggal_tagihan",
            "1 AS bills",
            "pemakaian_listrik AS kwh",
            "biaya_akhir AS revenue",
        )
        .groupBy("id_tenant", "tanggal_tagihan")
        .agg(*sums)
        .withColumn("billed_before", F.lag("tanggal_tagihan").over(tenant_window))
        .select("*", explode_periods("tanggal_tagihan"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("bills").alias("bills"),
            F.count_if(is_first).alias("tenants"),
            total("kwh").alias("kwh"),
            total("revenue").alias("revenue"),
        )
        .select("grain", period_label(), "bills", "tenants", "kwh", "revenue")
    )


def build_revenue_cube(star: Star) -> DataFrame:
    """Aggregate revenue and its components over every subset of sector, country and unit type.

    Each tenant has one sector and one country. After pre-aggregating to one row per tenant and unit
    type, plus a subtotal row per tenant, a plain count gives the distinct tenants in every cell.
    """
    per_tenant = (
        build_unit_type_lookup(star.dim_unit)
        .join(star.fact_bills, "inner", spread_by="trx_id")
        .groupingSets(
            [["id_tenant", "tipe_unit"], ["id_tenant"]], "id_tenant", "tipe_unit"
        )
        .agg(
            F.count("*").alias("bills"),
            *[F.sum(c).alias(n) for n, c in _COMPONENTS.items()],
        )
    )
    sector = "sektor_industri"
    country = "asal_negara"
    unit_type = "tipe_unit"
    grouping_sets = [
        [*cols, unit_type] for cols in ([sector, country], [sector], [country], [])
    ]
    return (
        per_tenant.join(star.dim_tenant, "id_tenant")
        .groupingSets(grouping_sets, sector, country, unit_type)
        .agg(
            F.sum("bills").alias("bills"),
            F.count("*").alias("tenants"),
            *[total(name).alias(name) for name in _COMPONENTS],
        )
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend chart data: monthly and quarterly revenue with prior-period ratios."""
    return monthly_trend(build_star_from_landing(spark, data_dir))


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data: each investor country's yearly share of tenants and revenue."""
    return shares_by_country(build_star_from_landing(spark, data_dir))


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and active tenants at every level of the time hierarchy."""
    return time_drilldown(build_star_from_landing(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every combination of dashboard filters; null means all values."""
    return build_revenue_cube(build_star_from_landing(spark, data_dir))
