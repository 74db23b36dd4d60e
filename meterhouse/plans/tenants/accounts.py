"""Tenant billing statements and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.amounts import total
from meterhouse.functions.dates import bill_month, quarter_label, quarter_number
from meterhouse.plans.star.build import Star, build_star_from_landing

_CHARGES = [
    "tagihan_listrik",
    "tagihan_air",
    "service_charge",
    "pajak_pju",
    "biaya_akhir",
]


def monthly_statements(star: Star) -> DataFrame:
    """Aggregate each tenant's monthly charges across its units, with a year-to-date total."""
    ytd_window = Window.partitionBy("id_tenant", F.year("bill_month")).orderBy(
        "bill_month"
    )
    return (
        star.fact_bills.groupBy("id_tenant", bill_month())
        .agg(
            F.count("*").alias("bills"),
            F.count_distinct("id_properti").alias("units"),
            *[total(name).alias(name) for name in _CHARGES],
        )
        .join(star.dim_tenant, "id_tenant")
        .select(
            "id_tenant", "bill_month", "nama_perusahaan", "bills", "units", *_CHARGES
        )
        .withColumn("year_to_date", F.sum("biaya_akhir").over(ytd_window))
    )


def retention_cohorts(star: Star) -> DataFrame:
    """Compute quarterly retention for tenant cohorts defined by the quarter of their first bill."""
    cohort_size = F.max("active_tenants").over(Window.partitionBy("joined"))
    return (
        star.fact_bills.groupBy(
            "id_tenant", F.trunc("tanggal_tagihan", "quarter").alias("quarter")
        )
        .agg(F.sum("biaya_akhir").alias("revenue"))
        .withColumn("joined", F.min("quarter").over(Window.partitionBy("id_tenant")))
        .groupBy("joined", "quarter")
        .agg(F.count("*").alias("active_tenants"), total("revenue").alias("revenue"))
        .select(
            quarter_label("joined").alias("cohort"),
            (quarter_number("quarter") - quarter_number("joined")).alias(
                "quarters_since"
            ),
            cohort_size.alias("cohort_tenants"),
            "active_tenants",
            (F.col("active_tenants") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def tenant_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly statements for every billed tenant."""
    return monthly_statements(build_star_from_landing(spark, data_dir))


def tenant_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's active tenants and revenue per quarter since its first bill."""
    return retention_cohorts(build_star_from_landing(spark, data_dir))
