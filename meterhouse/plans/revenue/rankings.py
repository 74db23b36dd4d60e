"""Revenue rankings across all tenants, computed without a single-partition window."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.amounts import MONEY, safe_divide, total
from meterhouse.functions.dates import quarter_label, quarter_number
from meterhouse.operators.running import running_totals
from meterhouse.plans.star.build import Star, build_star_from_landing


def rank_tenants_by_quarter(star: Star, top_n: int = 10) -> DataFrame:
    """Return the `top_n` tenants per sector and quarter, with their previous quarter's rank."""
    revenue = (
        star.fact_bills.groupBy(
            "id_tenant", F.trunc("tanggal_tagihan", "quarter").alias("quarter")
        )
        .agg(total("biaya_akhir").alias("revenue"))
        .join(star.dim_tenant.select("id_tenant", "sektor_industri"), "id_tenant")
    )
    group_cols = ["quarter", "sektor_industri"]
    order_cols = [F.desc("revenue"), "id_tenant"]
    tenant_window = Window.partitionBy("id_tenant").orderBy(quarter_number("quarter"))
    return (
        running_totals(revenue, group_cols, order_cols, {"place": F.lit(1)})
        .withColumn(
            "previous_place", F.max("place").over(tenant_window.rangeBetween(-1, -1))
        )
        .filter(F.col("place") <= top_n)
        .join(star.dim_tenant.select("id_tenant", "nama_perusahaan"), "id_tenant")
        .select(
            quarter_label("quarter").alias("tahun_kuartal"),
            "sektor_industri",
            "place",
            "id_tenant",
            "nama_perusahaan",
            "revenue",
            "previous_place",
        )
    )


def concentration_curve(star: Star) -> DataFrame:
    """Rank all billed tenants by revenue, with the running total and cumulative revenue share."""
    revenue = F.col("revenue")
    ranked = running_totals(
        star.fact_bills.groupBy("id_tenant").agg(total("biaya_akhir").alias("revenue")),
        group=[],
        order=[revenue.desc(), "id_tenant"],
        running={"place": F.lit(1), "running_revenue": revenue},
        totals={"all_revenue": revenue},
    )
    return ranked.select(
        "id_tenant",
        "revenue",
        "place",
        F.col("running_revenue").cast(MONEY),
        safe_divide(F.col("running_revenue"), F.col("all_revenue")).alias(
            "running_share"
        ),
    )


def sector_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tenants by revenue for each sector and quarter."""
    return rank_tenants_by_quarter(build_star_from_landing(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated the estates' revenue is among their largest tenants."""
    return concentration_curve(build_star_from_landing(spark, data_dir))
