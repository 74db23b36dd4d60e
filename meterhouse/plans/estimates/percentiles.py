"""Single-pass approximate percentiles, with a relative rank error of at most 1 / ACCURACY."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.joins import Lookup
from meterhouse.plans.cleaning.bills import latest_bills, unsigned_amounts
from meterhouse.plans.star.build import Star, build_star_from_landing

ACCURACY = 5000

_BILL_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_medians(deduplicated_bills: DataFrame) -> DataFrame:
    """Estimate the median of each amount column. The estimate is always an observed value."""
    measure_stats = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(amount).alias("known"),
            F.percentile_approx(amount, 0.5, ACCURACY).alias("median_estimate"),
        )
        for name, amount in unsigned_amounts().items()
    ]
    return deduplicated_bills.agg(F.array(*measure_stats).alias("measures")).select(
        F.inline("measures")
    )


def estimate_bill_percentiles(star: Star) -> DataFrame:
    """Estimate the p50, p90 and p99 bill amounts per sector and year."""
    sector_lookup = Lookup(
        star.dim_tenant.select("id_tenant", "sektor_industri"), "id_tenant"
    )
    percentiles = F.percentile_approx(
        "biaya_akhir", list(_BILL_PERCENTILES.values()), ACCURACY
    )
    return (
        sector_lookup.join(star.fact_bills, "inner", spread_by="trx_id")
        .groupBy(F.year("tanggal_tagihan").alias("tahun"), "sektor_industri")
        .agg(F.count("*").alias("bills"), percentiles.alias("marks"))
        .withColumns(
            {name: F.col("marks")[i] for i, name in enumerate(_BILL_PERCENTILES)}
        )
        .drop("marks")
    )


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the imputation medians cheaply, without staging the bills."""
    return estimate_medians(latest_bills(spark, data_dir))


def approx_bill_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bill amount distribution per sector and year, which the views' averages hide."""
    return estimate_bill_percentiles(build_star_from_landing(spark, data_dir))
