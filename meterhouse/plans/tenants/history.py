"""Tenant history as a type 2 slowly changing dimension (SCD), and point-in-time revenue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.amounts import total
from meterhouse.operators.dedup import keep_last
from meterhouse.plans.cleaning.tenants import clean_tenants
from meterhouse.plans.star.build import Star, build_star_from_landing
from meterhouse.schemas import DIM_TENANT


def build_tenant_versions(cleaned_df: DataFrame) -> DataFrame:
    """Collapse consecutive identical exports into versions, each valid until the next one starts.

    Only the last export per day is kept, so a tenant's window has at most one row per date.
    """
    attributes = F.struct(*DIM_TENANT.attributes)
    tenant_window = Window.partitionBy("id_tenant").orderBy("exported_on")
    return (
        keep_last(cleaned_df, ["id_tenant", "exported_on"], "src_pos")
        .withColumn(
            "repeats", attributes.eqNullSafe(F.lag(attributes).over(tenant_window))
        )
        .filter("NOT repeats")
        .select(
            "id_tenant",
            F.row_number().over(tenant_window).alias("version_no"),
            *DIM_TENANT.attributes,
            F.col("exported_on").alias("valid_from"),
            F.lead("exported_on").over(tenant_window).alias("valid_to"),
        )
    )


def revenue_by_historical_sector(star: Star, versions_df: DataFrame) -> DataFrame:
    """Aggregate yearly revenue by the tenant's sector as of the bill date and its current sector.

    Versions and daily bill totals are unioned and forward-filled per tenant, which avoids joining
    each bill to every version. A tenant's first version also covers all earlier dates.
    """
    daily_df = star.fact_bills.groupBy(
        "id_tenant", F.col("tanggal_tagihan").alias("day")
    ).agg(F.count("*").alias("bills"), F.sum("biaya_akhir").alias("revenue"))
    version_starts_df = versions_df.select(
        "id_tenant",
        F.when(F.col("version_no") > 1, F.col("valid_from")).alias("day"),
        F.struct("sektor_industri").alias("version"),
    )
    tenant_window = Window.partitionBy("id_tenant").orderBy(F.asc_nulls_first("day"))
    return (
        daily_df.unionByName(version_starts_df, allowMissingColumns=True)
        .withColumn("version", F.last("version", ignorenulls=True).over(tenant_window))
        .filter("bills IS NOT NULL")
        .join(star.dim_tenant, "id_tenant")
        .groupBy(
            F.year("day").alias("tahun"),
            F.col("version.sektor_industri").alias("sector_then"),
            F.col("sektor_industri").alias("sector_now"),
        )
        .agg(
            F.sum("bills").alias("bills"),
            F.count_distinct("id_tenant").alias("tenants"),
            total("revenue").alias("revenue"),
        )
    )


def tenant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history, with validity dates, from the repeated tenant exports."""
    return build_tenant_versions(clean_tenants(spark, data_dir))


def sector_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revenue has moved between sectors through tenant reclassification."""
    return revenue_by_historical_sector(
        build_star_from_landing(spark, data_dir), tenant_history(spark, data_dir)
    )
