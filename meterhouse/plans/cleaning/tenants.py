"""Cleaning tenant master data."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.text import strip
from meterhouse.rules import DEFAULT_RULES, UNKNOWN_TENANT, BillingRules
from meterhouse.sources.landing import read_landing


def standardize_tenants(
    raw_tenants: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Trim sectors, fix their known typos and fill null company names. No rows are dropped."""
    corrections = {typo.strip(): sector for typo, sector in rules.sector_typos.items()}
    return (
        raw_tenants.withColumnRenamed("tenant_id", "id_tenant")
        .withColumn("sektor_industri", strip("sektor_industri"))
        .replace(corrections, subset="sektor_industri")
        .fillna({"nama_perusahaan": UNKNOWN_TENANT})
    )


def clean_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exported tenant row with a standardized sector and a non-null name."""
    return standardize_tenants(read_landing(spark, data_dir, "raw_tenants"))
