"""Approximate tenant counts that avoid a shuffle by tenant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.dates import bill_month, period_label, explode_periods
from meterhouse.plans.cleaning.bills import latest_bills
from meterhouse.sources.landing import read_landing
from meterhouse.sources.warehouse import open_warehouse

TENANT_SKETCHES = "monthly_tenant_sketches"

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_monthly_sketches(deduplicated_bills: DataFrame) -> DataFrame:
    """Return each month's bill count and a HyperLogLog sketch of its tenants."""
    tenant_sketch = F.hll_sketch_agg("id_tenant", _HLL_LG_CONFIG_K)
    return (
        deduplicated_bills.filter(
            "tanggal_tagihan IS NOT NULL AND id_tenant IS NOT NULL"
        )
        .groupBy(bill_month())
        .agg(F.count("*").alias("bills"), tenant_sketch.alias("tenants"))
    )


def rollup_monthly_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up bill counts and distinct tenant estimates by month, quarter, year and all time."""
    tenants_estimate = F.hll_sketch_estimate(F.hll_union_agg("tenants"))
    return (
        sketches.select(
            "*", explode_periods("bill_month", ("all", "year", "quarter", "month"))
        )
        .groupBy("grain", period_label())
        .agg(F.sum("bills").alias("bills"), tenants_estimate.alias("tenants_estimate"))
    )


def find_heavy_hitter_tenants(raw_bills: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every tenant with more than `share` of the rows, and none below `share / 2`.

    The frequent-items sketch is sized for an error under `share / 4`, and the threshold is midway
    between the two bounds.
    """
    top_k = int(2 / share)
    frequent_items = F.expr(f"approx_top_k(tenant_id, {top_k}, {8 * top_k})")
    return (
        raw_bills.filter("tenant_id IS NOT NULL")
        .agg(frequent_items.alias("frequent"), F.count("*").alias("total_rows"))
        .select(F.inline("frequent").alias("id_tenant", "rows_estimate"), "total_rows")
        .filter(F.col("rows_estimate") > F.col("total_rows") * share * 0.75)
    )


def approx_active_tenants(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store a small sketch per month, and estimate active tenants per period from those alone."""
    warehouse = open_warehouse(spark, location)
    warehouse.store(
        TENANT_SKETCHES, build_monthly_sketches(latest_bills(spark, data_dir))
    )
    return rollup_monthly_sketches(warehouse.read(TENANT_SKETCHES))


def approx_heavy_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter tenants in the raw bill feed, with approximate row counts."""
    return find_heavy_hitter_tenants(read_landing(spark, data_dir, "raw_bills"))
