"""Reports on rejected rows and the warehouse constraints they violate."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.amounts import total
from meterhouse.operators.constraints import (
    Checked,
    check,
    build_violation_checks,
    count_duplicate_keys,
)
from meterhouse.operators.staging import stage
from meterhouse.plans.cleaning.bills import latest_bills
from meterhouse.plans.cleaning.tenants import clean_tenants
from meterhouse.plans.star.build import build_from_landing
from meterhouse.plans.star.dimensions import validate_tenants, validate_units
from meterhouse.schemas import DIM_TENANT, DIM_UNIT, FACT_BILLS
from meterhouse.sources.landing import read_landing
from meterhouse.sources.quarantine import quarantine


def count_violations(tenants: DataFrame, units: Checked, bills: Checked) -> DataFrame:
    """Count violations per table, column and rule. Tenants are checked before deduplication."""
    results_by_table = {
        DIM_TENANT.name: check(tenants, build_violation_checks(DIM_TENANT.fields)),
        DIM_UNIT.name: units,
        FACT_BILLS.name: bills,
    }
    counts = [
        result.violations()
        .groupBy(F.lit(table_name).alias("table_name"), "column_name", "rule_name")
        .agg(F.count("*").alias("violations"))
        for table_name, result in results_by_table.items()
    ]
    duplicates = count_duplicate_keys(tenants, DIM_TENANT.key).filter("violations > 0")
    labels = map(F.lit, (DIM_TENANT.name, DIM_TENANT.key, "unique"))
    return reduce(DataFrame.union, counts).union(
        duplicates.select(*labels, "violations")
    )


def find_orphans(bills: DataFrame, key: str, dimension: Checked) -> DataFrame:
    """Find `key` values with no accepted dimension row. Bills are aggregated before the join."""
    referenced_keys = (
        bills.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.count("*").alias("bills"),
            F.min("tanggal_tagihan").alias("first_date"),
            F.max("tanggal_tagihan").alias("last_date"),
        )
    )
    return (
        referenced_keys.join(dimension.rows.select(key, "reasons"), key, "left")
        .filter("reasons IS DISTINCT FROM ''")
        .select(
            F.lit(key).alias("column_name"),
            F.col(key).alias("missing_id"),
            F.when(F.isnull("reasons"), "unknown").otherwise("rejected").alias("cause"),
            "bills",
            "first_date",
            "last_date",
        )
    )


def summarize_rejected_revenue(bills: Checked) -> DataFrame:
    """Aggregate rejected bill counts and revenue by violated rule.

    The `releasable_*` columns cover bills that violate only that rule. Totals that are null or
    overflow the stored type contribute no revenue.
    """
    is_only_violation = ~F.col("reasons").contains(",")
    return (
        bills.violations()
        .groupBy("column_name", "rule_name")
        .agg(
            F.count("*").alias("bills"),
            total("biaya_akhir").alias("revenue"),
            F.count_if(is_only_violation).alias("releasable_bills"),
            total(F.when(is_only_violation, F.col("biaya_akhir"))).alias(
                "releasable_revenue"
            ),
        )
    )


def rejected_bills(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine bills that violate fact table constraints and return one row per violation."""
    rejected = Checked(build_from_landing(spark, data_dir).rejected_bills()).staged()
    quarantine(rejected.rows, quarantine_dir)
    return rejected.violations().select("trx_id", "column_name", "rule_name", "src_pos")


def quarantined_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue rejected by each constraint, to help prioritize fixes."""
    return summarize_rejected_revenue(build_from_landing(spark, data_dir).bills)


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming rows that violate each constraint."""
    build = build_from_landing(spark, data_dir)
    return count_violations(clean_tenants(spark, data_dir), build.units, build.bills)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned tenant and unit ids with the count and date range of the affected bills."""
    bills = latest_bills(spark, data_dir).select(
        "id_tenant", "id_properti", "tanggal_tagihan"
    )
    bills = stage(bills)
    tenants = validate_tenants(read_landing(spark, data_dir, "raw_tenants"))
    units = validate_units(read_landing(spark, data_dir, "property_units"))
    tenant_orphans = find_orphans(bills, "id_tenant", tenants)
    return tenant_orphans.union(find_orphans(bills, "id_properti", units))
