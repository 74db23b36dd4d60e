"""Electricity usage benchmarks by unit floor area, type and connection capacity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.clipping import sigma_limits
from meterhouse.operators.joins import Lookup
from meterhouse.operators.quantiles import grouped_quantiles
from meterhouse.operators.staging import stage
from meterhouse.plans.cleaning.bills import latest_bills
from meterhouse.plans.meters.series import unit_month_usage
from meterhouse.plans.star.dimensions import (
    build_units_from_landing,
    build_unit_type_lookup,
)


def intensity_by_type(usage: DataFrame, dim_unit: DataFrame) -> DataFrame:
    """Return each unit's mean kWh per square metre, with the median and p90 for its type."""
    units = stage(
        usage.filter("kwh IS NOT NULL")
        .groupBy("id_properti")
        .agg(F.count("*").alias("months_read"), F.avg("kwh").alias("kwh"))
        .join(dim_unit.filter("luas_bangunan > 0"), "id_properti")
        .selectExpr(
            "id_properti",
            "tipe_unit",
            "months_read",
            "kwh / luas_bangunan AS intensity",
        )
    )
    quantiles = {"type_median": 0.5, "type_p90": 0.9}
    type_stats = stage(grouped_quantiles(units, ["tipe_unit"], "intensity", quantiles))
    joined = Lookup(type_stats, "tipe_unit").join(
        units, "inner", spread_by="id_properti"
    )
    return joined.select(*units.columns, *quantiles)


def find_overruns(usage: DataFrame, dim_unit: DataFrame) -> DataFrame:
    """Return readings that exceed what the unit's connection can supply in a month at full load."""
    hours = F.dayofmonth(F.last_day("bill_month")) * 24
    max_kwh = F.col("kapasitas_listrik").cast("bigint") * hours / 1000
    return (
        usage.join(dim_unit.filter("kapasitas_listrik > 0"), "id_properti")
        .withColumn("possible_kwh", max_kwh)
        .filter("kwh > possible_kwh")
        .select(
            "id_properti", "bill_month", "kode_blok", "id_tenant", "kwh", "possible_kwh"
        )
        .withColumn("load_factor", F.col("kwh") / F.col("possible_kwh"))
    )


def outlier_limits(deduped_bills: DataFrame, dim_unit: DataFrame) -> DataFrame:
    """Compute a three-sigma electricity limit per unit type using iterative sigma clipping."""
    readings = deduped_bills.select(
        "trx_id", "id_properti", F.abs("pemakaian_listrik").alias("kwh")
    )
    joined = build_unit_type_lookup(dim_unit).join(
        stage(readings), "inner", spread_by="trx_id"
    )
    limits = sigma_limits(joined, "tipe_unit", "kwh")
    return limits.toDF(
        "tipe_unit", "readings", "kept", "rounds", "mean_kwh", "limit_kwh"
    )


def usage_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark every unit's electricity per square metre against all units of its type."""
    return intensity_by_type(
        unit_month_usage(spark, data_dir), build_units_from_landing(spark, data_dir)
    )


def capacity_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly electricity readings that exceed the unit's physical supply capacity."""
    return find_overruns(
        unit_month_usage(spark, data_dir), build_units_from_landing(spark, data_dir)
    )


def electricity_limits_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an outlier limit per unit type from the data, as an alternative to one fixed cap."""
    return outlier_limits(
        latest_bills(spark, data_dir), build_units_from_landing(spark, data_dir)
    )
