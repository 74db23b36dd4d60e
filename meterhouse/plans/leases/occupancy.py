"""Occupancy metrics per estate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.amounts import total
from meterhouse.functions.dates import explode_months
from meterhouse.functions.units import unit_family
from meterhouse.operators.intervals import merge_intervals
from meterhouse.plans.leases.terms import read_valid_leases
from meterhouse.plans.star.dimensions import validate_units
from meterhouse.rules import DEFAULT_CALENDAR, BillingCalendar
from meterhouse.sources.landing import read_landing

_GROUP_KEYS = ["estate_id", "unit_family"]


def month_end_occupancy(
    valid_leases: DataFrame,
    raw_units: DataFrame,
    calendar: BillingCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return total and leased units and building area at each month end, per estate and family.

    A unit's leases are merged into disjoint intervals first to avoid double counting.
    """
    area = F.col("luas_bangunan").cast("decimal(10,2)").alias("area")
    family = unit_family(F.col("nomor_unit")).alias("unit_family")
    units = validate_units(raw_units).accepted.select(
        "id_properti", "estate_id", family, area
    )
    first_month = F.lit(calendar.first_month)
    last_month = F.lit(calendar.last_month)

    capacity = (
        units.groupBy(*_GROUP_KEYS)
        .agg(F.count("*").alias("units"), total("area").alias("total_area"))
        .select("*", explode_months(first_month, last_month))
    )
    start = F.greatest(F.trunc("first_day", "month"), first_month)
    end = F.least("last_day", last_month)
    leased = (
        merge_intervals(valid_leases, ["id_properti"])
        .join(units, "id_properti")
        .select("*", explode_months(start, end))
        .filter(F.last_day("bill_month") <= F.col("last_day"))
        .groupBy(*_GROUP_KEYS, "bill_month")
        .agg(F.count("*").alias("leased_units"), total("area").alias("leased_area"))
    )
    return (
        capacity.join(leased, [*_GROUP_KEYS, "bill_month"], "left")
        .fillna(0, ["leased_units", "leased_area"])
        .select(
            *_GROUP_KEYS,
            "bill_month",
            "units",
            "leased_units",
            "total_area",
            "leased_area"
        )
    )


def estate_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly occupancy of the factories and shops on each estate."""
    raw_units = read_landing(spark, data_dir, "property_units")
    return month_end_occupancy(read_valid_leases(spark, data_dir), raw_units)
