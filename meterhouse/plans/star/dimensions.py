"""The time, tenant and unit dimensions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.dates import calendar_attributes
from meterhouse.functions.units import block_code
from meterhouse.operators.constraints import Checked, check, build_violation_checks
from meterhouse.operators.dedup import keep_last
from meterhouse.operators.joins import Lookup
from meterhouse.plans.cleaning.tenants import standardize_tenants
from meterhouse.rules import DEFAULT_RULES, BillingRules
from meterhouse.schemas import DIM_TENANT, DIM_TIME, DIM_UNIT
from meterhouse.sources.landing import read_landing


def assign_time_keys(bills: DataFrame, after: int = 0) -> DataFrame:
    """Return the distinct billing dates with calendar attributes and surrogate keys.

    Keys start at `after + 1` and follow the order of first appearance. The unpartitioned window is
    safe because its input has only one row per date.
    """
    dated_bills = bills.filter(F.col("tanggal_tagihan").isNotNull())
    dates = dated_bills.groupBy("tanggal_tagihan").agg(
        F.min("src_pos").alias("first_seen")
    )
    time_key = F.row_number().over(Window.orderBy("first_seen")) + after
    dim_time = dates.withColumns(
        {"id_waktu": time_key, **calendar_attributes("tanggal_tagihan")}
    )
    return DIM_TIME.conform(dim_time)


def validate_tenants(
    raw_tenants: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> Checked:
    """Clean and validate each tenant's latest row, with no fallback to earlier rows if it fails."""
    latest = keep_last(
        standardize_tenants(raw_tenants, rules), ["id_tenant"], "src_pos"
    )
    return check(latest, build_violation_checks(DIM_TENANT.fields))


def validate_units(raw_units: DataFrame) -> Checked:
    """Add block codes to the unit register and validate it, treating NaN areas as null."""
    areas = {
        name: F.when(~F.isnan(name), F.col(name))
        for name in ("luas_tanah", "luas_bangunan")
    }
    units = raw_units.withColumns(
        {"kode_blok": block_code(F.col("nomor_unit")), **areas}
    )
    return check(units, build_violation_checks(DIM_UNIT.fields))


def build_unit_type_lookup(dim_unit: DataFrame) -> Lookup:
    """Build a lookup from unit id to `tipe_unit`, for joining to bills."""
    return Lookup(dim_unit.select("id_properti", "tipe_unit"), "id_properti")


def build_tenants_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tenant dimension from the landing tables, for jobs that do not need bills."""
    return DIM_TENANT.conform(
        validate_tenants(read_landing(spark, data_dir, "raw_tenants")).accepted
    )


def build_units_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unit dimension from the landing tables, for jobs that do not need facts."""
    return DIM_UNIT.conform(
        validate_units(read_landing(spark, data_dir, "property_units")).accepted
    )
