"""Build the full star schema from raw bills, raw tenants and the unit register."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.constraints import Checked
from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import run_concurrently, stage
from meterhouse.plans.cleaning.bills import (
    FillValues,
    get_latest_versions,
    compute_median_fills,
)
from meterhouse.plans.star.dimensions import (
    validate_tenants,
    validate_units,
    assign_time_keys,
)
from meterhouse.plans.star.facts import (
    FACT_COLUMNS,
    validate_bills,
    get_raw_rejects,
    with_time_key,
)
from meterhouse.rules import DEFAULT_RULES, BillingRules
from meterhouse.schemas import AMOUNTS, DIM_TENANT, DIM_UNIT
from meterhouse.sources.landing import read_landing
from meterhouse.sources.quarantine import quarantine

STAR_INPUTS = ("raw_bills", "raw_tenants", "property_units")


@dataclass(frozen=True)
class Star:
    """Star schema tables, newly built or read from a warehouse. Facts include the billing date."""

    dim_time: DataFrame
    dim_tenant: DataFrame
    dim_unit: DataFrame
    fact_bills: DataFrame


@dataclass(frozen=True)
class StarBuild:
    """A build's candidate rows and validation results, with the rules and fill values it used.

    Rows of `bills` retain their original, unrepaired amounts in the `as_read` struct.
    """

    raw_bills: DataFrame
    latest: DataFrame
    rules: BillingRules
    fills: FillValues
    tenants: Checked
    units: Checked
    bills: Checked

    @property
    def star(self) -> Star:
        dim_time = assign_time_keys(self.latest)
        return Star(
            dim_time,
            DIM_TENANT.conform(self.tenants.accepted),
            DIM_UNIT.conform(self.units.accepted),
            with_time_key(self.bills.accepted, dim_time),
        )

    def rejected_bills(self) -> DataFrame:
        """Return the raw rows of bills that violate a constraint, with their `reasons`."""
        return get_raw_rejects(self.bills, self.raw_bills)


def build_star(
    raw_bills: DataFrame,
    raw_tenants: DataFrame,
    raw_units: DataFrame,
    rules: BillingRules = DEFAULT_RULES,
    carried: Sequence[str] = (),
) -> StarBuild:
    """Deduplicate and validate bills, tenants and units, staging each once.

    Bills are staged as parsed numeric values, plus the raw passthrough columns in `carried`.
    """

    def prepare_bills():
        staged = stage(get_latest_versions(raw_bills, *carried), compression="zstd")
        return staged, compute_median_fills(staged)

    def prepare_dimension(validated, table):
        validated = validated.staged()
        return validated, Lookup(validated.accepted.select(table.key), table.key)

    (bills, fill_values), (tenants, tenant_lookup), (units, unit_lookup) = (
        run_concurrently(
            raw_bills.sparkSession,
            prepare_bills,
            lambda: prepare_dimension(validate_tenants(raw_tenants, rules), DIM_TENANT),
            lambda: prepare_dimension(validate_units(raw_units), DIM_UNIT),
        )
    )
    candidates = bills.withColumn("as_read", F.struct(*AMOUNTS))
    validated_bills = validate_bills(
        candidates, fill_values, tenant_lookup, unit_lookup, rules
    )
    return StarBuild(
        raw_bills, bills, rules, fill_values, tenants, units, validated_bills
    )


def read_star_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw bills, raw tenants and unit register from the landing tables."""
    return [read_landing(spark, data_dir, name) for name in STAR_INPUTS]


def build_from_landing(spark: SparkSession, data_dir: str) -> StarBuild:
    """Run `build_star` on the landing tables."""
    return build_star(*read_star_inputs(spark, data_dir))


def build_star_from_landing(spark: SparkSession, data_dir: str) -> Star:
    """Build the star schema from the landing tables without writing it to the warehouse."""
    return build_from_landing(spark, data_dir).star


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: billing dates, calendar attributes and a dense surrogate key."""
    return assign_time_keys(
        get_latest_versions(read_landing(spark, data_dir, "raw_bills"))
    )


def dim_tenant(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Build the tenant dimension and quarantine tenants that violate a constraint."""
    tenants = validate_tenants(read_landing(spark, data_dir, "raw_tenants")).staged()
    quarantine(tenants.rejected, quarantine_dir)
    return DIM_TENANT.conform(tenants.accepted)


def dim_unit(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Build the unit dimension and quarantine units that violate a constraint."""
    units = validate_units(read_landing(spark, data_dir, "property_units"))
    quarantine(units.rejected, quarantine_dir)
    return DIM_UNIT.conform(units.accepted)


def fact_bills(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Build the fact table and quarantine bills that violate a constraint."""
    build = build_from_landing(spark, data_dir)
    quarantine(build.rejected_bills(), quarantine_dir)
    return build.star.fact_bills.select(*FACT_COLUMNS)
