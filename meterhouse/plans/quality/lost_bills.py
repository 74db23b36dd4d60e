"""Recovery of distinct bills that deduplication drops because of transaction id collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.dates import bill_month
from meterhouse.operators.constraints import Checked
from meterhouse.operators.dedup import keep_last
from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import run_concurrently, stage
from meterhouse.plans.cleaning.bills import parse_bills
from meterhouse.plans.star.build import StarBuild, build_from_landing
from meterhouse.plans.star.facts import FACT_VALUES, validate_bills, get_raw_rejects
from meterhouse.sources.warehouse import open_warehouse

RECOVERED_BILLS = "recovered_bills"
REJECTED_LOST_BILLS = "rejected_lost_bills"

_TENANCY_KEYS = ["id_tenant", "id_properti"]


def validate_lost_bills(build: StarBuild) -> Checked:
    """Validate the latest version of each bill whose id was reused by another tenant or unit.

    The fact table's constraints apply. Partial aggregation collapses duplicates of an id,
    regardless of how many there are.
    """
    versions = keep_last(
        parse_bills(build.raw_bills), ["trx_id", *_TENANCY_KEYS], "src_pos"
    )
    lost_bills = stage(versions.join(build.latest, "src_pos", "anti"))
    tenant_lookup = Lookup(build.tenants.accepted.select("id_tenant"), "id_tenant")
    unit_lookup = Lookup(build.units.accepted.select("id_properti"), "id_properti")
    return validate_bills(
        lost_bills, build.fills, tenant_lookup, unit_lookup, build.rules
    ).staged()


def with_already_billed(recovered: DataFrame, facts: DataFrame) -> DataFrame:
    """Add `already_billed`, true when a fact exists for the same tenant, unit and month."""
    billed = stage(facts.select(*_TENANCY_KEYS, bill_month()).distinct())
    flag = [F.lit(True).alias("already_billed")]
    with_month = recovered.select("*", bill_month())
    flagged = Lookup(billed, *billed.columns).join(
        with_month, "left", flag, spread_by="src_pos"
    )
    return flagged.fillna({"already_billed": False}).select(
        *recovered.columns, "already_billed"
    )


def recover_lost_bills(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Price and store the raw bills that were dropped only because their id was reused."""
    build = build_from_landing(spark, data_dir)
    draft = open_warehouse(spark, location).draft()
    lost_bills = validate_lost_bills(build)
    accepted = lost_bills.accepted.select("src_pos", "trx_id", *FACT_VALUES)
    run_concurrently(
        spark,
        lambda: draft.replace(
            RECOVERED_BILLS, with_already_billed(accepted, build.bills.accepted)
        ),
        lambda: draft.replace(
            REJECTED_LOST_BILLS, get_raw_rejects(lost_bills, build.raw_bills)
        ),
    )
    draft.publish()
    return draft.read(RECOVERED_BILLS)
