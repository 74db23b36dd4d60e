"""Reprocessing quarantined bills once their late-arriving master data is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.joins import build_key_filter
from meterhouse.operators.staging import run_concurrently, stage
from meterhouse.plans.cleaning.bills import parse_bills
from meterhouse.plans.cleaning.spellings import recover_dates
from meterhouse.plans.deliveries.merge import (
    validate_against_warehouse,
    extend_time_dimension,
    merge_tenants,
    upsert_facts,
)
from meterhouse.plans.loading.reload import create_loaded_warehouse
from meterhouse.plans.reports.extract import read_archived_reports
from meterhouse.plans.star.facts import (
    FACT_COLUMNS,
    FACT_VALUES,
    get_raw_rejects,
    with_time_key,
)
from meterhouse.schemas import DIM_TIME, FACT_BILLS
from meterhouse.sources.quarantine import REJECTED_BILLS
from meterhouse.sources.reports import TENANT_REPORT
from meterhouse.sources.warehouse import Draft, Warehouse


def _with_recovered_dates(bills: DataFrame, raw_bills: DataFrame) -> DataFrame:
    joined = bills.join(
        recover_dates(raw_bills).select("trx_id", "recovered_date"), "trx_id", "left"
    )
    filled = joined.withColumn(
        "tanggal_tagihan", F.coalesce("tanggal_tagihan", "recovered_date")
    )
    return filled.drop("recovered_date")


def release_quarantined_bills(draft: Draft, lenient_dates: bool = False) -> DataFrame:
    """Revalidate the quarantined bills, then load and return those that now pass.

    With `lenient_dates`, an unparseable date falls back to the result of `recover_dates`, which
    is added to the time dimension if its bill is loaded.
    """
    quarantined = draft.read(REJECTED_BILLS)
    bills = (
        _with_recovered_dates(parse_bills(quarantined), quarantined)
        if lenient_dates
        else parse_bills(quarantined)
    )
    validated = validate_against_warehouse(draft, stage(bills))
    if lenient_dates:
        extend_time_dimension(draft, validated.accepted)
    run_concurrently(
        draft.spark,
        lambda: upsert_facts(draft, validated.accepted),
        lambda: draft.replace(REJECTED_BILLS, get_raw_rejects(validated, quarantined)),
    )
    return with_time_key(validated.accepted, draft.read(DIM_TIME.name)).select(
        *FACT_COLUMNS
    )


def replay_quarantine(warehouse: Warehouse, lenient_dates: bool = False) -> DataFrame:
    """Run `release_quarantined_bills` and publish atomically, so a bill is released only once."""
    draft = warehouse.draft()
    released = release_quarantined_bills(draft, lenient_dates)
    draft.publish()
    return released


def replay_rejected_bills(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the archived tenant delivery, replay the quarantine and return the released bills."""
    warehouse, tenant_reports = run_concurrently(
        spark,
        lambda: create_loaded_warehouse(spark, data_dir, location),
        lambda: read_archived_reports(spark, data_dir, TENANT_REPORT),
    )
    draft = warehouse.draft()
    merge_tenants(draft, tenant_reports.rows())
    draft.publish()
    return replay_quarantine(warehouse)


def replay_recovered_dates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Replay the quarantine with lenient date parsing and return the released bills as stored."""
    warehouse = create_loaded_warehouse(spark, data_dir, location)
    filter_released = build_key_filter(
        replay_quarantine(warehouse, lenient_dates=True), "trx_id"
    )
    return filter_released(warehouse.read(FACT_BILLS.name)).select(
        "trx_id", "id_waktu", *FACT_VALUES
    )
