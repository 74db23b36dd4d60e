"""Merging a delivery into the warehouse tables.

Each step detects changes first and writes only those, so applying a delivery is idempotent.
Charges are computed with the billing rules and imputation values of the last full load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.amounts import MONEY, total
from meterhouse.operators.changes import select_diff_side, compute_upsert_changes
from meterhouse.operators.constraints import Checked
from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import run_concurrently, stage
from meterhouse.plans.cleaning.bills import get_latest_versions
from meterhouse.plans.loading.reload import (
    MONTHLY_REVENUE,
    create_loaded_warehouse,
    read_billing_rules,
)
from meterhouse.plans.reports.extract import (
    read_archived_delivery,
    read_archived_reports,
)
from meterhouse.plans.star.build import dim_time
from meterhouse.plans.star.dimensions import (
    validate_tenants,
    build_tenants_from_landing,
    assign_time_keys,
)
from meterhouse.plans.star.facts import (
    FACT_VALUES,
    as_stored,
    validate_bills,
    get_raw_rejects,
    revenue_by_month,
)
from meterhouse.schemas import DIM_TENANT, DIM_TIME, DIM_UNIT, FACT_BILLS
from meterhouse.sources.quarantine import (
    MALFORMED_LINES,
    REJECTED_BILLS,
    REJECTED_TENANTS,
    quarantine_rows,
)
from meterhouse.sources.reports import BILL_REPORT, TENANT_REPORT, Reports
from meterhouse.sources.warehouse import Draft, Warehouse, open_warehouse


def merge_tenants(draft: Draft, raw_tenants: DataFrame) -> DataFrame:
    """Upsert incoming tenants and return the changes. Rejected rows don't overwrite stored rows."""
    validated = validate_tenants(raw_tenants, read_billing_rules(draft)).staged()
    quarantine_rows(
        draft,
        REJECTED_TENANTS,
        validated.rejected,
        instead_of=validated.rows.select("id_tenant"),
    )
    existing = draft.read(DIM_TENANT.name)
    changes = stage(
        compute_upsert_changes(
            existing, validated.accepted, "id_tenant", DIM_TENANT.attributes
        )
    )
    draft.upsert(
        DIM_TENANT,
        select_diff_side(changes, "new"),
        replaced=select_diff_side(changes, "old"),
    )
    return changes


def extend_time_dimension(draft: Draft, bills: DataFrame) -> int:
    """Append new bill dates with keys above the existing maximum, and return that maximum."""
    existing = draft.read(DIM_TIME.name)
    max_key = existing.agg(F.max("id_waktu")).first()[0] or 0
    unmatched_bills = bills.join(F.broadcast(existing), "tanggal_tagihan", "anti")
    draft.replace(
        DIM_TIME.name, existing.union(assign_time_keys(unmatched_bills, after=max_key))
    )
    return max_key


def validate_against_warehouse(draft: Draft, bills: DataFrame) -> Checked:
    """Validate parsed bills using the stored dimensions, imputation values and billing rules."""
    if "fills" not in draft.notes:
        raise LookupError(
            "The warehouse needs a full load before bills can be merged into it."
        )
    tenants, units = (
        Lookup(draft.read(table.name).select(table.key), table.key).narrowed_to(bills)
        for table in (DIM_TENANT, DIM_UNIT)
    )
    return validate_bills(
        bills, draft.notes["fills"], tenants, units, read_billing_rules(draft)
    ).staged()


def restate_monthly_revenue(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """Restate monthly revenue by subtracting each change's old values and adding its new ones."""
    additions = revenue_by_month(select_diff_side(changes, "new"))
    reversals = revenue_by_month(select_diff_side(changes, "old"))
    return (
        summary.union(additions)
        .union(reversals.select("bill_month", -F.col("bills"), -F.col("revenue")))
        .groupBy("bill_month")
        .agg(F.sum("bills").alias("bills"), total("revenue").alias("revenue"))
        .filter("bills > 0")
    )


def upsert_facts(draft: Draft, valid_bills: DataFrame) -> DataFrame:
    """Upsert valid bills, update monthly revenue to match, and return the changes."""
    changes = stage(
        compute_upsert_changes(
            draft.read(FACT_BILLS.name), valid_bills, "trx_id", FACT_VALUES
        )
    )
    facts = as_stored(select_diff_side(changes, "new"), draft.read(DIM_TIME.name))
    run_concurrently(
        draft.spark,
        lambda: draft.upsert(
            FACT_BILLS, facts, replaced=select_diff_side(changes, "old")
        ),
        lambda: draft.replace(
            MONTHLY_REVENUE,
            restate_monthly_revenue(draft.read(MONTHLY_REVENUE), changes),
        ),
    )
    return changes


def merge_dimensions(draft: Draft, bills: Reports, tenants: Reports) -> list[DataFrame]:
    """Merge a delivery's tenants and dates. Return its deduplicated bills and tenant changes."""

    def deduplicate_and_merge_dates():
        deduplicated = stage(get_latest_versions(bills.positioned_rows()))
        extend_time_dimension(draft, deduplicated)
        return deduplicated

    malformed = bills.malformed().union(tenants.malformed())
    *results, _ = run_concurrently(
        draft.spark,
        deduplicate_and_merge_dates,
        lambda: merge_tenants(draft, tenants.rows()),
        lambda: quarantine_rows(
            draft, MALFORMED_LINES, malformed, instead_of=malformed
        ),
    )
    return results


def merge_bills(
    draft: Draft, bills: Reports, deduplicated_bills: DataFrame
) -> DataFrame:
    """Upsert or quarantine a delivery's deduplicated bills, and return the changed facts."""
    validated = validate_against_warehouse(draft, deduplicated_bills)

    def quarantine_rejects():
        rejected = get_raw_rejects(validated, bills.positioned_rows())
        quarantine_rows(
            draft,
            REJECTED_BILLS,
            rejected,
            instead_of=deduplicated_bills.select("trx_id"),
        )

    changes, _ = run_concurrently(
        draft.spark, lambda: upsert_facts(draft, validated.accepted), quarantine_rejects
    )
    return changes


def apply_delivery(warehouse: Warehouse, bills: Reports, tenants: Reports) -> DataFrame:
    """Merge tenants and dates, then bills, publish atomically, and return the changed facts."""
    draft = warehouse.draft()
    deduplicated_bills, _ = merge_dimensions(draft, bills, tenants)
    changes = merge_bills(draft, bills, deduplicated_bills)
    draft.publish()
    return changes


def with_merge_action(merged: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Add a `merge_action` column: `inserted`, `updated` or `unchanged`."""
    change_lookup = Lookup(changes.select(key, "change_kind"), key)
    joined = change_lookup.join_few(merged, "left", spread_by=key)
    return joined.fillna({"change_kind": "unchanged"}).toDF(
        *merged.columns, "merge_action"
    )


def prepare_warehouse_and_delivery(
    spark: SparkSession, data_dir: str, location: str | None
) -> list:
    """Return a warehouse loaded from the landing tables, and the archived delivery to merge."""
    return run_concurrently(
        spark,
        lambda: create_loaded_warehouse(spark, data_dir, location),
        lambda: read_archived_delivery(spark, data_dir),
    )


def merge_tenant_delivery(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the archived delivery and return the tenant dimension with each row's merge action."""
    warehouse = open_warehouse(spark, location)
    tenant_reports, _ = run_concurrently(
        spark,
        lambda: read_archived_reports(spark, data_dir, TENANT_REPORT),
        lambda: warehouse.store(
            DIM_TENANT.name, build_tenants_from_landing(spark, data_dir)
        ),
    )
    draft = warehouse.draft()
    changes = merge_tenants(draft, tenant_reports.rows())
    draft.publish()
    return with_merge_action(warehouse.read(DIM_TENANT.name), changes, "id_tenant")


def extend_dim_time(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the time dimension with the archived delivery's dates added and its keys preserved."""
    warehouse = open_warehouse(spark, location)
    bill_reports, _ = run_concurrently(
        spark,
        lambda: read_archived_reports(spark, data_dir, BILL_REPORT),
        lambda: warehouse.store(DIM_TIME.name, dim_time(spark, data_dir)),
    )
    draft = warehouse.draft()
    previous_max_key = extend_time_dimension(
        draft, get_latest_versions(bill_reports.positioned_rows())
    )
    draft.publish()
    return warehouse.read(DIM_TIME.name).withColumn(
        "is_new", F.col("id_waktu") > previous_max_key
    )


def merge_bill_delivery(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the archived delivery and return the fact table with each row's merge action."""
    warehouse, delivery = prepare_warehouse_and_delivery(spark, data_dir, location)
    changes = apply_delivery(warehouse, *delivery)
    merged = warehouse.read(FACT_BILLS.name).select("trx_id", *FACT_VALUES)
    return with_merge_action(merged, changes, "trx_id")


def revenue_restatement(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compare the stored monthly revenue before and after merging the archived delivery."""
    warehouse, delivery = prepare_warehouse_and_delivery(spark, data_dir, location)
    before = warehouse.read(MONTHLY_REVENUE).toDF(
        "bill_month", "bills_before", "revenue_before"
    )
    apply_delivery(warehouse, *delivery)
    after = warehouse.read(MONTHLY_REVENUE).toDF(
        "bill_month", "bills_after", "revenue_after"
    )
    change = (F.col("revenue_after") - F.col("revenue_before")).cast(MONEY)
    return (
        before.join(after, "bill_month", "full")
        .fillna(0)
        .withColumn("revenue_change", change)
    )
