"""The monthly run: an atomic update of tenants, dates, facts, quarantine and dashboard."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.changes import compute_upsert_changes
from meterhouse.operators.joins import Lookup, build_key_filter
from meterhouse.operators.staging import scratch_scope, run_concurrently, stage
from meterhouse.plans.deliveries.merge import (
    merge_bills,
    merge_dimensions,
    with_merge_action,
)
from meterhouse.plans.deliveries.replay import release_quarantined_bills
from meterhouse.plans.loading.dashboard import (
    is_dashboard_fresh,
    patch_dashboard,
    read_dashboard,
    rebuild_dashboard,
    refresh_dashboard,
)
from meterhouse.plans.loading.reload import create_loaded_warehouse
from meterhouse.plans.reports.extract import (
    record_delivery_metrics,
    read_delivery,
    unpack_archive,
)
from meterhouse.schemas import DASHBOARD, FACT_BILLS
from meterhouse.sources.reports import BILL_REPORT, TENANT_REPORT
from meterhouse.sources.run_log import RunLog
from meterhouse.sources.warehouse import Warehouse


def _filter_affected_facts(
    facts: DataFrame, bills: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Return the facts that match any of the given bills or tenants."""
    tenant_facts = build_key_filter(tenants, "id_tenant")(facts)
    bill_facts = build_key_filter(bills, "trx_id")(facts)
    tenant_lookup = Lookup(tenants.select("id_tenant"), "id_tenant")
    bill_only_facts = tenant_lookup.join(
        bill_facts, "anti", spread_by="trx_id", probe=facts
    )
    return stage(bill_only_facts.unionByName(tenant_facts))


def run_delivery(warehouse: Warehouse, bill_folder: str, tenant_folder: str) -> RunLog:
    """Atomically apply the bill and tenant report folders to a loaded warehouse.

    Bills quarantined for a missing tenant are released before the incoming bills are merged, so a
    valid incoming bill takes precedence. A dashboard that was fresh is updated incrementally.
    """
    spark, draft = warehouse.spark, warehouse.draft()
    was_fresh = is_dashboard_fresh(draft)
    with RunLog(warehouse, "delivery") as run, scratch_scope():
        with run.step("extract") as step:
            bills, tenants = delivery = read_delivery(spark, bill_folder, tenant_folder)
            record_delivery_metrics(delivery, step)
        with run.step("merge") as step:
            deduplicated_bills, changed_tenants = merge_dimensions(
                draft, bills, tenants
            )
            released_ids = release_quarantined_bills(draft).select("trx_id")
            changed_facts = merge_bills(draft, bills, deduplicated_bills)
            step.figures = dict(changed_facts.groupBy("change_kind").count().collect())
            step.figures["released"] = released_ids.count()
        with run.step("refresh"):
            if was_fresh:
                facts = draft.read(FACT_BILLS.name)
                changed_ids = changed_facts.select("trx_id")
                patch_dashboard(
                    draft,
                    _filter_affected_facts(
                        facts, changed_ids.union(released_ids), changed_tenants
                    ),
                )
            else:
                rebuild_dashboard(draft)
        with run.step("publish"):
            draft.publish()
    return run


def delivery_to_dashboard(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the archived delivery and return the dashboard with each row's merge action."""

    def load_history() -> Warehouse:
        loaded = create_loaded_warehouse(spark, data_dir, location)
        refresh_dashboard(loaded)
        return loaded

    warehouse, *folders = run_concurrently(
        spark,
        load_history,
        lambda: unpack_archive(spark, data_dir, BILL_REPORT),
        lambda: unpack_archive(spark, data_dir, TENANT_REPORT),
    )
    base_release = warehouse.release()
    before = read_dashboard(warehouse)
    run_delivery(warehouse, *folders)
    after = read_dashboard(warehouse)
    written_rows = warehouse.release().written_since(base_release, DASHBOARD.name)
    changes = compute_upsert_changes(before, written_rows, "trx_id", after.columns[1:])
    return with_merge_action(
        after, stage(changes.select("trx_id", "change_kind")), "trx_id"
    )
