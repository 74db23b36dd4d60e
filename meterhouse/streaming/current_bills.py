"""Maintain tables of current bills from rows that may be duplicated, corrected, late or out of order.

Corrections can arrive at any time, so there is no watermark and late rows are never dropped.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.dates import calendar_attributes
from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import run_concurrently, stage
from meterhouse.plans.cleaning.bills import (
    FillValues,
    get_latest_with_raw_values,
    latest_bills,
    get_latest_versions,
    compute_median_fills,
)
from meterhouse.plans.loading.reload import read_billing_rules
from meterhouse.plans.star.dimensions import (
    build_tenants_from_landing,
    build_units_from_landing,
)
from meterhouse.plans.star.facts import validate_bills
from meterhouse.plans.star.wide import DASHBOARD_COLUMNS, with_attributes
from meterhouse.rules import DEFAULT_RULES, BillingRules
from meterhouse.schemas import AMOUNTS, DASHBOARD, DIM_TENANT, DIM_UNIT
from meterhouse.sources.landing import read_landing
from meterhouse.sources.quarantine import REJECTED_BILLS
from meterhouse.sources.warehouse import Draft, Release
from meterhouse.streaming.backfill import backfill_bills, backfill_from_landing
from meterhouse.streaming.job import StreamJob
from meterhouse.streaming.keyed_table import KeyedTable

_TENANCY_KEYS = [DIM_TENANT.key, DIM_UNIT.key]


class LatestBills(StreamJob):
    """Maintains the latest exported version of each bill, tracked in Spark's state store."""

    output_mode = "update"
    large_state = True
    table = KeyedTable("latest_bills", ("trx_id",))

    def stream(self) -> DataFrame:
        return get_latest_versions(self.arriving_bills())

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        self.table.upsert(draft, batch_df)

    def result(self) -> DataFrame:
        return self.table.read(self.warehouse.release())


class DashboardFeed(LatestBills):
    """Incrementally updates the dashboard table.

    If a bill's latest version fails validation, the bill is removed from the dashboard and kept
    in `quarantine` as a single row with its raw values until a valid version arrives.
    """

    table = KeyedTable(f"live_{DASHBOARD.name}", ("trx_id",))
    quarantine = KeyedTable(REJECTED_BILLS, ("trx_id",))

    def prepare(
        self,
        dim_tenant_df: DataFrame,
        dim_unit_df: DataFrame,
        fill_values: FillValues,
        rules: BillingRules = DEFAULT_RULES,
    ) -> None:
        """Store the reference data used to validate bills. Call once before the first start."""
        draft = self.warehouse.draft()
        draft.replace(DIM_TENANT.name, dim_tenant_df)
        draft.replace(DIM_UNIT.name, dim_unit_df)
        draft.notes |= {"fills": dict(fill_values), "rules": asdict(rules)}
        draft.publish()

    def follow(self, release: Release) -> None:
        """Call `prepare` with the dimensions, fill values and rules of a warehouse release."""
        tenants_df = release.read(DIM_TENANT.name)
        units_df = release.read(DIM_UNIT.name)
        self.prepare(
            tenants_df, units_df, release.notes["fills"], read_billing_rules(release)
        )

    def stream(self) -> DataFrame:
        return get_latest_with_raw_values(self.arriving_bills())

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        bills_df, tenant_lookup, unit_lookup = run_concurrently(
            self.spark,
            lambda: stage(batch_df, compression="zstd"),
            lambda: Lookup(draft.read(DIM_TENANT.name), DIM_TENANT.key),
            lambda: Lookup(draft.read(DIM_UNIT.name), DIM_UNIT.key),
        )
        tenancies_df = stage(
            bills_df.groupBy(*_TENANCY_KEYS).agg(F.min("trx_id").alias("trx_id"))
        )
        tenant_lookup = tenant_lookup.narrowed_to(tenancies_df)
        unit_lookup = unit_lookup.narrowed_to(tenancies_df)
        fill_values = draft.notes["fills"]
        rules = read_billing_rules(draft)
        validation = validate_bills(
            bills_df, fill_values, tenant_lookup, unit_lookup, rules
        )
        # A valid bill can only be in quarantine if it had an earlier version.
        quarantine_changes_df = validation.rows.filter("reasons <> '' OR versions > 1")
        quarantine_changes_df = stage(
            quarantine_changes_df.select("src_pos", "trx_id", "as_sent.*", "reasons")
        )
        if tenant_lookup.small or unit_lookup.small:
            dashboard_df = with_attributes(
                validation.accepted, tenant_lookup, unit_lookup, probe=bills_df
            )
        else:
            # Both dimensions are large: join them to the tenancies first to shuffle bills only once.
            enriched_tenancies_df = stage(
                with_attributes(tenancies_df, tenant_lookup, unit_lookup).drop("trx_id")
            )
            tenancy_lookup = Lookup(enriched_tenancies_df, *_TENANCY_KEYS)
            dashboard_df = tenancy_lookup.join(
                validation.accepted, "inner", spread_by="trx_id", probe=bills_df
            )
        dashboard_df = dashboard_df.withColumns(
            calendar_attributes("tanggal_tagihan")
        ).select(*DASHBOARD_COLUMNS)
        rejected_ids_df = quarantine_changes_df.filter("reasons <> ''").select("trx_id")
        dashboard_changes_df = dashboard_df.unionByName(
            rejected_ids_df, allowMissingColumns=True
        )
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(
                draft, dashboard_changes_df, removed=F.isnull("biaya_akhir")
            ),
            lambda: self.quarantine.upsert(
                draft, quarantine_changes_df, removed=F.col("reasons") == ""
            ),
        )


def stream_latest_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed bills and return the latest version of each."""
    return backfill_from_landing(LatestBills, spark, data_dir)


def stream_dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed bills and return the dashboard, built without a full refresh."""
    job = DashboardFeed.in_scratch(spark)
    fill_values = compute_median_fills(
        stage(latest_bills(spark, data_dir).select(*AMOUNTS), compression="zstd")
    )
    job.prepare(
        build_tenants_from_landing(spark, data_dir),
        build_units_from_landing(spark, data_dir),
        fill_values,
    )
    return backfill_bills(job, read_landing(spark, data_dir, "raw_bills"))
