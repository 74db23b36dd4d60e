"""Test warehouse idempotency, failure recovery, write conflicts, merges and read isolation."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterhouse.operators.staging import create_local_dataframe
from meterhouse.plans.deliveries.merge import apply_delivery
from meterhouse.plans.deliveries.replay import replay_quarantine
from meterhouse.plans.loading import reload
from meterhouse.plans.loading.bootstrap import register_temp_views, initialize_catalog
from meterhouse.plans.loading.maintenance import compact_facts, run_maintenance
from meterhouse.plans.reports.extract import read_delivery
from meterhouse.plans.star.facts import as_stored, revenue_by_month
from meterhouse.rules import BillingRules
from meterhouse.schemas import DIM_TENANT
from meterhouse.sources.folders import VersionPointer
from meterhouse.sources.landing import read_landing
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.backfill import backfill_bills
from meterhouse.streaming.current_bills import DashboardFeed
from tests.compare import assert_same_rows
from tests.tables import (
    make_bill,
    make_bill_report,
    tenant,
    make_tenant_report,
    unit,
    write_report_files,
    write_landing_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def history(tmp_path) -> str:
    """Write landing data: three valid bills in separate months and two with an unknown tenant."""
    bills = [make_bill(month, f"2024-0{month}-21") for month in (1, 2, 3)]
    bills += [
        make_bill(8, "2024-03-21", tenant=2),
        make_bill(9, "2024-03-21", tenant=2),
    ]
    return write_landing_tables(
        tmp_path / "landing",
        raw_bills=bills,
        raw_tenants=[tenant(1)],
        property_units=[unit(1)],
    )


@pytest.fixture
def report_folders(tmp_path) -> tuple[str, str]:
    """Write the April bill and tenant reports and return their directories.

    Bill 1 moves to April, bill 9 is corrected, bill 4 is new, and bill 2 is resent with an
    invalid date.
    """
    bills = make_bill_report(
        "1,2024-04-21,1,1,200,10,1000",
        "2,kemarin,1,1,5,5,5",
        "4,2024-04-21,2,1,Rusak,10,1000",
        "9,2024-04-22,2,1,7,10,1000",
        "1e3,,1,1",
    )
    tenants = make_tenant_report(
        "1,PT Contoh,Logistik,Selvaria", "2,NULL,mnfktur,Belqand", "3,PT Tiga"
    )
    write_report_files(
        tmp_path, {"bills/april.csv": bills, "tenants/april.csv": tenants}
    )
    return str(tmp_path / "bills"), str(tmp_path / "tenants")


def inject_fact_write_failure(patch):
    def failing_as_stored(bills, dim_time):
        return as_stored(bills, dim_time).withColumn(
            "biaya_akhir", F.raise_error("disk full")
        )

    patch.setattr(reload, "as_stored", failing_as_stored)


def ids(df) -> list[int]:
    return sorted(row.trx_id for row in df.collect())


def snapshot_tables(warehouse) -> dict:
    release = warehouse.release()
    return {
        name: sorted(map(repr, release.read(name).collect())) for name in release.tables
    }


def test_failed_load_is_not_published_and_resumes_on_retry(
    warehouse, history, monkeypatch, tmp_path
):
    reload.reload_from_landing(warehouse, history)
    snapshot_before = snapshot_tables(warehouse)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        inject_fact_write_failure(patch)
        reload.reload_from_landing(warehouse, history)
    assert snapshot_tables(warehouse) == snapshot_before

    paths_before_retry = set((tmp_path / "ware house" / "dim_tenant").iterdir())
    assert all(
        count.matches for count in reload.reload_from_landing(warehouse, history)
    )
    assert set((tmp_path / "ware house" / "dim_tenant").iterdir()) == paths_before_retry
    assert ids(warehouse.read("fact_bills")) == [1, 2, 3]


def test_load_does_not_resume_when_inputs_change(warehouse, history, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        inject_fact_write_failure(patch)
        reload.reload_from_landing(warehouse, history)
    bills = [make_bill(5, tenant=2)]
    tenants = [tenant(2)]
    write_landing_tables(
        Path(history), raw_bills=bills, raw_tenants=tenants, property_units=[unit(1)]
    )
    reload.reload_from_landing(warehouse, history)
    assert [row.id_tenant for row in warehouse.read("dim_tenant").collect()] == [2]


def test_stale_draft_is_rejected_after_concurrent_write(spark, warehouse):
    stale_draft = warehouse.draft()
    stale_draft.replace("numbers", spark.range(1))
    warehouse.store("numbers", spark.range(2))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert warehouse.read("numbers").count() == 2


def test_version_pointer_reads_latest_and_previous_versions(spark, tmp_path):
    pointer = VersionPointer(spark, str(tmp_path))
    for version in range(19):
        assert pointer.read(moves_ago=version) == (0, {})
        pointer.move(version, {"after": version})
        assert pointer.read() == (version + 1, {"after": version})


def test_repeated_appends_are_compacted_without_data_loss(spark, warehouse):
    draft = warehouse.draft()
    for trx_id in range(35):
        draft.append(
            "numbers", create_local_dataframe(spark, [(trx_id,)], "trx_id int")
        )
    assert ids(draft.read("numbers")) == list(range(35))
    assert len(draft.tables["numbers"]["folders"]) == 5


def test_corrections_across_all_months_write_only_changed_rows(
    spark, warehouse, tmp_path
):
    bills = [make_bill(n, f"2024-{n % 12 + 1:02}-21") for n in range(600)]
    tables = {"raw_tenants": [tenant(1)], "property_units": [unit(1)]}
    initialize_catalog(warehouse, "corrected")
    reload.reload_from_landing(
        warehouse, write_landing_tables(tmp_path / "in", raw_bills=bills, **tables)
    )
    rows = [f"{n},2024-{n % 12 + 1:02}-21,1,1,200,10,1000" for n in [*range(12), 600]]
    tenants = make_tenant_report("1,PT Baru,Logistik,Selvaria")
    write_report_files(
        tmp_path, {"bills.csv": make_bill_report(*rows), "tenants.csv": tenants}
    )
    delivery = read_delivery(spark, f"{tmp_path}/bills.csv", f"{tmp_path}/tenants.csv")

    def list_fact_files():
        return set(map(str, tmp_path.glob("ware house/fact_bills/**/*.parquet")))

    files_before = list_fact_files()
    apply_delivery(warehouse, *delivery)
    files_after = list_fact_files()
    assert spark.read.parquet(*files_after - files_before).count() == 13
    assert (
        apply_delivery(warehouse, *delivery).isEmpty()
        and list_fact_files() == files_after
    )
    (top_tenant,) = spark.table("corrected.vw_top_tenant").collect()
    assert (top_tenant.nama_perusahaan, top_tenant.total_tagihan) == (
        "PT Baru",
        588 * 216_000 + 13 * 381_000,
    )


def test_upserts_match_reference_dict_and_trigger_compaction(spark, warehouse):
    def make_tenants_df(names: dict):
        return create_local_dataframe(
            spark, [(*item, "s", "c") for item in names.items()], DIM_TENANT.ddl
        )

    draft, names = warehouse.draft(), dict.fromkeys(range(4), "first")
    draft.replace(DIM_TENANT.name, make_tenants_df(names))
    for step in range(16):
        changes = (
            {10 + step: "new"} if step % 5 else dict.fromkeys([0, 1], f"turn {step}")
        )
        replaced = {key: names[key] for key in changes.keys() & names.keys()}
        draft.upsert(
            DIM_TENANT, make_tenants_df(changes).coalesce(1), make_tenants_df(replaced)
        )
        names |= changes
    assert_same_rows(
        draft.read(DIM_TENANT.name).collect(), make_tenants_df(names).collect()
    )
    assert [len(metadata["folders"]) for metadata in draft.tables.values()] == [1]


def test_merge_replay_and_feed_use_billing_rules_from_load(
    spark, warehouse, history, report_folders
):
    def get_kwh_rates(bills_df) -> set:
        return {
            row.tagihan_listrik / row.pemakaian_listrik for row in bills_df.collect()
        }

    reload.reload_from_landing(warehouse, history, BillingRules(per_kwh=2000))
    apply_delivery(warehouse, *read_delivery(spark, *report_folders))
    assert ids(replay_quarantine(warehouse)) == [8]
    assert get_kwh_rates(warehouse.read("fact_bills")) == {2000}
    feed = DashboardFeed.in_scratch(spark)
    feed.follow(warehouse.release())
    assert get_kwh_rates(
        backfill_bills(feed, read_landing(spark, history, "raw_bills"), waves=1)
    ) == {2000}


def test_replay_recovers_nonstandard_dates_only_in_lenient_mode(warehouse, tmp_path):
    bills = [
        make_bill(1),
        make_bill(2, "22-07-2024"),
        make_bill(3, "kemarin"),
        make_bill(4, "20240823", tenant=5),
    ]
    tables = {"raw_tenants": [tenant(1)], "property_units": [unit(1)]}
    reload.reload_from_landing(
        warehouse, write_landing_tables(tmp_path / "in", raw_bills=bills, **tables)
    )
    assert ids(replay_quarantine(warehouse)) == []
    (recovered_bill,) = replay_quarantine(warehouse, lenient_dates=True).collect()
    assert (recovered_bill.trx_id, recovered_bill.id_waktu) == (2, 2)
    assert ids(replay_quarantine(warehouse, lenient_dates=True)) == []
    assert ids(warehouse.read("fact_bills")) == [1, 2]
    assert ids(warehouse.read("rejected_bills")) == [3, 4]
    dim_time_rows = (
        warehouse.read("dim_time").select("id_waktu", "tanggal_tagihan").collect()
    )
    assert_same_rows(dim_time_rows, [(1, date(2024, 6, 21)), (2, date(2024, 7, 22))])


def test_apply_delivery_preserves_existing_files_and_is_idempotent(
    spark, warehouse, history, report_folders
):
    reload.reload_from_landing(warehouse, history)
    files_before = set(warehouse.read("fact_bills").inputFiles())
    delivery = read_delivery(spark, *report_folders)
    assert ids(apply_delivery(warehouse, *delivery)) == [1, 4, 9]

    assert files_before < set(warehouse.read("fact_bills").inputFiles())
    facts_by_id = {row.trx_id: row for row in warehouse.read("fact_bills").collect()}
    assert facts_by_id[1].bill_month == date(2024, 4, 1)
    assert facts_by_id[2].pemakaian_listrik == facts_by_id[4].pemakaian_listrik == 100
    expected_revenue_df = revenue_by_month(warehouse.read("fact_bills"))
    assert_same_rows(
        warehouse.read("monthly_revenue").collect(), expected_revenue_df.collect()
    )

    snapshot_after_merge = snapshot_tables(warehouse)
    assert apply_delivery(warehouse, *delivery).isEmpty()
    assert snapshot_tables(warehouse) == snapshot_after_merge
    register_temp_views(warehouse)
    assert ids(spark.table("fact_tagihan_utilitas")) == [1, 2, 3, 4, 9]


def test_replay_is_idempotent_and_skips_superseded_bills(
    spark, warehouse, history, report_folders
):
    reload.reload_from_landing(warehouse, history)
    apply_delivery(warehouse, *read_delivery(spark, *report_folders))
    assert ids(replay_quarantine(warehouse)) == [8]
    assert ids(replay_quarantine(warehouse)) == []
    assert ids(warehouse.read("fact_bills")) == [1, 2, 3, 4, 8, 9]
    assert ids(warehouse.read("rejected_bills")) == [2]
    assert (
        warehouse.read("fact_bills").filter("trx_id = 9").first().pemakaian_listrik == 7
    )


def test_maintenance_preserves_facts_and_folders_from_other_runs(
    spark, warehouse, history, report_folders
):
    initialize_catalog(warehouse, "tidied")
    reload.reload_from_landing(warehouse, history)
    apply_delivery(warehouse, *read_delivery(spark, *report_folders))
    facts_before = warehouse.read("fact_bills").collect()
    assert compact_facts(warehouse) == [date(2024, 1, 1)]
    assert compact_facts(warehouse) == []

    expired_folders = run_maintenance(Warehouse(spark, warehouse.location), keep=1)
    assert any(folder.endswith("=2024-01-01") for folder in expired_folders)
    assert all(
        Path(folder.removeprefix("file:")).exists() for folder in expired_folders
    )
    assert run_maintenance(warehouse, keep=1) == []
    assert_same_rows(warehouse.read("fact_bills").collect(), facts_before)
    assert_same_rows(
        spark.table("tidied.fact_tagihan_utilitas").collect(), facts_before
    )
