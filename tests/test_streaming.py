"""Test streaming jobs with out-of-order data, crashes and replayed micro-batches."""

import os
import random
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterhouse.operators.staging import create_local_dataframe
from meterhouse.plans.star.dimensions import (
    build_tenants_from_landing,
    build_units_from_landing,
)
from meterhouse.schemas import AMOUNTS
from meterhouse.sources.landing import read_landing
from meterhouse.sources.warehouse import Draft, Warehouse
from meterhouse.streaming.alerts import IdCollisions, MeterFaultAlerts
from meterhouse.streaming.current_bills import DashboardFeed, LatestBills
from meterhouse.streaming.ingest import ReportIngest
from meterhouse.streaming.keyed_table import KeyedTable
from meterhouse.streaming.totals import DailyAnomalies, MonthlyUsage
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    make_bill,
    make_bill_report,
    tenant,
    unit,
    write_report_files,
    write_landing_tables,
)


def deliver(job, df):
    df.write.mode("append").parquet(job.inbox)
    job.catch_up()


def create_job(kind, spark, landing_dir):
    job = kind.in_scratch(spark)
    if kind is DashboardFeed:
        fill_values = dict.fromkeys(AMOUNTS, 7)
        job.prepare(
            build_tenants_from_landing(spark, landing_dir),
            build_units_from_landing(spark, landing_dir),
            fill_values,
        )
    return job


def run_single_bill_batches(job, landing_dir):
    """Process one raw bill per micro-batch, yielding the job's result after each batch."""
    raw_df = read_landing(job.spark, landing_dir, "raw_bills")
    for (position,) in sorted(raw_df.select("src_pos").collect()):
        deliver(job, raw_df.filter(F.col("src_pos") == position))
        yield job.result().collect()


@pytest.mark.parametrize(
    ("kind", "definition", "in_order"),
    [
        (LatestBills, "latest_bills", False),
        (MonthlyUsage, "monthly_usage", False),
        (DailyAnomalies, "daily_anomalies", False),
        (IdCollisions, "id_collisions", True),
        (MeterFaultAlerts, "meter_fault_alerts", True),
    ],
)
def test_crash_recovery_is_exactly_once(
    spark, awkward_dir, monkeypatch, kind, definition, in_order
):
    original_publish = Draft.publish

    def crash_before_publishing(_):
        raise OSError("power cut")

    def crash_after_publishing(draft):
        original_publish(draft)
        raise OSError("power cut")

    job = kind.in_scratch(spark)
    raw_df = read_landing(spark, awkward_dir, "raw_bills")
    batch_index = (
        F.year("received_at") - 2023
        if in_order
        else F.pmod(F.hash("src_pos"), F.lit(3))
    )
    deliver(job, raw_df.filter(batch_index == 0))
    for crash, batch_filter in (
        (crash_before_publishing, batch_index == 1),
        (crash_after_publishing, batch_index == 2),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Draft, "publish", crash)
            deliver(job, raw_df.filter(batch_filter))

    restarted_job = kind(spark, job.inbox, job.warehouse.location)
    restarted_job.catch_up()
    assert_matches_sql(restarted_job.result(), definition, awkward_dir)


def test_latest_bills_handles_many_unordered_batches_in_one_run(
    spark, awkward_dir, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    read_landing(spark, awkward_dir, "raw_bills").repartition(
        18, "src_pos"
    ).write.parquet(input_dir)
    job = LatestBills(spark, input_dir, str(tmp_path / "job"), maxFilesPerTrigger=1)
    job.catch_up()
    assert job.warehouse.release().number > job.table.compact_every
    assert_matches_sql(job.result(), "latest_bills", awkward_dir)


def test_reports_are_ingested_incrementally_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_and_collect(files):
        job = ReportIngest(
            spark, write_report_files(input_dir, files), str(tmp_path / "job")
        )
        job.catch_up()
        return sorted(job.result().select("file_name", "row_no", "trx_id").collect())

    assert ingest_and_collect({}) == []
    first_report_rows = [("z.csv", 1, 5), ("z.csv", 2, 5)]
    assert (
        ingest_and_collect({"z.csv": make_bill_report("5,,1,1", "5.5,,1,1", "5,,1,1")})
        == first_report_rows
    )
    assert ingest_and_collect({"a.csv": make_bill_report("6,,1,1")}) == [
        ("a.csv", 1, 6),
        *first_report_rows,
    ]
    assert Warehouse(spark, str(tmp_path / "job")).read("malformed_lines").count() == 1


def test_multipart_report_is_fully_ingested_across_micro_batches(spark, tmp_path):
    lines = make_bill_report(*[f"{n},,1,1" for n in range(9)], "9.5,,1,1")
    parts = {
        f"file_name=a [1].csv/part-{n}": lines[offset : offset + 4]
        for n, offset in enumerate((0, 4, 8))
    }

    def ingest_parts(files):
        input_dir = write_report_files(tmp_path / "in box", files)
        job = ReportIngest(
            spark, input_dir, str(tmp_path / "job"), maxFilesPerTrigger=1
        )
        job.catch_up()
        return job

    assert ingest_parts(parts).result().count() == 7
    job = ingest_parts({"file_name=a [1].csv/part-3": lines[12:]})
    ingested_rows = job.result().select("file_name", "row_no", "trx_id").collect()
    assert_same_rows(ingested_rows, [("a [1].csv", n + 1, n) for n in range(9)])
    assert job.warehouse.read("malformed_lines").select("line_no").collect() == [(15,)]


@pytest.mark.parametrize(
    "kind",
    [
        DailyAnomalies,
        DashboardFeed,
        IdCollisions,
        LatestBills,
        MeterFaultAlerts,
        MonthlyUsage,
        ReportIngest,
    ],
)
def test_processes_late_file_modified_ten_days_ago(spark, tmp_path, kind):
    late_bills = [
        make_bill(n, tenant=2, kwh="Rusak", at=datetime(2024, 6, 23)) for n in (1, 2, 3)
    ]
    tables = {"raw_tenants": [tenant(1), tenant(2)], "property_units": [unit(1)]}
    landing_dir = write_landing_tables(
        tmp_path, raw_bills=[make_bill(1), *late_bills], **tables
    )
    job = create_job(kind, spark, landing_dir)
    raw_df = read_landing(spark, landing_dir, "raw_bills")

    def ingest_and_collect(tenant_id, days_old):
        existing_files = set(Path(job.inbox).iterdir())
        if kind is ReportIngest:
            write_report_files(
                Path(job.inbox),
                {f"{tenant_id}.csv": make_bill_report(f"1,,{tenant_id},1")},
            )
        else:
            raw_df.filter(F.col("tenant_id") == tenant_id).write.mode("append").parquet(
                job.inbox
            )
        for file in set(Path(job.inbox).iterdir()) - existing_files:
            os.utime(file, (time.time() - days_old * 86_400,) * 2)
        job.catch_up()
        return set(job.result().collect())

    initial_rows = ingest_and_collect(1, days_old=0)
    assert ingest_and_collect(2, days_old=10) - initial_rows


def test_bill_is_quarantined_once_while_latest_version_is_invalid(spark, tmp_path):
    bills = [
        make_bill(1),
        make_bill(1),
        make_bill(1, "kemarin", water="-5"),
        make_bill(1, kwh=None),
    ]
    landing_dir = write_landing_tables(
        tmp_path, raw_bills=bills, raw_tenants=[tenant(1)], property_units=[unit(1)]
    )
    job = create_job(DashboardFeed, spark, landing_dir)
    raw_df = read_landing(spark, landing_dir, "raw_bills")
    usage_by_batch, quarantined_by_batch = [], []
    for position in (20, 30, 10, 40):
        deliver(job, raw_df.filter(F.col("src_pos") == position))
        usage_by_batch.append([row.pemakaian_listrik for row in job.result().collect()])
        quarantined_by_batch.append(
            job.quarantine.read(job.warehouse.release()).collect()
        )
    assert usage_by_batch == [[100], [], [], [7]]
    reasons = "id_waktu:not_null,pemakaian_air:non_negative"
    expected_row = (30, 1, "kemarin", 1, 1, "100", "-5", "1000", reasons)
    assert quarantined_by_batch == [[], [expected_row], [expected_row], []]


def test_id_collision_lookback_is_exactly_one_week(spark, tmp_path):
    start = datetime(2024, 3, 5)
    week = timedelta(hours=168)
    timestamps = [
        start,
        start + week,
        start + week + timedelta(microseconds=1),
        start + 5 * week,
    ]
    bills = [
        make_bill(1, tenant=tenant_id, at=timestamp)
        for tenant_id, timestamp in enumerate(timestamps)
    ]
    landing_dir = write_landing_tables(tmp_path, raw_bills=bills)
    job = IdCollisions.in_scratch(spark)
    *_, alerts = run_single_bill_batches(job, landing_dir)
    assert sorted((row.tenant_a, row.tenant_b) for row in alerts) == [(0, 1), (1, 2)]
    assert job.warehouse.read("recent_arrivals").count() == 1


def test_consecutive_missing_readings_alert_once_despite_arrival_gaps(spark, tmp_path):
    bills = [make_bill(n, kwh="Rusak", at=datetime(2020 + n, 1, 1)) for n in range(4)]
    alerts_by_batch = run_single_bill_batches(
        MeterFaultAlerts.in_scratch(spark),
        write_landing_tables(tmp_path, raw_bills=bills),
    )
    assert list(alerts_by_batch) == [[], [], [(30, 2, 1, 10)], [(30, 2, 1, 10)]]


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    rng, expected = random.Random(8), {}
    warehouse = Warehouse(spark, str(tmp_path))
    table = KeyedTable("t", ("k",), compact_every=3)
    for _ in range(8):
        changes = {key: rng.choice([None, 1, 2, 3]) for key in rng.sample(range(12), 5)}
        draft = warehouse.draft()
        table.upsert(
            draft,
            create_local_dataframe(spark, changes.items(), "k int, v int"),
            F.isnull("v"),
        )
        draft.publish()
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(table.read(warehouse.release()).collect(), expected.items())
    assert warehouse.read("t_changes").count() == 5
