"""Pair generation for a hot key spans many tasks, even with broadcasts and partition coalescing."""

from datetime import date, datetime, timedelta

import pytest

from meterhouse.operators.intervals import join_covered_days
from meterhouse.operators.staging import create_local_dataframe
from meterhouse.plans.leases.terms import find_overlaps, get_valid_leases
from meterhouse.plans.tenants.matching import find_similar_names
from meterhouse.schemas import DIM_TENANT
from meterhouse.sources.landing import LANDING_SCHEMAS
from meterhouse.streaming.alerts import find_collisions
from tests.compare import largest_task_share
from tests.settings import changed_settings

NUM_RECORDS = 2_000
TOTAL_PAIRS = NUM_RECORDS * (NUM_RECORDS - 1) // 2


@pytest.fixture(autouse=True, params=["10m", "-1"])
def with_and_without_broadcasts(request, spark):
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


def assert_balanced_across_tasks(pairs_df, expected_count: int):
    assert pairs_df.count() == expected_count
    assert largest_task_share(pairs_df) < 0.3


def test_identical_name_pairs_are_balanced(spark):
    tenants_df = create_local_dataframe(
        spark, [(n, "PT Sama", "s", "c") for n in range(NUM_RECORDS)], DIM_TENANT.ddl
    )
    assert_balanced_across_tasks(
        find_similar_names(tenants_df.coalesce(1)), TOTAL_PAIRS
    )


def test_lease_joins_for_single_unit_are_balanced(spark):
    rows = [
        (n, n, 1, date(2020, 1, 1) + timedelta(n % 3), None) for n in range(NUM_RECORDS)
    ]
    leases_df = get_valid_leases(
        create_local_dataframe(spark, rows, LANDING_SCHEMAS["leases"])
    )
    assert_balanced_across_tasks(find_overlaps(leases_df), TOTAL_PAIRS)
    days_df = spark.range(500).selectExpr(
        "1L AS id_properti", "date'2021-01-01' + int(id) AS day"
    )
    assert_balanced_across_tasks(
        join_covered_days(leases_df, days_df, "id_properti", spread_by="lease_id"),
        NUM_RECORDS * 500,
    )


def test_collisions_for_single_transaction_id_are_balanced(spark):
    rows = [
        (n, 1, n % 2, 1, datetime(2024, 6, 22), 19_896, True)
        for n in range(NUM_RECORDS)
    ]
    id_ddl = "src_pos long, trx_id long, tenant_id long, properti_id long"
    time_ddl = "received_at timestamp_ntz, day int, is_new boolean"
    arrivals_df = create_local_dataframe(spark, rows, f"{id_ddl}, {time_ddl}")
    assert_balanced_across_tasks(
        find_collisions(arrivals_df.coalesce(1)), (NUM_RECORDS // 2) ** 2
    )
