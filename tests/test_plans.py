"""Test the physical plan properties that matter for performance on large tables."""

import re

import pytest

from meterhouse.plans.cleaning.bills import (
    get_latest_with_raw_values,
    latest_bills,
    get_latest_versions,
)
from meterhouse.plans.cleaning.spellings import raw_value_shapes, recover_bill_dates
from meterhouse.plans.leases.coverage import bills_without_lease, missing_bills
from meterhouse.plans.leases.occupancy import estate_occupancy
from meterhouse.plans.leases.terms import overlapping_leases
from meterhouse.plans.loading.reload import create_loaded_warehouse, read_star
from meterhouse.plans.meters.series import (
    interpolate_readings,
    meter_fault_runs,
    usage_spikes,
)
from meterhouse.plans.reports.extract import read_archived_reports
from meterhouse.plans.revenue.charts import build_revenue_cube, monthly_trend
from meterhouse.plans.revenue.rerating import tariff_rerating
from meterhouse.plans.star.build import build_from_landing, dim_time
from meterhouse.plans.tenants.accounts import monthly_statements
from meterhouse.plans.tenants.matching import similar_tenant_names
from meterhouse.sources.landing import read_landing
from meterhouse.sources.reports import BILL_REPORT
from tests.compare import assert_matches_sql
from tests.settings import changed_settings

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_deduplication_uses_one_shuffle_and_no_sort(spark, small_dir, plan):
    report_df = read_archived_reports(spark, small_dir, BILL_REPORT).positioned_rows()
    for plan_text in map(
        plan, (latest_bills(spark, small_dir), get_latest_versions(report_df))
    ):
        assert (
            plan_text.count("Exchange") == 1
            and "partial_max_by" in plan_text
            and "Sort" not in plan_text
        )


def test_time_dimension_prunes_amount_columns(spark, small_dir, plan):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", plan(dim_time(spark, small_dir), "formatted")
    )
    assert read_schemas == ["struct<src_pos:bigint,trx_id:bigint,tanggal:string>"]


def test_foreign_key_checks_on_large_dimensions_do_not_shuffle_bills(
    spark, medium_dir, plan
):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert "Exchange hash" not in plan(
            build_from_landing(spark, medium_dir).bills.accepted
        )


def test_parsing_and_billing_codegen_stays_below_huge_method_limit(
    spark, small_dir, plan
):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            latest_bills(spark, small_dir),
            get_latest_with_raw_values(read_landing(spark, small_dir, "raw_bills")),
            build_from_landing(spark, small_dir).bills.accepted,
            raw_value_shapes(spark, small_dir),
            recover_bill_dates(spark, small_dir),
        ):
            method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
            assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


@pytest.mark.parametrize("job", [interpolate_readings, meter_fault_runs, usage_spikes])
def test_per_unit_windows_share_one_shuffle(spark, small_dir, plan, job):
    assert plan(job(spark, small_dir)).count("Exchange") == 3


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [
        bills_without_lease,
        estate_occupancy,
        missing_bills,
        overlapping_leases,
        similar_tenant_names,
        tariff_rerating,
    ],
)
def test_range_and_similarity_joins_are_equi_joins_without_python_udfs(
    spark, small_dir, plan, job
):
    assert not re.search("Cartesian|NestedLoop|Python", plan(job(spark, small_dir)))


def test_stored_star_schema_supports_analytics_and_partition_pruning(
    spark, small_dir, plan
):
    star = read_star(create_loaded_warehouse(spark, small_dir).release())
    june_df = star.fact_bills.filter("bill_month = '2024-06-01'")
    assert re.search(r"PartitionFilters: \[.*2024-06-01", plan(june_df, "formatted"))
    assert_matches_sql(monthly_trend(star), "revenue_trend", small_dir)
    assert_matches_sql(build_revenue_cube(star), "revenue_cube", small_dir)
    assert_matches_sql(monthly_statements(star), "tenant_statements", small_dir)
