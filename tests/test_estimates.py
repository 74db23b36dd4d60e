"""Compare sketch estimates and fitted models with exact results."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterhouse.operators.staging import create_local_dataframe
from meterhouse.plans.estimates.percentiles import (
    approx_bill_percentiles,
    approx_imputation_medians,
)
from meterhouse.plans.estimates.tenant_counts import (
    approx_active_tenants,
    approx_heavy_tenants,
    find_heavy_hitter_tenants,
)
from meterhouse.plans.meters.benchmarks import electricity_limits_by_type
from meterhouse.plans.meters.usage_index import like_for_like_index, monthly_usage_index
from tests.brute_force import group_by_key, sigma_clip
from tests.compare import assert_same_rows, sql_records


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_rank_within_error(estimate, values, probability, error):
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (probability + error) * len(values) + 1
    )
    assert (
        sum(value > estimate for value in values)
        <= (1 - probability + error) * len(values) + 1
    )


def test_approximate_medians(spark, folder):
    rows = sql_records("bill_amounts", folder)
    values = group_by_key(
        (row["measure"], row["amount"]) for row in rows if row["amount"] is not None
    )
    actual = approx_imputation_medians(spark, folder).collect()
    assert {row.measure: row.known for row in actual} == {
        m: len(v) for m, v in values.items()
    }
    for row in actual:
        assert_rank_within_error(row.median_estimate, values[row.measure], 0.5, 0.001)


def test_approximate_bill_percentiles(spark, folder):
    facts = sql_records("wide_facts", folder)
    totals = group_by_key(
        ((f["tahun"], f["sektor_industri"]), f["biaya_akhir"]) for f in facts
    )
    actual = approx_bill_percentiles(spark, folder).collect()
    assert {row[:2]: row.bills for row in actual} == {
        key: len(v) for key, v in totals.items()
    }
    for row in actual:
        for estimate, probability in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_rank_within_error(estimate, totals[row[:2]], probability, 0.002)


def test_approximate_active_tenants(spark, folder):
    tenants = group_by_key(
        (label, row["id_tenant"])
        for row in sql_records("latest_bills", folder)
        if (day := row["tanggal_tagihan"]) and row["id_tenant"] is not None
        for label in (
            "all",
            f"{day:%Y}",
            f"{day:%Y}-Q{(day.month + 2) // 3}",
            f"{day:%Y-%m}",
        )
    )
    actual = approx_active_tenants(spark, folder).collect()
    assert {row.period_label: row.bills for row in actual} == {
        p: len(t) for p, t in tenants.items()
    }
    for row in actual:
        exact_count = len(set(tenants[row.period_label]))
        assert row.tenants_estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def assert_heavy_hitters(actual, counts):
    total_rows = counts.total()
    estimates = {row.id_tenant: row.rows_estimate for row in actual}
    assert {row.total_rows for row in actual} == {total_rows}
    assert {
        tenant for tenant, count in counts.items() if count > 0.002 * total_rows
    } <= estimates.keys()
    for tenant, estimate in estimates.items():
        assert counts[tenant] >= 0.001 * total_rows >= abs(estimate - counts[tenant])


def test_heavy_hitter_tenants(spark, folder):
    tenants = [row["id_tenant"] for row in sql_records("parsed_bills", folder)]
    counts = Counter(tenant for tenant in tenants if tenant is not None)
    assert_heavy_hitters(approx_heavy_tenants(spark, folder).collect(), counts)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    tenant = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 330 == 1, -2)
        .when(row_id % 750 == 2, -3)
    )
    raw_df = spark.range(400_000).select(tenant.otherwise(row_id).alias("tenant_id"))
    assert_heavy_hitters(
        find_heavy_hitter_tenants(raw_df).collect(),
        Counter(raw_df.toArrow()[0].to_pylist()),
    )


def test_electricity_limits(spark, folder):
    unit_types = {
        row["id_properti"]: row["tipe_unit"] for row in sql_records("dim_unit", folder)
    }
    readings = group_by_key(
        (unit_types[row["id_properti"]], abs(row["pemakaian_listrik"]))
        for row in sql_records("latest_bills", folder)
        if row["id_properti"] in unit_types and row["pemakaian_listrik"] is not None
    )
    expected = [
        (unit_type, *sigma_clip(values)) for unit_type, values in readings.items()
    ]
    assert_same_rows(electricity_limits_by_type(spark, folder).collect(), expected)


def test_usage_index_matches_dense_least_squares(spark, small_dir):
    rows = [row for row in sql_records("unit_month_usage", small_dir) if row["kwh"]]
    unit_counts = Counter(row["bill_month"] for row in rows)
    terms = [*unit_counts, *{row["id_properti"] for row in rows}]
    design = [
        [term in (row["bill_month"], row["id_properti"]) for term in terms]
        for row in rows
    ]
    solution = np.linalg.lstsq(
        np.array(design, float), np.log([row["kwh"] for row in rows])
    )[0]
    effects = dict(zip(terms, solution, strict=True))
    base_month = max(sorted(unit_counts), key=unit_counts.get)
    expected = [
        (month, n, math.exp(effects[month] - effects[base_month]))
        for month, n in unit_counts.items()
    ]
    assert_same_rows(monthly_usage_index(spark, small_dir).collect(), expected)


def test_usage_index_covers_only_months_connected_by_shared_units(spark):
    readings = [
        (1, 1, 10),
        (1, 2, 20),
        (2, 2, 5),
        (2, 3, 15),
        (3, 1, 9),
        (4, 7, 1),
        (4, 8, 2),
    ]
    readings += [(1, 7, 0), (2, 9, None)]
    rows = [(unit, date(2024, month, 1), kwh) for unit, month, kwh in readings]
    usage_df = create_local_dataframe(
        spark, rows, "id_properti bigint, bill_month date, kwh double"
    )
    actual = [
        (month.month, *rest) for month, *rest in like_for_like_index(usage_df).collect()
    ]
    assert_same_rows(
        actual, [(1, 2, 1.0), (2, 2, 2.0), (3, 1, 6.0), (7, 1, None), (8, 1, None)]
    )


def test_usage_index_with_thousands_of_sparse_months(spark):
    dense_rows = [
        (unit, date(2024, month, 1), 10.0 * month)
        for unit in range(1500)
        for month in (1, 2)
    ]
    sparse_rows = [
        (n, date(1700 + n // 12, n % 12 + 1, 1), n + 1.0) for n in range(3000)
    ]
    usage_df = create_local_dataframe(
        spark,
        dense_rows + sparse_rows,
        "id_properti bigint, bill_month date, kwh double",
    )
    expected = [
        (month, 1, kwh / 10 if unit < 1500 else None)
        for unit, month, kwh in sparse_rows
    ]
    expected += [(date(2024, month, 1), 1500, float(month)) for month in (1, 2)]
    assert_same_rows(like_for_like_index(usage_df).collect(), expected)
