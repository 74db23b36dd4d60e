"""Test model accuracy on held-out data and output validity on edge cases."""

import math
import random
import statistics
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterhouse.operators.staging import create_local_dataframe
from meterhouse.plans.meters.series import unit_month_usage
from meterhouse.plans.models.audit_scores import bill_anomaly_scores
from meterhouse.plans.models.electricity import (
    forecast_readings,
    forecast_unit_electricity,
    predict_missing_electricity,
)
from meterhouse.plans.models.tenant_profiles import (
    predict_tenant_sector,
    segment_tenants,
    tenant_usage_segments,
)
from meterhouse.plans.star.dimensions import build_tenants_from_landing
from tests.brute_force import group_by_key
from tests.compare import assert_same_rows, run_sql, sql_records
from tests.tables import make_bill, tenant, unit, write_landing_tables


def is_held_out(unit_id, month) -> bool:
    return (unit_id + month.month) % 10 == 0


def test_predictions_beat_unit_median_baseline(spark, medium_dir):
    train_by_unit = group_by_key(
        (row["id_properti"], row["kwh"])
        for row in sql_records("unit_month_usage", medium_dir)
        if row["kwh"] is not None
        and not is_held_out(row["id_properti"], row["bill_month"])
    )
    all_train_kwh = [kwh for readings in train_by_unit.values() for kwh in readings]
    test_rows = (
        predict_missing_electricity(spark, medium_dir)
        .filter("row_role = 'test'")
        .collect()
    )
    medians = [
        statistics.median(train_by_unit.get(row.id_properti, all_train_kwh))
        for row in test_rows
    ]
    actual = np.array([row.actual_kwh for row in test_rows])
    mae = np.abs(actual - [row.predicted_kwh for row in test_rows]).mean()
    assert mae <= 0.6 * np.abs(actual - medians).mean()


def test_predicts_every_missing_or_held_out_reading(spark, awkward_dir):
    expected = [
        (unit_id, month, "fill" if kwh is None else "test", kwh)
        for unit_id, month, _, _, kwh, _ in run_sql("unit_month_usage", awkward_dir)[1]
        if kwh is None or is_held_out(unit_id, month)
    ]
    predictions = predict_missing_electricity(spark, awkward_dir).collect()
    assert_same_rows([row[:4] for row in predictions], expected)
    assert all(0 <= row.predicted_kwh <= 50000 for row in predictions)


def test_held_out_readings_do_not_leak_into_predictions(spark, tmp_path):
    def predict(held_out_kwh):
        unit_months = [
            (unit_id, date(2024, month, 1))
            for unit_id in range(9)
            for month in range(1, 13)
        ]
        bills = [
            make_bill(
                n,
                f"{day}",
                unit=u,
                kwh=held_out_kwh if is_held_out(u, day) else f"{90 + n % 17}",
            )
            for n, (u, day) in enumerate(unit_months)
        ]
        landing_dir = write_landing_tables(tmp_path / held_out_kwh, raw_bills=bills)
        return (
            predict_missing_electricity(spark, landing_dir).drop("actual_kwh").collect()
        )

    assert_same_rows(predict("1"), predict("49999"))


def test_forecast_beats_last_reading_baseline(spark, medium_dir):
    forecasts_df = forecast_unit_electricity(spark, medium_dir)
    test_rows = forecasts_df.filter(
        "origin_month = '2025-11-01' AND actual_kwh IS NOT NULL"
    ).collect()
    total_abs_error = sum(abs(row.forecast_kwh - row.actual_kwh) for row in test_rows)
    assert total_abs_error <= 0.65 * sum(
        abs(row.last_kwh - row.actual_kwh) for row in test_rows
    )


def test_forecast_covers_all_units_with_readings_without_lookahead(spark, awkward_dir):
    origin = date(2024, 6, 1)
    usage_df = unit_month_usage(spark, awkward_dir)
    readings = {
        (r.id_properti, r.bill_month): r.kwh
        for r in usage_df.collect()
        if r.kwh is not None
    }
    last_kwh_by_unit = {
        unit_id: kwh
        for (unit_id, month), kwh in sorted(readings.items())
        if month <= origin
    }
    expected = [
        (unit_id, origin, month, readings.get((unit_id, month)), kwh)
        for unit_id, kwh in last_kwh_by_unit.items()
        for month in (date(2024, month_num, 1) for month_num in range(7, 13))
    ]
    tenants = build_tenants_from_landing(spark, awkward_dir)
    forecasts_df = forecast_readings(usage_df, tenants, [origin])
    assert_same_rows(forecasts_df.drop("forecast_kwh").collect(), expected)
    assert all(0 <= row.forecast_kwh <= 50000 for row in forecasts_df.collect())

    no_lookahead_df = forecast_readings(
        usage_df.filter(F.col("bill_month") <= origin), tenants, [origin]
    )
    assert_same_rows(
        forecasts_df.drop("actual_kwh").collect(),
        no_lookahead_df.drop("actual_kwh").collect(),
    )


def test_sector_predictions_beat_majority_class_baseline(spark, medium_dir):
    predictions = predict_tenant_sector(spark, medium_dir).collect()
    splits = group_by_key((row.row_role, row) for row in predictions)
    ((majority_class, _),) = Counter(
        row.known_sector for row in splits["train"]
    ).most_common(1)
    accuracy = statistics.mean(
        row.predicted_sector == row.known_sector for row in splits["test"]
    )
    assert accuracy >= 0.5 + statistics.mean(
        row.known_sector == majority_class for row in splits["test"]
    )


def test_every_billed_tenant_gets_a_sector_seen_in_training(spark, awkward_dir):
    billed_ids = {
        row["id_tenant"] for row in sql_records("unit_month_usage", awkward_dir)
    }
    exported_ids = {
        row["id_tenant"] for row in sql_records("clean_tenants", awkward_dir)
    }
    predictions = predict_tenant_sector(spark, awkward_dir).collect()
    assert sorted(row.id_tenant for row in predictions) == sorted(
        billed_ids & exported_ids
    )
    assert {row.row_role for row in predictions} == {"train", "test", "fill"}
    train_sectors = {row.known_sector for row in predictions if row.row_role == "train"}
    assert {row.predicted_sector for row in predictions} <= train_sectors


def test_segments_are_compact_and_converged(spark, medium_dir):
    facts_by_tenant = group_by_key(
        (row["id_tenant"], row) for row in sql_records("dated_facts", medium_dir)
    )
    features = np.array(
        [
            [
                math.log1p(statistics.mean(row["pemakaian_listrik"] for row in rows)),
                math.log1p(statistics.mean(row["pemakaian_air"] for row in rows)),
                math.log(len({row["id_properti"] for row in rows})),
            ]
            for _, rows in sorted(facts_by_tenant.items())
        ]
    )
    result = np.array(sorted(tenant_usage_segments(spark, medium_dir).collect()))
    points = result[:, 1:4]
    segments = result[:, 4].astype(int)
    assert points == pytest.approx((features - features.mean(0)) / features.std(0))
    assert set(segments) == set(range(5))

    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == segments).mean() >= 0.99
    assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_usage_profiles_get_one_segment_each(spark, kinds):
    usage = [10] * 3000 + [11, 12, 13, 40_000][: kinds - 1]
    facts_df = create_local_dataframe(
        spark,
        [(tenant_id, 1, kwh, 7) for tenant_id, kwh in enumerate(usage)],
        "id_tenant bigint, id_properti bigint, pemakaian_listrik int, pemakaian_air int",
    )
    profiles = (
        segment_tenants(facts_df)
        .select("z_kwh", "z_water", "segment")
        .distinct()
        .collect()
    )
    assert len(profiles) == len({row.segment for row in profiles}) == kinds
    assert {row.z_water for row in profiles} == {0}


def test_injected_anomalies_rank_first_with_correct_cause(spark, tmp_path):
    rng = random.Random(9)
    anomalies = {30: ("electricity", 0), 77: ("water", 1), 140: ("service_charge", 2)}
    bills = []
    for trx_id in range(240):
        unit_id, month = divmod(trx_id, 12)
        amounts = [
            (unit_id + 5) * scale * rng.uniform(0.9, 1.1) for scale in (100, 10)
        ] + [9e5]
        if trx_id in anomalies:
            amounts[anomalies[trx_id][1]] *= 4
        raw_amounts = [f"{amount:.2f}" for amount in amounts]
        bills.append(make_bill(trx_id, f"1/{month + 1}/2024", 1, unit_id, *raw_amounts))
    units = [unit(unit_id, building=(unit_id + 5) * 10.0) for unit_id in range(20)]
    landing_dir = write_landing_tables(
        tmp_path, raw_bills=bills, raw_tenants=[tenant(1)], property_units=units
    )

    top_rows = (
        bill_anomaly_scores(spark, landing_dir).filter("audit_rank <= 3").collect()
    )
    assert {row.trx_id: row.main_cause for row in top_rows} == {
        n: c for n, (c, _) in anomalies.items()
    }


@pytest.mark.usefixtures("as_if_large")
def test_every_fact_is_scored_and_ranked(spark, awkward_dir):
    ranked = bill_anomaly_scores(spark, awkward_dir).orderBy("audit_rank").collect()
    facts = sql_records("dated_facts", awkward_dir)
    assert [row.audit_rank for row in ranked] == list(range(1, len(facts) + 1))
    scores = [row.anomaly_score for row in ranked]
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)
