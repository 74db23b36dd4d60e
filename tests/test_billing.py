"""Tests for billing rules, using inputs small enough to verify by hand."""

from decimal import Decimal

from meterhouse import BillingRules
from meterhouse.plans.cleaning.bills import clean_bills
from meterhouse.plans.meters.series import usage_spikes
from meterhouse.plans.quality.rejects import rejected_bills
from meterhouse.plans.star.build import (
    build_star,
    dim_tenant,
    dim_time,
    fact_bills,
    read_star_inputs,
)
from meterhouse.schemas import MEASURES
from tests.tables import make_bill, tenant, unit, write_landing_tables


def landing(folder, *bills, tenants=(tenant(1),)):
    return write_landing_tables(
        folder, raw_bills=bills, raw_tenants=tenants, property_units=[unit(1)]
    )


def test_median_is_computed_after_deduplication_and_abs_but_before_capping(
    spark, tmp_path
):
    readings = [
        (1, "1"),
        (1, "-40000"),
        (2, "10"),
        (3, "55000"),
        (4, "400000"),
        (5, "Rusak"),
    ]
    folder = landing(
        tmp_path, *[make_bill(trx_id, kwh=kwh) for trx_id, kwh in readings]
    )
    cleaned = dict(
        clean_bills(spark, folder).select("trx_id", "pemakaian_listrik").collect()
    )
    assert cleaned == {1: 40000, 2: 10, 3: 50000, 4: 50000, 5: 47500}


def test_measures_are_independently_rounded_half_away_from_zero(spark, tmp_path):
    folder = landing(
        tmp_path, make_bill(1, kwh="1,005", water="2,675", service="-0,125")
    )
    actual = fact_bills(spark, folder).select(*MEASURES).first()
    expected = ["1.01", "1507.50", "2.68", "13375.00", "-0.13", "150.75", "15033.13"]
    assert list(actual) == [Decimal(text) for text in expected]


def test_applies_custom_rates_cap_and_typo_corrections(spark, tmp_path):
    folder = landing(
        tmp_path, make_bill(1, kwh="900"), tenants=[tenant(1, sector="gudang ")]
    )
    rules = BillingRules(
        2000, 7000, 7, kwh_cap=500, sector_typos={"gudang": "Logistik"}
    )
    star = build_star(*read_star_inputs(spark, folder), rules).star
    assert star.fact_bills.first().biaya_akhir == 1_000_000 + 70_000 + 1000 + 70_000
    assert star.dim_tenant.first().sektor_industri == "Logistik"


def test_bills_are_quarantined_with_raw_values_when_amount_cannot_be_imputed(
    spark, tmp_path
):
    folder = landing(tmp_path, make_bill(1, water="meter rusak"))
    violations = rejected_bills(spark, folder, str(tmp_path / "held")).collect()
    assert {(row.column_name, row.rule_name) for row in violations} == {
        (name, "not_null") for name in ("pemakaian_air", "tagihan_air", "biaya_akhir")
    }
    assert (
        spark.read.parquet(str(tmp_path / "held")).first().pemakaian_air
        == "meter rusak"
    )


def test_time_keys_follow_first_occurrence_after_deduplication(spark, tmp_path):
    bill_dates = [
        (1, "2024-01-01"),
        (2, "2024-09-09"),
        (3, "1/1/2024"),
        (1, "2024-05-05"),
    ]
    folder = landing(tmp_path, *[make_bill(*row) for row in bill_dates])
    keys = {row.bulan_angka: row.id_waktu for row in dim_time(spark, folder).collect()}
    assert keys == {9: 1, 1: 2, 5: 3}


def test_rejected_tenant_does_not_fall_back_to_earlier_export(spark, tmp_path):
    folder = landing(
        tmp_path, tenants=[tenant(1), tenant(1, country=None), tenant(2, name=None)]
    )
    valid_rows = dim_tenant(spark, folder, str(tmp_path / "held")).collect()
    assert valid_rows == [(2, "Tenant Tidak Diketahui", "Logistik", "Selvaria")]
    quarantined_df = spark.read.parquet(str(tmp_path / "held")).select(
        "id_tenant", "reasons"
    )
    assert quarantined_df.collect() == [(1, "asal_negara:not_null")]


def test_exactly_twice_the_baseline_is_not_a_spike(spark, tmp_path):
    readings = enumerate(["0,1", "0,7"] * 3, start=1)
    history = [
        make_bill(month, f"2024-0{month}-01", kwh=text, water=text)
        for month, text in readings
    ]
    folder = landing(
        tmp_path, *history, make_bill(7, "2024-07-01", kwh="0,8", water="0,81")
    )
    assert [row.meter for row in usage_spikes(spark, folder).collect()] == ["water"]
