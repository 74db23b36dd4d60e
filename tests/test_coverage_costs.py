"""Check that unbilled months are found without aggregating to one row per tenancy and month."""

from datetime import date

from meterhouse.operators.staging import stage
from meterhouse.plans.leases import coverage
from meterhouse.plans.leases.terms import read_valid_leases
from meterhouse.rules import BillingCalendar
from meterhouse.sources.landing import read_landing
from tests.costs import max_aggregate_rows
from tests.tables import make_bill, write_landing_tables


def test_aggregate_size_is_bounded_for_twelve_year_calendar(
    spark, tmp_path, monkeypatch
):
    months = [
        date(year, month, 1) for year in range(2014, 2026) for month in range(1, 13)
    ]
    billed_months = [months[n] for n in (0, 23, 63, 64, 143)]
    superseded_month = months[128]
    bills = [
        make_bill(0, str(superseded_month)),
        *[make_bill(n, str(month)) for n, month in enumerate(billed_months)],
    ]
    leases = [(n, n, n, date(2010, 5, 5), None) for n in range(1, 11)]
    folder = write_landing_tables(tmp_path, raw_bills=bills, leases=leases)
    aggregate_row_counts = []

    def measure_and_stage(df):
        aggregate_row_counts.append(max_aggregate_rows(df))
        return stage(df)

    monkeypatch.setattr(coverage, "stage", measure_and_stage)
    unbilled_df = coverage.find_unbilled_months(
        read_valid_leases(spark, folder),
        read_landing(spark, folder, "raw_bills"),
        BillingCalendar(months[0], months[-1]),
    )
    assert max(max_aggregate_rows(unbilled_df), *aggregate_row_counts) < len(months)
    assert sorted(unbilled_df.collect()) == [
        (
            n,
            month,
            n,
            n,
            "superseded" if (n, month) == (1, superseded_month) else "absent",
        )
        for n in range(1, 11)
        for month in months
        if n > 1 or month not in billed_months
    ]
