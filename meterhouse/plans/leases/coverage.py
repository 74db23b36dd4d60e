"""Billing coverage checks: leases without bills, and bills without leases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.dates import month_number, explode_months
from meterhouse.operators.intervals import merge_intervals, max_claim_per_day
from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import stage
from meterhouse.plans.cleaning.bills import (
    latest_bills,
    get_latest_versions,
    parse_bills,
)
from meterhouse.plans.leases.terms import read_valid_leases
from meterhouse.rules import DEFAULT_CALENDAR, BillingCalendar
from meterhouse.sources.landing import read_landing

_TENANCY_KEYS = ["id_tenant", "id_properti"]
_MONTHS_PER_SPAN = 64


def find_unbilled_months(
    valid_leases: DataFrame,
    raw_bills: DataFrame,
    calendar: BillingCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return the lease months whose expected bill is missing or was dropped by deduplication.

    A tenancy's billed months are encoded as one bitmask per 64-month span. Any number of its bills
    thus pre-aggregate to a row or two before the shuffle, and no task holds a row per month.
    """

    def span_index(date_col: Column | str) -> Column:
        month_offset = month_number(date_col) - month_number(
            F.lit(calendar.first_month)
        )
        return F.floor(month_offset / _MONTHS_PER_SPAN)

    def month_bit(date_col: str) -> Column:
        bit_position = month_number(date_col) % _MONTHS_PER_SPAN
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

    def flag_bills(bills: DataFrame, is_kept: bool) -> DataFrame:
        return bills.select(
            *_TENANCY_KEYS, "tanggal_tagihan", F.lit(is_kept).alias("is_kept")
        )

    def contains_bill_month(bitmask_col: str) -> Column:
        return F.zeroifnull(bitmask_col).bitwiseAND(month_bit("bill_month")) != 0

    bill_bit = month_bit("tanggal_tagihan")
    billed_masks = (
        flag_bills(parse_bills(raw_bills), is_kept=False)
        .union(flag_bills(get_latest_versions(raw_bills), is_kept=True))
        .groupBy(*_TENANCY_KEYS, span_index("tanggal_tagihan").alias("span"))
        .agg(
            F.bit_or(bill_bit).alias("sent"),
            F.bit_or(F.when(F.col("is_kept"), bill_bit)).alias("kept"),
        )
    )

    start = F.greatest(F.trunc("first_day", "month"), F.lit(calendar.first_month))
    end = F.least("last_day", F.lit(calendar.last_month))
    billable_leases = valid_leases.filter(start <= end)
    billable_leases = billable_leases.withColumn(
        "span", F.explode(F.sequence(span_index(start), span_index(end)))
    )
    unbilled_months = (
        Lookup(stage(billed_masks), *_TENANCY_KEYS, "span")
        .join(billable_leases, "left", spread_by="lease_id")
        .select("*", explode_months(start, end))
        .filter(
            (span_index("bill_month") == F.col("span")) & ~contains_bill_month("kept")
        )
        .withColumn(
            "cause",
            F.when(contains_bill_month("sent"), "superseded").otherwise("absent"),
        )
    )
    return unbilled_months.select("lease_id", "bill_month", *_TENANCY_KEYS, "cause")


def find_unleased_bills(
    deduplicated_bills: DataFrame, valid_leases: DataFrame
) -> DataFrame:
    """Return bills dated outside every lease of their tenant and unit, with that day's lessee."""
    terms = merge_intervals(valid_leases, _TENANCY_KEYS).groupBy(*_TENANCY_KEYS)
    terms = stage(
        terms.agg(F.collect_list(F.struct("first_day", "last_day")).alias("terms"))
    )

    day = F.col("day")
    bills = deduplicated_bills.select(
        "trx_id", F.col("tanggal_tagihan").alias("day"), *_TENANCY_KEYS
    ).dropna()
    is_leased = F.exists(
        "terms", lambda term: day.between(term.first_day, term.last_day)
    )
    with_terms = Lookup(terms, *_TENANCY_KEYS).join(
        stage(bills), "left", spread_by="trx_id"
    )
    unleased = stage(with_terms.filter(F.isnull("terms") | ~is_leased).drop("terms"))

    lease_priority = F.struct("first_day", "lease_id", "id_tenant")
    lessees = max_claim_per_day(
        valid_leases, unleased, "id_properti", lease_priority
    ).selectExpr("id_properti", "day", "claim.id_tenant AS holder_tenant")
    with_lessee = Lookup(stage(lessees), "id_properti", "day").join(
        unleased, "left", spread_by="trx_id"
    )
    return with_lessee.select(
        "trx_id", day.alias("tanggal_tagihan"), *_TENANCY_KEYS, "holder_tenant"
    )


def missing_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing calendar months in which a lease should have been billed and wasn't."""
    raw_bills = read_landing(spark, data_dir, "raw_bills")
    return find_unbilled_months(read_valid_leases(spark, data_dir), raw_bills)


def bills_without_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills issued to a tenant with no active lease on the unit on the bill date."""
    return find_unleased_bills(
        latest_bills(spark, data_dir), read_valid_leases(spark, data_dir)
    )
