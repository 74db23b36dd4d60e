"""Lease validation and overlap detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.intervals import join_covered_days
from meterhouse.operators.joins import many_to_many_join
from meterhouse.operators.staging import stage
from meterhouse.sources.landing import read_landing


def get_valid_leases(leases: DataFrame) -> DataFrame:
    """Return the distinct leases that have a tenant, a unit and a valid date range.

    `last_day` is `end_date`, or `date.max` for an open-ended lease.
    """
    terms = leases.select(
        "lease_id",
        F.col("tenant_id").alias("id_tenant"),
        F.col("properti_id").alias("id_properti"),
        F.col("start_date").alias("first_day"),
        F.coalesce("end_date", F.lit(date.max)).alias("last_day"),
        "end_date",
    )
    has_keys = F.isnotnull("id_tenant") & F.isnotnull("id_properti")
    return terms.filter(has_keys & (F.col("first_day") <= F.col("last_day"))).distinct()


def read_valid_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid leases from the landing table."""
    return get_valid_leases(read_landing(spark, data_dir, "leases"))


def find_overlaps(valid_leases: DataFrame) -> DataFrame:
    """Return the pairs of leases on the same unit whose date ranges overlap.

    Two ranges overlap if and only if one contains the other's start date. Each lease is joined to
    the start dates it covers, then to the leases starting on them, avoiding non-overlapping pairs.
    """
    leases = stage(valid_leases)
    lease_starts = leases.select(
        "id_properti",
        F.col("first_day").alias("day"),
        F.struct("lease_id", "id_tenant", "end_date").alias("other"),
    )
    covered_starts = stage(
        join_covered_days(leases, lease_starts, "id_properti", spread_by="lease_id")
    )
    pairs = many_to_many_join(
        covered_starts,
        lease_starts,
        ["id_properti", "day"],
        spread_by=("lease_id", "other"),
    )
    return pairs.filter("first_day < day OR lease_id < other.lease_id").select(
        F.least("lease_id", "other.lease_id").alias("lease_a"),
        F.greatest("lease_id", "other.lease_id").alias("lease_b"),
        "id_properti",
        F.col("day").alias("overlap_from"),
        F.least("end_date", "other.end_date").alias("overlap_to"),
        (F.col("id_tenant") == F.col("other.id_tenant")).alias("same_tenant"),
    )


def overlapping_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlapping leases on the same unit, which cause a meter to be billed twice."""
    return find_overlaps(read_valid_leases(spark, data_dir))
