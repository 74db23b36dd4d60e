"""Dry run of a full reload: previewing fact table changes before anything is written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.changes import diff_by_key
from meterhouse.operators.staging import run_concurrently
from meterhouse.plans.reports.extract import read_archived_delivery
from meterhouse.plans.star.build import build_star, read_star_inputs
from meterhouse.plans.star.facts import FACT_VALUES
from meterhouse.sources.reports import Reports, with_delivery_position


def diff_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the bills that differ between two sets of facts, ignoring renumbered time keys."""
    return diff_by_key(old, new, "trx_id", FACT_VALUES).select(
        "trx_id",
        "change_kind",
        F.col("old.biaya_akhir").alias("old_total"),
        F.col("new.biaya_akhir").alias("new_total"),
    )


def append_delivery(landing_rows: DataFrame, reports: Reports) -> DataFrame:
    """Append a delivery's rows to the landing rows."""
    delivery_rows = reports.rows()
    return (
        with_delivery_position(landing_rows)
        .select(*delivery_rows.columns)
        .union(delivery_rows)
    )


def reload_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that a reload with the archived delivery would insert, update or delete.

    The delivery shifts the medians, so imputed bills outside the delivery can change too.
    """
    raw_bills, raw_tenants, raw_units = read_star_inputs(spark, data_dir)

    def build_star_with_delivery():
        bills, tenants = read_archived_delivery(spark, data_dir)
        return build_star(
            append_delivery(raw_bills, bills),
            append_delivery(raw_tenants, tenants),
            raw_units,
        )

    new_star, old_star = run_concurrently(
        spark,
        build_star_with_delivery,
        lambda: build_star(raw_bills, raw_tenants, raw_units),
    )
    return diff_facts(old_star.bills.accepted, new_star.bills.accepted)
