"""Duplicate analysis: rows dropped by deduplication, and double billing that it cannot detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.amounts import MONEY, total
from meterhouse.functions.dates import bill_month
from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import stage
from meterhouse.plans.star.build import build_star_from_landing
from meterhouse.schemas import AMOUNTS
from meterhouse.sources.landing import read_landing


def classify_superseded(raw_bills: DataFrame) -> DataFrame:
    """Classify each superseded row as a `copy`, a `correction` or an `other_bill`.

    Duplicate ids are found using two narrow columns; raw strings are compared only for those ids.
    """
    duplicate_ids = (
        raw_bills.groupBy("trx_id")
        .agg(F.max("src_pos").alias("kept_src_pos"), F.count("*").alias("versions"))
        .filter("versions > 1")
        .drop("versions")
    )
    bills = raw_bills.select(
        "src_pos",
        "trx_id",
        F.struct("tenant_id", "properti_id").alias("party"),
        F.struct("tanggal", *AMOUNTS).alias("values"),
    )
    versions = stage(
        Lookup(stage(duplicate_ids), "trx_id").join(bills, "inner", spread_by="src_pos")
    )
    latest = versions.filter("src_pos = kept_src_pos").selectExpr(
        "trx_id", "party AS kept_party", "values AS kept_values"
    )
    kind = (
        F.when(F.col("party") != F.col("kept_party"), "other_bill")
        .when(F.col("values") != F.col("kept_values"), "correction")
        .otherwise("copy")
    )
    superseded = versions.filter("src_pos < kept_src_pos")
    joined = Lookup(latest, "trx_id").join(superseded, "inner", spread_by="src_pos")
    return joined.select("src_pos", "trx_id", "kept_src_pos", kind.alias("kind"))


def find_double_bills(facts: DataFrame) -> DataFrame:
    """Find each tenant, unit and month with multiple bills, and sum all but the latest bill."""
    latest = F.max(F.struct("tanggal_tagihan", "trx_id", "biaya_akhir"))
    return (
        facts.groupBy("id_tenant", "id_properti", bill_month())
        .agg(
            F.count("*").alias("bills"),
            total("biaya_akhir").alias("billed"),
            latest.alias("last"),
        )
        .filter("bills > 1")
        .select(
            "id_tenant",
            "id_properti",
            "bill_month",
            "bills",
            F.col("last.trx_id").alias("last_trx_id"),
            F.col("billed").alias("billed_total"),
            (F.col("billed") - F.col("last.biaya_akhir"))
            .cast(MONEY)
            .alias("excess_total"),
        )
    )


def superseded_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """List superseded rows, distinguishing harmless duplicates from bills lost to id collisions."""
    return classify_superseded(read_landing(spark, data_dir, "raw_bills"))


def double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tenants billed more than once for a unit and month under different transaction ids."""
    return find_double_bills(build_star_from_landing(spark, data_dir).fact_bills)
