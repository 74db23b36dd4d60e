"""Rerate loaded bills using effective-dated tariffs per unit type."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.amounts import MONEY
from meterhouse.operators.dedup import keep_last
from meterhouse.operators.joins import Lookup
from meterhouse.plans.star.build import Star, build_star_from_landing
from meterhouse.plans.star.dimensions import build_unit_type_lookup
from meterhouse.rules import DEFAULT_RULES, BillingRules
from meterhouse.sources.landing import read_landing


def rerate(
    star: Star, tariffs: DataFrame, flat_rates: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Reprice each bill at the tariff effective on its billing date, falling back to flat rates.

    Each unit type has one schedule row with at most one entry per day, so the join cannot fan out.
    """
    entry = F.struct(
        "valid_from", "tariff_id", "tarif_listrik", "tarif_air", "persen_pju"
    )
    schedules = (
        keep_last(tariffs, ["tipe_unit", "valid_from"], "tariff_id")
        .groupBy("tipe_unit")
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("schedule"))
    )
    bills = build_unit_type_lookup(star.dim_unit).join(
        star.fact_bills, "inner", spread_by="trx_id"
    )
    with_schedule = Lookup(schedules, "tipe_unit").join(
        bills, "left", spread_by="trx_id"
    )

    candidates = F.filter(
        "schedule", lambda tariff: tariff.valid_from <= F.col("tanggal_tagihan")
    )
    per_kwh = F.coalesce("tariff.tarif_listrik", F.lit(flat_rates.per_kwh))
    per_cubic_metre = F.coalesce("tariff.tarif_air", F.lit(flat_rates.per_cubic_metre))
    tax_percent = F.coalesce(
        "tariff.persen_pju", F.lit(flat_rates.street_light_percent)
    )
    electricity = F.col("pemakaian_listrik") * per_kwh
    tax = electricity * tax_percent * Decimal("0.01")
    unrounded = (
        electricity
        + tax
        + F.col("pemakaian_air") * per_cubic_metre
        + F.col("service_charge")
    )
    return (
        with_schedule.withColumn("tariff", F.get(candidates, 0))
        .withColumn("rerated_total", unrounded.cast(MONEY))
        .select("trx_id", "tariff.tariff_id", "biaya_akhir", "rerated_total")
        .withColumn(
            "difference", (F.col("rerated_total") - F.col("biaya_akhir")).cast(MONEY)
        )
    )


def tariff_rerating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid bill's total under the proposed tariffs with its flat-rate total."""
    return rerate(
        build_star_from_landing(spark, data_dir),
        read_landing(spark, data_dir, "tariffs"),
    )
