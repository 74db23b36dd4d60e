"""Median imputation of missing amounts, preferring group medians to the global median."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.joins import Lookup
from meterhouse.operators.quantiles import grouped_quantiles
from meterhouse.operators.staging import run_concurrently, stage
from meterhouse.plans.cleaning.bills import (
    latest_bills,
    compute_median_fills,
    unsigned_amounts,
)
from meterhouse.plans.star.dimensions import (
    build_units_from_landing,
    build_unit_type_lookup,
)
from meterhouse.schemas import AMOUNTS


def compute_fallback_medians(
    deduped_bills: DataFrame, dim_unit: DataFrame
) -> DataFrame:
    """Impute each missing amount with the first available median: unit, unit type, then global."""
    unsigned = deduped_bills.withColumns(unsigned_amounts()).select(
        "trx_id", "id_properti", *AMOUNTS
    )
    bills = stage(
        build_unit_type_lookup(dim_unit).join(
            stage(unsigned), "left", spread_by="trx_id"
        )
    )
    amounts = bills.unpivot(
        ["trx_id", "id_properti", "tipe_unit"], AMOUNTS, "measure", "amount"
    )
    missing_amounts = amounts.filter("amount IS NULL")

    def build_median_lookup(key, output_col):
        keyed = amounts.filter(F.isnotnull(key))
        medians = grouped_quantiles(
            keyed, [key, "measure"], "amount", {output_col: 0.5}
        )
        return Lookup(stage(medians), key, "measure")

    unit_medians, type_medians, global_medians = run_concurrently(
        deduped_bills.sparkSession,
        lambda: build_median_lookup("id_properti", "unit"),
        lambda: build_median_lookup("tipe_unit", "type"),
        lambda: compute_median_fills(bills),
    )
    filled = unit_medians.join(missing_amounts, "left", spread_by="trx_id")
    filled = type_medians.join(
        filled, "left", spread_by="trx_id", probe=missing_amounts
    )
    global_fill = F.coalesce(
        *[F.when(F.col("measure") == name, global_medians[name]) for name in AMOUNTS]
    )

    fallback_order = ["unit", "type", "global"]
    return filled.withColumn("global", global_fill.cast("double")).select(
        "trx_id",
        "measure",
        F.coalesce(
            *[F.when(F.isnotnull(basis), basis) for basis in fallback_order]
        ).alias("basis"),
        F.coalesce(*fallback_order).alias("filled_value"),
    )


def unit_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute from each unit's own history, so that a small shop isn't billed a factory's median."""
    return compute_fallback_medians(
        latest_bills(spark, data_dir), build_units_from_landing(spark, data_dir)
    )
