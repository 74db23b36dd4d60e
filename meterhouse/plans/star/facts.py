"""Transform deduplicated bills into fact table rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.amounts import total
from meterhouse.functions.dates import bill_month
from meterhouse.operators.constraints import Checked, check, build_violation_checks
from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import stage
from meterhouse.plans.cleaning.bills import (
    RAW_VALUE_COLUMNS,
    FillValues,
    add_decimal_charges,
    repair_amounts,
)
from meterhouse.rules import DEFAULT_RULES, BillingRules
from meterhouse.schemas import LOAD_TIME, MEASURE_FIELDS, MEASURES
from meterhouse.sources.warehouse import rebalance_by_month

FACT_COLUMNS = ["trx_id", "id_waktu", "id_tenant", "id_properti", *MEASURES]
# Business columns of a fact, independent of the keys assigned by any particular load.
FACT_VALUES = ["tanggal_tagihan", "id_tenant", "id_properti", *MEASURES]


def validate_bills(
    bills: DataFrame,
    fill_values: FillValues,
    tenant_lookup: Lookup,
    unit_lookup: Lookup,
    rules: BillingRules = DEFAULT_RULES,
) -> Checked:
    """Repair, price and validate parsed bills, rounding each measure to its stored type.

    Charges are deliberately computed before the key lookups. The joins block pushdown of filters
    on the validation result; otherwise Spark would repeat the decimal arithmetic in every
    predicate. Extra columns in `bills` are preserved.
    """
    date_check = {"id_waktu:not_null": F.isnull("tanggal_tagihan")}
    casts = {
        field.name: F.col(field.name).try_cast(field.type) for field in MEASURE_FIELDS
    }
    priced = add_decimal_charges(repair_amounts(bills, fill_values, rules), rules)
    df = check(
        priced, date_check | build_violation_checks(MEASURE_FIELDS)
    ).rows.withColumns(casts)

    key_checks = {}
    for key, lookup in (("id_tenant", tenant_lookup), ("id_properti", unit_lookup)):
        df = lookup.mark_orphans(df, f"{key}_orphan", spread_by="trx_id", probe=bills)
        key_checks[f"{key}:not_null"] = F.isnull(key)
        key_checks[f"{key}:foreign_key"] = F.col(f"{key}_orphan")
    return Checked(
        check(df, key_checks).rows.drop("id_tenant_orphan", "id_properti_orphan")
    )


def get_raw_rejects(bills: Checked, raw_bills: DataFrame) -> DataFrame:
    """Return the raw rows of rejected bills with their `reasons`, for correction or replay.

    Raw strings are joined back only for rejects, so valid bills never carry them. Bills from
    reports use `origin` as their position, since row numbers are only meaningful within a delivery.
    """
    reasons = Lookup(stage(bills.rejected.select("src_pos", "reasons")), "src_pos")
    rejects = reasons.join_few(raw_bills.drop("reasons"), "inner", spread_by="trx_id")
    src_pos = F.col("origin" if "origin" in raw_bills.columns else "src_pos").alias(
        "src_pos"
    )
    return rejects.select(src_pos, "trx_id", *RAW_VALUE_COLUMNS, "reasons")


def with_time_key(bills: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add `id_waktu`. The time dimension has only one row per date, so it is always broadcast."""
    keys = dim_time.select("tanggal_tagihan", "id_waktu")
    return bills.join(F.broadcast(keys), "tanggal_tagihan", "left")


def with_load_metadata(facts: DataFrame) -> DataFrame:
    """Add the load timestamp and the fact's primary key, which is stable across loads."""
    metadata = {
        "id_fakta_tagihan": F.col("trx_id"),
        LOAD_TIME.name: F.current_timestamp(),
    }
    return facts.withColumns(metadata)


def as_stored(bills: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add the time key and load metadata to valid bills, rebalancing by month for writing."""
    return with_load_metadata(rebalance_by_month(with_time_key(bills, dim_time)))


def revenue_by_month(bills: DataFrame) -> DataFrame:
    """Return the number of `bills` and their `revenue` for each `bill_month`."""
    aggs = F.count("*").alias("bills"), total("biaya_akhir").alias("revenue")
    return bills.groupBy(bill_month()).agg(*aggs)
