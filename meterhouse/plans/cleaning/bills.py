"""Bill cleaning: parse, deduplicate, impute medians, cap usage and calculate charges."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.amounts import to_exact_decimal, parse_amount
from meterhouse.functions.dates import date_style, parse_bill_date
from meterhouse.operators.dedup import keep_last
from meterhouse.operators.quantiles import exact_medians
from meterhouse.operators.staging import create_local_dataframe, stage
from meterhouse.rules import DEFAULT_RULES, BillingRules
from meterhouse.schemas import AMOUNTS, MEASURES
from meterhouse.sources.landing import read_landing

BILL_KEYS = ["trx_id", "src_pos", "tanggal_tagihan", "id_tenant", "id_properti"]
RAW_VALUE_COLUMNS = ["tanggal", "tenant_id", "properti_id", *AMOUNTS]

FillValues = Mapping[str, float | None]


def parse_bills(raw: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Parse the date and amounts of raw bills. Unparseable values become null."""
    return raw.select(
        "trx_id",
        "src_pos",
        parse_bill_date(F.col("tanggal")).alias("tanggal_tagihan"),
        F.col("tenant_id").alias("id_tenant"),
        F.col("properti_id").alias("id_properti"),
        *[parse_amount(F.col(name)).alias(name) for name in AMOUNTS],
        *extra_columns,
    )


def get_latest_versions(raw: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return the last exported row for each transaction id, parsed, with its `versions` count.

    Parsing runs first, so only a few numeric values per bill are shuffled instead of raw strings.
    """
    version_count = F.count("*").alias("versions")
    return keep_last(
        parse_bills(raw, *extra_columns), ["trx_id"], "src_pos", version_count
    )


def get_latest_with_raw_values(raw: DataFrame) -> DataFrame:
    """Like `get_latest_versions`, but include each bill's raw values in the `as_sent` struct.

    Intended for streaming queries, which can't reread the source for rejected rows' raw values.
    """
    raw_values = F.struct(*RAW_VALUE_COLUMNS).alias("as_sent")
    packed = raw.select("trx_id", "src_pos", raw_values)
    latest = keep_last(packed, ["trx_id"], "src_pos", F.count("*").alias("versions"))
    return parse_bills(latest.select("*", "as_sent.*"), "versions", "as_sent")


def unsigned_amounts() -> dict[str, Column]:
    """Return the amount columns used for medians. Only electricity treats a minus sign as a typo."""
    amounts = {name: F.col(name) for name in AMOUNTS}
    return amounts | {"pemakaian_listrik": F.abs("pemakaian_listrik")}


def compute_median_fills(latest: DataFrame) -> FillValues:
    """Compute the median used to impute each missing amount. Reads `latest` more than once."""
    medians = exact_medians(latest.withColumns(unsigned_amounts()).select(*AMOUNTS))
    return {name: median.value for name, median in medians.items()}


def cap_kwh(kwh: Column, rules: BillingRules = DEFAULT_RULES) -> Column:
    """Cap electricity usage. Unlike `least`, this preserves nulls."""
    return F.when(kwh > rules.kwh_cap, rules.kwh_cap).otherwise(kwh)


def repair_amounts(
    bills: DataFrame, fill_values: FillValues, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Take the absolute electricity usage, impute missing amounts, and only then cap electricity."""
    imputed = {
        name: F.coalesce(amount, F.lit(fill_values[name]))
        for name, amount in unsigned_amounts().items()
    }
    imputed["pemakaian_listrik"] = cap_kwh(imputed["pemakaian_listrik"], rules)
    return bills.withColumns(imputed)


def add_charges(repaired: DataFrame, rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """Add the charges, the street-lighting tax and the total, without rounding."""
    electricity = F.col("pemakaian_listrik") * rules.per_kwh
    water = F.col("pemakaian_air") * rules.per_cubic_metre
    service = F.col("service_charge_base")
    tax = electricity * (Decimal(rules.street_light_percent) / 100)
    charges = {
        "tagihan_listrik": electricity,
        "tagihan_air": water,
        "service_charge": service,
        "pajak_pju": tax,
        "biaya_akhir": electricity + water + service + tax,
    }
    return repaired.withColumns(charges).drop("service_charge_base")


def add_decimal_charges(
    repaired: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Apply `add_charges` with decimal arithmetic, so half cents round correctly downstream."""
    return add_charges(
        repaired.withColumns({name: to_exact_decimal(F.col(name)) for name in AMOUNTS}),
        rules,
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three amounts of every raw bill as numbers."""
    return parse_bills(read_landing(spark, data_dir, "raw_bills")).select(
        "src_pos", *AMOUNTS
    )


def parse_bill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of every raw bill and identify its source format."""
    bills = parse_bills(read_landing(spark, data_dir, "raw_bills"), "tanggal")
    style = date_style(F.col("tanggal"), F.col("tanggal_tagihan"))
    return bills.select("src_pos", "tanggal_tagihan", style.alias("date_style"))


def latest_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last exported bill for each transaction id, parsed but not repaired."""
    return get_latest_versions(read_landing(spark, data_dir, "raw_bills"))


def imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median of each amount, with its non-null and null counts."""
    amounts = (
        latest_bills(spark, data_dir).withColumns(unsigned_amounts()).select(*AMOUNTS)
    )
    medians = exact_medians(stage(amounts))
    return create_local_dataframe(
        spark,
        [
            (name, median.known, median.missing, median.value)
            for name, median in medians.items()
        ],
        "measure string, known bigint, missing bigint, median_value double",
    )


def clean_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated bills with repaired amounts and charges, before constraint validation."""
    latest = stage(latest_bills(spark, data_dir))
    return add_charges(repair_amounts(latest, compute_median_fills(latest))).select(
        *BILL_KEYS, *MEASURES
    )
