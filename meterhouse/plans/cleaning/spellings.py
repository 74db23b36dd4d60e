"""Profiling of values that fail strict parsing, and recovery of dates with lenient parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.amounts import is_meter_note, parse_amount
from meterhouse.functions.dates import (
    bill_month,
    detect_lenient_format,
    parse_bill_date,
    recover_date,
)
from meterhouse.functions.text import shape, strip
from meterhouse.schemas import AMOUNTS
from meterhouse.sources.landing import read_landing


def profile_value_patterns(raw_bills: DataFrame) -> DataFrame:
    """Count rows, distinct values and parse failures per column and value pattern.

    Rows are pre-aggregated by value, so each distinct value is profiled and parsed only once.
    """
    text, row_count = F.col("text"), F.col("count")
    unpivoted = raw_bills.unpivot([], ["tanggal", *AMOUNTS], "column_name", "text")
    is_date = F.col("column_name") == "tanggal"
    parse_failed = F.when(is_date, parse_bill_date(text).isNull()).otherwise(
        parse_amount(text).isNull()
    )
    return (
        unpivoted.groupBy("column_name", "text")
        .count()
        .groupBy("column_name", shape(text).alias("shape"))
        .agg(
            F.sum(row_count).alias("value_rows"),
            F.count(text).alias("distinct_values"),
            F.sum(F.when(parse_failed, row_count).otherwise(0)).alias(
                "unreadable_rows"
            ),
        )
    )


def classify_parse_failures(raw_bills: DataFrame) -> DataFrame:
    """Count amount parse failures by bill month, measure and cause.

    `blank` is a missing value, `meter_note` reports a meter fault, `bad_number` has digits in an
    unsupported format, and `other_text` is anything else. Each cause needs a different fix.
    """
    text = F.col("text")
    cause = (
        F.when(text.isNull() | (strip(text) == ""), "blank")
        .when(is_meter_note(text), "meter_note")
        .when(text.rlike("[0-9]"), "bad_number")
        .otherwise("other_text")
    )
    return (
        raw_bills.unpivot(["tanggal", "properti_id"], AMOUNTS, "measure", "text")
        .filter(parse_amount(text).isNull())
        .groupBy(
            bill_month(parse_bill_date(F.col("tanggal"))),
            "measure",
            cause.alias("cause"),
        )
        .agg(
            F.count("*").alias("unread_rows"),
            F.count_distinct("properti_id").alias("units"),
        )
    )


def recover_dates(raw_bills: DataFrame) -> DataFrame:
    """Return bills with a non-blank, unparseable date, adding a lenient parse where possible."""
    text = F.col("tanggal")
    return (
        raw_bills.filter(parse_bill_date(text).isNull() & (strip(text) != ""))
        .withColumn("stripped", strip(text))
        .withColumn("form", detect_lenient_format(F.col("stripped")))
        .withColumn("recovered_date", recover_date(F.col("stripped"), F.col("form")))
        .withColumn("date_form", F.when(F.isnotnull("recovered_date"), F.col("form")))
        .select("src_pos", "trx_id", "tanggal", "recovered_date", "date_form")
    )


def raw_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile date and amount patterns in the landing table, with parse failure counts."""
    return profile_value_patterns(read_landing(spark, data_dir, "raw_bills"))


def unread_amount_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amount parse failures in the landing table by month and cause."""
    return classify_parse_failures(read_landing(spark, data_dir, "raw_bills"))


def recover_bill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose dates for bills in the landing table that fail strict date parsing."""
    return recover_dates(read_landing(spark, data_dir, "raw_bills"))
