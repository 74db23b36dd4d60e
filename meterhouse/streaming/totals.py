"""Streaming aggregations over incoming bills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.amounts import total
from meterhouse.functions.dates import bill_month
from meterhouse.operators.joins import build_key_filter
from meterhouse.operators.staging import run_concurrently, stage
from meterhouse.plans.cleaning.bills import cap_kwh, get_latest_versions, parse_bills
from meterhouse.rules import DEFAULT_RULES
from meterhouse.sources.warehouse import Draft
from meterhouse.streaming.backfill import backfill_from_landing
from meterhouse.streaming.job import StreamJob
from meterhouse.streaming.keyed_table import KeyedTable


class MonthlyUsage(StreamJob):
    """Aggregate bill counts and kWh per tenant and month, retracting superseded bill versions.

    Spark's streaming aggregations don't support retractions, so the job stores each bill's
    contribution. Each micro-batch looks up only its own IDs and upserts only the affected totals.
    """

    counted = KeyedTable("counted_bills", ("trx_id",))
    totals = KeyedTable("monthly_usage", ("id_tenant", "bill_month"))

    def stream(self) -> DataFrame:
        return self.arriving_bills()

    def _replacements(self, draft: Draft, batch: DataFrame) -> DataFrame:
        """Return inserted and updated bills with their `new` version and `old` version, if any."""
        kwh = cap_kwh(F.abs("pemakaian_listrik")).cast("decimal(12,2)").alias("kwh")
        version = F.struct("src_pos", "id_tenant", bill_month(), kwh)
        incoming_df = stage(
            get_latest_versions(batch).select("trx_id", version.alias("new"))
        )
        if not self.counted.exists(draft):
            return incoming_df.withColumn(
                "old", F.lit(None).cast(incoming_df.schema["new"].dataType)
            )

        existing_df = self.counted.read(draft, build_key_filter(incoming_df, "trx_id"))
        joined_df = incoming_df.join(
            existing_df.toDF("trx_id", "old"), "trx_id", "left"
        )
        return stage(joined_df.filter("old IS NULL OR new.src_pos > old.src_pos"))

    def _new_totals(self, draft: Draft, changes_df: DataFrame) -> DataFrame:
        keys = list(self.totals.keys)

        def build_deltas(version_col, sign):
            return (
                changes_df.select(f"{version_col}.*")
                .dropna(subset=keys)
                .select(
                    *keys,
                    F.lit(sign).alias("bills"),
                    (F.isnull("kwh").cast("int") * sign).alias("unread_bills"),
                    (F.col("kwh") * sign).alias("kwh"),
                )
            )

        contributions_df = build_deltas("new", 1).union(build_deltas("old", -1))
        if self.totals.exists(draft):
            contributions_df = contributions_df.union(
                self.totals.read(draft, build_key_filter(contributions_df, *keys))
            )
        count_exprs = [F.sum(name).alias(name) for name in ("bills", "unread_bills")]
        return contributions_df.groupBy(*keys).agg(
            *count_exprs, total("kwh").alias("kwh")
        )

    def apply(self, draft: Draft, batch: DataFrame) -> None:
        changes_df = self._replacements(draft, batch)
        totals_df = self._new_totals(draft, changes_df)
        run_concurrently(
            self.spark,
            lambda: self.totals.upsert(draft, totals_df, removed=F.col("bills") == 0),
            lambda: self.counted.upsert(
                draft, changes_df.selectExpr("trx_id", "new AS bill")
            ),
        )

    def result(self) -> DataFrame:
        return self.totals.read(self.warehouse.release())


def count_daily_anomalies(raw_df: DataFrame) -> DataFrame:
    """Count rows with each anomaly type per arrival date. Accepts batch or streaming input."""
    kwh = F.col("pemakaian_listrik")
    bills_df = parse_bills(
        raw_df, F.col("received_at").cast("date").alias("received_on")
    )
    return bills_df.groupBy("received_on").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(kwh < 0).alias("negative_electricity"),
        F.count_if(F.abs(kwh) > DEFAULT_RULES.kwh_cap).alias("outlier_electricity"),
        F.count_if(kwh.isNull()).alias("missing_electricity"),
        F.count_if(F.isnull("pemakaian_air")).alias("missing_water"),
        F.count_if(F.isnull("tanggal_tagihan")).alias("bad_dates"),
        F.count_if(F.col("tanggal_tagihan") < F.trunc("received_on", "month")).alias(
            "late_rows"
        ),
    )


class DailyAnomalies(StreamJob):
    """Count anomalies per arrival date. State is one row per day, so no watermark is needed."""

    output_mode = "update"
    table = KeyedTable("daily_anomalies", ("received_on",))

    def stream(self) -> DataFrame:
        return count_daily_anomalies(self.arriving_bills())

    def apply(self, draft: Draft, batch: DataFrame) -> None:
        self.table.upsert(draft, batch)

    def result(self) -> DataFrame:
        return self.table.read(self.warehouse.release())


def stream_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the landing tables and return monthly bill counts and kWh per tenant."""
    return backfill_from_landing(MonthlyUsage, spark, data_dir)


def stream_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the landing tables and return daily data quality metrics for bills."""
    return backfill_from_landing(DailyAnomalies, spark, data_dir)
