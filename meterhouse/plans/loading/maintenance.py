"""Post-merge fact maintenance: compacting files, purging superseded rows and expiring versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.amounts import total
from meterhouse.operators.staging import create_local_dataframe, run_concurrently
from meterhouse.plans.deliveries.merge import (
    apply_delivery,
    prepare_warehouse_and_delivery,
)
from meterhouse.plans.loading.dashboard import is_dashboard_fresh, mark_dashboard_fresh
from meterhouse.schemas import FACT_BILLS
from meterhouse.sources.warehouse import Draft, Warehouse

TARGET_FILE_BYTES = 128 << 20


def get_file_stats(file_scan: DataFrame, target_file_bytes: int) -> DataFrame:
    """Return `physical_rows`, `bytes` and `small_files` (under 25% of target size) per month."""
    files = file_scan.groupBy(
        "bill_month", "_metadata.file_path", "_metadata.file_size"
    ).count()
    return files.groupBy("bill_month").agg(
        F.sum("count").alias("physical_rows"),
        F.sum("file_size").alias("bytes"),
        F.count_if(F.col("file_size") * 4 < target_file_bytes).alias("small_files"),
    )


def _count_bills_by_month(draft: Draft) -> dict[date, int]:
    return dict(draft.read(FACT_BILLS.name).groupBy("bill_month").count().collect())


def compact_facts(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Rewrite partitions with superseded rows or multiple small files, and return their months.

    Fact values are unchanged, and the result is published only if every month's row count matches.
    """
    spark, draft = warehouse.spark, warehouse.draft()
    file_stats = get_file_stats(draft.stored_rows(FACT_BILLS.name), target_file_bytes)
    file_stats, bill_counts = run_concurrently(
        spark, file_stats.collect, lambda: _count_bills_by_month(draft)
    )
    file_counts = {
        month: max(
            1,
            total_bytes
            * bill_counts.get(month, 0)
            // physical_rows
            // target_file_bytes,
        )
        for month, physical_rows, total_bytes, small_files in file_stats
        if small_files > 1 or physical_rows != bill_counts.get(month)
    }
    if not file_counts:
        return []

    # Safe to broadcast: there is at most one row per calendar month.
    file_counts_df = F.broadcast(
        create_local_dataframe(
            spark, file_counts.items(), "bill_month date, files bigint"
        )
    )
    facts = draft.read(FACT_BILLS.name).filter(F.col("bill_month").isin(*file_counts))
    file_bucket = F.pmod(F.xxhash64(FACT_BILLS.key), "files")
    repartitioned = facts.join(file_counts_df, "bill_month").repartition(
        sum(file_counts.values()), "bill_month", file_bucket
    )
    was_fresh = is_dashboard_fresh(draft)
    draft.replace_months(FACT_BILLS.name, file_counts, repartitioned)
    if _count_bills_by_month(draft) != bill_counts:
        raise RuntimeError(
            "The compacted facts differ in number, so they weren't published."
        )
    if was_fresh:
        mark_dashboard_fresh(draft)
    draft.publish()
    return sorted(file_counts)


def run_maintenance(
    warehouse: Warehouse, keep: int = 2, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact the facts, then expire all but the last `keep` releases.

    Return the expired folders written by other runs, which are left for their owner to delete.
    """
    compact_facts(warehouse, target_file_bytes)
    return warehouse.expire(keep)


def warehouse_compaction(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load, merge the archived delivery, run maintenance and return monthly fact and file stats."""
    warehouse, delivery = prepare_warehouse_and_delivery(spark, data_dir, location)
    apply_delivery(warehouse, *delivery)
    run_maintenance(warehouse, keep=1)

    reader = spark.read.schema(f"{FACT_BILLS.ddl}, version string, bill_month date")
    file_stats = get_file_stats(
        reader.parquet(f"{warehouse.location}/{FACT_BILLS.name}"), TARGET_FILE_BYTES
    )
    facts_by_month = warehouse.read(FACT_BILLS.name).groupBy("bill_month")
    monthly_metrics = facts_by_month.agg(
        F.count("*").alias("bills"),
        F.count_distinct("id_tenant").alias("tenants"),
        total("biaya_akhir").alias("revenue"),
    )
    return monthly_metrics.join(file_stats.drop("bytes"), "bill_month")
