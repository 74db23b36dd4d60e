"""Extract rows from a delivery of reports and track every line that produced no row.

The landing tables archive a delivery as text lines. These jobs restore the report files from that
archive and read them the same way as a new delivery.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.staging import scratch_folder, run_concurrently
from meterhouse.sources.landing import read_landing
from meterhouse.sources.quarantine import quarantine
from meterhouse.sources.report_files import write_reports
from meterhouse.sources.reports import (
    BILL_REPORT,
    TENANT_REPORT,
    ReportLayout,
    Reports,
    read_reports,
)
from meterhouse.sources.run_log import Step

ARCHIVES = {BILL_REPORT: "bill_report_lines", TENANT_REPORT: "tenant_report_lines"}


def unpack_archive(spark: SparkSession, data_dir: str, layout: ReportLayout) -> str:
    """Write the archived lines for `layout` as report files and return their directory."""
    report_dir = scratch_folder(spark, f"{layout.name}-reports")
    write_reports(read_landing(spark, data_dir, ARCHIVES[layout]), report_dir)
    return report_dir


def read_archived_reports(
    spark: SparkSession, data_dir: str, layout: ReportLayout
) -> Reports:
    """Unpack and read the archived reports for `layout`."""
    return read_reports(spark, unpack_archive(spark, data_dir, layout), layout)


def read_archived_delivery(spark: SparkSession, data_dir: str) -> list[Reports]:
    """Read the archived bill and tenant reports concurrently."""
    return run_concurrently(
        spark,
        lambda: read_archived_reports(spark, data_dir, BILL_REPORT),
        lambda: read_archived_reports(spark, data_dir, TENANT_REPORT),
    )


def read_delivery(spark: SparkSession, bill_dir: str, tenant_dir: str) -> list[Reports]:
    """Read the bill and tenant reports from their directories concurrently."""
    return run_concurrently(
        spark,
        lambda: read_reports(spark, bill_dir, BILL_REPORT),
        lambda: read_reports(spark, tenant_dir, TENANT_REPORT),
    )


def record_delivery_metrics(delivery: Sequence[Reports], step: Step) -> None:
    """Record a delivery's file and row counts on `step` and warn about files that may lose rows."""
    spark = delivery[0].lines.sparkSession
    for metrics, warnings in run_concurrently(
        spark, *[reports.account for reports in delivery]
    ):
        step.figures |= metrics
        for warning in warnings:
            step.warn(warning)


def _extract(reports: Reports, quarantine_dir: str | None) -> DataFrame:
    quarantine(reports.malformed(), quarantine_dir)
    return reports.numbered_rows()


def extract_bill_reports(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Extract bill report rows with typed ids and quarantine malformed lines."""
    return _extract(read_archived_reports(spark, data_dir, BILL_REPORT), quarantine_dir)


def extract_tenant_reports(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Extract tenant report rows with typed ids and quarantine malformed lines."""
    return _extract(
        read_archived_reports(spark, data_dir, TENANT_REPORT), quarantine_dir
    )


def malformed_report_lines(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine and return data lines that fail to parse, with their file and line number."""
    bills, tenants = read_archived_delivery(spark, data_dir)
    malformed = bills.malformed().union(tenants.malformed())
    quarantine(malformed, quarantine_dir)
    return malformed


def report_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each report's footer total with its row count to detect truncated files."""
    bills, tenants = read_archived_delivery(spark, data_dir)
    return bills.totals().union(tenants.totals())
