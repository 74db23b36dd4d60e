"""Export bills and tenants as text reports, in the layouts that the report reader accepts."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.amounts import format_amount
from meterhouse.functions.fields import quote
from meterhouse.operators.staging import scratch_folder, stage
from meterhouse.plans.star.build import build_star_from_landing
from meterhouse.plans.star.dimensions import build_tenants_from_landing
from meterhouse.schemas import DIM_TENANT
from meterhouse.sources.folders import Folder
from meterhouse.sources.report_files import scan_lines, write_reports
from meterhouse.sources.reports import (
    BILL_REPORT,
    TENANT_REPORT,
    ReportLayout,
    read_reports,
)

_TITLES = {
    BILL_REPORT: ["REKAP TAGIHAN BULANAN", "Listrik, air dan iuran layanan"],
    TENANT_REPORT: ["DAFTAR PENYEWA"],
}
_TOTAL_LABEL = "Total rekaman: "
_CURRENT_FOLDER = "current"
_HEAD, _BODY, _FOOT = range(3)


def _with_headers_and_footers(body: DataFrame, layout: ReportLayout) -> DataFrame:
    """Add each report's titles, header and footer. Lines sort by `section`, then `place`."""
    row_counts = body.groupBy("file_name").count()
    subtitle = F.concat(F.lit("Berkas "), "file_name")
    total_line = F.concat(F.lit(_TOTAL_LABEL), F.col("count").cast("string"))
    lines_by_section = {
        _HEAD: [*_TITLES[layout], subtitle, "", ",".join(layout.columns)],
        _FOOT: ["", "Akhir rekap", total_line],
    }
    lines = body.withColumn("section", F.lit(_BODY))
    for section, section_lines in lines_by_section.items():
        numbered_lines = F.posexplode(F.array(*map(F.lit, section_lines)))
        lines = lines.union(
            row_counts.select("file_name", numbered_lines, F.lit(section))
        )
    return lines


def _export(body: DataFrame, layout: ReportLayout, export_dir: str) -> str:
    """Write data lines (report name, sort key, text) as reports and return the output directory.

    The output directory is always `current`. The previous export stays there until the new one is
    complete, then is renamed to `_replaced-<id>`, which readers of the export directory ignore.
    """
    exports = Folder(body.sparkSession, export_dir)
    run_id = uuid.uuid4().hex
    lines = _with_headers_and_footers(
        stage(body.toDF("file_name", "place", "line_text")), layout
    )
    write_reports(lines, f"{exports.path}/_draft-{run_id}", order=("section", "place"))
    if exports.has(_CURRENT_FOLDER):
        exports.rename(_CURRENT_FOLDER, f"_replaced-{run_id}")
    exports.rename(f"_draft-{run_id}", _CURRENT_FOLDER)
    return get_current_export_dir(body.sparkSession, export_dir)


def export_bills(facts: DataFrame, export_dir: str) -> str:
    """Export one report per month, with dates and amounts in the local format."""
    line = F.concat_ws(
        ",",
        "trx_id",
        F.date_format("tanggal_tagihan", "dd/MM/yyyy"),
        "id_tenant",
        "id_properti",
        quote(format_amount("pemakaian_listrik")),
        quote(format_amount("pemakaian_air")),
        quote(format_amount("service_charge", currency=True)),
    )
    month = F.date_format("tanggal_tagihan", "yyyy-MM")
    return _export(facts.select(month, "trx_id", line), BILL_REPORT, export_dir)


def export_tenants(dim_tenant: DataFrame, export_dir: str) -> str:
    """Export the tenant master as one report, replacing line breaks within fields with spaces."""
    fields = [quote(F.translate(name, "\r\n", "  ")) for name in DIM_TENANT.attributes]
    line = F.concat_ws(",", "id_tenant", *fields)
    body = dim_tenant.select(F.lit("penyewa"), "id_tenant", line)
    return _export(body, TENANT_REPORT, export_dir)


def get_current_export_dir(spark: SparkSession, export_dir: str) -> str:
    """Return the directory of the latest complete export."""
    exports = Folder(spark, export_dir)
    if not exports.has(_CURRENT_FOLDER):
        raise LookupError(f"Nothing has been exported to {export_dir}.")
    return f"{exports.path}/{_CURRENT_FOLDER}"


def read_exported_bill_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the data lines of the current bill export, each with its report's footer row count."""
    month = F.regexp_extract("path", r"file_name=([0-9-]+)/[^/]+\z", 1).cast("date")
    lines = scan_lines(spark.read, get_current_export_dir(spark, export_dir))
    lines = lines.withColumn("bill_month", month)
    line = F.col("line_text")
    # There is only one footer per month, so the footers are small enough to broadcast.
    footers = lines.filter(line.startswith(_TOTAL_LABEL)).select(
        "bill_month",
        F.substring_index(line, " ", -1).cast("bigint").alias("footer_total"),
    )
    trx_id = F.substring_index(line, ",", 1).cast("bigint").alias("trx_id")
    return (
        lines.filter(line.rlike(r"\A-?[0-9]+,"))
        .join(F.broadcast(footers), "bill_month", "left")
        .select(trx_id, "bill_month", "line_text", "footer_total")
    )


def export_bill_report(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the valid bills as monthly text reports and read their data lines back."""
    export_dir = export_dir or scratch_folder(spark, "export")
    export_bills(build_star_from_landing(spark, data_dir).fact_bills, export_dir)
    return read_exported_bill_lines(spark, export_dir)


def export_tenant_report(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the cleaned tenant master as a text report and read its parsed rows back."""
    export_dir = export_dir or scratch_folder(spark, "export")
    report_dir = export_tenants(build_tenants_from_landing(spark, data_dir), export_dir)
    return (
        read_reports(spark, report_dir, TENANT_REPORT).numbered_rows().drop("file_name")
    )
