"""Test reading and exporting ERP report files.

The reports are synthetic, and some are intentionally malformed.
"""

import gzip
from pathlib import Path

import pytest

from meterhouse.plans.cleaning.bills import parse_bills
from meterhouse.plans.reports.export import get_current_export_dir, export_bill_report
from meterhouse.plans.reports.extract import extract_bill_reports
from meterhouse.sources.reports import BILL_REPORT, TENANT_REPORT, read_reports
from tests.compare import assert_same_rows, run_sql, sql_records
from tests.settings import changed_settings
from tests.tables import (
    BILL_HEADER,
    make_bill,
    make_bill_report,
    tenant,
    make_tenant_report,
    unit,
    write_report_files,
    write_landing_tables,
)


@pytest.mark.parametrize("split_bytes", ["16", "200", "128m"])
def test_line_order_is_preserved_for_any_split_size(spark, tmp_path, split_bytes):
    ids_by_file = {
        "b 100%.csv": range(40, 20, -1),
        "a+é.csv": range(5),
        "june/a+é.csv": range(9, 12),
    }
    files = {
        name: make_bill_report(*[f"{n},,1,1" for n in ids])
        for name, ids in ids_by_file.items()
    }
    files["b 100%.csv"][9:9] = ["", BILL_HEADER, "1.5,,1,1"]
    report_dir = write_report_files(tmp_path / "in box", files, newline="\r\n")

    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        reports = read_reports(spark, report_dir, BILL_REPORT)
    numbered_df = reports.numbered_rows(lines_per_chunk=7).select(
        "file_name", "row_no", "trx_id"
    )
    expected = [
        (name, *row) for name, ids in ids_by_file.items() for row in enumerate(ids, 1)
    ]
    assert_same_rows(numbered_df.collect(), expected)
    origins = [row.origin for row in sorted(reports.positioned_rows().collect())]
    assert origins == sorted(origins)
    assert reports.malformed().collect() == [
        ("bills", "b 100%.csv", 12, "bad_id", "1.5,,1,1")
    ]


def test_reads_single_gzip_file_with_byte_order_mark(spark, tmp_path):
    lines = make_tenant_report('1," PT ""Dua"", Tbk ",LOGISTIK ,Côte Varuné', "2,NA")
    path = tmp_path / "tenants.csv.gz"
    path.write_bytes(gzip.compress("\n".join(lines).encode("utf-8-sig")))
    reports = read_reports(spark, str(path), TENANT_REPORT)
    assert_same_rows(
        reports.numbered_rows().collect(),
        [
            (path.name, 1, 1, ' PT "Dua", Tbk ', "LOGISTIK ", "Côte Varuné"),
            (path.name, 2, 2, None, None, None),
        ],
    )
    assert reports.totals().collect() == [("tenants", path.name, 2, 2, 0, "ok")]


def test_detects_truncated_and_incomplete_files(spark, tmp_path):
    lines = make_bill_report("1,,1,1", "2,,1,1")
    files = {
        "whole é%": lines,
        "gap": lines[:5] + lines[6:],
        "short": lines[:6],
        "empty é%": [],
    }
    totals_df = read_reports(
        spark, write_report_files(tmp_path, files), BILL_REPORT
    ).totals()
    assert dict(totals_df.select("file_name", "status").collect()) == {
        "whole é%": "ok",
        "gap": "mismatch",
        "short": "no_total",
        "empty é%": "bad_header",
    }


def test_extraction_quarantines_malformed_lines(spark, small_dir, tmp_path):
    extract_bill_reports(spark, small_dir, quarantine_dir=str(tmp_path))
    _, malformed = run_sql("malformed_report_lines", small_dir)
    quarantined = spark.read.parquet(str(tmp_path)).collect()
    assert quarantined
    assert_same_rows(quarantined, [row for row in malformed if row[0] == "bills"])


@pytest.mark.usefixtures("as_if_large")
def test_exported_bill_reports_round_trip(spark, awkward_dir, tmp_path):
    export_bill_report(spark, awkward_dir, str(tmp_path))
    export_dir = get_current_export_dir(spark, str(tmp_path))
    assert any(
        len(list(report.glob("part-*"))) > 1 for report in Path(export_dir).iterdir()
    )

    reports = read_reports(spark, export_dir, BILL_REPORT)
    assert {row.status for row in reports.totals().collect()} == {"ok"}
    key_cols = ("trx_id", "tanggal_tagihan", "id_tenant", "id_properti")
    amount_cols = ("pemakaian_listrik", "pemakaian_air", "service_charge")
    expected = [
        [fact[name] for name in key_cols] + [float(fact[name]) for name in amount_cols]
        for fact in sql_records("dated_facts", awkward_dir)
    ]
    assert_same_rows(parse_bills(reports.rows()).drop("src_pos").collect(), expected)


def test_new_export_replaces_previous_export(spark, small_dir, tmp_path):
    single_bill_dir = write_landing_tables(
        tmp_path / "landing",
        raw_bills=[make_bill(7, "2024-06-05", 3, 9, "12500.5", "0", "-1800000")],
        raw_tenants=[tenant(3)],
        property_units=[unit(9)],
    )
    export_bill_report(spark, small_dir, str(tmp_path / "export"))
    (line,) = export_bill_report(
        spark, single_bill_dir, str(tmp_path / "export")
    ).collect()
    assert line.line_text == '7,05/06/2024,3,9,"12.500,50","0,00","Rp. -1.800.000,00"'
    assert line.footer_total == 1
    exported_df = read_reports(spark, str(tmp_path / "export"), BILL_REPORT).rows()
    assert [row.trx_id for row in exported_df.collect()] == [7]
