"""End-to-end CLI tests, from ingesting report files to querying the warehouse."""

from pathlib import Path

import pytest

from meterhouse.cli import main
from meterhouse.operators.staging import scratch_scope
from meterhouse.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql
from tests.tables import make_bill_report, make_tenant_report, write_report_files

PROPERTY_REGISTER_LINES = [
    "id_properti,estate_id,nomor_unit,tipe_unit,luas_tanah,luas_bangunan,kapasitas_listrik",
    "1,1,251,Kios,40.5,,2200",
]


def test_warehouse_lifecycle_end_to_end(spark, tmp_path, capsys):
    files = {
        "units.csv": PROPERTY_REGISTER_LINES,
        "june.csv": make_bill_report(
            "1,21/06/2024,1,1,100,10,1000", "2,21/06/2024,2,1,100,10,1000"
        ),
        "july.csv": make_bill_report("3,21/07/2024,1,1,Rusak,10,1000"),
        "one.csv": make_tenant_report("1,PT Satu,Logistik,Selvaria"),
        "two.csv": make_tenant_report("2,PT Dua,Logistik,Selvaria"),
    }
    write_report_files(tmp_path, files)
    warehouse_path = str(tmp_path / "warehouse")

    def run_cli(command, *paths):
        assert (
            main([command, warehouse_path, *[str(tmp_path / path) for path in paths]])
            == 0
        )
        return capsys.readouterr().out

    run_cli("etl", "june.csv", "one.csv", "units.csv")
    assert "inserted" in run_cli("merge", "july.csv", "two.csv")
    assert "Released 1 " in run_cli("replay")
    run_cli("compact")
    run_cli("refresh")
    assert len(list(Path(run_cli("export", "export").strip()).glob("file_name=*"))) == 2

    main(["sql", warehouse_path, "SELECT sum(biaya_akhir) FROM mvw_dashboard"])
    assert "648000.00" in capsys.readouterr().out

    unused_folders = [folder.rpartition("/")[2] for folder in run_cli("unused").split()]
    release = Warehouse(spark, warehouse_path).release()
    active_files = [
        file for name in release.tables for file in release.read(name).inputFiles()
    ]
    assert unused_folders and not any(
        folder in file for folder in unused_folders for file in active_files
    )


def test_job_writes_quarantine_to_specified_path(spark, small_dir, tmp_path):
    with scratch_scope():
        main(["job", "dim_tenant", small_dir, "--keep", str(tmp_path)])
    assert "reasons" in spark.read.parquet(str(tmp_path)).columns


def test_watch_ingests_reports_from_directory(spark, tmp_path):
    input_dir = write_report_files(
        tmp_path / "inbox", {"june.csv": make_bill_report("1,,1,1")}
    )
    main(["watch", "reports", input_dir, str(tmp_path / "job")])
    assert Warehouse(spark, str(tmp_path / "job")).read("landed_bills").count() == 1


def test_runs_job_by_name(spark, small_dir, tmp_path, capsys):
    main(["jobs"])
    assert "tenant_history" in capsys.readouterr().out
    main(["job", "tenant_history", small_dir, "--output", str(tmp_path / "result")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), "tenant_history", small_dir
    )
    with pytest.raises(SystemExit, match="no job named"):
        main(["job", "tenant_future", small_dir])
