"""Builders for small landing tables used in tests. All names and values are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterhouse.sources.landing import LANDING_SCHEMAS, landing_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

BILL_HEADER = "trx_id,tanggal,tenant_id,properti_id,pemakaian_listrik,pemakaian_air,service_charge_base"
TENANT_HEADER = "tenant_id,nama_perusahaan,sektor_industri,asal_negara"


def write_landing_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all landing tables, leaving unspecified ones empty. `src_pos` follows input order.

    Rows are written in reverse so that jobs cannot rely on physical row order.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in LANDING_SCHEMAS.items():
        columns = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[kind]) for column, kind in columns])
        rows = tables.get(name, [])
        if schema.names[0] == "src_pos":
            rows = [(10 * position, *row) for position, row in enumerate(rows, start=1)]
        records = [dict(zip(schema.names, row, strict=True)) for row in reversed(rows)]
        pq.write_table(
            pa.Table.from_pylist(records, schema), landing_path(str(folder), name)
        )
    return str(folder)


def make_bill(
    trx_id,
    bill_date="2024-06-21",
    tenant=1,
    unit=1,
    kwh="100",
    water="10",
    service="1000",
    at=datetime(2024, 6, 22),
):
    return trx_id, bill_date, tenant, unit, kwh, water, service, at


def tenant(
    tenant_id,
    name="PT Contoh",
    sector="Logistik",
    country="Selvaria",
    export_date=date(2024, 1, 31),
):
    return tenant_id, name, sector, country, export_date


def unit(
    unit_id,
    estate_id=1,
    unit_number=1,
    kind="Gudang",
    land_area=200.0,
    building=100.0,
    capacity=2200,
):
    return unit_id, estate_id, unit_number, kind, land_area, building, capacity


def make_bill_report(*rows: str, header: str = BILL_HEADER) -> list[str]:
    footer = ["", "Selesai", f"Total rekaman: {len(rows)}", "Tanpa paraf"]
    return ["REKAP", "Kantor 1, berkas 1", "Juni", "", header, *rows, *footer]


def make_tenant_report(*rows: str, header: str = TENANT_HEADER) -> list[str]:
    return make_bill_report(*rows, header=header)[1:]


def to_archive_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Flatten report files into (file name, line) rows."""
    return [(name, line) for name, lines in files.items() for line in lines]


def write_report_files(
    folder: Path, files: dict[str, list[str]], newline: str = "\n"
) -> str:
    """Write reports as plain text files, as delivered by an ERP system."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(line + newline for line in lines).encode())
    return str(folder)
