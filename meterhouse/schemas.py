"""Warehouse table definitions.

Each definition drives the Parquet schema, the pre-load validation checks, and the DDL for the
relational copy.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, `parent` is the referenced table."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    digits: int | None = None
    non_negative: bool = False
    unique: bool = False
    parent: "Table | None" = None


@dataclass(frozen=True)
class Table:
    """A table definition. SQL clients see it as `sql_name`; `by_month` partitions it by month."""

    name: str
    sql_name: str
    key: str
    fields: tuple[Field, ...]
    by_month: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name != self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` in schema order, cast to their declared types."""
        return df.select(*[F.col(field.name).cast(field.type) for field in self.fields])


def _text_field(name: str, max_length: int, **constraints) -> Field:
    return Field(name, "string", max_length=max_length, **constraints)


def _amount_field(name: str, precision: int, **constraints) -> Field:
    return Field(name, f"decimal({precision},2)", digits=precision, **constraints)


DIM_TIME = Table(
    "dim_time",
    "dim_waktu",
    "id_waktu",
    (
        Field("id_waktu", "int"),
        Field("tanggal_tagihan", "date", unique=True),
        _text_field("bulan", 20),
        Field("bulan_angka", "int"),
        _text_field("kuartal", 5),
        _text_field("tahun_kuartal", 10),
        _text_field("hari", 20, required=False),
        Field("tahun", "int"),
    ),
)

DIM_TENANT = Table(
    "dim_tenant",
    "dim_tenant",
    "id_tenant",
    (
        Field("id_tenant", "bigint"),
        _text_field("nama_perusahaan", 255),
        _text_field("sektor_industri", 100),
        _text_field("asal_negara", 100),
    ),
)

DIM_UNIT = Table(
    "dim_unit",
    "dim_unit_properti",
    "id_properti",
    (
        Field("id_properti", "bigint"),
        _text_field("kode_blok", 50),
        _text_field("tipe_unit", 100),
        _amount_field("luas_tanah", 10, required=False),
        _amount_field("luas_bangunan", 10, required=False),
        Field("kapasitas_listrik", "int", required=False),
    ),
)

MEASURE_FIELDS = (
    _amount_field("pemakaian_listrik", 12, non_negative=True),
    _amount_field("tagihan_listrik", 15),
    _amount_field("pemakaian_air", 12, non_negative=True),
    _amount_field("tagihan_air", 15),
    _amount_field("service_charge", 15),
    _amount_field("pajak_pju", 15),
    _amount_field("biaya_akhir", 15),
)
MEASURES = [field.name for field in MEASURE_FIELDS]
LOAD_TIME = Field("etl_loaded_at", "timestamp", required=False)

FACT_BILLS = Table(
    "fact_bills",
    "fact_tagihan_utilitas",
    "trx_id",
    (
        Field("id_fakta_tagihan", "bigint"),
        Field("trx_id", "bigint"),
        Field("id_waktu", "int", parent=DIM_TIME),
        Field("tanggal_tagihan", "date"),
        Field("id_tenant", "bigint", parent=DIM_TENANT),
        Field("id_properti", "bigint", parent=DIM_UNIT),
        *MEASURE_FIELDS,
        LOAD_TIME,
    ),
    by_month=True,
)

DIMENSIONS = (DIM_TIME, DIM_TENANT, DIM_UNIT)
STAR_TABLES = (*DIMENSIONS, FACT_BILLS)

DASHBOARD = Table(
    "dashboard_table",
    "mvw_dashboard",
    "trx_id",
    (
        Field("trx_id", "bigint"),
        *(
            replace(field, unique=False)
            for table in DIMENSIONS
            for field in table.fields[1:]
        ),
        *MEASURE_FIELDS,
        LOAD_TIME,
    ),
    by_month=True,
)

AMOUNTS = ["pemakaian_listrik", "pemakaian_air", "service_charge_base"]
