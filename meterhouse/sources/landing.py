"""Landing tables, each a `<name>.parquet` file or folder read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

_REPORT_LINES_SCHEMA = "src_pos bigint, file_name string, line_text string"

LANDING_SCHEMAS = {
    "raw_bills": (
        "src_pos bigint, trx_id bigint, tanggal string, tenant_id bigint, properti_id bigint, "
        "pemakaian_listrik string, pemakaian_air string, service_charge_base string, "
        "received_at timestamp_ntz"
    ),
    "raw_tenants": (
        "src_pos bigint, tenant_id bigint, nama_perusahaan string, sektor_industri string, "
        "asal_negara string, exported_on date"
    ),
    "property_units": (
        "id_properti bigint, estate_id bigint, nomor_unit int, tipe_unit string, "
        "luas_tanah double, luas_bangunan double, kapasitas_listrik int"
    ),
    "leases": (
        "lease_id bigint, tenant_id bigint, properti_id bigint, start_date date, end_date date"
    ),
    "bill_report_lines": _REPORT_LINES_SCHEMA,
    "tenant_report_lines": _REPORT_LINES_SCHEMA,
    "tariffs": (
        "tariff_id bigint, tipe_unit string, valid_from date, tarif_listrik int, tarif_air int, "
        "persen_pju int"
    ),
    "sectors": "sektor_industri string",
}


def landing_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_landing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMAS[name]).parquet(
        landing_path(data_dir, name)
    )


def read_unit_register(spark: SparkSession, path: str) -> DataFrame:
    """Read the unit register from Parquet, or from a `.csv` whose header matches the schema."""
    reader = spark.read.schema(LANDING_SCHEMAS["property_units"])
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    return reader.parquet(path)
