"""Quarantine for rows that can't be loaded, with their raw values and rejection reasons."""

from pyspark.sql import DataFrame

from meterhouse.operators.staging import scratch_folder
from meterhouse.schemas import DIM_TENANT, DIM_UNIT, FACT_BILLS
from meterhouse.sources.reports import with_delivery_position
from meterhouse.sources.warehouse import Draft

MALFORMED_LINES = "malformed_lines"
REJECTED_BILLS = "rejected_bills"
REJECTED_TENANTS = "rejected_tenants"
REJECTED_UNITS = "rejected_units"
# Maps each quarantine table to the table whose rejected rows it holds.
REJECTED_ROWS = {
    REJECTED_BILLS: FACT_BILLS.name,
    REJECTED_TENANTS: DIM_TENANT.name,
    REJECTED_UNITS: DIM_UNIT.name,
}


def quarantine(rejected_df: DataFrame, folder: str | None) -> None:
    """Append rejected rows to `folder`, defaulting to a scratch folder kept until Spark exits."""
    folder = folder or scratch_folder(rejected_df.sparkSession, "quarantine")
    rejected_df.write.mode("append").parquet(folder)


def quarantine_rows(
    draft: Draft, name: str, rejected_df: DataFrame, instead_of: DataFrame
) -> None:
    """Add rejected rows to a quarantine table in the warehouse.

    Existing rows that match `instead_of` are removed: a delivery has superseded them, and replaying
    them later would restore a stale version.
    """
    quarantine_df = with_delivery_position(rejected_df)
    if name in draft.tables:
        retained_df = draft.read(name).join(instead_of, instead_of.columns, "anti")
        quarantine_df = quarantine_df.unionByName(
            with_delivery_position(retained_df), allowMissingColumns=True
        )
    draft.replace(name, quarantine_df)
