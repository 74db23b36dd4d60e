"""Register warehouse tables in the Spark catalog so that SQL and BI tools can find them.

Each table is exposed as a view over Parquet folders. A view switches to a new release in a single
statement, so it stays available, and dropping it never deletes data files.
"""

import re

from pyspark.sql import SparkSession

from meterhouse.schemas import Table


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise ValueError(f"Not a plain database name: {database!r}")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_literal(location)}"
    )


def _parquet_table_ref(folder: str) -> str:
    return "parquet.`" + folder.replace("`", "``") + "`"


def _build_select_query(columns: str, folder: str) -> str:
    """Build a SELECT over a version folder or one of its month partitions."""
    version, month = re.search(
        r"version=(\w+)(?:/bill_month=([\d-]+))?$", folder
    ).groups()
    source = _parquet_table_ref(folder)
    if month:
        source = f"(SELECT *, DATE '{month}' AS bill_month FROM {source})"
    return f"SELECT {columns}, '{version}' AS stored_in FROM {source}"


def register_table(
    spark: SparkSession,
    database: str,
    table: Table,
    folders: list[str],
    tombstone_folders: list[str],
) -> None:
    """Create or replace the table's view over the version folders, excluding tombstoned rows."""
    column_types = {field.name: field.type for field in table.fields}
    column_types |= {"bill_month": "date"} if table.by_month else {}
    columns = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in column_types.items()
    )
    version_queries = [_build_select_query(columns, folder) for folder in folders]
    empty_query = (
        f"SELECT {', '.join(f'NULL AS {name}' for name in column_types)} LIMIT 0"
    )
    query = (
        f"SELECT {columns} FROM ({' UNION ALL '.join(version_queries) or empty_query})"
    )
    if tombstone_folders:
        tombstone_query = " UNION ALL ".join(
            f"SELECT * FROM {_parquet_table_ref(folder)}"
            for folder in tombstone_folders
        )
        query += f" ANTI JOIN ({tombstone_query}) USING ({table.key}, stored_in)"
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{table.sql_name} AS {query}")
