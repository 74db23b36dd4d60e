"""Setting up a warehouse: empty tables, the dashboard table and the named summary views."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.staging import create_local_dataframe
from meterhouse.plans.loading.dashboard import refresh_dashboard
from meterhouse.plans.loading.reload import (
    count_rows,
    create_loaded_warehouse,
    read_star,
    write_tables,
)
from meterhouse.plans.revenue.summaries import SUMMARY_VIEWS
from meterhouse.schemas import DASHBOARD, STAR_TABLES
from meterhouse.sources.catalog import create_database
from meterhouse.sources.warehouse import DECLARED_TABLES, Warehouse, open_warehouse

_OBJECTS_BY_KIND = {
    "table": STAR_TABLES,
    "materialized": (DASHBOARD,),
    "view": SUMMARY_VIEWS,
}


def _create_views(spark: SparkSession, database: str) -> None:
    qualified_names = {
        table.name: f"{database}.{table.sql_name}" for table in STAR_TABLES
    }
    for view in SUMMARY_VIEWS:
        query = view.text.format(**qualified_names)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view.sql_name} AS {query}")


def initialize_catalog(warehouse: Warehouse, database: str) -> None:
    """Drop the nine warehouse objects if they exist and recreate them empty in a catalog database.

    The database name is saved in the warehouse metadata, and each later load repoints the catalog
    tables. The views reference those tables by name, so they never need to be recreated.
    """
    spark = warehouse.spark
    create_database(spark, database, f"{warehouse.location}/catalog")
    for item in (*SUMMARY_VIEWS, *DECLARED_TABLES.values()):
        spark.sql(f"DROP VIEW IF EXISTS {database}.{item.sql_name}")

    draft = warehouse.draft()
    draft.tables, draft.notes = {}, {"database": database}
    write_tables(
        draft,
        {
            name: create_local_dataframe(spark, [], t.ddl)
            for name, t in DECLARED_TABLES.items()
        },
    )
    draft.publish()
    _create_views(spark, database)


def register_temp_views(warehouse: Warehouse) -> None:
    """Register one release's tables and summaries as temp views, without modifying the catalog."""
    release = warehouse.release()
    for name in DECLARED_TABLES.keys() & release.tables.keys():
        release.read(name).createOrReplaceTempView(DECLARED_TABLES[name].sql_name)
    star = read_star(release)
    for view in SUMMARY_VIEWS:
        view.over(star).createOrReplaceTempView(view.sql_name)


def warehouse_init(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Initialize twice, load once, and count each catalog object's rows before and after loading."""
    warehouse = open_warehouse(spark, location)
    database = database or f"meterhouse_{uuid.uuid4().hex}"
    objects = [
        (item, kind) for kind, items in _OBJECTS_BY_KIND.items() for item in items
    ]

    def get_row_counts():
        return count_rows(
            {o.name: spark.table(f"{database}.{o.sql_name}") for o, _ in objects}
        )

    initialize_catalog(warehouse, database)
    initialize_catalog(warehouse, database)
    initial_counts = get_row_counts()
    create_loaded_warehouse(spark, data_dir, warehouse.location)
    refresh_dashboard(warehouse)
    loaded_counts = get_row_counts()
    return create_local_dataframe(
        spark,
        [
            (item.name, kind, initial_counts[item.name], loaded_counts[item.name])
            for item, kind in objects
        ],
        "object_name string, kind string, rows_after_init bigint, rows_after_load bigint",
    )
