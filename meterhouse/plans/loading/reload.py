"""Idempotent, resumable full reload of the star schema, published atomically."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.amounts import total
from meterhouse.functions.dates import bill_month
from meterhouse.operators.staging import (
    create_local_dataframe,
    scratch_scope,
    run_concurrently,
)
from meterhouse.plans.star.build import (
    STAR_INPUTS,
    Star,
    StarBuild,
    build_from_landing,
    build_star,
    read_star_inputs,
)
from meterhouse.plans.star.facts import (
    as_stored,
    revenue_by_month,
    with_load_metadata,
    with_time_key,
)
from meterhouse.plans.star.wide import dashboard_rows
from meterhouse.rules import DEFAULT_RULES, BillingRules
from meterhouse.schemas import DIM_TIME, DIMENSIONS, FACT_BILLS, STAR_TABLES
from meterhouse.sources.landing import landing_path
from meterhouse.sources.quarantine import (
    REJECTED_BILLS,
    REJECTED_TENANTS,
    REJECTED_UNITS,
)
from meterhouse.sources.warehouse import Draft, Release, Warehouse, open_warehouse

log = logging.getLogger(__name__)

MONTHLY_REVENUE = "monthly_revenue"
# About 1 MB of fact rows. A shuffle is only worthwhile to avoid files smaller than this.
FEWEST_FACTS_PER_FILE = 25_000


@dataclass(frozen=True)
class RowCount:
    """Expected and stored row counts for one table after a load."""

    table: str
    expected: int
    stored: int

    @property
    def matches(self) -> bool:
        return self.expected == self.stored


def read_star(release: Release) -> Star:
    """Read the four star schema tables from a release."""
    return Star(*[release.read(table.name) for table in STAR_TABLES])


def read_billing_rules(release: Release) -> BillingRules:
    """Return the billing rules used to calculate the release's bills."""
    return BillingRules(**release.notes.get("rules", {}))


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in a single Spark action."""
    count_dfs = [df.agg(F.lit(name), F.count("*")) for name, df in tables.items()]
    return dict(reduce(DataFrame.union, count_dfs).collect())


def write_tables(draft: Draft, tables: Mapping[str, DataFrame]) -> None:
    """Write tables concurrently, skipping any that a resumed draft already contains."""
    missing = [name for name in tables if name not in draft.written]
    run_concurrently(
        draft.spark, *[partial(draft.replace, name, tables[name]) for name in missing]
    )


def write_dimensions(draft: Draft, build: StarBuild) -> None:
    """Write the three dimensions and their rejected rows (first phase of a load)."""
    star_tables = vars(build.star)
    tables = {table.name: star_tables[table.name] for table in DIMENSIONS}
    rejected = {
        REJECTED_TENANTS: build.tenants.rejected,
        REJECTED_UNITS: build.units.rejected,
    }
    write_tables(draft, tables | rejected)


def _find_large_months(bills: DataFrame) -> list[date]:
    """Return the months that average enough bills per Spark partition to avoid small files."""
    partition_counts = (
        bills.groupBy(F.spark_partition_id(), bill_month()).count().dropna()
    )
    months = partition_counts.groupBy("bill_month").agg(F.avg("count").alias("share"))
    return [
        month
        for month, _ in months.filter(F.col("share") >= FEWEST_FACTS_PER_FILE).collect()
    ]


def write_facts(draft: Draft, build: StarBuild) -> None:
    """Write the facts, keyed by the stored time dimension, and rejected bills (second phase)."""
    draft.notes |= {"fills": dict(build.fills), "rules": asdict(build.rules)}

    def write_accepted():
        bills = build.bills.accepted
        dim_time = draft.read(DIM_TIME.name)
        large_months = _find_large_months(build.latest)
        is_large_month = bill_month().isin(large_months)
        facts = as_stored(bills.filter(~is_large_month), dim_time)
        if large_months:
            large_month_facts = with_load_metadata(
                with_time_key(bills.filter(is_large_month), dim_time)
            )
            facts = facts.drop("bill_month").unionByName(large_month_facts)
        write_tables(draft, {FACT_BILLS.name: facts})
        write_tables(
            draft, {MONTHLY_REVENUE: revenue_by_month(draft.read(FACT_BILLS.name))}
        )

    def write_rejected():
        write_tables(draft, {REJECTED_BILLS: build.rejected_bills()})

    run_concurrently(draft.spark, write_accepted, write_rejected)


def compare_counts(build: StarBuild, stored: Star) -> list[RowCount]:
    """Reconcile expected and stored row counts for all four tables, warning on each mismatch."""
    expected = replace(build.star, fact_bills=build.bills.accepted)
    expected_counts, stored_counts = run_concurrently(
        expected.fact_bills.sparkSession,
        lambda: count_rows(vars(expected)),
        lambda: count_rows(vars(stored)),
    )
    counts = [
        RowCount(table.name, expected_counts[table.name], stored_counts[table.name])
        for table in STAR_TABLES
    ]
    for count in counts:
        level = logging.INFO if count.matches else logging.WARNING
        log.log(
            level, "%s holds %d rows of %d", count.table, count.stored, count.expected
        )
    return counts


def load_star(draft: Draft, build: StarBuild) -> None:
    """Write any tables missing from the draft, dimensions first, then publish it."""
    write_dimensions(draft, build)
    write_facts(draft, build)
    draft.publish()


def compute_resume_key(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> str:
    """Hash the billing rules and input file metadata into a key for resuming a load."""
    paths = [landing_path(data_dir, name) for name in STAR_INPUTS]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    file_hash = F.xxhash64("path", "length", "modificationTime", F.lit(repr(rules)))
    return files.agg(F.hex(F.bit_xor(file_hash))).first()[0]


def reload_from_landing(
    warehouse: Warehouse, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> list[RowCount]:
    """Reload from the landing tables, resuming any interrupted load of the same inputs."""
    spark = warehouse.spark
    draft = warehouse.draft(compute_resume_key(spark, data_dir, rules))
    with scratch_scope():
        build = build_star(*read_star_inputs(spark, data_dir), rules)
        load_star(draft, build)
        return compare_counts(build, read_star(warehouse.release()))


def create_loaded_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> Warehouse:
    """Open a warehouse, load it from the landing tables and return it."""
    warehouse = open_warehouse(spark, location)
    with scratch_scope():
        load_star(warehouse.draft(), build_from_landing(spark, data_dir))
    return warehouse


def warehouse_reload(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load twice and report row counts and revenue after each run to demonstrate idempotency."""
    warehouse = open_warehouse(spark, location)
    build = build_from_landing(spark, data_dir)
    results = []
    for run_no in (1, 2):
        load_star(warehouse.draft(), build)
        stored = read_star(warehouse.release())
        revenue = {
            FACT_BILLS.name: stored.fact_bills.agg(total("biaya_akhir")).first()[0]
        }
        results += [
            (
                run_no,
                count.table,
                count.expected,
                count.stored,
                count.matches,
                revenue.get(count.table),
            )
            for count in compare_counts(build, stored)
        ]
    return create_local_dataframe(
        spark,
        results,
        "run_no int, table_name string, expected_rows bigint, stored_rows bigint, "
        "counts_match boolean, stored_revenue decimal(38,2)",
    )


def warehouse_reload_restart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Simulate a load interrupted after the dimensions, resume it and return monthly totals."""
    interrupted_warehouse = open_warehouse(spark, location)
    build = build_from_landing(spark, data_dir)
    write_dimensions(
        interrupted_warehouse.draft(compute_resume_key(spark, data_dir)), build
    )

    warehouse = Warehouse(spark, interrupted_warehouse.location)
    reload_from_landing(warehouse, data_dir)
    return (
        dashboard_rows(read_star(warehouse.release()))
        .groupBy(bill_month())
        .agg(
            F.count("*").alias("bills"),
            F.count_distinct("id_tenant").alias("tenants"),
            F.count_distinct("id_properti").alias("units"),
            total("biaya_akhir").alias("revenue"),
        )
    )
