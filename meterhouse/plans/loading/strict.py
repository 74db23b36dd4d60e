"""An all-or-nothing load, for teams that would rather fix the source than quarantine rows."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.staging import create_local_dataframe
from meterhouse.plans.loading.reload import load_star
from meterhouse.plans.star.build import StarBuild, build_from_landing
from meterhouse.schemas import DIM_TENANT, DIM_TIME, DIM_UNIT, FACT_BILLS
from meterhouse.sources.run_log import RunLog, Step
from meterhouse.sources.warehouse import Warehouse, open_warehouse


class TableValidationResult(NamedTuple):
    """Validation result for one table: `passed`, `failed`, or `skipped` after an earlier failure."""

    table_name: str
    load_order: int
    candidate_rows: int
    bad_rows: int
    status: str


def validate_tables(build: StarBuild) -> list[TableValidationResult]:
    """Validate all four tables in load order, counting their candidate and invalid rows."""
    is_rejected = F.col("reasons") != ""
    dates = build.latest.select("tanggal_tagihan").distinct()
    candidates = {
        DIM_TIME.name: (dates, F.isnull("tanggal_tagihan")),
        DIM_TENANT.name: (build.tenants.rows, is_rejected),
        DIM_UNIT.name: (build.units.rows, is_rejected),
        FACT_BILLS.name: (build.bills.rows, is_rejected),
    }
    count_dfs = [
        df.agg(
            F.lit(name),
            F.struct(F.count("*").alias("rows"), F.count_if(is_invalid).alias("bad")),
        )
        for name, (df, is_invalid) in candidates.items()
    ]
    counts_by_table = dict(reduce(DataFrame.union, count_dfs).collect())

    results, has_failure = [], False
    for load_order, name in enumerate(candidates, start=1):
        row_count, invalid_count = counts_by_table[name]
        status = "skipped" if has_failure else "failed" if invalid_count else "passed"
        results.append(
            TableValidationResult(name, load_order, row_count, invalid_count, status)
        )
        has_failure = status != "passed"
    return results


def load_strict(warehouse: Warehouse, build: StarBuild) -> DataFrame:
    """Publish all four tables if no row violates a constraint; otherwise leave them unchanged."""
    with RunLog(warehouse, "strict load") as run:
        results = validate_tables(build)
        for result in results:
            metrics = {
                "candidate_rows": result.candidate_rows,
                "bad_rows": result.bad_rows,
            }
            status = "ok" if result.status == "passed" else result.status
            run.steps.append(
                Step(f"check {result.table_name}", status, figures=metrics)
            )
        all_passed = all(result.status == "passed" for result in results)
        with run.step("load") as step:
            if all_passed:
                load_star(warehouse.draft(), build)
            else:
                step.status = "skipped"
    return create_local_dataframe(
        warehouse.spark,
        [(*result, all_passed) for result in results],
        "table_name string, load_order int, candidate_rows bigint, bad_rows bigint, "
        "status string, published boolean",
    )


def warehouse_strict_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run a strict load from the landing tables and report which table, if any, failed."""
    return load_strict(
        open_warehouse(spark, location), build_from_landing(spark, data_dir)
    )
