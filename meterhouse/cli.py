"""Run the billing warehouse from the command line."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterhouse import plans, streaming
from meterhouse.plans.deliveries.merge import apply_delivery
from meterhouse.plans.deliveries.monthly import run_delivery
from meterhouse.plans.deliveries.replay import replay_quarantine
from meterhouse.plans.loading.bootstrap import register_temp_views, initialize_catalog
from meterhouse.plans.loading.dashboard import refresh_dashboard
from meterhouse.plans.loading.etl import run_etl
from meterhouse.plans.loading.maintenance import run_maintenance
from meterhouse.plans.loading.relational import (
    load_database,
    refresh_database_dashboard,
    reset_database,
    verify_database,
)
from meterhouse.plans.loading.reload import reload_from_landing, read_star
from meterhouse.plans.reports.export import export_bills
from meterhouse.plans.reports.extract import record_delivery_metrics, read_delivery
from meterhouse.rules import BillingRules
from meterhouse.session import start_session
from meterhouse.sources.database import Database
from meterhouse.sources.landing import read_unit_register
from meterhouse.sources.run_log import RunLog
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.alerts import IdCollisions, MeterFaultAlerts
from meterhouse.streaming.current_bills import DashboardFeed, LatestBills
from meterhouse.streaming.ingest import ReportIngest
from meterhouse.streaming.totals import DailyAnomalies, MonthlyUsage

WARNINGS_EXIT_CODE = 3

STREAMS = {
    "reports": ReportIngest,
    "latest-bills": LatestBills,
    "dashboard": DashboardFeed,
    "monthly-usage": MonthlyUsage,
    "daily-anomalies": DailyAnomalies,
    "id-collisions": IdCollisions,
    "meter-faults": MeterFaultAlerts,
}

_ARGUMENTS = {
    "warehouse": "the warehouse's location on shared storage",
    "bills": "a folder of bill reports, or one report",
    "tenants": "a folder of tenant reports, or one report",
    "units": "the unit register, as Parquet or as a .csv file with a header",
    "data_dir": "the folder of landing tables",
    "database": "the catalog database in which tables and views are named",
    "export_dir": "the folder for exported reports",
    "stream": f"one of {', '.join(STREAMS)}",
    "inbox": "the folder in which reports, or Parquet files of raw bills, arrive",
    "location": "where this stream alone keeps its tables and its progress",
    "every": "keep running, with a batch at this interval, such as '1 minute'",
    "name": "a name from the `jobs` command",
    "query": "a Spark SQL query",
    "output": "a new folder for the result as Parquet; without one, its first rows are shown",
    "rules": 'a JSON file with the billing rules that differ from the usual, as {"per_kwh": 2000}',
    "to_database": "also load the configured database",
    "lenient_dates": "also read dates in the rarer spellings that a load refuses",
    "follow": "a loaded warehouse whose dimensions, fills and rules the dashboard stream takes on",
    "keep": "a lasting folder for the job's warehouse, quarantine or export",
}
_PERSISTENT_DIR_ARGS = ("location", "quarantine_dir", "export_dir")


def find_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all library functions that build a DataFrame from a directory of landing tables."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                signature = inspect.signature(function)
                required = [
                    p.name
                    for p in signature.parameters.values()
                    if p.default is p.empty
                ]
                if (
                    required == ["spark", "data_dir"]
                    and signature.return_annotation is DataFrame
                ):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _open(location: str) -> Warehouse:
    return Warehouse(start_session(), location)


def _read_rules(path: str | None) -> BillingRules:
    return BillingRules(
        **(json.loads(Path(path).read_text(encoding="utf-8")) if path else {})
    )


def init(warehouse: str, database: str = "billing") -> None:
    """Drop and recreate the tables, the dashboard and the summary views, all empty."""
    initialize_catalog(_open(warehouse), database)


def etl(
    warehouse: str,
    bills: str,
    tenants: str,
    units: str,
    rules: str | None = None,
    to_database: bool = False,
) -> int:
    """Overwrite the warehouse from report files and refresh the dashboard."""
    spark = start_session()
    units_df = read_unit_register(spark, units)
    database = Database(spark) if to_database else None
    run = run_etl(
        spark, bills, tenants, units_df, warehouse, _read_rules(rules), database
    )
    return 0 if run.is_clean else WARNINGS_EXIT_CODE


def reload(warehouse: str, data_dir: str, rules: str | None = None) -> int:
    """Overwrite the star schema from the landing tables, resuming any interrupted load."""
    counts = reload_from_landing(_open(warehouse), data_dir, _read_rules(rules))
    return 0 if all(count.matches for count in counts) else WARNINGS_EXIT_CODE


def merge(warehouse: str, bills: str, tenants: str) -> int:
    """Merge a delivery of reports into an existing warehouse using its stored billing rules."""
    wh = _open(warehouse)
    with RunLog(wh, "merge") as run:
        with run.step("extract") as step:
            delivery = read_delivery(wh.spark, bills, tenants)
            record_delivery_metrics(delivery, step)
        with run.step("merge") as step:
            changes = apply_delivery(wh, *delivery)
            step.figures = dict(changes.groupBy("change_kind").count().collect())
    for kind, count in step.figures.items():
        print(f"{count} bills {kind}.")
    return 0 if run.is_clean else WARNINGS_EXIT_CODE


def monthly(warehouse: str, bills: str, tenants: str) -> int:
    """Merge a delivery, replay quarantined bills and update the dashboard in a single release."""
    return (
        0
        if run_delivery(_open(warehouse), bills, tenants).is_clean
        else WARNINGS_EXIT_CODE
    )


def replay(warehouse: str, lenient_dates: bool = False) -> None:
    """Load the quarantined bills that now pass validation."""
    print(
        f"Released {replay_quarantine(_open(warehouse), lenient_dates).count()} bills."
    )


def compact(warehouse: str) -> None:
    """Compact small fact files, drop superseded rows and list the folders that can be deleted."""
    for folder in run_maintenance(_open(warehouse)):
        print(folder)


def refresh(warehouse: str) -> None:
    """Recompute the dashboard table from the stored star schema."""
    refresh_dashboard(_open(warehouse))


def export(warehouse: str, export_dir: str) -> None:
    """Write the stored bills as monthly text reports."""
    print(export_bills(read_star(_open(warehouse).release()).fact_bills, export_dir))


def init_database() -> None:
    """Drop and recreate the tables and views in the configured database, all empty."""
    reset_database(Database(start_session()))


def to_database(warehouse: str) -> int:
    """Copy the stored star schema, its dashboard and its views to the configured database."""
    wh = _open(warehouse)
    database = Database(wh.spark)
    counts = load_database(database, read_star(wh.release()))
    refresh_database_dashboard(database)
    verify_database(database).show(truncate=False)
    return 0 if all(count.matches for count in counts) else WARNINGS_EXIT_CODE


def watch(
    stream: str,
    inbox: str,
    location: str,
    every: str | None = None,
    follow: str | None = None,
) -> None:
    """Run a streaming job on new files in its inbox, once or continuously."""
    if stream not in STREAMS:
        raise SystemExit(
            f"There is no stream named {stream}; choose {_ARGUMENTS['stream']}."
        )
    stream_job = STREAMS[stream](start_session(), inbox, location)
    if isinstance(stream_job, DashboardFeed):
        if follow:
            stream_job.follow(_open(follow).release())
        elif "fills" not in stream_job.warehouse.release().notes:
            raise SystemExit(
                "The dashboard stream needs --follow when it is first started."
            )
    if every:
        stream_job.start(processingTime=every).awaitTermination()
    else:
        stream_job.catch_up()


def unused(warehouse: str) -> None:
    """List the table folders not referenced by either of the last two releases."""
    for folder in _open(warehouse).unused_folders():
        print(folder)


def sql(warehouse: str, query: str, output: str | None = None) -> None:
    """Query the stored tables and the summary views."""
    wh = _open(warehouse)
    register_temp_views(wh)
    _write_or_show(wh.spark.sql(query), output)


def jobs() -> None:
    """List the jobs that run on the landing tables."""
    for name, function in find_jobs().items():
        print(f"{name:29}{_get_doc_summary(function)}")


def job(
    name: str, data_dir: str, output: str | None = None, keep: str | None = None
) -> None:
    """Run one job on the landing tables."""
    function = find_jobs().get(name)
    if function is None:
        raise SystemExit(
            f"There is no job named {name}; the `jobs` command lists them."
        )
    dir_args = {
        key: keep
        for key in inspect.signature(function).parameters
        if key in _PERSISTENT_DIR_ARGS
    }
    if keep and not dir_args:
        raise SystemExit(
            f"The job {name} stores nothing to keep; --output saves its result."
        )
    _write_or_show(function(start_session(), data_dir, **dir_args), output)


COMMANDS = (
    init,
    etl,
    reload,
    merge,
    monthly,
    replay,
    refresh,
    compact,
    export,
    init_database,
    to_database,
    watch,
    unused,
    sql,
    jobs,
    job,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = _get_doc_summary(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for param in inspect.signature(command).parameters.values():
            help_text = _ARGUMENTS[param.name]
            if param.default is param.empty:
                subparser.add_argument(param.name, help=help_text)
            else:
                flag = f"--{param.name.replace('_', '-')}"
                action = "store_true" if param.default is False else "store"
                subparser.add_argument(
                    flag, action=action, default=param.default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return exit code 0, or 3 if it finished with warnings."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    return args.pop("command")(**args) or 0
