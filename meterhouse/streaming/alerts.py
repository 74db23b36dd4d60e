"""Streaming alerts on the bill feed. Batches must be ordered by arrival time.

Both jobs persist a few rows in a state table and process them together with later batches.
Spark's per-key state would send all rows of a hot key to one task, and a stream-stream join
would compare all duplicates of a bill pairwise.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.operators.joins import (
    Lookup,
    build_key_filter,
    expand_links_to_pairs,
    many_to_many_join,
)
from meterhouse.operators.running import running_totals
from meterhouse.operators.staging import run_concurrently, stage
from meterhouse.plans.cleaning.bills import parse_bills
from meterhouse.sources.warehouse import Draft
from meterhouse.streaming.backfill import backfill_from_landing
from meterhouse.streaming.job import StreamJob

ALERTS = "alerts"
COLLISION_DAYS = 7
UNREAD_BILLS_FOR_ALERT = 3

_RECENT_ARRIVALS = "recent_arrivals"
_OPEN_RUNS = "open_runs"


def find_collisions(arrivals_df: DataFrame) -> DataFrame:
    """Find pairs of different bills that share an ID within a week, where at least one `is_new`.

    Arrivals are grouped by ID, tenant, unit and week, and only groups that differ in tenant or
    unit are linked. Duplicates of a bill are therefore never compared, however many there are.
    """
    week = F.floor(F.col("day") / COLLISION_DAYS).alias("week")
    group_key = F.struct(
        "trx_id", F.struct("tenant_id", "properti_id").alias("party"), week
    )
    arrival = F.struct("src_pos", "tenant_id", "received_at", "is_new")

    parties_df = arrivals_df.select("trx_id", "tenant_id", "properti_id").distinct()
    conflicting_ids_df = stage(
        parties_df.groupBy("trx_id").count().filter("count > 1").select("trx_id")
    )
    candidates_df = Lookup(conflicting_ids_df, "trx_id").join(
        arrivals_df, "semi", spread_by="src_pos"
    )
    members_df = stage(
        candidates_df.select(group_key.alias("a"), arrival.alias("arrival"))
    )

    groups_df = members_df.select("a").distinct()
    left_df = groups_df.selectExpr(
        "a", "a.trx_id", "explode(sequence(a.week - 1, a.week + 1)) AS week"
    )
    right_df = groups_df.selectExpr("a AS b", "a.trx_id", "a.week")
    links_df = many_to_many_join(
        left_df, right_df, ["trx_id", "week"], spread_by=("a", "b")
    )
    links_df = links_df.filter("a.party < b.party").select("a", "b")

    time_gap = F.abs(F.col("one.received_at") - F.col("other.received_at"))
    earlier = F.least("one", "other")
    later = F.greatest("one", "other")
    return (
        expand_links_to_pairs(members_df, stage(links_df))
        .filter("one.is_new OR other.is_new")
        .filter(time_gap <= F.make_dt_interval(F.lit(COLLISION_DAYS)))
        .select(
            earlier.src_pos.alias("src_pos_a"),
            later.src_pos.alias("src_pos_b"),
            "a.trx_id",
            earlier.tenant_id.alias("tenant_a"),
            later.tenant_id.alias("tenant_b"),
        )
    )


class AlertJob(StreamJob):
    """Base class for jobs that write to an append-only alerts table."""

    def result(self) -> DataFrame:
        return self.warehouse.read(ALERTS)

    @staticmethod
    def with_carried(
        draft: Draft, state_table: str, batch_df: DataFrame, *keys: str
    ) -> DataFrame:
        """Union the batch with the rows in `state_table`, flagging batch rows with `is_new`.

        If `keys` are given, include only the state rows whose keys appear in the batch.
        """
        new_df = batch_df.withColumn("is_new", F.lit(True))
        if state_table not in draft.tables:
            return new_df
        state_df = (
            build_key_filter(batch_df, *keys)(draft.read(state_table))
            if keys
            else draft.read(state_table)
        )
        return new_df.unionByName(state_df.withColumn("is_new", F.lit(False)))


class IdCollisions(AlertJob):
    """Alerts when two different bills share an ID, before deduplication silently drops one."""

    def stream(self) -> DataFrame:
        day = F.unix_date(F.col("received_at").cast("date")).alias("day")
        id_columns = ["src_pos", "trx_id", "tenant_id", "properti_id"]
        return self.arriving_bills().select(*id_columns, "received_at", day)

    def _remember(self, draft: Draft, batch_df: DataFrame, current_day: int) -> None:
        """Add the batch to the recent arrivals state and evict batches more than a week old."""
        last_day_by_folder = draft.notes.get(_RECENT_ARRIVALS, {})
        last_day_by_folder = {
            folder: day
            for folder, day in last_day_by_folder.items()
            if day >= current_day - COLLISION_DAYS
        }
        new_folder = draft.replace(
            _RECENT_ARRIVALS, batch_df, keeping=last_day_by_folder
        )
        draft.notes[_RECENT_ARRIVALS] = last_day_by_folder | {new_folder: current_day}

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        first_day, last_day = batch_df.agg(F.min("day"), F.max("day")).first()
        arrivals_df = self.with_carried(draft, _RECENT_ARRIVALS, batch_df, "trx_id")
        if last_day is not None:
            self._remember(draft, batch_df, last_day)
        in_window_df = arrivals_df.filter(
            F.col("day") + COLLISION_DAYS >= F.lit(first_day)
        )
        draft.append(ALERTS, find_collisions(in_window_df))


def find_unread_run_starts(arrivals_df: DataFrame) -> DataFrame:
    """Return the first `UNREAD_BILLS_FOR_ALERT` rows of each run of missing readings per unit.

    Each row has its position in the run (`place`) and the run's `first_src_pos` and `is_open` flag.
    """
    order_columns = ["received_at", "src_pos"]
    read_flag = F.col("is_read").cast("int")
    runs_df = running_totals(
        arrivals_df,
        ["id_properti"],
        order_columns,
        {"run": read_flag},
        {"last_run": read_flag},
    )
    run_window = Window.partitionBy("id_properti", "run").orderBy(*order_columns)
    return (
        runs_df.filter("NOT is_read")
        .withColumn("place", F.row_number().over(run_window))
        .filter(F.col("place") <= UNREAD_BILLS_FOR_ALERT)
        .withColumn("first_src_pos", F.first("src_pos").over(run_window))
        .withColumn("is_open", F.col("run") == F.col("last_run"))
    )


class MeterFaultAlerts(AlertJob):
    """Alerts once when three consecutive bills for a unit arrive with no valid electricity reading."""

    def stream(self) -> DataFrame:
        bills_df = parse_bills(self.arriving_bills(), "received_at").filter(
            "id_properti IS NOT NULL"
        )
        is_read = F.isnotnull("pemakaian_listrik").alias("is_read")
        return bills_df.select(
            "id_properti", "received_at", "src_pos", "trx_id", is_read
        )

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        run_starts_df = stage(
            find_unread_run_starts(
                self.with_carried(draft, _OPEN_RUNS, stage(batch_df))
            )
        )
        triggered_df = run_starts_df.filter(
            F.col("is_new") & (F.col("place") == UNREAD_BILLS_FOR_ALERT)
        )
        alerts_df = triggered_df.select(
            "src_pos", "trx_id", "id_properti", "first_src_pos"
        )
        run_concurrently(
            self.spark,
            lambda: draft.append(ALERTS, alerts_df),
            lambda: draft.replace(
                _OPEN_RUNS, run_starts_df.filter("is_open").select(*batch_df.columns)
            ),
        )


def stream_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed bills and return the ID collision alerts."""
    return backfill_from_landing(IdCollisions, spark, data_dir)


def stream_meter_fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed bills and return the meter fault alerts."""
    return backfill_from_landing(MeterFaultAlerts, spark, data_dir)
