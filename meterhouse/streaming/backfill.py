"""Backfill a streaming job's tables from historical landing data before it goes live.

History is replayed in batches. The job stops after each one and resumes from its checkpoint.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.sources.landing import read_landing
from meterhouse.sources.report_files import write_reports
from meterhouse.streaming.job import StreamJob


def _compute_batch_boundaries(values_df: DataFrame, waves: int) -> list[int]:
    fractions = F.lit([index / waves for index in range(waves)])
    quantiles = values_df.agg(
        F.percentile_approx(values_df[0], fractions, 1000)
    ).first()[0]
    return sorted(set(quantiles[1:])) if quantiles else []


def _split_into_batches(
    df: DataFrame, split_column: Column, boundaries: list[int]
) -> Iterator[DataFrame]:
    for boundary in boundaries:
        yield df.filter(split_column <= boundary)
        df = df.filter(split_column > boundary)
    yield df


def backfill_bills(
    job: StreamJob, raw_bills_df: DataFrame, waves: int = 3
) -> DataFrame:
    """Replay raw bills by arrival day in similarly sized batches, and return the job's result."""
    arrival_day = F.unix_date(F.col("received_at").cast("date"))
    for batch_df in _split_into_batches(
        raw_bills_df,
        arrival_day,
        _compute_batch_boundaries(raw_bills_df.select(arrival_day), waves),
    ):
        batch_df.write.mode("append").parquet(job.inbox, compression="zstd")
        job.catch_up()
    return job.result()


def backfill_reports(job: StreamJob, lines_df: DataFrame, waves: int = 2) -> DataFrame:
    """Replay archived report lines as whole files, and return the job's result."""
    file_hash = F.hash("file_name")
    for batch_df in _split_into_batches(
        lines_df,
        file_hash,
        _compute_batch_boundaries(lines_df.select(file_hash).distinct(), waves),
    ):
        write_reports(batch_df, job.inbox)
        job.catch_up()
    return job.result()


def backfill_from_landing(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Backfill a new `job_class` instance with all landed bills and return its result."""
    return backfill_bills(
        job_class.in_scratch(spark), read_landing(spark, data_dir, "raw_bills")
    )
