"""Streaming ingestion of bill reports into a landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import create_local_dataframe, run_concurrently
from meterhouse.sources.folders import escape_glob
from meterhouse.sources.landing import read_landing
from meterhouse.sources.quarantine import MALFORMED_LINES
from meterhouse.sources.report_files import scan_lines, scan_paths, with_sibling_parts
from meterhouse.sources.reports import BILL_REPORT, classify_lines
from meterhouse.sources.warehouse import Draft
from meterhouse.streaming.backfill import backfill_reports
from meterhouse.streaming.job import StreamJob

LANDED_BILLS = "landed_bills"

_PROCESSED_FILES = "read_files"
_PROGRESS = "report_progress"


class ReportIngest(StreamJob):
    """Appends the rows of each incoming report to a landing table.

    The stream only emits file paths. A batch containing any part of a report reads all available
    parts, so results do not depend on batch size. Late parts must extend the end of their report.
    """

    def stream(self) -> DataFrame:
        return scan_paths(self.reader(), self.inbox)

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        has_state = _PROCESSED_FILES in draft.tables
        new_files_df = (
            batch_df.join(draft.read(_PROCESSED_FILES), "path", "anti")
            if has_state
            else batch_df
        )
        paths = with_sibling_parts(
            self.spark, [row.path for row in new_files_df.collect()]
        )
        if has_state and not paths:
            return
        lines_df = scan_lines(self.spark.read, [escape_glob(path) for path in paths])
        reports = classify_lines(lines_df, self.inbox, BILL_REPORT)
        valid_df = reports.numbered_rows()
        malformed_df = reports.malformed()
        progress_df = reports.lines.groupBy("file_name").agg(
            F.max("line_no").alias("line_no"),
            F.expr("count_if(verdict = 'row') AS row_no"),
        )

        def append_new_rows(table: str, df: DataFrame, offset_column: str) -> None:
            if has_state:
                offsets_df = (
                    draft.read(_PROGRESS)
                    .groupBy("file_name")
                    .agg(F.max(offset_column).alias("done"))
                )
                joined_df = Lookup(offsets_df, "file_name").join(
                    df, "left", spread_by=offset_column
                )
                df = joined_df.filter(
                    F.col(offset_column) > F.zeroifnull("done")
                ).select(*df.columns)
            draft.append(table, df)

        run_concurrently(
            self.spark,
            lambda: append_new_rows(LANDED_BILLS, valid_df, "row_no"),
            lambda: append_new_rows(MALFORMED_LINES, malformed_df, "line_no"),
            lambda: draft.append(
                _PROCESSED_FILES,
                create_local_dataframe(self.spark, zip(paths), "path string"),
            ),
        )
        draft.append(_PROGRESS, progress_df)

    def result(self) -> DataFrame:
        return self.warehouse.read(LANDED_BILLS)


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived bill reports through a watched folder and return the landing table."""
    lines_df = read_landing(spark, data_dir, "bill_report_lines")
    return backfill_reports(ReportIngest.in_scratch(spark), lines_df)
