"""Parse ERP reports, which contain title lines, a header, CSV rows, page breaks and a footer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.fields import (
    is_number,
    parse_id,
    split_fields,
    text_or_null,
    unquote,
)
from meterhouse.operators.staging import stage
from meterhouse.schemas import AMOUNTS
from meterhouse.sources.folders import Folder
from meterhouse.sources.report_files import number_lines, list_report_names, scan_lines

MALFORMED_LINE_STATUSES = ("bad_quoting", "extra_fields", "bad_id")
LINES_PER_CHUNK = 500_000

_FOOTER_TOTAL_PATTERN = r"(?s)\ATotal.*: ([0-9]{1,18})\z"
_FILE_ERROR_MESSAGES = {
    "bad_header": "had no usable header and gave no rows",
    "mismatch": "held another number of rows than the footer states",
    "no_total": "lacked the footer and may be cut off",
    "skipped": "went unread because the name starts with _ or .",
}


@dataclass(frozen=True)
class ReportLayout:
    """A report format. The header lists `columns` in any order; the first of `ids` is the key."""

    name: str
    title_lines: int
    columns: tuple[str, ...]
    ids: tuple[str, ...]


BILL_REPORT = ReportLayout(
    "bills",
    title_lines=4,
    columns=("trx_id", "tanggal", "tenant_id", "properti_id", *AMOUNTS),
    ids=("trx_id", "tenant_id", "properti_id"),
)
TENANT_REPORT = ReportLayout(
    "tenants",
    title_lines=3,
    columns=("tenant_id", "nama_perusahaan", "sektor_industri", "asal_negara"),
    ids=("tenant_id",),
)


@dataclass(frozen=True)
class Reports:
    """Parsed reports from one folder, with each line classified in the `verdict` column."""

    layout: ReportLayout
    folder: str
    lines: DataFrame

    def _accepted(self) -> DataFrame:
        return self.lines.filter("verdict = 'row'")

    def rows(self) -> DataFrame:
        """Return data rows with `src_pos`, a (file, line) struct that sorts in delivery order."""
        position = F.struct("file_name", "line_no").alias("src_pos")
        return self._accepted().select(position, *self.layout.columns)

    def positioned_rows(self) -> DataFrame:
        """Return data rows with a numeric `src_pos`, which allows deduplication without a sort.

        The file name and line number are in the `origin` column.
        """
        position_exprs = "position AS src_pos", "struct(file_name, line_no) AS origin"
        return self._accepted().selectExpr(*position_exprs, *self.layout.columns)

    def numbered_rows(self, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
        """Return data rows with a 1-based `row_no` per file, computed in chunks."""
        chunk_keys = ["file_name", "chunk"]
        chunked_df = self._accepted().withColumn(
            "chunk", F.floor(F.col("line_no") / lines_per_chunk)
        )
        running_count = F.sum("count").over(
            Window.partitionBy("file_name").orderBy("chunk")
        )
        offsets_df = (
            chunked_df.groupBy(*chunk_keys)
            .count()
            .withColumn("before", running_count - F.col("count"))
        )
        row_in_chunk = F.row_number().over(
            Window.partitionBy(*chunk_keys).orderBy("line_no")
        )
        row_no = (F.col("before") + row_in_chunk).alias("row_no")
        return chunked_df.join(offsets_df, chunk_keys).select(
            "file_name", row_no, *self.layout.columns
        )

    def malformed(self) -> DataFrame:
        """Return invalid headers and data lines that failed to parse."""
        return self.lines.filter(
            F.col("verdict").isin("bad_header", *MALFORMED_LINE_STATUSES)
        ).select(
            F.lit(self.layout.name).alias("report"),
            "file_name",
            "line_no",
            F.col("verdict").alias("reason"),
            "line_text",
        )

    def totals(self) -> DataFrame:
        """Reconcile each file's footer total with its row counts, including empty files."""
        line_status = F.col("verdict")
        stated_total = F.col("stated_total")
        file_names_df = list_report_names(self.lines.sparkSession, self.folder)
        placeholders_df = file_names_df.withColumn("verdict", F.lit("envelope"))
        lines_df = self.lines.unionByName(placeholders_df, allowMissingColumns=True)
        file_stats_df = lines_df.groupBy(
            F.lit(self.layout.name).alias("report"), "file_name"
        ).agg(
            F.max_by(
                stated_total, F.when(stated_total.isNotNull(), F.col("line_no"))
            ).alias("stated_total"),
            F.count_if(line_status == "row").alias("accepted_rows"),
            F.count_if(line_status.isin(*MALFORMED_LINE_STATUSES)).alias(
                "malformed_rows"
            ),
            F.bool_or(line_status == "header").alias("readable"),
        )
        file_status = (
            F.when(~F.col("readable"), "bad_header")
            .when(stated_total.isNull(), "no_total")
            .when(
                stated_total == F.col("accepted_rows") + F.col("malformed_rows"), "ok"
            )
            .otherwise("mismatch")
        )
        return file_stats_df.withColumn("status", file_status).drop("readable")

    def account(self) -> tuple[dict[str, int], list[str]]:
        """Return file and row counts, plus a warning for each file that may be missing rows."""
        file_error = F.when(F.col("status") != "ok", F.struct("file_name", "status"))
        sum_exprs = [
            F.zeroifnull(F.sum(name)) for name in ("accepted_rows", "malformed_rows")
        ]
        file_count, file_errors, *row_counts = (
            self.totals()
            .agg(F.count("*"), F.collect_list(file_error), *sum_exprs)
            .first()
        )
        hidden_entries = Folder(self.lines.sparkSession, self.folder).hidden_entries()
        file_errors += [(name, "skipped") for name in hidden_entries]
        metric_names = "files", "flawed_files", "accepted_rows", "malformed_rows"
        metrics = zip(
            metric_names,
            (file_count + len(hidden_entries), len(file_errors), *row_counts),
            strict=True,
        )
        report_type = self.layout.name
        warnings = [
            f"{name} ({report_type}) {_FILE_ERROR_MESSAGES[status]}."
            for name, status in sorted(file_errors)
        ]
        return {f"{report_type}_{name}": count for name, count in metrics}, warnings


def _make_header_parser(layout: ReportLayout):
    """Build a parser that returns a header's field count (`width`) and column positions (`places`)."""

    def parse_header(line):
        column_names = F.transform(split_fields(line), unquote)
        positions = F.array(
            *[
                F.array_position(column_names, name).cast("int")
                for name in layout.columns
            ]
        )
        header = F.struct(
            F.array_size(column_names).alias("width"), positions.alias("places")
        )
        return F.when(F.array_min(positions) > 0, header)

    return parse_header


def classify_lines(
    raw_lines_df: DataFrame, folder: str, layout: ReportLayout
) -> Reports:
    """Map fields to columns using each file's own header, and classify every line."""
    header_line_no = layout.title_lines + 1
    lines_df = number_lines(
        raw_lines_df, folder, header_line_no, _make_header_parser(layout)
    )
    line = F.col("line_text")
    fields = F.col("fields")
    header = F.col("header")

    lines_df = lines_df.withColumn("fields", split_fields(line))
    lines_df = lines_df.withColumns(
        {
            name: F.get(fields, header.places[index] - 1)
            for index, name in enumerate(layout.columns)
        }
    )
    lines_df = lines_df.withColumns(
        {name: unquote(F.col(name)) for name in layout.columns}
    )
    typed_columns = {
        name: (parse_id if name in layout.ids else text_or_null)(F.col(name))
        for name in layout.columns
    }
    lines_df = lines_df.withColumns(
        {"is_data": is_number(F.col(layout.ids[0])), **typed_columns}
    )

    is_header_line = F.col("line_no") == header_line_no
    line_status = (
        F.when(F.col("line_no") < header_line_no, "envelope")
        .when(is_header_line, F.when(header.isNull(), "bad_header").otherwise("header"))
        .when(header.isNull(), "unread")
        .when(fields.isNull(), "bad_quoting")
        .when(~F.col("is_data"), "envelope")
        .when(F.array_size(fields) > header.width, "extra_fields")
    )
    for name in layout.ids:
        line_status = line_status.when(F.isnull(name), "bad_id")

    stated_total = F.when(
        line.startswith("Total"), F.regexp_extract(line, _FOOTER_TOTAL_PATTERN, 1)
    )
    classified_df = lines_df.withColumn("verdict", line_status.otherwise("row")).select(
        "file_name",
        "line_no",
        "position",
        "verdict",
        *layout.columns,
        stated_total.try_cast("bigint").alias("stated_total"),
        F.when(F.col("verdict") != "row", line).alias("line_text"),
    )
    return Reports(layout, folder, stage(classified_df))


def read_reports(spark: SparkSession, folder: str, layout: ReportLayout) -> Reports:
    """Read every report under a folder, or a single report file."""
    return classify_lines(scan_lines(spark.read, folder), folder, layout)


def with_delivery_position(df: DataFrame) -> DataFrame:
    """Convert a numeric `src_pos` to a (file, line) struct that sorts before all report rows."""
    if dict(df.dtypes).get("src_pos") != "bigint":
        return df
    position = F.struct(F.lit("").alias("file_name"), F.col("src_pos").alias("line_no"))
    return df.withColumn("src_pos", position)
