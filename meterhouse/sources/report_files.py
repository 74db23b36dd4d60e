"""Read and write text reports in parallel while preserving line order.

A report is either a single file or a `file_name=<name>` folder of numbered part files, which is
how Spark writes a report that is too large for one task.
"""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import create_local_dataframe, stage
from meterhouse.sources.folders import Folder, escape_glob

_SPLIT_KEYS = ["path", "block_start"]
_PART_FILE_PATTERN = r"file_name=([^/]+)/part-[^/]+"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def write_reports(
    lines_df: DataFrame, folder: str, order: Sequence[str] = ("src_pos",)
) -> None:
    """Append one UTF-8 report per `file_name` to a folder, with `line_text` sorted by `order`."""
    sorted_df = lines_df.repartitionByRange("file_name", *order).sortWithinPartitions(
        "file_name", *order
    )
    text_df = sorted_df.select("file_name", "line_text")
    text_df.write.mode("append").partitionBy("file_name").text(folder)


def scan_paths(
    reader: DataFrameReader | DataStreamReader, folder: str | list[str]
) -> DataFrame:
    """Return the `path` of each file under a folder without reading file contents."""
    file_reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return file_reader.load(folder).select("path")


def with_sibling_parts(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return `paths` plus all other part files that belong to the same reports."""
    paths = set(paths)
    folders = {
        path.rpartition("/")[0]
        for path in paths
        if re.search(f"{_PART_FILE_PATTERN}$", path)
    }
    if folders:
        parts_df = scan_paths(spark.read, [escape_glob(folder) for folder in folders])
        paths |= {part.path for part in parts_df.collect()}
    return sorted(paths)


def scan_lines(reader: DataFrameReader, folder: str | list[str]) -> DataFrame:
    """Read the lines of all files under a folder, tagging each with its input split."""
    lines_df = (
        reader.schema("line_text string")
        .option("recursiveFileLookup", True)
        .text(folder)
    )
    return lines_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        "line_text",
    )


def _report_name(folder: Folder) -> Column:
    def percent_decode(text):
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    prefix_pattern = rf"\A[^:]+:(?://[^/]*)?(?:/[^/]+){{0,{folder.depth()}}}/"
    relative_path = percent_decode(F.regexp_replace("path", prefix_pattern, ""))
    part_pattern = rf"{_PART_FILE_PATTERN}\z"
    multipart_name = percent_decode(F.regexp_replace(relative_path, part_pattern, "$1"))
    return F.when(relative_path.rlike(part_pattern), multipart_name).otherwise(
        relative_path
    )


def list_report_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` of each report under a folder, including reports with no lines."""
    paths_df = create_local_dataframe(
        spark, zip(scan_lines(spark.read, folder).inputFiles()), "path string"
    )
    return paths_df.select(
        _report_name(Folder(spark, folder)).alias("file_name")
    ).distinct()


def number_lines(
    scanned_df: DataFrame,
    folder: str,
    header_line: int,
    parse_header: Callable[[Column], Column],
) -> DataFrame:
    """Annotate each line from `scan_lines` with its `file_name`, `line_no`, global `position`
    across reports, and report `header` (line number `header_line`, parsed by `parse_header`).

    A task reads its split in order, so a line's number is its position in the split plus the line
    counts of earlier splits. Computing those shuffles only one row per split, regardless of file
    size. The scan is staged first because Spark may split the files differently on a rescan.
    """
    lines_df = stage(scanned_df.withColumn("read_as", F.monotonically_increasing_id()))

    split_sizes_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        F.min("read_as").alias("first"), F.count("*").alias("size")
    )
    lines_with_sizes_df = Lookup(split_sizes_df, *_SPLIT_KEYS).join(
        lines_df, "inner", spread_by="read_as"
    )
    leading_lines_df = (
        lines_with_sizes_df.filter(F.col("read_as") - F.col("first") < header_line)
        .groupBy(*split_sizes_df.columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("read_as", "line_text"))).alias(
                "opening"
            )
        )
    )

    report_window = Window.partitionBy("file_name")
    ordered_window = report_window.orderBy(F.length("path"), *_SPLIT_KEYS)
    cumulative_lines = F.sum("size").over(
        Window.orderBy("file_name", F.length("path"), *_SPLIT_KEYS)
    )
    lines_before = F.col("before")
    header = F.get(
        "opening.line_text", (header_line - 1 - lines_before).try_cast("int")
    )
    splits_df = (
        leading_lines_df.withColumn(
            "file_name", _report_name(Folder(lines_df.sparkSession, folder))
        )
        .withColumn("before", F.sum("size").over(ordered_window) - F.col("size"))
        .withColumn("header", F.max(header).over(report_window))
        .select(
            *_SPLIT_KEYS,
            "file_name",
            (lines_before + 1 - F.col("first")).alias("shift"),
            (cumulative_lines - F.col("size") - lines_before).alias("earlier_reports"),
            parse_header(F.col("header")).alias("header"),
        )
    )
    lines_with_offsets_df = Lookup(stage(splits_df), *_SPLIT_KEYS).join(
        lines_df, "inner", spread_by="read_as"
    )
    line_no = (F.col("read_as") + F.col("shift")).alias("line_no")
    position = (F.col("earlier_reports") + line_no).alias("position")
    return lines_with_offsets_df.select(
        "file_name", line_no, position, "line_text", "header"
    )
