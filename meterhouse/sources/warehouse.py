"""A warehouse of versioned Parquet tables under one location, published atomically.

    <location>/<table>/version=<id>[/bill_month=<date>]   immutable data files
    <location>/<table>_retired/version=<id>               tombstones for rows replaced by upserts
    <location>/releases/                                  manifests listing each table's folders
    <location>/drafts/                                    checkpoints for resumable loads

Jobs write new folders through a `Draft`. Readers cannot see them until the draft is published.
"""

from collections import deque
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.dates import bill_month
from meterhouse.operators.joins import fits_broadcast, build_key_filter
from meterhouse.operators.screening import split_by_bloom_filter
from meterhouse.operators.staging import scratch_folder
from meterhouse.schemas import DASHBOARD, STAR_TABLES, Table
from meterhouse.sources.catalog import create_database, register_table
from meterhouse.sources.folders import Folder, ManagedFolder, VersionPointer

DECLARED_TABLES = {table.name: table for table in (*STAR_TABLES, DASHBOARD)}

_FOLDERS_PER_COMPACTION = 16
_MAX_TRACKED_FOLDERS = 10_000


def _is_partitioned_by_month(name: str) -> bool:
    return name in DECLARED_TABLES and DECLARED_TABLES[name].by_month


def _retired(name: str) -> str:
    return f"{name}_retired"


def rebalance_by_month(bills_df: DataFrame) -> DataFrame:
    """Rebalance rows by month so that each task does not write a small file for every month.

    Rebalancing splits a large month across many tasks and writes a small month as a single file.
    """
    return bills_df.withColumn("bill_month", bill_month()).hint(
        "rebalance", "bill_month"
    )


class Warehouse:
    """A warehouse on shared storage. It is empty until the first release is published."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Folder(spark, location).qualified()
        self.pointer = VersionPointer(spark, f"{self.location}/releases")
        self._made: deque[ManagedFolder] = deque(maxlen=_MAX_TRACKED_FOLDERS)

    def release(self, releases_ago: int = 0) -> "Release":
        """Return a snapshot of the current or an earlier release, unaffected by later publishes."""
        return Release(self, releases_ago)

    def read(self, name: str) -> DataFrame:
        return self.release().read(name)

    def draft(self, resume_key: str | None = None) -> "Draft":
        """Start a draft of the next release.

        With a `resume_key`, each completed table is checkpointed. A later draft with the same key
        reuses those tables, provided that nothing was published in between.
        """
        return Draft(self, resume_key)

    def store(self, name: str, df: DataFrame) -> None:
        """Overwrite one table and publish the change."""
        draft = self.draft()
        draft.replace(name, df)
        draft.publish()

    def new_version(self, name: str) -> ManagedFolder:
        """Allocate a new version folder for a table without creating it on storage."""
        folder = ManagedFolder(self.spark, f"{self.location}/{name}", "version=")
        self._made.append(folder)
        return folder

    def unused_folders(self, retained_releases: int = 2) -> list[str]:
        """List table folders not referenced by any of the last `retained_releases` releases.

        They are safe to delete as long as there are no unfinished loads.
        """
        releases = [self.release(offset) for offset in range(retained_releases)]
        used_paths = {
            path
            for release in releases
            for name in release.tables
            for path in release.paths(name)
        }
        partly_used_paths = {path.rpartition("/")[0] for path in used_paths}

        def list_unused_paths(parent: str) -> list[str]:
            paths = (f"{parent}/{name}" for name in Folder(self.spark, parent).names())
            return [path for path in paths if path not in used_paths]

        return [
            path
            for table_path in list_unused_paths(self.location)
            for version_path in list_unused_paths(table_path)
            if version_path.rpartition("/")[2].startswith("version=")
            for path in (
                list_unused_paths(version_path)
                if version_path in partly_used_paths
                else [version_path]
            )
        ]

    def expire(self, retained_releases: int = 2) -> list[str]:
        """Delete the `unused_folders` created by this instance and return the remaining ones.

        The library never deletes data written by another run; that is left to the storage owner.
        """
        if retained_releases < 1:
            raise ValueError("At least the current release must be kept.")
        unused_paths = set(self.unused_folders(retained_releases))
        for folder in self._made:
            folder.remove_among(unused_paths)
        return self.unused_folders(retained_releases)


def open_warehouse(spark: SparkSession, location: str | None = None) -> Warehouse:
    """Open the warehouse at `location`, or a temporary one that lasts until Spark stops."""
    return Warehouse(spark, location or scratch_folder(spark, "warehouse"))


class Release:
    """A consistent snapshot of all tables. `notes` holds metadata, e.g. the last load's fill values."""

    def __init__(self, warehouse: Warehouse, releases_ago: int = 0):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number, manifest = warehouse.pointer.read(releases_ago)
        self.tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    def _root(self, name: str) -> str:
        return f"{self.warehouse.location}/{name}"

    def paths(self, name: str) -> list[str]:
        """Return a table's folder paths, each a whole version or one of its month partitions."""
        folders = self.tables.get(name, {}).get("folders", [])
        return [f"{self._root(name)}/{folder}" for folder in folders]

    def stored_rows(self, name: str, folder_slice: slice = slice(None)) -> DataFrame:
        """Read a table's stored rows with their `version`, including retired rows."""
        if name not in self.tables:
            raise LookupError(
                f"The warehouse at {self.warehouse.location} has no table {name}."
            )
        partition_ddl = "version string" + (
            ", bill_month date" if _is_partitioned_by_month(name) else ""
        )
        reader = self.spark.read.schema(f"{self.tables[name]['ddl']}, {partition_ddl}")
        return reader.option("basePath", self._root(name)).parquet(
            *self.paths(name)[folder_slice]
        )

    def _versioned(self, name: str, folder_slice: slice = slice(None)) -> DataFrame:
        df = self.stored_rows(name, folder_slice)
        if _retired(name) not in self.tables:
            return df
        tombstones_df = self.read(_retired(name)).withColumnRenamed(
            "stored_in", "version"
        )
        if fits_broadcast(tombstones_df):
            return df.join(
                F.broadcast(tombstones_df), tombstones_df.columns, "anti"
            ).select(*df.columns)
        candidates_df, active_df = split_by_bloom_filter(
            df, tombstones_df, tombstones_df.columns
        )
        # Force a sort-merge join: tombstones are so small on disk that Spark would broadcast millions.
        return active_df.unionByName(
            candidates_df.join(
                tombstones_df.hint("merge"), tombstones_df.columns, "anti"
            )
        )

    def read(self, name: str, folder_slice: slice = slice(None)) -> DataFrame:
        """Read a table, or a slice of its folders. Month-partitioned tables include `bill_month`."""
        return self._versioned(name, folder_slice).drop("version")

    def written_since(self, base_release: "Release", name: str) -> DataFrame:
        """Return rows in files added since `base_release`. All other current rows are unchanged."""
        base_versions = [
            folder.partition("/")[0] for folder in base_release.tables[name]["folders"]
        ]
        is_base_version = F.col("version").isin(
            [folder.removeprefix("version=") for folder in base_versions]
        )
        return self._versioned(name).filter(~is_base_version).drop("version")

    def name_tables(self, database: str, names: Collection[str]) -> None:
        """Register the given declared tables in the catalog at this release, dimensions first."""
        create_database(self.spark, database, f"{self.warehouse.location}/catalog")
        for name in [name for name in DECLARED_TABLES if name in names]:
            non_empty_paths = [
                path for path in self.paths(name) if Folder(self.spark, path).names()
            ]
            register_table(
                self.spark,
                database,
                DECLARED_TABLES[name],
                non_empty_paths,
                self.paths(_retired(name)),
            )


class Draft(Release):
    """An unpublished release with read-your-writes semantics."""

    def __init__(self, warehouse: Warehouse, resume_key: str | None):
        super().__init__(warehouse)
        self.written: set[str] = set()
        self._progress = None
        if resume_key:
            path = f"{warehouse.location}/drafts/{self.number + 1}-{resume_key}"
            self._progress = Folder(self.spark, path)
            self.written = set(self._progress.names())
            self.tables |= {
                name: self._progress.read_json(name) for name in self.written
            }
            for name in self.written:
                self.tables.pop(_retired(name), None)

    def replace(self, name: str, df: DataFrame, keeping: Iterable[str] = ()) -> str:
        """Replace a table with `df` plus the folders in `keeping`, and return the new folder name.

        For a month-partitioned table, `df` should come from `rebalance_by_month` or from another
        month-partitioned table.
        """
        df = DECLARED_TABLES[name].conform(df) if name in DECLARED_TABLES else df
        writer = df.write
        if _is_partitioned_by_month(name):
            writer = df.select("*", bill_month()).write.partitionBy("bill_month")
        version = self.warehouse.new_version(name)
        # IDs and amounts have high cardinality, so dictionary encoding only increases file size.
        numeric_columns = [
            column
            for column, dtype in df.dtypes
            if dtype.startswith(("bigint", "decimal"))
        ]
        encoding_options = {
            f"parquet.enable.dictionary#{column}": False for column in numeric_columns
        }
        writer.options(**encoding_options).parquet(version.path, compression="zstd")

        ddl = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        self.tables[name] = {"ddl": ddl, "folders": [*keeping, version.name]}
        if len(self.tables[name]["folders"]) == 1:
            self.tables.pop(_retired(name), None)
        self.written.add(name)
        if self._progress:
            self._progress.create_json(name, self.tables[name])
        return version.name

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed.

        Tiered compaction merges every `_FOLDERS_PER_COMPACTION` folders of a tier into one, which
        keeps both the folder count and write amplification low under frequent appends.
        """
        metadata = self.tables.get(name, {"folders": []})
        append_count = carry = metadata.get("appends", 0) + 1
        retained_count = len(metadata["folders"])
        while carry % _FOLDERS_PER_COMPACTION == 0:
            carry //= _FOLDERS_PER_COMPACTION
            retained_count -= _FOLDERS_PER_COMPACTION - 1
        if retained_count < len(metadata["folders"]):
            df = df.union(
                self.read(name, slice(retained_count, None)).select(*df.columns)
            )
        self.replace(name, df, metadata["folders"][:retained_count])
        self.tables[name]["appends"] = append_count

    def upsert(self, table: Table, df: DataFrame, replaced: DataFrame) -> None:
        """Upsert `df` into a table. `replaced` holds the existing rows with matching keys.

        Uses merge-on-read instead of rewriting files: new rows go to a new folder, and replaced
        rows get tombstones so that readers skip them. Small folders are compacted periodically,
        and the whole table only when at least 20% of its stored rows are retired.
        """
        name = table.name
        tombstone_table = _retired(table.name)
        if df.isEmpty():
            return
        if not replaced.isEmpty():
            tombstones_df = build_key_filter(replaced, table.key)(self._versioned(name))
            tombstones_df = tombstones_df.selectExpr(table.key, "version AS stored_in")
            self.append(tombstone_table, tombstones_df.hint("rebalance", "stored_in"))
        self.append(name, table.conform(df))
        compaction_check_due = (
            tombstone_table in self.tables
            and self.tables[name]["appends"] % _FOLDERS_PER_COMPACTION == 0
        )
        if (
            compaction_check_due
            and 4 * self.read(tombstone_table).count() >= self.read(name).count()
        ):
            self.compact(name)

    def compact(self, name: str) -> None:
        """Rewrite a table into a single folder, dropping retired rows."""
        df = self.read(name)
        self.replace(
            name, rebalance_by_month(df) if _is_partitioned_by_month(name) else df
        )

    def replace_months(
        self, name: str, months: Collection[date], df: DataFrame
    ) -> None:
        """Overwrite month partitions with `df`. `months` must cover every month with retired rows."""
        replaced_suffixes = tuple(f"={month}" for month in months)
        partitions = [
            partition
            for folder in self.tables[name]["folders"]
            for partition in (
                [folder] if "/" in folder else self._months_in(name, folder)
            )
        ]
        self.replace(
            name,
            df,
            [
                partition
                for partition in partitions
                if not partition.endswith(replaced_suffixes)
            ],
        )
        self.tables.pop(_retired(name), None)

    def _months_in(self, name: str, version: str) -> list[str]:
        months = Folder(self.spark, f"{self._root(name)}/{version}").names()
        return [f"{version}/{month}" for month in months]

    def publish(self) -> None:
        """Atomically make all writes visible to readers. Fails if another job published first."""
        self.warehouse.pointer.move(
            self.number, {"tables": self.tables, "notes": self.notes}
        )
        if "database" in self.notes:
            self.name_tables(self.notes["database"], self.written)
