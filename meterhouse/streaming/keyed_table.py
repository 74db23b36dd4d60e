"""A merge-on-read table for per-batch upserts, with write cost proportional to batch size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.dedup import keep_last
from meterhouse.operators.screening import split_by_bloom_filter
from meterhouse.sources.warehouse import Draft, Release


@dataclass(frozen=True)
class KeyedTable:
    """A snapshot plus a change log, merged on read by keeping the latest record per key.

    Every `compact_every` batches, the change log is compacted into the snapshot if it has reached
    25% of the snapshot's row count. This keeps reads cheap and write amplification low.
    """

    name: str
    keys: tuple[str, ...]
    compact_every: int = 16

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def exists(self, release: Release) -> bool:
        return self.name in release.tables

    def _merge(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = keep_last(changes_df, self.keys, "release").filter("NOT removed")
        unchanged_df = snapshot_df.join(changes_df, list(self.keys), "anti")
        return unchanged_df.unionByName(latest_df.drop("release", "removed")).select(
            *snapshot_df.columns
        )

    def read(
        self,
        release: Release,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows, applying the optional `key_filter` before merging.

        Without a filter, only the key columns are fully shuffled, to find the few rows to merge.
        """
        snapshot_df = release.read(self.name)
        if self._changes not in release.tables:
            return key_filter(snapshot_df) if key_filter else snapshot_df
        changes_df = release.read(self._changes)
        if key_filter:
            return self._merge(key_filter(snapshot_df), key_filter(changes_df))
        keys_df = snapshot_df.select(*self.keys).union(changes_df.select(*self.keys))
        duplicate_keys_df = keys_df.groupBy(*self.keys).count().filter("count > 1")
        snapshot_candidates_df, unchanged_df = split_by_bloom_filter(
            snapshot_df, duplicate_keys_df, self.keys
        )
        change_candidates_df, unique_changes_df = split_by_bloom_filter(
            changes_df, duplicate_keys_df, self.keys
        )
        inserted_df = unique_changes_df.filter("NOT removed").select(
            *snapshot_df.columns
        )
        return unchanged_df.union(inserted_df).union(
            self._merge(snapshot_candidates_df, change_candidates_df)
        )

    def upsert(
        self, draft: Draft, df: DataFrame, removed: Column | bool = False
    ) -> None:
        """Upsert `df`, which must have one row per key. Delete the keys where `removed` is true."""
        if not self.exists(draft):
            draft.replace(self.name, df.filter(~F.lit(removed)))
            return
        metadata_columns = {"release": F.lit(draft.number), "removed": F.lit(removed)}
        draft.append(self._changes, df.withColumns(metadata_columns))
        compaction_check_due = draft.number % self.compact_every == 0
        if (
            compaction_check_due
            and 4 * draft.read(self._changes).count() >= draft.read(self.name).count()
        ):
            draft.replace(self.name, self.read(draft))
            del draft.tables[self._changes]
