"""Incremental line deduplication: remove lines shared by many documents in a changing corpus.

An exact count table tracks each line's document frequency. Sharded cuckoo filters hold the lines
that have reached the threshold and act as a prefilter, so cleaning only looks up the few lines
that match a filter. Inserting or deleting documents appends count deltas and updates the filters
for lines that cross the threshold. Texts are never stored, so once a line falls below the
threshold, cleaning the original documents restores it.

Lines are compared by a 128-bit hash after trimming ASCII whitespace and lower-casing ASCII
letters. Blank lines are never removed. A document is identified by its id and text together.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.cuckoo import CuckooFilter
from meterhouse.llm.texts import document_key, text_chunks
from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import create_local_dataframe, stage, stage_result
from meterhouse.session import get_shuffle_partitions
from meterhouse.sources.folders import Folder

MIN_DOCUMENTS = 10
LINES_PER_SHARD = 500_000

_TABLE_SCHEMAS = {
    "members": "doc_key binary, refs long",
    "counts": "line_key binary, refs long",
    "filters": "shard int, slots binary",
}
_SETTINGS_FILE = "settings.json"


def _hash_lines(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in text_chunks(columns):
        lines_by_doc = (map(bytes.strip, text.lower().split(b"\n")) for text in texts)
        keys = [
            [xxhash.xxh3_128_digest(line) if line else None for line in lines]
            for lines in lines_by_doc
        ]
        yield pa.array(keys, pa.list_(pa.binary()))


def _compute_document_keys(docs: DataFrame) -> DataFrame:
    """Return `doc_key` and `line_keys` for each distinct document. Blank lines get null keys."""
    line_keys = F.arrow_udf(_hash_lines, "array<binary>")("text").alias("line_keys")
    keyed_docs = docs.select(document_key(docs).alias("doc_key"), line_keys)
    return stage(keyed_docs.dropDuplicates(["doc_key"]))


def _key_array(lines: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(lines["line_key"].to_pylist()), "<u8").reshape(-1, 2)


def _update_shard(held: pa.Table, crossings: pa.Table) -> pa.Table:
    """Apply threshold crossings to a shard's filter. Null `slots` in the result means overflow."""
    if not len(crossings):
        return held.select(["shard", "slots"])
    crossings = crossings.sort_by("line_key")
    keys = _key_array(crossings)
    is_insert = crossings["rising"].to_numpy()
    if len(held):
        cuckoo_filter = CuckooFilter(held["slots"][0].as_py())
        cuckoo_filter.remove(keys[~is_insert])
        slots = (
            cuckoo_filter.to_bytes() if cuckoo_filter.insert(keys[is_insert]) else None
        )
    else:
        slots = CuckooFilter.holding(keys).to_bytes()
    return pa.table(
        {"shard": crossings["shard"][:1], "slots": pa.array([slots], pa.binary())}
    )


def _probe_shard(held: pa.Table, lines: pa.Table) -> pa.Table:
    lines = lines.select(["line_key"])
    if not len(held):
        return lines[:0]
    return lines.filter(
        CuckooFilter(held["slots"][0].as_py()).contains(_key_array(lines))
    )


def _totals(deltas: DataFrame, min_count: int = 1) -> DataFrame:
    """Sum the count deltas by key and keep keys with a total of at least `min_count`."""
    totals = deltas.groupBy(deltas.columns[0]).agg(F.sum("refs").alias("refs"))
    return totals.filter(F.col("refs") >= min_count)


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    lines = F.split(F.coalesce(docs["text"], F.lit("")), "\n")
    drop_indices = F.coalesce(lines_to_drop["line_numbers"], F.array())

    def join_remaining_lines(doc_lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), drop_indices
        )
        return F.array_join(F.transform(keep_indices, lambda idx: doc_lines[idx]), "\n")

    # The single-element array binds the lines to a lambda variable, so each text is split once.
    cleaned_text = F.when(
        F.size(drop_indices) > 0, F.transform(F.array(lines), join_remaining_lines)[0]
    )
    columns = {
        "text": F.coalesce(cleaned_text, docs["text"]),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.size(drop_indices).cast("long"),
    }
    joined = docs.join(
        lines_to_drop, document_key(docs) == lines_to_drop["doc_key"], "left"
    )
    return joined.withColumns(columns).drop(
        lines_to_drop["doc_key"], lines_to_drop["line_numbers"]
    )


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies per line. Updates return a new index and leave this one valid.

    `members` and `counts` are logs of `refs` deltas per document and per line, so an update writes
    only its own deltas and the filters. Data stays in the checkpoint folder until `save` is called.
    """

    min_docs: int
    shards: int
    members: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_docs: int = MIN_DOCUMENTS,
        shards: int | None = None,
    ) -> "LineIndex":
        """Create an empty index. `shards` defaults to the number of shuffle partitions.

        A task holds one shard of a batch in memory, so allow one shard per `LINES_PER_SHARD` lines.
        """
        if min_docs < 1:
            raise ValueError("A line must be in at least one document to be removed.")
        tables = {
            name: create_local_dataframe(spark, [], schema)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(min_docs, shards or get_shuffle_partitions(spark), **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by `save`."""
        settings = Folder(spark, path).read_json(_SETTINGS_FILE)
        for name, schema in _TABLE_SCHEMAS.items():
            settings[name] = spark.read.schema(schema).parquet(f"{path}/{name}")
        return cls(**settings)

    def save(self, path: str) -> "LineIndex":
        """Write the index to a new folder with its logs compacted, and return the saved index."""
        spark = self.counts.sparkSession
        _totals(self.members).write.parquet(f"{path}/members")
        _totals(self.counts).write.parquet(f"{path}/counts")
        self.filters.write.parquet(f"{path}/filters")
        settings = {"min_docs": self.min_docs, "shards": self.shards}
        Folder(spark, path).create_json(_SETTINGS_FILE, settings)
        return self.load(spark, path)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents to the index. Idempotent: already indexed documents are skipped."""
        return self._changed(_compute_document_keys(docs), +1)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents from the index, matching on id and text. Unmatched ones are skipped."""
        return self._changed(_compute_document_keys(docs), -1)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove lines that appear in at least `min_docs` indexed documents.

        `docs` need not be indexed. Rewrites `text`, adds `n_lines` and `n_dropped`, and preserves
        other columns. A null or empty text counts as one blank line and is unchanged. A text with
        all its lines removed becomes empty. Duplicate rows are preserved.
        """
        lines_to_drop = stage_result(
            docs.sparkSession, lambda: self._drops(_compute_document_keys(docs))
        )
        return _remove_lines(docs, lines_to_drop)

    def _sharded(self, lines: DataFrame) -> DataFrame:
        shard = F.pmod(F.xxhash64("line_key"), F.lit(self.shards))
        return lines.withColumn("shard", shard.cast("int"))

    def _per_shard(
        self, filters: DataFrame, lines: DataFrame, func, schema: str
    ) -> DataFrame:
        cogrouped = filters.groupBy("shard").cogroup(
            self._sharded(lines).groupBy("shard")
        )
        return stage(cogrouped.applyInArrow(func, schema))

    def _changed(self, keyed_docs: DataFrame, sign: int) -> "LineIndex":
        existing_docs = _totals(self.members.join(keyed_docs, "doc_key", "semi"))
        changed_docs = keyed_docs.join(
            existing_docs, "doc_key", "anti" if sign > 0 else "semi"
        )
        # Cast because Spark deduplicates strings by hashing but compares binary values pairwise.
        distinct_keys = F.array_distinct(F.col("line_keys").cast("array<string>")).cast(
            "array<binary>"
        )
        lines = changed_docs.select(F.explode(distinct_keys).alias("line_key")).dropna()
        deltas = stage(
            lines.groupBy("line_key").agg((F.count("*") * sign).alias("refs"))
        )

        previous_counts = _totals(self.counts.join(deltas, "line_key", "semi")).toDF(
            "line_key", "before"
        )
        joined = deltas.join(previous_counts, "line_key", "left").fillna({"before": 0})
        meets_threshold = F.col("before") + F.col("refs") >= self.min_docs
        crossings = joined.filter(meets_threshold != (F.col("before") >= self.min_docs))
        crossings = crossings.select("line_key", meets_threshold.alias("rising"))
        updated_index = replace(
            self,
            members=self.members.union(
                stage(changed_docs.select("doc_key", F.lit(sign).alias("refs")))
            ),
            counts=self.counts.union(deltas),
            filters=self._per_shard(
                self.filters, crossings, _update_shard, _TABLE_SCHEMAS["filters"]
            ),
        )
        return updated_index._with_full_shards_rebuilt()

    def _with_full_shards_rebuilt(self) -> "LineIndex":
        """Rebuild full filters from the counts, as they can't be resized from fingerprints alone."""
        full_shards = self.filters.filter(F.isnull("slots")).select("shard")
        if full_shards.isEmpty():
            return self
        deltas = self._sharded(self.counts).join(
            F.broadcast(full_shards), "shard", "semi"
        )
        lines = _totals(deltas.drop("shard"), self.min_docs).withColumn(
            "rising", F.lit(True)
        )
        rebuilt = self._per_shard(
            self.filters.limit(0), lines, _update_shard, _TABLE_SCHEMAS["filters"]
        )
        return replace(self, filters=self.filters.dropna().union(rebuilt))

    def _drops(self, keyed_docs: DataFrame) -> DataFrame:
        """Return the `line_numbers` to remove for each affected `doc_key`."""
        lines = keyed_docs.select(
            "doc_key", F.posexplode("line_keys").alias("number", "line_key")
        )
        lines = lines.dropna()
        distinct_keys = lines.select("line_key").distinct()
        candidates = self._per_shard(
            self.filters, distinct_keys, _probe_shard, "line_key binary"
        )
        frequent_lines = _totals(
            self.counts.join(candidates, "line_key", "semi"), self.min_docs
        )
        frequent_lines = Lookup(stage(frequent_lines.select("line_key")), "line_key")
        lines_to_drop = frequent_lines.join(lines, "semi", spread_by="doc_key")
        return lines_to_drop.groupBy("doc_key").agg(
            F.collect_list("number").alias("line_numbers")
        )


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """Build a new `LineIndex` from the documents and clean them as `LineIndex.clean` does.

    Each line counts once per document, and rows with the same id and text count as one document.
    """

    def find_lines_to_drop() -> DataFrame:
        spark = docs.sparkSession
        keyed_docs = _compute_document_keys(docs)
        n_lines = keyed_docs.agg(F.sum(F.size("line_keys"))).first()[0] or 0
        n_shards = max(get_shuffle_partitions(spark), n_lines // LINES_PER_SHARD)
        return (
            LineIndex.empty(spark, min_docs, n_shards)
            ._changed(keyed_docs, +1)
            ._drops(keyed_docs)
        )

    return _remove_lines(docs, stage_result(docs.sparkSession, find_lines_to_drop))
