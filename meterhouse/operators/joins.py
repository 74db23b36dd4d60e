"""Joins that handle key skew on the left side."""

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from meterhouse.operators.screening import split_by_bloom_filter
from meterhouse.operators.staging import create_local_dataframe, stage
from meterhouse.session import get_shuffle_partitions

_SKEW_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_HITS = 8
_SALTS_PER_TASK = 8


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's measured (not estimated) size is within the broadcast threshold."""
    threshold = _get_broadcast_threshold(table.sparkSession)
    if threshold < 0:
        return False
    row_bytes = F.lit(8 * (len(table.columns) + 1))
    for field in table.schema:
        if not isinstance(field.dataType, NumericType | DateType | BooleanType):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def _salts(df: DataFrame) -> int:
    """Return the maximum salts per key: several per partition, as hashing distributes unevenly."""
    return get_shuffle_partitions(df.sparkSession) * _SALTS_PER_TASK


def _repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit partition count, so AQE won't coalesce small partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[tuple[int, int]]:
    """Return the hash and salt count of each key that would fill a sizeable part of a partition.

    The result size is bounded by the partition count. Sampling is sufficient because the result
    only affects partitioning.
    """
    max_salts = _salts(df)
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(
        _SKEW_SAMPLE_FRACTION, seed=0
    )
    counts = dict(
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(max_salts + 1)
        .collect()
    )
    sample_size = counts.pop(None, 0)
    return [
        (key_hash, math.ceil(hits * max_salts / sample_size))
        for key_hash, hits in counts.items()
        if hits >= _MIN_SAMPLE_HITS and hits * max_salts > sample_size
    ]


def salted_hash(df: DataFrame, keys: Sequence[str], *, spread_by: str) -> Column:
    """Return a hash that co-locates rows by key, but distributes hot keys by `spread_by`."""
    key_hash = F.xxhash64(*keys)
    is_hot = key_hash.isin([hot_hash for hot_hash, _ in _find_hot_keys(df, keys)])
    return F.when(is_hot, F.xxhash64(spread_by)).otherwise(key_hash)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    probe: DataFrame | None = None,
    multiplies: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `left` across several partitions.

    The salt is a hash of `spread_by`, so it is deterministic across task retries. Matching `right`
    rows are replicated for each salt. `how` is `inner`, `left`, `semi` or `anti`; join keys must
    have the same types on both sides. `probe` is a cheaper DataFrame with the same keys as `left`.
    Set `multiplies` if the join fans out, because Spark sizes tasks by their input.
    """

    def shuffle_join(left_df, right_df, *on):
        if multiplies:
            left_df = _repartition_fixed(left_df, *on)
            right_df = _repartition_fixed(right_df, *on)
        return left_df.join(right_df, list(on), how)

    hot_keys = _find_hot_keys(left if probe is None else probe, keys)
    if not hot_keys:
        return shuffle_join(left, right, *keys)
    salt_counts = F.broadcast(
        create_local_dataframe(left.sparkSession, hot_keys, "_key bigint, _salts int")
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df, salt):
        with_salt_counts = df.withColumn("_key", F.xxhash64(*keys)).join(
            salt_counts, "_key", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    salted_left = add_salt(left, F.pmod(F.xxhash64(spread_by), num_salts).cast("int"))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return shuffle_join(salted_left, replicated_right, *keys, "_salt").drop("_salt")


class Lookup:
    """A lookup table that uses a broadcast join if it is small enough, and a salted join otherwise.

    Its size is measured once, on creation, and each join rereads it, so stage an expensive table.
    """

    def __init__(self, table: DataFrame, *keys: str):
        self.table = table
        self.keys = list(keys)
        self.small = fits_broadcast(table)

    def join(
        self,
        df: DataFrame,
        how: str,
        columns: Sequence | None = None,
        *,
        spread_by: str,
        probe: DataFrame | None = None,
        multiplies: bool = False,
    ) -> DataFrame:
        """Join `df` to the lookup table, selecting `columns` from the table (all by default).

        See `salted_join` for the other arguments.
        """
        table = (
            self.table if columns is None else self.table.select(*self.keys, *columns)
        )
        if self.small:
            df = _repartition_fixed(df, *self.keys, spread_by) if multiplies else df
            return df.join(F.broadcast(table), self.keys, how)
        return salted_join(
            df,
            table,
            self.keys,
            how,
            spread_by=spread_by,
            probe=probe,
            multiplies=multiplies,
        )

    def join_few(self, df: DataFrame, how: str, *, spread_by: str) -> DataFrame:
        """Join when few rows match, using a Bloom filter to avoid shuffling the rest.

        A `left` or `anti` join reads `df` twice as a result.
        """
        if self.small:
            return self.join(df, how, spread_by=spread_by)
        candidates, unmatched = split_by_bloom_filter(df, self.table, self.keys)
        joined = self.join(candidates, how, spread_by=spread_by, probe=df)
        if how in ("inner", "semi"):
            return joined
        return joined.unionByName(unmatched, allowMissingColumns=True)

    def narrowed_to(self, df: DataFrame) -> "Lookup":
        """Filter a large lookup to the keys in `df`, making it broadcastable for a small batch."""
        if self.small:
            return self
        return Lookup(stage(build_key_filter(df, *self.keys)(self.table)), *self.keys)

    def mark_orphans(
        self, df: DataFrame, flag_column: str, *, spread_by: str, probe: DataFrame
    ) -> DataFrame:
        """Add a boolean `flag_column` that is true where a non-null key is missing from the table.

        A large table is joined only to the distinct keys of `probe`. The orphan keys are usually
        few enough to broadcast, which avoids shuffling `df`.
        """
        flag = F.lit(True).alias(flag_column)
        if self.small:
            has_key = F.least(F.lit(True), *map(F.isnotnull, self.keys))
            joined = self.join(df, "left", [flag], spread_by=spread_by)
            return joined.withColumn(flag_column, has_key & F.isnull(flag_column))
        distinct_keys = probe.select(*self.keys).dropna().distinct()
        orphans = Lookup(
            stage(distinct_keys.join(self.table, self.keys, "anti")), *self.keys
        )
        flagged = orphans.join(df, "left", [flag], spread_by=spread_by, probe=probe)
        return flagged.fillna({flag_column: False})


def build_key_filter(batch: DataFrame, *keys: str) -> Callable[[DataFrame], DataFrame]:
    """Build a function that semi-joins a table to the keys of `batch`, avoiding shuffles if possible.

    It also applies a range filter on the first key. Ids increase over time, so the Parquet scan can
    skip most files. Hot keys are salted by the table's first column.
    """
    batch_keys = Lookup(batch.select(*keys).distinct(), *keys)
    in_range = F.col(keys[0]).between(
        *batch.agg(F.min(keys[0]), F.max(keys[0])).first()
    )
    return lambda table: batch_keys.join_few(
        table.filter(in_range), "semi", spread_by=table.columns[0]
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: tuple[str, str],
) -> DataFrame:
    """Run an inner join on keys that may be skewed on either or both sides.

    `spread_by` names one column per side that distinguishes rows with the same key. Right rows are
    hashed into blocks, and each left row is replicated to every block of its key, which distributes
    a large group's pairs across all tasks. Both inputs are read more than once.
    """
    left_spread_by, right_spread_by = spread_by
    bucketed_right = right.withColumn(
        "_block", F.pmod(F.xxhash64(right_spread_by), F.lit(_salts(right)))
    )
    blocks = Lookup(bucketed_right.select(*keys, "_block").distinct(), *keys)
    replicated_left = blocks.join(
        left, "inner", spread_by=left_spread_by, multiplies=True
    )
    joined = Lookup(bucketed_right, *keys, "_block").join(
        replicated_left, "inner", spread_by=left_spread_by, multiplies=True
    )
    return joined.drop("_block")


def expand_links_to_pairs(members: DataFrame, links: DataFrame) -> DataFrame:
    """Expand links between groups `a` and `b` into pairs of their members, `one` and `other`.

    `members` has two columns, group and member. Both inputs are read more than once.
    """
    member_links = stage(
        many_to_many_join(
            members.toDF("a", "one"), links, ["a"], spread_by=("one", "b")
        )
    )
    return many_to_many_join(
        member_links, members.toDF("b", "other"), ["b"], spread_by=("one", "other")
    )
