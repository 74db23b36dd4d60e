"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import build_key_filter


def _pack_values(
    df: DataFrame, key: str, value_columns: Sequence[str], alias: str
) -> DataFrame:
    return df.select(key, F.struct(*value_columns).alias(alias))


def diff_by_key(
    old: DataFrame, new: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose values differ, with `old` and `new` structs and a `change_kind`."""
    joined = _pack_values(old, key, value_columns, "old").join(
        _pack_values(new, key, value_columns, "new"), key, "full"
    )
    change_kind = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    return joined.filter("NOT old <=> new").withColumn("change_kind", change_kind)


def compute_upsert_changes(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    value_columns: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Return the changes that upserting `incoming` would make, in `diff_by_key` format.

    `existing` is filtered to the incoming keys first, so a small upsert doesn't shuffle it.
    Given `probe`, a cheaper DataFrame with the same keys, `incoming` is read only once.
    """
    key_filter = build_key_filter(incoming if probe is None else probe, key)
    return diff_by_key(key_filter(existing), incoming, key, value_columns)


def select_diff_side(changes: DataFrame, side: str) -> DataFrame:
    """Flatten the `old` or `new` side of a `diff_by_key` result back into source table rows."""
    return changes.filter(F.isnotnull(side)).select(changes.columns[0], f"{side}.*")
