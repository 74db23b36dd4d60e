"""Keep-last deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last(
    df: DataFrame, keys: Sequence[str], order: str, *aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order`, which must be unique per key.

    Uses an aggregation rather than a window: partial aggregation reduces a hot key to one row per
    task before the shuffle, numeric rows need no sort, and it runs unchanged on a stream.
    """
    latest_values = [
        F.max_by(name, order).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values, *aggregates)
