"""Connected components of near-duplicate links, contracted per task and then merged globally."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import stage

LINKS_PER_TASK = 1_000_000


def union_components(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union linked components in place. `labels` maps each index to the lowest in its component."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := labels[labels]) != labels).any():
            labels[:] = grandparents


def _to_star_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    labels = np.arange(len(nodes))
    union_components(labels, *endpoints.reshape(2, -1))
    is_leaf = nodes[labels] != nodes
    return pa.table({"a": nodes[labels[is_leaf]], "b": nodes[is_leaf]})


def min_id_per_component(
    nodes: DataFrame, links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each linked `node` with the `root` and the smallest id of its connected component.

    `nodes` has one row per `node`, with an `id`. `links` connects distinct nodes `a` and `b`, and
    is read twice. The smallest id is returned as `component_id`.
    """
    num_buckets = max(1, math.ceil(links.count() / links_per_task))
    bucketed_links = links.withColumn(
        "share", F.pmod(F.xxhash64(F.least("a", "b")), F.lit(num_buckets))
    )
    leaves = connected_components(
        bucketed_links.groupBy("share").applyInArrow(_to_star_edges, "a long, b long")
    )
    roots = leaves.select(F.col("root").alias("node"), "root").distinct()
    members = stage(leaves.unionByName(roots).join(nodes.select("node", "id"), "node"))
    min_ids = stage(members.groupBy("root").agg(F.min("id").alias("component_id")))
    return stage(
        Lookup(min_ids, "root").join(members.drop("id"), "inner", spread_by="node")
    )
