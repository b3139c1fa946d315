"""Local and distributed connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, when

from wickwork.llm.frames import (
    Batches,
    Columns,
    map_batches,
    explode_salts,
    salt,
    collect_salt_mask,
    stored,
)

EDGE_SCHEMA = "node long, root long"


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place; each node points to its component's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges: DataFrame, task_links: int = 1 << 20) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``root``.

    The minimum node itself gets no row. Large-star and small-star steps (Kiveris et al. 2014)
    converge in few iterations and never add edges. Between iterations, each task runs a local
    union-find on chunks of about ``task_links`` edges.
    """

    def find_local_components(batches: Batches) -> Iterator[Columns]:
        for table in _coalesce_batches(batches, task_links):
            endpoints = np.concatenate([column.to_numpy() for column in table.columns])
            nodes, indices = np.unique(endpoints, return_inverse=True)
            roots = np.arange(len(nodes))
            union_edges(roots, *indices.reshape(2, -1))
            is_non_root = nodes != nodes[roots]
            yield nodes[is_non_root], nodes[roots[is_non_root]]

    while True:
        edges = stored(edges.distinct())
        num_partitions = max(1, math.ceil(edges.count() / task_links))
        edges = stored(
            map_batches(
                edges.coalesce(num_partitions), find_local_components, EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _coalesce_batches(batches: Batches, target_rows: int) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, target_rows):
            pending.append(batch.slice(start, target_rows))
            if sum(map(len, pending)) >= target_rows:
                yield pa.Table.from_batches(pending)
                pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("uses")
    )
    return degrees.filter("has_root = 1 AND uses > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its root and the root's neighbours."""
    edges = edges.withColumn("salt", salt("node"))
    as_root = edges.select("root", col("root").alias("smallest"), "salt")
    as_node = edges.select("node", "root", lit(None))
    minima = as_root.union(as_node).groupBy("root")
    minima = explode_salts(
        minima.agg(F.min("smallest").alias("smallest"), collect_salt_mask())
    )
    return edges.join(minima, ["root", "salt"]).select(
        "node", col("smallest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    edges = edges.withColumn("salt", salt("root"))
    minima = explode_salts(
        edges.groupBy("node").agg(F.min("root").alias("smallest"), collect_salt_mask())
    )
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = edges.join(minima, ["node", "salt"])
    return joined.select(new_node.alias("node"), col("smallest").alias("root"))
