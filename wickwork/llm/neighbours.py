"""Nearest neighbour search by inner product, using one vantage-point tree per shard.

The inner product is not a metric. Adding one coordinate maps all vectors of a shard onto a sphere,
where the largest inner product corresponds to the smallest distance (Bachrach et al. 2014).

A tree is stored as an ordering of its shard's rows. A node is a range of slots: the first holds its
vantage point and ``radius``, the next half the vectors inside that radius, the rest those outside.

Vectors that are null, zero, or contain a null or non-finite component are dropped, as are rows
with a null id. Vectors are compared only with those of the same dimension.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wickwork.llm.frames import stored
from wickwork.session import ship_package

# Ranges of at most this many slots are leaves, each scanned with a single matrix product.
_LEAF_ROWS = 64
_MAX_TASKS = 100_000
# Candidate relaxation factors for tuning, and the number of queries used to evaluate them.
_RELAXATIONS = (1, 1.2, 1.5, 2, 2.5, 3, 4, 6)
_PROBES = 128
# Rounding tolerances: absolute for unit-sphere distances, and relative to a product of norms.
_DISTANCE_SLACK, _PRODUCT_SLACK = 1e-7, 1e-12


def build_index(vectors: DataFrame, shard_rows: int = 32_768) -> DataFrame:
    """Index all valid (vec_id, embedding) rows in shards of about ``shard_rows``.

    The shard hash includes the id, so a vector shared by many rows does not cause skew. Rows are
    deduplicated on id and vector. The result is a regular table that can be saved and searched later.
    """
    valid_df = _filter_valid_vectors(vectors)
    shard_id = _hash_partition_id(valid_df.count(), shard_rows)

    def build_shard_tree(table: pa.Table) -> pa.Table:
        table = table.sort_by([("vec_id", "ascending"), ("row_hash", "ascending")])
        order, radii = build_tree_layout(_augment_to_unit_sphere(_to_matrix(table)))
        table = table.select(["shard", "vec_id", "embedding"]).take(order)
        return table.append_column("slot", [np.arange(len(order))]).append_column(
            "radius", [radii]
        )

    ship_package(vectors.sparkSession)
    embedding_type = valid_df.schema["embedding"].dataType.simpleString()
    schema = (
        f"shard long, vec_id long, embedding {embedding_type}, slot long, radius double"
    )
    valid_df = valid_df.withColumns(
        {"shard": shard_id, "length": size("embedding")}
    ).distinct()
    return stored(
        valid_df.groupBy("shard", "length").applyInArrow(build_shard_tree, schema)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float | None = None,
    block_rows: int = 8192,
    target_recall: float = 0.97,
) -> DataFrame:
    """Return the ``k`` nearest neighbours found for each query, as (query_id, rank, vec_id, score).

    A branch is pruned when its triangle inequality bound exceeds the current k-th distance divided
    by ``relaxation``. A factor of 1 is exact; larger ones trade recall for speed. Scores are always
    the true inner products in double precision, and ties go to the smaller id.

    The recall at a given factor depends heavily on the data. If none is given, each task evaluates
    a sample of its queries against brute force and uses the largest that meets ``target_recall``.

    Queries are (vec_id, embedding) rows and never match their own id. Identical queries are
    deduplicated; an id with several vectors gets a ranking for each. A task holds one shard and one
    block of about ``block_rows`` queries. The result is empty if either input is empty.
    """
    if relaxation is not None and relaxation < 1:
        raise ValueError("relaxation must be at least 1")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if shard.num_rows and block.num_rows:
            shard = shard.sort_by("slot")
            block = block.sort_by("row_hash")
            tree = VantagePointTree(
                shard["vec_id"].to_numpy(),
                _to_matrix(shard),
                shard["radius"].to_numpy(),
            )
            search_args = block["vec_id"].to_numpy(), _to_matrix(block), k
            matches = tree.search(
                *search_args, relaxation or tree.tune(*search_args, target_recall)
            )
        query_keys = block.select(["vec_id", "row_hash"]).take(matches[0])
        return pa.table(
            [*query_keys.columns, *matches[1:]],
            ["query_id", "row_hash", "vec_id", "score"],
        )

    queries = _filter_valid_vectors(queries).distinct()
    num_queries, (max_shard_id,) = queries.count(), index.agg(F.max("shard")).first()
    num_shards = (max_shard_id or 0) + 1
    num_blocks = _num_partitions(num_queries, block_rows)
    tiled_index = index.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    tiled_queries = queries.withColumn(
        "block", _hash_partition_id(num_queries, block_rows)
    )
    tiled_queries = tiled_queries.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )

    def group_by_tile(df: DataFrame) -> GroupedData:
        """Group by (shard, block) tile. Tiles are CPU-heavy for their size, so pin the task count."""
        tile_id = col("shard").cast("long") * num_blocks + col("block")
        df = df.withColumns({"tile": tile_id, "length": size("embedding")})
        num_tasks = min(4 * num_shards * num_blocks, _MAX_TASKS)
        return df.repartition(num_tasks, "tile", "length").groupBy("tile", "length")

    ship_package(index.sparkSession)
    schema = "query_id long, row_hash long, vec_id long, score double"
    candidates = (
        group_by_tile(tiled_index)
        .cogroup(group_by_tile(tiled_queries))
        .applyInArrow(search_tile, schema)
    )
    rank_window = Window.partitionBy("query_id", "row_hash").orderBy(
        desc("score"), "vec_id"
    )
    rank = row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the ``exact`` neighbours that appear in ``retrieved``."""
    join_keys = ["query_id", "vec_id"]
    hits = retrieved.select(*join_keys, lit(1.0).alias("hit")).distinct()
    (hit_rate,) = (
        exact.join(hits, join_keys, "left").agg(avg(coalesce("hit", lit(0.0)))).first()
    )
    return 1.0 if hit_rate is None else hit_rate


def build_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that puts ``points`` in tree order, and the radius for each slot."""
    order = np.random.default_rng(0).permutation(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        low, high = stack.pop()
        if high - low > _LEAF_ROWS:
            descendants = order[low + 1 : high]
            mid = _split_index(low, high)
            distances = _cosine_to_euclidean(points[descendants] @ points[order[low]])
            by_distance = np.argsort(distances, kind="stable")
            order[low + 1 : high] = descendants[by_distance]
            radii[low] = distances[by_distance[mid - low - 1]]
            stack += [(low + 1, mid), (mid, high)]
    return order, radii


class VantagePointTree:
    """One shard's rows in tree order. ``compared`` counts the pairs that searches have scored."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, radii: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.radii = radii
        self.compared = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row index, the id and the score of every neighbour found."""
        top_k = _TopK(query_ids, queries, k, _norms(self.vectors).max())
        # The first pass descends to each query's own leaf, which gives the second a tight bound.
        for backtrack in (False, True):
            self._walk(top_k, relaxation, backtrack)
        rows, ranks = np.nonzero(top_k.scores > -np.inf)
        return rows, top_k.ids[rows, ranks], top_k.scores[rows, ranks]

    def tune(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, target_recall: float
    ) -> float:
        """Return the largest relaxation factor that meets ``target_recall`` on the first queries."""
        query_ids, queries = query_ids[:_PROBES], queries[:_PROBES]
        scores = np.where(
            query_ids[:, None] == self.ids, -np.inf, queries @ self.vectors.T
        )
        top_scores = np.sort(scores)[:, -k:]
        thresholds = (
            top_scores[:, 0]
            - _PRODUCT_SLACK * _norms(queries) * _norms(self.vectors).max()
        )

        def is_below_target(relaxation: float) -> bool:
            rows, _, approx_scores = self.search(query_ids, queries, k, relaxation)
            return np.sum(approx_scores >= thresholds[rows]) < target_recall * np.sum(
                top_scores > -np.inf
            )

        return _RELAXATIONS[
            bisect.bisect(_RELAXATIONS, False, lo=1, key=is_below_target) - 1
        ]

    def _walk(self, top_k: _TopK, relaxation: float, backtrack: bool) -> None:
        """Traverse with all queries at once. ``min_dists`` lower-bound their distance to a node."""
        num_queries = len(top_k.queries)
        stack = [
            (
                0,
                len(self.ids),
                np.arange(num_queries),
                np.zeros(num_queries),
                np.zeros(num_queries, bool),
            )
        ]
        while stack:
            low, high, rows, min_dists, off_path = stack.pop()
            should_visit = (
                relaxation * min_dists <= top_k.reach(rows) if backtrack else ~off_path
            )
            rows = rows[should_visit]
            min_dists = min_dists[should_visit]
            off_path = off_path[should_visit]
            is_leaf = high - low <= _LEAF_ROWS
            node_slots = slice(low, high if is_leaf else low + 1)
            unscored_rows = rows[off_path == backtrack]
            top_k.offer(unscored_rows, self.ids[node_slots], self.vectors[node_slots])
            self.compared += len(unscored_rows) * (node_slots.stop - low)
            if is_leaf or not len(rows):
                continue
            cosines = top_k.queries[rows] @ self.vectors[low] / top_k.scale[rows]
            margins = _cosine_to_euclidean(cosines) - self.radii[low]
            mid = _split_index(low, high)
            outer_min_dists = np.maximum(min_dists, -margins - _DISTANCE_SLACK)
            inner_min_dists = np.maximum(min_dists, margins - _DISTANCE_SLACK)
            stack.append((mid, high, rows, outer_min_dists, off_path | (margins < 0)))
            stack.append(
                (low + 1, mid, rows, inner_min_dists, off_path | ~(margins < 0))
            )


class _TopK:
    """The running top ``k`` neighbours of each query, in descending score order."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, max_norm: float
    ) -> None:
        self.query_ids, self.queries = query_ids, queries
        self.scale = _norms(queries) * max_norm
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)

    def reach(self, rows: np.ndarray) -> np.ndarray:
        """Return the distance on the sphere to the k-th neighbour; infinite until there are ``k``."""
        return _cosine_to_euclidean(self.scores[rows, -1] / self.scale[rows])

    def offer(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        thresholds = self.scores[rows, -1] - _PRODUCT_SLACK * self.scale[rows]
        is_candidate = self.queries[rows] @ vectors.T >= thresholds[:, None]
        is_candidate &= self.query_ids[rows, None] != ids
        has_candidates = is_candidate.any(axis=1)
        rows, is_candidate = rows[has_candidates], is_candidate[has_candidates]
        if not len(rows):
            return
        # Matrix product rounding varies by position. Sum in order so equal vectors score equally.
        query_idx, vector_idx = np.nonzero(is_candidate)
        scores = np.full(is_candidate.shape, -np.inf)
        scores[is_candidate] = sum(
            a[query_idx] * b[vector_idx]
            for a, b in zip(self.queries[rows].T, vectors.T)
        )
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, is_candidate.shape)])
        top_idx = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[rows] = np.take_along_axis(ids, top_idx, axis=1)
        self.scores[rows] = np.take_along_axis(scores, top_idx, axis=1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    valid_df = vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")
    return valid_df.withColumn("row_hash", xxhash64("vec_id", "embedding"))


def _num_partitions(num_rows: int, rows_per_partition: int) -> int:
    return max(1, math.ceil(num_rows / rows_per_partition))


def _hash_partition_id(num_rows: int, rows_per_partition: int) -> Column:
    return pmod("row_hash", lit(_num_partitions(num_rows, rows_per_partition)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(table.num_rows, -1)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def _augment_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Return unit vectors that preserve the inner product ranking for any zero-padded query."""
    scaled = vectors / _norms(vectors).max()
    return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - _norms(scaled) ** 2))])


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def _split_index(low: int, high: int) -> int:
    return (low + 1 + high) // 2
