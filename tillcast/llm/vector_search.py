"""Exact top-k maximum inner product search over a forest of M-trees.

The inner product is not a metric, so the problem is reduced to nearest-neighbour search. Each vector x
is augmented with the coordinate sqrt(m^2 - |x|^2), where m is the largest norm in its tree, and each
query q with 0. Their squared distance is then |q|^2 + m^2 - 2 q.x, so the nearest vectors have the
highest inner products.

An M-tree (Ciaccia, Patella and Zezula, 1997) stores its entries in pages. Every entry stores its
distance to the page's parent, and routing entries also store the covering radius of their subtree. By
the triangle inequality, the parent distance prunes entries before their distance is computed, and the
covering radius prunes whole pages.

Vectors are hash-partitioned into trees and queries into blocks, both of bounded size, and every block
is searched against every tree. Nothing is broadcast or collected to the driver.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillcast.llm.columns import unique_column_name
from tillcast.sources.warehouse import materialize

ENTRY_SCHEMA = "tree long, id long, vector array<long>, page long, parent_distance double, radius double, child long"

_LEAF = -1
_MAX_LONG = 2**63 - 1
_NOT_FOUND = -(2**63)

# Pruning bounds are widened by this fraction of the norms, well above any floating-point error.
_BOUND_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Forest:
    """A vector index with one ``ENTRY_SCHEMA`` row per entry of the trees 0 to ``trees`` - 1."""

    entries: DataFrame
    trees: int


def quantize(df: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """Quantize each vector component x to the integer floor(scale * x).

    A vector that is null or contains a null, NaN or infinite component becomes null.
    """
    doubles_col = unique_column_name(df, "_doubles")
    is_finite = forall(doubles_col, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    quantized = when(is_finite, transform(doubles_col, lambda x: floor(x * scale)))
    return (
        df.withColumn(doubles_col, col(vector_col).cast("array<double>"))
        .withColumn(vector_col, quantized)
        .drop(doubles_col)
    )


def build_forest(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    vectors_per_tree: int = 32_768,
    page_size: int = 128,
) -> Forest:
    """Index the integer vectors and materialize the trees in the session's shared directory.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector.
    """
    if page_size < 2:
        raise ValueError("A page must hold at least two entries")

    def bulk_load(table: pa.Table) -> pa.Table:
        return _bulk_load(table.sort_by("id"), page_size)

    n_trees = max(
        math.ceil(df.count() / vectors_per_tree),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed = _clean_vectors(df, id_col, vector_col).select(
        _hash_bucket(n_trees).alias("tree"), "*"
    )
    entries = (
        bucketed.repartition(n_trees, "tree")
        .groupBy("tree")
        .applyInArrow(bulk_load, ENTRY_SCHEMA)
    )
    return Forest(materialize(entries, "m_trees"), n_trees)


def top_k(
    forest: Forest,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    queries_per_block: int = 8192,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties go to the smaller id. With ``exclude_self``, a query never matches the row with its own id.
    Queries are cleaned like indexed rows. Shorter vectors are zero-padded, and scores are clamped to
    the 64-bit range. The result is empty if there are no queries or no vectors.
    """

    def search(entries: pa.Table, query_block: pa.Table) -> pa.Table:
        return search_tree(entries, query_block, k + exclude_self)[0]

    n_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    replicated_entries = forest.entries.withColumn("block", _explode_buckets(n_blocks))
    bucketed_queries = _clean_vectors(queries, id_col, vector_col).withColumn(
        "block", _hash_bucket(n_blocks)
    )
    left, right = (
        side.repartition(forest.trees * math.isqrt(n_blocks), "tree", "block").groupBy(
            "tree", "block"
        )
        for side in (
            replicated_entries,
            bucketed_queries.withColumn("tree", _explode_buckets(forest.trees)),
        )
    )
    candidates = left.cogroup(right).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    if exclude_self:
        candidates = candidates.filter("vec_id <> query_id")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def search_tree(
    entries: pa.Table, query_block: pa.Table, k: int
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` matches in one tree, and the number of inner products computed.

    The queries share one priority queue of pages, ordered by distance lower bound. A page is scanned
    only for queries whose search radius (k-th best distance) still exceeds their lower bound for it.
    """
    entries = entries.sort_by("page")
    ids, pages, parent_distances, radii, children = (
        entries[name].to_numpy()
        for name in ("id", "page", "parent_distance", "radius", "child")
    )
    all_vectors = _to_matrix(
        pa.chunked_array(
            [*entries["vector"].chunks, *query_block["vector"].chunks],
            pa.list_(pa.int64()),
        )
    )
    squared_norms = np.square(all_vectors, dtype=float).sum(axis=1)
    # Multiplying doubles is fast, and exact as long as all sums stay below 2^53.
    points, queries = np.split(
        all_vectors.astype(float if squared_norms.max(initial=0) < 2**52 else object),
        [len(ids)],
    )
    squared_norm_sums = squared_norms[len(ids) :] + squared_norms[: len(ids)].max(
        initial=0
    )
    tolerances = _BOUND_TOLERANCE * np.sqrt(squared_norm_sums)

    best_scores = np.full((len(queries), k), _NOT_FOUND)
    best_ids = np.zeros((len(queries), k), np.int64)
    search_radii = np.full(len(queries), np.inf)
    zeros = np.zeros(len(queries))
    n_products = 0

    def shrink_search_radii(query_idx: np.ndarray, kth_scores: np.ndarray) -> None:
        distances = np.where(
            kth_scores > -_MAX_LONG,
            _distance(squared_norm_sums[query_idx], kth_scores),
            np.inf,
        )
        search_radii[query_idx] = np.minimum(
            search_radii[query_idx], distances + tolerances[query_idx]
        )

    queue = [((0.0, 0.0), 0, np.arange(len(queries)), zeros, 0.0)]
    while queue:
        _, page, query_idx, query_to_parent, radius = heapq.heappop(queue)
        rows = np.arange(*pages.searchsorted([page, page + 1]))
        in_range = query_to_parent - radius <= search_radii[query_idx]
        query_idx, query_to_parent = query_idx[in_range], query_to_parent[in_range]
        is_candidate = (
            np.abs(query_to_parent[:, None] - parent_distances[rows]) - radii[rows]
            <= search_radii[query_idx, None]
        )
        query_idx, rows = (
            query_idx[is_candidate.any(axis=1)],
            rows[is_candidate.any(axis=0)],
        )
        if not len(rows):
            continue
        products = queries[query_idx] @ points[rows].T
        n_products += products.size
        scores = np.clip(products, -_MAX_LONG, _MAX_LONG).astype(np.int64)
        if children[rows[0]] != _LEAF:
            # Routing vectors also appear in leaves, so their scores already bound the search radius.
            if len(rows) >= k:
                shrink_search_radii(query_idx, np.sort(scores)[:, -k])
            for row, distances in zip(
                rows, _distance(squared_norm_sums[query_idx], products.T)
            ):
                lower_bounds = distances - radii[row]
                if (in_range := lower_bounds <= search_radii[query_idx]).any():
                    priority = (
                        max(lower_bounds[in_range].min(), 0),
                        distances[in_range].min(),
                    )
                    heapq.heappush(
                        queue,
                        (
                            priority,
                            children[row],
                            query_idx[in_range],
                            distances[in_range],
                            radii[row],
                        ),
                    )
            continue
        can_improve = scores.max(axis=1) >= best_scores[query_idx, -1]
        query_idx, scores = query_idx[can_improve], np.hstack(
            [best_scores[query_idx[can_improve]], scores[can_improve]]
        )
        candidate_ids = np.hstack(
            [best_ids[query_idx], np.tile(ids[rows], (len(query_idx), 1))]
        )
        order = np.lexsort((candidate_ids, ~scores))[:, :k]
        best_scores[query_idx], best_ids[query_idx] = (
            np.take_along_axis(values, order, 1) for values in (scores, candidate_ids)
        )
        shrink_search_radii(query_idx, best_scores[query_idx, -1])

    query_rows, ranks = np.nonzero(best_scores != _NOT_FOUND)
    columns = (
        query_block["id"].take(query_rows),
        best_ids[query_rows, ranks],
        best_scores[query_rows, ranks],
    )
    return pa.table(columns, ["query_id", "vec_id", "score"]), n_products


def _bulk_load(table: pa.Table, page_size: int) -> pa.Table:
    """Build an M-tree by clustering vectors around routing vectors until each cluster fits in a page."""
    points = _to_matrix(table["vector"]).astype(float)
    squared_norms = np.square(points).sum(axis=1)
    max_squared_norm = squared_norms.max()
    points = np.column_stack([points, np.sqrt(max_squared_norm - squared_norms)])
    rng = np.random.default_rng(0)
    pages = [(np.arange(len(points)), np.zeros(len(points)))]
    entries = []
    for page, (members, parent_distances) in enumerate(pages):
        if len(members) <= page_size:
            entries += [
                (row, page, distance, 0.0, _LEAF)
                for row, distance in zip(members, parent_distances)
            ]
            continue
        pivots, distances = _select_routing_vectors(
            points[members], min(page_size, 2 * len(members) // page_size), rng
        )
        # Jitter breaks ties, spreading duplicate vectors across equidistant routing entries.
        nearest = (
            distances
            + rng.random(distances.shape)
            * _BOUND_TOLERANCE
            * (1 + max_squared_norm**0.5)
        ).argmin(axis=1)
        nearest[pivots] = np.arange(len(pivots))
        for cluster, pivot in enumerate(pivots):
            child_distances = distances[nearest == cluster, cluster]
            entries.append(
                (
                    members[pivot],
                    page,
                    parent_distances[pivot],
                    child_distances.max(),
                    len(pages),
                )
            )
            pages.append((members[nearest == cluster], child_distances))
    rows, *columns = map(np.array, zip(*entries))
    names = [*table.column_names, "page", "parent_distance", "radius", "child"]
    return pa.table([*table.take(rows).columns, *columns], names)


def _select_routing_vectors(
    points: np.ndarray, n_pivots: int, rng: np.random.Generator
) -> tuple[list[int], np.ndarray]:
    """Sample well-separated pivots to keep radii small; return their indices and all distances to them."""
    pivots = []
    distance_columns = []
    min_distances = np.full(len(points), np.inf)
    for _ in range(n_pivots):
        sampling_keys = min_distances**2 / rng.exponential(size=len(points))
        sampling_keys[pivots] = -1
        pivots.append(sampling_keys.argmax())
        distance_columns.append(
            _distance(2 * points[0] @ points[0], points @ points[pivots[-1]])
        )
        min_distances = np.minimum(min_distances, distance_columns[-1])
    return pivots, np.column_stack(distance_columns)


def _distance(
    squared_norm_sums: np.ndarray | float, products: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(squared_norm_sums - 2 * products.astype(float), 0))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def _clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    )
    valid_df = typed_df.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("id"), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_buckets - 1)))
