"""Tests that M-tree search matches brute-force search while computing fewer dot products."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.llm.sql import assert_matches_definition
from tests.support import assert_same_rows
from tillcast.llm import jobs, vector_search
from tillcast.llm.definitions import NEAREST_VECTORS_SQL
from tillcast.session import create_local_frame

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        dot_products = {
            key: sum(a * b for a, b in zip(vectors[query_id], vectors[key]))
            for key in vectors
        }
        scores = {
            key: max(min(score, 2**63 - 1), 1 - 2**63)
            for key, score in dot_products.items()
            if key != query_id
        }
        top_ids = sorted(scores, key=lambda key: (-scores[key], key))[:k]
        rows += [
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_ids, 1)
        ]
    return rows


def test_nearest_vectors_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_definition(
        jobs.nearest_vectors(spark, sample_dir), sample_dir, NEAREST_VECTORS_SQL
    )


def test_top_k_handles_deep_trees_ties_duplicates_and_multiple_query_blocks(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(-3, 4, (900, 3)) * rng.integers(1, 4, (900, 1))
    points[::3] = [9, 9, 0]
    vectors = dict(enumerate(points.tolist(), -20))
    vectors_df = create_local_frame(spark, list(vectors.items()), VECTORS_SCHEMA)
    forest = vector_search.build_forest(vectors_df, vectors_per_tree=200, page_size=4)
    assert forest.entries.filter("child < 0").count() == len(vectors)
    result = vector_search.top_k(
        forest, vectors_df.filter("vec_id % 10 = 0"), 7, queries_per_block=40
    )
    assert_same_rows(
        result, brute_force_top_k(vectors, [key for key in vectors if key % 10 == 0], 7)
    )


def test_pruning_skips_most_dot_products_on_clustered_data():
    rng = np.random.default_rng(2)
    points = rng.integers(-500, 500, (40, 16))[
        rng.integers(40, size=8000)
    ] + rng.integers(-9, 9, (8000, 16))
    table = pa.table({"id": np.arange(8000), "vector": points.tolist()})
    result, n_dot_products = vector_search.search_tree(
        vector_search._bulk_load(table, 32), table[:50], 5
    )
    assert (
        result["score"].to_pylist()
        == np.sort(points[:50] @ points.T)[:, :-6:-1].ravel().tolist()
    )
    assert n_dot_products < 0.1 * 50 * 8000


def test_top_k_handles_edge_case_and_invalid_vectors(spark):
    valid = {
        1: [1.0, -0.001],
        2: [0.0, 0.0],
        3: [],
        4: [0.5, 0.5, 7.0],
        5: [2.0**20 + 2**-8],
        6: [-(2.0**40)],
    }
    invalid = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf]),
        (None, [5.0, 5.0]),
    ]
    duplicates = [(1, valid[1]), (2, [3.0, 3.0])]
    df = create_local_frame(
        spark,
        [*valid.items(), *invalid, *duplicates],
        "vec_id long, embedding array<double>",
    )
    df = vector_search.quantize(
        with_conflicting_columns(df, "id", "tree", "score", "_doubles"),
        "embedding",
        256,
    )
    vectors = {
        key: [math.floor(256 * x) for x in vector] for key, vector in valid.items()
    }
    result = vector_search.top_k(vector_search.build_forest(df), df, 9)
    assert_same_rows(result, brute_force_top_k(vectors, list(vectors), 9))


@pytest.mark.parametrize(
    "indexed, asked", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_top_k_is_empty_without_queries_or_neighbours(spark, indexed, asked):
    forest = vector_search.build_forest(
        create_local_frame(spark, indexed, VECTORS_SCHEMA)
    )
    assert (
        vector_search.top_k(
            forest, create_local_frame(spark, asked, VECTORS_SCHEMA), 3
        ).collect()
        == []
    )
