"""Link similar rows without materializing all pairs, and compute their connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillcast.sources.warehouse import materialize

# Takes row payloads and returns a vectorised predicate: whether rows left[i] and right[i] are similar.
Matcher = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

NUM_PIVOTS = 8


def link_within_groups(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return (``id``, ``root``) edges with the same connectivity as an all-pairs comparison within each group.

    ``members`` has ``group``, ``id``, ``payload``, ``load`` (the row's size as a fraction of one block)
    and ``blocks`` (at least the group's total load). No task holds more than two blocks of a group.

    In a multi-block group, a few pivot rows are replicated to every block. Rows connected to the same
    pivot need no further comparison with each other, so a group of near duplicates takes linear time at
    any size. Rows outside the group's largest such component (its core) are then compared with every block.
    """
    multi_block = members.filter("blocks > 1")
    pivots = multi_block.groupBy("group", _hash_bucket(lit(NUM_PIVOTS))).agg(
        min_by(struct("*"), "id").alias("row")
    )
    probes = pivots.select("row.*").withColumn("block", _explode_buckets("blocks"))
    roots = _link_within_cells(
        probes,
        members.withColumn("block", _hash_bucket("blocks")),
        ["block"],
        matcher,
        True,
    )
    roots = materialize(roots.filter("id <> root OR blocks > 1"), "block_roots")
    links = roots.filter("id <> root").select("id", "root")

    member_roots = roots.filter("blocks > 1 AND NOT is_visitor")
    unresolved_groups = materialize(
        member_roots.groupBy("group", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            max_by("root", struct("load", "root")).alias("core"),
            ceil(F.sum("load")).alias("all_blocks"),
            ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
        )
        .filter("outer_blocks > 0"),
        "unsettled_groups",
    )
    if unresolved_groups.isEmpty():
        return links
    rows = (
        member_roots.select("group", "id", "root")
        .join(unresolved_groups, "group")
        .join(multi_block, ["group", "id"])
    )
    non_core = rows.filter("root <> core").withColumn(
        "outer", _hash_bucket("outer_blocks")
    )
    candidates = rows.withColumn("block", _hash_bucket("all_blocks")).withColumn(
        "outer", _explode_buckets("outer_blocks")
    )
    probes = non_core.withColumn("block", _explode_buckets("all_blocks"))
    cross_block_roots = _link_within_cells(
        probes, candidates, ["block", "outer"], matcher, False
    )
    return links.union(cross_block_roots.filter("id <> root").select("id", "root"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``id`` in a two-column edge list with its ``component``, the smallest reachable id.

    Self-loops are ignored. Large-star and small-star steps (Kiveris et al., 2014) reduce each component to
    a star centred on its smallest id, in a polylogarithmic number of iterations even for a long chain.
    Each iteration is materialized, so losing an executor recomputes at most one iteration.
    """
    endpoints = [col(name) for name in links.columns]
    edges = links.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    ).filter("high > low")
    while True:
        edges = materialize(edges.distinct(), "links")
        symmetric_edges = edges.union(edges.select("low", "high")).toDF(
            "node", "neighbour"
        )
        is_star = (count("*") == 1) | (F.min("neighbour") > col("node"))
        if (
            symmetric_edges.groupBy("node")
            .agg(is_star.alias("is_star"))
            .filter("NOT is_star")
            .isEmpty()
        ):
            return edges.union(
                edges.select("low").distinct().select("low", "low")
            ).toDF("id", "component")
        large_star = (
            _with_min_neighbour(symmetric_edges)
            .filter("neighbour > node")
            .select("neighbour", "lowest")
        )
        small_star = _with_min_neighbour(large_star.toDF("node", "neighbour"))
        high = when(col("neighbour") == col("lowest"), col("node")).otherwise(
            col("neighbour")
        )
        edges = small_star.select(high.alias("high"), col("lowest").alias("low"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the smallest id among each edge's ``node`` and all of that node's neighbours."""
    # Joining on an aggregate of the key forces a separate shuffle on each side, which adaptive query
    # execution needs in order to split the skewed partition of a high-degree node.
    min_neighbours = edges.groupBy(col("node").alias("hub")).agg(
        F.min("node").alias("node"), F.min(least("node", "neighbour")).alias("lowest")
    )
    return edges.join(min_neighbours.drop("hub"), "node")


def _link_within_cells(
    probes: DataFrame,
    candidates: DataFrame,
    block_cols: list[str],
    matcher: Matcher,
    all_pairs: bool,
) -> DataFrame:
    """Compute each row's component ``root`` within its cell (rows sharing ``group`` and ``block_cols``).

    Probes, flagged ``is_visitor``, are compared with candidates. With ``all_pairs``, rows on the same side
    are also compared with each other.
    """
    output_cols = ["group", "id", "blocks", "load", "is_visitor"]

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_cell(batches):
            is_similar = matcher(table["payload"].combine_chunks())
            roots = _find_roots(
                table["cell"].to_numpy(),
                table["is_visitor"].to_numpy(),
                all_pairs,
                is_similar,
            )
            yield from table.select(output_cols).append_column(
                "root", table["id"].take(roots)
            ).to_batches()

    sides = [
        side.withColumn("is_visitor", lit(side is probes))
        for side in (probes, candidates)
    ]
    rows = (
        sides[0]
        .unionByName(sides[1])
        .select(xxhash64("group", *block_cols).alias("cell"), *output_cols, "payload")
    )
    sorted_rows = rows.repartition("cell").sortWithinPartitions(
        "cell", desc("is_visitor"), "id"
    )
    return sorted_rows.mapInArrow(
        assign_roots, rows.select(*output_cols, col("id").alias("root")).schema
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables so that no cell spans two tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        if last_cell_start := cells.searchsorted(cells[-1]):
            yield pa.Table.from_batches([*buffer, batch[:last_cell_start]])
            buffer = []
        buffer.append(batch[last_cell_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_roots(
    cells: np.ndarray, is_probe: np.ndarray, all_pairs: bool, is_similar: Callable
) -> np.ndarray:
    """Return, for each row, the index of the first row connected to it within its cell.

    Runs a vectorised union-find over all cells at once, comparing rows at offsets 1, 2, ... and skipping
    pairs that are already connected.
    """
    roots = np.arange(len(cells))
    cell_ends = cells.searchsorted(cells, "right")
    active = np.flatnonzero(is_probe | all_pairs)
    offset = 1
    while len(active := active[active + offset < cell_ends[active]]):
        left = active[
            (roots[active] != roots[active + offset])
            & (all_pairs | ~is_probe[active + offset])
        ]
        left = left[is_similar(left, left + offset)]
        while len(left := left[roots[left] != roots[left + offset]]):
            low, high = np.sort([roots[left], roots[left + offset]], axis=0)
            np.minimum.at(roots, high, low)
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
        offset += 1
    return roots


def _hash_bucket(num_buckets: Column | str) -> Column:
    return pmod(xxhash64("group", "id"), num_buckets)


def _explode_buckets(num_buckets: str) -> Column:
    return explode(sequence(lit(0), col(num_buckets) - 1))
