"""Resample the sources of a corpus to target weights using Sainte-Laguë apportionment.

The token budget is split into equal-sized blocks, which are allocated by highest quotient, first to sources
and then to each source's shards. Each shard treats its documents, in seeded order, as a circular token
sequence and reads its quota of blocks from a seeded offset, wrapping around as often as needed.

All steps are DataFrame operations. Shard size is bounded, so a dominant source is spread over many tasks,
and no step collects the sources or shards on a single node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillcast.llm.columns import unique_column_name, unwrap_row
from tillcast.operators.partitioning import join_dimension
from tillcast.operators.ranking import rank_rows
from tillcast.sources.warehouse import materialize

# The block size is reduced until the smallest target spans this many blocks, to limit rounding error.
BLOCKS_IN_SMALLEST_TARGET = 200


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select(col(source).cast("string").alias("source")).distinct()
    ranked = rank_rows(materialize(sources, "sources"), [asc_nulls_last("source")])
    weight = lit([float(weight) for weight in cycle])[
        ((col("row_no") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    key: str = "doc_id",
    source: str = "source",
    share: float = 1.0,
    max_repeats: int = 3,
    block_tokens: int = 1024,
    shard_tokens: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` to every document.

    ``size`` is a document's token count, and ``weights`` has ``source`` and ``weight`` columns. The budget,
    ``share`` of all tokens, is split between sources by weight. Each ``target`` is capped at ``max_repeats``
    times the source's size, and the excess is redistributed. ``taken`` is the number of the document's tokens
    in the selected blocks, including repeats. At most two documents per shard are partially selected;
    ``copies`` rounds these to whole documents. Blocks hold at most ``block_tokens`` tokens.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and a source
    listed more than once uses its maximum weight. Null or negative sizes count as 0, and those documents are
    never sampled. Rows with duplicate or null keys are separate documents. Ties resolve to the first source
    or shard. The result depends on the seed but not on partitioning. Empty input gives empty output.
    """
    rows = docs.select(
        struct("*").alias("doc"),
        _source_key(source).alias("source"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), key).alias("draw"),
    ).withColumn("draw", xxhash64("draw", "size"))
    sizes = materialize(rows.drop("doc"), "sizes")
    sources = _compute_source_targets(sizes, weights, share, max_repeats)
    sources = sources.withColumn(
        "shards", greatest(ceil(col("source_size") / shard_tokens), lit(1))
    )
    total_target, min_target = (
        sources.filter("target > 0").agg(F.sum("target"), F.min("target")).first()
    )
    block_size = int(
        max(1, min(block_tokens, (min_target or 0) // BLOCKS_IN_SMALLEST_TARGET))
    )

    def assign_shards(df: DataFrame) -> DataFrame:
        # Empty documents do not count towards shard size, so give each its own shard id to avoid skew.
        shard = when(col("size") > 0, pmod("draw", "shards")).otherwise(
            col("draw").bitwiseOR(-(2**63))
        )
        return join_dimension(df, sources, "source").withColumn("shard", shard)

    shards = (
        assign_shards(sizes.filter("size > 0"))
        .groupBy("source", "shard")
        .agg(F.sum("size").alias("ring"))
    )
    quotas = _compute_shard_quotas(
        sources, materialize(shards, "shards"), round((total_target or 0) / block_size)
    )
    sharded_docs = assign_shards(rows).join(quotas, ["source", "shard"], "left")
    plan = _select_blocks(sharded_docs, block_size, max_repeats, seed)
    return unwrap_row(plan, "doc", "size", "source_size", "target", "taken", "copies")


def mix(docs: DataFrame, weights: DataFrame, size: Column, **options) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated ``copies`` times as computed by :func:`plan_mix`."""
    key = options.pop("key", "doc_id")
    source = options.pop("source", "source")
    wrapped = docs.select(
        struct("*").alias("row"),
        col(key).alias("key"),
        col(source).alias("source"),
        size.alias("tokens"),
    )
    plan = plan_mix(wrapped, weights, col("tokens"), "key", "source", **options)
    exploded_copies = explode(array_repeat(lit(0), col("copies"))).alias(
        unique_column_name(plan, "_copy")
    )
    return plan.select("row", exploded_copies).select("row.*")


def apportion(parties: DataFrame, districts: DataFrame) -> DataFrame:
    """Allocate each district's seats to the highest Sainte-Laguë quotients: votes / 1, votes / 3, votes / 5, ...

    ``parties`` has ``district``, ``party`` and positive ``votes``, and ``districts`` has ``district`` and
    ``seats``. The result adds each party's ``seats``. Among n parties, one with vote share f gets between
    f (seats - n/2) and f (seats + n/2), rounded, so only about three quotients per party need ranking,
    regardless of the number of seats. Ties resolve to the first party.
    """
    totals = parties.groupBy("district").agg(
        F.sum("votes").alias("all_votes"), count("*").alias("rivals")
    )
    totals = materialize(totals.join(districts, "district"), "districts")
    share = col("votes") / col("all_votes")
    margin = col("rivals") / 2
    candidate_quotients = (
        join_dimension(parties, totals, "district")
        .withColumn("sure", greatest(floor(share * (col("seats") - margin)), lit(0)))
        .withColumn(
            "held", explode(sequence("sure", ceil(share * (col("seats") + margin))))
        )
        .withColumn("quotient", col("votes") / (2 * col("held") + 1))
    )
    ranked = rank_rows(
        candidate_quotients, ["district", desc("quotient"), "party", "held"]
    )
    remaining_seats = F.max("seats") - F.sum(
        when(col("held") == col("sure"), col("sure"))
    )
    cutoffs = ranked.groupBy("district").agg(
        (F.min("row_no") + remaining_seats).alias("first_loser")
    )
    return (
        join_dimension(ranked, materialize(cutoffs, "cutoffs"), "district")
        .groupBy("district", "party", "votes")
        .agg(
            (F.max("sure") + count_if(col("row_no") < col("first_loser"))).alias(
                "seats"
            )
        )
    )


def _source_key(source: str) -> Column:
    """Build a non-null join key that preserves the source's sort order, with nulls last."""
    return coalesce(concat(lit("+"), col(source).cast("string")), lit("-"))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Return ``source``, ``source_size`` and the ``target`` token count.

    Uses water-filling: tokens per unit of weight increase until no further source reaches its cap.
    """
    source_weights = weights.groupBy(_source_key("source").alias("source")).agg(
        F.max("weight").alias("weight")
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(totals.join(source_weights, "source", "left"), "source_sizes")
    weight = greatest(col("weight").cast("double"), lit(0))
    cap = max_repeats * col("source_size")
    rate, prev_capped = 0.0, -1
    while True:
        is_capped = cap <= rate * weight
        budget = share * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0))
        next_rate, num_capped = sources.agg(
            try_divide(budget, F.sum(when(~is_capped, weight))), count_if(is_capped)
        ).first()
        if next_rate is None or num_capped <= prev_capped:
            return sources.select(
                "source", "source_size", least(cap, rate * weight).alias("target")
            )
        rate, prev_capped = next_rate, num_capped


def _compute_shard_quotas(
    sources: DataFrame, shards: DataFrame, num_blocks: int
) -> DataFrame:
    """Allocate ``num_blocks`` to shards, returning ``source``, ``shard``, ``ring`` (token count) and ``quota``."""
    global_district = lit(0).alias("district")
    targets = (
        sources.filter("target > 0")
        .select(global_district, "source", "target")
        .toDF("district", "party", "votes")
    )
    per_source = apportion(
        targets,
        sources.sparkSession.range(1).select(
            global_district, lit(num_blocks).alias("seats")
        ),
    )
    districts = per_source.select(col("party").alias("district"), "seats")
    per_shard = apportion(shards.toDF("district", "party", "votes"), districts)
    return per_shard.toDF("source", "shard", "ring", "quota")


def _select_blocks(
    sharded_docs: DataFrame, block_size: int, max_repeats: int, seed: int
) -> DataFrame:
    """Add ``taken`` and ``copies`` by selecting a contiguous range of blocks from each shard, with wraparound."""
    shard_size = col("ring")
    size = col("size")
    offset = col("offset")
    running_window = (
        Window.partitionBy("source", "shard")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = block_size * pmod(
        xxhash64(lit(seed), "source", "shard"), ceil(shard_size / block_size)
    )
    end = start + least(block_size * col("quota"), max_repeats * shard_size)

    def count_doc_tokens_before(position: Column) -> Column:
        return floor(position / shard_size) * size + least(
            greatest(position % shard_size - offset, lit(0)), size
        )

    return (
        sharded_docs.withColumn("offset", F.sum(size).over(running_window) - size)
        .withColumn(
            "taken",
            when(
                size > 0, count_doc_tokens_before(end) - count_doc_tokens_before(start)
            ).otherwise(0),
        )
        .withColumn(
            "copies",
            when(size > 0, F.round(col("taken") / size)).otherwise(0).cast("int"),
        )
    )
