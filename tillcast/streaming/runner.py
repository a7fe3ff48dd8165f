"""Run streaming queries with idempotent ``foreachBatch`` handlers.

Sales can arrive arbitrarily late and must still count toward their sale month, so no watermark could
safely evict state. The jobs therefore keep their state in tables instead of the streaming state store.
Each micro-batch is aggregated and merged under its batch ID. After a failure, Spark replays the batch
with the same ID and files, and tables that have already applied it skip it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillcast.operators.ranking import get_last_per_key
from tillcast.sources.upsert_table import Combine
from tillcast.sources.warehouse import Warehouse

# Number of hash buckets for per-item state. The partitioning of existing tables depends on this value.
ITEM_BUCKETS = 32

# Compaction interval, in batches, when every batch affects all partitions. Batches in between append deltas.
STATE_LAYERS = 16


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    ``files_per_batch`` limits the size of a micro-batch. Without an ``interval``, the job processes
    all available files and returns; with one, such as ``"10 minutes"``, it keeps running.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    pace: Pace,
) -> None:
    """Pass each new micro-batch to ``batch_handler``, storing the checkpoint in the warehouse."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.path("stream_progress")
    )
    query = writer.trigger(**trigger).foreachBatch(batch_handler).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def item_bucket() -> Column:
    """Return the hash bucket for an item's state, so a micro-batch reads only its items' partitions."""
    return pmod(xxhash64("item_id"), lit(ITEM_BUCKETS))


def latest_batch_by(keys: Sequence[str]) -> Combine:
    """Return a ``combine`` function that keeps the latest ``batch`` per key, for recomputed (non-additive) rows."""
    return lambda df: get_last_per_key(df, keys, ["batch"])


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse in a micro-batch and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
