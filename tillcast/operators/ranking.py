"""Global ranking and per-key deduplication without a single-partition bottleneck."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillcast.session import checkpoint_frame

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITIONS_PER_PARTITION = 2**33


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], weight: str | None = None
) -> DataFrame:
    """Add ``row_no``, a global 1-based row number sorted by ``order_by``, which should have no ties.

    With an integer column ``weight``, also add ``weight_before`` and ``weight_total``, its sums over
    the preceding rows and over all rows. Without one, the result stays sorted across partitions.

    An unpartitioned window would run in a single task. Instead, each range partition is numbered
    independently and offset by the totals of the preceding partitions, one offset per partition.
    """
    partitioned = checkpoint_frame(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(
            "*",
            spark_partition_id().alias("_range"),
            (monotonically_increasing_id() % _POSITIONS_PER_PARTITION).alias(
                "_position"
            ),
        )
    )
    partition_totals = (
        partitioned.groupBy("_range").agg(count("*"), F.sum(weight or lit(0))).collect()
    )
    row_offset = _partition_offset(
        {partition_id: n_rows for partition_id, n_rows, _ in partition_totals}
    )
    ranked = partitioned.withColumn("row_no", row_offset + col("_position") + 1)
    if weight:
        window = Window.partitionBy("_range").orderBy("_position")
        running_weight = F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        partition_weights = {
            partition_id: weight_sum for partition_id, _, weight_sum in partition_totals
        }
        ranked = ranked.withColumns(
            {
                "weight_before": _partition_offset(partition_weights)
                + running_weight
                - col(weight),
                "weight_total": lit(sum(partition_weights.values())).cast("long"),
            }
        )
    return ranked.drop("_range", "_position")


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row according to ``order_by``; nulls sort first.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    payload = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        max_by(payload, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def _partition_offset(totals: Mapping[int, int]) -> Column:
    """Return, for each row, the sum of the totals of all preceding range partitions."""
    ordered_totals = [
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    ]
    return lit(np.cumsum([0, *ordered_totals], dtype=np.int64))[col("_range")]
