"""Fold assignment and training-set sampling for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tillcast.llm.columns import sanitise_text


def in_fold(key_col: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the key string modulo ``num_folds`` equals ``fold``; false for a null key."""
    return (crc32(col(key_col).cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    key_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents, returning ``draw``, the full ``text`` and ``label``.

    Labels are sampled before the join by lowest ``draw`` (a hash of the key), which is deterministic and
    avoids shuffling the corpus. Null keys and labels other than 0 and 1 are dropped. Rows are
    deduplicated by key, keeping the highest label and the first text in byte order.
    """
    sampled_labels = (
        labels.select(
            col(key_col).alias("key"), col(label_col).cast("int").alias("label")
        )
        .filter(col("key").isNotNull() & col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("key"), "key")
        .limit(max_rows)
    )
    return (
        docs.select(col(key_col).alias("key"), col(text_col).alias("text"))
        .join(broadcast(sampled_labels), "key")
        .groupBy("key", "label")
        .agg(F.min(sanitise_text("text")).alias("text"))
        .select(xxhash64("key").alias("draw"), "text", "label")
    )
