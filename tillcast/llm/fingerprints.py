"""Document fingerprinting with content-defined chunking (FastCDC; Xia et al., 2016).

A rolling gear hash of the last 16 bytes determines chunk boundaries, so an insertion only affects
nearby boundaries. Chunking is normalised: the boundary condition is stricter below the target size and
looser above it, which reduces the variance in chunk size. A fingerprint is the set of a text's chunks,
each packed into a long: 47 bits of its digest and 16 bits for its length in bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    lit,
    lpad,
    struct,
    transform,
    try_divide,
)

from tillcast.llm.columns import map_values, sanitise_text, with_struct_fields

_LENGTH_MASK = 0xFFFF
_DIGEST_MASK = 2**63 - 1 - _LENGTH_MASK
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)


def fingerprint(text_col: str, chunk_bytes: int = 32) -> Column:
    """Return the full text's sorted, distinct chunk digests as an array of longs; empty for null or empty text.

    Chunk sizes target ``chunk_bytes`` and range from a quarter to four times that, although the last
    chunk may be shorter. Identical texts have identical fingerprints.
    """
    return _compute_fingerprints([text_col], chunk_bytes)[0]


def containment(chunks: Column, other_chunks: Column) -> Column:
    """Return the fraction of ``chunks``, weighted by byte length, that also occurs in ``other_chunks``.

    The result is 1 if both fingerprints are empty, and 0 if only one is.
    """

    def total_bytes(digests: Column) -> Column:
        return aggregate(
            digests,
            lit(0).cast("long"),
            lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK),
        )

    ratio = try_divide(
        total_bytes(array_intersect(chunks, other_chunks)), total_bytes(chunks)
    )
    return coalesce(ratio, (F.size(other_chunks) == 0).cast("double"))


def to_hex(chunks: Column | str) -> Column:
    """Format a fingerprint as a string with 16 hexadecimal digits per chunk."""
    return array_join(transform(chunks, lambda chunk: lpad(F.hex(chunk), 16, "0")), "")


def compare_fingerprints(
    docs: DataFrame,
    other_cols: Mapping[str, str],
    text_col: str = "text",
    chunk_bytes: int = 32,
) -> DataFrame:
    """Fingerprint ``text_col`` as ``chunks``, and measure its containment in other text columns of the row.

    ``other_cols`` maps names to text columns. Each entry adds ``<name>_chunks`` and ``near_<name>``, the
    :func:`containment` of ``text_col`` in that column. Null text is treated as empty. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output.
    """
    text_cols = {"chunks": text_col} | {
        f"{name}_chunks": column for name, column in other_cols.items()
    }
    fingerprints = _compute_fingerprints(text_cols.values(), chunk_bytes)
    chunked_docs = with_struct_fields(
        docs, struct(*(fingerprints[i].alias(name) for i, name in enumerate(text_cols)))
    )
    containment_cols = {
        f"near_{name}": containment(col("chunks"), col(f"{name}_chunks"))
        for name in other_cols
    }
    return chunked_docs.withColumns(containment_cols)


def chunk_boundaries(data: bytes, target_size: int) -> list[int]:
    """Return the chunk boundary offsets of ``data``, including 0 and ``len(data)``."""
    # Vectorised form of the 16-bit rolling hash h = 2 h + gear[byte].
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    find_strict, find_loose = (
        (hashes < 2**16 // divisor).tobytes().find
        for divisor in (4 * target_size, target_size // 4)
    )
    boundaries = [0]
    start = 0
    size = len(data)
    min_size = target_size // 4
    max_size = 4 * target_size
    while start < size:
        start = (
            find_strict(1, start + min_size - 1, start + target_size) + 1
            or find_loose(1, start + target_size, start + max_size) + 1
            or min(start + max_size, size)
        )
        boundaries.append(start)
    return boundaries


def _compute_fingerprints(text_cols: Iterable[str], chunk_bytes: int) -> Column:
    """Return an array with one fingerprint per text column, using a single Python worker per task."""
    if not 8 <= chunk_bytes <= 8192:
        raise ValueError("The normal chunk size must lie between 8 and 8192 bytes")

    def hash_chunks(data: bytes) -> np.ndarray:
        boundaries = chunk_boundaries(data, chunk_bytes)
        digests = [
            xxhash.xxh3_64_intdigest(data[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        ]
        chunks = np.sort(
            np.array(digests, np.uint64).view(np.int64) & _DIGEST_MASK
            | np.diff(boundaries)
        )
        return np.delete(chunks, np.flatnonzero(chunks[1:] == chunks[:-1]))

    def chunk_texts(row: list[bytes]) -> list[np.ndarray]:
        return [hash_chunks(data) for data in row]

    return map_values(
        chunk_texts,
        "array<array<long>>",
        array(*(sanitise_text(column).cast("binary") for column in text_cols)),
    )
