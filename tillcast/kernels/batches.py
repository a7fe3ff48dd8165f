"""Runs a NumPy kernel over the series in each Arrow batch of a Spark task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillcast import kernels

Fields = dict[str, np.ndarray]

_MIN_PADDED_WIDTH = 64
_VALUES_PER_CALL = 10_000 * _MIN_PADDED_WIDTH
_REUSED_BYTES = 32_000_000


def apply_kernel(
    kernel: Callable[..., Fields], schema: str, *columns: Column | str
) -> Column:
    """A struct column with the result of ``kernel(values, lengths, *others)`` for each row.

    The first column holds the series; where it is null, so is the result. Array columns reach the
    kernel as matrices padded with zeros, one row each. The kernel returns a vector or a matrix of
    doubles per field of ``schema``. NaN means null in a vector and an absent entry in a matrix.
    """
    result_type = to_arrow_type(StructType.fromDDL(schema))
    names = [field.name for field in result_type]

    def run(series: pa.Array, *others: pa.Array) -> pa.Array:
        # Once it has freed a block this large, glibc reuses working arrays instead of mapping each anew.
        np.empty(_REUSED_BYTES, dtype=np.uint8)
        lengths = series.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        results = [pa.nulls(1, result_type)]
        source = np.zeros(len(series), dtype=np.int64)
        for rows, width in _bucket_by_length(lengths):
            arguments = [_to_numpy(column.take(rows)) for column in others]
            with np.errstate(all="ignore"):
                # Small buffers stop NumPy from copying broadcast operands; the block restores the size.
                np.setbufsize(256)
                fields = kernel(
                    _to_numpy(series.take(rows), width), lengths[rows], *arguments
                )
            source[rows] = sum(map(len, results)) + np.arange(len(rows))
            results.append(
                pa.StructArray.from_arrays([_to_arrow(fields[n]) for n in names], names)
            )
        return pa.concat_arrays(results).take(source)

    # The kernels travel with the task, so this package need not be installed on the executors.
    cloudpickle.register_pickle_by_value(kernels)
    run.__name__ = kernel.__name__
    return arrow_udf(run, schema)(*columns)


def _bucket_by_length(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Rows that share a padded width.

    The width depends on a row's own length alone. One very long series therefore does not inflate
    the others, and a search takes the same steps whichever rows share its batch.
    """
    widths = 2 ** np.ceil(np.log2(np.maximum(lengths, _MIN_PADDED_WIDTH))).astype(
        np.int64
    )
    for width in np.unique(widths[lengths > 0]):
        rows = np.flatnonzero((widths == width) & (lengths > 0))
        for group in np.array_split(
            rows, math.ceil(len(rows) * width / _VALUES_PER_CALL)
        ):
            yield group, int(width)


def _to_numpy(column: pa.Array, width: int = 0) -> np.ndarray:
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    lengths = column.value_lengths().to_numpy()
    present = np.arange(max(width, lengths.max())) < lengths[:, None]
    matrix = np.zeros(present.shape)
    matrix[present] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _to_arrow(values: np.ndarray) -> pa.Array:
    present = ~np.isnan(values)
    if values.ndim == 1:
        return pa.array(values, mask=~present)
    offsets = np.concatenate([[0], present.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values[present])
