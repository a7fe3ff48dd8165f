"""Column helpers that the corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillcast import llm
from tillcast.functions.reuse import evaluate_once

# The package's code travels with the tasks, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(llm)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Python works on this much of an Arrow batch at a time, whatever the session's batch size.
SLICE_BYTES = 2**22


def sanitise_text(column: str) -> Column:
    """The column as valid UTF-8, with null as the empty text."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def word_count(column: str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return regexp_count(sanitise_text(column), lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unique_column_name(frame: DataFrame, name: str) -> str:
    """A name for a working column that no column of ``frame`` has."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of ``struct``, evaluated once, in place of any columns with their names."""
    name = unique_column_name(frame, "_fields")
    both = frame.select("*", evaluate_once(struct).alias(name))
    return (
        both.drop(*both.schema[name].dataType.names).select("*", f"{name}.*").drop(name)
    )


def unwrap_row(frame: DataFrame, row: str, *added: Column | str) -> DataFrame:
    """The caller's columns, carried in the struct ``row``, and ``added`` in place of their namesakes."""
    name = unique_column_name(frame.select(f"{row}.*"), "_added")
    return with_struct_fields(
        frame.select(f"{row}.*", F.struct(*added).alias(name)), col(name)
    ).drop(name)


def map_slices(
    function: Callable[[pa.Array], pa.Array], result_type: str, column: Column
) -> Column:
    """``function`` applied to Arrow slices of a text or array column that holds no null."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_slices(batch))

    run.__name__ = function.__name__
    return arrow_udf(run, result_type)(column)


def map_values(function: Callable, result_type: str, column: Column) -> Column:
    """Like :func:`map_slices`, for a ``function`` of one Python value."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(values: pa.Array) -> pa.Array:
        return pa.array([function(value) for value in values.to_pylist()], arrow_type)

    run.__name__ = function.__name__
    return map_slices(run, result_type, column)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of about ``SLICE_BYTES``. A larger value is never cut."""
    parts = np.cumsum(_byte_sizes(values), dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def _byte_sizes(values: pa.Array) -> np.ndarray:
    """The bytes of each text, list of numbers or list of texts."""
    if not pa.types.is_list(values.type):
        return pc.binary_length(values).to_numpy()
    if pa.types.is_primitive(values.type.value_type):
        return (
            values.type.value_type.byte_width * pc.list_value_length(values).to_numpy()
        )
    return np.bincount(
        pc.list_parent_indices(values).to_numpy(),
        _byte_sizes(values.flatten()),
        len(values),
    )
