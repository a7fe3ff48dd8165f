"""Lossless reading and writing of UTF-8 CSV files with a header row."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

# Quotes are escaped by doubling, surrounding whitespace is preserved, and timestamps have microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory, encoding nulls as empty fields and empty strings as ``""``."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_ending: str | None = None,
    header: Sequence[str] | None = None,
    has_line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files with ``schema``, failing fast on a mismatched header or a malformed value.

    ``header`` lists the source names of the schema's leading columns, if they differ; the
    result then contains only those columns.

    An empty field is null and ``""`` is an empty string. By default each line is one record, so large
    files are splittable and a multiline record fails the job. Set ``has_line_breaks`` if quoted fields
    may contain line breaks; each file is then read by a single task. If ``line_ending`` is omitted, it is
    auto-detected, and matching line breaks inside fields are normalized to LF.
    """
    fields = [
        StructField(name, field.dataType)
        for name, field in zip(header or schema.names, schema)
    ]
    reader = spark.read.schema(StructType(fields)).options(
        **_CSV_OPTIONS,
        multiLine=has_line_breaks,
        enforceSchema=False,
        mode="FAILFAST",
        # Spark reads any field equal to this sentinel as null, even if quoted, so it must not occur in the data.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(path, lineSep=line_ending).toDF(*schema.names[: len(fields)])
