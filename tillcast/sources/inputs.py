"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

from tillcast.sources import filesystem
from tillcast.sources.schemas import INPUT_SCHEMAS, check_schema


@dataclass(frozen=True)
class Inputs:
    """Read-only access to the tables in ``folder``, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        return filesystem.exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))

    def read_files(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of a table's :meth:`files`."""
        return (
            self.spark.read.schema(INPUT_SCHEMAS[table])
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def files(self, *tables: str) -> DataFrame:
        """List ``path``, ``modificationTime`` and ``length`` of the tables' data files without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load([self.path(table) for table in tables]).drop("content")

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A literal streaming source path must be a directory, but a glob can also match a single file.
        return reader.parquet(self.path("{" + table + "}"))

    def check(self, *tables: str) -> None:
        """Validate the stored schemas against the declared ones.

        Reading with a declared schema would otherwise silently fill a missing column with nulls.
        """
        for table in tables:
            actual_schema = self.spark.read.parquet(self.path(table)).schema
            check_schema(table, actual_schema, INPUT_SCHEMAS[table])

    def fingerprint(self, *tables: str) -> str:
        """Return a short metadata hash that changes when the tables' files are added, replaced or removed."""
        metadata_hash = bit_xor(xxhash64("path", "modificationTime", "length"))
        return self.files(*tables).agg(F.hex(zeroifnull(metadata_hash))).first()[0]
