"""Named Parquet tables under a common root directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.session import create_local_frame, new_work_folder, run_concurrently
from tillcast.sources import filesystem

COMPLETION_MARKER = "_SUCCESS"
_OWNER_PREFIX = "_tables_of_"

# Regardless of session config, a write must overwrite the whole table and create the success marker.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@dataclass(frozen=True)
class Warehouse:
    """A job's tables, each in a subdirectory of ``root``. Other contents of ``root`` are left untouched."""

    spark: SparkSession
    root: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> Warehouse:
        """Open the warehouse in ``output_dir``, or create one in the session's shared directory.

        Table names overlap between jobs, so the first job to use a directory owns it and others are rejected.
        """
        if not output_dir:
            return cls(spark, new_work_folder(spark, job_name))
        for name in filesystem.list_names(spark, output_dir):
            if (
                name.startswith(_OWNER_PREFIX)
                and (owner := name.removeprefix(_OWNER_PREFIX)) != job_name
            ):
                raise ValueError(
                    f"{output_dir} holds the tables of {owner}; give {job_name} a folder of its own"
                )
        filesystem.make_folder(spark, f"{output_dir}/{_OWNER_PREFIX}{job_name}")
        return cls(spark, output_dir)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def section(self, name: str) -> Warehouse:
        """Return a warehouse rooted at the subdirectory ``name``."""
        return Warehouse(self.spark, self.path(name))

    def is_complete(self, name: str) -> bool:
        """Return whether the table has a success marker."""
        return filesystem.exists(self.spark, f"{self.path(name)}/{COMPLETION_MARKER}")

    def complete_tables(self) -> list[str]:
        """Return the sorted names of all successfully written tables."""
        return list(
            filter(self.is_complete, filesystem.list_names(self.spark, self.root))
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Passing ``schema`` avoids a Spark job for schema inference."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to the table, overwriting any existing data."""
        writer = df.write.options(**_WRITE_OPTIONS)
        writer.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, *table) for table in tables.items())
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back to truncate the lineage."""
        self.write(name, df, partition_by)
        stored_df = self.read(name, df.schema)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the tables with :meth:`write_all` and read them back."""
        self.write_all(tables)
        return {name: self.read(name, df.schema) for name, df in tables.items()}

    def store_once(self, name: str, df: DataFrame) -> DataFrame:
        """Read the table if it was already written successfully; otherwise write it with :meth:`replace`."""
        return (
            self.read(name, df.schema)
            if self.is_complete(name)
            else self.replace(name, df)
        )

    def append_batch(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` as the partition for ``batch_id``, unless it was already written successfully."""
        partition = f"{name}/batch={batch_id}"
        if not self.is_complete(partition):
            self.write(partition, df)

    def read_batches(self, name: str, schema: str) -> DataFrame:
        """Read all batches appended to a table, dropping the ``batch`` partition column."""
        if not filesystem.exists(self.spark, self.path(name)):
            return create_local_frame(self.spark, [], schema)
        return self.read(name, schema).drop("batch")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to an intermediate table in the shared directory and read it back to avoid recomputation."""
    return Warehouse.for_job(df.sparkSession, "working", None).replace(name, df)
