"""Atomic, idempotent batch upserts on plain Parquet."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillcast.sources import filesystem
from tillcast.sources.warehouse import Warehouse

Combine = Callable[[DataFrame], DataFrame]

# Maps each partition to its directories: the latest snapshot, followed by the deltas appended since.
Layers = dict[str, list[str]]

_VERSION_FOLDER = re.compile(
    r"v(?P<number>\d{8})(?P<appended>-changes)?_(?P<batch>[\w.-]+)"
)
_PARTITION = "part"
_INDEX = "_current_layers.json"


def sum_by(keys: Sequence[str], **agg_overrides: Callable[[str], Column]) -> Combine:
    """Return a ``combine`` function that sums each non-key column by key, unless given another aggregate."""

    def combine(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(
            *(agg_overrides.get(name, F.sum)(name).alias(name) for name in value_cols)
        )

    return combine


class UpsertTable:
    """A versioned, single-writer Parquet table that supports batch upserts.

    A merge reads only the affected partitions and writes their new contents to a directory named
    ``v<version>_<batch_id>``. The version is committed once Spark writes its success marker, so the
    data and the record of the applied batch become visible atomically. The table consists of the
    latest version of each partition. Older versions are retained for active readers;
    :meth:`superseded_paths` lists them for a retention job. Each version stores an index of the current
    partition paths, so opening the table does not scan earlier versions.

    ``combine`` reduces the union of the existing rows and the changes to one row per key.
    ``partition`` is a non-null, low-cardinality integer expression that depends only on the key, such
    as a month.

    Increase ``layers`` to enable merge-on-read when small batches affect most partitions. A merge then
    writes only a delta, which readers combine with the latest snapshot. Once a partition reaches that many
    layers, the next merge compacts them. ``combine`` must give the same result in one pass as incrementally.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        combine: Combine = DataFrame.distinct,
        partition: Column | None = None,
        layers: int = 1,
    ) -> None:
        self._versions = warehouse.section(name)
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._partition = partition
        self._max_layers = layers
        self._folders = self._complete_versions()
        self._layers = self._current_layers()

    def applied_batches(self) -> list[str]:
        """Return the IDs of the applied batches in commit order."""
        return list(self._folders)

    def has_applied(self, batch_id: object) -> bool:
        return str(batch_id) in self._folders

    def superseded_paths(self) -> list[str]:
        """Return the partition paths that the current version no longer references."""
        all_layers = (
            layer
            for folder in self._folders.values()
            for layer in self._copies_in(folder).items()
        )
        return [
            self._versions.path(path)
            for partition, path in all_layers
            if path not in self._layers[partition]
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later merges."""
        return self._read(self._layers.keys())

    def read_touched(
        self, changes_df: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Read the partitions affected by ``changes_df``, keeping only rows that match on ``keys`` if given."""
        return self._read(
            self._touched_by(changes_df), changes_df.select(*keys) if keys else None
        )

    def merge(self, batch_id: object, changes_df: DataFrame) -> None:
        """Upsert ``changes_df`` unless ``batch_id`` has already been applied.

        A partitioned table evaluates ``changes_df`` twice, so it should be materialized or cached.
        """
        if self.has_applied(batch_id):
            return
        df = changes_df.select(*self._schema.names)
        affected_partitions = self._touched_by(changes_df)
        append = 0 < self._depth(affected_partitions) < self._max_layers
        if affected_partitions and not append:
            df = df.unionByName(self._scan(affected_partitions))
        self._add_version(batch_id, self._combine(df), append)

    def rewrite(self, batch_id: object, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` unless ``batch_id`` has already been applied."""
        if not self.has_applied(batch_id):
            self._add_version(batch_id, df, append=False)

    def _add_version(self, batch_id: object, df: DataFrame, append: bool) -> None:
        folder = (
            f"v{len(self._folders) + 1:08d}{'-changes' if append else ''}_{batch_id}"
        )
        if not _VERSION_FOLDER.fullmatch(folder):
            raise ValueError(
                f"A batch name may hold letters, digits, '_', '.' and '-': {batch_id!r}"
            )
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        if self._partition is None:
            self._versions.write(folder, typed_df)
        else:
            # Rebalance to avoid each task writing a small file to every partition.
            rebalanced_df = typed_df.withColumn(_PARTITION, self._partition).hint(
                "rebalance", _PARTITION
            )
            self._versions.write(folder, rebalanced_df, [_PARTITION])
        self._folders[str(batch_id)] = folder
        self._layers = self._after(self._layers, folder)
        filesystem.write_line(
            self._versions.spark, self._index_of(folder), json.dumps(self._layers)
        )

    def _touched_by(self, changes_df: DataFrame) -> set[str]:
        if self._partition is None or not self._layers:
            return set(self._layers)
        partition_values = changes_df.select(self._partition).distinct().collect()
        return self._layers.keys() & {
            f"{_PARTITION}={value}" for (value,) in partition_values
        }

    def _depth(self, partitions: Collection[str]) -> int:
        return max(
            (len(self._layers[partition]) for partition in partitions), default=0
        )

    def _scan(self, partitions: Collection[str]) -> DataFrame:
        paths = [
            self._versions.path(layer)
            for partition in partitions
            for layer in self._layers[partition]
        ]
        return self._versions.spark.read.schema(self._schema).parquet(*paths)

    def _read(
        self, partitions: Collection[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(partitions)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        return (self._combine(df) if self._depth(partitions) > 1 else df).select(
            *self._schema.names
        )

    def _complete_versions(self) -> dict[str, str]:
        """Map committed batch IDs to directories. Only the latest or a reused version number can be incomplete."""
        names = filesystem.list_names(self._versions.spark, self._versions.root)
        versions = list(filter(None, map(_VERSION_FOLDER.fullmatch, names)))
        version_counts = Counter(
            version["number"] for version in versions + versions[-1:]
        )
        return {
            version["batch"]: version[0]
            for version in versions
            if version_counts[version["number"]] == 1
            or self._versions.is_complete(version[0])
        }

    def _current_layers(self) -> Layers:
        """Load the latest valid index, then list the directories of newer versions whose index write did not finish."""
        indexed_layers, unindexed_folders = {}, []
        for folder in reversed(self._folders.values()):
            with suppress(json.JSONDecodeError):
                indexed_layers = json.loads(
                    filesystem.read_line(self._versions.spark, self._index_of(folder))
                    or ""
                )
                break
            unindexed_folders.append(folder)
        return reduce(self._after, reversed(unindexed_folders), indexed_layers)

    def _after(self, layers: Layers, folder: str) -> Layers:
        base_layers = layers if _VERSION_FOLDER.fullmatch(folder)["appended"] else {}
        return layers | {
            name: [*base_layers.get(name, ()), path]
            for name, path in self._copies_in(folder).items()
        }

    def _copies_in(self, folder: str) -> dict[str, str]:
        if self._partition is None:
            return {"all": folder}
        entries = filesystem.list_names(
            self._versions.spark, self._versions.path(folder)
        )
        return {
            name: f"{folder}/{name}"
            for name in entries
            if name.startswith(f"{_PARTITION}=")
        }

    def _index_of(self, folder: str) -> str:
        return self._versions.path(f"{folder}/{_INDEX}")
