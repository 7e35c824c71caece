"""Commit log that makes imports atomic, so an interrupted import never loses data.

An import stages its data in its own directory under ``imports``. It then adds a small manifest to ``_commits`` that
lists the directories making up each table. Readers use the latest manifest, so they see either all of an import or
none of it. Nothing is overwritten, and every earlier version remains readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import ConcurrentImportError, MissingInputError
from rollbook.scaling.lookups import create_local_df
from rollbook.storage import create_text_file, list_names, read_text

# Name of the single partition of a table that is always replaced in full.
WHOLE_TABLE_PARTITION = "/"


class TablePartition(NamedTuple):
    """A partition's data ``folders``, relative to the tables root, and a fingerprint of its source files."""

    folders: list[str]
    made_from: str | None = None


@dataclass(frozen=True)
class Snapshot:
    """The partitions of each imported table as of a commit, keyed by name (e.g. the course). Version 0 is empty."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: Mapping[str, Mapping[str, TablePartition]] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, root: str, version: int | None = None) -> Snapshot:
        """Load the given version of the tables under ``root``, defaulting to the latest."""
        commit_files = {
            int(name.partition(".")[0]): name
            for name in list_names(spark, f"{root}/_commits")
            if name[0] != "."
        }
        version = max(commit_files, default=0) if version is None else version
        if version == 0:
            return cls(spark, root)
        if version not in commit_files:
            raise MissingInputError(f"The tables in {root} have no version {version}.")
        manifest = json.loads(
            read_text(spark, f"{root}/_commits/{commit_files[version]}")
        )
        tables = {
            table: {name: TablePartition(*entry) for name, entry in entries.items()}
            for table, entries in manifest.items()
        }
        return cls(spark, root, version, tables)

    def parts(self, table: str) -> Mapping[str, TablePartition]:
        """Return a table's partitions, or an empty mapping if it was never imported."""
        return self.tables.get(table, {})

    def read(self, table: str, schema: str) -> DataFrame:
        """Read all partitions of a table in a single scan."""
        paths = [
            f"{self.root}/{folder}"
            for partition in self.parts(table).values()
            for folder in partition.folders
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )


class ImportTransaction:
    """Table changes on top of a ``base`` snapshot, invisible to readers until they are committed atomically."""

    def __init__(self, base: Snapshot):
        self.base = base
        self._folder = f"imports/{base.number + 1:08d}-{uuid.uuid4().hex[:12]}"
        self._changes: dict[tuple[str, str], TablePartition] = {}

    def stage(self, table: str, df: DataFrame, *partition_by: str) -> str:
        """Write a DataFrame to the table's staging directory and return that path, relative to the tables root."""
        df.write.partitionBy(*partition_by).parquet(
            f"{self.base.root}/{self._folder}/{table}"
        )
        return f"{self._folder}/{table}"

    def put(self, table: str, partition_name: str, partition: TablePartition) -> None:
        """Add a partition to a table, replacing any existing partition with the same name."""
        self._changes[table, partition_name] = partition

    def write(
        self, table: str, df: DataFrame, partition_name: str = WHOLE_TABLE_PARTITION
    ) -> None:
        """Stage a DataFrame and register it as one table partition."""
        self.put(table, partition_name, TablePartition([self.stage(table, df)]))

    def commit(self) -> Snapshot:
        """Commit all changes on top of the latest snapshot, failing if a concurrent import changed the same partitions."""
        spark, root = self.base.spark, self.base.root
        while self._changes:
            latest = Snapshot.of(spark, root)
            tables = {
                table: dict(partitions) for table, partitions in latest.tables.items()
            }
            for (table, partition_name), partition in self._changes.items():
                if latest.parts(table).get(partition_name) != self.base.parts(
                    table
                ).get(partition_name):
                    raise ConcurrentImportError(
                        f"Another import has changed {table} meanwhile. Run this one again."
                    )
                tables.setdefault(table, {})[partition_name] = partition
            if create_text_file(
                spark,
                f"{root}/_commits/{latest.number + 1:08d}.json",
                json.dumps(tables, sort_keys=True),
            ):
                return Snapshot(spark, root, latest.number + 1, tables)
        return self.base
