"""A Parquet table that supports keyed batch upserts with exactly-once semantics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.operators.columns import quoted
from rollbook.scaling.joins import splittable_join
from rollbook.scaling.lookups import create_local_df
from rollbook.storage import create_marker, list_names, materialize, read_partitioned

_IS_CURRENT_SQL = "revision = coalesce(_newest, revision)"
_MAX_PUSHDOWN_VALUES = 200


class _Commit(NamedTuple):
    revision: str
    extent: str
    batch: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each upsert appends a revision, and reads return the latest revision of each key.

    An upsert writes only the rows of the changed keys. It becomes visible once its commit marker exists in
    ``_commits``, so a job that fails midway leaves the table unchanged. At ``max_revisions`` the table is
    compacted into a full revision, and older revisions are no longer read. Concurrent writers are not
    supported, and keys must not be null.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    max_revisions: int = 16

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        live_revisions = self._live_revisions()
        if not live_revisions:
            return create_local_df(self.spark, [], self.schema)
        df = self._scan(live_revisions)
        if len(live_revisions) > 1:
            df = splittable_join(
                df, self._changed_keys(df, live_revisions), self.keys, "left"
            ).where(_IS_CURRENT_SQL)
        return self._own_columns(df)

    def resolved(self, condition: Column) -> DataFrame:
        """Return the current rows matching ``condition``, materialized for reuse if revisions have to be merged."""
        df = self.read().where(condition)
        return materialize(df) if len(self._live_revisions()) > 1 else df

    def replace(self, df: DataFrame, batch: str = "") -> None:
        """Upsert ``df``, replacing all existing rows that have the same keys."""
        revision_count = len(self._live_revisions()) + 1
        self._commit(df, "full" if revision_count == 1 else "changes", batch)
        if revision_count >= self.max_revisions:
            self._commit(self.read(), "full", "")

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], batch: str = ""
    ) -> None:
        """Union ``df`` with the existing rows for its keys, apply ``combine``, and upsert the result.

        A named batch that has already been committed is skipped.
        """
        if batch in self.batches():
            return
        live_revisions = self._live_revisions()
        self.replace(
            combine(
                df.unionByName(self._stored_rows_of(df, live_revisions))
                if live_revisions
                else df
            ),
            batch,
        )

    def batches(self) -> set[str]:
        """Return the names of the committed batches."""
        return {commit.batch for commit in self._commits()} - {""}

    def _commit(self, df: DataFrame, extent: str, batch: str) -> None:
        # The random suffix keeps readers from picking up orphaned files from a failed attempt at the same revision.
        commit = _Commit(
            f"{len(self._commits()):08d}-{uuid.uuid4().hex[:8]}", extent, batch
        )
        df = self._own_columns(df).withColumn("revision", F.lit(commit.revision))
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        df.write.mode("append").partitionBy(*self.partition_by, "revision").parquet(
            self.folder
        )
        create_marker(self.spark, f"{self.folder}/_commits/{'_'.join(commit)}")

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*name.split("_", 2))
            for name in list_names(self.spark, f"{self.folder}/_commits")
        ]

    def _live_revisions(self) -> list[str]:
        commits = self._commits()
        last_full_revision = max(
            (commit.revision for commit in commits if commit.extent == "full"),
            default="",
        )
        return [
            commit.revision
            for commit in commits
            if commit.revision >= last_full_revision
        ]

    def _stored_rows_of(self, batch: DataFrame, live_revisions: list[str]) -> DataFrame:
        """Return the current rows for the keys in ``batch``.

        A batch usually has few distinct values in the first key column, such as the active courses. Pushing
        them down as a filter lets the scan skip the rest of the table.
        """
        df = self._scan(live_revisions)
        first_key_values = (
            batch.select(self.keys[0]).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
        )
        if len(first_key_values) <= _MAX_PUSHDOWN_VALUES:
            df = df.where(
                F.col(self.keys[0]).isin([value for (value,) in first_key_values])
            )
        keys_df = (
            batch.select(*self.keys)
            .distinct()
            .join(self._changed_keys(df, live_revisions), list(self.keys), "left")
        )
        return self._own_columns(
            splittable_join(df, keys_df, self.keys).where(_IS_CURRENT_SQL)
        )

    def _scan(self, revisions: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("revision", StringType())])
        return read_partitioned(
            self.spark, self.folder, schema, self.partition_by
        ).where(F.col("revision").isin(revisions))

    def _changed_keys(self, df: DataFrame, revisions: list[str]) -> DataFrame:
        return (
            df.where(F.col("revision") > revisions[0])
            .groupBy(*self.keys)
            .agg(F.max("revision").alias("_newest"))
        )

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.select(*map(quoted, self.schema.names))
