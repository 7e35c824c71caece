"""Shared infrastructure for streaming jobs: file sources, checkpointing and exactly-once table sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rollbook.plans.outputs import OutputDir, resolve_output_root
from rollbook.plans.records import Records, Source
from rollbook.scaling.lookups import collect_bounded, create_local_df
from rollbook.session import ROCKSDB_STATE_SETTINGS, session_settings
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sinks.snapshots import course_folder
from rollbook.storage import list_names, materialize, temporary_copy

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose ``folder`` holds its ``checkpoint`` and output ``table``. The two must stay in sync."""

    records: Records
    folder: str
    files_per_batch: int | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: Source,
        output_dir: OutputDir,
        name: str,
        files_per_batch: int | None = None,
    ) -> StreamJob:
        """Open the named job under the output directory.

        A single-course job gets its own folder, because its checkpoint marks files as processed even when
        they also contain other courses.
        """
        records = Records.open(spark, source)
        root = resolve_output_root(spark, output_dir)
        base_folder = (
            root if records.course is None else course_folder(root, records.course)
        )
        return cls(records, f"{base_folder}/{name}", files_per_batch)

    def arrivals(self, table: str) -> DataFrame:
        """Read an input table as a file stream, oldest files first."""
        return self.records.stream(table, self.files_per_batch)

    def append(self, stream: DataFrame) -> str:
        """Append the stream to a Parquet log and return the log's path."""
        log_path = f"{self.folder}/table"
        self._run(stream.writeStream.format("parquet").option("path", log_path))
        return log_path

    def table(self, schema: StructType, keys: Sequence[str]) -> KeyedTable:
        """Return the job's output table."""
        return KeyedTable(self.records.spark, f"{self.folder}/table", schema, keys)

    def upsert(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert the updated rows of a streaming aggregation and return the output table."""
        table = self.table(aggregated_df.schema, keys)
        # Idempotent: a batch replayed after a restart writes the same totals again.
        self._run(
            aggregated_df.writeStream.outputMode("update").foreachBatch(
                lambda df, _: table.replace(df)
            )
        )
        return table.read()

    def merge(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        combine: Transform,
        prepare: Transform = lambda batch: batch,
    ) -> DataFrame:
        """Apply ``prepare`` to each batch, merge it with the existing rows using ``combine``, and return the table."""
        table = self.table(
            combine(
                prepare(create_local_df(self.records.spark, [], stream.schema))
            ).schema,
            keys,
        )
        self.for_each_batch(
            stream,
            lambda batch, batch_id: table.merge(
                prepare(batch), combine, f"batch-{batch_id}"
            ),
        )
        return table.read()

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. It must be idempotent, as a restart can replay a batch.

        Materializing the batch executes its plan exactly once, so its state is committed regardless of what
        ``handler`` does. The handler's queries then run outside the streaming query, with adaptive query execution.
        """

        def process_batch(df: DataFrame, batch_id: int) -> None:
            with temporary_copy(self.records.spark, df) as batch:
                handler(batch, batch_id)

        self._run(stream.writeStream.foreachBatch(process_batch))

    def unseen(self, df: DataFrame, date_col: str, batch_id: int) -> DataFrame:
        """Deduplicate a batch within itself and against earlier batches, then log and return the new rows.

        ``dropDuplicates`` would keep every row ever seen in the state store and shuffle all duplicates of a row
        to one task. Here duplicates are removed before the shuffle, and the log is read only for the batch's dates.
        """
        seen_rows = self.logged(
            "seen", df.schema, date_col, df.select(date_col), batch_id
        )
        new_rows = materialize(df.distinct().subtract(seen_rows))
        self.log("seen", new_rows, date_col, batch_id)
        return new_rows

    def log(self, name: str, df: DataFrame, date_col: str, batch_id: int) -> None:
        """Log rows for later batches, partitioned by month and batch ID. A replay overwrites its own partitions."""
        log_df = df.withColumns(
            {"month": F.trunc(date_col, "month"), "batch": F.lit(batch_id)}
        )
        writer = log_df.hint("rebalance", "month").write.partitionBy("month", "batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.folder}/{name}"
        )

    def logged(
        self,
        name: str,
        schema: StructType,
        date_col: str,
        dates: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Read the rows that earlier batches logged for ``dates``, listing only the matching month partitions."""
        spark = self.records.spark
        log_path = f"{self.folder}/{name}"
        partitions = list_names(spark, log_path)
        days = (
            [day for (day,) in collect_bounded(dates.distinct(), "days in a batch")]
            if partitions
            else []
        )
        if not (
            months := {f"month={day.replace(day=1)}" for day in days}.intersection(
                partitions
            )
        ):
            return create_local_df(spark, [], schema)
        df = (
            spark.read.schema(schema)
            .option("basePath", log_path)
            .parquet(*(f"{log_path}/{month}" for month in months))
        )
        return df.where(
            (F.col("batch") < batch_id) & F.col(date_col).isin(days)
        ).select(schema.names)

    def _run(self, writer: DataStreamWriter) -> None:
        # A streaming query copies the session configuration when it starts.
        with session_settings(self.records.spark, ROCKSDB_STATE_SETTINGS):
            query = (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
