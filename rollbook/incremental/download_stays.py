"""Tracking successive listings of the download folder so that each file is imported once, when it appears."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.downloads import (
    export_records,
    finished_downloads,
    unreadable_files,
)
from rollbook.plans.outputs import OutputDir, resolve_output_root
from rollbook.plans.records import Records, Source
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.scaling.lookups import collect_bounded, broadcast_if_small
from rollbook.session import run_concurrently
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sinks.snapshots import overwrite_table
from rollbook.sources.csv_files import parse_csv_texts, scan_csv_files
from rollbook.sources.files import list_files
from rollbook.storage import materialize

_SCHEMA = "file_name string, first_listing int, last_listing int, records bigint, emails bigint"
_PRESENCE_INTERVAL_KEYS = ["file_name", "first_listing"]


def download_folder_sync(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    listings_per_run: int = 100,
) -> DataFrame:
    """Ingest the listings after the last committed one and return the presence intervals of each file name.

    A presence interval is a range of consecutive listings that contain a completed download with that name. Its
    records are imported once, as of its first listing. If downloads in a listing share a name, the latest is used.
    """
    records = Records.open(spark, source)
    log = _PresenceIntervalLog(spark, resolve_output_root(spark, output_dir))
    downloads = finished_downloads(records.table("downloads"), records.rules)
    is_new = (
        F.col("listing").isNotNull()
        if log.last_listing is None
        else F.col("listing") > log.last_listing
    )
    listed_files = materialize(
        _get_latest_file_per_listing(
            downloads.withColumn("listing", F.explode("listings")).where(is_new),
            "file_id",
        )
    )

    def parse_files(new_files: DataFrame) -> DataFrame:
        texts = downloads.select("file_id", "csv_text").join(
            broadcast_if_small(
                new_files.select(*_PRESENCE_INTERVAL_KEYS, "file.file_id")
            ),
            "file_id",
        )
        return parse_csv_texts(texts.drop("file_id"))

    listing_ranges = listed_files.groupBy(
        F.floor(F.col("listing") / listings_per_run)
    ).agg(F.min("listing"), F.max("listing"))
    for _, first, last in sorted(collect_bounded(listing_ranges, "runs")):
        log.take_in(
            listed_files.where(F.col("listing").between(first, last)),
            first,
            last,
            parse_files,
        )
    return log.stays.read()


def sync_folder(
    spark: SparkSession,
    folder: str,
    output_dir: OutputDir,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Like ``download_folder_sync``, but use the current contents of a filesystem folder as the next listing."""
    log = _PresenceIntervalLog(spark, resolve_output_root(spark, output_dir))
    listing = (log.last_listing or 0) + 1
    files = finished_downloads(list_files(spark, folder), rules).withColumn(
        "listing", F.lit(listing)
    )

    def parse_files(new_files: DataFrame) -> DataFrame:
        return scan_csv_files(
            new_files.select(*_PRESENCE_INTERVAL_KEYS, "file.path", "file.file_size"),
            folder,
        ).drop("path", "file_size")

    log.take_in(
        _get_latest_file_per_listing(files, "path", "file_size"),
        listing,
        listing,
        parse_files,
    )
    return log.stays.read()


def _get_latest_file_per_listing(files: DataFrame, *id_columns: str) -> DataFrame:
    return files.groupBy("file_name", "listing").agg(
        F.max(F.struct("saved_at", *id_columns)).alias("file")
    )


class _PresenceIntervalLog:
    """Stores presence intervals and each run's records and rejects. Committing the intervals completes a run."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.stays = KeyedTable(
            spark,
            f"{root}/download_stays",
            StructType.fromDDL(_SCHEMA),
            _PRESENCE_INTERVAL_KEYS,
        )

    @property
    def last_listing(self) -> int | None:
        return max(map(int, self.stays.batches()), default=None)

    def take_in(
        self,
        listed_files: DataFrame,
        first: int,
        last: int,
        parse_files: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Extend or open intervals for the listings ``first`` to ``last``. A retry overwrites any partial output."""
        file_window = Window.partitionBy("file_name").orderBy("listing")
        island_id = F.col("listing").cast("bigint") - F.row_number().over(file_window)
        open_intervals = self.stays.read().where(F.col("last_listing") == first - 1)
        intervals = materialize(
            listed_files.withColumn("spell", island_id)
            .groupBy("file_name", "spell")
            .agg(F.min("listing"), F.max("listing"), F.min_by("file", "listing"))
            .toDF("file_name", "spell", "start", "last_listing", "file")
            .join(
                open_intervals.drop("last_listing").withColumn("start", F.lit(first)),
                ["file_name", "start"],
                "left",
            )
        )
        new_files = intervals.where("first_listing IS NULL").withColumn(
            "first_listing", F.col("start")
        )
        parsed = materialize(parse_files(new_files))
        records = export_records(parsed).drop("fault")
        rejects = unreadable_files(parsed.where("record_no = 0")).select(
            *_PRESENCE_INTERVAL_KEYS, "reason"
        )
        run_concurrently(
            parsed.sparkSession,
            lambda: overwrite_table(
                records, f"{self.root}/download_records/run={first}"
            ),
            lambda: overwrite_table(
                rejects, f"{self.root}/rejected_arrivals/run={first}"
            ),
        )
        counts = records.groupBy(_PRESENCE_INTERVAL_KEYS).agg(
            F.count("*").alias("records"), F.count_distinct("email").alias("emails")
        )
        new_intervals = (
            new_files.drop("records", "emails")
            .join(counts, _PRESENCE_INTERVAL_KEYS, "left")
            .fillna(0)
        )
        self.stays.replace(
            intervals.where("first_listing IS NOT NULL").unionByName(new_intervals),
            str(last),
        )
