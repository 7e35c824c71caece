"""Jobs that ingest folders of sheets, mail and downloads into the input tables. No job overwrites existing files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.commits import ImportTransaction, Snapshot
from rollbook.errors import MissingInputError
from rollbook.operators.columns import union_by_name
from rollbook.operators.notices import parse_notices
from rollbook.plans.outputs import OutputDir, resolve_output_root
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.scaling.joins import get_shuffle_partitions, splittable_join
from rollbook.scaling.lookups import broadcast_if_small
from rollbook.session import run_concurrently
from rollbook.sinks.snapshots import append_rows
from rollbook.sources.catalogs import read_course_catalog, read_group_catalog
from rollbook.sources.files import list_files, read_contents
from rollbook.sources.sheets import (
    read_course_config,
    read_credential_sheets,
    read_routing_matrix,
)
from rollbook.sources.tables import DOWNLOAD_TEXTS_TABLE, SIGHTINGS_TABLE, Tables
from rollbook.storage import exists, list_names, materialize

# Maps each file or directory name in a sheets folder to its target table and reader.
_SHEETS = {
    "config.csv": ("course_config", read_course_config),
    "routing.csv": ("group_routing", read_routing_matrix),
    "groups.csv": ("group_catalog", read_group_catalog),
    "courses": ("course_catalog", read_course_catalog),
    "credentials": ("credential_rows", read_credential_sheets),
}


def import_sheets(
    spark: SparkSession, folder: str, tables_dir: OutputDir = None
) -> DataFrame:
    """Replace the table for each manually maintained sheet and platform catalog in a folder, and return row counts.

    The folder may contain any of ``config.csv``, ``routing.csv``, ``groups.csv``, ``courses`` and ``credentials``.
    All inputs are read first, then their tables are updated in a single atomic commit.
    """
    sheet_names = sorted(_SHEETS.keys() & list_names(spark, folder))
    if not sheet_names:
        raise MissingInputError(f"{folder} holds none of {', '.join(_SHEETS)}.")

    def read_sheet(name: str) -> tuple[str, DataFrame]:
        table, reader = _SHEETS[name]
        return table, materialize(reader(spark, f"{folder}/{name}"))

    tables = run_concurrently(
        spark, *(partial(read_sheet, name) for name in sheet_names)
    )
    transaction = ImportTransaction(
        Snapshot.of(spark, resolve_output_root(spark, tables_dir))
    )
    run_concurrently(
        spark, *(partial(transaction.write, name, df) for name, df in tables)
    )
    transaction.commit()
    return union_by_name(
        df.agg(F.lit(name).alias("table"), F.count("*").alias("rows"))
        for name, df in tables
    )


def import_mail(
    spark: SparkSession, folder: str, tables_dir: OutputDir = None
) -> DataFrame:
    """Append new MIME files at ``{folder}/{course}/{any name}`` to ``mailbox``, and return message totals per course.

    ``received_at`` is the file's modification time, and ``message_id`` is a hash of its folder and file names. Stored
    messages are not reread and are retained if their files are deleted. All messages are stored as unread, because
    runs track processed messages in their own ledger.
    """
    root = resolve_output_root(spark, tables_dir)
    files = list_files(spark, folder).withColumn(
        "message_id", F.xxhash64("folder_name", "file_name")
    )
    messages = _read_new_files(
        files, folder, f"{root}/mailbox.parquet", "message_id"
    ).selectExpr(
        "message_id",
        "folder_name AS course",
        "saved_at AS received_at",
        "false AS seen",
        "string(content) AS raw_message",
    )
    append_rows(messages, f"{root}/mailbox.parquet")
    return (
        Tables(spark, root)["mailbox"]
        .groupBy("course")
        .agg(F.count("*").alias("messages"))
    )


def import_downloads(
    spark: SparkSession, folder: str, tables_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Ingest the files at ``{folder}/{message_id}/{any name}`` as the next ``downloads`` listing, and return file counts.

    The downloader must save each manifest link under its notice's message ID, because links are too long for file names.
    Links are looked up in the ``mailbox`` table in ``tables_dir``. Files deleted from the folder remain in the table,
    but a file superseded by a new download is no longer associated with its link.

    Only new files are read, and their contents are appended. Each listing is written as a separate partition of the
    narrow sightings table, and committing that partition makes the appended contents visible.
    """
    snapshot = Snapshot.of(spark, tables_dir)
    tables = Tables(spark, tables_dir, version=snapshot.number)
    texts_path = f"{tables_dir}/{DOWNLOAD_TEXTS_TABLE}.parquet"
    known_files = materialize(tables.or_empty("downloads").drop("csv_text"))
    last_listing = max(map(int, snapshot.parts(SIGHTINGS_TABLE)), default=None)
    listing = (
        last_listing or known_files.agg(F.max(F.array_max("listings"))).first()[0] or 0
    ) + 1

    files = list_files(spark, folder).withColumn(
        "file_id", F.xxhash64("folder_name", "file_name", "saved_at")
    )
    files = materialize(
        files.join(
            known_files.selectExpr("file_id", "source_url", "true AS known"),
            "file_id",
            "left",
        )
    )
    current_files = materialize(_fill_source_urls(files, tables["mailbox"], rules))
    new_files = _read_new_files(
        current_files.where("known IS NULL"), folder, texts_path, "file_id"
    )
    columns = [
        "file_id",
        "source_url",
        "file_name",
        "saved_at",
        f"array({listing:d}) AS listings",
    ]
    append_rows(
        new_files.selectExpr(*columns, "string(content) AS csv_text"), texts_path
    )

    removed_files = known_files.join(
        current_files.select("file_id"), "file_id", "left_anti"
    )
    superseded_files = removed_files.join(
        current_files.select("source_url", "file_name").distinct(),
        ["source_url", "file_name"],
        "left_semi",
    )
    listing_entries = union_by_name(
        [
            current_files.selectExpr("file_id", "source_url", "true AS shown"),
            superseded_files.selectExpr("file_id", "false AS shown"),
        ]
    )
    transaction = ImportTransaction(snapshot)
    transaction.write(
        SIGHTINGS_TABLE,
        listing_entries.withColumn("listing", F.lit(listing)),
        str(listing),
    )
    transaction.commit()
    return current_files.agg(
        F.lit(listing), F.count("*"), F.count_if(F.isnull("known"))
    ).toDF("listing", "files", "new_files")


def _fill_source_urls(files: DataFrame, mailbox: DataFrame, rules: Rules) -> DataFrame:
    """Fill null ``source_url`` values from the mailbox, parsing only the notices for those files."""
    message_ids = (
        files.where("source_url IS NULL")
        .selectExpr("try_cast(folder_name AS bigint) AS message_id")
        .distinct()
    )
    notices = parse_notices(
        mailbox.join(broadcast_if_small(message_ids), "message_id", "left_semi"), rules
    )
    links = notices.selectExpr("string(message_id) AS folder_name", "link")
    files_with_links = splittable_join(files, links, ["folder_name"], "left")
    return files_with_links.withColumn(
        "source_url", F.coalesce("source_url", "link")
    ).drop("link")


def _read_new_files(
    files: DataFrame, folder: str, table_path: str, key_col: str
) -> DataFrame:
    """Read the ``content`` of files whose key is not yet in the append-only table, so that reruns are idempotent."""
    spark = files.sparkSession
    if exists(spark, table_path):
        files = files.join(
            spark.read.schema(f"{key_col} bigint").parquet(table_path),
            key_col,
            "left_anti",
        )
    return read_contents(
        files.repartition(get_shuffle_partitions(files), "path"), folder
    )
