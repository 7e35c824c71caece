"""Schemas and readers for the twelve input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.commits import Snapshot
from rollbook.errors import MissingColumnError
from rollbook.operators.columns import union_by_name
from rollbook.operators.further import EXTRA_CELLS_COLUMN, EXTRA_CELLS_TYPE
from rollbook.scaling.lookups import create_local_df
from rollbook.session import run_concurrently
from rollbook.storage import exists, read_parquet_columns

SCHEMAS = {
    "course_config": (
        "row_no bigint, course_name string, answers_url string, attendance_url string, "
        "progress_url string, master_url string, credential_url string"
    ),
    "course_catalog": "page_no bigint, courses array<struct<name: string, slug: string>>",
    "workbook_tabs": "tab_id bigint, workbook_url string, tab_no int, title string, headings array<string>",
    "group_catalog": "href string, row_text string",
    "group_routing": "row_no bigint, group_name string, cells array<struct<course: string, cell: string>>",
    "progress_rows": (
        "course string, file_name string, saved_at timestamp_ntz, first_name string, last_name string, "
        "email string, company string, pct_completed string, last_sign_in string, started_at string"
    ),
    "roster_rows": (
        "course string, file_name string, saved_at timestamp_ntz, headings array<string>, "
        "email string, first_name string, last_name string"
    ),
    "checkins": (
        "tab_id bigint, first_name string, last_name string, email string, submitted_at string, "
        "loaded_at timestamp_ntz"
    ),
    "survey_rows": (
        "row_id bigint, tab_id bigint, email string, first_name string, last_name string, "
        "submitted_at string, token string, answers array<string>, loaded_at timestamp_ntz"
    ),
    "credential_rows": "sheet_url string, email string, credential_status string, notes string",
    "mailbox": "message_id bigint, course string, received_at timestamp_ntz, seen boolean, raw_message string",
    "downloads": (
        "file_id bigint, source_url string, file_name string, saved_at timestamp_ntz, "
        "listings array<int>, csv_text string"
    ),
}

# Maps each column name to its heading in a progress export.
PROGRESS_HEADINGS = {
    "email": "Email",
    "first_name": "First Name",
    "last_name": "Last Name",
    "company": "Company",
    "pct_completed": "% Completed",
    "last_sign_in": "Last Sign In",
    "started_at": "Started At",
}

# Imported downloads are normalized into two tables: each file's text, stored once, and its status per listing.
DOWNLOAD_TEXTS_TABLE = "download_texts"
SIGHTINGS_TABLE = "download_sightings"

_SIGHTINGS_SCHEMA = "listing int, file_id bigint, source_url string, shown boolean"
_COURSE_PARTITIONED_TABLES = ("progress_rows", "roster_rows")


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnError`` listing the missing required columns."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{source} lacks the column(s) {', '.join(map(repr, missing))}."
        )
    return df


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files of any age. By default, Spark ignores files over a week older than the newest one."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


@dataclass(frozen=True)
class Tables:
    """Provides the input tables from a folder, with optional DataFrame overrides in ``given``.

    Each table combines the base data in ``{folder}/{name}.parquet`` with the imports committed up to ``version``
    (the latest by default). Imported sheets and tabs replace the base table, imported courses replace those
    courses' rows, and imported downloads are appended.
    """

    spark: SparkSession
    folder: str | None = None
    given: Mapping[str, DataFrame] = field(default_factory=dict)
    version: int | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.given[name]
            if name in self.given
            else self._read(name, with_further=False)
        )

    def or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it does not exist yet."""
        if (
            name in self.given
            or _is_imported(name, self._version(name))
            or exists(self.spark, self._path(name))
        ):
            return self[name]
        return create_local_df(self.spark, [], SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream. An override in ``given`` must already be a streaming DataFrame."""
        if name in self.given:
            return self.given[name]
        # Use a glob pattern so that the path can be either a single file or a folder.
        names = f"{name},{DOWNLOAD_TEXTS_TABLE}" if name == "downloads" else name
        return read_parquet_stream(
            self.spark, self._path(f"{{{names}}}"), SCHEMAS[name], files_per_batch
        )

    def using(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the specified tables overridden."""
        return replace(self, given={**self.given, **overrides})

    def checked(self, *names: str) -> Tables:
        """Read the named tables from one snapshot, including extra columns, and fail if a declared column is missing.

        Jobs that publish output call this first.
        """
        pinned = replace(
            self,
            version=self.folder
            and Snapshot.of(self.spark, self.folder, self.version).number,
        )

        def read_and_validate(name: str) -> DataFrame:
            df = (
                self.given[name]
                if name in self.given
                else pinned._read(name, with_further=True)
            )
            return require_columns(df, _declared_columns(name), name)

        return pinned.using(
            **dict(
                zip(
                    names,
                    run_concurrently(
                        self.spark,
                        *(partial(read_and_validate, name) for name in names),
                    ),
                )
            )
        )

    def _read(self, name: str, with_further: bool) -> DataFrame:
        path = self._path(name)
        snapshot = self._version(name)

        def read_base_table() -> DataFrame:
            # Schema inference triggers a Spark job, so skip it when the table has exactly the declared columns.
            if with_further and set(read_parquet_columns(self.spark, path)) != set(
                _declared_columns(name)
            ):
                return self.spark.read.parquet(path)
            return self.spark.read.schema(SCHEMAS[name]).parquet(path)

        if not _is_imported(name, snapshot):
            return read_base_table()
        if name not in (*_COURSE_PARTITIONED_TABLES, "downloads"):
            return snapshot.read(name, SCHEMAS[name])
        base_dfs = [read_base_table()] if exists(self.spark, path) else []
        if name == "downloads":
            texts_df = self.spark.read.schema(SCHEMAS[name]).parquet(
                self._path(DOWNLOAD_TEXTS_TABLE)
            )
            return _join_sightings(
                texts_df, base_dfs, snapshot.read(SIGHTINGS_TABLE, _SIGHTINGS_SCHEMA)
            )
        imported_df = snapshot.read(
            name,
            (
                f"{SCHEMAS[name]}, {EXTRA_CELLS_COLUMN} {EXTRA_CELLS_TYPE}"
                if with_further
                else SCHEMAS[name]
            ),
        )
        return union_by_name(
            [
                imported_df,
                *(
                    df.where(~F.col("course").isin(*snapshot.parts(name)))
                    for df in base_dfs
                ),
            ]
        )

    def _version(self, name: str) -> Snapshot:
        return Snapshot.of(self.spark, self._folder(name), self.version)

    def _path(self, name: str) -> str:
        return f"{self._folder(name)}/{name}.parquet"

    def _folder(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(
                f"The table {name} was not given, and there is no folder to read it from."
            )
        return self.folder


def _declared_columns(name: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[name]).names


def _is_imported(name: str, snapshot: Snapshot) -> bool:
    """Return whether the snapshot contains an import of this table.

    One import covers both course-partitioned tables, even if the course folders contain files for only one.
    """
    table_names = (
        _COURSE_PARTITIONED_TABLES
        if name in _COURSE_PARTITIONED_TABLES
        else [SIGHTINGS_TABLE if name == "downloads" else name]
    )
    return not snapshot.tables.keys().isdisjoint(table_names)


def _join_sightings(
    texts_df: DataFrame, base_dfs: list[DataFrame], sightings_df: DataFrame
) -> DataFrame:
    """Return downloads with all their listings and latest URL, excluding imported texts that have no sighting."""
    file_listings_df = sightings_df.groupBy("file_id").agg(
        F.expr("collect_list(if(shown, listing, NULL)) AS seen_in"),
        F.max_by("source_url", "listing").alias("link"),
    )
    updated_columns = {
        "source_url": F.expr("if(seen_in IS NULL, source_url, link)"),
        "listings": F.expr("coalesce(sort_array(listings || seen_in), listings)"),
    }
    imported_df = texts_df.withColumn("listings", F.array().cast("array<int>")).join(
        file_listings_df, "file_id"
    )
    files_df = union_by_name(
        [
            imported_df,
            *(df.join(file_listings_df, "file_id", "left") for df in base_dfs),
        ]
    )
    return files_df.withColumns(updated_columns).drop("seen_in", "link")
