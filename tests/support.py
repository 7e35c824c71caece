"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import csv
import io
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from rollbook.scaling.lookups import create_local_df
from rollbook.sources.tables import SCHEMAS, Tables
from rollbook.sql import build_statement
from tests.mail_by_hand import NOTICE_SCHEMA, parse_notices

csv.field_size_limit(10**7)


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> Path:
    """Write all input tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return folder


def load_tables_with_overrides(
    spark: SparkSession, folder: Path, **overrides: Sequence[tuple]
) -> Tables:
    """Load the tables in ``folder``, replacing the rows of those named in ``overrides``."""
    return Tables(
        spark,
        str(folder),
        {
            name: create_local_df(spark, overrides[name], SCHEMAS[name])
            for name in overrides
        },
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in their existing order, rounding floats so that summation order doesn't affect comparisons."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [
        tuple(round(value, 8) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def assert_same_rows(df: DataFrame, expected: pa.Table | Iterable[tuple]) -> None:
    """Assert that ``df`` has the expected rows, ignoring order but counting duplicates."""
    if isinstance(expected, pa.Table):
        assert df.columns == expected.column_names
        expected = collect_sorted_rows(expected)
    actual_counts = Counter(collect_sorted_rows(df))
    expected_counts = Counter(expected)
    assert (
        actual_counts == expected_counts
    ), f"surplus: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def jobs_of(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def fail(*_: object) -> None:
    """Raise ``OSError`` in place of a storage call to simulate an interrupted job."""
    raise OSError("stopped for the test")


@cache
def database(folder: Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view per input table and the reference parser's notices."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    notices = parse_notices(pq.read_table(folder / "mailbox.parquet").to_pylist())
    connection.register("parsed_notices", pa.Table.from_pylist(notices, NOTICE_SCHEMA))
    return connection


def run_sql(folder: Path, sql: str, *cte_names: str) -> pa.Table:
    """Run SQL against the tables in ``folder``, with the named statements available as CTEs."""
    ctes = ", ".join(f"{name} AS ({build_statement(name)})" for name in cte_names)
    return (
        database(folder)
        .sql(f"WITH {ctes} {sql}" if cte_names else sql)
        .to_arrow_table()
    )


def run_reference_sql(folder: Path, job_name: str) -> pa.Table:
    """Run a job's reference SQL statement against the tables in ``folder``."""
    return run_sql(folder, build_statement(job_name))


def save(path: Path, *records: list[str], encoding: str = "utf-8") -> str:
    """Write a CSV file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file).writerows(records)
    return str(path)


def read_csv(path: Path) -> list[list[str]]:
    """Read the header and records from a CSV file, or from a directory of part files that each repeat the header."""
    records: list[list[str]] = []
    for part_file in sorted(path.glob("part-*.csv")) if path.is_dir() else [path]:
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert not records or header == records[0]
        records += rows if records else [header, *rows]
    return records
