"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollbook.scaling.lookups import create_local_df
from rollbook.sql import build_statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "🙂 É é x\x00",
    "a " * 30_000,
    "x" * 100_000,
]
PYTHON_NODE_PATTERN = "Python|Arrow|Pandas"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def prose(seed: object, length: int) -> list[str]:
    """Generate seeded random words in which n-grams rarely repeat."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("ghiklmnoprstu", k=rng.randint(2, 7)))
        for _ in range(length)
    ]


def tokenize_lowercase(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def values(df: DataFrame, column) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    table = df.select("doc_id", column).toArrow().sort_by("doc_id")
    return table.column(1).to_pylist()


def run_reference_sql(folder: Path, name: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB against the corpus in ``folder``."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "labels"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    return connection.sql(build_statement(name)).to_arrow_table()
