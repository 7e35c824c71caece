"""Helpers for column names, which can be full survey questions containing dots, backticks and double spaces."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

COLLISION_SUFFIX = "_y"


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append ``COLLISION_SUFFIX`` until the name differs from all existing names, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += COLLISION_SUFFIX
    return name


def to_column_names(headings: Iterable[str]) -> list[str]:
    """Convert headings to column names that are unique, ignoring case."""
    names: dict[str, str] = {}
    for heading in headings:
        name = make_unique_name(heading, names) if heading.lower() in names else heading
        names[name.lower()] = name
    return list(names.values())


def array_to_columns(array_col: str, column_types: Mapping[str, DataType]) -> Column:
    """Expand an array into columns with the given names and types. ``column_types`` must not be empty.

    A single struct cast sets all names and types, which is much faster to plan than one expression per column.
    """
    elements = ", ".join(
        f"{array_col}[{position}]" for position in range(len(column_types))
    )
    schema = StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )
    return F.inline(F.array(F.expr(f"struct({elements})").cast(schema)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
