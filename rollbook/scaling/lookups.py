"""Small-table helpers: the only place where rows are collected or broadcast, always guarded by a size check."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import starmap

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from rollbook.errors import LimitExceededError
from rollbook.operators.columns import quoted, union_by_name

MAX_LOOKUP_ROWS = 100_000
MAX_LOOKUP_BYTES = 32 * 2**20

_PROBE_ROWS = 2_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """Broadcast a DataFrame that is usually small, such as one row per course or tab, if it fits the size limits.

    Spark overestimates the size of aggregates and joins, and would shuffle a fact table on a low-cardinality
    key to join with them. A DataFrame within the limits is therefore computed once and broadcast.
    A larger one is returned unchanged and uses ordinary shuffle joins.

    At most ``MAX_LOOKUP_BYTES`` are collected. An initial probe fetches a limited number of rows, omitting any
    that exceed the per-row byte budget. If the probe is incomplete, the DataFrame is measured before collecting.
    """
    (probe_table,) = collect_small_frames([df], min(max_rows, _PROBE_ROWS))
    return _to_broadcast(df, probe_table, max_rows)


def broadcast_each_if_small(*dfs: DataFrame) -> list[DataFrame]:
    """Like ``broadcast_if_small`` for each DataFrame, but with a single shared probe."""
    return [
        _to_broadcast(df, table, MAX_LOOKUP_ROWS)
        for df, table in zip(dfs, collect_small_frames(dfs))
    ]


def collect_small_frames(
    dfs: Sequence[DataFrame], rows_per_df: int = _PROBE_ROWS
) -> list[pa.Table | None]:
    """Collect several DataFrames as Arrow tables in one action, returning ``None`` for any that may be incomplete.

    The DataFrames share a limit of ``rows_per_df * len(dfs)`` rows, and each row must fit the probe's byte budget.
    """

    def tag_rows(index: int, df: DataFrame) -> DataFrame:
        row = F.struct("*").cast(df.schema.toNullable())
        row_if_small = F.when(
            _estimate_row_bytes(df) <= MAX_LOOKUP_BYTES // _PROBE_ROWS, row
        )
        return df.select(
            F.lit(index).alias("frame"), row_if_small.alias(f"row_{index}")
        )

    row_limit = rows_per_df * len(dfs)
    probe = (
        union_by_name(starmap(tag_rows, enumerate(dfs))).limit(row_limit + 1).toArrow()
    )
    row_arrays = (
        probe[f"row_{i}"].filter(pc.equal(probe["frame"], i)).combine_chunks()
        for i in range(len(dfs))
    )
    return [
        (
            pa.table(rows.flatten(), df.columns)
            if len(probe) <= row_limit and not rows.null_count
            else None
        )
        for df, rows in zip(dfs, row_arrays)
    ]


def coalesce_if_small(*dfs: DataFrame) -> list[DataFrame]:
    """Collect each small DataFrame into one partition, so they join and aggregate without a shuffle or broadcast."""
    return [
        (
            df
            if table is None
            else df.sparkSession.createDataFrame(table, df.schema)
            .coalesce(1)
            .hint("merge")
        )
        for df, table in zip(dfs, collect_small_frames(dfs))
    ]


def _to_broadcast(
    df: DataFrame, probe_table: pa.Table | None, max_rows: int
) -> DataFrame:
    if probe_table is None and not is_small(df, max_rows, MAX_LOOKUP_BYTES):
        return df
    return F.broadcast(
        df.sparkSession.createDataFrame(
            df.toArrow() if probe_table is None else probe_table, df.schema
        )
    )


def is_small(
    df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS, max_bytes: int = MAX_LOOKUP_BYTES
) -> bool:
    """Check whether a DataFrame is within the row and byte limits, without collecting its rows to the driver."""
    sizes_df = df.select(_estimate_row_bytes(df).alias("size")).limit(max_rows + 1)
    row_count, total_bytes = sizes_df.agg(F.count("*"), F.sum("size")).first()
    return row_count <= max_rows and (total_bytes or 0) <= max_bytes


def _estimate_row_bytes(df: DataFrame) -> Column:
    return F.expr(
        " + ".join(
            _byte_size_sql(quoted(field.name), field.dataType) for field in df.schema
        )
    )


def _byte_size_sql(expr: str, dtype: DataType) -> str:
    """Build SQL that estimates a value's size in bytes: an 8-byte word plus any variable-length data."""
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _byte_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, ArrayType):
        return f"nvl(aggregate({expr}, 8L, (total, item) -> total + {_byte_size_sql('item', dtype.elementType)}), 8)"
    if isinstance(dtype, StringType | BinaryType | MapType):
        return f"8L + nvl(octet_length(string({expr})), 0)"
    return "8L"


def find_skewed_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys with more than ``max_rows`` rows, broadcast if small. Only the key columns are read."""
    return broadcast_if_small(
        df.groupBy(*keys).count().where(F.col("count") > max_rows).select(*keys)
    )


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_LOOKUP_ROWS
) -> list[Row]:
    """Collect rows needed to build a plan, such as column names. Raise rather than truncate above ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise LimitExceededError(f"There are more than {max_rows:,} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives Spark size statistics and avoids Python tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
