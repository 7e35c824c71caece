"""Window calculations over groups that may be too large for one task.

A window function processes each group in a single task. Here each group is first range-partitioned into
slices, which are consecutive ranges of its sort order. Windows run per slice, and state is carried
between slices in a summary table with one row per slice. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.scaling.lookups import find_skewed_keys
from rollbook.storage import materialize

SLICE_COLUMN = "_slice"
MAX_WINDOW_ROWS = 100_000

SortOrder = Sequence[Column | str]


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the rows into evenly sized slices and store the partition ID in ``SLICE_COLUMN``.

    The range bounds are sampled, so the result is materialized to ensure that downstream steps and
    retried tasks see the same slices.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def running_total(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row."""
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *keys,
            SLICE_COLUMN,
            F.coalesce(F.sum("_subtotal").over(preceding_slices), F.lit(0)).alias(
                "_offset"
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("_offset") + F.sum(value).over(running_window)
    return (
        sliced_df.join(offsets_df, [*keys, SLICE_COLUMN])
        .withColumn(output_column, total)
        .drop("_offset")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return running_total(
        assign_range_slices(df, keys, order_by), keys, order_by, F.lit(1), output_column
    ).drop(SLICE_COLUMN)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a ``previous`` struct with the ``order_by`` and ``value_columns`` values of the group's preceding row.

    ``order_by`` must be unique within a group. Only groups larger than ``max_window_rows`` incur the cost of slicing.
    """
    keys = list(keys)
    row = F.struct(*order_by, *value_columns)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    skewed_keys = find_skewed_keys(df, keys, max_window_rows)
    if skewed_keys.isEmpty():
        return df.withColumn("previous", F.lag(row).over(group_window))

    non_skewed_df = df.join(skewed_keys, keys, "left_anti").withColumn(
        "previous", F.lag(row).over(group_window)
    )
    sliced_df = assign_range_slices(df.join(skewed_keys, keys), keys, order_by)
    boundaries_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.max(row).alias("_last"))
        .select(
            *keys,
            SLICE_COLUMN,
            F.lag("_last")
            .over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
            .alias("_handed"),
        )
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    skewed_df = sliced_df.join(boundaries_df, [*keys, SLICE_COLUMN]).withColumn(
        "previous", F.coalesce(F.lag(row).over(slice_window), "_handed")
    )
    return non_skewed_df.unionByName(skewed_df.drop(SLICE_COLUMN, "_handed"))
