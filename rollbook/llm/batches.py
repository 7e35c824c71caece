"""Running Python functions over texts in Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rollbook.llm.columns import text_or_empty


def sanitize_utf8(text: Column | str) -> Column:
    """Make text decodable in Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def map_batches(
    func: Callable[..., Iterable],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply ``func`` to each Arrow batch. It receives one iterator per column and must yield one result per row."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(func(*map(values_of, columns)), arrow_type)

    return F.arrow_udf(process_batch, data_type)(sanitize_utf8(text), *extra_cols)


def map_texts(
    func: Callable[..., Any],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply ``func`` to each row's text and extra column values."""
    return map_batches(
        lambda *columns: map(func, *columns), result_type, text, *extra_cols
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that every group fits in memory."""

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(key).applyInArrow(process_group, schema)


def share[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size together with its code, which a plain broadcast would not serialize."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def values_of(column: pa.Array) -> Iterator[Any]:
    """Lazily convert a column's values to Python objects."""
    return (value.as_py() for value in column)


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], min_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items up to a total of at least ``min_size``, for vectorization. The last may be smaller."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + size_fn(item)) >= min_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
