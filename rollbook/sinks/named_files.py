"""Write and copy many text files with exact file names, in parallel on the executors.

Partners expect ``North Campus Progress Report.csv`` in a folder that also contains their own files.
``partitionBy`` cannot set file names, writes nothing for an empty group, and commits its folders sequentially
on a single machine. Here each task streams its files to a staging folder and moves them into place, so
readers never see a partial file and task retries are idempotent.

A file too large to sort in one task is first range-partitioned and written as part files. File systems that support
concatenation, such as HDFS, then merge the parts without copying data. Otherwise, one task per file concatenates them.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.columns import union_by_name
from rollbook.scaling.joins import get_shuffle_partitions
from rollbook.scaling.lookups import broadcast_if_small
from rollbook.storage import (
    can_concat,
    concat_files,
    materialize,
    qualify_path,
    temporary_folder,
)
from rollbook.task_files import STAGING_FOLDER, Folder

MAX_TASK_ROWS = 100_000
MAX_NAME_BYTES = 255

_RECEIPTS_PER_BATCH = 1_000
_LINE_AS_BYTES_SQL = "binary(line || '\\n') AS line"
# Matches characters that allow path traversal or make a name invalid, and percent signs that look like their escapes.
_UNSAFE_CHARACTER_PATTERN = (
    rf"[\x00/\\]|\A(?=(?:\.\.?|{STAGING_FOLDER})\z).|%(?=00|2F|5C|2E|5F|25)"
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def escape_file_name(name: Column | str) -> Column:
    """Convert user-entered text to a safe file or folder name, leaving valid names unchanged.

    Path separators are percent-encoded, as is the first character of ``.`` and ``..``. A name longer than
    ``MAX_NAME_BYTES`` is shortened to a prefix, a hash and a suffix. Distinct names remain distinct.
    """
    delimited = F.regexp_replace(name, _UNSAFE_CHARACTER_PATTERN, "/")
    escapes = F.transform(
        F.regexp_extract_all(name, F.lit(_UNSAFE_CHARACTER_PATTERN), 0),
        lambda character: F.format_string("%%%02X", F.ascii(character)),
    )
    encoded = F.array_join(
        F.zip_with(
            F.split(delimited, "/"),
            escapes,
            lambda text, code: F.concat_ws("", text, code),
        ),
        "",
    )
    shortened = F.concat_ws(
        "~", F.left(encoded, F.lit(25)), F.md5(name), F.right(encoded, F.lit(25))
    )
    return F.when(F.octet_length(encoded) <= MAX_NAME_BYTES, encoded).otherwise(
        shortened
    )


def write_named_files(
    files_df: DataFrame,
    lines_df: DataFrame,
    root: str,
    order_by: Sequence[str] = (),
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Write or overwrite one file per path under ``root``, and return a write receipt for each.

    ``files_df`` has one row per file: its relative ``path``, its ``header`` and its ``records`` count.
    ``lines_df`` has one row per record: ``path``, ``line`` and the ``order_by`` columns. A receipt contains ``path``,
    the number of ``records`` written, and the number of presorted part files (``slices``) that were concatenated.
    """
    spark = files_df.sparkSession
    num_partitions = get_shuffle_partitions(lines_df)
    root = qualify_path(spark, root)
    order_by = ["path", "records", *order_by, "line"]
    large_files_df = broadcast_if_small(
        files_df.where(F.col("records") > max_task_rows).select("path")
    )
    # Headers have a record count of 0, so they sort first.
    headers_df = files_df.selectExpr("path", "header AS line", "0L AS records")
    all_lines_df = headers_df.unionByName(
        lines_df.withColumn("records", F.lit(1)), allowMissingColumns=True
    )
    pending_df = all_lines_df.selectExpr(
        "*", "int(NULL) AS slice", "string(NULL) AS part"
    )
    concat_receipt_dfs = []

    with temporary_folder(spark, f"{root}/{STAGING_FOLDER}") as parts_folder:
        if not large_files_df.isEmpty():
            # Salt to spread duplicate lines across partitions. Materialize first so that retries get the same salts.
            parts_df = materialize(
                materialize(all_lines_df.join(large_files_df, "path"))
                .repartitionByRange(num_partitions, *order_by, F.rand(0))
                .sortWithinPartitions(order_by)
                .selectExpr("path", _LINE_AS_BYTES_SQL, "records")
                .mapInArrow(
                    partial(_write_parts, parts_folder),
                    "path string, part string, records bigint",
                )
                .withColumn("slice", F.spark_partition_id())
            )
            pending_df = pending_df.join(large_files_df, "path", "left_anti")
            if can_concat(spark, root):
                concat_receipt_dfs.append(
                    _concat_parts_in_store(parts_df, parts_folder, root)
                )
            else:
                pending_df = pending_df.unionByName(parts_df, allowMissingColumns=True)
        receipts_df = materialize(
            pending_df.repartition(num_partitions, "path")
            .sortWithinPartitions("path", "slice", *order_by)
            .selectExpr("path", _LINE_AS_BYTES_SQL, "part", "records")
            .mapInArrow(
                partial(_write_files, root, parts_folder),
                "path string, records bigint, slices bigint",
            )
        )
    return union_by_name([receipts_df, *concat_receipt_dfs])


def write_files_from_chunks(
    file_chunks_df: DataFrame, lines_df: DataFrame, root: str
) -> DataFrame:
    """Like ``write_named_files``, but for files that share records, such as the snapshots of a growing tab.

    ``lines_df`` has one row per record: its chunk ID (``piece``) and its ``line``. ``file_chunks_df`` has one row
    per file and chunk, with the file's ``path`` and ``header``. Each record is shuffled only once, regardless of
    how many files contain it. Record order is not guaranteed.
    """
    spark = file_chunks_df.sparkSession
    file_chunks_df = materialize(file_chunks_df)
    root = qualify_path(spark, root)
    with temporary_folder(spark, f"{root}/{STAGING_FOLDER}") as parts_folder:
        parts_df = materialize(
            lines_df.hint("rebalance", "piece")
            .sortWithinPartitions("piece")
            .selectExpr("piece AS path", _LINE_AS_BYTES_SQL, "1L AS records")
            .mapInArrow(
                partial(_write_parts, parts_folder),
                "path string, part string, records bigint",
            )
            .withColumnRenamed("path", "piece")
        )
        headers_df = file_chunks_df.selectExpr(
            "path", "header AS line", "0L AS records"
        ).distinct()
        return materialize(
            union_by_name(
                [headers_df, file_chunks_df.drop("header").join(parts_df, "piece")]
            )
            .repartition(get_shuffle_partitions(file_chunks_df), "path")
            .sortWithinPartitions("path", "piece", "part")
            .selectExpr("path", _LINE_AS_BYTES_SQL, "part", "records")
            .mapInArrow(
                partial(_write_files, root, parts_folder),
                "path string, records bigint, slices bigint",
            )
        )


def copy_named_files(df: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Copy each file from its ``path`` to its ``target_path``, and return the input rows once all copies finish.

    Within one file system, tasks use its native copy operation. Across file systems, they stream the bytes.
    """
    spark = df.sparkSession
    copy_partition = partial(
        copy_files, qualify_path(spark, source_root), qualify_path(spark, target_root)
    )
    return materialize(
        df.repartition(get_shuffle_partitions(df), "target_path").mapInArrow(
            copy_partition, df.schema
        )
    )


def copy_files(
    source_root: str, target_root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Copy the files in one partition of ``copy_named_files``, yielding the batches unchanged."""
    source = Folder(source_root)
    target = Folder(target_root)
    for batch in batches:
        for path, target_path in zip(
            batch["path"].to_pylist(), batch["target_path"].to_pylist()
        ):
            target.copy_from(source, path, target_path)
        yield batch


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Yield each value of ``key`` with the batch slices that contain it. Rows must already be sorted by ``key``."""

    def iter_slices() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            start = 0
            for value, rows in groupby(batch[key].to_pylist()):
                length = len(list(rows))
                yield value, batch.slice(start, length)
                start += length

    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(iter_slices(), itemgetter(0))
    )


def _concat_parts_in_store(
    parts_df: DataFrame, parts_folder: str, root: str
) -> DataFrame:
    """Concatenate part files natively. The driver fetches only part names (at most one per task), file by file."""
    files_df = parts_df.groupBy("path").agg(
        F.sum("records").alias("records"),
        F.sort_array(F.collect_list(F.struct("slice", "part"))).alias("parts"),
    )
    for path, part_names in files_df.select("path", "parts.part").toLocalIterator():
        concat_files(
            parts_df.sparkSession,
            [f"{parts_folder}/{name}" for name in part_names],
            f"{root}/{path}",
        )
    return files_df.selectExpr("path", "records", "bigint(size(parts)) AS slices")


def _write_parts(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(root)
    for path, file_batches in group_batches_by_key(batches, "path"):
        receipt = {"path": path, "part": uuid.uuid4().hex, "records": 0}
        with folder.create(f"{folder.root}/{receipt['part']}") as stream:
            for batch in file_batches:
                stream.write(b"".join(batch["line"].to_pylist()))
                receipt["records"] += batch["records"].sum().as_py()
        yield pa.RecordBatch.from_pylist([receipt])


def _write_files(
    root: str, parts_root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(root)
    parts_folder = Folder(parts_root)
    receipts = (
        _write_file(folder, parts_folder, path, group)
        for path, group in group_batches_by_key(batches, "path")
    )
    for receipt_batch in batched(receipts, _RECEIPTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(receipt_batch)


def _write_file(
    folder: Folder,
    parts_folder: Folder,
    path: str,
    file_batches: Iterator[pa.RecordBatch],
) -> dict:
    receipt = {"path": path, "records": 0, "slices": 0}
    with folder.replacing(path) as stream:
        for batch in file_batches:
            stream.write(b"".join(batch["line"].drop_null().to_pylist()))
            for part in batch["part"].drop_null().to_pylist():
                parts_folder.stream_into(f"{parts_folder.root}/{part}", stream)
                receipt["slices"] += 1
            receipt["records"] += batch["records"].sum().as_py()
    return receipt
