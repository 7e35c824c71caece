"""File system helpers for storage shared by all executors, and for the intermediate tables written there."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.errors import SharedFolderError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only a local session falls back to a temporary directory."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise SharedFolderError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Partition columns must not be null.

    The copy survives executor loss, truncates the lineage and gives the optimizer accurate size statistics.
    It is written to a dedicated folder, which is deleted when the application exits.
    """
    spark = frame.sparkSession
    folder = new_folder_path(spark, "stage")
    frame.write.partitionBy(*partition_by).parquet(folder)
    file_system, path = _locate(spark, folder)
    file_system.deleteOnExit(path)
    return read_partitioned(spark, folder, frame.schema, partition_by)


def get_or_build_table(
    spark: SparkSession, parent: str, build: Callable[[], DataFrame]
) -> str:
    """Return the path of a persistent Parquet table under ``parent``, building it if no run has committed one.

    Each attempt writes to its own folder and then commits with a marker file, so nothing is ever overwritten.
    """
    if committed_attempts := list_names(spark, f"{parent}/_commits"):
        return f"{parent}/{committed_attempts[0]}"
    attempt = f"attempt-{uuid.uuid4().hex}"
    build().write.parquet(f"{parent}/{attempt}")
    create_marker(spark, f"{parent}/_commits/{attempt}")
    return f"{parent}/{attempt}"


@contextmanager
def temporary_copy(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the copy in the given session and delete it when the context exits."""
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        frame.write.parquet(folder)
        yield spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique path under ``parent`` and delete it when the context exits."""
    folder = f"{parent}/stage-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        file_system, path = _locate(spark, folder)
        file_system.delete(path, True)


def read_partitioned(
    spark: SparkSession, folder: str, schema: StructType, partition_by: Sequence[str]
) -> DataFrame:
    """Read a Parquet table, restoring empty-string partition values, which Spark reads back as nulls."""
    df = spark.read.schema(schema).parquet(folder)
    return df.fillna("", list(partition_by)) if partition_by else df


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with the scheme and host that Spark would resolve it to."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, path = _locate(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty file. This is atomic on every file system, so the file can serve as a commit marker."""
    file_system, path = _locate(spark, location)
    file_system.create(path, False).close()


def create_text_file(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a small text file. Return False if it already exists."""
    file_system, path = _locate(spark, location)
    temp_path = _hadoop_fs_package(spark).Path(path.getParent(), f".{uuid.uuid4().hex}")
    try:
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        _rename(spark, file_system, temp_path, path, "NONE")
        return True
    except Py4JJavaError:
        if file_system.exists(path):
            return False
        raise
    finally:
        file_system.delete(temp_path, False)


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small text file."""
    file_system, path = _locate(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_parquet_columns(spark: SparkSession, table: str) -> list[str]:
    """Read the column names from the footer of a table's first Parquet file, without running a Spark job.

    Return an empty list if there is no data file.
    """
    file_system, path = _locate(spark, table)
    files = file_system.listFiles(path, False) if file_system.exists(path) else None
    while files is not None and files.hasNext():
        if not (status := files.next()).getPath().getName().startswith(("_", ".")):
            parquet = spark._jvm.org.apache.parquet.hadoop
            input_file = parquet.util.HadoopInputFile.fromStatus(
                status, file_system.getConf()
            )
            with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                return [
                    column.getName()
                    for column in reader.getFileMetaData().getSchema().getFields()
                ]
    return []


def can_concat(spark: SparkSession, location: str) -> bool:
    """Return whether the file system can concatenate files natively, as HDFS does by moving their blocks."""
    file_system, path = _locate(spark, location)
    return file_system.hasPathCapability(
        path, _hadoop_fs_package(spark).CommonPathCapabilities.FS_CONCAT
    )


def concat_files(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate files from a single folder and overwrite ``target`` with the result. Requires ``can_concat``."""
    file_system, path = _locate(spark, target)
    sources = spark.sparkContext._gateway.new_array(
        _hadoop_fs_package(spark).Path, len(parts)
    )
    for index, part in enumerate(parts):
        sources[index] = _hadoop_fs_package(spark).Path(part)
    temp_path = sources[0].suffix(".joined")
    file_system.create(temp_path, False).close()
    file_system.concat(temp_path, sources)
    file_system.mkdirs(path.getParent())
    _rename(spark, file_system, temp_path, path, "OVERWRITE")


def _rename(spark: SparkSession, file_system, source, target, option: str) -> None:
    options = spark.sparkContext._gateway.new_array(
        _hadoop_fs_package(spark).Options.Rename, 1
    )
    options[0] = _hadoop_fs_package(spark).Options.Rename.valueOf(option)
    _hadoop_fs_package(spark).FileUtil.rename(file_system, source, target, options)


def _hadoop_fs_package(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs


def _locate(spark: SparkSession, location: str):
    path = _hadoop_fs_package(spark).Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
