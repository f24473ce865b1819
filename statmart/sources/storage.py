"""File system helpers that the DataFrame API lacks. They work on any URI that Spark can read."""

import re
from collections.abc import Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, copy_files
from pyspark.sql import DataFrame, SparkSession

# Logical plan nodes that don't reorder rows.
_ORDER_PRESERVING_NODES = {
    "LogicalRelation",
    "Project",
    "Filter",
    "SubqueryAlias",
    "View",
    "Union",
    "Generate",
}

_owned_folders: set[str] = set()


def _locate(spark: SparkSession, path):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a path to a fully qualified URI, as Spark's readers would."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the URI from `qualify_path` with the scheme that Arrow uses for its file system."""
    return re.sub("^s3[an]:", "s3:", qualify_path(spark, path))


def arrow_lists(uri: str) -> bool:
    """Return whether the URI is a directory on a file system that Arrow can open."""
    try:
        fs, path = FileSystem.from_uri(uri)
        return fs.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def new_folder(parent: str, prefix: str) -> str:
    """Return a unique path under `parent`. Only these paths are ever deleted, and only by this process."""
    folder = f"{parent}/{prefix}{uuid4().hex}"
    _owned_folders.add(folder)
    return folder


def remove_if_owned(spark: SparkSession, folder: str) -> None:
    """Delete a directory only if this process allocated it with `new_folder`."""
    if folder in _owned_folders:
        _owned_folders.discard(folder)
        fs, hadoop_path = _locate(spark, folder)
        fs.delete(hadoop_path, True)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files in a directory."""
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_millis(spark: SparkSession, uri: str) -> int:
    """Return the modification time of a file listed by Spark, in epoch milliseconds."""
    fs, hadoop_path = _locate(spark, getattr(spark._jvm, "java.net.URI")(uri))
    return fs.getFileStatus(hadoop_path).getModificationTime()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file, creating its parent directory if needed."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, never overwriting an existing one."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    write_text(spark, temp_path.toString(), text)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Could not create {path}; is another job writing here?")


def put_file(spark: SparkSession, staged: str, path: str) -> bool:
    """Move a staged file into an existing directory unless the target exists. Return whether it was moved."""
    (fs, source), (_, target) = _locate(spark, staged), _locate(spark, path)
    return not fs.exists(target) and fs.rename(source, target)


def overwrite_files(spark: SparkSession, pairs: Sequence[tuple[str, str]]) -> None:
    """Copy each staged file over its target, given (staged, target) pairs on the same file system.

    Copies run in parallel on the executors. The staged files are retained so that failed tasks can be retried. If
    Arrow cannot open the file system, the driver copies the files instead.
    """

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (fs, source), (_, target) = FileSystem.from_uri(
                    row["staged"]
                ), FileSystem.from_uri(row["target"])
                copy_files(
                    source, target, source_filesystem=fs, destination_filesystem=fs
                )
                # Hadoop keeps a .crc sidecar for each local file and fails the read if that checksum is stale.
                checksum_paths = [
                    re.sub(r"([^/]+)$", r".\1.crc", path) for path in (source, target)
                ]
                if fs.get_file_info(checksum_paths[0]).is_file:
                    copy_files(
                        *checksum_paths, source_filesystem=fs, destination_filesystem=fs
                    )
            yield batch

    if not pairs:
        return
    staged, targets = (
        [re.sub("^s3[an]:", "s3:", qualify_path(spark, path)) for path in paths]
        for paths in zip(*pairs)
    )
    if _arrow_opens(staged[0]):
        files = spark.createDataFrame(pa.table({"staged": staged, "target": targets}))
        files = files.repartition(
            min(len(pairs), spark.sparkContext.defaultParallelism)
        )
        files.mapInArrow(copy_partition, files.schema).write.save(
            format="noop", mode="append"
        )
        return
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    for source, target in pairs:
        file_util.copy(
            *_locate(spark, source),
            *_locate(spark, target),
            False,
            True,
            spark._jsc.hadoopConfiguration(),
        )


def _arrow_opens(uri: str) -> bool:
    try:
        fs, path = FileSystem.from_uri(uri)
        return fs.get_file_info(path).is_file
    except (pa.ArrowException, OSError):
        return False


def input_bytes(df: DataFrame) -> int:
    """Return the stored size of the DataFrame's inputs from Spark's file listings, or a very large value if unknown."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def preserves_file_order(df: DataFrame) -> bool:
    """Return whether rows are read from files without a shuffle, so a retried task sees them in the same order."""
    return _is_order_preserving(df._jdf.queryExecution().analyzed())


def _is_order_preserving(plan) -> bool:
    children = plan.children()
    return plan.nodeName() in _ORDER_PRESERVING_NODES and all(
        _is_order_preserving(children.apply(i)) for i in range(children.size())
    )
