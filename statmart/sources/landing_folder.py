"""A landing folder on storage, in which each delivery's files lie under `<root>/league_id=<id>/run_date=<date>/`.

They come out in the layout of the `landing_files` table, so every job that takes uploads accepts them.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    format_string,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    to_csv,
    unix_millis,
    xxhash64,
)

from statmart.operators.joins import lookup_join
from statmart.operators.rows import create_literal_df, union_batches
from statmart.plans.runs import run_dates
from statmart.schemas import FILE_SCHEMAS, LANDING_FILES, TABLE_SCHEMAS, to_ddl
from statmart.sources import storage
from statmart.sources.csv_files import WRITE_OPTIONS
from statmart.sources.scratch import freeing_scratch, materialize

_FILE_PATH_PATTERN = r"league_id=(-?\d+)/run_date=(\d{4}-\d\d-\d\d)/([^/]+)$"
_UPLOAD_KEY = ["file_id", "modified_at"]
_FILES_SCHEMA = {
    "place": "string",
    "league_id": "bigint",
    "run_date": "date",
    "millis": "bigint",
    "content": "binary",
}
_DELIVERY_PATH_PATTERN = r"^league_id=([^/]+)/run_date=([^/]+)/[^/]+$"
# File names that Spark's readers ignore: temporary files, checksums, markers and in-progress copies.
_HIDDEN_FILE_PATTERN = r"/(?:\.[^/]*|_[^/=]*|[^/]*\._COPYING_)$"
_FILES_PER_BATCH = 4_096
_BYTES_PER_BATCH = 4 << 20


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read all uploads in the folder, including zero-byte files. An empty or missing root returns no rows.

    Spark's file reader keeps every file's status on the driver, and starts a task for every few dozen files
    however small they are. It is therefore only a fallback for file systems that Arrow cannot open.
    """
    uri = storage.arrow_uri(spark, root)
    files = (
        _read_files_with_arrow(spark, uri)
        if storage.arrow_lists(uri)
        else _read_files_with_spark(spark, root)
    )
    since_epoch = make_dt_interval(secs=col("millis").cast("decimal(18,0)") / 1_000)
    return files.select(
        xxhash64("place").alias("file_id"),
        col("run_date").cast("date"),
        col("league_id").cast("bigint"),
        substring_index("place", "/", -1).alias("file_name"),
        (lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("modified_at"),
        col("content").cast("string").alias("csv_text"),
    )


@freeing_scratch()
def stream_landing_folder(spark: SparkSession, root: str, inbox_dir: str) -> DataFrame:
    """Append new uploads to `inbox_dir` as Parquet files, and return a stream that reads from it.

    Spark's file stream source tracks files by path only, so it would miss a re-uploaded file.
    """
    storage.make_folder(spark, inbox_dir)
    uploads = read_landing_folder(spark, root)
    schema = to_ddl(TABLE_SCHEMAS[LANDING_FILES])
    ingested = spark.read.schema(schema).parquet(inbox_dir)
    new_keys = materialize(
        uploads.select(*_UPLOAD_KEY, "run_date").join(
            ingested, _UPLOAD_KEY, "left_anti"
        )
    )
    if runs := run_dates(new_keys):
        new_uploads = lookup_join(
            uploads.filter(col("run_date").isin(runs)),
            new_keys,
            _UPLOAD_KEY,
            "left_semi",
        )
        new_uploads.write.parquet(inbox_dir, mode="append")
    return spark.readStream.schema(schema).parquet(inbox_dir)


def write_deliveries(
    root: str, deliveries: DataFrame, tables: Mapping[str, DataFrame]
) -> None:
    """Write `<table>.csv` for each delivery (`league_id`, `run_date`) and table, even if it has no records.

    Spark's writers cannot name files, so the executors stream them through Arrow's file systems. Each file is written
    atomically and replaces any existing one. It has one record per line, so line breaks inside a value become spaces.
    """
    uri = storage.arrow_uri(deliveries.sparkSession, root)

    def build_lines(
        df: DataFrame, table_name: str, is_record: bool, text: Column
    ) -> DataFrame:
        columns = (
            lit(table_name).alias("name"),
            lit(is_record).alias("is_record"),
            text.alias("text"),
        )
        return df.select("league_id", "run_date", *columns)

    def chunk_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, str]]:
        encoded_paths = pc.run_end_encode(batch["place"])
        lines = batch["text"]
        lines_per_file = pa.ListArray.from_arrays(
            [0, *encoded_paths.run_ends.to_pylist()], lines
        )
        return zip(
            encoded_paths.values.to_pylist(),
            pc.binary_join(lines_per_file, pa.scalar("\n", lines.type)).to_pylist(),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        last_folder, files_written = None, 0
        for relative_path, file_chunks in groupby(
            (chunk for batch in batches for chunk in chunk_by_file(batch)),
            itemgetter(0),
        ):
            folder = f"{base_path}/{relative_path.rpartition('/')[0]}"
            temp_path = f"{folder}/.{uuid4().hex}"
            if folder != last_folder:
                fs.create_dir(folder)
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.writelines(f"{text}\n".encode() for _, text in file_chunks)
            fs.move(temp_path, f"{base_path}/{relative_path}")
            last_folder = folder
            files_written = files_written + 1
        yield pa.record_batch({"files": [files_written]})

    line_dfs = [
        build_lines(deliveries, name, False, lit(",".join(FILE_SCHEMAS[name])))
        for name in tables
    ]
    for name, records in tables.items():
        record = to_csv(
            struct(*FILE_SCHEMAS[name]),
            {key: str(value) for key, value in WRITE_OPTIONS.items()},
        )
        line_dfs.append(
            build_lines(records, name, True, regexp_replace(record, r"[\r\n]", " "))
        )
    partitioned_lines = union_batches(line_dfs).repartition("league_id", "run_date")
    sorted_lines = partitioned_lines.sortWithinPartitions(
        "league_id", "run_date", "name", "is_record", "text"
    )
    path = format_string(
        "league_id=%d/run_date=%s/%s.csv",
        "league_id",
        col("run_date").cast("string"),
        "name",
    )
    file_counts = sorted_lines.select(path.alias("place"), "text").mapInArrow(
        write_partition, "files bigint"
    )
    file_counts.write.save(format="noop", mode="append")


def _read_files_with_arrow(spark: SparkSession, uri: str) -> DataFrame:
    """List the league folders eagerly on the executors, and read each file lazily whenever a query needs its content."""

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, file_infos = FileSystem.from_uri(uri)[0], []
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            for entry in fs.get_file_info(
                FileSelector(folder, allow_not_found=True, recursive=True)
            ):
                if entry.is_file:
                    file_infos.append(
                        {
                            "path": entry.path[folder.rfind("/") + 1 :],
                            "millis": entry.mtime_ns // 1_000_000,
                        }
                    )
            if len(file_infos) >= _FILES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(file_infos)
                file_infos = []
        if file_infos:
            yield pa.RecordBatch.from_pylist(file_infos)

    @arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, base_path = FileSystem.from_uri(uri)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for path in paths.to_pylist():
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0
                with fs.open_input_file(f"{base_path}/{path}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
            yield pa.array(contents, pa.binary())

    fs, base_path = FileSystem.from_uri(uri)
    entries = fs.get_file_info(FileSelector(base_path))
    folders = [
        e.path
        for e in entries
        if e.type == FileType.Directory and e.base_name.startswith("league_id=")
    ]
    if not folders:
        return create_literal_df(spark, [], _FILES_SCHEMA)
    league_folders = spark.createDataFrame(pa.table({"folder": folders}))
    league_folders = league_folders.repartition(
        min(len(folders), spark.sparkContext.defaultParallelism)
    )
    listing = league_folders.mapInArrow(list_files, "path string, millis bigint")
    path = col("path")
    return materialize(
        listing.filter(
            path.rlike(_DELIVERY_PATH_PATTERN) & ~path.rlike(_HIDDEN_FILE_PATTERN)
        )
    ).select(
        regexp_extract(path, _FILE_PATH_PATTERN, 0).alias("place"),
        regexp_extract(path, _DELIVERY_PATH_PATTERN, 1).alias("league_id"),
        regexp_extract(path, _DELIVERY_PATH_PATTERN, 2).alias("run_date"),
        "millis",
        read_content(path).alias("content"),
    )


def _read_files_with_spark(spark: SparkSession, root: str) -> DataFrame:
    files = spark.read.load([root] if storage.exists(spark, root) else [], "binaryFile")
    if "run_date" not in files.columns:
        return create_literal_df(spark, [], _FILES_SCHEMA)
    relative_path = regexp_extract("_metadata.file_path", _FILE_PATH_PATTERN, 0).alias(
        "place"
    )
    non_empty_files = files.select(
        relative_path,
        "league_id",
        "run_date",
        unix_millis("modificationTime").alias("millis"),
        "content",
    )
    return _with_empty_files(non_empty_files)


def _with_empty_files(non_empty_files: DataFrame) -> DataFrame:
    """Add a row for each zero-byte file. Spark lists these in `inputFiles()` but returns no rows for them."""
    spark = non_empty_files.sparkSession
    input_files = non_empty_files.inputFiles()
    if len(input_files) == non_empty_files.count():
        return non_empty_files
    empty_files = {
        match[0]: match
        for uri in input_files
        if (match := re.search(_FILE_PATH_PATTERN, uri))
    }
    for row in non_empty_files.select("place").toLocalIterator():
        empty_files.pop(row.place, None)
    rows = [
        (m[0], int(m[1]), m[2], storage.modified_millis(spark, m.string), "")
        for m in empty_files.values()
    ]
    return non_empty_files.unionByName(create_literal_df(spark, rows, _FILES_SCHEMA))
