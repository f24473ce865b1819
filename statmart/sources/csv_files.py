"""Read and write CSV files while preserving special characters and whitespace.

Fields with commas, quotes or line breaks are enclosed in double quotes and inner quotes are doubled. Backslashes are
literal and nothing is trimmed. Nulls and empty strings are both written as an empty field, and both load as null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
WRITE_OPTIONS = {**_DIALECT, "emptyValue": "", "lineSep": "\n"}
# Quoted line breaks make a file unsplittable, so a large table needs many files to be read in parallel.
READ_OPTIONS = {**_DIALECT, "multiLine": True, "mode": "FAILFAST"}


def csv_export(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new folder of CSV files, each with a header. Fails if the folder already exists."""
    df.write.save(path, "csv", partitionBy=partition_by, **WRITE_OPTIONS)


def csv_load(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file or folder by column position. A malformed value in any column that is read fails the job."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def csv_select_files(
    spark: SparkSession,
    root: str,
    names: Sequence[str],
    schema: StructType | str,
    glob: str = "*.csv",
) -> DataFrame:
    """Read the named files or folders under `root` like `csv_load`, skipping files that don't match the glob.

    Adds a `file_name` column with each row's source file.
    """
    reader = spark.read.schema(schema).options(
        **READ_OPTIONS, pathGlobFilter=glob, basePath=root
    )
    return reader.csv([f"{root}/{name}" for name in names]).withColumn(
        "file_name", col("_metadata.file_name")
    )
