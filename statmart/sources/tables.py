"""Readers for the input tables, which are stored in one directory as `<name>.parquet`."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statmart.functions.numbers import nullify_non_finite
from statmart.schemas import COACHES, FACT, PLAYERS, TABLE_SCHEMAS, TEAMS, to_ddl

RAW_TABLE_NAMES = (FACT, PLAYERS, TEAMS, COACHES)


def table_scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, using its declared schema, if any, to avoid a schema inference job."""
    reader = (
        spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
        if name in TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and replace non-finite numbers with null, as downstream jobs expect."""
    return nullify_non_finite(table_scan(spark, data_dir, name))


class RawTables(NamedTuple):
    """The fact table and its three dimensions. Every row has a `run_date` and a `line_id` giving delivery order."""

    fact: DataFrame
    players: DataFrame
    teams: DataFrame
    coaches: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the four tables."""
        return cls(*(read_table(spark, data_dir, name) for name in RAW_TABLE_NAMES))

    @classmethod
    def from_names(cls, tables: Mapping[str, DataFrame]) -> Self:
        """Build an instance from a mapping of table names to DataFrames."""
        return cls(*(tables[name] for name in RAW_TABLE_NAMES))

    def by_name(self) -> dict[str, DataFrame]:
        """Return the four tables keyed by table name."""
        return dict(zip(RAW_TABLE_NAMES, self))

    def of_run(self, run_date: date) -> Self:
        """Filter each table to a single run."""
        return type(self)(
            *(table.filter(col("run_date") == run_date) for table in self)
        )

    def since(self, run_date: date) -> Self:
        """Filter each table to runs on or after `run_date`."""
        return type(self)(
            *(table.filter(col("run_date") >= run_date) for table in self)
        )
