"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from statmart.sources import storage

# Skip the _SUCCESS marker: a directory is only read after its write has returned.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_step_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("step_tables")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="statmart-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path under `spark.checkpoint.dir`. One application's paths share a parent named after it."""
    app_dir = f"{_get_checkpoint_dir(spark).rstrip('/')}/statmart-{spark.sparkContext.applicationId}"
    return storage.new_folder(app_dir, f"{label}-")


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """Delete the tables materialized in this context on exit. DataFrames that read them must not be used afterwards."""
    tables: list[tuple[SparkSession, str]] = []
    token = _step_tables.set(tables)
    try:
        yield
    finally:
        _step_tables.reset(token)
        for spark, path in tables:
            storage.remove_if_owned(spark, path)


def _table_folder(spark: SparkSession) -> str:
    path = scratch_folder(spark, "step")
    _step_tables.get([]).append((spark, path))
    return path


def _write_and_reload(
    path: str, df: DataFrame, partition_by: str | list[str] | None = None
) -> DataFrame:
    df.write.options(**WRITE_OPTIONS).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Compute the DataFrame once, write it to a scratch Parquet table, and return a scan of that table.

    Unlike a cache, the table survives executor loss, supports column and partition pruning downstream, and gives the
    planner accurate size statistics.
    """
    return _write_and_reload(_table_folder(df.sparkSession), df, partition_by)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a step's result and delete the intermediate tables that the step created."""
    path = _table_folder(spark)
    with freeing_scratch():
        return _write_and_reload(path, step())


def as_one_step(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run through `materialize_step`. Its first argument must be a DataFrame."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        return materialize_step(df.sparkSession, partial(operator, df, *args, **kwargs))

    return wrapper


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and return it with table-level metrics observed during the write."""
    observation = Observation()
    table = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return table, observation.get


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in executor memory or on disk within this context. Lost partitions are recomputed.

    For long arrays this is much cheaper than `materialize`: a cache copies them whole, Parquet encodes each element.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist(blocking=True)
