"""Run streaming queries over the available input, and replay stored tables as streams."""

from collections.abc import Callable
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from statmart.operators.rows import union_batches
from statmart.plans.runs import run_dates
from statmart.sources import storage
from statmart.sources.scratch import freeing_scratch, scratch_folder
from statmart.sources.warehouse import Warehouse


def run_available_now(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Run `process_batch` on all new input, then stop. The checkpoint is stored in the warehouse with the job's tables.

    The last batch is replayed after a failure, so `process_batch` must be idempotent.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/_checkpoints/{name}"
    ).outputMode(mode)
    writer.trigger(availableNow=True).foreachBatch(
        freeing_scratch()(process_batch)
    ).start().awaitTermination()


def _split_into_periods(days: list[date], max_periods: int) -> list[list[date]]:
    """Split `days` into at most `max_periods` consecutive periods. Empty input yields one empty period."""
    boundaries = sorted({len(days) * i // max_periods for i in range(max_periods + 1)})
    return [days[start:end] for start, end in pairwise(boundaries)] or [[]]


def replay(
    job: Callable[..., None], *sources: tuple[DataFrame, str], max_periods: int = 3
) -> Warehouse:
    """Backfill an empty warehouse by replaying stored tables through a streaming job, and return that warehouse.

    Each source is a (table, arrival time column) pair. Rows are written to an input directory in up to `max_periods`
    periods of whole days, oldest first. After each period, `job(warehouse, *streams)` restarts from its checkpoint.
    """
    spark = sources[0][0].sparkSession
    warehouse = Warehouse.scratch(spark)
    input_dirs = [scratch_folder(spark, "inbox") for _ in sources]
    days = run_dates(
        union_batches(
            df.select(to_date(time_col).alias("day")) for df, time_col in sources
        ),
        "day",
    )
    for period in _split_into_periods(days, max_periods):
        streams = []
        for (df, time_col), input_dir in zip(sources, input_dirs):
            df.filter(to_date(time_col).isin(period)).write.parquet(
                input_dir, mode="append"
            )
            streams.append(spark.readStream.schema(df.schema).parquet(input_dir))
        job(warehouse, *streams)
    for input_dir in input_dirs:
        storage.remove_if_owned(spark, input_dir)
    return warehouse
