"""Call an API once per row, from the executors, with bounded retries."""

import sys
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructType

# Pickle this module by value, so the executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetch = Callable[[dict[str, Any], int], str | None]

_OUTCOME_SCHEMA = pa.schema(
    {
        "attempts": pa.int32(),
        "payload": pa.string(),
        "error_kind": pa.string(),
        "wait_seconds": pa.int32(),
        "error_text": pa.string(),
    }
)
_PAYLOADS_PER_BATCH = 256


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts and retry delays in seconds. If `sleep` is false, delays are recorded without sleeping."""

    max_attempts: int = 3
    wait_after_timeout: int = 10
    wait_after_error: int = 15
    sleep: bool = True

    def __post_init__(self):
        if self.max_attempts < 1:
            raise ValueError("At least one attempt is needed")

    def call(self, fetch: Fetch, request: dict[str, Any]) -> dict[str, Any]:
        """Call `fetch` until it succeeds or the attempts are exhausted, and return the outcome."""
        total_wait = 0
        for attempt in range(1, self.max_attempts + 1):
            try:
                return {
                    "attempts": attempt,
                    "payload": fetch(request, attempt),
                    "wait_seconds": total_wait,
                }
            except TimeoutError as error:
                error_kind, error_text, delay = (
                    "timeout",
                    repr(error),
                    self.wait_after_timeout,
                )
            except Exception as error:
                error_kind, error_text, delay = (
                    "error",
                    repr(error),
                    self.wait_after_error,
                )
            if attempt < self.max_attempts:
                total_wait += delay
                if self.sleep:
                    time.sleep(delay)
        return {
            "attempts": self.max_attempts,
            "error_kind": error_kind,
            "wait_seconds": total_wait,
            "error_text": error_text,
        }


def fetch_per_key(
    requests: DataFrame,
    keys: Sequence[str],
    fetch: Fetch,
    policy: RetryPolicy = RetryPolicy(),
    concurrency: int | None = None,
) -> DataFrame:
    """Call `fetch(request, attempt)` per row; return its keys, `attempts`, `payload`, `error_kind`, `wait_seconds`.

    `fetch` receives the row as a dict and the 1-based attempt number. It raises `TimeoutError` for a timeout; any
    other exception is an error. Neither fails the job, and `error_text` holds a failed row's last exception.
    `concurrency` caps the calls in flight. Spark may run a task twice, so calls must be idempotent, and the result
    should be materialized before it is used.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAYLOADS_PER_BATCH):
                chunk = batch.slice(start, _PAYLOADS_PER_BATCH)
                outcomes = pa.RecordBatch.from_pylist(
                    [policy.call(fetch, row) for row in chunk.to_pylist()],
                    _OUTCOME_SCHEMA,
                )
                yield pa.record_batch(
                    [*chunk.select(keys).columns, *outcomes.columns],
                    [*keys, *_OUTCOME_SCHEMA.names],
                )

    schema = (
        StructType([requests.schema[key] for key in keys])
        .add("attempts", IntegerType())
        .add("payload", StringType())
        .add("error_kind", StringType())
        .add("wait_seconds", IntegerType())
        .add("error_text", StringType())
    )
    if concurrency:
        requests = requests.repartition(concurrency, *keys)
    return requests.mapInArrow(fetch_batches, schema)


def replay_recorded(request: dict[str, Any], attempt: int) -> str | None:
    """Replay a logged fetch attempt from the request's `recorded` list of `outcome` and `payload` entries."""
    responses = request["recorded"] or []
    if attempt > len(responses):
        raise LookupError("The log has no further attempt")
    response = responses[attempt - 1]
    if response["outcome"] == "timeout":
        raise TimeoutError
    if response["outcome"] != "ok":
        raise ConnectionError(response["payload"])
    return response["payload"]
