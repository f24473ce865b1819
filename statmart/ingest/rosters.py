"""Fetch one roster per team, find missing rosters and monitor the roster service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    lit,
    struct,
    when,
)

from statmart.ingest.extract import get_head_coaches
from statmart.ingest.responses import (
    decode_rosters,
    decode_staff,
    decode_stats,
    player_lines,
)
from statmart.operators.ordered import exact_quantiles
from statmart.operators.rows import Order, top_n_per_key, union_batches
from statmart.schemas import ROSTER_RESPONSES, STATS_RESPONSES
from statmart.sources.fetch import Fetch, RetryPolicy, fetch_per_key, replay_recorded
from statmart.sources.result_sets import decoded_rows
from statmart.sources.tables import read_table
from statmart.sources.warehouse import Warehouse

FETCHED_ROSTERS = "fetched_rosters"
REQUEST_KEY = ["run_date", "team_id"]
REPLAY_POLICY = RetryPolicy(sleep=False)

_LATENCY_QUANTILES = {"median_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def get_required_teams(stats_responses: DataFrame) -> DataFrame:
    """Return the distinct teams in each run's valid statistics responses."""
    lines = player_lines(decode_stats(stats_responses))
    return lines.filter(col("team_id").isNotNull()).select(*REQUEST_KEY).distinct()


def fetch_rosters(
    warehouse: Warehouse,
    requests: DataFrame,
    fetch: Fetch,
    policy: RetryPolicy = RetryPolicy(),
    concurrency: int | None = None,
) -> DataFrame:
    """Call `fetch` for each requested (run, team) and write the results, partitioned by run date.

    Return the stored table so that downstream steps never call the service again.
    """
    results = fetch_per_key(requests, REQUEST_KEY, fetch, policy, concurrency)
    return warehouse.table(FETCHED_ROSTERS).replace_partitions(results, "run_date")


def get_recorded_attempts(
    attempts: DataFrame,
    policy: RetryPolicy,
    keys: Sequence[str] = REQUEST_KEY,
    order: Order = ("requested_at", "response_id"),
) -> DataFrame:
    """Collect each request's first `policy.max_attempts` logged attempts into an ordered `recorded` array."""
    first_attempts = top_n_per_key(attempts, keys, order, policy.max_attempts)
    sorted_attempts = array_sort(collect_list(struct("place", "outcome", "payload")))
    return first_attempts.groupBy(*keys).agg(sorted_attempts.alias("recorded"))


def roster_fetch_with_retry(
    spark: SparkSession,
    data_dir: str,
    fetch: Fetch = replay_recorded,
    policy: RetryPolicy = REPLAY_POLICY,
) -> DataFrame:
    """Fetch one roster per run and team, retrying timeouts and errors a bounded number of times.

    By default, the request log is replayed instead of calling the service, and backoff delays are counted without
    sleeping. This simulates the results and cost of a retry policy.
    """
    requests = get_recorded_attempts(
        read_table(spark, data_dir, ROSTER_RESPONSES), policy
    )
    return fetch_rosters(Warehouse.scratch(spark), requests, fetch, policy).drop(
        "error_text"
    )


def fetched_head_coaches(
    spark: SparkSession,
    data_dir: str,
    fetch: Fetch = replay_recorded,
    policy: RetryPolicy = REPLAY_POLICY,
) -> DataFrame:
    """Build the coach dimension as the live extraction does: fetch each team's roster and keep its head coaches.

    Only teams that appear in the statistics are requested. A team whose attempts all fail has no coach record.
    """
    recorded_attempts = get_recorded_attempts(
        read_table(spark, data_dir, ROSTER_RESPONSES), policy
    )
    requests = get_required_teams(read_table(spark, data_dir, STATS_RESPONSES)).join(
        recorded_attempts, REQUEST_KEY, "left"
    )
    responses = fetch_rosters(Warehouse.scratch(spark), requests, fetch, policy)
    staff = decoded_rows(decode_staff(responses.filter(col("error_kind").isNull())))
    return get_head_coaches(staff, ["asked_for", "set_no", "row_no"])


def find_request_gaps(stats_responses: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the attempt count and request status for each required or requested (run, team)."""
    status_inputs = [
        get_required_teams(stats_responses).withColumn("needed", lit(True)),
        attempts.select(*REQUEST_KEY, "outcome"),
        decode_rosters(attempts).selectExpr(
            "run_date", "asked_for AS team_id", "reason IS NULL AS usable"
        ),
    ]
    status = (
        when(count("needed") == 0, "not_needed")
        .when(count("outcome") == 0, "not_requested")
        .when(count("usable") == 0, "failed")
        .when(~bool_or("usable"), "unusable")
        .otherwise("answered")
    )
    grouped = union_batches(status_inputs).groupBy(*REQUEST_KEY)
    return grouped.agg(count("outcome").alias("attempts"), status.alias("status"))


def roster_request_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams in each run's statistics and report which rosters still need to be fetched."""
    return find_request_gaps(
        read_table(spark, data_dir, STATS_RESPONSES),
        read_table(spark, data_dir, ROSTER_RESPONSES),
    )


def compute_service_levels(attempts: DataFrame) -> DataFrame:
    """Compute per-run attempt and failure counts, time lost to failures, and exact latency quantiles for successes."""
    outcome = col("outcome")
    counts = attempts.groupBy("run_date").agg(
        count("*").alias("attempts"),
        count_if(outcome == "timeout").alias("timeouts"),
        count_if(~outcome.isin("ok", "timeout")).alias("errors"),
        F.sum(when(outcome == "ok", 0).otherwise(col("elapsed_ms"))).alias("lost_ms"),
    )
    successes = attempts.filter(outcome == "ok").select(
        "run_date", col("elapsed_ms").cast("double")
    )
    return counts.join(
        exact_quantiles(successes, ["run_date"], "elapsed_ms", _LATENCY_QUANTILES),
        "run_date",
        "left",
    )


def roster_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the roster service's latency and reliability per run, for tuning timeouts and retries."""
    return compute_service_levels(read_table(spark, data_dir, ROSTER_RESPONSES))
