"""Fetch a run's responses from the stats service using caller-supplied fetch functions."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from statmart.ingest.extract import extract_star_schema
from statmart.ingest.responses import QUARANTINE, decode_staff, decode_stats, unusable
from statmart.ingest.rosters import (
    REPLAY_POLICY,
    REQUEST_KEY,
    fetch_rosters,
    get_required_teams,
    get_recorded_attempts,
)
from statmart.ingest.uploads import DELIVERY_KEY, filter_expected_uploads, parse_uploads
from statmart.operators.joins import salted_join
from statmart.operators.rows import union_batches
from statmart.plans.runs import run_dates
from statmart.schemas import (
    COACHES,
    FACT,
    PLAYERS,
    ROSTER_RESPONSES,
    STATS_FAILURES,
    STATS_RESPONSES,
    TEAMS,
)
from statmart.session import run_concurrently
from statmart.sources.fetch import Fetch, RetryPolicy, fetch_per_key, replay_recorded
from statmart.sources.landing_folder import read_landing_folder, write_deliveries
from statmart.sources.scratch import freeing_scratch, materialize, scratch_folder
from statmart.sources.tables import read_table
from statmart.sources.warehouse import Warehouse

FETCHED_STATS = "fetched_stats"
FETCHED_LEAGUE_ROSTERS = "fetched_league_rosters"
EXTRACTION_LOG = "extraction_log"

# Default request parameters. Columns with the same names in the leagues DataFrame override them.
DEFAULT_REQUEST = {"season": "2025-26", "season_type": "Pre Season"}

_ROW_COUNT_TABLES = {
    "fact_rows": FACT,
    "player_rows": PLAYERS,
    "team_rows": TEAMS,
    "coach_rows": COACHES,
}


class Responses(NamedTuple):
    """Stats and roster responses, ready for `extract_runs` or `Refresh.from_responses`."""

    stats: DataFrame
    rosters: DataFrame


def fetch_league_stats(
    warehouse: Warehouse,
    leagues: DataFrame,
    fetch: Fetch,
    policy: RetryPolicy = RetryPolicy(),
    concurrency: int | None = None,
) -> DataFrame:
    """Fetch each league's stats with `fetch`, write the results partitioned by run date, and return them.

    `leagues` has one row per `run_date` and `league_id`. `fetch` receives each row with a `season` and `season_type`.
    """
    defaults = {
        name: lit(value)
        for name, value in DEFAULT_REQUEST.items()
        if name not in leagues.columns
    }
    results = fetch_per_key(
        leagues.withColumns(defaults),
        ["run_date", "league_id"],
        fetch,
        policy,
        concurrency,
    )
    stored = warehouse.table(FETCHED_STATS).replace_partitions(results, "run_date")
    return stored.filter(col("run_date").isin(run_dates(leagues)))


def fetch_responses(
    warehouse: Warehouse,
    leagues: DataFrame,
    fetch_stats: Fetch,
    fetch_roster: Fetch,
    policy: RetryPolicy = RetryPolicy(),
    concurrency: int | None = None,
) -> Responses:
    """Fetch each league's stats, then the roster of every team they reference, and store all responses.

    See `fetch_league_stats` for `leagues` and `fetch_stats`; `fetch_roster` receives a `run_date` and `team_id`. If all
    attempts fail, a league is quarantined as unreadable and a team is left without a coach. `response_id` is the
    requested league or team ID, so it is only unique within a run.
    """
    is_requested_run = col("run_date").isin(run_dates(leagues))
    stats = fetch_league_stats(warehouse, leagues, fetch_stats, policy, concurrency)
    stats = stats.select(
        col("league_id").alias("response_id"), "run_date", "league_id", "payload"
    )
    rosters = fetch_rosters(
        warehouse, get_required_teams(stats), fetch_roster, policy, concurrency
    ).filter(is_requested_run)
    rosters = rosters.select(
        col("team_id").alias("response_id"),
        "run_date",
        lit(None).cast("bigint").alias("league_id"),
        "team_id",
        coalesce("error_kind", lit("ok")).alias("outcome"),
        "payload",
    )
    return Responses(stats, rosters)


@freeing_scratch()
def extract_live(
    warehouse: Warehouse,
    landing_root: str,
    leagues: DataFrame,
    fetch_stats: Fetch,
    fetch_roster: Fetch,
    policy: RetryPolicy = RetryPolicy(),
    concurrency: int | None = None,
    team_details: DataFrame | None = None,
) -> DataFrame:
    """Fetch each league's stats and team rosters, and land them as one delivery for the load job.

    `fetch_roster` receives a `run_date`, `league_id` and `team_id`, plus any `team_details` for that run and team.
    Returns the full extraction log, with `status` (`fetch_failed`, `unusable` or `landed`), `calls` and
    `rosters_missing` per league and run. Failed fetches and unusable responses are stored with their reasons.
    """
    runs = run_dates(leagues)
    request_key = [*DELIVERY_KEY, "team_id"]
    succeeded = isnull("error_kind") & col("run_date").isin(runs)
    stats = fetch_league_stats(warehouse, leagues, fetch_stats, policy, concurrency)
    lines = materialize(
        decode_stats(
            stats.filter(succeeded).withColumn("response_id", col("league_id"))
        )
    )
    requests = lines.select(*request_key).dropna().distinct()
    if team_details is not None:
        requests = salted_join(
            requests,
            team_details,
            REQUEST_KEY,
            "left",
            sized_by=lines,
            split_by=["league_id"],
        )
    rosters = fetch_per_key(requests, request_key, fetch_roster, policy, concurrency)
    rosters = warehouse.table(FETCHED_LEAGUE_ROSTERS).replace_partitions(
        rosters, "run_date", runs
    )
    staff = materialize(
        decode_staff(
            rosters.filter(succeeded).withColumn("response_id", col("team_id"))
        )
    )

    deliveries = lines.filter(isnull("reason")).select(*DELIVERY_KEY).distinct()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(QUARANTINE).replace_partitions(
            unusable(lines, staff), "run_date", runs
        ),
        lambda: write_deliveries(
            landing_root, deliveries, extract_star_schema(lines, staff, DELIVERY_KEY)
        ),
    )
    log_inputs = [
        stats.withColumn("fetched", succeeded),
        deliveries.withColumn("landed", lit(True)),
        rosters.filter(col("run_date").isin(runs)).withColumn("missing", ~succeeded),
        staff.filter(isnotnull("reason")).select(
            *DELIVERY_KEY, lit(True).alias("missing")
        ),
    ]
    status = (
        when(bool_or("landed"), "landed")
        .when(bool_or("fetched"), "unusable")
        .otherwise("fetch_failed")
    )
    metrics = (
        status.alias("status"),
        F.sum("attempts").alias("calls"),
        count_if("missing").alias("rosters_missing"),
    )
    log = union_batches(log_inputs).groupBy("run_date", "league_id").agg(*metrics)
    return warehouse.table(EXTRACTION_LOG).replace_partitions(log, "run_date", runs)


def _read_recorded_league_requests(
    spark: SparkSession, data_dir: str, policy: RetryPolicy
) -> DataFrame:
    """Read the recorded stats requests. On timestamp ties, failures (null `response_id`) sort before responses."""
    responses = read_table(spark, data_dir, STATS_RESPONSES).withColumnRenamed(
        "fetched_at", "requested_at"
    )
    error_kind = when(col("outcome") == "timeout", "timeout").otherwise("error")
    failures = read_table(spark, data_dir, STATS_FAILURES).withColumn(
        "outcome", error_kind
    )
    attempts = union_batches([responses.withColumn("outcome", lit("ok")), failures])
    return get_recorded_attempts(
        attempts, policy, DELIVERY_KEY, ["requested_at", "response_id", "failure_id"]
    )


def stats_fetch_with_retry(
    spark: SparkSession,
    data_dir: str,
    fetch: Fetch = replay_recorded,
    policy: RetryPolicy = REPLAY_POLICY,
) -> DataFrame:
    """Fetch each league's stats per run, retrying timeouts and errors a bounded number of times.

    By default, replays recorded responses and failures instead of calling the service, and tallies backoff delays
    without sleeping.
    """
    leagues = _read_recorded_league_requests(spark, data_dir, policy)
    return fetch_league_stats(Warehouse.scratch(spark), leagues, fetch, policy).drop(
        "error_text"
    )


def live_extraction(
    spark: SparkSession,
    data_dir: str,
    fetch_stats: Fetch = replay_recorded,
    fetch_roster: Fetch = replay_recorded,
    policy: RetryPolicy = REPLAY_POLICY,
) -> DataFrame:
    """Run `extract_live` and join its log with row counts and total points read back from the landed files.

    Replays the request logs by default, and uses the same reader as the load job.
    """
    leagues = materialize(_read_recorded_league_requests(spark, data_dir, policy))
    root = scratch_folder(spark, "landing")
    teams = get_recorded_attempts(read_table(spark, data_dir, ROSTER_RESPONSES), policy)
    log = extract_live(
        Warehouse.scratch(spark),
        root,
        leagues,
        fetch_stats,
        fetch_roster,
        policy,
        team_details=teams,
    )
    records = parse_uploads(filter_expected_uploads(read_landing_folder(spark, root)))
    row_counts = (
        count_if(col("table_name") == table).alias(name)
        for name, table in _ROW_COUNT_TABLES.items()
    )
    landed_totals = records.groupBy(*DELIVERY_KEY).agg(
        *row_counts, F.sum("pts").alias("total_points")
    )
    return log.join(landed_totals, ["run_date", "league_id"], "left").fillna(
        0, list(_ROW_COUNT_TABLES)
    )
