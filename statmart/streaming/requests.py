"""Streaming jobs that monitor requests to the statistics service."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    make_dt_interval,
    sequence,
    to_date,
)

from statmart.functions.times import seconds_between, time_bucket
from statmart.operators.joins import HotKeys, salted_join
from statmart.operators.rows import union_batches
from statmart.plans.runs import run_dates
from statmart.schemas import ROSTER_RESPONSES, STATS_RESPONSES
from statmart.sources.scratch import materialize
from statmart.sources.tables import table_scan
from statmart.sources.warehouse import Warehouse
from statmart.streaming.runner import run_available_now, replay

FAILURE_SLOTS = "fetch_failure_slots"
OUTAGES = "fetch_outages"
RECEIVED_RESPONSES = "received_answers"
STATS_ROSTER_MATCHES = "stats_roster_matches"

_OUTAGE_GAP_SECONDS = 300
_MATCH_WINDOW_SECONDS = 1_800


def aggregate_failures_by_slot(attempts: DataFrame) -> DataFrame:
    """Aggregate failed attempts by league, team and five-minute slot. All failures in a slot share an outage."""
    slot = time_bucket(col("requested_at"), _OUTAGE_GAP_SECONDS).alias("slot")
    return (
        attempts.filter(col("outcome") != "ok")
        .groupBy("league_id", slot, "team_id")
        .agg(
            F.min("requested_at").alias("first"),
            F.max("requested_at").alias("last"),
            count("*").alias("failures"),
            count_if(col("outcome") == "timeout").alias("timeouts"),
            F.sum("elapsed_ms").alias("lost_ms"),
        )
    )


def sessionize_outages(slots: DataFrame) -> DataFrame:
    """Sessionize each league's slots into outages. A gap of over five minutes between failures starts a new outage.

    The window has one row per slot, so its size is bounded by the time range rather than the league's request volume.
    """
    slot_bounds = slots.groupBy("league_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    window = Window.partitionBy("league_id").orderBy("slot")
    gap_seconds = seconds_between(lag("last").over(window), col("first"))
    flagged = slot_bounds.withColumn("opens", gap_seconds > _OUTAGE_GAP_SECONDS)
    outage_ids = flagged.select(
        "league_id", "slot", count_if("opens").over(window).alias("outage")
    )
    return (
        salted_join(slots, outage_ids, ["league_id", "slot"])
        .groupBy("league_id", "outage")
        .agg(
            F.min("first").alias("first_failure_at"),
            F.max("last").alias("last_failure_at"),
            F.sum("failures").alias("failures"),
            F.sum("timeouts").alias("timeouts"),
            count_distinct("team_id").alias("teams"),
            F.sum("lost_ms").alias("lost_ms"),
        )
        .drop("outage")
    )


def _explode_by_day(intervals: DataFrame) -> DataFrame:
    """Explode each interval from `since` to `until` into one row per `day`, providing an equi-join key."""
    return intervals.withColumn(
        "day", explode(sequence(to_date("since"), to_date("until")))
    )


def _find_adjacent_outages(stored: DataFrame, new_slots: DataFrame) -> DataFrame:
    """Return the intervals of stored outages within five minutes of a new slot's failures."""
    gap = make_dt_interval(secs=lit(_OUTAGE_GAP_SECONDS))
    search_ranges = new_slots.groupBy("league_id", "slot")
    search_ranges = _explode_by_day(
        search_ranges.agg(
            (F.min("first") - gap).alias("since"), (F.max("last") + gap).alias("until")
        )
    )
    recent = stored.filter(
        col("last_failure_at") >= search_ranges.agg(F.min("since")).scalar()
    )
    intervals = _explode_by_day(
        recent.selectExpr(
            "league_id", "first_failure_at AS since", "last_failure_at AS until"
        )
    )
    overlaps = expr(
        "a.league_id = b.league_id AND a.day = b.day AND a.since <= b.until AND b.since <= a.until"
    )
    return (
        intervals.alias("a")
        .join(search_ranges.alias("b"), overlaps, "left_semi")
        .drop("day")
        .distinct()
    )


def track_outages(warehouse: Warehouse, attempts: DataFrame) -> None:
    """Incrementally update the outages table from a stream of attempts, partitioned by each outage's start `day`.

    A failure, however late, can only extend or merge outages within five minutes of it. Only those outages are
    sessionized again, using the slots from their days, and only the affected partitions are rewritten.
    """
    table = warehouse.table(OUTAGES)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_reached(batch_id):
            return
        new_slots = aggregate_failures_by_slot(batch).withColumns(
            {"day": to_date("first"), "batch": lit(batch_id)}
        )
        slots = warehouse.table(FAILURE_SLOTS).append(
            new_slots.sortWithinPartitions("day"), batch_id
        )
        affected_slots = slots.filter(col("batch") == batch_id)
        unchanged = []
        days = []
        if (stored := table.read_if_exists()) is not None:
            adjacent_outages = materialize(
                _explode_by_day(_find_adjacent_outages(stored, affected_slots))
            )
            days = run_dates(
                adjacent_outages.select("day").union(affected_slots.select("day")),
                "day",
            )
            prior_slots = slots.filter(
                col("day").isin(days) & (col("batch") < batch_id)
            )
            prior_slots = salted_join(
                prior_slots,
                adjacent_outages,
                ["league_id", "day"],
                split_by=["team_id"],
            )
            affected_slots = affected_slots.unionByName(
                prior_slots.filter("first BETWEEN since AND until").drop(
                    "since", "until"
                )
            )
            stale_keys = adjacent_outages.select(
                "league_id", col("since").alias("first_failure_at")
            )
            unchanged = [
                stored.filter(col("day").isin(days)).join(
                    stale_keys, stale_keys.columns, "left_anti"
                )
            ]
        recomputed = sessionize_outages(affected_slots).withColumn(
            "day", to_date("first_failure_at")
        )
        table.replace_partitions(
            union_batches([recomputed, *unchanged]), "day", days, batch_id
        )

    run_available_now(attempts.drop("payload"), warehouse, OUTAGES, process_batch)


def stream_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each league's failed roster requests into outages as the attempts stream in."""
    attempts = table_scan(spark, data_dir, ROSTER_RESPONSES).drop("payload")
    return (
        replay(track_outages, (attempts, "requested_at"))
        .table(OUTAGES)
        .read()
        .drop("day")
    )


def _join_stats_to_rosters(stats: DataFrame, rosters: DataFrame) -> DataFrame:
    """Range-join stats to rosters with a 30-minute slot in the join key, splitting hot keys to reduce skew."""
    slot = time_bucket(col("fetched_at"), _MATCH_WINDOW_SECONDS)
    stats = stats.select(
        "stats_response_id", "league_id", "run_date", "fetched_at"
    ).dropna()
    rosters = rosters.select(
        "roster_response_id", "league_id", "run_date", "team_id", "requested_at"
    )
    rosters = rosters.filter(isnotnull("roster_response_id"))
    rosters = rosters.withColumn(
        "slot", time_bucket(col("requested_at"), _MATCH_WINDOW_SECONDS)
    )
    hot_keys = HotKeys.find(
        rosters, ["league_id", "run_date", "slot"], split_by=["roster_response_id"]
    )
    joined = hot_keys.join(
        rosters, stats.withColumn("slot", explode(array(slot, slot + 1)))
    )
    delay = seconds_between(col("fetched_at"), col("requested_at"))
    return joined.filter(delay.between(0, _MATCH_WINDOW_SECONDS)).select(
        "stats_response_id",
        "roster_response_id",
        "league_id",
        "run_date",
        "team_id",
        delay.alias("delay_seconds"),
    )


def match_responses(warehouse: Warehouse, stats: DataFrame, rosters: DataFrame) -> None:
    """Append each pair of a stats response and a roster response for its league and run in the next 30 minutes.

    Responses are stored in a table, and each batch is joined to the other stream's responses for the same runs. No
    watermark is needed, so responses are matched however late they arrive.
    """
    stats = stats.withColumnRenamed("response_id", "stats_response_id")
    rosters = rosters.filter(col("outcome") == "ok").withColumnRenamed(
        "response_id", "roster_response_id"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        responses = warehouse.table(RECEIVED_RESPONSES).append(
            batch.withColumn("batch", lit(batch_id)), batch_id
        )
        incoming = responses.filter(col("batch") == batch_id)
        candidates = responses.filter(col("run_date").isin(run_dates(incoming)))
        pairs = _join_stats_to_rosters(incoming, candidates).unionByName(
            _join_stats_to_rosters(candidates.filter(col("batch") < batch_id), incoming)
        )
        warehouse.table(STATS_ROSTER_MATCHES).append(pairs, batch_id)

    run_available_now(
        union_batches([stats, rosters]).drop("payload", "outcome", "elapsed_ms"),
        warehouse,
        STATS_ROSTER_MATCHES,
        process_batch,
    )


def read_matches(warehouse: Warehouse) -> DataFrame:
    """Return the pairs matched so far, plus a row with null roster columns for each unmatched stats response."""
    pairs = warehouse.table(STATS_ROSTER_MATCHES).read()
    stats = (
        warehouse.table(RECEIVED_RESPONSES)
        .read()
        .select("stats_response_id", "league_id", "run_date")
        .dropna()
    )
    matched_ids = pairs.select("stats_response_id").distinct()
    return union_batches(
        [pairs, stats.join(matched_ids, "stats_response_id", "left_anti")]
    )


def stream_stats_roster_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed stats responses to the roster responses that followed them, keeping unmatched stats responses."""
    stats, rosters = (
        table_scan(spark, data_dir, name).drop("payload")
        for name in (STATS_RESPONSES, ROSTER_RESPONSES)
    )
    return read_matches(
        replay(match_responses, (stats, "fetched_at"), (rosters, "requested_at"))
    )
