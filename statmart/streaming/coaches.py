"""Detect head coach appointments and departures in a stream of weekly coach listings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from statmart.functions.logic import is_distinct_from
from statmart.operators.joins import salted_join
from statmart.schemas import COACHES
from statmart.sources.scratch import materialize
from statmart.sources.tables import table_scan
from statmart.sources.warehouse import Warehouse
from statmart.streaming.runner import run_available_now, replay

COACH_EVENTS = "coach_events"
LATEST_LISTINGS = "latest_coach_listings"

_LISTING_KEY = ["team_id", "run_date", "coach_id"]


def _with_adjacent_runs(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("run_date")
    return df.withColumns(
        {
            f"{prefix}_before": lag("run_date").over(window),
            f"{prefix}_after": lead("run_date").over(window),
        }
    )


def _with_team_and_coach_runs(listings: DataFrame) -> DataFrame:
    """Add the previous and next run dates for each listing's team and for its (team, coach) pair."""
    team_runs = _with_adjacent_runs(
        listings.select("team_id", "run_date").distinct(), ["team_id"], "team"
    )
    coach_runs = _with_adjacent_runs(listings, ["team_id", "coach_id"], "coach")
    return salted_join(
        coach_runs, team_runs, ["team_id", "run_date"], sized_by=listings
    )


def _detect_change_events(listings: DataFrame) -> DataFrame:
    def build_event(event_type: str, run_col: str, prev_run_col: str) -> Column:
        return struct(
            col(run_col).alias("on"),
            lit(event_type).alias("event"),
            col(prev_run_col).alias("previous"),
        )

    is_appointment = col("is_new") & (
        isnull("team_before")
        | is_distinct_from(col("coach_before"), col("team_before"))
    )
    is_departure = is_distinct_from(col("coach_after"), col("team_after"))
    candidate_events = array(
        when(is_appointment, build_event("appointed", "run_date", "team_before")),
        when(is_departure, build_event("left", "team_after", "run_date")),
    )
    events = listings.select("team_id", "coach_id", inline(candidate_events)).filter(
        isnotnull("event")
    )
    return events.select("team_id", "on", "coach_id", "event", "previous").toDF(
        *_LISTING_KEY, "event", "previous_run_date"
    )


def track_coaches(warehouse: Warehouse, coaches: DataFrame) -> None:
    """Append an event for each coach that a team gained or lost since it was last listed.

    Runs must arrive complete and in chronological order. Events are committed before the listing state, so a batch
    replayed after a failure between the two commits still sees its original state.
    """
    state = warehouse.table(LATEST_LISTINGS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state.has_reached(batch_id):
            return
        listings = materialize(batch.distinct()).withColumn("is_new", lit(True))
        stored = state.read_if_exists()
        if stored is not None:
            listings = listings.unionByName(stored.withColumn("is_new", lit(False)))
        listings = materialize(_with_team_and_coach_runs(listings))
        warehouse.table(COACH_EVENTS).append(_detect_change_events(listings), batch_id)
        state.replace(
            listings.filter(isnull("team_after")).select(*_LISTING_KEY), batch_id
        )

    run_available_now(
        coaches.select(*_LISTING_KEY).dropna(), warehouse, COACH_EVENTS, process_batch
    )


def stream_coach_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a weekly load shows that a team gained or lost a head coach."""
    return (
        replay(track_coaches, (table_scan(spark, data_dir, COACHES), "run_date"))
        .table(COACH_EVENTS)
        .read()
    )
