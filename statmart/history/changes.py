"""Fact table changes over time: change feeds, weekly increments, recent form and point-in-time totals.

All windows partition the weekly stat lines by player and team, so each partition has at most one row per run.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from statmart.functions.logic import any_negative, is_distinct_from
from statmart.functions.metrics import production
from statmart.functions.numbers import safe_divide
from statmart.plans.lines import deduplicate_timelines, with_impact
from statmart.plans.runs import next_run, previous_run, run_dates
from statmart.schemas import COUNTING_STATS, FACT, LINE_KEY, MEASURES
from statmart.sources.tables import read_table

_FORM_DAYS = 28
_DAYS_PER_WEEK = 7


def _line_history_window() -> WindowSpec:
    return Window.partitionBy(*LINE_KEY).orderBy(unix_date("run_date"))


def build_change_feed(fact: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between the weekly stat lines of consecutive runs."""
    runs = run_dates(fact)
    lines = deduplicate_timelines(fact, *LINE_KEY).withColumns(
        {
            "before": lag(struct("run_date", *MEASURES)).over(_line_history_window()),
            "seen_next": lead("run_date").over(_line_history_window()),
        }
    )
    changed_columns = concat_ws(
        ",",
        *(
            when(is_distinct_from(col(name), col("before")[name]), name)
            for name in MEASURES
        ),
    )

    def build_event(
        run: Column, change_type: str, columns: Column | None = None
    ) -> Column:
        columns = lit(None).cast("string") if columns is None else columns
        return struct(
            run.alias("run_date"),
            lit(change_type).alias("change_type"),
            columns.alias("changed_columns"),
        )

    is_new = col("before").isNull() | (col("before.run_date") != previous_run(runs))
    upsert_event = when(is_new, build_event(col("run_date"), "insert")).when(
        col("changed") != "", build_event(col("run_date"), "update", col("changed"))
    )
    delete_event = when(
        is_distinct_from(col("seen_next"), next_run(runs)),
        build_event(next_run(runs), "delete"),
    )
    changes = lines.withColumn("changed", changed_columns).select(
        *LINE_KEY, inline(array(upsert_event, delete_event))
    )
    return changes.filter(isnotnull("change_type")).select(
        "run_date", *LINE_KEY, "change_type", "changed_columns"
    )


def run_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the weekly full reloads of the fact table into a feed of inserts, updates and deletes."""
    return build_change_feed(read_table(spark, data_dir, FACT))


def compute_increments(fact: DataFrame) -> DataFrame:
    """Compute deltas between consecutive stat lines per player and team. The first line has a baseline of zero."""
    total_cols = ("mins", *COUNTING_STATS)
    lines = deduplicate_timelines(fact, *LINE_KEY).withColumn(
        "before", lag(struct("run_date", *total_cols)).over(_line_history_window())
    )
    is_first = col("before").isNull()
    deltas = {
        f"{name}_added": col(name) - when(is_first, 0).otherwise(col("before")[name])
        for name in total_cols
    }
    return lines.withColumns(deltas).select(
        "run_date",
        *LINE_KEY,
        datediff("run_date", "before.run_date").alias("days_covered"),
        *deltas,
        any_negative(deltas).alias("revised_down"),
    )


def weekly_stat_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each player's season-to-date totals into increments between runs, and flag downward revisions."""
    return compute_increments(read_table(spark, data_dir, FACT))


def compute_recent_form(fact: DataFrame, lookback_days: int = _FORM_DAYS) -> DataFrame:
    """Compute each stat line's season impact and its impact since the latest line at least `lookback_days` older."""
    lines = deduplicate_timelines(fact, *LINE_KEY).select(
        "run_date", *LINE_KEY, "mins", production().alias("production")
    )
    baseline_window = _line_history_window().rangeBetween(
        Window.unboundedPreceding, -lookback_days
    )
    lines = lines.withColumn(
        "baseline", last(struct("run_date", "mins", "production")).over(baseline_window)
    )

    def subtract_baseline(name: str) -> Column:
        return col(name) - when(col("baseline").isNull(), 0).otherwise(
            col("baseline")[name]
        )

    return lines.select(
        "run_date",
        *LINE_KEY,
        col("baseline.run_date").alias("baseline_date"),
        subtract_baseline("mins").alias("recent_minutes"),
        safe_divide(subtract_baseline("production"), subtract_baseline("mins")).alias(
            "recent_impact"
        ),
        safe_divide(col("production"), col("mins")).alias("season_impact"),
    )


def rolling_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's trailing four-week impact with their season impact at every run."""
    return compute_recent_form(read_table(spark, data_dir, FACT))


def compute_weekly_team_totals(fact: DataFrame) -> DataFrame:
    """Compute point-in-time team totals at seven-day intervals from the first run to the last.

    Each stat line is exploded into only the weeks it is valid for, avoiding a range join between dates and history.
    """
    runs = run_dates(fact)
    first_run, last_run = (
        lit(agg_func(runs, default=None)).cast("date") for agg_func in (min, max)
    )
    last_valid_date = coalesce(
        date_sub(lead("run_date").over(_line_history_window()), 1), last_run
    )
    intervals = with_impact(deduplicate_timelines(fact, *LINE_KEY)).withColumns(
        {
            "from_week": ceil(datediff("run_date", first_run) / _DAYS_PER_WEEK).cast(
                "int"
            ),
            "to_week": floor(
                datediff(last_valid_date, first_run) / _DAYS_PER_WEEK
            ).cast("int"),
        }
    )
    active_lines = intervals.filter("from_week <= to_week").withColumn(
        "week", explode(sequence("from_week", "to_week"))
    )
    return active_lines.groupBy(
        date_add(first_run, col("week") * _DAYS_PER_WEEK).alias("as_of_date"), "team_id"
    ).agg(
        count("*").alias("players"),
        F.sum("pts").alias("total_points"),
        F.sum("mins").alias("total_minutes"),
        avg("impact").alias("avg_impact"),
    )


def team_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's totals as of every week of the season, including weeks without a run."""
    return compute_weekly_team_totals(read_table(spark, data_dir, FACT))
