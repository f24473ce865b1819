"""Enrich fact rows with the player, team and head coaches from the same run.

All three dimensions grow with the fact table, so none is explicitly broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, desc_nulls_last, expr

from statmart.operators.incremental import (
    filter_above_high_water_mark,
    with_batch_high_water_marks,
)
from statmart.operators.joins import (
    HotKeys,
    KeySample,
    lookup_join,
    get_max_rows_per_key,
    is_auto_broadcast,
)
from statmart.operators.rows import keep_first
from statmart.plans.lines import first_per_run
from statmart.plans.staging import coach_name, stage_fact
from statmart.schemas import LINE_KEY, MERGE_KEY, STAGED_MEASURES
from statmart.sources.scratch import materialize
from statmart.sources.tables import RawTables

NAME_COLUMNS = ("player_name", "team_abbreviation", "coach_name")
ENRICHED_COLUMNS = (
    *(
        "player_id",
        "player_name",
        "team_id",
        "team_abbreviation",
        "coach_id",
        "coach_name",
    ),
    *STAGED_MEASURES,
    "loaded_at",
)

_PLAYER_IN_RUN = ("player_id", "run_date")
_TEAM_IN_RUN = ("team_id", "run_date")

# Lower the salting threshold by this factor when partitioning by team, so sorting all its runs can't cause a straggler.
_TEAM_SALT_FACTOR = 16


def sample_keys(fact: DataFrame, limit: int | None = None) -> KeySample:
    """Sample the fact table in a single scan to detect hot teams and players and to list all runs."""
    return KeySample.draw(fact, [*LINE_KEY, "line_id"], batch=["run_date"], limit=limit)


def _find_hot_keys(
    raw: RawTables,
    keys: tuple[str, ...],
    split_by: str = "line_id",
    sample: KeySample | None = None,
) -> HotKeys:
    rows, limit = (sample.rows, sample.limit) if sample else (raw.fact, None)
    return HotKeys.find(rows, keys, limit, split_by=[split_by])


def enrich_player_stats(raw: RawTables) -> DataFrame:
    """Left join each fact row to all matching dimension rows from the same run, returning every combination."""
    players = raw.players.select(*_PLAYER_IN_RUN, "player_name")
    teams = raw.teams.select(*_TEAM_IN_RUN, "team_abbreviation")
    coaches = raw.coaches.select(*_TEAM_IN_RUN, "coach_id", coach_name())
    enriched = _find_hot_keys(raw, _PLAYER_IN_RUN).attach(
        stage_fact(raw.fact), players, may_repeat=True
    )
    enriched = _find_hot_keys(raw, _TEAM_IN_RUN).attach(
        enriched, teams, coaches, may_repeat=True
    )
    return enriched.select("line_id", "run_date", *ENRICHED_COLUMNS)


def enrich_with_duplicate_counts(raw: RawTables) -> DataFrame:
    """Build the subset of `enrich_player_stats` the marts need, collapsing duplicate matches into a `copies` count."""

    def count_by(
        dimension: DataFrame, count_col: str, *columns: Column | str
    ) -> DataFrame:
        return dimension.groupBy(*columns).agg(count("*").alias(count_col))

    players = count_by(raw.players, "n_players", *_PLAYER_IN_RUN)
    teams = count_by(raw.teams, "n_teams", *_TEAM_IN_RUN, "team_abbreviation")
    coaches = count_by(raw.coaches, "n_coaches", *_TEAM_IN_RUN, coach_name())
    enriched = _find_hot_keys(raw, _TEAM_IN_RUN, "player_id").attach(
        stage_fact(raw.fact), teams, coaches
    )
    # Only duplicated players affect the count, so filtering to them keeps the lookup small.
    enriched = lookup_join(
        enriched,
        materialize(players.filter("n_players > 1")),
        _PLAYER_IN_RUN,
        sized_by=raw.fact,
    )
    copies = expr("nvl(n_players, 1) * nvl(n_teams, 1) * nvl(n_coaches, 1)")
    return enriched.withColumn("copies", copies).drop(
        "n_players", "n_teams", "n_coaches"
    )


def _winners(
    raw: RawTables,
    fact: DataFrame,
    keys: tuple[str, ...],
    sample: KeySample,
    by_team: bool = False,
) -> DataFrame:
    """Return the latest enriched row per key, ordered by run date and then load timestamp.

    Ties go to the first delivered fact, player, team and coach row. These four tie-breaks are independent, so each
    table is deduplicated separately, duplicates never fan out, and player names are joined only to the retained rows.
    """
    players = first_per_run(raw.players, "player_id").select(
        *_PLAYER_IN_RUN, "player_name"
    )
    teams = first_per_run(raw.teams, "team_id").select(
        *_TEAM_IN_RUN, "team_abbreviation"
    )
    coaches = keep_first(raw.coaches, [*_TEAM_IN_RUN, "coach_id"], ["line_id"])
    coaches = coaches.select(*_TEAM_IN_RUN, "coach_id", coach_name())
    order_by = [desc("run_date"), desc_nulls_last("loaded_at"), "line_id"]
    hot_players = _find_hot_keys(raw, _PLAYER_IN_RUN, sample=sample)
    if by_team:
        hot_teams = _find_hot_keys(raw, ("team_id",), "player_id", sample)
        teams_with_coaches = teams.join(
            coaches.dropna(subset=["team_id"]), list(_TEAM_IN_RUN), "full"
        )
        enriched = hot_teams.attach_in_pieces(
            stage_fact(fact), teams_with_coaches, also_on=["run_date"]
        )
        enriched = hot_players.attach_in_pieces(
            hot_teams.keep_first(enriched, keys, order_by), players
        )
    else:
        enriched = _find_hot_keys(raw, _TEAM_IN_RUN, sample=sample).attach(
            stage_fact(fact), teams, coaches
        )
        enriched = hot_players.attach(keep_first(enriched, keys, order_by), players)
    return enriched.select(*ENRICHED_COLUMNS, "run_date")


def build_merge_candidates(
    raw: RawTables, sample: KeySample | None = None
) -> DataFrame:
    """Build the merge source for the incremental table: one enriched row per run, player, team and coach.

    Pass an existing `sample_keys` result for these runs as `sample` to avoid an extra scan.
    """
    return _winners(
        raw, raw.fact, (*MERGE_KEY, "run_date"), sample or sample_keys(raw.fact)
    )


def merge_all_runs(raw: RawTables, by_team: bool = False) -> DataFrame:
    """Build the incremental table as if all runs were merged sequentially into an empty table.

    A merge never lowers the table's maximum timestamp, so each run's high-water mark is the maximum timestamp of the
    preceding runs. All marks are therefore known up front, and each key keeps its latest row that passed the filter.

    Use `by_team` when executing the plan under `allow_subset_key_joins`. It co-locates all runs of a team in one task,
    which both joins and deduplicates them, so the fact table is shuffled once instead of twice. If Spark broadcasts
    teams and coaches, there is only one shuffle anyway.
    """
    new_rows = filter_above_high_water_mark(
        with_batch_high_water_marks(raw.fact, "loaded_at", "run_date"), "loaded_at"
    )
    by_team = by_team and not (
        is_auto_broadcast(raw.teams) and is_auto_broadcast(raw.coaches)
    )
    limit = (
        max(get_max_rows_per_key(new_rows.sparkSession) // _TEAM_SALT_FACTOR, 1)
        if by_team
        else None
    )
    return _winners(raw, new_rows, MERGE_KEY, sample_keys(raw.fact, limit), by_team)
