"""Build the ranked team summary from enriched rows.

The published mart joins each row to the score of every row for the same player, so a player with k rows fans out to
k * k pairs. The summary uses weights instead of expanding them. Its input has one row per stats row and team name, with:

- `pairings`: the number of pairs the row represents;
- `scored_pairings`: the number of those pairs with a non-null score;
- `score_total`: the sum of those scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from statmart.functions.metrics import impact_score, per_minute_rates
from statmart.functions.numbers import safe_divide, round_half_up
from statmart.operators.joins import HotKeys, lookup_join, salted_join
from statmart.operators.ordered import rank_rounded
from statmart.schemas import COUNTING_STATS, POSITIVE_STATS, STAGED_NAMES
from statmart.sources.scratch import materialize

MART_KEY = ("team_name", "coach_name")
BOX_SCORE = (
    "minutes_played",
    "win_percentage",
    "points",
    "assists",
    "steals",
    "blocks",
    "turnovers",
    "rebounds",
)
SCORE = "player_impact_score"

_PLAYER_TEAM = ("player_id", "team_id", "team_abbreviation", *MART_KEY, *BOX_SCORE)
_WEIGHTS = ("pairings", "scored_pairings", "score_total")
_PAIRED_ROWS_PER_TASK = 1_000


def per_minute_stats(stats: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Select the ids and box score from staged rows, adding five per-minute rates and the impact score."""
    rates = per_minute_rates(POSITIVE_STATS, staged=True)
    return stats.select(
        *id_cols,
        *BOX_SCORE,
        *(
            rate.alias(f"{STAGED_NAMES[name]}_per_minute")
            for name, rate in rates.items()
        ),
        impact_score(staged=True).alias(SCORE),
        "loaded_at",
    )


def join_team_names(stats: DataFrame, team_names: DataFrame) -> DataFrame:
    """Left join the lookup on the exact abbreviation, keeping all matches. Unmatched rows get a null `team_name`."""
    return lookup_join(stats, team_names, ["team_abbreviation"])


def player_team_pairs(stats: DataFrame, scores: DataFrame) -> DataFrame:
    """Expand the pairs by joining each row of `stats`, which must include `team_name`, to all its player's scores.

    The output is quadratic in a player's row count, so the salting threshold is much lower than in other joins.
    """
    rows = stats.select(*_PLAYER_TEAM, "loaded_at")
    hot_keys = HotKeys.find(
        scores, ["player_id"], _PAIRED_ROWS_PER_TASK, split_by=["team_id"]
    )
    return hot_keys.join(rows, scores.select("player_id", SCORE), "left").select(
        *_PLAYER_TEAM, SCORE, "loaded_at"
    )


def build_player_team_shared_scores(
    stats: DataFrame,
    scores: DataFrame,
    team_names: DataFrame,
    by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Build the summary input, pairing each row with all its player's `scores` within each `by` group.

    `copies` names a weight column in both DataFrames that holds the number of identical rows each row represents.
    """
    weight = col(copies) if copies else lit(1)
    join_keys = [*by, "player_id"]
    score_totals = scores.groupBy(*join_keys).agg(
        F.sum(weight).alias("n_partners"),
        F.sum(when(col(SCORE).isNotNull(), weight)).alias("n_scores"),
        F.sum(weight * col(SCORE)).alias("score_sum"),
    )
    joined = salted_join(
        stats, score_totals, join_keys, "left", split_by=["coach_name", "points"]
    )
    return join_team_names(joined, team_names).select(
        *by,
        *_PLAYER_TEAM,
        (weight * coalesce("n_partners", lit(1))).alias("pairings"),
        (weight * coalesce("n_scores", lit(0))).alias("scored_pairings"),
        (weight * col("score_sum")).alias("score_total"),
        "loaded_at",
    )


def build_player_team_own_scores(stats: DataFrame, team_names: DataFrame) -> DataFrame:
    """Build the summary input, giving each row a weight of one and only its own score."""
    score = impact_score(staged=True)
    weights = dict(zip(_WEIGHTS, (lit(1), score.isNotNull().cast("int"), score)))
    return (
        join_team_names(stats, team_names)
        .withColumns(weights)
        .select(*_PLAYER_TEAM, *_WEIGHTS, "loaded_at")
    )


def team_summary(player_team: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate player count, win percentage, mean impact and six totals per team name and coach.

    The totals are sums, although their published names start with `avg_total_`. Counting distinct players makes Spark
    aggregate by player first, which also distributes the largest team across all tasks.
    """

    def weighted_sum(name: str) -> Column:
        return F.sum(col(name) * col("pairings"))

    win_pct_weight = F.sum(when(col("win_percentage").isNotNull(), col("pairings")))
    count_cols = [STAGED_NAMES[name] for name in COUNTING_STATS]
    # Pair counts for a placeholder id grow quadratically with its rows, so cast to double to avoid integer overflow.
    weighted = player_team.withColumns(
        {name: col(name).cast("double") for name in _WEIGHTS}
    )
    return weighted.groupBy(*by, *MART_KEY).agg(
        count_distinct("player_id").alias("total_players"),
        round_half_up(
            100 * safe_divide(weighted_sum("win_percentage"), win_pct_weight)
        ).alias("win_pct"),
        round_half_up(
            safe_divide(F.sum("score_total"), F.sum("scored_pairings"))
        ).alias("avg_player_impact"),
        *(
            round_half_up(weighted_sum(name)).alias(f"avg_total_{name}")
            for name in count_cols
        ),
    )


def ranked_team_summary(player_team: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `team_summary` with an `impact_rank`. Ties share a rank, and teams with a null score rank first."""
    return rank_rounded(
        materialize(team_summary(player_team, by)),
        by,
        "avg_player_impact",
        "impact_rank",
    )


def order_by_impact(mart: DataFrame) -> DataFrame:
    """Sort the mart for display. Stored tables don't preserve row order, so apply this on read."""
    return mart.orderBy("impact_rank", *MART_KEY)
