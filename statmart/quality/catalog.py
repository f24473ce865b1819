"""The data dictionary: descriptions, declared checks and completeness for each warehouse column."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from statmart.models.incremental import INCREMENTAL
from statmart.models.marts import MART, PER_MINUTE, PLAYER_TEAM, build_models
from statmart.operators.rows import create_literal_df, union_with_label
from statmart.plans.staging import staging_views
from statmart.quality.declared import DECLARED_CHECKS
from statmart.schemas import COUNTING_STATS, POSITIVE_STATS, STAGED_NAMES, TEAM_NAMES
from statmart.sources.tables import RawTables, read_table
from statmart.sources.warehouse import Warehouse

CATALOG = "catalog"

_CHECK_RELATION_NAMES = {INCREMENTAL: "incremental", MART: "mart"}
_ENTRY_SCHEMA = {
    "relation": "string",
    "position": "int",
    **dict.fromkeys(["column_name", "data_type", "meaning", "checks"], "string"),
}
_MEASURE_DESCRIPTIONS = {
    "w_pct": "Share of games won",
    "mins": "Minutes played so far this season",
    "fg_pct": "Share of field goals made",
    "fg3_pct": "Share of three-point shots made",
    "ft_pct": "Share of free throws made",
    **{
        name: f"{STAGED_NAMES[name].capitalize()} so far this season"
        for name in COUNTING_STATS
    },
    "plus_minus": "Score margin while on the court",
}
_COLUMN_DESCRIPTIONS = {
    "line_id": "Delivered line; a lower one came first",
    "run_date": "Weekly run that brought the row",
    "loaded_at": "When the row was loaded or built, in UTC",
    **{
        f"{entity}_id": f"Id of the {entity}"
        for entity in ("league", "player", "team", "coach")
    },
    **{
        f"{entity}_name": f"Full name of the {entity}"
        for entity in ("player", "team", "coach")
    },
    "first_name": "First name of the coach",
    "last_name": "Last name of the coach",
    "nickname": "Nickname of the player",
    "age": "Age of the player in years",
    "team_abbreviation": "Short code of the team",
    **_MEASURE_DESCRIPTIONS,
    **{
        STAGED_NAMES[name]: description
        for name, description in _MEASURE_DESCRIPTIONS.items()
    },
    **{
        f"{STAGED_NAMES[name]}_per_minute": f"{STAGED_NAMES[name].capitalize()} per minute played"
        for name in POSITIVE_STATS
    },
    "player_impact_score": "Points, rebounds, assists, steals and blocks, less turnovers, per minute",
    "pairings": "Rows of the same player that this row is paired with",
    "scored_pairings": "Paired rows that have an impact score",
    "score_total": "Sum of the paired impact scores",
    "total_players": "Distinct players",
    "win_pct": "Mean share of games won, as a percentage",
    "avg_player_impact": "Mean of the paired impact scores",
    **{
        f"avg_total_{STAGED_NAMES[name]}": f"Sum of {STAGED_NAMES[name]} over all pairings"
        for name in COUNTING_STATS
    },
    "impact_rank": "Place by mean impact; teams without one come first",
}


def describe_relations(
    spark: SparkSession, relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per column of each relation, with its type, description, checks, row count and null count."""

    def format_checks(relation: str, column: str) -> str | None:
        target = (_CHECK_RELATION_NAMES.get(relation, relation), column)
        return (
            ",".join(
                check.kind
                for check in DECLARED_CHECKS
                if (check.relation, check.column) == target
            )
            or None
        )

    def profile_columns(df: DataFrame) -> DataFrame:
        count_exprs = ", ".join(f"count(`{name}`)" for name in df.columns)
        totals = df.selectExpr(
            "count(*) AS row_count", f"array({count_exprs}) AS filled"
        )
        exploded = totals.select("row_count", posexplode("filled"))
        return exploded.selectExpr(
            "pos + 1 AS position", "row_count", "row_count - col AS null_count"
        )

    entries = [
        (
            relation,
            position,
            column,
            data_type,
            _COLUMN_DESCRIPTIONS.get(column),
            format_checks(relation, column),
        )
        for relation, df in relations.items()
        for position, (column, data_type) in enumerate(df.dtypes, 1)
    ]
    column_stats = union_with_label(
        {relation: profile_columns(df) for relation, df in relations.items()},
        "relation",
    )
    return create_literal_df(spark, entries, _ENTRY_SCHEMA).join(
        column_stats, ["relation", "position"]
    )


def write_catalog(
    warehouse: Warehouse, raw: RawTables, team_names: DataFrame
) -> DataFrame:
    """Write and return the catalog of the raw tables, team name lookup, staging views and built models."""
    models = {
        name: warehouse.table(name).read()
        for name in (INCREMENTAL, PER_MINUTE, PLAYER_TEAM, MART)
    }
    relations = {
        **raw.by_name(),
        TEAM_NAMES: team_names,
        **staging_views(raw),
        **models,
    }
    return warehouse.table(CATALOG).replace(
        describe_relations(warehouse.spark, relations)
    )


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, then document every column from the raw tables to the mart."""
    warehouse = Warehouse.scratch(spark)
    raw = RawTables.read(spark, data_dir)
    team_names = read_table(spark, data_dir, TEAM_NAMES)
    build_models(warehouse, raw, team_names)
    return write_catalog(warehouse, raw, team_names)
