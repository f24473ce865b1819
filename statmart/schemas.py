"""Schemas of the input tables, the API result sets and the landing files."""

from collections.abc import Mapping

Schema = Mapping[str, str]

FACT = "fact_player_stats"
PLAYERS = "dim_players"
TEAMS = "dim_teams"
COACHES = "dim_coaches"
TEAM_NAMES = "team_names"
CHANGED_FACT = "fact_player_stats_v2"
STATS_RESPONSES = "stats_responses"
STATS_FAILURES = "stats_failures"
ROSTER_RESPONSES = "roster_responses"
LANDING_FILES = "landing_files"

# The twelve season-to-date measures, in table order, mapped to their staging column names.
STAGED_NAMES = {
    "w_pct": "win_percentage",
    "mins": "minutes_played",
    "fg_pct": "field_goal_pct",
    "fg3_pct": "three_point_pct",
    "ft_pct": "free_throw_pct",
    "reb": "rebounds",
    "ast": "assists",
    "stl": "steals",
    "blk": "blocks",
    "tov": "turnovers",
    "pts": "points",
    "plus_minus": "plus_minus",
}
MEASURES = tuple(STAGED_NAMES)
STAGED_MEASURES = tuple(STAGED_NAMES.values())
POSITIVE_STATS = ("pts", "reb", "ast", "stl", "blk")
COUNTING_STATS = (*POSITIVE_STATS, "tov")
SHOOTING_PCT_COLUMNS = ("fg_pct", "fg3_pct", "ft_pct")
PCT_COLUMNS = ("w_pct", *SHOOTING_PCT_COLUMNS)

LINE_KEY = ("player_id", "team_id")
MERGE_KEY = ("player_id", "team_id", "coach_id")

_MEASURE_TYPES = dict.fromkeys(MEASURES, "double")

# Schemas of the four landing files, with fields in file order.
FILE_SCHEMAS: dict[str, Schema] = {
    FACT: {
        "player_id": "bigint",
        "team_id": "bigint",
        **_MEASURE_TYPES,
        "loaded_at": "timestamp_ntz",
    },
    PLAYERS: {
        "player_id": "bigint",
        "player_name": "string",
        "nickname": "string",
        "age": "double",
    },
    TEAMS: {"team_id": "bigint", "team_abbreviation": "string"},
    COACHES: {
        "team_id": "bigint",
        "coach_id": "bigint",
        "first_name": "string",
        "last_name": "string",
    },
}

# The combined columns of all four files, for results that span the star schema.
STAR_COLUMNS = (
    *MERGE_KEY,
    "player_name",
    "nickname",
    "age",
    "team_abbreviation",
    "first_name",
    "last_name",
    *MEASURES,
)

# The columns extracted from the API result sets.
PLAYER_LINE_SCHEMA: Schema = {
    **FILE_SCHEMAS[PLAYERS],
    **FILE_SCHEMAS[TEAMS],
    **_MEASURE_TYPES,
}
STAFF_SCHEMA: Schema = {**FILE_SCHEMAS[COACHES], "coach_type": "string"}

_LINE_METADATA_SCHEMA = {"line_id": "bigint", "run_date": "date"}
_RESPONSE_SCHEMA = {"response_id": "bigint", "run_date": "date", "league_id": "bigint"}
_ATTEMPT_SCHEMA = {
    "requested_at": "timestamp_ntz",
    "elapsed_ms": "int",
    "outcome": "string",
    "payload": "string",
}

TABLE_SCHEMAS: dict[str, Schema] = {
    **{
        name: {**_LINE_METADATA_SCHEMA, **schema}
        for name, schema in FILE_SCHEMAS.items()
    },
    TEAM_NAMES: {"team_abbreviation": "string", "team_name": "string"},
    STATS_RESPONSES: {
        **_RESPONSE_SCHEMA,
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
    STATS_FAILURES: {
        "failure_id": "bigint",
        "run_date": "date",
        "league_id": "bigint",
        **_ATTEMPT_SCHEMA,
    },
    ROSTER_RESPONSES: {**_RESPONSE_SCHEMA, "team_id": "bigint", **_ATTEMPT_SCHEMA},
    LANDING_FILES: {
        "file_id": "bigint",
        "run_date": "date",
        "league_id": "bigint",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "csv_text": "string",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema mapping to a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
