"""Full-table CSV import and export for the manually maintained team-name lookup and the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    trim,
    upper,
    when,
)

from statmart.schemas import PLAYERS, TABLE_SCHEMAS, TEAM_NAMES, TEAMS, to_ddl
from statmart.sources.csv_files import csv_export, csv_load
from statmart.sources.scratch import scratch_folder
from statmart.sources.tables import read_table
from statmart.sources.warehouse import Warehouse

_TEAM_CODE_COL = "team_abbreviation"


def load_team_names(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Overwrite the lookup table from a CSV file with a header row, and return the table."""
    return warehouse.table(TEAM_NAMES).replace(
        csv_load(warehouse.spark, csv_path, to_ddl(TABLE_SCHEMAS[TEAM_NAMES]))
    )


def audit_team_names(team_names: DataFrame, teams: DataFrame) -> DataFrame:
    """Flag null or duplicate lookup codes in `problem`, and count the distinct `teams` that use each row's code."""
    entry_counts = team_names.groupBy(_TEAM_CODE_COL).agg(count("*").alias("entries"))
    team_counts = teams.groupBy(_TEAM_CODE_COL).agg(
        count_distinct("team_id").alias("teams")
    )
    problem = when(col(_TEAM_CODE_COL).isNull(), "null_code").when(
        col("entries") > 1, "repeated_code"
    )
    audited = (
        team_names.join(entry_counts, _TEAM_CODE_COL, "left")
        .join(team_counts, _TEAM_CODE_COL, "left")
        .fillna(0, ["teams"])
    )
    return audited.select(
        _TEAM_CODE_COL, "team_name", problem.alias("problem"), "teams"
    )


def seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the team-name lookup to CSV, reload it, validate its key and count the teams that match each entry."""
    path = scratch_folder(spark, TEAM_NAMES)
    csv_export(read_table(spark, data_dir, TEAM_NAMES), path)
    return audit_team_names(
        load_team_names(Warehouse.scratch(spark), path),
        read_table(spark, data_dir, TEAMS),
    )


def find_unmapped_codes(team_names: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the codes in use that have no name in the lookup, with their team count and first and last run.

    `suggested_name` is set if the code matches exactly one distinct name when case and padding are ignored.
    """
    normalized_code = upper(trim(_TEAM_CODE_COL)).alias("tidy_code")
    mapped_codes = team_names.filter(col("team_name") != "")
    unique_name = when(F.min("team_name") == F.max("team_name"), F.min("team_name"))
    suggestions = mapped_codes.groupBy(normalized_code).agg(
        unique_name.alias("suggested_name")
    )
    used_codes = (
        teams.filter(isnotnull(_TEAM_CODE_COL))
        .groupBy(_TEAM_CODE_COL)
        .agg(
            count_distinct("team_id").alias("teams"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
        )
    )
    unmapped_codes = used_codes.join(mapped_codes, _TEAM_CODE_COL, "left_anti").select(
        "*", normalized_code
    )
    return unmapped_codes.join(suggestions, "tidy_code", "left").drop("tidy_code")


def team_name_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the team codes that have no name in the mart, so that maintainers can update the lookup."""
    return find_unmapped_codes(
        read_table(spark, data_dir, TEAM_NAMES), read_table(spark, data_dir, TEAMS)
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the players table to CSV and reload it. Values are preserved, except that empty strings become null."""
    players = read_table(spark, data_dir, PLAYERS)
    path = scratch_folder(spark, PLAYERS)
    csv_export(players, path)
    return csv_load(spark, path, players.schema)
