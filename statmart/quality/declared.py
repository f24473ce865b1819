"""Data quality checks declared on the warehouse, and queries that report their violations."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
)

from statmart.functions.times import job_timestamp
from statmart.operators.checks import (
    MIN_ZERO,
    NOT_NULL,
    RELATIONSHIP,
    UNIQUE,
    Check,
    build_check_report,
    count_negative_rows,
    find_null_rows,
    find_orphan_rows,
    classify_range_violation,
    find_duplicate_values,
    with_freshness,
)
from statmart.operators.rows import union_with_label, union_batches
from statmart.schemas import (
    COACHES,
    COUNTING_STATS,
    FACT,
    PLAYERS,
    PCT_COLUMNS,
    TEAM_NAMES,
    TEAMS,
)
from statmart.sources.scratch import materialize_with_metrics
from statmart.sources.tables import RAW_TABLE_NAMES, RawTables, read_table


def _primary_key_checks(relation: str, column: str) -> tuple[Check, Check]:
    return Check(relation, column, NOT_NULL), Check(relation, column, UNIQUE)


DECLARED_CHECKS = (
    *_primary_key_checks(PLAYERS, "player_id"),
    *_primary_key_checks(TEAMS, "team_id"),
    *_primary_key_checks(COACHES, "coach_id"),
    Check(COACHES, "team_id", RELATIONSHIP, TEAMS),
    Check(FACT, "player_id", NOT_NULL),
    Check(FACT, "player_id", RELATIONSHIP, PLAYERS),
    Check(FACT, "team_id", NOT_NULL),
    Check(FACT, "team_id", RELATIONSHIP, TEAMS),
    *_primary_key_checks(TEAM_NAMES, "team_abbreviation"),
    *_primary_key_checks(f"stg_{PLAYERS}", "player_id"),
    *_primary_key_checks(f"stg_{TEAMS}", "team_id"),
    *_primary_key_checks(f"stg_{COACHES}", "coach_id"),
    *_primary_key_checks(f"stg_{FACT}", "player_id"),
    Check(f"stg_{FACT}", "team_id", NOT_NULL),
    Check(f"stg_{FACT}", "points", MIN_ZERO),
    Check(f"stg_{FACT}", "rebounds", MIN_ZERO),
    Check("incremental", "player_id", NOT_NULL),
    Check("incremental", "team_id", NOT_NULL),
    Check("mart", "avg_total_points", MIN_ZERO),
)

# Inclusive bounds for the fact table's measures; None means unbounded.
VALUE_RANGES = {
    "pts": (0, None),
    "reb": (0, None),
    **dict.fromkeys(PCT_COLUMNS, (0, 1)),
}

WARN_AFTER = timedelta(days=3)
ERROR_AFTER = timedelta(days=7)


def _get_input_table_checks(kind: str) -> list[Check]:
    """Return the declared checks of one kind on input tables. Staging views map to raw tables, whose rows they share."""
    resolved = (
        Check(c.relation.removeprefix("stg_"), c.column, c.kind, c.parent)
        for c in DECLARED_CHECKS
    )
    return [
        c
        for c in dict.fromkeys(resolved)
        if c.kind == kind and c.relation in (*RAW_TABLE_NAMES, TEAM_NAMES)
    ]


def _get_existing_columns(df: DataFrame, *columns: str) -> list[str]:
    return [name for name in columns if name in df.columns]


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input rows that fail a declared not-null check, once per failed check."""

    def find_violations(check: Check) -> DataFrame:
        table = read_table(spark, data_dir, check.relation)
        return find_null_rows(table, check.column).select(
            *check.labels(), *_get_existing_columns(table, "run_date", "line_id")
        )

    return union_batches(map(find_violations, _get_input_table_checks(NOT_NULL)))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key values that fail a declared uniqueness check within their run, with occurrence counts."""

    def find_violations(check: Check) -> DataFrame:
        table = read_table(spark, data_dir, check.relation)
        scope = _get_existing_columns(table, "run_date")
        key_value = col(check.column).cast("string").alias("key_value")
        return find_duplicate_values(table, check.column, scope).select(
            *check.labels(), *scope, key_value, "occurrences"
        )

    return union_batches(map(find_violations, _get_input_table_checks(UNIQUE)))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact and coach rows that reference a player or team missing from the same run."""

    def find_violations(check: Check) -> DataFrame:
        child = read_table(spark, data_dir, check.relation)
        parent = read_table(spark, data_dir, check.parent)
        orphans = find_orphan_rows(
            child.select("run_date", "line_id", check.column),
            check.column,
            parent,
            ["run_date"],
        )
        return orphans.select(
            *check.labels(),
            "run_date",
            "line_id",
            col(check.column).alias("missing_id"),
        )

    return union_batches(map(find_violations, _get_input_table_checks(RELATIONSHIP)))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-range fact values: negative points or rebounds, and percentages outside [0, 1]."""
    range_checks = {
        name: classify_range_violation(col(name), *bounds)
        for name, bounds in VALUE_RANGES.items()
    }
    check_results = (
        struct(
            lit(name).alias("column_name"),
            col(name).alias("bad_value"),
            side.alias("side"),
        )
        for name, side in range_checks.items()
    )
    invalid_rows = read_table(spark, data_dir, FACT).filter(
        coalesce(*range_checks.values()).isNotNull()
    )
    return invalid_rows.select(
        "line_id", "run_date", inline(array(*check_results))
    ).filter(isnotnull("side"))


def check_not_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per run, the fact rows in which any counting stat is negative."""
    return count_negative_rows(
        read_table(spark, data_dir, FACT), COUNTING_STATS, ["run_date"]
    )


def violations_by_run(raw: RawTables) -> DataFrame:
    """Count violations per run and key check on the raw tables, with the `change` from the previous run."""
    kinds = (NOT_NULL, UNIQUE, RELATIONSHIP)
    checks = [
        check
        for kind in kinds
        for check in _get_input_table_checks(kind)
        if check.relation in RAW_TABLE_NAMES
    ]
    report = build_check_report(
        raw.by_name(), checks, scope="run_date", per_scope=True
    ).drop("rows_checked")
    window = Window.partitionBy("relation", "column_name", "check_name").orderBy(
        "run_date"
    )
    return report.withColumn(
        "change", col("violations") - lag("violations").over(window)
    )


def check_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track key check violations across runs to show which week introduced a failure and whether it is growing."""
    return violations_by_run(RawTables.read(spark, data_dir))


def fact_freshness(fact: DataFrame, check_time: datetime | None = None) -> DataFrame:
    """Return the age and freshness status of the latest load timestamp, overall and per team.

    `check_time` defaults to 00:00 on the day after the latest run.
    """
    max_loaded_at = F.max("loaded_at").alias("loaded_at")
    teams = fact.groupBy("team_id").agg(
        max_loaded_at, F.max("run_date").alias("run_date")
    )
    teams, metrics = materialize_with_metrics(
        teams, now=day_after_latest_run().cast("string")
    )
    load_times = union_with_label(
        {
            "team": teams.filter(isnotnull("team_id")).drop("run_date"),
            "table": teams.agg(max_loaded_at),
        },
        "scope",
    )
    now = (
        job_timestamp(check_time)
        if check_time
        else lit(metrics["now"]).cast("timestamp_ntz")
    )
    load_times = load_times.withColumnRenamed("loaded_at", "max_loaded_at")
    return with_freshness(load_times, "max_loaded_at", now, WARN_AFTER, ERROR_AFTER)


def day_after_latest_run() -> Column:
    """Return an aggregate expression for the default freshness check time: 00:00 on the day after the latest run."""
    return date_add(F.max("run_date"), 1).cast("timestamp_ntz")


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the age of the latest fact load, overall and per team: warn after three days, error after seven."""
    return fact_freshness(read_table(spark, data_dir, FACT))
