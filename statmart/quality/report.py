"""The data quality job: run all declared checks and store the report."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from statmart.models.marts import with_impact_score
from statmart.operators.checks import (
    build_check_report,
    count_negative_rows,
    with_freshness,
)
from statmart.operators.rows import union_batches
from statmart.plans.enrichment import merge_all_runs
from statmart.plans.marts import build_player_team_shared_scores, team_summary
from statmart.plans.staging import staging_views
from statmart.quality.declared import (
    DECLARED_CHECKS,
    ERROR_AFTER,
    WARN_AFTER,
    day_after_latest_run,
)
from statmart.schemas import COUNTING_STATS, FACT, TEAM_NAMES
from statmart.sources.tables import RawTables, read_table
from statmart.sources.warehouse import Warehouse

REPORT = "quality_report"
CHECK_HISTORY = "check_history"
CHECK_HISTORY_SCHEMA = {
    "run_date": "date",
    **dict.fromkeys(("relation", "column_name", "check_name"), "string"),
    **dict.fromkeys(("rows_checked", "violations"), "bigint"),
    "status": "string",
}


class CheckOutcome(NamedTuple):
    """The stored report, and the number of checks that failed."""

    report: DataFrame
    failed_checks: int


def _evaluate_declared_checks(
    raw: RawTables, team_names: DataFrame, incremental: DataFrame, mart: DataFrame
) -> DataFrame:
    views = staging_views(raw)
    # A staging view preserves all rows and keys of its raw table, so one scan covers the checks on both.
    tables = {name: views[f"stg_{name}"] for name in raw.by_name()}
    relations = {
        **tables,
        **views,
        TEAM_NAMES: team_names,
        "incremental": incremental,
        "mart": mart,
    }
    return build_check_report(relations, DECLARED_CHECKS, scope="run_date")


def _evaluate_load_checks(fact: DataFrame) -> DataFrame:
    """Evaluate the two load-level checks: non-negative counting stats and freshness."""

    def with_check_labels(result: DataFrame, *labels: str) -> DataFrame:
        return result.withColumns(
            dict(zip(("relation", "column_name", "check_name"), map(lit, labels)))
        )

    negative_counts = count_negative_rows(fact, COUNTING_STATS).withColumnRenamed(
        "num_of_invalid_records", "violations"
    )
    timestamps = F.max("loaded_at").alias("stamp"), day_after_latest_run().alias("now")
    freshness = fact.agg(count("*").alias("rows_checked"), *timestamps)
    freshness = with_freshness(
        freshness, "stamp", col("now"), WARN_AFTER, ERROR_AFTER
    ).select("rows_checked", "status")
    return union_batches(
        [
            with_check_labels(negative_counts, f"stg_{FACT}", "*", "not_negative"),
            with_check_labels(freshness, FACT, "loaded_at", "freshness"),
        ]
    )


def has_failed() -> Column:
    """Return a predicate that matches failed check results. Freshness warnings do not count as failures."""
    return col("status").isin("fail", "error")


def run_declared_checks(
    warehouse: Warehouse,
    raw: RawTables,
    team_names: DataFrame,
    incremental: DataFrame,
    mart: DataFrame,
) -> CheckOutcome:
    """Run every declared check, even if others fail, and store the report. Raw rows are validated per run."""
    report = _evaluate_declared_checks(raw, team_names, incremental, mart).drop(
        "rows_checked"
    )
    observation = Observation()
    stored_report = warehouse.table(REPORT).replace(
        report.observe(observation, count_if(has_failed()).alias("failed"))
    )
    return CheckOutcome(stored_report, observation.get["failed"])


def check_run(
    warehouse: Warehouse,
    run: date,
    raw: RawTables,
    team_names: DataFrame,
    incremental: DataFrame,
    mart: DataFrame,
) -> CheckOutcome:
    """Run the declared and load-level checks for one run, and overwrite its partition of the check history."""
    results = union_batches(
        [
            _evaluate_declared_checks(raw, team_names, incremental, mart),
            _evaluate_load_checks(raw.fact),
        ]
    )
    results = results.select(lit(run).alias("run_date"), "*")
    observation = Observation()
    results = results.observe(observation, count_if(has_failed()).alias("failed"))
    return CheckOutcome(
        warehouse.table(CHECK_HISTORY).replace_partitions(results, "run_date"),
        observation.get["failed"],
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of all 27 declared checks on the raw, staged, merged and mart tables."""
    raw = RawTables.read(spark, data_dir)
    team_names = read_table(spark, data_dir, TEAM_NAMES)
    stats = with_impact_score(merge_all_runs(raw))
    mart = team_summary(build_player_team_shared_scores(stats, stats, team_names))
    return run_declared_checks(
        Warehouse.scratch(spark), raw, team_names, stats, mart
    ).report
