"""Data quality gates: deduplication, quarantine and pre-publish audits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from statmart.functions.logic import all_present, any_negative, is_distinct_from
from statmart.operators.joins import HotKeys, salted_join
from statmart.operators.rows import keep_first, union_with_label, union_batches
from statmart.plans.lines import drop_null_keys
from statmart.plans.runs import run_dates
from statmart.schemas import COUNTING_STATS, FACT, LINE_KEY, MEASURES
from statmart.session import run_concurrently
from statmart.sources.scratch import freeing_scratch, materialize
from statmart.sources.tables import RawTables, read_table
from statmart.sources.warehouse import Warehouse

CLEAN_FACT = "clean_player_stats"
QUARANTINED_FACT = "quarantined_player_stats"
PUBLISHED = "published_player_stats"
BATCH_AUDITS = "team_batches"

_GRAIN = ["run_date", *LINE_KEY]
_BATCH = ["run_date", "team_id"]
_NULL_KEY = "null_key"


def deduplicate_with_counts(fact: DataFrame) -> DataFrame:
    """Return the first row per run, player and team, with the key's row count and a flag for conflicting measures.

    The min and max measure structs differ if and only if any two differ, so one partial aggregation is sufficient.
    """
    measures = struct(*MEASURES)
    groups = fact.groupBy(*LINE_KEY, "run_date").agg(
        min_by(struct("line_id", *MEASURES, "loaded_at"), "line_id").alias("first"),
        count("*").alias("copies"),
        is_distinct_from(F.min(measures), F.max(measures)).alias("conflicting"),
    )
    return groups.select(*_GRAIN, "first.*", "copies", "conflicting")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table to its grain, keeping the first delivered row per run, player and team."""
    return deduplicate_with_counts(read_table(spark, data_dir, FACT))


def _validate_keys(raw: RawTables) -> DataFrame:
    """Return one narrow row per run, player and team; `fault` is the first check any of its rows fails, or null.

    A `key_fault` applies to all rows of the key. Duplicates and hot keys are aggregated map-side, before the shuffle.
    """

    def with_exists_flag(
        keys: DataFrame, dimension: DataFrame, join_key: str, flag_col: str
    ) -> DataFrame:
        dimension_keys = (
            dimension.select("run_date", join_key)
            .distinct()
            .withColumn(flag_col, lit(True))
        )
        return salted_join(
            keys, dimension_keys, ["run_date", join_key], "left", sized_by=raw.fact
        )

    lines = raw.fact.withColumn("negative", any_negative(COUNTING_STATS))
    keys = lines.groupBy(*_GRAIN).agg(
        count("*").alias("n_rows"),
        bool_or("negative").alias("any_negative"),
        (F.min("line_id") < F.max("line_id")).alias("repeated"),
        F.min(when(~col("negative"), col("line_id"))).alias("first_sound_line"),
    )
    keys = with_exists_flag(
        with_exists_flag(keys, raw.players, "player_id", "player_known"),
        raw.teams,
        "team_id",
        "team_known",
    )
    key_failure_reason = (
        when(~all_present(LINE_KEY), _NULL_KEY)
        .when(isnull("player_known"), "unknown_player")
        .when(isnull("team_known"), "unknown_team")
    )
    failure_reason = _first_failure_reason(col("any_negative"), col("repeated"))
    return keys.withColumn("key_fault", key_failure_reason).select(
        *_GRAIN, "n_rows", "first_sound_line", "key_fault", failure_reason
    )


def _first_failure_reason(has_negative: Column, is_duplicate: Column) -> Column:
    return coalesce(
        "key_fault",
        when(has_negative, "negative_measure").when(is_duplicate, "repeated_key"),
    ).alias("fault")


@freeing_scratch()
def route_fact(warehouse: Warehouse, raw: RawTables) -> tuple[DataFrame, DataFrame]:
    """Write every distinct fact line to either the clean table or the quarantine table, and return both.

    Only the first valid line per run, player and team is clean. Nearly every key has a single valid line and takes
    the fast path; only lines of the remaining keys go through deduplication and row-level validation.
    """
    fact = raw.fact
    hot_keys = HotKeys.find(raw.fact, _GRAIN, split_by=["line_id"])
    flagged_keys = materialize(
        _validate_keys(raw)
        .filter("n_rows > 1 OR fault IS NOT NULL")
        .drop("n_rows", "fault")
    )
    null_key_rows = fact.filter(~all_present(LINE_KEY)).withColumn(
        "key_fault", lit(_NULL_KEY)
    )
    flagged_rows = keep_first(
        union_batches([hot_keys.join(fact, flagged_keys), null_key_rows]),
        ["line_id"],
        ["run_date"],
    )
    reason = _first_failure_reason(
        any_negative(COUNTING_STATS), col("line_id") > col("first_sound_line")
    ).alias("reason")
    checked_rows = materialize(flagged_rows.select(*fact.columns, reason))
    valid_rows = checked_rows.filter(isnull("reason")).drop("reason")
    unflagged_rows = hot_keys.join(
        drop_null_keys(fact), flagged_keys.select(*_GRAIN), "left_anti"
    )
    clean, quarantined = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(CLEAN_FACT).replace(
            valid_rows.unionByName(unflagged_rows)
        ),
        lambda: warehouse.table(QUARANTINED_FACT).replace(
            checked_rows.filter(isnotnull("reason"))
        ),
    )
    return clean, quarantined


def clean_fact_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fact table on load and return each line's destination and quarantine reason."""
    clean, quarantined = route_fact(
        Warehouse.scratch(spark), RawTables.read(spark, data_dir)
    )
    lines = union_with_label({"clean": clean, "quarantine": quarantined}, "destination")
    return lines.select("line_id", *_GRAIN, "destination", "reason")


def publish_team_batches(
    warehouse: Warehouse, raw: RawTables, runs: Sequence[date] | None = None
) -> None:
    """Audit each team's batches from unprocessed runs, record the results, and publish its latest passing batch.

    A batch passes if all its rows are valid and it has no duplicate players. A team without a new passing batch
    keeps its previously published rows.
    """
    published = warehouse.table(PUBLISHED)
    pending = published.pending(run_dates(raw.fact) if runs is None else runs)
    if published.exists() and not pending:
        return
    new_rows = raw.fact.filter(col("run_date").isin(pending) & isnotnull("team_id"))
    audits = (
        _validate_keys(raw._replace(fact=new_rows))
        .groupBy(*_BATCH)
        .agg(F.min("fault").alias("refusal"))
    )
    audits = warehouse.table(BATCH_AUDITS).replace_partitions(
        audits, "run_date", pending
    )
    passed = audits.filter(col("run_date").isin(pending) & isnull("refusal"))
    latest = passed.groupBy("team_id").agg(F.max("run_date").alias("run_date"))
    rows = (
        salted_join(new_rows, latest, _BATCH, "left_semi")
        .dropDuplicates(["line_id"])
        .select(*raw.fact.columns)
    )
    if published.exists():
        rows = rows.unionByName(
            salted_join(
                published.read(), latest.select("team_id"), ["team_id"], "left_anti"
            )
        )
    published.replace(rows, max(pending, default=None))


def publication_status(warehouse: Warehouse) -> DataFrame:
    """Return each team's published run date, row count and total points, and its number of rejected batches so far."""
    audits = warehouse.table(BATCH_AUDITS).read()
    published = warehouse.table(PUBLISHED).read()
    rejected_counts = audits.groupBy("team_id").agg(
        count("refusal").alias("batches_refused")
    )
    published_stats = published.groupBy("team_id").agg(
        F.max("run_date").alias("published_run_date"),
        count("*").alias("published_rows"),
        F.sum("pts").alias("published_points"),
    )
    status = rejected_counts.join(published_stats, "team_id", "left").fillna(
        0, ["published_rows"]
    )
    return status.select(*published_stats.columns, "batches_refused")


def audited_team_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each team's weekly batch only if it passes the audit; otherwise keep its last passing batch."""
    warehouse = Warehouse.scratch(spark)
    publish_team_batches(warehouse, RawTables.read(spark, data_dir))
    return publication_status(warehouse)
