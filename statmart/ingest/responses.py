"""Decode responses from the statistics service and quarantine invalid ones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    struct,
    when,
)

from statmart.operators.rows import ensure_parallelism, union_batches
from statmart.schemas import (
    PLAYER_LINE_SCHEMA,
    ROSTER_RESPONSES,
    STAFF_SCHEMA,
    STATS_RESPONSES,
    Schema,
)
from statmart.sources.result_sets import (
    decoded_rows,
    resultset_by_index,
    resultset_by_name,
    with_result_sets,
)
from statmart.sources.scratch import materialize
from statmart.sources.tables import read_table
from statmart.sources.warehouse import Warehouse

QUARANTINE = "quarantined_responses"

_STAFF_RESULT_SET = "Coaches"
_HEADER_OVERRIDES = {"mins": "MIN"}


def get_service_headers(schema: Schema) -> dict[str, str]:
    """Map each column name to its header in the service response."""
    return {name: _HEADER_OVERRIDES.get(name, name.upper()) for name in schema}


def decode_stats(responses: DataFrame) -> DataFrame:
    """Decode each statistics response's first result set into typed rows, or one row with the failure `reason`."""
    responses = ensure_parallelism(responses, "response_id")
    decoded = resultset_by_index(
        responses, 0, PLAYER_LINE_SCHEMA, get_service_headers(PLAYER_LINE_SCHEMA)
    )
    return decoded.withColumn("source", lit("stats"))


def decode_staff(responses: DataFrame) -> DataFrame:
    """Decode each roster's coaching staff into typed rows, or one row with the failure `reason`.

    Staff rows have their own `team_id`, so the request's `team_id` is renamed to `asked_for`.
    """
    responses = responses.withColumnRenamed("team_id", "asked_for")
    decoded = resultset_by_name(
        responses, _STAFF_RESULT_SET, STAFF_SCHEMA, get_service_headers(STAFF_SCHEMA)
    )
    return decoded.withColumn("source", lit("roster"))


def decode_rosters(attempts: DataFrame) -> DataFrame:
    """Apply `decode_staff` to the successful roster requests."""
    return decode_staff(
        ensure_parallelism(attempts.filter(col("outcome") == "ok"), "response_id")
    )


def player_lines(decoded_stats: DataFrame) -> DataFrame:
    """Return one row per player stat line in the valid statistics responses."""
    return decoded_rows(decoded_stats).select(
        "response_id", "row_no", "run_date", *PLAYER_LINE_SCHEMA
    )


def get_staff_records(decoded_rosters: DataFrame) -> DataFrame:
    """Return one row per staff member in the valid roster responses, regardless of role."""
    return decoded_rows(decoded_rosters).select(
        "response_id", "set_no", "row_no", "run_date", *STAFF_SCHEMA
    )


def unusable(*decoded: DataFrame) -> DataFrame:
    """Return the responses that failed to decode, with their failure reason and payload."""
    columns = ("source", "response_id", "run_date", "league_id", "reason", "payload")
    return union_batches(
        df.filter(col("reason").isNotNull()).select(*columns) for df in decoded
    )


def _materialize_and_quarantine(spark: SparkSession, decoded: DataFrame) -> DataFrame:
    decoded = materialize(decoded)
    Warehouse.scratch(spark).table(QUARANTINE).replace(unusable(decoded))
    return decoded


def decode_stats_resultset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode typed stat lines from each statistics response's first result set, and quarantine invalid responses."""
    return player_lines(
        _materialize_and_quarantine(
            spark, decode_stats(read_table(spark, data_dir, STATS_RESPONSES))
        )
    )


def decode_coach_resultsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each team's coaching staff from all `Coaches` result sets, and quarantine invalid responses."""
    return get_staff_records(
        _materialize_and_quarantine(
            spark, decode_rosters(read_table(spark, data_dir, ROSTER_RESPONSES))
        )
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every response that cannot be decoded, and return each with its first matching failure reason.

    The reasons, in order, are `unreadable`, `no_result_set`, `missing_header`, `ragged_row` and `bad_value`.
    """
    stats = decode_stats(read_table(spark, data_dir, STATS_RESPONSES))
    rosters = decode_rosters(read_table(spark, data_dir, ROSTER_RESPONSES))
    return (
        Warehouse.scratch(spark)
        .table(QUARANTINE)
        .replace(unusable(stats, rosters))
        .drop("payload")
    )


def detect_header_drift(responses: DataFrame) -> DataFrame:
    """For each header ever seen in a first result set, count its responses and distinct positions per run."""
    parsed = with_result_sets(ensure_parallelism(responses, "response_id"))
    headers = parsed.select("run_date", get("sets", 0)["headers"].alias("headers"))
    # Nearly all responses share a few header layouts, so aggregate by layout before exploding.
    layout_counts = materialize(
        headers.filter(col("headers").isNotNull())
        .groupBy("run_date", "headers")
        .count()
    )
    header_counts = (
        layout_counts.withColumn(
            "header_name", explode(array_distinct(array_compact("headers")))
        )
        .groupBy("run_date", "header_name")
        .agg(
            F.sum("count").alias("responses_with"),
            count_distinct(array_position("headers", col("header_name"))).alias(
                "distinct_positions"
            ),
        )
    )
    response_counts = layout_counts.groupBy("run_date").agg(
        F.sum("count").alias("responses")
    )
    all_runs = response_counts.agg(
        collect_list(struct("run_date", "responses"))
    ).scalar()
    all_headers = (
        header_counts.select("header_name").distinct().withColumn("runs", all_runs)
    )
    headers_by_run = all_headers.select("header_name", inline("runs")).join(
        header_counts, ["run_date", "header_name"], "left"
    )
    seen_date = when(col("responses_with") > 0, col("run_date"))
    return headers_by_run.fillna(0, ["responses_with", "distinct_positions"]).select(
        "run_date",
        "header_name",
        "responses_with",
        (col("responses") - col("responses_with")).alias("responses_without"),
        "distinct_positions",
        F.min(seen_date).over(Window.partitionBy("header_name")).alias("first_seen"),
    )


def payload_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the statistics service for schema drift: headers added, removed or reordered between runs."""
    return detect_header_drift(read_table(spark, data_dir, STATS_RESPONSES))
