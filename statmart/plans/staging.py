"""The staging layer: the raw tables with readable column names and no filtering."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from statmart.functions.times import job_timestamp, utc_now
from statmart.schemas import STAGED_NAMES
from statmart.sources.tables import RawTables


def coach_name() -> Column:
    """Concatenate first and last name with a space. The result is null if either is null."""
    return concat("first_name", lit(" "), "last_name").alias("coach_name")


def stage_fact(fact: DataFrame) -> DataFrame:
    """Rename the fact table's measures to their staging names."""
    return fact.withColumnsRenamed(STAGED_NAMES)


def stage_dimension(
    dimension: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Add the job timestamp to a dimension as `loaded_at`."""
    return dimension.withColumn("loaded_at", job_timestamp(run_time))


def stage_coaches(coaches: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Replace first and last name with `coach_name` and add the job timestamp."""
    return stage_dimension(
        coaches.select("*", coach_name()).drop("first_name", "last_name"), run_time
    )


def staging_views(
    raw: RawTables, run_time: datetime | None = None
) -> dict[str, DataFrame]:
    """Build the four staging views, keyed by raw table name with a `stg_` prefix."""
    run_time = run_time or utc_now()
    staged = RawTables(
        stage_fact(raw.fact),
        stage_dimension(raw.players, run_time),
        stage_dimension(raw.teams, run_time),
        stage_coaches(raw.coaches, run_time),
    )
    return {f"stg_{name}": view for name, view in staged.by_name().items()}
