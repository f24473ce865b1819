"""The weekly refresh pipeline, from service responses or uploads to the quality-checked mart.

The raw, history and incremental tables each track their last committed run, and the downstream steps are idempotent.
A run is complete once it is recorded in the ledger. After an interruption at any point, calling the same entry point
again therefore performs only the remaining work.

The job also tracks the input version of each league's delivery. When a delivery is added or changed for a run that
was already ingested, the tables are rolled back to before that run, and it and all later runs are reprocessed.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, expr, xxhash64

from statmart.functions.times import utc_now
from statmart.history.snapshots import STATS_HISTORY, forget_changes, record_changes
from statmart.ingest.extract import extract_runs, read_landed_runs
from statmart.ingest.load import DELIVERIES, validate_deliveries
from statmart.ingest.uploads import DELIVERY_KEY
from statmart.models.incremental import INCREMENTAL, merge_landed_runs, unmerge_since
from statmart.models.marts import (
    MART,
    MART_SCHEMA,
    publish_marts,
    register_player_team_view,
)
from statmart.operators.incremental import replace_keys
from statmart.operators.joins import null_safe_join
from statmart.operators.rows import create_literal_df, union_with_label, union_batches
from statmart.plans.marts import (
    order_by_impact,
    per_minute_stats,
    build_player_team_shared_scores,
    team_summary,
)
from statmart.plans.runs import run_dates
from statmart.quality.report import (
    CHECK_HISTORY,
    CHECK_HISTORY_SCHEMA,
    check_run,
    has_failed,
)
from statmart.schemas import (
    LANDING_FILES,
    ROSTER_RESPONSES,
    STATS_RESPONSES,
    TEAM_NAMES,
    Schema,
)
from statmart.session import run_concurrently
from statmart.sources.raw_store import RAW, store_raw, load_raw
from statmart.sources.scratch import freeing_scratch, materialize
from statmart.sources.tables import RawTables, read_table
from statmart.sources.warehouse import Warehouse

DELIVERY_VERSIONS = "delivery_versions"
LEDGER = "refresh_ledger"
LEDGER_COUNTS = (
    "deliveries_loaded",
    "deliveries_refused",
    "fact_rows",
    "keys_inserted",
    "keys_updated",
    "incremental_rows",
    "mart_rows",
)
LEDGER_SCHEMA = {"run_date": "date", **dict.fromkeys(LEDGER_COUNTS, "bigint")}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refresh:
    """The refresh job for a single warehouse.

    `hold_at` stops the job after the given run is merged, leaving the previous mart in place. This lets an operator
    inspect a suspect week before it is published; the next call without `hold_at` resumes from there.
    """

    warehouse: Warehouse
    team_names: DataFrame
    run_time: datetime = field(default_factory=utc_now)
    hold_at: date | None = None

    def from_responses(
        self, stats: DataFrame, rosters: DataFrame, rerun_from: date | None = None
    ) -> list[date]:
        """Land the service responses of each pending or changed run as CSV, then process them through to the mart.

        A run has changed if its response ids differ. See `from_uploads` for `rerun_from` and the return value.
        """
        responses = {
            "stats": stats,
            "roster": rosters.filter(col("run_date").isin(run_dates(stats))),
        }
        responses = union_with_label(
            {
                name: df.select(*DELIVERY_KEY, "response_id")
                for name, df in responses.items()
            },
            "source",
        )
        runs = self._runs_to_do(responses, rerun_from)
        if runs_to_extract := self.warehouse.table(RAW).pending(runs):
            extract_runs(self.warehouse, stats, rosters, runs_to_extract)
        self._work_through(runs, partial(read_landed_runs, self.warehouse))
        self._offer_views()
        return runs

    def from_uploads(
        self, uploads: DataFrame, rerun_from: date | None = None
    ) -> list[date]:
        """Validate the deliveries of each pending or changed run, then process the valid ones through to the mart.

        `rerun_from` forces a run to be reprocessed even if unchanged; `date.min` forces a full refresh. Later runs
        depend on it and are reprocessed too, so their uploads must still be available. Returns the processed runs.
        """
        runs = self._runs_to_do(
            uploads.select(*DELIVERY_KEY, "file_id", "modified_at"), rerun_from
        )
        if runs:
            with freeing_scratch():
                raw = validate_deliveries(
                    self.warehouse, uploads.filter(col("run_date") >= runs[0])
                ).raw_tables()
                self._work_through(runs, raw.of_run)
        self._offer_views()
        return runs

    def mart(self) -> DataFrame:
        """Return the published mart in display order, or an empty DataFrame before the first run."""
        return order_by_impact(self._stored_or_empty(MART, MART_SCHEMA))

    def ledger(self) -> DataFrame:
        """Return one row of counts per completed run. Runs loaded from responses have no deliveries to count."""
        return self._stored_or_empty(LEDGER, LEDGER_SCHEMA)

    def check_history(self) -> DataFrame:
        """Return the results of all checks for every run."""
        return self._stored_or_empty(CHECK_HISTORY, CHECK_HISTORY_SCHEMA)

    def failed_runs(self) -> list[date]:
        """Return the runs with at least one failed check. Failed checks do not block publishing."""
        return run_dates(self.check_history().filter(has_failed()))

    def _stored_or_empty(self, name: str, schema: Schema) -> DataFrame:
        df = self.warehouse.table(name).read_if_exists()
        return create_literal_df(self.warehouse.spark, [], schema) if df is None else df

    def _runs_to_do(self, inputs: DataFrame, rerun_from: date | None) -> list[date]:
        """Compare the delivery versions in `inputs` with the stored ones, roll back as needed and return pending runs.

        The affected versions are set to null during a rollback so that an interruption can be detected. The new
        versions are stored before processing starts.
        """
        table = self.warehouse.table(DELIVERY_VERSIONS)
        versions = inputs.groupBy(*DELIVERY_KEY).agg(
            bit_xor(xxhash64(*inputs.columns)).alias("version")
        )
        stored = table.read_if_exists()

        def invalidate_from(run: date) -> DataFrame:
            return stored.withColumn(
                "version", expr(f"if(run_date < date'{run}', version, NULL)")
            )

        def find_missing(reference_df: DataFrame, df: DataFrame) -> DataFrame:
            return null_safe_join(df, reference_df, reference_df.columns, "left_anti")

        if stored is None:
            table.replace(versions)
        elif first_run := min(
            run_dates(find_missing(invalidate_from(rerun_from or date.max), versions)),
            default=None,
        ):
            if missing := find_missing(
                versions.drop("version"), stored.filter(col("run_date") >= first_run)
            ).first():
                raise ValueError(
                    f"The run of {missing.run_date} must be redone but lacks league {missing.league_id}"
                )
            if self.warehouse.table(RAW).has_reached(first_run):
                table.replace(invalidate_from(first_run))
            self._take_back(first_run)
            table.replace(replace_keys(table.read(), versions, DELIVERY_KEY))
        return self.warehouse.table(LEDGER).pending(run_dates(inputs))

    def _take_back(self, run: date) -> None:
        """Roll back to before `run`. Published tables are unchanged until the latest run has been reprocessed."""
        for name, partition_by in ((LEDGER, None), (RAW, "table_name")):
            table = self.warehouse.table(name)
            if table.has_reached(run):
                _log.info("Taking %s back to before the run of %s", name, run)
                table.rewind(
                    table.read().filter(col("run_date") < run), run, partition_by
                )
        run_concurrently(
            self.warehouse.spark,
            partial(forget_changes, self.warehouse.table(STATS_HISTORY), run),
            partial(unmerge_since, self.warehouse, run),
        )

    def _work_through(
        self, runs: list[date], read_run: Callable[[date], RawTables]
    ) -> None:
        """Merge and publish each run. Publishing reads that run's snapshot, so it can overlap with the next merge."""
        pending_tasks = (
            [partial(self.warehouse.table(TEAM_NAMES).replace, self.team_names)]
            if runs
            else []
        )
        for run in runs:
            run_concurrently(
                self.warehouse.spark,
                partial(self._load_and_merge, run, read_run),
                *pending_tasks,
            )
            if run == self.hold_at:
                _log.warning("The run of %s is merged but not published", run)
                return
            pending_tasks = [partial(self._publish, run)]
        run_concurrently(self.warehouse.spark, *pending_tasks)

    def _load_and_merge(self, run: date, read_run: Callable[[date], RawTables]) -> None:
        table = self.warehouse.table
        is_loaded = table(RAW).has_reached(run)
        raw = (
            load_raw(self.warehouse, run)
            if is_loaded
            else store_raw(self.warehouse, read_run(run), run)
        )
        merges = (
            partial(merge_landed_runs, self.warehouse, raw, [run])
            for _ in table(INCREMENTAL).pending([run])
        )
        run_concurrently(
            self.warehouse.spark,
            partial(record_changes, table(STATS_HISTORY), raw.fact, [run]),
            *merges,
        )

    @freeing_scratch()
    def _publish(self, run: date) -> None:
        table = self.warehouse.table
        raw = load_raw(self.warehouse, run)
        stats = table(INCREMENTAL).read_after(run)
        team_names = table(TEAM_NAMES).read()
        if table(MART).has_reached(run + timedelta(days=1)):
            # A reprocessed week must not overwrite a later week's mart, so build its mart only for checks and counts.
            scores = per_minute_stats(stats, ["player_id"])
            mart = materialize(
                team_summary(build_player_team_shared_scores(stats, scores, team_names))
            )
        else:
            mart = publish_marts(self.warehouse, stats, team_names, self.run_time, run)
        check_result, entry = run_concurrently(
            self.warehouse.spark,
            partial(check_run, self.warehouse, run, raw, team_names, stats, mart),
            partial(self._ledger_entry, run, raw.fact, stats, mart),
        )
        if check_result.failed_checks:
            _log.warning(
                "The run of %s was published with %d failed checks",
                run,
                check_result.failed_checks,
            )
        table(LEDGER).append(entry, run)

    def _ledger_entry(
        self, run: date, fact: DataFrame, stats: DataFrame, mart: DataFrame
    ) -> DataFrame:
        """Build the run's ledger row from stored tables only, so that a restart produces the same counts.

        A merge never deletes, so inserted keys are the table's row count minus the inserts already in the ledger.
        """
        count_dfs = [
            fact.selectExpr("1 AS fact_rows"),
            mart.selectExpr("1 AS mart_rows"),
            stats.selectExpr(
                "1 AS incremental_rows", f"int(run_date = date'{run}') AS keys_merged"
            ),
            self.ledger().selectExpr("keys_inserted AS keys_before"),
        ]
        if (
            deliveries := self.warehouse.table(DELIVERIES).read_if_exists()
        ) is not None:
            flags = (
                "int(refusal IS NULL) AS deliveries_loaded",
                "int(refusal IS NOT NULL) AS deliveries_refused",
            )
            count_dfs.append(
                deliveries.filter(col("run_date") == run).selectExpr(*flags)
            )
        df = union_batches(count_dfs)
        counts = (
            df.selectExpr(*(f"nvl(sum({name}), 0) AS {name}" for name in df.columns))
            .first()
            .asDict()
        )
        counts["keys_inserted"] = counts["incremental_rows"] - counts["keys_before"]
        counts["keys_updated"] = counts["keys_merged"] - counts["keys_inserted"]
        entry = (run, *(counts.get(name, 0) for name in LEDGER_COUNTS))
        return create_literal_df(self.warehouse.spark, [entry], LEDGER_SCHEMA)

    def _offer_views(self) -> None:
        if self.warehouse.table(MART).exists():
            register_player_team_view(self.warehouse)


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full weekly job for every run in the service responses and return the latest published mart."""
    job = Refresh(Warehouse.scratch(spark), read_table(spark, data_dir, TEAM_NAMES))
    job.from_responses(
        read_table(spark, data_dir, STATS_RESPONSES),
        read_table(spark, data_dir, ROSTER_RESPONSES),
    )
    return job.mart()


def landing_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each week's landed deliveries into the raw, history and incremental tables and return the latest mart."""
    job = Refresh(Warehouse.scratch(spark), read_table(spark, data_dir, TEAM_NAMES))
    job.from_uploads(read_table(spark, data_dir, LANDING_FILES))
    return job.mart()


def weekly_check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart from each week's landed deliveries and return the 29 check results stored per run."""
    job = Refresh(Warehouse.scratch(spark), read_table(spark, data_dir, TEAM_NAMES))
    job.from_uploads(read_table(spark, data_dir, LANDING_FILES))
    return job.check_history()


def refresh_restart_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a recovery: stop the last run between merge and publish, restart the job and return the ledger."""
    warehouse = Warehouse.scratch(spark)
    uploads = read_table(spark, data_dir, LANDING_FILES)
    team_names = read_table(spark, data_dir, TEAM_NAMES)
    Refresh(
        warehouse, team_names, hold_at=max(run_dates(uploads), default=None)
    ).from_uploads(uploads)
    restarted_job = Refresh(warehouse, team_names)
    restarted_job.from_uploads(uploads)
    return restarted_job.ledger()
