"""The command line for the scheduled jobs. Each works on a warehouse folder and can be run again at any time."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from statmart.functions.times import utc_now
from statmart.history.snapshots import STATS_HISTORY, record_changes
from statmart.ingest.csv_tables import load_team_names
from statmart.ingest.extract import extract_runs, read_landed_runs
from statmart.ingest.load import load_deliveries
from statmart.models.incremental import INCREMENTAL
from statmart.models.marts import MART, build_models, publish_marts
from statmart.models.refresh import Refresh
from statmart.plans.runs import run_dates
from statmart.quality.catalog import write_catalog
from statmart.quality.declared import fact_freshness
from statmart.quality.report import has_failed, run_declared_checks
from statmart.schemas import (
    LANDING_FILES,
    ROSTER_RESPONSES,
    STATS_RESPONSES,
    TEAM_NAMES,
)
from statmart.session import build_session
from statmart.sources.landing_folder import read_landing_folder, stream_landing_folder
from statmart.sources.raw_store import store_raw, load_raw
from statmart.sources.tables import RawTables, read_table
from statmart.sources.warehouse import Warehouse
from statmart.streaming.deliveries import merge_deliveries

FRESHNESS = "freshness"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Inputs:
    warehouse: Warehouse
    options: argparse.Namespace

    def table(self, name: str) -> DataFrame:
        folder = self.options.tables
        return (
            read_table(self.warehouse.spark, folder, name)
            if folder
            else self.warehouse.table(name).read()
        )

    def raw(self) -> RawTables:
        folder = self.options.tables
        return (
            RawTables.read(self.warehouse.spark, folder)
            if folder
            else load_raw(self.warehouse)
        )

    def uploads(self) -> DataFrame:
        folder = self.options.landing_folder
        return (
            read_landing_folder(self.warehouse.spark, folder)
            if folder
            else self.table(LANDING_FILES)
        )

    def team_names(self) -> DataFrame:
        path = self.options.team_names_csv
        return load_team_names(self.warehouse, path) if path else self.table(TEAM_NAMES)


def _count_failed_checks(report: DataFrame) -> int:
    failures = report.filter(has_failed()).collect()
    for check in failures:
        _log.error(
            "A check failed: %s",
            ", ".join(f"{name} {value}" for name, value in check.asDict().items()),
        )
    return len(failures)


def _count_failures_in_runs(job: Refresh, runs: list[date]) -> int:
    """Count failed checks in the runs just processed, or in the latest run if `runs` is empty."""
    history = job.check_history()
    return _count_failed_checks(
        history.filter(col("run_date").isin(runs or run_dates(history)[-1:]))
    )


def _refresh(inputs: _Inputs) -> int:
    """Take every unfinished or changed run from the service responses to the checked mart."""
    job = Refresh(inputs.warehouse, inputs.team_names())
    responses = inputs.table(STATS_RESPONSES), inputs.table(ROSTER_RESPONSES)
    return _count_failures_in_runs(
        job, job.from_responses(*responses, inputs.options.rerun)
    )


def _refresh_from_uploads(inputs: _Inputs) -> int:
    """Take every unfinished or changed run from the uploaded CSV files to the checked mart."""
    job = Refresh(inputs.warehouse, inputs.team_names())
    return _count_failures_in_runs(
        job, job.from_uploads(inputs.uploads(), inputs.options.rerun)
    )


def _stream(inputs: _Inputs) -> None:
    """Merge the files that are new or changed in the landing folder, and publish the marts."""
    warehouse = inputs.warehouse
    uploads = stream_landing_folder(
        warehouse.spark, inputs.options.landing_folder, f"{warehouse.root}/_inbox"
    )
    merge_deliveries(warehouse, uploads)
    if warehouse.table(INCREMENTAL).exists():
        publish_marts(
            warehouse, warehouse.table(INCREMENTAL).read(), inputs.team_names()
        )


def _extract(inputs: _Inputs) -> None:
    """Decode the service responses and land them as CSV."""
    stats = inputs.table(STATS_RESPONSES)
    record_counts = extract_runs(
        inputs.warehouse, stats, inputs.table(ROSTER_RESPONSES), run_dates(stats)
    )
    for name, record_count in record_counts.items():
        _log.info("Landed %d records of %s", record_count, name)


def _load(inputs: _Inputs) -> None:
    """Replace each league's raw rows by its latest accepted delivery; without a source, load what extract landed."""
    warehouse = inputs.warehouse
    if inputs.options.tables or inputs.options.landing_folder:
        load_deliveries(warehouse, inputs.uploads())
    elif landed_runs := warehouse.landing().runs():
        runs = warehouse.table(INCREMENTAL).pending(landed_runs) or landed_runs[-1:]
        store_raw(warehouse, read_landed_runs(warehouse, *runs))
    else:
        raise FileNotFoundError(
            "No run has been extracted, and neither --tables nor --landing-folder is given"
        )


def _seed(inputs: _Inputs) -> None:
    """Replace the team-name lookup by the contents of a CSV file."""
    load_team_names(inputs.warehouse, inputs.options.team_names_csv)


def _snapshot(inputs: _Inputs) -> None:
    """Add the new runs of the raw fact to its Type 2 history."""
    record_changes(inputs.warehouse.table(STATS_HISTORY), inputs.raw().fact)


def _build(inputs: _Inputs) -> int:
    """Merge the new runs of the raw tables, publish the marts and run the declared checks."""
    build_models(inputs.warehouse, inputs.raw(), inputs.team_names())
    return _check(inputs)


def _check(inputs: _Inputs) -> int:
    """Run the declared checks on the raw tables and the built models."""
    models = (inputs.warehouse.table(name).read() for name in (INCREMENTAL, MART))
    return _count_failed_checks(
        run_declared_checks(
            inputs.warehouse, inputs.raw(), inputs.team_names(), *models
        ).report
    )


def _freshness(inputs: _Inputs) -> int:
    """Record how old the newest fact load is by now. The check fails if that is over seven days."""
    freshness_report = inputs.warehouse.table(FRESHNESS).replace(
        fact_freshness(inputs.raw().fact, utc_now())
    )
    table_freshness = freshness_report.filter(col("scope") == "table").first()
    if table_freshness.status != "pass":
        _log.warning(
            "Freshness is at %s; the newest load is from %s",
            table_freshness.status,
            table_freshness.max_loaded_at,
        )
    return int(table_freshness.status == "error")


def _catalog(inputs: _Inputs) -> None:
    """Document every column of the raw tables and the built models."""
    write_catalog(inputs.warehouse, inputs.raw(), inputs.team_names())


def _query(inputs: _Inputs) -> None:
    """Run any query on the input tables, and store its result as the table result_<function>."""
    query = pkgutil.resolve_name(f"statmart.{inputs.options.name}")
    inputs.warehouse.table(f"result_{query.__name__}").replace(
        query(inputs.warehouse.spark, inputs.options.tables)
    )


# Maps each command to its job function and required options. Jobs that run checks return the number of failures.
_JOBS: dict[str, tuple[Callable[[_Inputs], int | None], Sequence[str]]] = {
    "refresh": (_refresh, ["--tables"]),
    "refresh-from-uploads": (_refresh_from_uploads, []),
    "stream": (_stream, ["--landing-folder"]),
    "extract": (_extract, ["--tables"]),
    "load": (_load, []),
    "seed": (_seed, ["--team-names-csv"]),
    "snapshot": (_snapshot, []),
    "build": (_build, []),
    "check": (_check, []),
    "freshness": (_freshness, []),
    "catalog": (_catalog, []),
    "query": (_query, ["--tables"]),
}
_SOURCES = {
    "--tables": "folder that holds the input tables as <name>.parquet; without it, they are read from the warehouse",
    "--landing-folder": "read uploads from <folder>/league_id=<id>/run_date=<date>/",
    "--team-names-csv": "load the team-name lookup from this CSV file",
}


def _first_rerun(text: str) -> date:
    return date.min if text == "all" else date.fromisoformat(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="statmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, required_options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--warehouse", required=True, help="folder that holds the stored tables"
        )
        for option, help_text in _SOURCES.items():
            subparser.add_argument(
                option, required=option in required_options, help=help_text
            )
        subparser.add_argument(
            "--strict", action="store_true", help="exit with 1 if a check fails"
        )
    for name in ("refresh", "refresh-from-uploads"):
        help_text = "do this run (YYYY-MM-DD) and all later ones again, or all runs"
        subparsers.choices[name].add_argument(
            "--rerun", type=_first_rerun, metavar="DATE|all", help=help_text
        )
    subparsers.choices["query"].add_argument(
        "name", help="module and function, such as analytics.players.age_curve"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("statmart").setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(f"statmart {options.command}"), options.warehouse
    )
    failed_checks = options.job(_Inputs(warehouse, options))
    return 1 if options.strict and failed_checks else 0
