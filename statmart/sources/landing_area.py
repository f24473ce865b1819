"""CSV files for other systems to read, at fixed paths: `<root>/<table>/run_date=<date>/part-00000.csv` and so on."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from statmart.schemas import FILE_SCHEMAS, to_ddl
from statmart.session import run_concurrently
from statmart.sources import storage
from statmart.sources.csv_files import csv_export, csv_select_files

_COMPLETE = "complete"


@dataclass(frozen=True)
class LandingArea:
    """One folder per raw table and run. The marker file `<root>/_runs/<date>` records whether a run is complete."""

    spark: SparkSession
    root: str

    def publish(
        self, tables: Mapping[str, DataFrame], runs: Sequence[date]
    ) -> dict[str, int]:
        """Publish the tables, overwriting the partitions of the given runs, and return the record count per table.

        All tables are staged before any published file changes, so a failed write leaves the old files intact. Files
        keep their names, and one that is no longer needed is truncated to its header.
        """
        staging_dir = storage.new_folder(self.root, "_staging-")

        def stage_table(table_name: str) -> int:
            observation = Observation()
            storage.make_folder(self.spark, f"{self.root}/{table_name}")
            csv_export(
                tables[table_name].observe(observation, count("*").alias("records")),
                f"{staging_dir}/{table_name}",
                "run_date",
            )
            return observation.get["records"]

        try:
            record_counts = run_concurrently(
                self.spark, *(partial(stage_table, name) for name in tables)
            )
            for run in runs:
                storage.write_text(self.spark, f"{self.root}/_runs/{run}", "landing")
                pending_overwrites = run_concurrently(
                    self.spark,
                    *(
                        partial(self._put_in_place, staging_dir, name, run)
                        for name in tables
                    ),
                )
                storage.overwrite_files(
                    self.spark, [pair for pairs in pending_overwrites for pair in pairs]
                )
                storage.write_text(self.spark, f"{self.root}/_runs/{run}", _COMPLETE)
        finally:
            storage.remove_if_owned(self.spark, staging_dir)
        return dict(zip(tables, record_counts))

    def runs(self) -> list[date]:
        """Return the runs for which all tables have been published, oldest first."""
        started_runs = map(
            date.fromisoformat, storage.list_names(self.spark, f"{self.root}/_runs")
        )
        return [
            run
            for run in started_runs
            if storage.read_text(self.spark, f"{self.root}/_runs/{run}") == _COMPLETE
        ]

    def read(self, table_name: str, runs: Sequence[date]) -> DataFrame:
        """Read a table's records for the given runs, including the `run_date` partition column."""
        partition_dirs = [f"run_date={run}" for run in runs]
        schema = {**FILE_SCHEMAS[table_name], "run_date": "date"}
        records = csv_select_files(
            self.spark, f"{self.root}/{table_name}", partition_dirs, to_ddl(schema)
        )
        return records.select("run_date", *FILE_SCHEMAS[table_name])

    def _put_in_place(
        self, staging_dir: str, table_name: str, run: date
    ) -> list[tuple[str, str]]:
        """Rename the staged files whose targets don't exist yet, and return (source, target) paths for the rest."""
        source_dir, target_dir = (
            f"{parent}/{table_name}/run_date={run}"
            for parent in (staging_dir, self.root)
        )
        staged_files, existing_files = (
            [
                file
                for file in storage.list_names(self.spark, folder)
                if file.startswith("part-")
            ]
            for folder in (source_dir, target_dir)
        )
        storage.make_folder(self.spark, target_dir)
        pending_overwrites = []
        for index in range(max(len(staged_files), len(existing_files), 1)):
            target_path = f"{target_dir}/part-{index:05d}.csv"
            if index >= len(staged_files):
                storage.write_text(
                    self.spark, target_path, ",".join(FILE_SCHEMAS[table_name]) + "\n"
                )
            elif not storage.put_file(
                self.spark, f"{source_dir}/{staged_files[index]}", target_path
            ):
                pending_overwrites.append(
                    (f"{source_dir}/{staged_files[index]}", target_path)
                )
        return pending_overwrites
