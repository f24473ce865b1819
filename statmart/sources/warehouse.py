"""Parquet tables with atomic commits, so a failed job cannot corrupt them.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and a merge must read the same table
it replaces. Each write therefore goes to a new directory, followed by a small commit file that lists the directories
in the new table version:

    <table>/write=w3f9c.../part-*.parquet
    <table>/_commits/00000007.json

The commit also records the run or micro-batch that it completes. Data and progress are updated atomically, which
lets a restarted job skip exactly the completed work. Each table supports a single writer at a time.

Recovery needs the current and previous versions. A job deletes older versions that it wrote itself, but never those
written by another job.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from itertools import islice
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statmart.sources import storage
from statmart.sources.landing_area import LandingArea
from statmart.sources.scratch import WRITE_OPTIONS, scratch_folder

Step = date | int


@dataclass(frozen=True)
class _Commit:
    number: int
    schema: dict
    folders: list[str]
    progress: str | int | None


def _serialize_step(step: Step) -> str | int:
    return step.isoformat() if isinstance(step, date) else step


def _advance_progress(base: _Commit | None, step: Step | None) -> str | int | None:
    candidates = (
        base and base.progress,
        None if step is None else _serialize_step(step),
    )
    return max(
        (progress for progress in candidates if progress is not None), default=None
    )


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class StoredTable:
    """A Parquet table whose readers see only committed writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest() is not None

    def has_reached(self, step: Step) -> bool:
        """Return whether this run or micro-batch, or a later one, has been committed."""
        return not self.pending([step])

    def pending(self, steps: Sequence[Step]) -> list[Step]:
        """Return the runs or micro-batches in `steps` that come after the last committed one."""
        commit = self._latest()
        if commit is None or commit.progress is None:
            return list(steps)
        return [step for step in steps if _serialize_step(step) > commit.progress]

    def pending_rows(self, df: DataFrame, step_column: str) -> DataFrame:
        """Filter to rows whose run or micro-batch comes after the last committed one."""
        commit = self._latest()
        if commit is None or commit.progress is None:
            return df
        return df.filter(df[step_column] > commit.progress)

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame stays valid until the second subsequent write."""
        df = self.read_if_exists()
        if df is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return df

    def read_if_exists(self) -> DataFrame | None:
        """Read the current snapshot, or return None if nothing has been committed."""
        commit = self._latest()
        return commit and self._scan(commit)

    def read_after(self, step: Step) -> DataFrame:
        """Read the snapshot as of this run or micro-batch, even if the next one has since been committed."""
        for commit in islice(self._commits(), 2):
            if commit.progress is None or commit.progress <= _serialize_step(step):
                return self._scan(commit)
        raise FileNotFoundError(f"{self.path} keeps no version for {step}")

    def replace(self, df: DataFrame, step: Step | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the new snapshot."""
        base = self._latest()
        return self._commit(base, df, self._write(df), _advance_progress(base, step))

    def append(self, df: DataFrame, step: Step) -> DataFrame:
        """Append a run or micro-batch unless it is already committed, and return the current snapshot."""
        base = self._latest()
        if base and base.progress == _advance_progress(base, step):
            return self._scan(base)
        return self._commit(
            base,
            df,
            [*(base.folders if base else []), *self._write(df)],
            _advance_progress(base, step),
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        also_clear: Iterable[object] = (),
        step: Step | None = None,
    ) -> DataFrame:
        """Overwrite the partitions present in `df`, retain the others, and return the new snapshot.

        Partitions listed in `also_clear` are cleared even if `df` has no rows for them.
        """
        base = self._latest()
        written = self._write(df, partition_by)
        replaced = {*map(_partition_value, written), *map(str, also_clear)}
        retained = [
            folder
            for folder in (base.folders if base else [])
            if _partition_value(folder) not in replaced
        ]
        return self._commit(base, df, retained + written, _advance_progress(base, step))

    def rewind(
        self, df: DataFrame, run_date: date, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with `df` and reset progress so that runs from `run_date` onward are pending again."""
        self._commit(
            self._latest(),
            df,
            self._write(df, partition_by),
            _serialize_step(run_date - timedelta(days=1)),
        )

    def folder_bytes(self) -> list[int]:
        """Return the size in bytes of each directory in the current snapshot, oldest first."""
        commit = self._latest()
        return [
            storage.folder_bytes(self.spark, f"{self.path}/{name}")
            for name in (commit.folders if commit else [])
        ]

    def unused_folders(self) -> list[str]:
        """List directories not needed for recovery. A retention job may delete them while no other job is running."""
        return self._folders_outside(islice(self._commits(), 2))

    def _folders_outside(self, commits: Iterable[_Commit]) -> list[str]:
        referenced = {
            folder.partition("/")[0] for commit in commits for folder in commit.folders
        }
        names = storage.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("write=") and name not in referenced
        ]

    def _commits(self) -> Iterator[_Commit]:
        commit_dir = f"{self.path}/_commits"
        for name in reversed(storage.list_names(self.spark, commit_dir)):
            if name.endswith(".json"):
                yield _Commit(
                    **json.loads(storage.read_text(self.spark, f"{commit_dir}/{name}"))
                )

    def _latest(self) -> _Commit | None:
        return next(self._commits(), None)

    def _write(self, df: DataFrame, partition_by: str | None = None) -> list[str]:
        """Write to a new directory and return its relative path, or the relative paths of its partitions."""
        path = storage.new_folder(self.path, "write=w")
        df.write.options(**WRITE_OPTIONS).parquet(path, partitionBy=partition_by)
        folder = path.rpartition("/")[2]
        if partition_by is None:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in storage.list_names(self.spark, path)
            if name.startswith(partition_by)
        ]

    def _commit(
        self,
        base: _Commit | None,
        df: DataFrame,
        folders: list[str],
        progress: str | int | None,
    ) -> DataFrame:
        commit = _Commit(
            base.number + 1 if base else 1,
            df.schema.toNullable().jsonValue(),
            folders,
            progress,
        )
        storage.create_text(
            self.spark,
            f"{self.path}/_commits/{commit.number:08d}.json",
            json.dumps(asdict(commit)),
        )
        for folder in self._folders_outside([base, commit]) if base else []:
            storage.remove_if_owned(self.spark, folder)
        return self._scan(commit)

    def _scan(self, commit: _Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        paths = [f"{self.path}/{folder}" for folder in commit.folders]
        df = self.spark.read.load(paths, "parquet", schema, basePath=self.path)
        return df.selectExpr(*(f"`{name}`" for name in schema.names))


@dataclass(frozen=True)
class Warehouse:
    """A directory of stored tables."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named Parquet table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.root}/{name}")

    def landing(self) -> LandingArea:
        """Return the landing area for extracted CSV files."""
        return LandingArea(self.spark, f"{self.root}/landing")

    def table_names(self) -> list[str]:
        """List the names of the Parquet tables with at least one commit."""
        return [
            name
            for name in storage.list_names(self.spark, self.root)
            if self.table(name).exists()
        ]
