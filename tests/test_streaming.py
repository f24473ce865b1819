"""Tests that streaming results are unaffected by micro-batch boundaries or by batch replay after a failure."""

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from statmart.models.incremental import INCREMENTAL
from statmart.schemas import (
    COACHES,
    FACT,
    LANDING_FILES,
    ROSTER_RESPONSES,
    STATS_RESPONSES,
    TABLE_SCHEMAS,
    to_ddl,
)
from statmart.streaming import coaches, deliveries, requests, stats
from tests.support import assert_matches_sql


def split_in_half(table: pa.Table) -> list[pa.Table]:
    return [table.slice(0, table.num_rows // 2), table.slice(table.num_rows // 2)]


def in_any_order(table: pa.Table) -> list[pa.Table]:
    """Randomly split rows into two batches so duplicate lines, a delivery's uploads and an outage's failures span both."""
    return split_in_half(
        table.take(Random(0).sample(range(table.num_rows), table.num_rows))
    )


def in_whole_runs(table: pa.Table) -> list[pa.Table]:
    second_run = sorted(table["run_date"].unique().to_pylist())[1]
    return [
        table.filter(pc.field("run_date") <= second_run),
        table.filter(pc.field("run_date") > second_run),
    ]


def with_stragglers(table: pa.Table) -> list[pa.Table]:
    """Simulate late-arriving data by moving a few rows from the earliest and latest runs into a second batch."""
    sorted_table = table.sort_by("run_date")
    late_count = 1 + table.num_rows // 500
    return [
        sorted_table[late_count:-late_count],
        pa.concat_tables([sorted_table[:late_count], sorted_table[-late_count:]]),
    ]


def delete_last_commit(warehouse) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the last batch completes."""
    commits = Path(warehouse.root).glob("_checkpoints/*/commits/[0-9]*")
    last_commit = max(commits, key=lambda commit: int(commit.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def make_table_reader(name: str, *excluded_columns: str):
    return lambda warehouse: warehouse.table(name).read().drop(*excluded_columns)


STREAM_CASES = {
    "stream_decode_latest_stats": (
        stats.keep_latest_stats,
        [STATS_RESPONSES],
        in_any_order,
        stats.read_latest_stats,
    ),
    "stream_dedup_stats": (
        stats.append_lines_once,
        [FACT],
        in_any_order,
        make_table_reader(stats.UNIQUE_LINES),
    ),
    "stream_load_windows": (
        stats.monitor_loads,
        [FACT],
        in_any_order,
        make_table_reader(stats.LOAD_WINDOWS),
    ),
    "stream_team_summary": (
        stats.summarise_teams,
        [FACT],
        in_any_order,
        make_table_reader(stats.TEAM_SUMMARY),
    ),
    "stream_coach_changes": (
        coaches.track_coaches,
        [COACHES],
        in_whole_runs,
        make_table_reader(coaches.COACH_EVENTS),
    ),
    "stream_refresh": (
        deliveries.merge_deliveries,
        [LANDING_FILES],
        in_any_order,
        make_table_reader(INCREMENTAL, "run_date"),
    ),
    "stream_delivery_readiness": (
        deliveries.watch_deliveries,
        [LANDING_FILES],
        in_any_order,
        deliveries.read_readiness,
    ),
    "stream_fetch_outages": (
        requests.track_outages,
        [ROSTER_RESPONSES],
        in_any_order,
        make_table_reader(requests.OUTAGES, "day"),
    ),
    "stream_stats_roster_match": (
        requests.match_responses,
        [STATS_RESPONSES, ROSTER_RESPONSES],
        in_any_order,
        requests.read_matches,
    ),
}


def assert_stream_recovers(
    warehouse, data_dir: str, input_dir: Path, name: str, split
) -> None:
    """Restart the job for each batch, replay the last batch, and assert that the result matches the reference SQL."""
    job, sources, _, read_result = STREAM_CASES[name]
    reader = warehouse.spark.readStream

    def run_job():
        job(
            warehouse,
            *(
                reader.schema(to_ddl(TABLE_SCHEMAS[source])).parquet(
                    str(input_dir / source)
                )
                for source in sources
            ),
        )

    batches = zip(
        *(split(pq.read_table(f"{data_dir}/{source}.parquet")) for source in sources)
    )
    for batch_index, parts in enumerate(batches):
        for source, part in zip(sources, parts):
            (input_dir / source).mkdir(exist_ok=True)
            pq.write_table(part, input_dir / source / f"{batch_index}.parquet")
        run_job()
    delete_last_commit(warehouse)
    run_job()
    assert_matches_sql(read_result(warehouse), data_dir, name)


@pytest.mark.parametrize("name", STREAM_CASES)
def test_result_is_unaffected_by_batching_restarts_and_replays(
    warehouse, awkward, tmp_path, name
):
    assert_stream_recovers(
        warehouse, awkward, tmp_path, name, split=STREAM_CASES[name][2]
    )


@pytest.mark.parametrize(
    ("name", "state"),
    [
        ("stream_team_summary", stats.CURRENT_LINES),
        ("stream_decode_latest_stats", stats.LATEST_STATS),
    ],
)
def test_small_batch_does_not_rewrite_stored_state(
    warehouse, season, tmp_path, name, state
):
    assert_stream_recovers(warehouse, season, tmp_path, name, split=with_stragglers)
    assert (
        len(warehouse.table(state).folder_bytes()) == 2
        and not warehouse.table(state).unused_folders()
    )


def test_late_failure_rewrites_only_its_daily_outage_partition(
    warehouse, season, tmp_path
):
    def split_with_late_failure(table: pa.Table) -> list[pa.Table]:
        is_late = (
            pc.field("response_id")
            == table.filter(pc.field("outcome") != "ok")["response_id"][0]
        )
        return [table.filter(~is_late), table.filter(is_late)]

    assert_stream_recovers(
        warehouse,
        season,
        tmp_path,
        "stream_fetch_outages",
        split=split_with_late_failure,
    )
    partition_dirs = {
        Path(file).parent
        for file in warehouse.table(requests.OUTAGES).read().inputFiles()
    }
    assert sorted(Counter(path.parent for path in partition_dirs).values()) == [
        1,
        len(partition_dirs) - 1,
    ]
