"""Tests for response decoding, CSV handling, fetching and table storage.

All payloads and files are synthetic, and many are intentionally malformed.
"""

import json
import os
import time
from datetime import UTC
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from statmart.ingest.load import load_deliveries
from statmart.ingest.uploads import audit_uploads
from statmart.schemas import FILE_SCHEMAS, LANDING_FILES, PLAYERS, TABLE_SCHEMAS
from statmart.session import run_concurrently
from statmart.sources import landing_folder, storage
from statmart.sources.csv_files import csv_export, csv_load, csv_select_files
from statmart.sources.csv_records import parse_records, split_records
from statmart.sources.fetch import RetryPolicy, fetch_per_key
from statmart.sources.landing_folder import read_landing_folder, write_deliveries
from statmart.sources.result_sets import (
    decoded_rows,
    resultset_by_index,
    resultset_by_name,
)
from statmart.sources.scratch import materialize, materialize_step
from tests.support import timestamp_at, frame, payload, settings, tuples, week

JOB_EXCEPTIONS = (PySparkException, Py4JJavaError)
LAYOUT = {"id": "bigint", "name": "string", "score": "double"}
HEADERS = {name: name.upper() for name in LAYOUT}


def make_responses_df(spark, payloads):
    rows = [{"n": index, "payload": text} for index, text in enumerate(payloads)]
    return frame(spark, {"n": "int", "payload": "string"}, rows)


def make_single_result_payload(*rows, headers=("ID", "NAME", "SCORE")):
    return payload(("Scores", list(headers), list(rows)))


def test_invalid_responses_get_expected_rejection_reasons(spark):
    valid_json = make_single_result_payload([1, "a", 2.5])
    cases = [
        (valid_json, None),
        (f" {valid_json}\n", None),
        (make_single_result_payload(), None),
        (
            make_single_result_payload(
                [None, None, None], ["-5", "", "1e3"], [2**63 - 1, "x", "-.5"]
            ),
            None,
        ),
        (None, "unreadable"),
        ("", "unreadable"),
        ("null", "unreadable"),
        (valid_json[:-1], "unreadable"),
        (f"{valid_json} trailing", "unreadable"),
        (f"[{valid_json}]", "unreadable"),
        (valid_json.replace('"', "'"), "unreadable"),
        ('{"resultSets": {}}', "unreadable"),
        ('{"resultSets": [null]}', "unreadable"),
        ('{"resultSets": [{"name": "Scores", "headers": ["ID"]}]}', "unreadable"),
        (make_single_result_payload(7), "unreadable"),
        *(
            (text, "unreadable")
            for text in (
                f'{valid_json},"x":1',
                f'{{}},"body":{valid_json}',
                f"{valid_json},{valid_json}",
                f"{valid_json}]}}",
            )
        ),
        *(
            (text, "unreadable")
            for text in (
                f'{{}}],"body":[{{}},{valid_json}',
                f'{valid_json},{{}}],"x":[{{}}',
            )
        ),
        *(
            (make_single_result_payload([1, cell, 1]), "unreadable")
            for cell in ({"a": 1}, True, [])
        ),
        *(
            (make_single_result_payload(row), "unreadable")
            for row in ([True, "a", 1], [1, "a", [1]])
        ),
        *(
            (
                make_single_result_payload(headers=["ID", "NAME", "SCORE", header]),
                "unreadable",
            )
            for header in ({"a": 1}, 7, False)
        ),
        *(
            (payload((name, ["ID", "NAME", "SCORE"], [])), "unreadable")
            for name in (["Scores"], -1.5)
        ),
        (
            make_single_result_payload(
                [1, "true", 1e30], [2, '{"a":1}', None], [3, "[x", 0.5]
            ),
            None,
        ),
        (
            payload(
                ("3 and D", ["ID", "NAME", "SCORE", "3PM", None], [[1, "a", 2, 3, 4]])
            ),
            None,
        ),
        (payload(), "no_result_set"),
        (
            make_single_result_payload(["x"], headers=["ID", "NAME", "score"]),
            "missing_header",
        ),
        (make_single_result_payload(["x", "a", 1], [1, "a"]), "ragged_row"),
        (make_single_result_payload([1, "a", 1, 1]), "ragged_row"),
        *(
            (make_single_result_payload([cell, "a", 1]), "bad_value")
            for cell in (1.0, "1.0", " 1", "1\n", "", 2**63, "٣")
        ),
        *(
            (make_single_result_payload([1, "a", cell]), "bad_value")
            for cell in ("NaN", "Infinity", "1e999", "1d", "0x1p3", "")
        ),
        *(
            (make_single_result_payload([None, "a", cell]), "bad_value")
            for cell in ("1,2", "9" * 400)
        ),
    ]
    decoded_df = resultset_by_index(
        make_responses_df(spark, [text for text, _ in cases]), 0, LAYOUT, HEADERS
    )
    results_df = (
        decoded_df.groupBy("n", "reason", "payload")
        .agg(count("row_no").alias("rows"))
        .orderBy("n")
    )
    for (text, reason), row in zip(cases, results_df.collect(), strict=True):
        assert row.reason == reason, text
        expected = (
            (0, text)
            if reason
            else (len(json.loads(text)["resultSets"][0]["rowSet"]), None)
        )
        assert (row.rows, row.payload) == expected


def test_headers_are_resolved_per_result_set(spark):
    text = payload(
        (
            "Scores",
            ["ID", "NAME", "SCORE"],
            [[1, 'Žoë "Z"\n', "2.5"], [None, "", None]],
        ),
        ("scores", ["OTHER"], [["ignored", "and ragged"]]),
        (
            "Scores",
            ["SCORE", None, "NAME", "ID", "ID"],
            [[4, 0, " b ", "9007199254740993", "second"]],
        ),
    )
    decoded_df = resultset_by_name(
        make_responses_df(spark, [text, payload()]), "Scores", LAYOUT, HEADERS
    )
    assert set(tuples(decoded_df, "n", "reason")) == {(0, None), (1, None)}
    assert tuples(decoded_rows(decoded_df).drop("n")) == [
        (1, 1, 1, 'Žoë "Z"\n', 2.5),
        (1, 2, None, "", None),
        (3, 1, 9007199254740993, " b ", 4.0),
    ]


def test_csv_records_are_numbered_split_and_validated(spark):
    long_text = 'x""' * 20_000
    lines = [
        "any,header",
        '1,"a, ""b""",2.5\r',
        "",
        "2, 5'11\" \\ ,",
        '"3","",""',
        f'4,"{long_text}",0',
        '5,"open,1',
        '6,"closed"early,1',
        "7,a,b,1",
        " ",
        "8.0,a,1",
        "9,a,NaN",
    ]
    files = [
        {"table_name": "t", "csv_text": text}
        for text in ("\n".join(lines), "", "header only\r\n")
    ]
    files = frame(spark, {"table_name": "string", "csv_text": "string"}, files)
    records_df = parse_records(split_records(files), {"t": LAYOUT})
    assert tuples(records_df.filter("reason IS NULL"), "line_no", *LAYOUT) == [
        (2, 1, 'a, "b"', 2.5),
        (4, 2, " 5'11\" \\ ", None),
        (5, 3, None, None),
        (6, 4, 'x"' * 20_000, 0.0),
    ]
    expected_reasons = {
        **dict.fromkeys([7, 8, 9, 10], "field_count"),
        **dict.fromkeys([11, 12], "bad_value"),
    }
    rejected_rows = tuples(
        records_df.filter("reason IS NOT NULL"), "line_no", "reason", "record_text"
    )
    assert rejected_rows == [
        (line_no, reason, lines[line_no - 1])
        for line_no, reason in expected_reasons.items()
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        " a ",
        "\\",
        'a\\"b',
        '"',
        '""',
        ",\\",
        "NULL",
        "#x",
        "\t",
        "\xa0",
        "é🏀" * 50_000,
    ]
    schema = {"before": "string", "n": "int", "after": "string"}
    rows = [
        {"before": text, "n": index, "after": text}
        for index, text in enumerate([*texts, None, ""])
    ]
    source_df = frame(spark, schema, rows)
    csv_export(source_df, str(tmp_path / "export"))
    loaded_df = csv_load(spark, str(tmp_path / "export"), source_df.schema)
    assert tuples(loaded_df, "n", "before", "after") == [
        (n, text, text) for n, text in enumerate([*texts, None, None])
    ]


def test_csv_export_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        csv_export(spark.range(1), str(tmp_path))


def test_only_listed_files_matching_pattern_are_loaded(spark, tmp_path):
    for index, name in enumerate(["a.csv", "b.csv", "a.csv.tmp"]):
        (tmp_path / name).write_text(f"id\n{index}\n")
    assert tuples(
        csv_select_files(spark, str(tmp_path), ["a.csv", "a.csv.tmp"], "id int")
    ) == [(0, "a.csv")]


@pytest.mark.parametrize("record", ["two,b", "2", "2,b,c"])
def test_malformed_file_leaves_table_unchanged(spark, warehouse, tmp_path, record):
    table = warehouse.table("t")
    (tmp_path / "good.csv").write_text("id,name\n1,a\n")
    (tmp_path / "bad.csv").write_text(f"id,name\n3,c\n{record}\n")
    table.replace(
        csv_load(spark, str(tmp_path / "good.csv"), "id int, name string"), week(0)
    )
    with pytest.raises(JOB_EXCEPTIONS):
        table.replace(
            csv_load(spark, str(tmp_path / "bad.csv"), "id int, name string"), week(1)
        )
    assert tuples(table.read()) == [(1, "a")]
    assert table.pending([week(0), week(1)]) == [week(1)]


def test_table_supports_self_overwrite_and_time_travel(spark, warehouse):
    table = warehouse.table("t")
    assert table.read_if_exists() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    initial_df = table.replace(spark.range(2), week(0))
    table.replace(initial_df.withColumn("id", col("id") + 10), week(1))
    assert tuples(table.read()) == [(10,), (11,)]
    assert tuples(initial_df) == tuples(table.read_after(week(0))) == [(0,), (1,)]
    assert warehouse.table_names() == ["t"]


def test_job_removes_only_its_own_old_versions(spark, warehouse):
    table = warehouse.table("t")
    other_job_folder = Path(table.path, "write=of_another_job")
    other_job_folder.mkdir(parents=True)
    for run in range(5):
        table.replace(spark.range(run, run + 1), week(run))
    assert len(list(Path(table.path).glob("write=w*"))) == 2
    assert table.unused_folders() == [str(other_job_folder)]
    assert tuples(table.read_after(week(3))) == [(3,)]
    with pytest.raises(FileNotFoundError):
        table.read_after(week(2))


def test_materialize_step_deletes_its_scratch_tables_and_keeps_result(spark):
    input_df = materialize(spark.range(3))
    scratch_dfs = []

    def run_step():
        scratch_dfs.extend(
            run_concurrently(
                spark,
                lambda: materialize(input_df),
                lambda: materialize(input_df.limit(1)),
            )
        )
        return scratch_dfs[0].union(scratch_dfs[1])

    assert materialize_step(spark, run_step).count() == 4 and input_df.count() == 3
    assert not any(
        storage.exists(spark, file) for df in scratch_dfs for file in df.inputFiles()
    )


def test_replace_partitions_overwrites_only_affected_partitions(spark, warehouse):
    def make_df(*pairs):
        return frame(
            spark,
            {"run": "date", "n": "int"},
            [{"run": week(run), "n": n} for run, n in pairs],
        )

    table = warehouse.table("t")
    assert table.replace_partitions(make_df(), "run").dtypes == [
        ("run", "date"),
        ("n", "int"),
    ]
    table.replace_partitions(make_df((0, 1), (1, 2), (2, 3)), "run")
    assert tuples(
        table.replace_partitions(make_df((1, 20)), "run", also_clear=[week(2)])
    ) == [(week(0), 1), (week(1), 20)]


def test_batch_append_is_idempotent(spark, warehouse):
    for batch_id in (0, 0, 1, 0, 10, 2):
        warehouse.table("t").append(spark.range(batch_id, batch_id + 1), batch_id)
    assert tuples(warehouse.table("t").read()) == [(0,), (1,), (10,)]


def test_commit_file_is_never_overwritten(spark, tmp_path):
    storage.create_text(spark, str(tmp_path / "commit.json"), "first")
    with pytest.raises(FileExistsError):
        storage.create_text(spark, str(tmp_path / "commit.json"), "second")
    assert storage.read_text(spark, str(tmp_path / "commit.json")) == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_landing_folder_is_read_as_uploads(spark, tmp_path):
    root = tmp_path / "landing"
    assert read_landing_folder(spark, str(root)).count() == 0
    folder = root / "league_id=7" / f"run_date={week(1)}"
    folder.mkdir(parents=True)
    for name, modified_at in {
        "dim_teams.csv": timestamp_at(week(1)),
        "dim_players.csv": timestamp_at(week(1), seconds=-1),
    }.items():
        Path(folder / name).write_text("ID\né", encoding="utf-8")
        os.utime(folder / name, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    (folder / "dim_coaches.csv").touch()
    uploads_df = read_landing_folder(spark, str(root))
    assert uploads_df.dtypes == list(TABLE_SCHEMAS[LANDING_FILES].items())
    assert tuples(
        audit_uploads(uploads_df), "league_id", "table_name", "bytes", "status"
    ) == [
        (7, "dim_coaches", 0, "ready"),
        (7, "dim_players", 5, "stale"),
        (7, "dim_teams", 5, "ready"),
        (7, "fact_player_stats", 0, "missing"),
    ]


def test_deliveries_are_written_to_deterministic_paths_and_can_be_loaded(
    spark, warehouse, tmp_path
):
    root = tmp_path / "landing folder"
    delivery = {"league_id": 7, "run_date": week(0)}
    key_schema = {"league_id": "bigint", "run_date": "date"}
    names = [' A, "B" ', "two\r\nlines", "é\\"]
    records = {
        PLAYERS: [
            {**delivery, "player_id": n, "player_name": name}
            for n, name in enumerate(names)
        ]
    }
    tables = {
        name: frame(spark, {**key_schema, **schema}, records.get(name, []))
        for name, schema in FILE_SCHEMAS.items()
    }
    for _ in range(2):
        write_deliveries(str(root), frame(spark, key_schema, [delivery]), tables)
    folder = root / "league_id=7" / f"run_date={week(0)}"
    assert {path for path in root.rglob("*") if path.is_file()} == {
        folder / f"{name}.csv" for name in FILE_SCHEMAS
    }
    assert (folder / "dim_teams.csv").read_text() == "team_id,team_abbreviation\n"
    raw_tables = load_deliveries(warehouse, read_landing_folder(spark, str(root)))
    assert tuples(raw_tables.players, "player_id", "player_name") == [
        (0, names[0]),
        (1, "two  lines"),
        (2, names[2]),
    ]


def upload(root: Path, league_id: int, file_name: str, content: bytes) -> None:
    folder = root / f"league_id={league_id}" / f"run_date={week(0)}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / file_name).write_bytes(content)


def test_many_small_uploads_are_read_into_few_partitions(spark, tmp_path):
    for league_id in range(150):
        for table in FILE_SCHEMAS:
            upload(tmp_path, league_id, f"{table}.csv", f"{league_id} {table}".encode())
    uploads_df = read_landing_folder(spark, str(tmp_path))
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        1 < uploads_df.rdd.getNumPartitions() <= parallelism
        and len(uploads_df.inputFiles()) <= parallelism
    )
    assert tuples(uploads_df, "league_id", "file_name", "csv_text") == [
        (league_id, f"{table}.csv", f"{league_id} {table}")
        for league_id in range(150)
        for table in sorted(FILE_SCHEMAS)
    ]


def test_fallback_reader_returns_same_uploads_as_arrow(spark, tmp_path, monkeypatch):
    assert read_landing_folder(spark, str(tmp_path)).count() == 0
    visible_files = {
        "a.csv": "é\r\n".encode(),
        "empty.csv": b"",
        "packed.csv.gz": b"\xff\x00",
        "b.csv": b"longer text",
    }
    hidden_files = dict.fromkeys(
        [".draft", "_SUCCESS", "c.csv._COPYING_"], b"unfinished"
    )
    for league_id in (-1, 7, 5_000_000_000):
        for name, content in (visible_files | hidden_files).items():
            upload(tmp_path, league_id, name, content)
    monkeypatch.setattr(landing_folder, "_FILES_PER_BATCH", 2)
    monkeypatch.setattr(landing_folder, "_BYTES_PER_BATCH", 3)

    def read_uploads() -> list[tuple]:
        return tuples(
            read_landing_folder(spark, str(tmp_path)).withColumn(
                "csv_text", F.hex("csv_text")
            )
        )

    arrow_rows = read_uploads()
    monkeypatch.setattr(storage, "arrow_lists", lambda uri: False)
    assert arrow_rows == read_uploads() and len(arrow_rows) == 3 * len(visible_files)


def test_delivery_file_can_span_multiple_arrow_batches(spark, tmp_path):
    players_df = spark.range(20).selectExpr(
        "id % 2 AS league_id", f"date'{week(0)}' AS run_date", "id AS player_id"
    )
    players_df = players_df.selectExpr(
        "*", "'A' AS player_name", "'B' AS nickname", "20D AS age"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        write_deliveries(
            str(tmp_path),
            players_df.select("league_id", "run_date").distinct(),
            {PLAYERS: players_df},
        )
    for league_id in range(2):
        text = (
            tmp_path
            / f"league_id={league_id}"
            / f"run_date={week(0)}"
            / f"{PLAYERS}.csv"
        ).read_text()
        records = sorted(
            f"{player_id},A,B,20.0\n" for player_id in range(league_id, 20, 2)
        )
        assert text == "".join(["player_id,player_name,nickname,age\n", *records])


def test_fetch_retries_up_to_max_attempts(spark):
    def flaky_fetch(request, attempt):
        if attempt <= request["failures"]:
            raise TimeoutError if attempt % 2 else ValueError("a bug")
        return f"answer {request['failures']}"

    requests_df = spark.range(6).toDF("failures")
    fetched_df = fetch_per_key(
        requests_df,
        ["failures"],
        flaky_fetch,
        RetryPolicy(max_attempts=4, sleep=False),
        concurrency=2,
    )
    assert tuples(fetched_df.select("error_text").distinct()) == [
        (None,),
        ("ValueError('a bug')",),
    ]
    assert tuples(fetched_df.drop("error_text")) == [
        (0, 1, "answer 0", None, 0),
        (1, 2, "answer 1", None, 10),
        (2, 3, "answer 2", None, 25),
        (3, 4, "answer 3", None, 35),
        (4, 4, None, "error", 35),
        (5, 4, None, "error", 35),
    ]


def test_retry_policy_backs_off_only_between_attempts(monkeypatch):
    def raise_timeout(request, attempt):
        raise TimeoutError

    sleep_durations = []
    monkeypatch.setattr(time, "sleep", sleep_durations.append)
    outcome = RetryPolicy().call(raise_timeout, {})
    assert outcome == {
        "attempts": 3,
        "error_kind": "timeout",
        "wait_seconds": 20,
        "error_text": "TimeoutError()",
    }
    assert [seconds for seconds in sleep_durations if seconds >= 10] == [10, 10]
