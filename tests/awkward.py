"""Generate a small random dataset dominated by nulls, ties, duplicates, skewed keys and malformed records.

All names, responses and files are synthetic, and the malformed ones are intentional.
"""

import csv
import io
import math
from datetime import timedelta
from itertools import count
from random import Random

from statmart.schemas import (
    CHANGED_FACT,
    COACHES,
    COUNTING_STATS,
    FACT,
    FILE_SCHEMAS,
    LANDING_FILES,
    PLAYER_LINE_SCHEMA,
    PLAYERS,
    ROSTER_RESPONSES,
    PCT_COLUMNS,
    STAFF_SCHEMA,
    STATS_FAILURES,
    STATS_RESPONSES,
    TEAM_NAMES,
    TEAMS,
)
from tests.support import STAFF_HEADERS, STATS_HEADERS, timestamp_at, payload, week

# One run falls on a Wednesday, two weeks have no run, and daylight saving time ends on the fifth run date.
RUN_DATES = [
    week(0),
    week(1),
    week(1) + timedelta(days=3),
    week(2),
    week(3),
    week(6),
    week(7),
]
# Daylight saving time starts at 02:00 on the second run date.
LATER_RUN_DATES = [week(20), week(21), week(22)]

_TEXTS = [
    "Ann",
    "ann",
    "Anna",
    " Bo ",
    "",
    "  ",
    None,
    'C "D", Jr.',
    "\\",
    "NULL",
    "Žoë 🏀",
    "\t",
    "#7",
]
_CODES = ["AAA", "AAA", "BBB", "CCC", "aaa", " AAA", "ZZZ", "", None]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.ids = count(1)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def record(self) -> dict:
        """Generate values for all fact and dimension columns. One player and one team each get a third of the rows."""
        player_id = 1 if self.chance(1 / 3) else self.pick([*range(2, 22), -7, None])
        # Using only a few seeds per player makes unchanged weeks and exact ties common.
        measure_rng = Random(f"{player_id and player_id % 9}/{self.pick('aaaabc')}")
        return {
            "player_id": player_id,
            "team_id": (
                10
                if self.chance(1 / 3)
                else self.pick([11 + (player_id or 0) % 6] * 4 + [17, -3, None])
            ),
            "coach_id": self.pick([100, 101, 102, 103, None]),
            "coach_type": self.pick(
                [
                    "Head Coach",
                    "Head Coach",
                    "head coach",
                    "Head Coach ",
                    "Trainer",
                    None,
                ]
            ),
            "age": self.pick([24.0, 24.0, 24.0, 24.9, 25.0, 30.0, 0.0, None]),
            "team_abbreviation": self.pick(_CODES),
            **{name: self.pick(_TEXTS) for name in ("first_name", "last_name")},
            **{
                name: measure_rng.choice(_TEXTS) for name in ("player_name", "nickname")
            },
            **{
                name: measure_rng.choice(
                    [0.0, 0.125, 0.333, 0.5, 0.615, 1.0, 45.0, -0.1, None]
                )
                for name in PCT_COLUMNS
            },
            **{
                name: measure_rng.choice([*range(24), 1.005, 900, -2, None])
                for name in (*COUNTING_STATS, "plus_minus")
            },
            "mins": measure_rng.choice(
                [0, -1, 14.4, 47.9, 48, 96, 96, 100.1, 101.1, 160, 200, 240, None]
            ),
        }

    def raw_table(self, rows_per_run: int) -> list[dict]:
        rows = [
            {**self.record(), "run_date": run_date}
            for run_date in RUN_DATES
            for _ in range(rows_per_run)
        ]
        self.random.shuffle(rows)
        for line_id, row in enumerate(rows):
            run_date = row["run_date"]
            timestamps = [
                timestamp_at(run_date, hours=1.5),
                timestamp_at(run_date, hours=6),
                timestamp_at(run_date, hours=6, microseconds=-1),
                timestamp_at(run_date, hours=6 - 168),
            ]
            row.update(
                line_id=line_id,
                loaded_at=(
                    None if run_date == RUN_DATES[0] else self.pick([*timestamps, None])
                ),
            )
            if self.chance(0.1):
                row[self.pick(["age", "mins", "pts", "w_pct"])] = self.pick(
                    [math.nan, math.inf, -math.inf, -0.0]
                )
        return rows + self.random.sample(rows, rows_per_run) + rows[:1] * 3

    def response(
        self, result_set_name: str, schema: dict, headers: list[str]
    ) -> str | None:
        columns = self.random.sample(list(zip(headers, schema)), len(headers))
        columns += self.pick(
            [[], [("GP", "pts")], [(None, "pts")], [("TEAM_ID", "nickname")]]
        )
        records = [self.record() for _ in range(self.pick([0, 3, 6]))]
        rows = [[record[column] for _, column in columns] for record in records]
        if self.chance(0.2):
            rows = [
                [cell if cell is None else str(cell) for cell in row] for row in rows
            ]
        header_names = [header for header, _ in columns]
        other_result_set = ("Other", ["X"], [[1, "ragged"]])
        valid_payload = payload(
            (result_set_name, header_names, rows),
            other_result_set,
            indent=self.pick([None, 1]),
            ensure_ascii=self.chance(0.5),
        )
        malformed_payloads = [
            None,
            valid_payload[:-9],
            "<html>busy</html>",
            '{"message": "busy"}',
            payload(),
            payload(
                other_result_set,
                (result_set_name, header_names, rows),
                (result_set_name, header_names[::-1], [row[::-1] for row in rows]),
            ),
            payload((result_set_name, header_names[1:], [row[1:] for row in rows])),
            payload((result_set_name, header_names, [*rows, [1]])),
            payload(
                (result_set_name, header_names, [*rows, ["n/a"] * len(header_names)])
            ),
        ]
        return valid_payload if self.chance(0.65) else self.pick(malformed_payloads)

    def request(self, run_date, league_id: int) -> dict:
        timestamp = timestamp_at(
            run_date,
            hours=1.5,
            minutes=self.pick([0, 5, 10, 30, 35, 65]),
            microseconds=self.pick([0, 0, 1]),
        )
        timestamp += timedelta(days=9 * self.chance(0.1))
        ids = {
            "response_id": next(self.ids) * 7919 % 1009,
            "run_date": run_date,
            "league_id": league_id,
        }
        return {**ids, "fetched_at": timestamp, "requested_at": timestamp}

    def roster_attempt(self, run_date, league_id: int) -> dict:
        outcome = self.pick(["ok", "ok", "ok", "timeout", "error", "OK"])
        response_body = self.response("Coaches", STAFF_SCHEMA, STAFF_HEADERS)
        details = {
            "team_id": self.random.randrange(10, 20),
            "elapsed_ms": self.pick([5, 2**31 - 1]),
        }
        return {
            **self.request(run_date, league_id),
            **details,
            "outcome": outcome,
            "payload": response_body,
        }

    def stats_failure(self, run_date, league_id: int) -> dict:
        request = self.request(run_date, league_id)
        outcome = self.pick(["timeout", "timeout", "error", "Timeout", "ok"])
        return {
            **request,
            "failure_id": request["response_id"],
            "elapsed_ms": 5,
            "outcome": outcome,
            "payload": "busy",
        }

    def upload(self, run_date, league_id: int, table: str) -> dict:
        buffer = io.StringIO()
        line_ending = self.pick(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=self.pick([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL]),
        )
        records = [self.record() for _ in range(self.pick([0, 4, 6, 8]))]
        fields = list(FILE_SCHEMAS[table])
        writer.writerows(
            [
                fields,
                [],
                *([record.get(field) for field in fields] for record in records),
            ]
        )
        malformed_row = (
            self.pick(['1,"open', "x" + "," * (len(fields) - 1), "1" + "," * 20])
            if self.chance(0.05)
            else ""
        )
        return {
            "file_id": next(self.ids) * 7919 % 1009,
            "run_date": run_date,
            "league_id": league_id,
            "file_name": f"{table}.csv" if self.chance(0.95) else f"{table}.CSV",
            "modified_at": timestamp_at(
                run_date,
                seconds=(
                    -1
                    if self.chance(0.05)
                    else self.pick([0, 0, 0, 480, 480, 480.000001])
                ),
            ),
            "csv_text": (buffer.getvalue() + malformed_row).removesuffix(
                self.pick(["", line_ending])
            ),
        }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    league_runs = [
        (run_date, league_id) for run_date in LATER_RUN_DATES for league_id in (1, 2, 3)
    ]
    team_names = [("AAA", "Ants"), ("AAA", "Ants"), ("AAA", "Apes"), ("BBB", "")]
    team_names += [("CCC", None), (None, "None"), ("aaa", "Ants")]
    return {
        FACT: generator.raw_table(60),
        PLAYERS: generator.raw_table(40),
        TEAMS: generator.raw_table(14),
        COACHES: generator.raw_table(10),
        CHANGED_FACT: [
            {**generator.record(), "run_date": week(8), "gp": 3, "pts": 7}
            for _ in range(20)
        ],
        TEAM_NAMES: [
            {"team_abbreviation": code, "team_name": name} for code, name in team_names
        ],
        STATS_RESPONSES: [
            {
                **generator.request(*league_run),
                "payload": generator.response(
                    "Totals", PLAYER_LINE_SCHEMA, STATS_HEADERS
                ),
            }
            for league_run in league_runs * 4
        ],
        ROSTER_RESPONSES: [
            generator.roster_attempt(*league_run) for league_run in league_runs * 10
        ],
        LANDING_FILES: [
            generator.upload(run_date, league_id, table)
            for run_date in LATER_RUN_DATES
            for league_id in range(6)
            for table in FILE_SCHEMAS
            for _ in range(generator.pick([1, 1, 1, 2]))
        ],
        STATS_FAILURES: [
            generator.stats_failure(run_date, league_id)
            for run_date in LATER_RUN_DATES
            for league_id in (1, 2, 3, 4)
            for _ in range(generator.pick([0, 1, 2, 9]))
        ],
    }
