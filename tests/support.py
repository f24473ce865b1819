"""Helpers for building test tables and comparing results."""

import json
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from statmart.ingest.responses import get_service_headers
from statmart.operators.joins import ROWS_PER_KEY_SETTING
from statmart.plain_sql import render_sql
from statmart.schemas import (
    CHANGED_FACT,
    FACT,
    MEASURES,
    PLAYER_LINE_SCHEMA,
    STAFF_SCHEMA,
    TABLE_SCHEMAS,
    to_ddl,
)

STATS_HEADERS = list(get_service_headers(PLAYER_LINE_SCHEMA).values())
STAFF_HEADERS = list(get_service_headers(STAFF_SCHEMA).values())

# Force small inputs through the large-data code paths: salted shuffle joins and groups that span partitions.
LARGE_DATA_CONF = {
    ROWS_PER_KEY_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

LAYOUTS = {
    **TABLE_SCHEMAS,
    CHANGED_FACT: {
        **{
            name: TABLE_SCHEMAS[FACT][name]
            for name in ("line_id", "run_date", "player_id", "team_id")
        },
        "gp": "int",
        **{name: "double" for name in MEASURES if name != "plus_minus"},
        "pts": "bigint",
        "loaded_at": "timestamp_ntz",
    },
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def week(week_number: int) -> date:
    """Return the Sunday `week_number` weeks after the start of the season."""
    return date(2025, 10, 12) + timedelta(weeks=week_number)


def timestamp_at(day: date, **offset: float) -> datetime:
    """Return midnight on `day` plus the given timedelta offset."""
    return datetime.combine(day, time()) + timedelta(**offset)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet.

    Omitted tables are empty. Omitted columns are null, except line_id and run_date, which have defaults.
    """
    folder.mkdir(exist_ok=True)
    for table_name, column_types in LAYOUTS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        )
        rows = [
            {"line_id": line_id, "run_date": week(0), **row}
            for line_id, row in enumerate(tables.get(table_name, []))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"{table_name}.parquet"
        )
    return str(folder)


def frame(spark, column_types: dict[str, str], rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the given column types. Omitted columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, schema), to_ddl(column_types)
    )


def payload(*result_sets: tuple[str, list, list], **json_kwargs) -> str:
    """Build a JSON service response from (name, headers, rows) result sets."""
    result_set_dicts = [
        {"name": name, "headers": headers, "rowSet": rows}
        for name, headers, rows in result_sets
    ]
    return json.dumps(
        {"resource": "test", "resultSets": result_set_dicts}, **json_kwargs
    )


def tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in LAYOUTS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    exact_columns = [name for name in actual.column_names if name not in double_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + double_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        actual.select(exact_columns).to_pylist(),
        expected.select(exact_columns).to_pylist(),
    ):
        assert actual_row == expected_row
    for name in double_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 1e-9, 1e-9, err_msg=name
        )


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the DataFrame matches the result of the named reference SQL query."""
    assert_same_rows(df.toArrow(), run_sql(data_dir, render_sql(query_name)))


@contextmanager
def settings(spark, overrides: dict[str, str]):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
