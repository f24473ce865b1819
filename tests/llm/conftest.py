"""Shared fixtures for the corpus operator tests."""

import duckdb
import pyarrow as pa
import pytest

from statmart.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.support import CONFLICTING_COLUMNS, make_documents_df, odd_rows
from tests.support import settings


@pytest.fixture
def odd(spark):
    return make_documents_df(spark, odd_rows(), CONFLICTING_COLUMNS)


@pytest.fixture
def empty(spark):
    return make_documents_df(spark, [])


@pytest.fixture
def nothing_broadcast(spark, as_if_large):
    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        yield


@pytest.fixture
def corpus_sql(season):
    """Return a function that runs DuckDB SQL over the generated documents and labels, and any named DataFrames."""

    def run_sql(statement: str, **dataframes) -> pa.Table:
        with duckdb.connect() as connection:
            for name in ("documents", "labels"):
                connection.read_parquet(f"{season}/{name}.parquet").create_view(name)
            for name, df in dataframes.items():
                connection.register(name, df.toArrow())
            return pa.table(connection.sql(statement))

    return run_sql


@pytest.fixture
def with_inputs(spark, season, corpus_sql):
    """Return a function that runs a query on the generated corpus and joins the result to document text and labels."""
    statement = """
        SELECT report.*, text, lang, quality, toxic
        FROM documents FULL JOIN report USING (doc_id) LEFT JOIN labels USING (doc_id)
    """
    return lambda query: corpus_sql(statement, report=query(spark, season)).to_pandas()
