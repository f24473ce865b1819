"""The four raw tables of a warehouse, stored as partitions of a single table so that they are updated atomically."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from statmart.operators.rows import union_with_label
from statmart.schemas import FILE_SCHEMAS
from statmart.sources.tables import RAW_TABLE_NAMES, RawTables
from statmart.sources.warehouse import Warehouse

RAW = "raw_tables"


def store_raw(
    warehouse: Warehouse, raw: RawTables, run: date | None = None
) -> RawTables:
    """Overwrite all four raw tables in a single commit, and return them."""
    combined = union_with_label(raw.by_name(), "table_name")
    return _split_raw_tables(
        warehouse.table(RAW).replace_partitions(
            combined, "table_name", RAW_TABLE_NAMES, run
        )
    )


def load_raw(warehouse: Warehouse, run: date | None = None) -> RawTables:
    """Read the current version of the four raw tables, or their snapshot as of the given run."""
    table = warehouse.table(RAW)
    return _split_raw_tables(table.read() if run is None else table.read_after(run))


def _split_raw_tables(combined: DataFrame) -> RawTables:
    shared_columns = [
        name
        for name in ("line_id", "league_id", "run_date")
        if name in combined.columns
    ]
    tables = (
        combined.filter(col("table_name") == name).select(
            *shared_columns, *FILE_SCHEMAS[name]
        )
        for name in RAW_TABLE_NAMES
    )
    return RawTables(*tables)
