"""Line-by-line validation of uploaded CSV text.

Spark's CSV reader reports neither line numbers nor rejection reasons, and it accepts values such as `NaN`. Uploads have
one record per line, so they are split and validated here with built-in string functions instead.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from statmart.functions.parsing import PLAIN_NUMBER_PATTERNS, has_bad_number
from statmart.operators.rows import with_computed_once
from statmart.schemas import Schema

# Only a leading quote starts a quoted field. Possessive quantifiers avoid a regex stack overflow on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_PARSED_TYPES = ("string", *PLAIN_NUMBER_PATTERNS)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Returns null if a quoted field isn't closed just before a comma or the end."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\z"),
        transform(raw_fields, unquote),
    )


def split_records(files: DataFrame) -> DataFrame:
    """Explode `csv_text` into one row per record, with the file's other columns, `line_no` and `record_text`.

    Lines end with LF or CRLF and are numbered from 1. The header and empty lines are counted but not returned.
    """
    metadata_columns = [name for name in files.columns if name != "csv_text"]
    text = replace(col("csv_text"), lit("\r\n"), lit("\n"))
    lines = files.select(
        *metadata_columns, posexplode(split(text, "\n")).alias("line_no", "record_text")
    )
    return lines.filter("line_no > 0 AND record_text != ''").withColumn(
        "line_no", col("line_no") + 1
    )


def parse_records(records: DataFrame, schemas: Mapping[str, Schema]) -> DataFrame:
    """Parse each `record_text` by position, using the schema for its `table_name`.

    The result has the columns of all schemas, null where a field is empty or belongs to another table. Invalid records
    get null values and a `reason` (`field_count` or `bad_value`), and only they keep their text. Fields that are neither
    strings nor numbers are placeholders for the loader to fill: they must be present, may hold anything, and are dropped.
    """
    record = col("record_text")

    def dispatch_by_table(build_expr: Callable[[Schema], Column]) -> Column:
        return coalesce(
            *(
                when(col("table_name") == table, build_expr(schema))
                for table, schema in schemas.items()
            )
        )

    def build_cast_expr(name: str, data_type: str) -> str:
        positions = {
            table: list(schema).index(name)
            for table, schema in schemas.items()
            if name in schema
        }
        when_clauses = " ".join(
            f"WHEN '{table}' THEN _values[{position}]"
            for table, position in positions.items()
        )
        return f"CAST(CASE table_name {when_clauses} END AS {data_type}) AS `{name}`"

    field_types = split(
        dispatch_by_table(lambda schema: lit(" ".join(schema.values()))), " "
    )
    values = transform("_fields", lambda field: when(field != "", field))
    reason = (
        when(
            dispatch_by_table(
                lambda schema: record.rlike(_build_valid_record_pattern(schema))
            ),
            None,
        )
        .when(~array_size("_fields").eqNullSafe(size(field_types)), "field_count")
        .when(has_bad_number(values, field_types), "bad_value")
    )
    validated = with_computed_once(
        with_computed_once(records, _fields=split_fields(record)), reason=reason
    )
    output_schema = {
        name: data_type
        for schema in schemas.values()
        for name, data_type in schema.items()
        if data_type in _PARSED_TYPES
    }
    return validated.withColumn("_values", when(isnull("reason"), values)).selectExpr(
        *(f"`{name}`" for name in records.columns if name != "record_text"),
        *(
            build_cast_expr(name, data_type)
            for name, data_type in output_schema.items()
        ),
        "reason",
        "nvl2(reason, record_text, NULL) AS record_text",
    )


def _build_valid_record_pattern(schema: Schema) -> str:
    """Build a fast-path regex for records that are certainly valid, so only the rest are validated field by field."""
    field_patterns = (
        (
            f"(?:{PLAIN_NUMBER_PATTERNS[data_type]})?+"
            if data_type in PLAIN_NUMBER_PATTERNS
            else _FIELD_PATTERN
        )
        for data_type in schema.values()
    )
    return rf"\A{','.join(field_patterns)}\z"
