"""Validate and decode JSON of the form `{"resultSets": [{"name", "headers", "rowSet"}]}`.

Each response is validated within its own row before it is exploded, so decoding needs no shuffle or Python UDF. Cells
are cast last, in generated code, and only for the columns that the caller reads.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    forall,
    format_string,
    from_json,
    get,
    isnotnull,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)

from statmart.functions.parsing import PLAIN_NUMBER_PATTERNS, has_bad_number
from statmart.operators.rows import with_computed_once
from statmart.schemas import Schema

_RESULT_SETS_DDL = (
    "array<struct<name: {0}, headers: array<{0}>, rowSet: array<array<{0}>>>>"
)
_ENVELOPE_DDL = f"body array<struct<resultSets: {_RESULT_SETS_DDL.format('string')}, seal: bigint>>, _corrupt string"
_STRICT_JSON = {
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def with_result_sets(responses: DataFrame) -> DataFrame:
    """Parse each `payload` into a `sets` column of result sets with string cells, or null if it is malformed."""
    # The parser stops after the first JSON value and ignores trailing content. To detect that, wrap the payload in an
    # array between two sentinels. They hold the payload's hash, which the payload itself cannot contain.
    sentinel = format_string('{"seal":%d}', xxhash64("payload"))
    envelope = concat(
        lit('{"body":['),
        sentinel,
        lit(","),
        col("payload"),
        lit(","),
        sentinel,
        lit("]}"),
    )
    parsed = with_computed_once(
        responses, _parsed=from_json(envelope, _ENVELOPE_DDL, _STRICT_JSON)
    )
    leading, document, trailing = (get("_parsed.body", index) for index in range(3))
    sets = document["resultSets"]

    def is_complete(result_set: Column) -> Column:
        return result_set["headers"].isNotNull() & forall(
            result_set["rowSet"], lambda row: row.isNotNull()
        )

    sentinels_match = (leading["seal"] == xxhash64("payload")) & (
        trailing["seal"] == leading["seal"]
    )
    is_well_formed = (
        sentinels_match & col("_parsed._corrupt").isNull() & forall(sets, is_complete)
    )
    return with_computed_once(
        parsed, sets=when(is_well_formed, when(_is_well_typed(sets), sets))
    ).drop("_parsed")


def _is_well_typed(sets: Column) -> Column:
    """Check that names and headers are strings and that cells are strings or numbers. Nulls are allowed throughout.

    Parsing as a string accepts any JSON value, so the payload is reparsed as variants, but only when a string could
    have come from another JSON type.
    """

    def has_ambiguous_types(result_set: Column) -> Column:
        labels = concat_ws("\n", lit(""), result_set["name"], result_set["headers"])
        cells = concat_ws("\n", lit(""), flatten(result_set["rowSet"]))
        return labels.rlike(r"\n(?:[-\d{\[]|true|false)") | cells.rlike(
            r"\n(?:[{\[]|true|false)"
        )

    def all_match_types(values: Column, types: str) -> Column:
        return forall(
            values,
            lambda value: value.isNull()
            | schema_of_variant(value).rlike(f"^(?:VOID|{types})"),
        )

    def has_valid_types(result_set: Column) -> Column:
        labels = concat(array(result_set["name"]), result_set["headers"])
        cells = flatten(result_set["rowSet"])
        return all_match_types(labels, "STRING") & all_match_types(
            cells, "STRING|BIGINT|DECIMAL|DOUBLE"
        )

    variant_sets = from_json(
        "payload", f"resultSets {_RESULT_SETS_DDL.format('variant')}"
    )["resultSets"]
    return when(
        exists(sets, has_ambiguous_types), forall(variant_sets, has_valid_types)
    ).otherwise(True)


def resultset_by_index(
    responses: DataFrame, index: int, schema: Schema, headers: Mapping[str, str]
) -> DataFrame:
    """Decode the result set at a zero-based index, rejecting payloads that lack it.

    `headers` maps each schema column to its header. Headers are resolved per result set, and a duplicate header
    resolves to its first occurrence. Each decoded row has its response's columns, one-based `set_no` and `row_no`, and
    the schema's columns. To keep every response in the output, a rejected response, an empty set or a missing set
    yields a placeholder row with a null `row_no`. Only rejected responses have a `reason` and keep their `payload`.
    """
    return _decode(
        responses,
        lambda result_set: result_set["set_no"] == index + 1,
        True,
        schema,
        headers,
    )


def resultset_by_name(
    responses: DataFrame, name: str, schema: Schema, headers: Mapping[str, str]
) -> DataFrame:
    """Decode every set with exactly this name, like `resultset_by_index`. A payload may have zero or more matches."""
    return _decode(
        responses, lambda result_set: result_set["name"] == name, False, schema, headers
    )


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """Return the decoded data rows, excluding placeholder rows for rejected or empty responses."""
    return decoded.filter(isnotnull("row_no")).drop("reason", "payload")


def _decode(
    responses: DataFrame,
    predicate: Callable[[Column], Column],
    required: bool,
    schema: Schema,
    headers: Mapping[str, str],
) -> DataFrame:
    expected = lit([headers[name] for name in schema])

    def resolve_headers(result_set: Column, index: Column) -> Column:
        indices = transform(
            expected,
            lambda header: array_position(result_set["headers"], header).cast("int")
            - 1,
        )
        return result_set.withField("set_no", index + 1).withField("places", indices)

    selected = with_computed_once(
        with_result_sets(responses),
        _chosen=F.filter(transform("sets", resolve_headers), predicate),
    )
    validated = with_computed_once(
        selected, reason=_rejection_reason(col("_chosen"), required, schema)
    )
    base_cols = [
        *(f"`{name}`" for name in responses.columns if name != "payload"),
        "reason",
    ]
    cast_exprs = (
        f"CAST(_row[places[{i}]] AS {dtype}) AS `{name}`"
        for i, (name, dtype) in enumerate(schema.items())
    )
    return (
        validated.selectExpr(
            *base_cols,
            "nvl2(reason, payload, NULL) AS payload",
            "inline_outer(nvl2(reason, NULL, _chosen))",
        )
        .selectExpr(
            *base_cols,
            "payload",
            "set_no",
            "places",
            "posexplode_outer(rowSet) AS (_index, _row)",
        )
        .selectExpr(
            *base_cols, "payload", "set_no", "_index + 1 AS row_no", *cast_exprs
        )
    )


def _rejection_reason(sets: Column, required: bool, schema: Schema) -> Column:
    """Return the first validation failure for a response's selected result sets, or null if they are valid."""
    numeric_types = {
        i: dtype
        for i, dtype in enumerate(schema.values())
        if dtype in PLAIN_NUMBER_PATTERNS
    }
    plain_row_pattern = rf"\A{','.join(PLAIN_NUMBER_PATTERNS[dtype] for dtype in numeric_types.values())}\z"
    numeric_indices = lit(list(numeric_types))
    dtypes = lit(list(numeric_types.values()))

    def has_ragged_row(result_set: Column) -> Column:
        return exists(
            result_set["rowSet"], lambda row: size(row) != size(result_set["headers"])
        )

    def has_invalid_value(result_set: Column) -> Column:
        def is_invalid_row(row: Column) -> Column:
            cells = transform(
                numeric_indices, lambda index: row[result_set["places"][index]]
            )
            return ~array_join(cells, ",", "0").rlike(
                plain_row_pattern
            ) & has_bad_number(cells, dtypes)

        return (
            exists(result_set["rowSet"], is_invalid_row)
            if numeric_types
            else lit(False)
        )

    return (
        when(sets.isNull(), "unreadable")
        .when(lit(required) & (size(sets) == 0), "no_result_set")
        .when(
            exists(sets, lambda result_set: array_min(result_set["places"]) < 0),
            "missing_header",
        )
        .when(exists(sets, has_ragged_row), "ragged_row")
        .when(exists(sets, has_invalid_value), "bad_value")
    )
