"""Strict JSON parsing: values that do not match their declared type become null.

`from_json` alone is too permissive: it coerces any value to a string, ignores trailing content and
recovers from some syntax errors. String fields are therefore first parsed as variants, which
preserve the original JSON type, and `cast_parsed` then keeps only values of the declared type.
Array elements are parsed individually, so a non-object element does not invalidate the others.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, from_json, lit, regexp_replace
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
    VariantType,
)

from courtbook.schemas.types import struct

# JSON write options: keep null fields and write timestamps in UTC with microsecond precision.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_VARIANT_TYPE_NAMES = {StringType(): "STRING", IntegerType(): "BIGINT"}

# Randomly generated per process so that it cannot collide with payload content.
_END_SENTINEL = uuid.uuid4().hex


def probe_object(payload: Column, field_names: list[str]) -> Column:
    """Parse only the top-level `field_names` from `payload`. Pass the result to `probed_fields`.

    The payload is wrapped in a JSON array and followed by a sentinel. The parsed array has exactly
    those two elements only if the payload is one complete value with no trailing content.
    """
    probe_schema = struct(
        **dict.fromkeys(field_names, VariantType()), _end=StringType()
    )
    wrapped_payload = concat(lit("["), payload, lit(f',{{"_end":"{_END_SENTINEL}"}}]'))
    return from_json(wrapped_payload, ArrayType(probe_schema), _STRICT_JSON_OPTIONS)


def probed_fields(probe_col: str, schema: StructType) -> Column:
    """Return the string and integer fields in `probe_col` as a struct.

    The result is null unless the payload was exactly one well-formed JSON object.
    """
    fields_sql = ", ".join(
        f"{_strict_cast_sql(f'{probe_col}[0].`{field.name}`', field.dataType)} AS `{field.name}`"
        for field in schema
    )
    is_single_object = f"get({probe_col}, 0) IS NOT NULL AND get({probe_col}, 1)._end = '{_END_SENTINEL}'"
    return F.expr(f"CASE WHEN {is_single_object} THEN struct({fields_sql}) END")


def parse_object(payload: Column, schema: StructType) -> Column:
    """Parse a payload that is known to be well formed. Pass the result to `cast_parsed`."""
    if any(isinstance(field.dataType, ArrayType) for field in schema):
        # Array elements are read as text. A leading space stops a string being parsed as an object.
        payload = regexp_replace(payload, r'([\[,]\s*")(?=[{\\])', "$1 ")
    return from_json(payload, _with_variant_text(schema), _STRICT_JSON_OPTIONS)


def parse_element(element_col: str, schema: StructType) -> Column:
    """Parse `element_col`, an element of a parsed array, returning null if it is not an object."""
    return F.expr(_parse_element_sql(element_col, schema))


def cast_parsed(parsed_col: str, data_type: DataType) -> Column:
    """Cast `parsed_col`, a parsed object or one of its nested values, to its declared type."""
    return F.expr(_cast_sql(parsed_col, data_type))


def cast_parsed_fields(parsed_col: str, schema: StructType) -> list[Column]:
    """Return each field of `parsed_col` as a separate column cast to its declared type."""
    return [
        F.expr(
            f"{_cast_sql(f'{parsed_col}.`{field.name}`', field.dataType)} AS `{field.name}`"
        )
        for field in schema
    ]


def _cast_sql(expr: str, data_type: DataType) -> str:
    """Build the cast as SQL, since messages have about 100 fields and a `Column` is slow to build."""
    if isinstance(data_type, StringType):
        return _strict_cast_sql(expr, data_type)
    if isinstance(data_type, DoubleType):
        return f"CASE WHEN abs({expr}) < double('infinity') THEN {expr} END"
    if isinstance(data_type, ArrayType):
        elements_sql = f"transform({expr}, element -> {_parse_element_sql('element', data_type.elementType)})"
        return f"transform({elements_sql}, item -> {_cast_sql('item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields_sql = ", ".join(
            f"{_cast_sql(f'{expr}.`{field.name}`', field.dataType)} AS `{field.name}`"
            for field in data_type
        )
        return f"CASE WHEN {expr} IS NOT NULL THEN struct({fields_sql}) END"
    return expr


def _parse_element_sql(element_col: str, schema: StructType) -> str:
    options_sql = ", ".join(
        f"'{name}', '{value}'" for name, value in _STRICT_JSON_OPTIONS.items()
    )
    parse_sql = f"from_json({element_col}, '{_with_variant_text(schema).simpleString()}', map({options_sql}))"
    return f"CASE WHEN startswith({element_col}, '{{') THEN {parse_sql} END"


def _strict_cast_sql(variant: str, data_type: DataType) -> str:
    type_matches = f"schema_of_variant({variant}) = '{_VARIANT_TYPE_NAMES[data_type]}'"
    return f"CASE WHEN {type_matches} THEN try_cast({variant} AS {data_type.simpleString()}) END"


def _with_variant_text(data_type: DataType) -> DataType:
    if isinstance(data_type, StringType):
        return VariantType()
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    if isinstance(data_type, StructType):
        return struct(
            **{field.name: _with_variant_text(field.dataType) for field in data_type}
        )
    return data_type
