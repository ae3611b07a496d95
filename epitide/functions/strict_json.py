"""Strict, type-aware parsing of JSON objects using Spark's built-in parser.

``from_json`` is lenient in two ways that cannot be disabled: it parses ``42`` and ``"42"`` to the
same string, and it ignores trailing content after the first value. To preserve types, every string
literal is prefixed with a marker before parsing. To detect trailing content, the text is wrapped
in an array ending with a sentinel, whose unmarked key cannot come from the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRING_MARKER = "_"
_STRING_LITERAL_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # The parser continues after a syntax error inside a field and reports it only in this column.
    "columnNameOfCorruptRecord": "damaged",
}


def parse_object(text: Column, fields: Sequence[str]) -> Column:
    """Return a struct of raw field values, or null unless the text is exactly one JSON object.

    Duplicate keys take the last value. Decode the values with ``as_string`` and ``as_strings``.
    """
    field_names = [_STRING_MARKER + name for name in fields] + ["closing"]
    item_schema = StructType([StructField(name, StringType()) for name in field_names])
    schema = (
        StructType().add("items", ArrayType(item_schema)).add("damaged", StringType())
    )
    marked_json = regexp_replace(text, _STRING_LITERAL_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped_json = concat(lit('{"items":['), marked_json, lit(',{"closing":1}]}'))

    def extract_single_object(parsed: Column) -> Column:
        payload = get(parsed["items"], 0)
        sentinel = get(parsed["items"], 1)
        return when(
            parsed["damaged"].isNull()
            & payload.isNotNull()
            & sentinel["closing"].isNotNull(),
            struct(*(payload[_STRING_MARKER + name].alias(name) for name in fields)),
        )

    # Bind the parsed value through a single-element array so that the text is parsed only once.
    return get(
        transform(
            array(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
            extract_single_object,
        ),
        0,
    )


def as_string(value: Column) -> Column:
    """Decode a JSON string, returning null for any other JSON value."""
    return when(
        value.startswith(_STRING_MARKER), substr(value, lit(len(_STRING_MARKER) + 1))
    )


def as_strings(value: Column) -> Column:
    """Decode a JSON array containing only strings, returning null for anything else."""
    strings = transform(from_json(value, "array<string>"), as_string)
    return when(forall(strings, lambda element: element.isNotNull()), strings)
