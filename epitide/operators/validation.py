"""Validate posted JSON documents and form submissions before they are stored."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    exists,
    inline,
    json_object_keys,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from epitide.functions.dates import parse_iso_date
from epitide.functions.strict_json import as_string, as_strings, parse_object
from epitide.functions.text import no_strings, split_tags
from epitide.model import CONFIRMED
from epitide.operators.joins import lookup_join

ANNOTATIONS = "annotations"
EXTERNAL_SOURCES = "external_sources"


class FieldSpec(NamedTuple):
    """A request body field. It may be omitted if it has a default, or omitted or null if nullable."""

    name: str
    decode: Callable[[Column], Column] = as_string
    default: Callable[[], Column] | None = None
    nullable: bool = False


def _as_date(value: Column) -> Column:
    return parse_iso_date(as_string(value))


POSTED_FIELDS = {
    ANNOTATIONS: (
        FieldSpec("country_region"),
        FieldSpec("iso3166_1"),
        FieldSpec("date", _as_date),
        FieldSpec("case_type", default=lambda: lit(CONFIRMED)),
        FieldSpec("author"),
        FieldSpec("comment_text"),
        FieldSpec("tags", as_strings, default=no_strings),
    ),
    EXTERNAL_SOURCES: (
        FieldSpec("title"),
        FieldSpec("description"),
        FieldSpec("url"),
        FieldSpec("related_countries", as_strings, default=no_strings),
        FieldSpec("date_range_start", _as_date, nullable=True),
        FieldSpec("date_range_end", _as_date, nullable=True),
        FieldSpec("added_by"),
    ),
}


def validate_posts(requests: DataFrame) -> DataFrame:
    """Parse and validate POST requests for both collections, in batch or streaming mode.

    Each row contains the request, its decoded fields, a ``valid`` flag and ``errors``: the
    sorted names of the invalid fields, or just 'body' if the body is not a JSON object.
    """
    fields = [
        field for endpoint_fields in POSTED_FIELDS.values() for field in endpoint_fields
    ]
    parsed_body = struct(
        parse_object(col("body"), [field.name for field in fields]).alias("raw"),
        json_object_keys("body").alias("given"),
    )
    # A generator stops predicate pushdown from repeating the parse in every downstream filter.
    posts = requests.filter(col("endpoint").isin(*POSTED_FIELDS)).select(
        "request_id", "received_at", "endpoint", "body", inline(array(parsed_body))
    )
    decoded = posts.withColumns(
        {field.name: _value_or_default(field) for field in fields}
    )

    field_errors = [
        when((col("endpoint") == endpoint) & _is_invalid(field), field.name)
        for endpoint, endpoint_fields in POSTED_FIELDS.items()
        for field in endpoint_fields
    ]
    errors = when(col("raw").isNull(), array(lit("body"))).otherwise(
        sort_array(array_compact(array(*field_errors)))
    )
    validated = decoded.withColumn("errors", errors).drop("raw", "given")
    return validated.withColumn("valid", size("errors") == 0)


def validate_forms(forms: DataFrame, countries: DataFrame) -> DataFrame:
    """Assign each form entry a ``status`` and populate its annotation fields if it is 'added'.

    ``countries`` is the output of ``list_countries``. An unknown country is accepted with an
    empty code. A known country with a null code is rejected, because its annotations could
    never be joined to its cases.
    """
    country_codes = countries.select(
        col("country_region").alias("country"), "iso3166_1", lit(True).alias("known")
    )
    required_values = array("country", "author", "date_text", "comment_text")
    parsed_date = parse_iso_date(col("date_text"))
    status = (
        when(
            exists(required_values, lambda text: text.isNull() | (text == "")),
            "incomplete",
        )
        .when(parsed_date.isNull(), "bad_date")
        .when(col("known") & col("iso3166_1").isNull(), "no_code")
        .otherwise("added")
    )
    annotation_exprs = {
        "country_region": col("country"),
        "iso3166_1": coalesce("iso3166_1", lit("")),
        "date": parsed_date,
        "case_type": lit(CONFIRMED),
        "author": col("author"),
        "comment_text": col("comment_text"),
        "tags": split_tags(col("tags_text")),
        "created_at": col("submitted_at"),
    }
    is_added = col("status") == "added"
    annotation_cols = [
        when(is_added, value).alias(name) for name, value in annotation_exprs.items()
    ]
    entries = lookup_join(forms, country_codes, "country", "left").withColumn(
        "status", status
    )
    return entries.select("entry_id", "status", *annotation_cols)


def _value_or_default(field: FieldSpec) -> Column:
    value = field.decode(col("raw")[field.name])
    if field.default is None:
        return value
    return when(array_contains("given", field.name), value).otherwise(field.default())


def _is_invalid(field: FieldSpec) -> Column:
    decoded_is_null = col(field.name).isNull()
    return (
        decoded_is_null & col("raw")[field.name].isNotNull()
        if field.nullable
        else decoded_is_null
    )
