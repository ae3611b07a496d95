"""Validate, store and export annotations and external sources."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitide.operators import documents, rollup, validation
from epitide.operators.validation import ANNOTATIONS, EXTERNAL_SOURCES
from epitide.plans import documents as jobs
from epitide.queries.common import parse_day_sql, source, create_workspace
from epitide.queries.national import COUNTRY_LIST_SQL
from epitide.sources import Warehouse, json_lines, schemas


def _json_field_sql(name: str) -> str:
    """Return SQL for the JSON value of a posted field's last occurrence (null if absent)."""
    return f"list_reverse(field_values)[list_position(list_reverse(field_names), '{name}')]"


def _string_field_sql(name: str) -> str:
    return f"if(json_type({_json_field_sql(name)}) = 'VARCHAR', {_json_field_sql(name)} ->> '$', NULL)"


def _string_array_field_sql(name: str) -> str:
    non_string_items = f"[1 FOR item IN json_extract({_json_field_sql(name)}, '$[*]') IF json_type(item) <> 'VARCHAR']"
    return f"""CASE WHEN {_json_field_sql(name)} IS NULL THEN []
        WHEN json_type({_json_field_sql(name)}) = 'ARRAY' AND len({non_string_items}) = 0
        THEN json_extract_string({_json_field_sql(name)}, '$[*]') END"""


def _validation_errors_sql(
    *required_fields: str, open_days: tuple[str, ...] = ()
) -> str:
    error_exprs = [
        f"if({name} IS NULL, '{name}', NULL)" for name in required_fields
    ] + [
        f"if({name} IS NULL AND json_type({_json_field_sql(name)}) <> 'NULL', '{name}', NULL)"
        for name in open_days
    ]
    return f"list_sort(list_distinct([{', '.join(error_exprs)}]))"


_ANNOTATION_TEXT_FIELDS = ("country_region", "iso3166_1", "author", "comment_text")
_EXTERNAL_SOURCE_TEXT_FIELDS = ("title", "description", "url", "added_by")
_DATE_RANGE_FIELDS = ("date_range_start", "date_range_end")

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so reject those explicitly.
_POSTS_SQL = rf"""
    WITH bodies AS (
        SELECT request_id, received_at, endpoint,
               CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{') AND NOT
                   regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'),
                                  ',\s*[\]}}]|(?i)nan|inf') THEN body END AS object
        FROM api_requests WHERE endpoint IN ('annotations', 'external_sources')),
    fields AS (
        SELECT *, json_keys(object) AS field_names, json_extract(object, '$.*') AS field_values
        FROM bodies),
    decoded AS (
        SELECT *, {", ".join(f"{_string_field_sql(name)} AS {name}" for name in _ANNOTATION_TEXT_FIELDS + _EXTERNAL_SOURCE_TEXT_FIELDS)},
               {", ".join(f"{parse_day_sql(_string_field_sql(name))} AS {name}" for name in ("date", *_DATE_RANGE_FIELDS))},
               {_string_array_field_sql("tags")} AS tags, {_string_array_field_sql("related_countries")} AS related_countries,
               if({_json_field_sql("case_type")} IS NULL, 'Confirmed', {_string_field_sql("case_type")}) AS case_type
        FROM fields)
    SELECT *, CASE WHEN object IS NULL THEN ['body']
                   WHEN endpoint = 'annotations'
                   THEN {_validation_errors_sql(*_ANNOTATION_TEXT_FIELDS, "date", "case_type", "tags")}
                   ELSE {_validation_errors_sql(*_EXTERNAL_SOURCE_TEXT_FIELDS, "related_countries", open_days=_DATE_RANGE_FIELDS)}
              END AS errors,
           len(errors) = 0 AS valid
    FROM decoded"""

DOCUMENT_VALIDATION_SQL = (
    f"SELECT request_id, endpoint, valid, errors FROM ({_POSTS_SQL})"
)


def document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each posted document against its collection's schema and list invalid fields."""
    posts = validation.validate_posts(source(spark, data_dir, "api_requests"))
    return posts.select("request_id", "endpoint", "valid", "errors")


def _ingest(spark: SparkSession, data_dir: str, collection: str) -> DataFrame:
    sources, warehouse = create_workspace(spark, data_dir)
    jobs.copy_collection(sources, warehouse, collection)
    posts = sources.read("api_requests").filter(col("endpoint") == collection)
    jobs.ingest_posts(posts, warehouse)
    return jobs.read_posted(warehouse, collection)


POSTED_ANNOTATIONS_SQL = f"""
    SELECT request_id, country_region, iso3166_1, date, case_type, author, comment_text, tags,
           received_at AS created_at, NULL::TIMESTAMP AS updated_at
    FROM ({_POSTS_SQL}) WHERE valid AND endpoint = 'annotations'"""


def annotation_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid posted annotations to the collection and return them with their ids."""
    return _ingest(spark, data_dir, ANNOTATIONS)


POSTED_EXTERNAL_SOURCES_SQL = f"""
    SELECT request_id, title, description, url, related_countries, date_range_start AS range_start,
           date_range_end AS range_end, added_by, received_at AS added_at
    FROM ({_POSTS_SQL}) WHERE valid AND endpoint = 'external_sources'"""


def external_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid posted sources to the collection and return them with their ids."""
    return documents.flatten_date_range(_ingest(spark, data_dir, EXTERNAL_SOURCES))


ANNOTATION_FORM_SUBMIT_SQL = rf"""
    WITH entries AS (
        SELECT *, {parse_day_sql("date_text")} AS date,
               CASE WHEN list_contains([coalesce(country, ''), coalesce(author, ''),
                        coalesce(date_text, ''), coalesce(comment_text, '')], '') THEN 'incomplete'
                    WHEN date IS NULL THEN 'bad_date'
                    WHEN country_region IS NOT NULL AND iso3166_1 IS NULL THEN 'no_code'
                    ELSE 'added' END AS status
        FROM annotation_forms LEFT JOIN ({COUNTRY_LIST_SQL}) ON country = country_region),
    added AS (
        SELECT entry_id, country AS country_region, coalesce(iso3166_1, '') AS iso3166_1, date,
               'Confirmed' AS case_type, author, comment_text,
               coalesce([regexp_replace(tag, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
                         FOR tag IN string_split(nullif(tags_text, ''), ',')], []) AS tags,
               submitted_at AS created_at
        FROM entries WHERE status = 'added')
    SELECT entry_id, status, added.* EXCLUDE (entry_id)
    FROM entries LEFT JOIN added USING (entry_id)"""


def annotation_form_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid form entries as annotations and return each entry's status."""
    sources, warehouse = create_workspace(spark, data_dir)
    jobs.copy_collection(sources, warehouse, ANNOTATIONS)
    countries = rollup.list_countries(sources.read("case_reports"))
    return jobs.submit_forms(sources.read("annotation_forms"), countries, warehouse)


def read_stored_documents(warehouse: Warehouse) -> DataFrame:
    """Read and union both collections in the output schema of ``documents.summarize_documents``."""
    summaries = [
        documents.summarize_documents(warehouse.documents(name).read(), name)
        for name in documents.COLLECTION_SPECS
    ]
    return reduce(DataFrame.unionByName, summaries)


DOCUMENT_STORE_SETUP_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS collection, {spec.headline} AS match_key, {spec.writer} AS written_by,
           NULL::BIGINT AS list_no
    FROM {name}
    UNION ALL
    SELECT collection, {spec.headline}, {spec.writer}, list_no
    FROM starter_documents s ANTI JOIN {name} d
        ON s.{spec.headline} IS NOT DISTINCT FROM d.{spec.headline}
    WHERE collection = '{name}'
    QUALIFY list_no = min(list_no) OVER (PARTITION BY {spec.headline})"""
    for name, spec in documents.COLLECTION_SPECS.items()
)


def document_store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed both collections with any missing starter documents, then return all documents."""
    sources, warehouse = create_workspace(spark, data_dir)
    jobs.set_up_collections(sources, warehouse)
    return read_stored_documents(warehouse).select(
        "collection",
        col("headline").alias("match_key"),
        "written_by",
        col("origin_no").alias("list_no"),
    )


FLAT_EXTERNAL_SOURCES_SQL = """
    SELECT title, description, url, related_countries, date_range.start AS range_start,
           date_range."end" AS range_end, added_by, added_at
    FROM external_sources"""


def external_sources_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the external sources as nested JSON and read them back without their ids."""
    export_dir = Warehouse.scratch(spark).path("exports/external_sources")
    json_lines.write_documents(source(spark, data_dir, EXTERNAL_SOURCES), export_dir)
    restored = json_lines.read_documents(spark, export_dir, schemas.EXTERNAL_SOURCE)
    return documents.flatten_date_range(restored)
