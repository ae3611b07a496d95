"""Queries that search annotations and external sources and join them to the case data."""

from pyspark.sql import DataFrame, SparkSession

from epitide.model import CONFIRMED
from epitide.operators import notes, rollup
from epitide.operators.documents import COLLECTION_SPECS, flatten_date_range
from epitide.plans import documents as jobs
from epitide.queries.common import (
    CONFIRMED_SERIES_SQL,
    COUNTY_COUNTRY,
    SERIES_SQL,
    load_daily_with_codes,
    load_daily,
    source,
    create_workspace,
)
from epitide.queries.documents import (
    ANNOTATION_FORM_SUBMIT_SQL,
    DOCUMENT_STORE_SETUP_SQL,
    FLAT_EXTERNAL_SOURCES_SQL,
    POSTED_ANNOTATIONS_SQL,
    POSTED_EXTERNAL_SOURCES_SQL,
)

FIND_ANNOTATIONS_SQL = f"""
    SELECT * EXCLUDE (annotation_id) FROM annotations
    WHERE country_region = '{COUNTY_COUNTRY}' AND case_type = 'Confirmed'"""


def find_annotations(
    spark: SparkSession,
    data_dir: str,
    country: str | None = COUNTY_COUNTRY,
    case_type: str | None = CONFIRMED,
) -> DataFrame:
    """Filter annotations by country and case type. Pass None to skip either filter."""
    return notes.find_annotations(
        source(spark, data_dir, "annotations"), country, case_type
    )


ANNOTATIONS_BY_TAG_SQL = """
    SELECT * EXCLUDE (annotation_id) FROM annotations WHERE list_contains(tags, 'peak')"""


def annotations_by_tag(
    spark: SparkSession, data_dir: str, tag: str = "peak"
) -> DataFrame:
    """Return annotations with the given tag."""
    return notes.find_annotations_by_tag(source(spark, data_dir, "annotations"), tag)


FIND_EXTERNAL_SOURCES_SQL = f"""
    {FLAT_EXTERNAL_SOURCES_SQL} WHERE list_contains(related_countries, '{COUNTY_COUNTRY}')"""


def find_external_sources(
    spark: SparkSession, data_dir: str, country: str | None = COUNTY_COUNTRY
) -> DataFrame:
    """Return external sources related to ``country``, or all sources if it is None."""
    external_sources_df = source(spark, data_dir, "external_sources")
    return flatten_date_range(notes.find_external_sources(external_sources_df, country))


_LABEL_SQL = """concat('[', date, '] ', comment_text, ' — ', coalesce(author, 'unknown'),
    ' (tags: ', list_aggregate(tags, 'string_agg', ', '), ')')"""
ANNOTATION_LABELS_SQL = (
    f"SELECT annotation_id, country_region, {_LABEL_SQL} AS label FROM annotations"
)


def annotation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each annotation as a one-line chart label."""
    return notes.build_annotation_labels(source(spark, data_dir, "annotations"))


ANNOTATED_CASES_SQL = f"""
    SELECT annotation_id, iso3166_1, date, case_type, comment_text,
           s.country_region AS case_country_region, total_cases, new_cases
    FROM annotations LEFT JOIN ({SERIES_SQL}) s USING (iso3166_1, date, case_type)"""


def annotated_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each annotation to the national daily row it refers to."""
    annotations_df = source(spark, data_dir, "annotations")
    return notes.annotate_cases(annotations_df, load_daily_with_codes(spark, data_dir))


SOURCE_CASE_CONTEXT_SQL = f"""
    WITH listed AS (
        SELECT DISTINCT source_id, unnest(related_countries) AS country,
               coalesce(date_range.start, '-infinity') AS first_day,
               coalesce(date_range."end", 'infinity') AS last_day
        FROM external_sources)
    SELECT source_id, country AS country_region, count(date) AS reporting_days,
           sum(s.new_cases)::BIGINT AS new_cases, max(s.new_cases) AS peak_new_cases
    FROM listed LEFT JOIN ({CONFIRMED_SERIES_SQL}) s
        ON country = s.country_region AND date BETWEEN first_day AND last_day
    WHERE country IS NOT NULL GROUP BY source_id, country"""


def source_case_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confirmed cases for each external source's countries over its date range."""
    external_sources_df = source(spark, data_dir, "external_sources")
    return notes.join_sources_to_cases(external_sources_df, load_daily(spark, data_dir))


DOCUMENTS_BY_COUNTRY_SQL = f"""
    WITH starters AS (
        SELECT *, 'starter' AS origin, list_no::VARCHAR AS origin_id
        FROM starter_documents SEMI JOIN ({DOCUMENT_STORE_SETUP_SQL}) USING (list_no)),
    noted AS (
        SELECT *, 'existing' AS origin, annotation_id AS origin_id FROM annotations
        UNION ALL BY NAME FROM starters WHERE collection = 'annotations'
        UNION ALL BY NAME SELECT *, 'post' AS origin, request_id::VARCHAR AS origin_id
            FROM ({POSTED_ANNOTATIONS_SQL})
        UNION ALL BY NAME SELECT *, 'form' AS origin, entry_id::VARCHAR AS origin_id
            FROM ({ANNOTATION_FORM_SUBMIT_SQL}) WHERE status = 'added'),
    linked AS (
        SELECT *, 'existing' AS origin, source_id AS origin_id FROM external_sources
        UNION ALL BY NAME FROM starters WHERE collection = 'external_sources'
        UNION ALL BY NAME SELECT *, 'post' AS origin, request_id::VARCHAR AS origin_id
            FROM ({POSTED_EXTERNAL_SOURCES_SQL}))
    SELECT 'annotations' AS collection, origin, origin_id, country_region, case_type,
           {_LABEL_SQL} AS label, author AS written_by, NULL::VARCHAR AS url
    FROM noted
    UNION ALL
    SELECT 'external_sources', origin, origin_id, unnest(if(len(named) > 0, named, [NULL])), NULL,
           title, added_by, url
    FROM (SELECT *, list_distinct(related_countries) AS named FROM linked)"""


def stored_documents_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest seed documents, API posts and form submissions, then list all documents by country."""
    sources, warehouse = create_workspace(spark, data_dir)
    jobs.set_up_collections(sources, warehouse)
    jobs.ingest_posts(sources.read("api_requests"), warehouse)
    countries_df = rollup.list_countries(sources.read("case_reports"))
    jobs.submit_forms(sources.read("annotation_forms"), countries_df, warehouse)
    return notes.explode_documents_by_country(
        *(warehouse.documents(name).read() for name in COLLECTION_SPECS)
    )
