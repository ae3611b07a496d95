"""Query annotations and external sources and join them to case data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    datediff,
    explode,
    explode_outer,
    format_string,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from epitide.functions.text import equals_if_given
from epitide.model import CONFIRMED, COUNTRY_KEY
from epitide.operators import ranges
from epitide.operators.joins import salted_join
from epitide.operators.rollup import filter_series_rows


def find_annotations(
    annotations: DataFrame, country: str | None = None, case_type: str | None = None
) -> DataFrame:
    """Return matching annotations without their IDs. Filters that are None or empty are ignored."""
    return annotations.filter(
        equals_if_given(col("country_region"), country)
        & equals_if_given(col("case_type"), case_type)
    ).drop("annotation_id")


def find_annotations_by_tag(annotations: DataFrame, tag: str) -> DataFrame:
    """Return annotations with an exact match for ``tag``, without their IDs."""
    return annotations.filter(array_contains("tags", tag)).drop("annotation_id")


def find_external_sources(sources: DataFrame, country: str | None = None) -> DataFrame:
    """Return external sources without their IDs, optionally filtered by related country."""
    if country:
        sources = sources.filter(array_contains("related_countries", country))
    return sources.drop("source_id")


def format_annotation_label() -> Column:
    """Format an annotation as the one-line label shown beside the charts."""
    return format_string(
        "[%s] %s — %s (tags: %s)",
        coalesce(col("date").cast("string"), lit("")),
        coalesce("comment_text", lit("")),
        coalesce("author", lit("unknown")),
        concat_ws(", ", "tags"),
    )


def build_annotation_labels(annotations: DataFrame) -> DataFrame:
    """Return each annotation's ID, country and label from ``format_annotation_label``."""
    return annotations.select(
        "annotation_id", "country_region", format_annotation_label().alias("label")
    )


def explode_documents_by_country(
    annotations: DataFrame, sources: DataFrame
) -> DataFrame:
    """Union annotations and external sources into one row per document and country.

    A document without a country produces a single row with a null country.
    """

    def build_provenance_columns(collection: str, id_column: str) -> list[Column]:
        return [
            lit(collection).alias("collection"),
            coalesce("origin", lit("existing")).alias("origin"),
            coalesce(col("origin_no").cast("string"), id_column).alias("origin_id"),
        ]

    annotation_docs = annotations.select(
        *build_provenance_columns("annotations", "annotation_id"),
        "country_region",
        "case_type",
        format_annotation_label().alias("label"),
        col("author").alias("written_by"),
    )
    countries = explode_outer(array_distinct(array_compact("related_countries")))
    source_docs = sources.select(
        *build_provenance_columns("external_sources", "source_id"),
        countries.alias("country_region"),
        col("title").alias("label"),
        col("added_by").alias("written_by"),
        "url",
    )
    return annotation_docs.unionByName(source_docs, allowMissingColumns=True)


def annotate_cases(annotations: DataFrame, daily: DataFrame) -> DataFrame:
    """Left join annotations to national case counts on ISO code (not name), date and case type."""
    join_keys = ["iso3166_1", "date", "case_type"]
    case_columns = ["case_country_region", "total_cases", "new_cases"]
    comments = annotations.select("annotation_id", *join_keys, "comment_text")
    annotated_days = filter_series_rows(daily).join(
        comments.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    case_counts = annotated_days.withColumnRenamed(
        "country_region", "case_country_region"
    )
    return salted_join(comments, case_counts, join_keys, "left").select(
        *comments.columns, *case_columns
    )


def join_sources_to_cases(sources: DataFrame, daily: DataFrame) -> DataFrame:
    """Aggregate confirmed cases over each external source's date range, per related country."""
    countries = array_distinct(array_compact("related_countries"))
    source_ranges = sources.select(
        "source_id", "date_range.*", explode(countries).alias("country_region")
    )
    packed_series = ranges.pack_series(
        filter_series_rows(daily, CONFIRMED),
        COUNTRY_KEY,
        ["new_cases"],
        sums={"sum": col("new_cases")},
    )
    located_ranges = ranges.locate_ranges(
        source_ranges, packed_series, COUNTRY_KEY
    ).withColumn("peak_new_cases", array_max(ranges.slice_range("new_cases")))
    return located_ranges.select(
        "source_id",
        "country_region",
        col("rows_within").cast("bigint").alias("reporting_days"),
        when(col("peak_new_cases").isNotNull(), ranges.sum_range("sum")).alias(
            "new_cases"
        ),
        "peak_new_cases",
    )


def annotate_waves(
    waves: DataFrame, countries: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Count confirmed-case annotations dated within each wave and find the one nearest its peak.

    Annotations are pre-aggregated to one row per ISO code and date. Exploding waves into dates
    turns the range join into an equi-join. Waves do not overlap, so this costs no more than the
    original series.
    """
    daily_annotations = (
        filter_series_rows(annotations, CONFIRMED, area=["iso3166_1"])
        .groupBy("iso3166_1", "date")
        .agg(
            count("*").alias("notes"),
            F.min("annotation_id").alias("nearest_annotation_id"),
        )
    )
    day_offsets = sequence(
        datediff("wave_start", "peak_date"), datediff("wave_end", "peak_date")
    )
    wave_days = (
        waves.join(countries, "country_region", "left")
        .withColumn("days_from_peak", explode(day_offsets))
        .withColumn("date", date_add("peak_date", "days_from_peak"))
    )
    distance_sort_key = struct(
        F.abs("days_from_peak"), "nearest_annotation_id", "days_from_peak"
    )
    has_annotations = col("notes").isNotNull()
    return (
        wave_days.join(daily_annotations, ["iso3166_1", "date"], "left")
        .filter(has_annotations | (col("days_from_peak") == 0))
        .groupBy("country_region", "wave_number", "peak_date")
        .agg(
            zeroifnull(F.sum("notes")).alias("annotation_count"),
            F.min(when(has_annotations, distance_sort_key)).alias("nearest"),
        )
        .select("*", "nearest.nearest_annotation_id", "nearest.days_from_peak")
        .drop("nearest")
    )
