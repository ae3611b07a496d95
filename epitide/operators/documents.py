"""Convert new annotations and external sources into documents for their collections.

A document id is a hash of its provenance and content. Rerunning a load produces the same ids,
so collections can deduplicate on them and loads are idempotent.
"""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, sha2, struct, to_json

from epitide.operators.validation import ANNOTATIONS, EXTERNAL_SOURCES

POST, FORM, STARTER = "post", "form", "starter"


class CollectionSpec(NamedTuple):
    """Names of a collection's id, content, headline, author and timestamp columns."""

    id: str
    content: Sequence[str]
    headline: str
    writer: str
    stamp: str


COLLECTION_SPECS = {
    ANNOTATIONS: CollectionSpec(
        id="annotation_id",
        content="country_region iso3166_1 date case_type author comment_text tags".split(),
        headline="comment_text",
        writer="author",
        stamp="created_at",
    ),
    EXTERNAL_SOURCES: CollectionSpec(
        id="source_id",
        content="title description url related_countries date_range added_by".split(),
        headline="title",
        writer="added_by",
        stamp="added_at",
    ),
}


def posts_to_documents(posts: DataFrame, collection: str) -> DataFrame:
    """Convert the valid ``validate_posts`` rows for a collection into documents."""
    date_range = struct(
        col("date_range_start").alias("start"), col("date_range_end").alias("end")
    )
    valid_posts = posts.filter(col("valid") & (col("endpoint") == collection))
    with_date_range = valid_posts.withColumn("date_range", date_range)
    return _build_documents(
        with_date_range, collection, POST, "request_id", col("received_at")
    )


def forms_to_documents(entries: DataFrame) -> DataFrame:
    """Convert the accepted ``validate_forms`` rows into annotation documents."""
    accepted_entries = entries.filter(col("status") == "added")
    return _build_documents(
        accepted_entries, ANNOTATIONS, FORM, "entry_id", col("created_at")
    )


def find_missing_seed_records(
    seed_records: DataFrame,
    existing_documents: DataFrame,
    collection: str,
    now: datetime.datetime,
) -> DataFrame:
    """Return the first seed record, as a document, for each headline missing from the collection.

    Headlines can be long and heavily skewed, so only their hashes are shuffled, after map-side
    aggregation.
    """
    headline_hash = sha2(COLLECTION_SPECS[collection].headline, 256).alias("digest")
    collection_seeds = seed_records.filter(col("collection") == collection)
    all_hashes = collection_seeds.select(headline_hash, "list_no").unionByName(
        existing_documents.select(headline_hash), allowMissingColumns=True
    )
    missing_headlines = (
        all_hashes.groupBy("digest")
        .agg(
            F.min("list_no").alias("list_no"),
            bool_or(isnull("list_no")).alias("is_stored"),
        )
        .filter(~col("is_stored"))
    )
    if now.tzinfo is not None:
        now = now.astimezone(datetime.UTC).replace(tzinfo=None)
    timestamp = lit(now.isoformat()).cast("timestamp_ntz")
    missing_seeds = collection_seeds.join(missing_headlines, "list_no", "left_semi")
    return _build_documents(missing_seeds, collection, STARTER, "list_no", timestamp)


def summarize_documents(documents: DataFrame, collection: str) -> DataFrame:
    """Project stored documents from either collection onto a common summary schema."""
    spec = COLLECTION_SPECS[collection]
    return documents.select(
        lit(collection).alias("collection"),
        "origin",
        "origin_no",
        col(spec.headline).alias("headline"),
        col(spec.writer).alias("written_by"),
        col(spec.stamp).alias("stored_at"),
    )


def flatten_date_range(sources: DataFrame) -> DataFrame:
    """Replace the nested ``date_range`` with ``range_start`` and ``range_end``."""
    column_index = sources.columns.index("date_range")
    return sources.select(
        *sources.columns[:column_index],
        col("date_range.start").alias("range_start"),
        col("date_range.end").alias("range_end"),
        *sources.columns[column_index + 1 :],
    )


def _build_documents(
    df: DataFrame,
    collection: str,
    origin: str,
    origin_no_column: str,
    timestamp: Column,
) -> DataFrame:
    spec = COLLECTION_SPECS[collection]
    provenance = [lit(origin).alias("origin"), col(origin_no_column).alias("origin_no")]
    hash_input = to_json(struct(*provenance, *spec.content))
    return df.select(
        sha2(hash_input, 256).alias(spec.id),
        *spec.content,
        timestamp.alias(spec.stamp),
        *provenance,
    )
