"""Idempotently load annotations and external sources into their collections."""

import datetime
import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from epitide.files import materialized
from epitide.operators import documents, notes, validation
from epitide.operators.documents import FORM, COLLECTION_SPECS, POST
from epitide.operators.exploration import count_table_rows
from epitide.session import run_concurrently
from epitide.sources import RawSources, Warehouse

log = logging.getLogger(__name__)


def copy_collection(sources: RawSources, warehouse: Warehouse, collection: str) -> None:
    """Create a collection from the source of the same name, or resume a partial copy."""
    sources.check(collection)
    warehouse.documents(collection).add(
        sources.read(collection), among=isnull("origin")
    )


def set_up_collection(
    sources: RawSources,
    warehouse: Warehouse,
    collection: str,
    now: datetime.datetime | None = None,
) -> None:
    """Create a collection if needed and insert any missing seed records, timestamped ``now``."""
    sources.check("starter_documents")
    copy_collection(sources, warehouse, collection)
    store = warehouse.documents(collection)
    now = now or datetime.datetime.now(datetime.UTC)
    missing_seeds = documents.find_missing_seed_records(
        sources.read("starter_documents"), store.read(), collection, now
    )
    store.add(missing_seeds, among=col("origin") == documents.STARTER)


def set_up_collections(
    sources: RawSources, warehouse: Warehouse, now: datetime.datetime | None = None
) -> dict[str, int]:
    """Set up both collections and return the document count of each."""
    setup_tasks = [
        partial(set_up_collection, sources, warehouse, name, now)
        for name in COLLECTION_SPECS
    ]
    run_concurrently(warehouse.spark, *setup_tasks)
    counts = dict(
        count_table_rows(
            {name: warehouse.documents(name).read() for name in COLLECTION_SPECS}
        ).collect()
    )
    log.info("documents per collection: %s", counts)
    return counts


def ingest_posts(requests: DataFrame, warehouse: Warehouse) -> None:
    """Validate and store the posted documents in a batch of requests."""
    store_posts(validation.validate_posts(requests), warehouse)


def store_posts(validated: DataFrame, warehouse: Warehouse) -> None:
    """Append valid posts to their collections and quarantine invalid posts with their errors."""
    with materialized(validated, "posts") as posts:
        min_id, max_id = posts.agg(F.min("request_id"), F.max("request_id")).first()
        if min_id is None:
            return

        def is_in_batch(id_col: str) -> Column:
            return col(id_col).between(min_id, max_id)

        def store_accepted(collection: str) -> None:
            accepted = documents.posts_to_documents(posts, collection)
            warehouse.documents(collection).add(
                accepted, among=is_in_batch("origin_no")
            )

        def store_rejected() -> None:
            warehouse.rejected_posts.add(
                posts.filter(~col("valid")), is_in_batch("request_id")
            )

        run_concurrently(
            warehouse.spark,
            store_rejected,
            *(partial(store_accepted, name) for name in COLLECTION_SPECS)
        )


def read_posted(warehouse: Warehouse, collection: str) -> DataFrame:
    """Read a collection's posted documents with their document IDs and originating request IDs."""
    posted = warehouse.documents(collection).read().filter(col("origin") == POST)
    return posted.select(col("origin_no").alias("request_id"), "*").drop(
        "origin", "origin_no"
    )


def submit_forms(
    forms: DataFrame, countries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append valid form entries to the annotations collection and return every entry's outcome."""
    outcomes = warehouse.save(
        "form_outcomes", validation.validate_forms(forms, countries)
    )
    store = warehouse.documents(validation.ANNOTATIONS)
    store.add(documents.forms_to_documents(outcomes), among=col("origin") == FORM)
    return outcomes


def search_annotations(
    warehouse: Warehouse,
    country: str | None = None,
    case_type: str | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Return stored annotations matching all filters. Filters that are None or empty are ignored."""
    stored = warehouse.documents(validation.ANNOTATIONS).read()
    matches = notes.find_annotations(stored, country, case_type)
    return notes.find_annotations_by_tag(matches, tag) if tag else matches


def search_sources(warehouse: Warehouse, country: str | None = None) -> DataFrame:
    """Return stored external sources, optionally filtered by related country."""
    stored = warehouse.documents(validation.EXTERNAL_SOURCES).read()
    return notes.find_external_sources(stored, country)
