"""Test that streaming results match batch results despite late data, restarts and batch replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from epitide.plans.national import build_national
from epitide.plans.refresh import apply_corrections
from epitide.queries import backfills, documents, enrichment, national, waves
from epitide.sources import RawSources
from epitide.sources.tables import Collection, Table
from epitide.streaming import jobs
from epitide.streaming.arrivals import (
    for_each_batch,
    read_parquet_stream,
    replay_as_stream,
)
from tests.compare import assert_matches_sql, sorted_rows, run_sql
from tests.datasets import day, make_report, write_file, write_sources
from tests.faults import count_rows_on_disk, stops_at


def write_input_batch(
    sources: RawSources, name: str, input_dir: Path, batch_index: int
) -> None:
    table = pq.read_table(sources.path(name))
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        table.take(list(range(batch_index, table.num_rows, 3))),
        input_dir / f"{batch_index}.parquet",
    )


def start_job(table, stream_df, sources, warehouse):
    job_args = (
        [warehouse]
        if table in ("quality_counters", "latest_indicators")
        else [sources, warehouse]
    )
    return getattr(jobs, f"stream_{table}")(stream_df, *job_args)


STREAMS = {
    "national_daily": ("case_reports", national.NATIONAL_DAILY_SQL),
    "waves": ("case_reports", waves.WAVES_SQL),
    "enriched_cases": ("case_reports", enrichment.ENRICHED_CASES_SQL),
    "quality_counters": ("case_reports", backfills.QUALITY_COUNTERS_SQL),
    "latest_indicators": ("indicators", enrichment.LATEST_INDICATORS_SQL),
}


@pytest.mark.parametrize("table", STREAMS)
def test_restarted_stream_processes_rows_exactly_once_without_rewrites(
    spark, sources, warehouse, tmp_path, table
):
    source_name, sql = STREAMS[table]

    def run_stream():
        stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), source_name)
        start_job(table, stream_df, sources, warehouse).awaitTermination()

    write_input_batch(sources, source_name, tmp_path / "inbox", 0)
    with stops_at(Table, "append", after=True):
        run_stream()
    write_input_batch(sources, source_name, tmp_path / "inbox", 1)
    with stops_at(Table, "_write", after=True):
        run_stream()
    write_input_batch(sources, source_name, tmp_path / "inbox", 2)
    run_stream()
    target_table = getattr(warehouse, table)
    assert_matches_sql(target_table.read(), sources.folder, sql)

    initial_row_count = count_rows_on_disk(target_table.path)
    write_file(
        tmp_path / "inbox" / "one.parquet", source_name, [make_report("Short", 3)]
    )
    run_stream()
    assert count_rows_on_disk(target_table.path) == initial_row_count + 1


def test_corrections_stream_recovers_from_failure(spark, sources, warehouse, tmp_path):
    def run_stream():
        changes_df = read_parquet_stream(
            spark, str(tmp_path / "inbox"), "report_changes", files_per_batch=1
        )
        jobs.stream_corrections(changes_df, sources, warehouse).awaitTermination()

    build_result = build_national(sources, warehouse)
    for batch_index in range(3):
        write_input_batch(sources, "report_changes", tmp_path / "inbox", batch_index)
    with stops_at(Collection, "append", call=2):
        run_stream()
    run_stream()
    national_df = warehouse.national_daily.read()
    assert_matches_sql(
        national_df, sources.folder, national.CORRECTED_NATIONAL_DAILY_SQL
    )
    change_count = sources.read("report_changes").count()
    assert (
        count_rows_on_disk(warehouse.national_daily.path)
        <= build_result.written_rows + 2 * change_count
    )


def test_combined_reports_and_corrections_stream_recovers_from_failure(
    spark, sources, warehouse, tmp_path
):
    empty_sources = RawSources(spark, write_sources(tmp_path / "raw"))

    def run_stream():
        source_names = "case_reports", "report_changes"
        streams = [
            read_parquet_stream(spark, str(tmp_path / name), name, 1)
            for name in source_names
        ]
        jobs.stream_upkeep(*streams, empty_sources, warehouse).awaitTermination()

    build_national(empty_sources, warehouse)
    for batch_index in range(3):
        write_input_batch(
            sources, "case_reports", tmp_path / "case_reports", batch_index
        )
        write_input_batch(
            sources, "report_changes", tmp_path / "report_changes", batch_index
        )
    with stops_at(Table, "replace_groups", call=2, after=True):
        run_stream()
    run_stream()
    national_df = warehouse.national_daily.read()
    assert_matches_sql(
        national_df, sources.folder, national.CORRECTED_NATIONAL_DAILY_SQL
    )


def test_mixing_streamed_enriched_cases_with_national_table_raises(sources, warehouse):
    reports_df = replay_as_stream(
        sources.read("case_reports").limit(2), "case_reports", batches=2
    )
    jobs.stream_enriched_cases(reports_df, sources, warehouse).awaitTermination()
    build_national(sources, warehouse)
    with pytest.raises(FileExistsError):
        apply_corrections(sources, warehouse, sources.read("report_changes"))
    with pytest.raises(FileExistsError):
        jobs.stream_enriched_cases(reports_df, sources, warehouse)


def test_posts_are_stored_exactly_once_after_restart(
    spark, sources, warehouse, tmp_path
):
    def run_stream():
        posts_df = read_parquet_stream(
            spark, str(tmp_path / "inbox"), "api_requests", files_per_batch=1
        )
        jobs.stream_posts(posts_df, warehouse).awaitTermination()

    for batch_index in range(3):
        write_input_batch(sources, "api_requests", tmp_path / "inbox", batch_index)
    with stops_at(Collection, "add", call=5):
        run_stream()
    run_stream()

    accepted_ids = documents.read_stored_documents(warehouse).select("origin_no")
    stored_ids = accepted_ids.union(
        warehouse.rejected_posts.read().select("request_id")
    )
    expected_ids = run_sql(sources.folder, backfills.POST_DESTINATIONS_SQL).select(
        ["request_id"]
    )
    assert sorted_rows(stored_ids) == sorted_rows(expected_ids)


def test_processing_time_stream_updates_existing_table(spark, warehouse, tmp_path):
    source_dir = write_sources(
        tmp_path / "raw", case_reports=[make_report("A", 0, 10, iso3166_1="AA")]
    )
    build_national(RawSources(spark, source_dir), warehouse)
    late_reports = [make_report("A", 0, 5, iso3166_1="AB")]
    write_file(tmp_path / "inbox" / "late.parquet", "case_reports", late_reports)

    stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), "case_reports")
    query = jobs.stream_national_daily(
        stream_df, RawSources(spark, source_dir), warehouse, "1 second"
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert sorted_rows(warehouse.national_daily.read()) == [
        ("A", "Confirmed", day(0), "AB", 15, None)
    ]


@pytest.mark.parametrize("file_count", [1, 4, 7])
def test_replay_delivers_all_rows_in_multiple_batches(
    spark, warehouse, tmp_path, file_count
):
    for file_index in range(file_count):
        rows = [make_report("A", offset) for offset in range(9)]
        write_file(
            tmp_path / "case_reports.parquet" / f"{file_index}.parquet",
            "case_reports",
            rows,
        )
    stream_df = replay_as_stream(
        RawSources(spark, str(tmp_path)).read("case_reports"), "case_reports"
    )
    batch_sizes = []
    query = for_each_batch(
        stream_df, warehouse, "sizes", lambda df, _: batch_sizes.append(df.count())
    )
    query.awaitTermination()
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == 9 * file_count
