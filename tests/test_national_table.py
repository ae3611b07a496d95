"""Tests for building and incrementally refreshing the stored national table."""

import datetime
import shutil

import pytest
from pyspark.sql.functions import assert_true, col

from epitide import files
from epitide.model import CONFIRMED
from epitide.plans.national import build_national, lookup_series
from epitide.plans.refresh import apply_corrections, compact, refresh_tables
from epitide.plans.waves import build_flags, build_waves
from epitide.queries.national import CORRECTED_NATIONAL_DAILY_SQL, NATIONAL_DAILY_SQL
from epitide.queries.waves import CORRECTED_WAVES_SQL
from epitide.sources import Layout, RawSources, Warehouse
from epitide.sources.tables import Table, TableNotReady
from tests.compare import assert_matches_sql, sorted_rows
from tests.datasets import make_change, day, make_source_df, make_report, write_sources
from tests.faults import list_data_files, count_rows_on_disk, stops_at


@pytest.fixture
def two_years(spark, tmp_path, warehouse) -> RawSources:
    reports = [
        make_report("A", 0, 1, 1),
        make_report("A", 0, 2, 2, fips="1"),
        make_report("A", 60, 5, 2),
    ]
    sources = RawSources(spark, write_sources(tmp_path / "raw", case_reports=reports))
    assert build_national(sources, warehouse) == (3, 2)
    return sources


def read_total_cases(warehouse):
    return sorted_rows(warehouse.national_daily.read().select("date", "total_cases"))


def test_build_is_idempotent(sources, warehouse):
    assert build_national(sources, warehouse) == build_national(sources, warehouse)
    assert_matches_sql(
        warehouse.national_daily.read(), sources.folder, NATIONAL_DAILY_SQL
    )


def test_files_stay_sorted_by_lookup_key_after_refresh(spark, sources, warehouse):
    build_national(sources, warehouse)
    apply_corrections(sources, warehouse, sources.read("report_changes"))
    table = warehouse.national_daily
    for path in table.read().inputFiles():
        keys = spark.read.parquet(path).select(*table.sort_by).dropna().collect()
        assert keys == sorted(keys)


@pytest.mark.parametrize("period", ["week", "year"])
def test_lookup_returns_date_range_for_any_partition_period(
    spark, sources, tmp_path, period
):
    warehouse = Warehouse(spark, str(tmp_path), Layout(period, buckets=3))
    build_national(sources, warehouse)
    new_year = datetime.date(2023, 1, 1)
    for case_type, start, end in ("Deaths", new_year, None), ("", day(3), new_year):
        sql = f"""SELECT date, total_cases AS cases, new_cases FROM ({NATIONAL_DAILY_SQL})
                  WHERE country_region = 'Kelmarra' AND case_type = '{case_type}'
                  AND date BETWEEN '{start}' AND '{end or datetime.date.max}'"""
        result_df = lookup_series(warehouse, "Kelmarra", case_type, start, end)
        assert not result_df.isEmpty()
        assert_matches_sql(result_df, sources.folder, sql)


def test_result_is_independent_of_change_order_batching_and_redelivery(
    sources, warehouse
):
    build_national(sources, warehouse)
    changes_df = sources.read("report_changes")
    is_later = col("change_id") > 100
    for batch_filter in is_later, ~is_later, col("change_id") < 50:
        apply_corrections(sources, warehouse, changes_df.filter(batch_filter))
    table = warehouse.national_daily
    assert_matches_sql(table.read(), sources.folder, CORRECTED_NATIONAL_DAILY_SQL)

    build_national(sources, warehouse)
    assert_matches_sql(table.read(), sources.folder, CORRECTED_NATIONAL_DAILY_SQL)


def test_refresh_writes_only_changed_groups(spark, two_years, warehouse):
    path = warehouse.national_daily.path
    files_before = list_data_files(path)
    changes_df = make_source_df(
        spark, "report_changes", [make_change(1, "upsert", make_report("A", 0, 10, 10))]
    )
    apply_corrections(two_years, warehouse, changes_df)

    assert read_total_cases(warehouse) == [(day(0), 12), (day(60), 5)]
    files_after = list_data_files(path)
    assert files_before < files_after and count_rows_on_disk(path) == 2 + 2

    apply_corrections(two_years, warehouse, changes_df)
    assert list_data_files(path) == files_after


def test_compaction_preserves_rows_and_makes_old_folders_removable(
    spark, two_years, warehouse
):
    new_reports_df = make_source_df(
        spark, "case_reports", [make_report("A", 0, 10), make_report("A", 61, 7)]
    )
    changes_df = make_source_df(
        spark, "report_changes", [make_change(1, "delete", make_report("A", 60))]
    )
    refresh_tables(two_years, warehouse, new_reports_df, changes_df, "first")
    rows_before = sorted_rows(lookup_series(warehouse, "A"))
    assert warehouse.unused_folders() == []

    compact(warehouse)
    for folder in warehouse.unused_folders():
        shutil.rmtree(folder)
    refresh_tables(two_years, warehouse, new_reports_df, changes_df, "first")
    assert (
        sorted_rows(lookup_series(warehouse, "A"))
        == rows_before
        == [(day(0), 13, 3), (day(61), 7, None)]
    )
    assert count_rows_on_disk(warehouse.national_daily.path) == 2


@pytest.mark.parametrize("keep_reports", [False, True])
def test_new_reports_and_corrections_do_not_undo_each_other(
    spark, two_years, warehouse, keep_reports
):
    def ingest_reports(update_id, *rows):
        refresh_tables(
            two_years,
            warehouse,
            make_source_df(spark, "case_reports", rows),
            update_id=update_id,
        )

    def apply_changes(*rows):
        apply_corrections(
            two_years, warehouse, make_source_df(spark, "report_changes", rows)
        )

    build_national(two_years, warehouse, keep_reports)
    ingest_reports(
        "first", make_report("A", 0, 100, fips="2"), make_report("A", 0, 1000, fips="3")
    )
    apply_changes(
        make_change(1, "delete", make_report("A", 0, fips="9")),
        make_change(2, "delete", make_report("A", 0, fips="3")),
    )
    ingest_reports(
        "second", make_report("A", 0, 5000, fips="9"), make_report("A", 60, 10)
    )
    assert read_total_cases(warehouse) == [(day(0), 103), (day(60), 15)]

    assert build_national(two_years, warehouse) == (7, 2)
    assert read_total_cases(warehouse) == [(day(0), 103), (day(60), 15)]


def test_new_reports_and_corrections_are_merged_on_read_in_one_shuffle(
    spark, two_years, warehouse, capsys
):
    def ingest_batch(update_id, reports, changes):
        batch_dfs = make_source_df(spark, "case_reports", reports), make_source_df(
            spark, "report_changes", changes
        )
        refresh_tables(two_years, warehouse, *batch_dfs, update_id)

    null_key_report = make_report(None, None, 7, case_type=None)
    empty_country_report = make_report("", None)
    ingest_batch(
        "first",
        [null_key_report, null_key_report, empty_country_report],
        [make_change(1, "delete", make_report("A", 60))] * 2,
    )
    ingest_batch(
        "second",
        [make_report("A", 0, 10)],
        [make_change(2, "upsert", null_key_report | {"cases": 20})],
    )
    ingest_batch(
        "third",
        [null_key_report | {"fips": "1"}],
        [make_change(3, "delete", make_report("A", 0, fips="1"))],
    )

    national_df = warehouse.national_daily.read()
    national_df.explain()
    plan = capsys.readouterr().out
    assert sorted_rows(national_df.select("country_region", "date", "total_cases")) == [
        ("", None, None),
        ("A", day(0), 11),
        (None, None, 27),
    ]
    assert plan.count("FileScan") == 2 and plan.count("Exchange") == 1


def test_correction_does_not_load_reports_excluded_from_build(
    spark, two_years, warehouse, tmp_path
):
    streaming_warehouse = Warehouse(spark, str(tmp_path / "streamed"))
    build_national(RawSources(spark, two_years.folder, loaded_before=day(0)), warehouse)
    new_reports_df = make_source_df(
        spark, "case_reports", [make_report("A", 0, 100, fips="2")]
    )
    changes_df = make_source_df(
        spark, "report_changes", [make_change(1, "upsert", make_report("A", 0, 10))]
    )
    for target in streaming_warehouse, warehouse:
        refresh_tables(two_years, target, new_reports_df, changes_df, "first")
        assert read_total_cases(target) == [(day(0), 110)]


def test_correction_between_interrupted_ingest_and_replay_does_not_double_count(
    spark, two_years, warehouse
):
    new_reports_df = make_source_df(
        spark, "case_reports", [make_report("A", 0, 100, fips="2")]
    )
    with stops_at(Table, "append", after=True):
        refresh_tables(two_years, warehouse, new_reports_df, update_id="first")
    changes_df = make_source_df(
        spark, "report_changes", [make_change(1, "delete", make_report("A", 0))]
    )
    apply_corrections(two_years, warehouse, changes_df)
    refresh_tables(two_years, warehouse, new_reports_df, update_id="first")
    assert read_total_cases(warehouse) == [(day(0), 102), (day(60), 5)]


def test_partition_can_be_emptied_and_repopulated(spark, two_years, warehouse):
    def apply_changes(*changes):
        apply_corrections(
            two_years, warehouse, make_source_df(spark, "report_changes", changes)
        )
        return read_total_cases(warehouse)

    assert apply_changes(make_change(5, "delete", make_report("A", 60))) == [
        (day(0), 3)
    ]
    assert apply_changes(make_change(4, "upsert", make_report("A", 60, 8))) == [
        (day(0), 3)
    ]
    assert apply_changes(make_change(6, "upsert", make_report("A", 60, 9))) == [
        (day(0), 3),
        (day(60), 9),
    ]


@pytest.mark.parametrize(
    ("owner", "step", "after"),
    [(Table, "_write", False), (files, "rename", False), (Table, "_publish", True)],
    ids=["before writing", "before publishing", "after publishing"],
)
def test_interrupted_refresh_can_be_rerun(
    spark, two_years, warehouse, owner, step, after
):
    rows = [
        make_change(1, "upsert", make_report("A", 1, 4)),
        make_change(2, "delete", make_report("A", 60)),
    ]
    changes_df = make_source_df(spark, "report_changes", rows)
    with stops_at(owner, step, after=after):
        apply_corrections(two_years, warehouse, changes_df)
    apply_corrections(two_years, warehouse, changes_df)
    assert read_total_cases(warehouse) == [(day(0), 3), (day(1), 4)]


def test_failed_overwrite_preserves_existing_rows(spark, two_years, warehouse):
    with stops_at(Table, "_write", after=True):
        warehouse.national_daily.replace(warehouse.national_daily.read().limit(1))
    assert read_total_cases(warehouse) == [(day(0), 3), (day(60), 5)]

    warehouse.save("numbers", spark.range(3))
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        warehouse.save("numbers", failing_df)
    assert sorted_rows(warehouse.result("numbers").read()) == [(0,), (1,), (2,)]


def test_incomplete_initial_build_rejects_reads_and_updates(sources, warehouse):
    with stops_at(Table, "_write", after=True):
        build_national(sources, warehouse)
    with pytest.raises(TableNotReady):
        lookup_series(warehouse, "A")
    with pytest.raises(TableNotReady):
        apply_corrections(sources, warehouse, sources.read("report_changes"))


def test_lookup_rejects_mismatched_layout(spark, two_years, warehouse):
    with pytest.raises(TableNotReady):
        lookup_series(Warehouse(spark, warehouse.root, Layout("month")), "A")


def test_reopened_warehouse_keeps_original_layout(spark, tmp_path):
    original_layout = Layout("month", 100)
    Warehouse.open(spark, str(tmp_path), if_new=original_layout)
    assert (
        Warehouse.open(spark, str(tmp_path), if_new=Layout()).layout == original_layout
    )


def test_lookup_reads_correct_bucket_for_every_country(sources, warehouse):
    build_national(sources, warehouse)
    valid_df = warehouse.national_partitions(CONFIRMED).dropna(
        subset=["country_region", "date"]
    )
    for country, day_count in valid_df.groupBy("country_region").count().collect():
        assert lookup_series(warehouse, country).count() == day_count
    assert lookup_series(warehouse, "Arvo", "Recovered").isEmpty()


def test_wave_refresh_recovers_from_interruption_and_skips_unchanged_countries(
    spark, sources, warehouse
):
    build_national(sources, warehouse)
    build_flags(warehouse.national_partitions(CONFIRMED), warehouse)
    build_waves(warehouse)
    with stops_at(Table, "_write", call=2):
        apply_corrections(sources, warehouse, sources.read("report_changes"))
    apply_corrections(sources, warehouse, sources.read("report_changes"))
    assert_matches_sql(warehouse.waves.read(), sources.folder, CORRECTED_WAVES_SQL)

    tables = warehouse.trend_flags, warehouse.waves
    counts_before = [count_rows_on_disk(table.path) for table in tables]
    rows = [
        make_report("Kelmarra", 3, 1, 1),
        make_report("Short", 3, 1, 1, case_type="Deaths"),
    ]
    changes = [
        make_change(10_000 + index, "upsert", row) for index, row in enumerate(rows)
    ]
    apply_corrections(
        sources, warehouse, make_source_df(spark, "report_changes", changes)
    )
    for table, count_before in zip(tables, counts_before):
        country_row_count = table.read().filter("country_region = 'Kelmarra'").count()
        assert (
            count_rows_on_disk(table.path) - count_before
            == country_row_count + 1
            < table.read().count()
        )
