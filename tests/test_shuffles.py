"""What jobs do with the raw reports on the way to a shuffle, once nothing fits a broadcast."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
    when,
)

from epitide.operators import corrections, joins
from epitide.operators.quality import duplicate_keys
from epitide.operators.repairs import apply_repairs
from epitide.plans.national import add_reports
from epitide.queries import national, quality, rebuild, serving, waves
from tests.compare import assert_matches_sql, sorted_rows
from tests.datasets import make_change, day, make_source_df, make_report, write_sources


def operators_after_report_scans(plans: str) -> list[list[str]]:
    """For each scan of the raw reports in some printed plans, the steps that follow, in order."""
    paths, above = [], []
    for line in plans.splitlines():
        step = line.lstrip(" :+-")
        depth = len(line) - len(step)
        above = [(level, name) for level, name in above if level < depth]
        if re.search(r"FileScan.*/case_reports\.parquet", step):
            paths.append([name for _, name in reversed(above)])
        above.append((depth, step))
    return paths


def first_wide_operator(path: list[str]) -> str:
    return next(
        (step for step in path if re.match(r"Exchange|Sort|\w+Aggregate", step)), ""
    )


@pytest.fixture
def paths_of(spark, tmp_path, monkeypatch, capsys):
    """Runs a query, and gives ``steps_above_reports`` for its result and everything it writes."""
    folder = write_sources(
        tmp_path / "raw",
        case_reports=[make_report("A", 0, 1, 1), make_report("A", 0, 2, 2, fips="1")],
        report_changes=[make_change(1, "upsert", make_report("A", 0, 5, 5))],
    )
    writer = type(spark.range(0)).write

    def explained(rows: DataFrame):
        rows.explain()
        return writer.fget(rows)

    def paths_of(query):
        query(spark, folder).explain()
        return operators_after_report_scans(capsys.readouterr().out)

    monkeypatch.setattr(type(spark.range(0)), "write", property(explained))
    settings = {"autoBroadcastJoinThreshold": "-1", "maxMetadataStringLength": "1000"}
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    yield paths_of
    for name in settings:
        spark.conf.unset(f"spark.sql.{name}")


@pytest.mark.parametrize(
    "query",
    [
        national.national_daily_changeset,
        national.national_daily_refresh,
        waves.waves_refresh,
        serving.stored_tables_serve,
        rebuild.derived_tables_refresh,
    ],
)
def test_reports_are_summed_before_they_are_shuffled_to_meet_corrections(
    paths_of, query
):
    joined = [path for path in paths_of(query) if "Join" in " ".join(path)]
    assert joined and all("partial_sum" in first_wide_operator(path) for path in joined)


def test_the_screen_passes_every_match_and_few_strangers(spark):
    passed = joins.apply_bloom_filter(spark.range(1_000_000), spark.range(100_000))
    assert passed.filter("id < 100000").count() == 100_000 and passed.count() < 100_100


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (national.national_daily_changeset, national.NATIONAL_DAILY_CHANGESET_SQL),
        (national.national_daily_refresh, national.CORRECTED_NATIONAL_DAILY_SQL),
    ],
    ids=["changeset", "refresh"],
)
def test_corrections_stay_exact_when_the_screen_is_full(
    spark, awkward_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(joins, "_SCREEN_WORDS", 1)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_changes_meet_the_touched_groups_only_as_sums(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "_SCREEN_WORDS", 1)
    rows = [
        make_report(country, offset, 1)
        for country in (None, "A")
        for offset in range(100)
    ]
    upserts = [
        make_change(number, "upsert", row | {"cases": 5})
        for number, row in enumerate(rows)
    ]
    reports = make_source_df(spark, "case_reports", rows)
    changes = make_source_df(spark, "report_changes", upserts)
    groups = corrections.get_affected_keys(
        make_source_df(spark, "report_changes", upserts[:100])
    )
    parts = corrections.aggregate_corrected_groups(reports, changes, groups)
    parts.explain()
    assert sorted_rows(parts.select("country_region", "date", "total_cases")) == [
        (None, day(offset), 5) for offset in range(100)
    ]
    # One join for the sums of the reports that stand, and one for those of the replacements.
    assert capsys.readouterr().out.count("LeftSemi") <= 2


def test_a_delivery_is_sorted_in_tasks_of_bounded_size_however_it_was_split(
    spark, warehouse
):
    template = make_source_df(spark, "case_reports", [make_report("A", 0, 1, 1)])
    copies = spark.range(20_000, numPartitions=1).crossJoin(broadcast(template))
    delivery = copies.withColumn("date", expr("date + int(id % 500)")).drop("id")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    try:
        add_reports(warehouse, delivery, "first")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    stored = warehouse.arrived_reports.read().groupBy(input_file_name()).count()
    sizes = [row["count"] for row in stored.collect()]
    assert sum(sizes) == 20_000 and max(sizes) < sum(sizes) / 4
    assert [row.total_cases for row in warehouse.national_daily.read().collect()] == [
        40
    ] * 500


@pytest.mark.parametrize(
    "query",
    [
        quality.duplicate_report_keys,
        quality.source_audit,
        quality.source_keys_repair,
    ],
)
def test_report_keys_are_dealt_before_they_are_counted(paths_of, query):
    by_key = re.compile(r"HashAggregate\(keys=\[country_region#\d+, province_state")
    counted = [path for path in paths_of(query) if any(map(by_key.match, path))]
    assert counted and all(
        first_wide_operator(path).startswith("Exchange") for path in counted
    )


def test_the_tasks_that_count_keys_grow_with_the_reports(spark, monkeypatch):
    monkeypatch.setattr("epitide.operators.quality._KEYS_PER_TASK", 100)
    repeated = duplicate_keys(spark.range(5000).selectExpr("id % 4999 AS key"), ["key"])
    assert repeated.rdd.getNumPartitions() >= 50 and repeated.collect() == [(0, 2)]


def test_a_key_that_occurs_once_is_shuffled_as_a_hash_however_wide_it_is(spark, capsys):
    rows = spark.range(20_000).selectExpr("lpad(string(id % 19999), 500, '0') AS key")
    repeated = duplicate_keys(rows, ["key"])
    assert repeated.collect() == [("0" * 500, 2)]
    repeated.explain("formatted")
    sizes = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w)", capsys.readouterr().out
    )
    assert (
        0
        < sum(float(size) * 1024 ** "BKM".index(unit) for size, unit in sizes)
        < 20 * 20_000
    )


@pytest.mark.parametrize("screen_words", [1, joins._SCREEN_WORDS])
def test_keys_that_share_only_a_hash_are_no_duplicates(
    spark, monkeypatch, screen_words
):
    monkeypatch.setattr(joins, "_SCREEN_WORDS", screen_words)
    # Spark's hashes skip nulls, so each pair collides with its mirror image.
    twice = [(str(number), None) for number in range(100)]
    once = [(right, left) for left, right in twice] + [("x", None), (None, "x")]
    rows = spark.createDataFrame(
        twice * 2 + once + [(None, None)] * 3, "a string, b string"
    )
    expected = [(*key, 2) for key in twice] + [(None, None, 3)]
    assert Counter(duplicate_keys(rows, ["a", "b"]).collect()) == Counter(expected)


@pytest.mark.parametrize("query", [quality.source_audit, quality.source_keys_repair])
def test_whole_report_keys_are_screened_before_they_are_shuffled(paths_of, query):
    by_key = re.compile(
        r"Exchange hashpartitioning\(country_region#\d+, province_state"
    )
    dealt = [
        path for path in paths_of(query) if by_key.match(first_wide_operator(path))
    ]
    before_shuffle = [
        " ".join(path[: path.index(first_wide_operator(path))]) for path in dealt
    ]
    assert dealt and all(
        re.search(r"BroadcastHashJoin.*_word", it) for it in before_shuffle
    )


def test_reports_are_screened_and_never_sorted_to_meet_their_repairs(paths_of):
    by_code = re.compile(r"Exchange hashpartitioning\(fips#")
    paths = paths_of(quality.source_keys_repair)
    dealt = [path for path in paths if by_code.match(first_wide_operator(path))]
    before_shuffle = [
        " ".join(path[: path.index(first_wide_operator(path))]) for path in dealt
    ]
    assert dealt and all(
        re.search(r"BroadcastHashJoin.*_word", it) for it in before_shuffle
    )
    assert not any(step.startswith("Sort") for path in dealt for step in path)


def test_a_repair_shares_its_scans_of_the_reports_with_the_audit(
    spark, paths_of, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda _: pytest.fail("a scan to count")
    )
    # The counters, the two halves of the copy, the negative rows and the repeated keys.
    assert len(paths_of(quality.source_keys_repair)) <= 5


@pytest.mark.parametrize("common_code", [None, "unknown"])
def test_rows_that_need_no_repair_do_not_gather_in_one_task(spark, common_code):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    code = when(col("id") % 100 == 0, "1003").otherwise(lit(common_code))
    rows = session.range(8000, numPartitions=8).withColumn("fips", code)
    listed = session.sql(
        "VALUES ('1003', '01003'), ('unknown', NULL) AS t(fips, suggestion)"
    )
    tasks = (
        apply_repairs(rows, listed, "fips")
        .groupBy(spark_partition_id(), "fips")
        .count()
    )
    sizes = [row["count"] for row in tasks.collect()]
    assert sum(sizes) == 8000 and max(sizes) <= 1000


@pytest.mark.parametrize("screen_words", [1, joins._SCREEN_WORDS])
def test_repairs_keep_every_row_however_full_the_screen_is(
    spark, monkeypatch, screen_words
):
    monkeypatch.setattr(joins, "_SCREEN_WORDS", screen_words)
    suggestions = {str(number): f"0{number}" for number in range(500)} | {"lost": None}
    listed = spark.createDataFrame(
        [*suggestions.items()], "fips string, suggestion string"
    )
    given = [*enumerate([*suggestions, "01", "", None])] * 2
    repaired = apply_repairs(
        spark.createDataFrame(given, "id long, fips string"), listed, "fips"
    )
    expected = [(number, suggestions.get(code) or code) for number, code in given]
    assert repaired.columns == ["id", "fips"] and Counter(
        repaired.collect()
    ) == Counter(expected)
