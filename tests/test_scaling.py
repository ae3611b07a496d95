"""Tests for query plan and join properties that only matter at scale."""

import datetime
import re

import numpy as np
import pytest
from pyspark.sql.functions import array, col, least, lit, spark_partition_id, when

from epitide.operators import forecast, joins, kmeans, ranges, requests, rollup
from epitide.plans.national import build_national, lookup_series
from epitide.plans.refresh import apply_corrections
from epitide.plans.serving import build_serving_tables
from epitide.queries import (
    documents,
    enrichment,
    national,
    notes,
    series,
    serving,
    waves,
)
from epitide.sources import Warehouse
from epitide.sources.tables import TableNotReady
from tests.compare import assert_matches_sql, assert_same_rows
from tests.datasets import make_national_daily_df, day, make_source_df, make_request


@pytest.fixture
def plan_of(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "query",
    [
        documents.document_validation,
        enrichment.country_context,
        enrichment.country_outcomes,
        enrichment.outcome_features,
        national.national_daily_changeset,
        notes.annotated_cases,
        notes.source_case_context,
        series.fatality_rate_latest,
        serving.case_requests_answer,
        serving.dashboard_panels,
        serving.read_request_status,
        serving.vaccination_requests_answer,
        waves.waves_with_annotations,
    ],
)
def test_plan_uses_equi_joins_and_no_python_udfs(spark, sample_dir, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", plan_of(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        series.rolling_average,
        series.peak_days,
        series.regular_daily_series,
        waves.top_waves,
    ],
)
def test_series_queries_shuffle_once_after_rollup(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert (
        "partial_sum" in plan
        and "SortAggregate" not in plan
        and "province_state" not in plan
    )


@pytest.mark.parametrize("query", [national.confirmed_daily, national.country_list])
def test_country_code_aggregation_does_not_sort_raw_reports(
    spark, sample_dir, plan_of, query
):
    before_first_shuffle = plan_of(query(spark, sample_dir)).rsplit("Exchange", 1)[1]
    assert (
        "HashAggregate" in before_first_shuffle and "Sort" not in before_first_shuffle
    )


def test_each_series_is_fitted_once(spark, plan_of):
    histories_df = forecast.build_histories(
        make_national_daily_df(spark, {"A": range(40)})
    )
    assert plan_of(forecast.backtest(histories_df)).count("ArrowEvalPython") == 1


def test_lookup_prunes_partitions_and_pushes_down_filters(sources, warehouse, plan_of):
    build_national(sources, warehouse)
    lookup_df = lookup_series(warehouse, "Arvo", start=day(50))
    plan = plan_of(lookup_df, "formatted")
    assert len({path.split("/period=")[0] for path in lookup_df.inputFiles()}) == 1
    assert re.search(r"PartitionFilters: .*>= 2023-01-01", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(country_region,Arvo\)", plan)

    apply_corrections(sources, warehouse, sources.read("report_changes"))
    plan = plan_of(lookup_series(warehouse, "Arvo", start=day(50)), "formatted")
    assert re.search(r"PartitionFilters: .*>= 2023-01-01", plan)
    update_filters = re.findall(
        r"PushedFilters: .*EqualTo\(case_group,Confirmed\)", plan
    )
    assert len(update_filters) == plan.count("PushedFilters") - 1 > 0


def test_serving_requires_national_table_and_does_not_scan_raw_reports(
    sources, warehouse, monkeypatch
):
    requests_df = sources.read("api_requests")
    vaccinations_df = sources.read("vaccinations")
    with pytest.raises(TableNotReady):
        build_serving_tables(requests_df, vaccinations_df, warehouse)
    build_national(sources, warehouse)
    input_files = {}
    monkeypatch.setattr(
        Warehouse,
        "save",
        lambda _, name, df: input_files.update({name: df.inputFiles()}),
    )
    build_serving_tables(requests_df, vaccinations_df, warehouse)
    assert len(input_files) == 3
    for paths in map(" ".join, input_files.values()):
        assert "national_daily" in paths and "case_reports" not in paths


def test_dashboard_aggregates_reports_only_once(spark, sample_dir, plan_of):
    assert "difference" not in plan_of(
        serving.dashboard_panels(spark, sample_dir), "formatted"
    )


def test_country_outcomes_does_not_sort_daily_rows(spark, sample_dir, plan_of):
    plan = plan_of(enrichment.country_outcomes(spark, sample_dir))
    assert not re.search(r"Sort(Aggregate\(key=| )\[[^\]]*date#", plan)


def test_cluster_assignment_uses_no_python_udfs(spark, plan_of):
    points_df = spark.range(3).select(array(col("id") / 2).alias("point"))
    assigned_df = points_df.select(
        kmeans.assign_nearest_centres([np.array([[0.0], [1.0]])])
    )
    assert "Python" not in plan_of(assigned_df) and assigned_df.collect() == [
        ([0],),
        ([0],),
        ([1],),
    ]


def test_forecast_task_count_scales_with_series_count():
    assert list(map(forecast.fit_tasks, [0, 40, 10**4, 10**8])) == [1, 3, 100, 10_000]


def test_packed_series_stays_sparse_with_outlier_date(spark):
    max_offset = (datetime.date.max - day(0)).days
    packed_df = ranges.pack_series(
        make_national_daily_df(spark, {"A": {0: 1, max_offset: 2}}),
        ["country_region"],
        [],
        {},
    )
    assert packed_df.collect() == [("A", [day(0), datetime.date.max])]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 50)
    left = spark.range(9000).select("id", key.alias("key"))
    right = spark.range(80).select(
        (col("id") % 40).alias("key"), col("id").alias("other")
    )
    assert_same_rows(
        joins.salted_join(left, right, ["key"], how), left.join(right, ["key"], how)
    )


def test_salted_join_rejects_mismatched_key_types(spark):
    int_keys_df = spark.range(3).select(col("id").cast("int"))
    with pytest.raises(TypeError, match="same types"):
        joins.salted_join(spark.range(3), int_keys_df, ["id"], "inner")


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test."""
    overridden_keys = []

    def set_sql_conf(name, value):
        overridden_keys.append(f"spark.sql.{name}")
        spark.conf.set(overridden_keys[-1], value)

    yield set_sql_conf
    for name in overridden_keys:
        spark.conf.unset(name)


def test_lookup_join_splits_skewed_partition_without_broadcast(
    spark, configure, plan_of
):
    configure("autoBroadcastJoinThreshold", "-1")
    configure("adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("adaptive.advisoryPartitionSizeInBytes", "1k")
    lookup_df = spark.range(100).groupBy((col("id") % 50).alias("key")).count()
    skewed_df = spark.range(50_000, numPartitions=8).withColumn(
        "key", least("id", lit(49))
    )
    joined_df = joins.lookup_join(skewed_df, lookup_df, "key", "left")
    assert len(joined_df.collect()) == 50_000 and "skew=true" in plan_of(joined_df)


def test_corrections_match_sql_with_auto_broadcast_disabled(
    spark, awkward_dir, configure
):
    configure("autoBroadcastJoinThreshold", "-1")
    for query, sql in {
        national.national_daily_changeset: national.NATIONAL_DAILY_CHANGESET_SQL,
        national.national_daily_refresh: national.CORRECTED_NATIONAL_DAILY_SQL,
    }.items():
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_null_country_reports_do_not_skew_partitions(spark, configure):
    configure("adaptive.coalescePartitions.enabled", "false")
    reports_df = make_source_df(
        spark, "case_reports", [{"date": day(offset)} for offset in range(800)]
    )
    partition_counts_df = (
        rollup.national_daily(reports_df).groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 800 / 4


def test_responses_for_hot_country_key_do_not_skew_partitions(spark, configure):
    configure("adaptive.coalescePartitions.enabled", "false")
    requests_df = make_source_df(
        spark,
        "api_requests",
        [make_request(n, "cases", country="A") for n in range(20_000)],
    )
    responses_df = requests.answer_case_requests(
        requests_df, make_national_daily_df(spark, {"A": range(10)})
    )
    sizes = [
        row["count"]
        for row in responses_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 200_000 and max(sizes) < sum(sizes) / 4
