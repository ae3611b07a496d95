from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from epitide.operators import sketches
from epitide.operators.profile import AlertThresholds, TableProfile
from epitide.operators.quantiles import compute_exact_quantiles
from epitide.plans.enrichment import build_eda_report
from epitide.queries import enrichment, profiles
from tests.compare import assert_matches_sql, sorted_rows, run_sql
from tests.datasets import INFINITY, NAN


def test_exact_quantiles_across_many_blocks_match_numpy(spark):
    rng = np.random.default_rng(0)
    columns = {
        "spread": rng.normal(size=5000),
        "one hot value": np.append(np.zeros(3000), rng.integers(-50, 900, 6000)),
        "single": np.array([4.0]),
        "pair": np.array([1.0, 2.0]),
    }
    rows = [
        (name, value, frequency)
        for name, values in columns.items()
        for value, frequency in Counter(values.tolist()).items()
    ]
    counts_df = spark.createDataFrame(
        rows, "column string, value double, frequency bigint"
    )
    probabilities = {
        "least": 0.0,
        "low": 0.05,
        "third": 1 / 3,
        "median": 0.5,
        "most": 1.0,
    }
    actual = {
        name: quantiles
        for name, *quantiles in compute_exact_quantiles(
            counts_df, "column", probabilities
        ).collect()
    }
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


@pytest.fixture(scope="module")
def profile(spark):
    rows = [
        (1.0, 0.1, None, 2**60, "a"),
        (2.0, 0.1, NAN, 2**60 + 1, ""),
        (3.0, 0.1, None, 2**60 + 2, "\U0001f600\U0001f600"),
        (10.0, None, None, 2**60 + 3, "a"),
        (INFINITY, None, None, 2**60 + 4, None),
    ]
    schema = "skewed double, constant double, blank double, huge bigint, word string"
    return TableProfile(spark.createDataFrame(rows, schema))


def test_numeric_statistics_match_hand_computed_values(profile):
    stats = {row["column_name"]: row for row in profile.numeric().collect()}
    skewed = stats["skewed"]
    constant = stats["constant"]
    blank = stats["blank"]
    assert (skewed.value_count, skewed.infinite_count, skewed.p25, skewed.mad) == (
        4,
        1,
        1.75,
        1,
    )
    assert (skewed.skewness, skewed.kurtosis) == pytest.approx((1.763633, 3.228))
    assert (constant.mean, constant.variance, constant.skewness) == (0.1, 0, None)
    assert set(blank[1:]) == {0, None}


def test_overview_counts_code_points_and_distinguishes_large_integers(profile):
    overview = {row["column_name"]: row for row in profile.overview().collect()}
    assert overview["word"][1:] == ("text", 5, 1, 0.2, 3, 0.75, 0, 1.0, 2)
    assert overview["huge"].distinct_count == 5
    assert overview["blank"].missing_count == 5


def test_alert_thresholds_are_configurable(profile):
    thresholds = AlertThresholds(distinct_texts=2, missing_share=0.4, skewness=1.5)
    assert [row[:2] for row in sorted_rows(profile.alerts(thresholds))] == [
        ("blank", "missing"),
        ("constant", "constant"),
        ("huge", "unique"),
        ("skewed", "skewed"),
        ("skewed", "unique"),
        ("word", "high_cardinality"),
    ]


def test_histograms_keep_empty_bins_and_use_one_bin_for_constant_columns(profile):
    bins = sorted_rows(profile.histograms(bins=3).filter(col("column_name") != "huge"))
    assert bins == [
        ("constant", 0, 0.1, 0.1, 3),
        ("skewed", 0, 1, 4, 3),
        ("skewed", 1, 4, 7, 0),
        ("skewed", 2, 7, 10, 1),
    ]


def test_eda_report_overwrites_previous_report(spark, sources, warehouse):
    warehouse.save("eda_report/alerts", spark.range(3))
    build_eda_report(sources, warehouse)
    sql_by_table = {
        "numeric": profiles.PROFILE_NUMERIC_SQL,
        "top_values": profiles.PROFILE_TOP_VALUES_SQL,
        "histograms": profiles.PROFILE_HISTOGRAMS_SQL,
        "alerts": profiles.PROFILE_ALERTS_SQL,
        "match_rate": enrichment.ENRICHMENT_MATCH_RATE_SQL,
        "unenriched_countries": enrichment.UNENRICHED_COUNTRIES_SQL,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(
            warehouse.result(f"eda_report/{name}").read(), sources.folder, sql
        )


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_close_to_exact_counts(spark, data_dir):
    columns = run_sql(data_dir, "FROM case_reports").to_pydict()
    estimates = profiles.approx_distinct_profile(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == list(columns)
    for name, row_count, null_count, estimate in estimates:
        assert (row_count, null_count) == (
            len(columns[name]),
            columns[name].count(None),
        )
        assert estimate == pytest.approx(len(set(columns[name]) - {None}), rel=0.03)


def test_distinct_estimates_stay_accurate_beyond_sketch_capacity(spark):
    estimate = (
        sketches.estimate_distinct_counts(spark.range(1_000_000))
        .first()
        .distinct_estimate
    )
    assert estimate == pytest.approx(1_000_000, rel=0.03)


def test_quantile_estimates_are_within_rank_error_tolerance(spark, data_dir):
    sql = """SELECT case_type, name, list(value ORDER BY value)
             FROM (UNPIVOT case_reports ON cases, difference) GROUP BY ALL"""
    groups = {
        (case_type, name): values
        for case_type, name, values in sorted_rows(run_sql(data_dir, sql))
    }
    estimates = profiles.approx_quantile_profile(spark, data_dir).collect()
    assert len(estimates) == 5 * len(groups)
    for case_type, name, percentile, count, estimate in estimates:
        values, tolerance = groups[case_type, name], count / 1000 + 1
        min_rank = values.index(estimate) + 1
        assert count == len(values)
        assert (
            min_rank - tolerance
            <= count * percentile / 100
            <= min_rank + values.count(estimate) - 1 + tolerance
        )


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    reports = run_sql(data_dir, "FROM case_reports").drop_columns(
        ["date", "cases", "difference"]
    )
    row_count = reports.num_rows
    columns = reports.drop_columns("loaded_at").to_pydict()
    exact_counts = Counter(
        (name, value)
        for name in columns
        for value in columns[name]
        if value is not None
    )
    estimates = {
        row[:2]: row[2]
        for row in profiles.approx_frequent_values(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= row_count / 100
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= row_count / 200
            and abs(estimate - exact_counts[key]) <= row_count / 1000
        )


def test_frequent_values_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    word = when(col("id") % 100 == 0, "common").otherwise(col("id").cast("string"))
    (result,) = sketches.estimate_frequent_values(
        spark.range(500_000).select(word.alias("word"))
    ).collect()
    assert result == ("word", "common", pytest.approx(5000, abs=500))
