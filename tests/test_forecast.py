import itertools
from collections import defaultdict

import numpy as np
import pytest

from epitide.functions import holt_winters
from epitide.operators import forecast
from epitide.plans.models import build_forecasts
from epitide.queries import models
from epitide.queries.common import series_sql
from tests.compare import assert_same_rows, sorted_rows, run_sql
from tests.datasets import make_national_daily_df, day, make_report, write_sources

WEEKLY_SEASONALITY = [3, 1, 0, -1, -2, -5, 4]
PARAMETER_GRID = [
    (alpha / 10, beta / 10, gamma / 10)
    for alpha, beta, gamma in itertools.product(range(11), repeat=3)
    if beta <= alpha <= 10 - gamma
]


def reference_holt_winters(values, weights, initial_state):
    """Return one-step errors and a 14-day forecast from the textbook Holt-Winters recurrences."""
    alpha, beta, gamma = weights
    level, trend, *season = initial_state
    errors = []
    for value in values:
        expected = level + trend
        old_season = season.pop(0)
        errors.append(value - expected - old_season)
        new_level = alpha * (value - old_season) + (1 - alpha) * expected
        trend = beta * (new_level - level) + (1 - beta) * trend
        season.append(gamma * (value - expected) + (1 - gamma) * old_season)
        level = new_level
    return np.array(errors), [
        level + (h + 1) * trend + season[h % 7] for h in range(14)
    ]


def fit_least_squares(values, weights):
    """Fit the initial state by least squares for fixed weights; return the RMSE and forecast."""
    zero_state_errors = reference_holt_winters(values, weights, np.zeros(9))[0]
    design_matrix = reference_holt_winters(np.zeros(len(values)), weights, np.eye(9))[0]
    initial_state = np.linalg.lstsq(design_matrix, -zero_state_errors, rcond=1e-10)[0]
    errors, predictions = reference_holt_winters(values, weights, initial_state)
    return np.sqrt(np.mean(errors**2)), np.maximum(predictions, 0)


def grid_search_min_rmse(values):
    """Return the minimum ``fit_least_squares`` RMSE over the grid, using vectorized smoothing."""
    weights = np.array(PARAMETER_GRID).T[:, :, None]
    initial_states = np.ones((len(PARAMETER_GRID), 1)) * np.eye(9)[:, None]
    zero_state_errors = reference_holt_winters(values, weights, 0 * initial_states)[0][
        :, :, 0
    ].T
    design_matrices = reference_holt_winters(
        np.zeros(len(values)), weights, initial_states
    )[0].swapaxes(0, 1)
    errors = [
        y - x @ np.linalg.lstsq(x, y, rcond=1e-10)[0]
        for x, y in zip(design_matrices, zero_state_errors)
    ]
    return np.sqrt(np.square(errors).mean(axis=1).min())


def load_forecastable_series(data_dir, area="country_region"):
    """Return each forecastable area's last date and zero-filled series, computed without Spark."""
    counts_by_area = defaultdict(dict)
    sql = f"""SELECT {area}, date, greatest(new_cases, 0) FROM ({series_sql(area=area)})
              WHERE case_type = 'Confirmed'"""
    for *key, date, count in sorted_rows(run_sql(data_dir, sql)):
        counts_by_area[tuple(key)][date.toordinal()] = count
    return {
        key: (
            max(by_day),
            [float(by_day.get(n, 0)) for n in range(min(by_day), max(by_day) + 1)],
        )
        for key, by_day in counts_by_area.items()
        if len(by_day) >= 14
    }


def group_by_area(df, key_length=1):
    rows = sorted(df.collect())
    return {
        key: list(group)
        for key, group in itertools.groupby(rows, lambda row: row[:key_length])
    }


def make_seasonal_series(length, scale=1):
    return [scale * (100 + 2 * t + WEEKLY_SEASONALITY[t % 7]) for t in range(length)]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "area"),
    [
        (models.case_forecast, "country_region"),
        (models.county_forecast, "country_region, fips"),
    ],
)
def test_each_fit_matches_reference_and_is_no_worse_than_grid_search(
    spark, request, data, query, area
):
    data_dir = request.getfixturevalue(data)
    series = load_forecastable_series(data_dir, area)
    forecasts = group_by_area(query(spark, data_dir), len(area.split(",")))
    assert forecasts.keys() == series.keys()

    for key, (last_day, values) in series.items():
        rows = forecasts[key]
        alpha, beta, gamma, rmse = rows[0][-4:]
        expected_rmse, expected_forecast = fit_least_squares(
            values, (alpha, beta, gamma)
        )
        assert 0 <= beta <= alpha <= 1 and 0 <= gamma <= 1 - alpha
        assert [row["date"].toordinal() - last_day for row in rows] == list(
            range(1, 15)
        )
        assert [row["forecast_new_cases"] for row in rows] == pytest.approx(
            expected_forecast, abs=0.501
        )
        assert rmse == pytest.approx(expected_rmse, rel=1e-6, abs=1e-6)
        assert rmse <= grid_search_min_rmse(values) + 1e-3


def test_fixed_weight_forecast_matches_reference_initialized_from_first_two_weeks(
    spark, awkward_dir
):
    series = load_forecastable_series(awkward_dir)
    forecasts = group_by_area(models.case_forecast_fixed_weights(spark, awkward_dir))
    assert forecasts.keys() == series.keys()

    for key, (_, values) in series.items():
        level = np.mean(values[:7])
        initial_state = [
            level,
            (np.mean(values[7:14]) - level) / 7,
            *(np.array(values[:7]) - level),
        ]
        errors, expected_forecast = reference_holt_winters(
            values, forecast.SmoothingWeights(), initial_state
        )
        counts = [row["forecast_new_cases"] for row in forecasts[key]]
        assert counts == [max(0, round(value)) for value in expected_forecast]
        assert forecasts[key][0]["fit_rmse"] == pytest.approx(
            np.sqrt(np.mean(errors**2))
        )


def test_extrapolates_linear_trend_with_weekly_seasonality_exactly(spark):
    series_params = {
        "shortest": (14, 1),
        "month": (31, 1),
        "years": (3000, 1000),
        "zeros": (20, 0),
    }
    daily_df = make_national_daily_df(
        spark,
        {name: make_seasonal_series(*params) for name, params in series_params.items()},
    )
    forecasts = group_by_area(
        forecast.forecast_cases(forecast.build_histories(daily_df), horizon=90)
    )
    for name, (length, scale) in series_params.items():
        rows = forecasts[(name,)]
        assert [row["forecast_new_cases"] for row in rows] == make_seasonal_series(
            length + 90, scale
        )[length:]
        assert rows[0]["fit_rmse"] < 0.01


def test_fit_is_independent_of_other_series_in_batch():
    rng = np.random.default_rng(3)
    series = [rng.poisson(50, length).cumsum() for length in (14, 33, 200, 201)]
    batch_result = holt_winters.forecast(series, 5)
    for index, history in enumerate(series):
        for single, batched in zip(holt_winters.forecast([history], 5), batch_result):
            assert single[0] == pytest.approx(batched[index])


def test_long_series_fit_tolerates_overflow_from_unstable_weights():
    history = np.random.default_rng(5).poisson(100, 30_000)
    predictions, _, rmse = holt_winters.forecast([history], 7)
    assert rmse[0] == pytest.approx(10, rel=0.02)
    assert predictions[0] == pytest.approx(100, abs=1)


def test_series_with_insufficient_history_is_skipped_and_reported(spark, warehouse):
    sparse_counts = {offset: 5 for offset in range(0, 26, 2)}
    daily_df = make_national_daily_df(
        spark, {"Sparse": sparse_counts, "Full": make_seasonal_series(14)}
    )
    assert set(group_by_area(build_forecasts(daily_df, warehouse))) == {("Full",)}
    skipped_df = warehouse.result("findings/skipped_forecasts").read()
    assert sorted_rows(skipped_df) == [("Sparse", 13, day(24))]


@pytest.mark.parametrize("horizon", [0, 91])
def test_rejects_out_of_range_horizon(spark, warehouse, horizon):
    with pytest.raises(ValueError, match="from 1 to 90"):
        build_forecasts(make_national_daily_df(spark, {}), warehouse, horizon)


def test_backtest_forecasts_from_training_data_only(spark):
    training = np.random.default_rng(1).poisson(80, 40).tolist()
    held_out = [9000, -5, None, *range(11)]
    daily_df = make_national_daily_df(
        spark,
        {
            "A": training + held_out,
            "13 to train": make_seasonal_series(27),
            "None to train": make_seasonal_series(9),
        },
    )
    backtest_df = forecast.backtest(forecast.build_histories(daily_df))
    expected_df = forecast.forecast_cases(
        forecast.build_histories(make_national_daily_df(spark, {"A": training}))
    )
    assert_same_rows(backtest_df.select(*expected_df.columns), expected_df)

    rows = group_by_area(backtest_df)[("A",)]
    assert [row["actual_new_cases"] for row in rows] == [9000, 0, 0, *range(11)]
    assert [row["naive_new_cases"] for row in rows] == training[-7:] * 2
    assert rows[0]["abs_error"] == 9000 - rows[0]["forecast_new_cases"]


def test_backtest_query_fits_each_country_on_its_own_training_window(spark, sample_dir):
    series = load_forecastable_series(sample_dir)
    backtests = group_by_area(models.forecast_backtest(spark, sample_dir))
    assert len(backtests) > len(series) / 2
    for key, rows in backtests.items():
        values = series[key][1]
        expected_rmse, expected_forecast = fit_least_squares(
            values[:-14], rows[0][-4:-1]
        )
        assert [row["actual_new_cases"] for row in rows] == values[-14:]
        assert [row["forecast_new_cases"] for row in rows] == pytest.approx(
            expected_forecast, abs=0.501
        )
        assert rows[0]["fit_rmse"] == pytest.approx(expected_rmse, rel=1e-6, abs=1e-6)


def test_model_beats_seasonal_naive_baseline_on_trending_held_out_data(spark, tmp_path):
    series = {"Rising": make_seasonal_series(42), "Steady": [5] * 42}
    reports = [
        make_report(country, offset, difference=count)
        for country, counts in series.items()
        for offset, count in enumerate(counts)
    ]
    data_dir = write_sources(
        tmp_path, case_reports=[*reports, make_report(None, 3), make_report("X", None)]
    )
    assert sorted_rows(models.forecast_accuracy(spark, data_dir)) == [
        ("Rising", 0, 21, 0),
        ("Steady", 0, 0, None),
    ]
