import itertools
import random
import re

import pytest

from epitide.operators.waves import detect_waves, trend_flags
from epitide.sources import schemas
from tests.compare import sorted_rows
from tests.datasets import make_arrow_table, make_national_daily_df, day


def make_trend_flags_df(spark, series):
    """Build trend flags from a mapping of U/D/F (up/down/flat) strings to smoothed values."""
    rows = [
        {
            "country_region": trend,
            "date": day(2 * index),
            "smoothed_new_cases": value,
            "is_up": flag == "U" or (None if index % 2 else False),
            "is_down": flag == "D",
        }
        for trend, values in series.items()
        for index, (flag, value) in enumerate(zip(trend, values))
    ]
    return spark.createDataFrame(make_arrow_table(schemas.TREND_FLAGS, rows))


def find_waves_by_regex(trend, values, min_up, min_down):
    pattern = f".(U{{{min_up},}})D{{{min_down},}}"
    for wave_number, match in enumerate(re.finditer(pattern, trend), start=1):
        row_indices = match.start(1), match.end(1) - 1, match.end() - 1
        peak = max(values[match.start() : match.end()])
        yield trend, wave_number, *(day(2 * index) for index in row_indices), peak


@pytest.mark.parametrize(("min_up", "min_down"), [(3, 3), (1, 1), (2, 1)])
def test_detect_waves_matches_regex_reference(spark, min_up, min_down):
    rng = random.Random(7)
    trends = ["".join(flags) for flags in itertools.product("UDF", repeat=8)]
    for _ in range(1500):
        runs = [flag * rng.choice([1, 2, 3, 3, 3, 3, 4]) for flag in "UD" * 8]
        trends.append("".join("F" * (rng.random() < 0.1) + run for run in runs))
    series = {trend: [float(rng.randrange(1000)) for _ in trend] for trend in trends}

    matches = (
        find_waves_by_regex(trend, values, min_up, min_down)
        for trend, values in series.items()
    )
    expected = sorted(itertools.chain.from_iterable(matches))
    waves_df = detect_waves(
        make_trend_flags_df(spark, series), min_up=min_up, min_down=min_down
    )
    assert sorted_rows(waves_df) == expected


@pytest.mark.parametrize(("peak", "rounded"), [(2.5, 3), (-2.5, -3)])
def test_peak_rounds_half_away_from_zero(spark, peak, rounded):
    waves_df = detect_waves(
        make_trend_flags_df(spark, {"FUUUDDD": [None, *[peak] * 6]})
    )
    assert waves_df.first()["peak_smoothed_new_cases"] == rounded


def test_trend_flags_distinguish_means_equal_at_double_precision(spark):
    large_count = 2**56
    daily_df = make_national_daily_df(
        spark, {"A": [large_count] * 10 + [large_count + 1]}
    )
    flags = trend_flags(daily_df).orderBy("date").select("is_up", "is_down").collect()
    assert flags == [(None, None)] * 3 + [(False, False)] * 7 + [(True, False)]
