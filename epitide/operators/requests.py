"""Process a table of time series requests in a single batch job.

Request parameters arrive as user-entered strings. They are parsed with column expressions and
applied through joins, so an invalid request affects only its own row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from epitide.functions.dates import parse_iso_date
from epitide.functions.text import parse_count
from epitide.model import CONFIRMED, SERIES_KEY, WINDOW_PARAM
from epitide.operators import ranges
from epitide.operators.joins import lookup_join, salted_join
from epitide.operators.rollup import filter_series_rows
from epitide.operators.series import COVERAGE_COLUMN, get_vaccination_series

CASES = "cases"
ROLLING_AVERAGE = "rolling_average"
VACCINATIONS = "vaccinations"

_DAYS_PER_BLOCK = 64


def parse_read_requests(requests: DataFrame) -> DataFrame:
    """Parse series request parameters, apply defaults and add a ``valid`` flag."""
    is_rolling_average = col("endpoint") == ROLLING_AVERAGE
    window_text = coalesce("window_size", lit(str(WINDOW_PARAM.default)))
    window = parse_count(window_text, WINDOW_PARAM.least, WINDOW_PARAM.most)
    start = parse_iso_date(col("start_date"))
    end = parse_iso_date(col("end_date"))
    is_valid = (
        col("country").isNotNull()
        & (col("start_date").isNull() | start.isNotNull())
        & (col("end_date").isNull() | end.isNotNull())
        & (~is_rolling_average | window.isNotNull())
    )
    return requests.filter(
        col("endpoint").isin(CASES, ROLLING_AVERAGE, VACCINATIONS)
    ).select(
        "request_id",
        "endpoint",
        col("country").alias("country_region"),
        coalesce("case_type", lit(CONFIRMED)).alias("case_type"),
        start.alias("start"),
        end.alias("end"),
        when(is_rolling_average, window).alias("window"),
        is_valid.alias("valid"),
    )


def answer_case_requests(
    requests: DataFrame, daily: DataFrame, keep: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Return the daily rows for each valid 'cases' or 'rolling_average' request.

    Rolling averages are computed from prefix sums, so each request can use its own window size
    and the output, which is much larger than either input, is never shuffled or sorted.
    """
    valid_requests = parse_read_requests(requests).filter(
        col("valid") & (col("endpoint") != VACCINATIONS)
    )
    packed_series = ranges.pack_series(
        _filter_requested_series(daily, valid_requests),
        SERIES_KEY,
        values=["date", "total_cases", "new_cases"],
        sums={
            "sum": col("new_cases"),
            "count": col("new_cases").isNotNull().cast("int"),
        },
    )
    window = coalesce("window", lit(1))
    daily_values = arrays_zip(
        ranges.slice_range("date").alias("date"),
        ranges.slice_range("total_cases").alias("cases"),
        ranges.slice_range("new_cases").alias("new_cases"),
        ranges.get_window_prefix_sums("sum", window).alias("sum"),
        ranges.get_window_prefix_sums("count", window).alias("count"),
    )
    results = ranges.locate_ranges(
        valid_requests, packed_series, SERIES_KEY, "inner"
    ).select(*keep, "window", inline(daily_values))
    rolling_avg = try_divide(
        col("sum.after") - col("sum.before"), col("count.after") - col("count.before")
    )
    return results.select(
        *keep,
        "date",
        "cases",
        "new_cases",
        when(col("window").isNotNull(), rolling_avg).alias("rolling_avg_new_cases"),
    )


def answer_vaccination_requests(
    requests: DataFrame, vaccinations: DataFrame
) -> DataFrame:
    """Return the published coverage rows for each valid 'vaccinations' request.

    A date can have any number of rows, so the series are not packed into arrays. Joining on
    country and date bucket spreads out large countries and prunes buckets outside the range.
    """
    coverage = get_vaccination_series(vaccinations)
    date_bounds = coverage.groupBy("country_region").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    valid_requests = parse_read_requests(requests).filter(
        col("valid") & (col("endpoint") == VACCINATIONS)
    )
    clamped_requests = (
        lookup_join(valid_requests, date_bounds, "country_region", "inner")
        .select(
            "request_id",
            "country_region",
            greatest("start", "first_date").alias("start"),
            least("end", "last_date").alias("end"),
        )
        .filter(col("start") <= col("end"))
    )
    joined = salted_join(
        clamped_requests.withColumn(
            "block", explode(sequence(_date_bucket("start"), _date_bucket("end")))
        ),
        coverage.withColumn("block", _date_bucket("date")),
        ["country_region", "block"],
        "inner",
    )
    in_range = col("date").between(col("start"), col("end"))
    return joined.filter(in_range).select("request_id", "date", COVERAGE_COLUMN)


def compute_request_status(
    requests: DataFrame, daily: DataFrame, vaccinations: DataFrame
) -> DataFrame:
    """Return each request's status ('invalid', 'not_found' or 'ok') and result row count."""
    join_keys = ["is_coverage", *SERIES_KEY]
    parsed_requests = parse_read_requests(requests)
    case_row_counts = _filter_requested_series(daily, parsed_requests).select(
        lit(False).alias("is_coverage"), *SERIES_KEY, "date", lit(1).alias("rows")
    )
    coverage_row_counts = (
        get_vaccination_series(vaccinations)
        .groupBy("country_region", "date")
        .agg(count("*").alias("rows"))
        .withColumns({"is_coverage": lit(True), "case_type": lit("")})
    )
    daily_row_counts = case_row_counts.unionByName(coverage_row_counts)
    packed_series = ranges.pack_series(
        daily_row_counts, join_keys, values=[], sums={"rows": col("rows")}
    )

    is_coverage = col("endpoint") == VACCINATIONS
    case_type = when(is_coverage, "").otherwise(col("case_type"))
    parsed_requests = parsed_requests.withColumns(
        {"is_coverage": is_coverage, "case_type": case_type}
    )
    row_count = when(col("valid"), zeroifnull(ranges.sum_range("rows")))
    status = (
        when(row_count > 0, "ok").when(row_count == 0, "not_found").otherwise("invalid")
    )
    return ranges.locate_ranges(parsed_requests, packed_series, join_keys).select(
        "request_id", "endpoint", status.alias("status"), row_count.alias("result_rows")
    )


def build_responses(
    requests: DataFrame, daily: DataFrame, vaccinations: DataFrame
) -> DataFrame:
    """Return each read request with its ``status``: result rows if 'ok', else one status-only row."""
    ok_status = lit("ok")
    cases = answer_case_requests(requests, daily, keep=("request_id", "endpoint"))
    coverage = answer_vaccination_requests(requests, vaccinations)
    coverage = coverage.withColumn("endpoint", lit(VACCINATIONS))
    succeeded = cases.unionByName(coverage, allowMissingColumns=True).withColumn(
        "status", ok_status
    )
    failed = compute_request_status(requests, daily, vaccinations).filter(
        col("status") != ok_status
    )
    return failed.drop("result_rows").unionByName(succeeded, allowMissingColumns=True)


def _filter_requested_series(daily: DataFrame, parsed_requests: DataFrame) -> DataFrame:
    """Filter daily rows to the series referenced by at least one request."""
    requested_keys = parsed_requests.select(*SERIES_KEY).distinct()
    return filter_series_rows(daily).join(requested_keys, [*SERIES_KEY], "left_semi")


def _date_bucket(date_col: str) -> Column:
    return floor(unix_date(date_col) / _DAYS_PER_BLOCK)
