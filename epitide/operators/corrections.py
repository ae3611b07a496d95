"""Apply corrections to the raw reports.

For each report key, only the change with the highest ``change_id`` applies. A 'delete' removes
all reports for the key; any other operation is an upsert that replaces them with the change row.

Reports are pre-aggregated before the join, so raw reports are not shuffled even when the changes
are too large to broadcast. Only reports that a change may override stay at reporting-unit grain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    isnull,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from epitide.model import NATIONAL_KEY, REPORT_KEY
from epitide.operators.joins import (
    flag_bloom_matches,
    null_safe_semi_join,
    null_safe_anti_join,
    null_safe_join,
    apply_bloom_filter,
)
from epitide.operators.rollup import aggregate_national_partials

_METRIC_AGGREGATIONS = {"iso3166_1": F.max, "total_cases": F.sum, "new_cases": F.sum}
_REPORT_COLUMNS = (*REPORT_KEY, "iso3166_1", "cases", "difference")
_REPORTING_UNIT_KEY = tuple(key for key in REPORT_KEY if key not in NATIONAL_KEY)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per report key. Each task drops older changes before the shuffle."""
    latest_first = Window.partitionBy(*REPORT_KEY).orderBy(desc("change_id"))
    ranked = changes.withColumn("_age", row_number().over(latest_first))
    return ranked.filter(col("_age") == 1).drop("_age")


def get_affected_keys(changes: DataFrame) -> DataFrame:
    """Return the distinct national keys that the given changes or reports can affect."""
    return changes.select(*NATIONAL_KEY).distinct()


def aggregate_uncorrected_reports(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Return national partial aggregates for the reports that no change overrides.

    A country code may have several partial aggregates.
    """
    return null_safe_anti_join(
        _aggregate_by_unit(reports, changes), _get_changed_units(changes)
    ).drop("_unit")


def aggregate_corrected_reports(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes and return partial aggregates for ``combine_national``."""
    return aggregate_uncorrected_reports(reports, changes).union(
        aggregate_national_partials(_get_upserts(changes))
    )


def aggregate_corrected_groups(
    reports: DataFrame, changes: DataFrame, national_keys: DataFrame
) -> DataFrame:
    """Run ``aggregate_corrected_reports`` for the given national keys, omitting empty groups.

    Reports and changes go through the same prefilter, and the exact join runs only on their
    aggregates. Joining the changes too would reshuffle them for each of their three uses.
    """
    date_filter = _build_date_filter(national_keys)

    def prefilter(df: DataFrame) -> DataFrame:
        return apply_bloom_filter(df.filter(date_filter), national_keys)

    return null_safe_semi_join(
        aggregate_corrected_reports(prefilter(reports), prefilter(changes)),
        national_keys,
    )


def compute_changeset(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the inserted, updated and deleted national rows with their before and after values."""
    metric_exprs = {
        f"{side}_{name}": agg_func(when(col(side), col(name)))
        for name, agg_func in _METRIC_AGGREGATIONS.items()
        for side in ("before", "after")
    }
    candidate_reports = apply_bloom_filter(
        reports.filter(_build_date_filter(changes)), get_affected_keys(changes)
    )
    partials = _aggregate_before_and_after(candidate_reports, changes)
    aggregated = partials.groupBy(*NATIONAL_KEY).agg(
        bool_or("before").alias("existed"),
        bool_or("after").alias("exists"),
        *(expr.alias(name) for name, expr in metric_exprs.items()),
    )

    def build_metrics_struct(side: str) -> Column:
        return struct(
            *(col(f"{side}_{name}").alias(name) for name in _METRIC_AGGREGATIONS)
        )

    change_kind = (
        when(~col("existed"), "insert")
        .when(~col("exists"), "delete")
        .when(build_metrics_struct("before") != build_metrics_struct("after"), "update")
    )
    classified = aggregated.select(
        *NATIONAL_KEY, change_kind.alias("change_kind"), *metric_exprs
    )
    return classified.filter(col("change_kind").isNotNull())


def _get_upserts(changes: DataFrame) -> DataFrame:
    return (
        get_latest_changes(changes)
        .filter(col("op") != "delete")
        .select(*_REPORT_COLUMNS)
    )


def _get_changed_units(changes: DataFrame) -> DataFrame:
    return changes.select(*NATIONAL_KEY, struct(*_REPORTING_UNIT_KEY).alias("_unit"))


def _aggregate_by_unit(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Return national partial aggregates by reporting ``_unit`` (null if no change can apply)."""
    flagged = flag_bloom_matches(reports, changes.select(*REPORT_KEY), "_candidate")
    return aggregate_national_partials(
        flagged, when(col("_candidate"), struct(*_REPORTING_UNIT_KEY)).alias("_unit")
    )


def _aggregate_before_and_after(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Return partial aggregates flagged by whether they apply ``before`` and ``after`` changes."""
    changed_units = _get_changed_units(changes)
    overridden_units = changed_units.distinct().withColumn("after", lit(False))
    old_partials = null_safe_join(
        _aggregate_by_unit(reports, changes),
        overridden_units,
        changed_units.columns,
        "left",
    )
    old_partials = old_partials.select(
        *NATIONAL_KEY, *_METRIC_AGGREGATIONS, lit(True).alias("before"), "after"
    )
    new_partials = aggregate_national_partials(_get_upserts(changes)).select(
        "*", lit(False), lit(True)
    )
    return old_partials.fillna({"after": True}).union(new_partials)


def _build_date_filter(df: DataFrame) -> Column:
    """Build a predicate on the dates in ``df`` so that scans can skip files for other dates.

    Its size is bounded by the number of calendar days.
    """
    epoch_days = [day for (day,) in df.select(unix_date("date")).distinct().collect()]
    dates_sql = ", ".join(
        f"date_from_unix_date({day})" for day in epoch_days if day is not None
    )
    return F.expr(f"date IN ({dates_sql or 'NULL'})") | (
        lit(None in epoch_days) & isnull("date")
    )
