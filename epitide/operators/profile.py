"""Exact column-level profiling for any table.

The table is scanned once, by ``count_values``. All statistics are computed from the resulting
value counts, where even a heavily repeated value takes only one row.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StructField

from epitide.files import materialize
from epitide.functions.numbers import is_finite, nan_to_null
from epitide.operators.quantiles import compute_exact_quantiles
from epitide.operators.ranking import top_n_per_group

TEXT, DATE, NUMBER = "text", "date", "number"
PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds above which a column metric triggers an alert."""

    distinct_texts: int = 50
    missing_share: float = 0.01
    zero_share: float = 0.01
    skewness: float = 20.0


def count_values(rows: DataFrame) -> DataFrame:
    """Count occurrences of each value in each column, including nulls. NaN is treated as null.

    Numbers and dates (as days since the Unix epoch) are stored in ``value``, other types in
    ``text``.
    """
    cells = array(*(_to_cell_struct(field) for field in rows.schema))
    return (
        rows.select(inline(cells))
        .groupBy("column_name", "text", "value", "whole")
        .agg(count("*").alias("frequency"))
        .drop("whole")
    )


class TableProfile:
    """Profiling reports for a table. The constructor writes its value counts to a scratch table."""

    def __init__(self, rows: DataFrame):
        self._kinds = {
            field.name: _classify_data_type(field.dataType) for field in rows.schema
        }
        self._counts = materialize(count_values(rows), "value-counts")

    def overview(self) -> DataFrame:
        """Return each column's kind, missing and distinct counts, and string length statistics."""
        frequency = col("frequency")
        length = F.length("text")
        by_column = self._of_kind(TEXT, DATE, NUMBER).groupBy("column_name")
        row_count = F.sum(frequency)
        non_null_count = _sum_frequency_where(_has_value())
        distinct_count = count_if(_has_value())
        return by_column.agg(
            self._kind_of_column().alias("kind"),
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("missing_count"),
            try_divide(row_count - non_null_count, row_count).alias("missing_share"),
            distinct_count.alias("distinct_count"),
            try_divide(distinct_count, non_null_count).alias("distinct_share"),
            F.min(length).alias("min_length"),
            try_divide(F.sum(length * frequency), non_null_count).alias("mean_length"),
            F.max(length).alias("max_length"),
        )

    def numeric(self) -> DataFrame:
        """Return counts, moments and exact percentiles of each numeric column's finite values."""
        values = self._finite(NUMBER)
        percentiles = materialize(
            compute_exact_quantiles(values, "column_name", PERCENTILES), "quantiles"
        )
        abs_deviations = values.join(
            _broadcast_summary(percentiles), "column_name"
        ).withColumn("value", F.abs(col("value") - col("p50")))
        mad = compute_exact_quantiles(abs_deviations, "column_name", {"mad": 0.5})
        shape_columns = ["skewness", "kurtosis"]
        return (
            self._moments.join(_broadcast_summary(percentiles), "column_name", "left")
            .join(_broadcast_summary(mad), "column_name", "left")
            .withColumn("iqr", col("p75") - col("p25"))
            .select(
                *self._moments.drop(*shape_columns).columns,
                *PERCENTILES,
                "iqr",
                "mad",
                *shape_columns,
            )
        )

    def top_values(self, n: int = 10) -> DataFrame:
        """Return each column's ``n`` most frequent values, breaking ties by ascending value."""
        order_by = [desc("frequency"), "value", "text"]
        most_frequent = top_n_per_group(
            self._counts.filter(_has_value()), ["column_name"], order_by, n
        )
        row_count = self._counts.agg(F.sum("frequency") / len(self._kinds)).scalar()
        kind = self._kind_of_column()
        value = col("value")
        date_string = when(
            kind == DATE, date_from_unix_date(value.cast("int")).cast("string")
        )
        return most_frequent.select(
            "column_name",
            "position",
            coalesce("text", date_string).alias("text_value"),
            when(kind == NUMBER, value).alias("number_value"),
            "frequency",
            (col("frequency") / row_count).alias("share"),
        )

    def histograms(self, bins: int = 50) -> DataFrame:
        """Build equal-width histograms of numeric and date columns. Constant columns get one bin."""
        if bins < 1:
            raise ValueError(f"bins must be positive: {bins!r}")
        values = self._finite(NUMBER, DATE)
        value_ranges = values.groupBy("column_name").agg(
            F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
        )
        low = col("low")
        span = col("span")
        bin_index = col("bin")
        last_bin = when(span > 0, bins - 1).otherwise(0)
        assigned_bin = least(
            floor(try_divide((col("value") - low) * bins, span)), last_bin
        )
        binned_values = values.join(
            _broadcast_summary(value_ranges), "column_name"
        ).select(
            *value_ranges.columns, assigned_bin.cast("int").alias("bin"), "frequency"
        )
        empty_bins = value_ranges.select(
            "*",
            explode(sequence(lit(0), last_bin)).alias("bin"),
            lit(0).alias("frequency"),
        )
        return (
            binned_values.unionByName(empty_bins)
            .groupBy(
                "column_name",
                "bin",
                (low + bin_index * span / bins).alias("bin_low"),
                (low + (bin_index + 1) * span / bins).alias("bin_high"),
            )
            .agg(F.sum("frequency").alias("value_count"))
        )

    def alerts(self, thresholds: AlertThresholds = AlertThresholds()) -> DataFrame:
        """Return one row per column and alert, with the metric value that triggered it."""
        distinct_count = col("distinct_count")
        missing_share = col("missing_share")
        zero_share = try_divide("zero_count", "row_count")
        skewness = col("skewness")
        is_high_cardinality = (col("kind") == TEXT) & (
            distinct_count > thresholds.distinct_texts
        )
        alert_exprs = {
            "constant": when(distinct_count == 1, distinct_count),
            "unique": when(
                (distinct_count == col("row_count")) & (distinct_count > 0),
                distinct_count,
            ),
            "high_cardinality": when(is_high_cardinality, distinct_count),
            "missing": when(missing_share > thresholds.missing_share, missing_share),
            "zeros": when(zero_share > thresholds.zero_share, zero_share),
            "skewed": when(F.abs(skewness) > thresholds.skewness, skewness),
        }
        column_stats = self.overview().join(
            _broadcast_summary(self._moments), "column_name", "left"
        )
        wide_alerts = column_stats.withColumns(alert_exprs)
        alerts = wide_alerts.unpivot("column_name", [*alert_exprs], "alert", "measure")
        return alerts.filter(col("measure").isNotNull())

    @cached_property
    def _moments(self) -> DataFrame:
        """Central moment statistics, computed in two passes as raw power sums lose precision."""
        value = col("value")
        frequency = col("frequency")
        finite_value = when(is_finite(value), value)
        n = _sum_frequency_where(is_finite(value))
        total = F.sum(finite_value * frequency)
        # Clamp the mean so rounding error cannot give a constant column a nonzero variance.
        mean = greatest(
            F.min(finite_value), least(F.max(finite_value), try_divide(total, n))
        )
        means = self._finite(NUMBER).groupBy("column_name").agg(mean.alias("mean"))

        def central_moment(order: int) -> Column:
            return try_divide(
                F.sum(F.pow(finite_value - col("mean"), order) * frequency), n
            )

        size = n.cast("double")
        variance = try_divide(central_moment(2) * size, size - 1)
        biased_skewness = try_divide(central_moment(3), F.pow(central_moment(2), 1.5))
        biased_excess_kurtosis = (
            try_divide(central_moment(4), F.pow(central_moment(2), 2)) - 3
        )
        skewness = biased_skewness * sqrt(size * (size - 1)) / (size - 2)
        kurtosis = (
            ((size + 1) * biased_excess_kurtosis + 6)
            * (size - 1)
            / ((size - 2) * (size - 3))
        )
        counts_with_means = self._of_kind(NUMBER).join(
            _broadcast_summary(means), "column_name", "left"
        )
        return counts_with_means.groupBy("column_name").agg(
            n.alias("value_count"),
            _sum_frequency_where(finite_value == 0).alias("zero_count"),
            _sum_frequency_where(finite_value < 0).alias("negative_count"),
            _sum_frequency_where(~is_finite(value)).alias("infinite_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            total.alias("sum_value"),
            F.max("mean").alias("mean"),
            variance.alias("variance"),
            sqrt(variance).alias("std"),
            try_divide(sqrt(variance), F.max("mean")).alias("cv"),
            when(n >= 3, skewness).alias("skewness"),
            when(n >= 4, kurtosis).alias("kurtosis"),
        )

    def _names(self, *kinds: str) -> list[str]:
        return [name for name, kind in self._kinds.items() if kind in kinds]

    def _finite(self, *kinds: str) -> DataFrame:
        matches_kind = col("column_name").isin(self._names(*kinds))
        return self._counts.filter(matches_kind & is_finite(col("value")))

    def _of_kind(self, *kinds: str) -> DataFrame:
        """Return the value counts for columns of the given kinds.

        Each column gets a zero-frequency placeholder row, so it appears even if the table is empty.
        """
        names = self._names(*kinds)
        placeholders = self._counts.sparkSession.range(1, numPartitions=1).select(
            explode(lit(names).cast("array<string>")).alias("column_name"),
            lit(0).alias("frequency"),
        )
        counts = self._counts.filter(col("column_name").isin(names))
        return counts.unionByName(placeholders, allowMissingColumns=True)

    def _kind_of_column(self) -> Column:
        kinds = map_from_arrays(lit([*self._kinds]), lit([*self._kinds.values()]))
        return kinds[col("column_name")]


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return NUMBER
    return DATE if isinstance(data_type, DateType) else TEXT


def _to_cell_struct(field: StructField) -> Column:
    """Convert a cell to a long-format struct.

    ``whole`` distinguishes integers that are too large to represent exactly as doubles.
    """
    column = col(field.name)
    kind = _classify_data_type(field.dataType)
    null = lit(None)
    value_by_kind = {
        NUMBER: nan_to_null(column.cast("double")),
        DATE: unix_date(column),
        TEXT: null,
    }
    return struct(
        lit(field.name).alias("column_name"),
        (column if kind == TEXT else null).cast("string").alias("text"),
        value_by_kind[kind].cast("double").alias("value"),
        (column if isinstance(field.dataType, IntegralType) else null)
        .cast("long")
        .alias("whole"),
    )


def _has_value() -> Column:
    return col("text").isNotNull() | col("value").isNotNull()


def _sum_frequency_where(condition: Column) -> Column:
    return F.sum(when(condition, col("frequency")).otherwise(0))


def _broadcast_summary(summary: DataFrame) -> DataFrame:
    """Broadcast a summary with one row per column: the schema, not the data, bounds its size."""
    return broadcast(summary)
