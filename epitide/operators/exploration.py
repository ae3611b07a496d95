"""Profile the source tables: row counts, date ranges and join key coverage."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
    zeroifnull,
)

from epitide.model import CONFIRMED, COUNTRY_KEY
from epitide.operators.joins import lookup_join
from epitide.operators.ranking import top_n, top_n_per_group


def _union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged_tables = (
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_tables)


def _row_count() -> Column:
    return count("*").alias("row_count")


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Return up to ``n`` arbitrary rows."""
    return df.limit(n)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return _union_tables({name: df.agg(_row_count()) for name, df in tables.items()})


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and ``date`` range of each table."""
    agg_exprs = [
        _row_count(),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    ]
    return _union_tables({name: df.agg(*agg_exprs) for name, df in tables.items()})


def summarize_reports(reports: DataFrame) -> DataFrame:
    """Return one row with the row count, date range and exact distinct date and country counts."""
    # Two distinct counts expand every input row into two, so pre-aggregate the reports.
    daily_counts = reports.groupBy("country_region", "date").agg(_row_count())
    return daily_counts.agg(
        zeroifnull(F.sum("row_count")).alias("total_rows"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        count_distinct("date").alias("distinct_dates"),
        count_distinct("country_region").alias("distinct_countries"),
    )


def count_rows_by_case_type(reports: DataFrame) -> DataFrame:
    """Count reports per case type, sorted by descending count."""
    return (
        reports.groupBy("case_type")
        .agg(_row_count())
        .orderBy(desc("row_count"), "case_type")
    )


def count_reports_by_granularity(reports: DataFrame) -> DataFrame:
    """Count regional and national reports per case type, with a grand total row."""
    count_exprs = {
        "total_rows": count("*"),
        "rows_with_province": count("province_state"),
        "rows_without_province": count("*") - count("province_state"),
    }
    by_type = reports.groupBy("case_type").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    overall = by_type.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_exprs)
    )
    return by_type.select(lit("case_type").alias("scope"), "*").unionByName(
        overall.withColumn("scope", lit("all")), allowMissingColumns=True
    )


def get_top_provinces(
    reports: DataFrame, case_type: str = CONFIRMED, n: int = 10
) -> DataFrame:
    """Return each country's top provinces by report count. National rows have a null province."""
    province_counts = (
        reports.filter(
            (col("case_type") == case_type) & col("country_region").isNotNull()
        )
        .groupBy("country_region", "province_state")
        .agg(_row_count())
    )
    return top_n_per_group(
        province_counts, COUNTRY_KEY, [desc("row_count"), "province_state"], n
    )


def sample_keys(tables: Mapping[str, DataFrame], key: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` distinct values of ``key`` in each table, to compare key formats."""
    samples = {
        name: top_n(df.select(key).distinct(), [key], n) for name, df in tables.items()
    }
    return _union_tables(samples).withColumnRenamed("position", "sample_no")


def count_fips_matches(reports: DataFrame, demographics: DataFrame) -> DataFrame:
    """Count the rows per country that joining reports to census data on FIPS would produce."""
    county_totals = reports.groupBy("country_region", "fips").agg(
        count("*").alias("total_rows")
    )
    return count_fips_matches_from_totals(county_totals, demographics)


def count_fips_matches_from_totals(
    county_totals: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compute ``count_fips_matches`` from ``total_rows`` counts per country and FIPS code.

    Multiplying counts instead of joining raw rows avoids fan-out from duplicate keys on both sides.
    """
    census_counts = demographics.groupBy("fips").agg(count("*").alias("census_rows"))
    report_count = col("total_rows")
    return (
        lookup_join(county_totals, census_counts, "fips", "left")
        .groupBy("country_region")
        .agg(
            F.sum(report_count).alias("report_rows"),
            F.sum(when(col("fips").isNotNull(), report_count).otherwise(0)).alias(
                "rows_with_fips"
            ),
            F.sum(report_count * zeroifnull("census_rows")).alias("matched_rows"),
        )
    )


def compute_key_coverage(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Flag whether each distinct ``left`` key exists in ``right`` and add the total match count."""
    right_keys = right.select(key).distinct().withColumn("known", lit(True))
    joined_keys = left.select(key).distinct().join(right_keys, key, "left")
    flagged = joined_keys.select(key, col("known").isNotNull().alias("matched"))
    return flagged.withColumn(
        "matched_names", flagged.agg(count_if("matched")).scalar()
    )


def find_unmatched_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the distinct ``left`` keys with no match in ``right``. Null keys never match."""
    return (
        left.select(key).distinct().join(right.select(key).distinct(), key, "left_anti")
    )
