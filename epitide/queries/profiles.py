"""Data profiling queries: exact for the enriched cases, approximate for the raw reports."""

from pyspark.sql import DataFrame, SparkSession

from epitide.files import stores_result
from epitide.operators import sketches
from epitide.operators.profile import PERCENTILES, AlertThresholds, TableProfile
from epitide.operators.series import COVERAGE_COLUMN
from epitide.plans.enrichment import build_eda_report, enriched_cases
from epitide.queries.common import reports, create_workspace
from epitide.queries.enrichment import ENRICHED_CASES_SQL
from epitide.sources import RawSources

_COLUMNS_BY_KIND = {
    "text": ("country_region", "iso3166_1", "iso_alpha2"),
    "date": ("date",),
    "number": (
        "cases",
        "new_cases",
        COVERAGE_COLUMN,
        "gdp_per_capita_ppp",
        "population_total",
    ),
}
_CELL_TEMPLATES_BY_KIND = {
    "text": "{0}, NULL::DOUBLE",
    "date": "{0}::VARCHAR, {0} - DATE '1970-01-01'",
    "number": "NULL, {0}",
}
_COLUMNS = [(name, kind) for kind, names in _COLUMNS_BY_KIND.items() for name in names]
_CELL_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}', '{kind}', {_CELL_TEMPLATES_BY_KIND[kind].format(name)} FROM enriched"
    for name, kind in _COLUMNS
)
_CELL_CTES_SQL = f"""
    enriched AS MATERIALIZED ({ENRICHED_CASES_SQL}),
    columns (column_name, kind) AS (VALUES {", ".join(map(str, _COLUMNS))}),
    cells (column_name, kind, t, x) AS ({_CELL_ROWS_SQL})"""


def _build_profile(spark: SparkSession, data_dir: str) -> TableProfile:
    return TableProfile(enriched_cases(RawSources(spark, data_dir)))


PROFILE_OVERVIEW_SQL = f"""
    WITH {_CELL_CTES_SQL},
    labelled AS (SELECT column_name, coalesce(t, x::VARCHAR) AS label, 1 AS one,
                        if(kind = 'text', length(t), NULL) AS size FROM cells)
    SELECT column_name, kind, count(one) AS row_count, count(one) - count(label) AS missing_count,
           missing_count / nullif(row_count, 0) AS missing_share,
           count(DISTINCT label) AS distinct_count,
           distinct_count / nullif(count(label), 0) AS distinct_share,
           min(size)::INT AS min_length, avg(size) AS mean_length, max(size)::INT AS max_length
    FROM columns LEFT JOIN labelled USING (column_name) GROUP BY column_name, kind"""


@stores_result
def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, missing and distinct counts, and string lengths of each enriched column."""
    return _build_profile(spark, data_dir).overview()


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich, audit and profile the cases, write the full EDA report and return its overview."""
    return build_eda_report(*create_workspace(spark, data_dir))


PROFILE_NUMERIC_SQL = f"""
    WITH {_CELL_CTES_SQL},
    numbers AS (SELECT column_name, x, if(isfinite(x), x, NULL) AS v FROM cells)
    SELECT column_name, count(v) AS value_count, count(*) FILTER (v = 0) AS zero_count,
           count(*) FILTER (v < 0) AS negative_count, count(x) - count(v) AS infinite_count,
           min(v) AS min_value, max(v) AS max_value, sum(v) AS sum_value, avg(v) AS mean,
           var_samp(v) AS variance, stddev_samp(v) AS std, std / nullif(mean, 0) AS cv,
           {", ".join(f"quantile_cont(v, {p}) AS {name}" for name, p in PERCENTILES.items())},
           p75 - p25 AS iqr, mad(v) AS mad, if(std > 0, skewness(v), NULL) AS skewness,
           if(std > 0, kurtosis(v), NULL) AS kurtosis
    FROM columns LEFT JOIN numbers USING (column_name) WHERE kind = 'number'
    GROUP BY column_name"""


@stores_result
def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for each numeric column of the enriched cases."""
    return _build_profile(spark, data_dir).numeric()


PROFILE_TOP_VALUES_SQL = f"""
    WITH {_CELL_CTES_SQL}
    SELECT column_name,
           rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x, t)::INT AS position,
           t AS text_value, if(kind = 'number', x, NULL) AS number_value, count(*) AS frequency,
           count(*) / (SELECT count(*) FROM enriched) AS share
    FROM cells WHERE t IS NOT NULL OR x IS NOT NULL
    GROUP BY column_name, kind, t, x QUALIFY position <= 10"""


@stores_result
def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values in each column of the enriched cases."""
    return _build_profile(spark, data_dir).top_values()


PROFILE_HISTOGRAMS_SQL = f"""
    WITH {_CELL_CTES_SQL},
    finite AS (SELECT * FROM cells WHERE isfinite(x)),
    extents AS (SELECT column_name, min(x) AS lo, max(x) - min(x) AS span FROM finite GROUP BY 1),
    bins AS (SELECT *, unnest(range(if(span > 0, 50, 1))) AS bin FROM extents),
    placed AS (
        SELECT column_name, x, if(span > 0, least(floor(50 * (x - lo) / span), 49), 0) AS bin
        FROM finite JOIN extents USING (column_name))
    SELECT column_name, bins.bin::INT AS bin, lo + bins.bin * span / 50 AS bin_low,
           lo + (bins.bin + 1) * span / 50 AS bin_high, count(x) AS value_count
    FROM bins LEFT JOIN placed USING (column_name, bin) GROUP BY ALL"""


@stores_result
def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each enriched numeric and date column."""
    return _build_profile(spark, data_dir).histograms()


PROFILE_ALERTS_SQL = f"""
    SELECT * FROM (
        SELECT column_name,
               unnest(['constant', 'unique', 'high_cardinality', 'missing', 'zeros', 'skewed'])
                   AS alert,
               unnest([if(distinct_count = 1, 1, NULL),
                       if(distinct_count = row_count, nullif(row_count, 0), NULL),
                       if(kind = 'text' AND distinct_count > 50, distinct_count, NULL),
                       if(100 * missing_count > row_count, missing_share, NULL),
                       if(100 * zero_count > row_count, zero_count / row_count, NULL),
                       if(abs(skewness) > 20, skewness, NULL)]) AS measure
        FROM ({PROFILE_OVERVIEW_SQL}) LEFT JOIN ({PROFILE_NUMERIC_SQL}) USING (column_name))
    WHERE measure IS NOT NULL"""


@stores_result
def profile_alerts(
    spark: SparkSession, data_dir: str, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Flag constant, unique, high-cardinality, skewed and null- or zero-heavy enriched columns."""
    return _build_profile(spark, data_dir).alerts(thresholds)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact null counts and approximate distinct counts for each raw report column."""
    return sketches.estimate_distinct_counts(reports(spark, data_dir))


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the raw cumulative and daily counts by case type."""
    count_cols = ["cases", "difference"]
    return sketches.estimate_quantiles(
        reports(spark, data_dir), "case_type", count_cols
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which values make up at least 1% of each string column in the raw reports."""
    return sketches.estimate_frequent_values(reports(spark, data_dir))
