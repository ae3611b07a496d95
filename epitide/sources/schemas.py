"""Declared schemas of the raw sources and of the tables that receive updates."""

_REPORT_FIELDS = """
    country_region string, province_state string, fips string, iso3166_1 string,
    date date, case_type string, cases bigint, difference bigint"""
_ANNOTATION_FIELDS = """
    country_region string, iso3166_1 string, date date, case_type string,
    author string, comment_text string, tags array<string>"""
_EXTERNAL_SOURCE_FIELDS = """
    title string, description string, url string, related_countries array<string>,
    date_range struct<start: date, end: date>, added_by string"""

ANNOTATION = f"{_ANNOTATION_FIELDS}, created_at timestamp_ntz, updated_at timestamp_ntz"
EXTERNAL_SOURCE = f"{_EXTERNAL_SOURCE_FIELDS}, added_at timestamp_ntz"

SOURCES = {
    "case_reports": f"{_REPORT_FIELDS}, loaded_at timestamp_ntz",
    "report_changes": f"change_id bigint, changed_at timestamp_ntz, op string, {_REPORT_FIELDS}",
    "vaccinations": "country_region string, date date, people_fully_vaccinated_per_hundred double",
    "geo_index": "geo_id string, geo_name string, iso_alpha2 string, level string",
    "indicators": "geo_id string, variable string, date date, value double",
    "demographics": "fips string, county_name string, total_population bigint",
    "annotations": f"annotation_id string, {ANNOTATION}",
    "external_sources": f"source_id string, {EXTERNAL_SOURCE}",
    "starter_documents": f"list_no bigint, collection string, {_ANNOTATION_FIELDS}, {_EXTERNAL_SOURCE_FIELDS}",
    "api_requests": """
        request_id bigint, received_at timestamp_ntz, endpoint string, country string,
        case_type string, start_date string, end_date string, window_size string, body string""",
    "annotation_forms": """
        entry_id bigint, submitted_at timestamp_ntz, country string, author string,
        date_text string, comment_text string, tags_text string""",
    "query_log": """
        query_id string, query_text string, bytes_scanned bigint, total_elapsed_time bigint,
        start_time timestamp_ntz""",
}

NATIONAL_DAILY = """
    country_region string, case_type string, date date,
    iso3166_1 string, total_cases bigint, new_cases bigint"""
TREND_FLAGS = """
    country_region string, date date, new_cases bigint,
    smoothed_new_cases double, is_up boolean, is_down boolean"""
WAVES = """
    country_region string, wave_number int, wave_start date, peak_date date, wave_end date,
    peak_smoothed_new_cases bigint"""
ENRICHED_CASES = """
    country_region string, date date, iso3166_1 string, cases bigint, new_cases bigint,
    people_fully_vaccinated_per_hundred double, iso_alpha2 string,
    gdp_per_capita_ppp double, population_total double"""
FORECASTS = """
    country_region string, date date, forecast_new_cases bigint,
    alpha double, beta double, gamma double, fit_rmse double"""
SKIPPED_FORECASTS = "country_region string, reported_days bigint, last_date date"
QUALITY_COUNTERS = """
    country_region string, total_rows bigint, earliest_date date, latest_date date,
    null_date_rows bigint, null_case_type_rows bigint, null_cases_rows bigint,
    rows_missing_fips bigint, negative_case_rows bigint"""
REJECTED_POSTS = """
    request_id bigint, received_at timestamp_ntz, endpoint string, body string,
    errors array<string>"""

# Document lineage: the source type (request, form entry or list row) and the ID in that source.
ORIGIN = "origin string, origin_no bigint"
