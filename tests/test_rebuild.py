import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit

from epitide.plans import waves as wave_jobs
from epitide.plans.rebuild import (
    build_case_tables,
    summarize_tables_by_country,
    full_rebuild,
)
from epitide.plans.refresh import refresh_tables
from epitide.queries import (
    enrichment,
    models,
    national,
    quality,
    rebuild,
    serving,
    waves,
)
from epitide.sources import RawSources, SourceError, Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.datasets import make_source_df, make_report, write_file
from tests.faults import list_data_files, stops_at


def test_interrupted_rebuild_resumes_without_rerunning_completed_stages(
    sources, warehouse
):
    with stops_at(wave_jobs, "build_flags", after=True):
        full_rebuild(sources, warehouse)
    files_before = list_data_files(warehouse.root)
    summary_df = full_rebuild(sources, warehouse)

    assert_matches_sql(summary_df, sources.folder, rebuild.FULL_REBUILD_SQL)
    rewritten_tables = {
        path.parts[0] for path in files_before ^ list_data_files(warehouse.root)
    }
    assert rewritten_tables == {"trend_flags", "waves"}

    def build_top_n_sql(sql, order_by, n):
        return f"""SELECT rank() OVER (ORDER BY {order_by}, country_region, case_type)::INT
                   AS position, * FROM ({sql}) QUALIFY position <= {n}"""

    sql_by_finding = {
        "duplicate_keys": quality.DUPLICATE_REPORT_KEYS_SQL,
        "negative_rows": "FROM case_reports WHERE cases < 0",
        "newest_decreases": build_top_n_sql(
            quality.CUMULATIVE_DECREASES_SQL, "date DESC", 50
        ),
        "worst_gaps": build_top_n_sql(
            quality.REPORTING_GAPS_SQL, "missing_days DESC", 20
        ),
        "match_rate": enrichment.ENRICHMENT_MATCH_RATE_SQL,
    }
    for name, sql in sql_by_finding.items():
        assert_matches_sql(
            warehouse.result(f"findings/{name}").read(), sources.folder, sql
        )
    assert_matches_sql(warehouse.waves.read(), sources.folder, waves.WAVES_SQL)
    enriched_df = warehouse.enriched_cases.read()
    assert_matches_sql(enriched_df, sources.folder, enrichment.ENRICHED_CASES_SQL)


def test_rebuild_validates_all_sources_before_writing(spark, warehouse, tmp_path):
    write_file(tmp_path / "case_reports.parquet", "case_reports", [make_report("A", 0)])
    with pytest.raises(SourceError, match="vaccinations.*starter_documents"):
        full_rebuild(RawSources(spark, str(tmp_path)), warehouse)
    assert not Path(warehouse.root).exists()


def rebuild_from_corrected_reports(spark, data_dir, work_dir) -> Warehouse:
    shutil.copytree(
        data_dir, work_dir / "raw", ignore=shutil.ignore_patterns("case_reports*")
    )
    (work_dir / "raw").chmod(0o700)
    corrected_rows = run_sql(data_dir, national.CORRECTED_REPORTS_SQL).to_pylist()
    write_file(
        work_dir / "raw" / "case_reports.parquet", "case_reports", corrected_rows
    )
    rebuilt = Warehouse(spark, str(work_dir / "rebuilt"))
    build_case_tables(RawSources(spark, str(work_dir / "raw")), rebuilt)
    return rebuilt


def test_refresh_applies_late_reports_and_corrections(
    spark, sources, warehouse, tmp_path
):
    reports = run_sql(sources.folder, "FROM case_reports")
    shutil.copytree(sources.folder, tmp_path / "early")
    write_file(
        tmp_path / "early" / "case_reports.parquet",
        "case_reports",
        reports.to_pylist()[::2],
    )
    initial_sources = RawSources(spark, str(tmp_path / "early"))
    late_df = make_source_df(spark, "case_reports", reports.to_pylist()[1::2])
    build_case_tables(initial_sources, warehouse)
    for _ in range(2):
        refresh_tables(
            initial_sources, warehouse, late_df, sources.read("report_changes"), "late"
        )

    rebuilt = rebuild_from_corrected_reports(spark, sources.folder, tmp_path)
    table_names = (
        "national_daily trend_flags waves enriched_cases forecasts skipped_forecasts"
    )
    for name in table_names.split():
        assert_same_rows(getattr(warehouse, name).read(), getattr(rebuilt, name).read())
    assert_same_rows(
        warehouse.result("clusters").read(), rebuilt.result("clusters").read()
    )


def test_table_summary_after_refresh_matches_rebuild(spark, sample_dir, tmp_path):
    rebuilt = rebuild_from_corrected_reports(spark, sample_dir, tmp_path)
    assert_same_rows(
        rebuild.derived_tables_refresh(spark, sample_dir),
        summarize_tables_by_country(rebuilt),
    )


def test_infection_panel_has_same_forecast_for_every_preset(spark, awkward_dir):
    panel_df = serving.infection_forecast_panel(spark, awkward_dir)
    observed_df = panel_df.filter("kind = 'observed'").drop(
        "kind", "forecast_new_cases", "fit_rmse"
    )
    assert_matches_sql(observed_df, awkward_dir, serving.OBSERVED_INFECTIONS_SQL)
    preset_col = explode(lit(["30d", "90d", "1y", "all"])).alias("preset")
    forecast_df = (
        models.case_forecast(spark, awkward_dir)
        .select(preset_col, "*")
        .drop("alpha", "beta", "gamma")
    )
    assert_same_rows(
        panel_df.filter("kind = 'forecast'").select(*forecast_df.columns), forecast_df
    )
