import json

import pytest

from epitide import cli
from epitide.queries import documents, enrichment, national, series, serving, waves
from epitide.sources import Layout, Warehouse
from tests.compare import assert_matches_sql, sorted_rows, run_sql
from tests.datasets import make_report, write_file


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), Layout(period="month"))


@pytest.fixture
def run(spark, sources, warehouse, capsys, monkeypatch):
    """Return a function that runs a CLI command in the test session and parses its JSON output."""
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    path_args = ["--source", sources.folder, "--target", warehouse.root]

    def run_command(*arguments):
        cli.main([*path_args, "--period", "month", *arguments])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_commands_build_refresh_and_query_warehouse(run, sources, warehouse):
    for command in "national", "waves", "refresh":
        run(command)
    corrected_sql = national.CORRECTED_NATIONAL_DAILY_SQL
    assert_matches_sql(warehouse.national_daily.read(), sources.folder, corrected_sql)
    assert_matches_sql(
        warehouse.waves.read(), sources.folder, waves.CORRECTED_WAVES_SQL
    )
    assert run("lookup", "Newland") == [
        {"date": "2023-06-08", "cases": 3, "new_cases": 3}
    ]

    run("forecast", "--horizon", "3")
    forecast_counts_df = (
        warehouse.result("forecasts").read().groupBy("country_region").count()
    )
    assert {row["count"] for row in forecast_counts_df.collect()} == {3}


def test_downstream_commands_use_stored_national_table(run, spark, sources, warehouse):
    run("national")
    run("publish", "analytics")
    published_df = spark.table("analytics.national_daily_cases")
    assert_matches_sql(published_df, sources.folder, national.NATIONAL_DAILY_SQL)

    run("enrich")
    enriched_df = warehouse.enriched_cases.read()
    assert_matches_sql(enriched_df, sources.folder, enrichment.ENRICHED_CASES_SQL)

    run("cluster", "--n-clusters", "2")
    assert {
        row["cluster"] for row in warehouse.result("clusters").read().collect()
    } == {0, 1}

    run("export")
    exported_df = spark.read.text(warehouse.path("exports/case_series"))
    assert (
        exported_df.count()
        == run_sql(sources.folder, series.ROLLING_AVERAGE_SQL).num_rows
    )

    status_counts_sql = f"SELECT status, count(*) FROM ({documents.ANNOTATION_FORM_SUBMIT_SQL}) GROUP BY 1"
    output_rows = sorted(tuple(line.values()) for line in run("forms"))
    assert output_rows == sorted_rows(run_sql(sources.folder, status_counts_sql))


def test_commands_serve_from_stored_tables_and_leave_no_scratch_data(
    run, sources, warehouse, new_scratch
):
    for command in "national", "cluster", "posts":
        run(command)
    assert {line["status"] for line in run("serve")} == {"ok", "not_found", "invalid"}
    panels_df = warehouse.result("served/panels").read()
    assert_matches_sql(panels_df, sources.folder, serving.DASHBOARD_PANELS_SQL)

    run("chart", "--no-forecast")
    chart_df = warehouse.result("served/infection_panel").read()
    observed_df = chart_df.drop("kind", "forecast_new_cases", "fit_rmse")
    assert_matches_sql(observed_df, sources.folder, serving.OBSERVED_INFECTIONS_SQL)

    assert "Backlog cleared." in {
        line["comment_text"] for line in run("notes", "--country=Kelmarra")
    }
    assert "Bulletin" in {line["title"] for line in run("links")}
    assert len(run("compact")) == 3
    assert not new_scratch()


def test_stream_command_stops_after_processing_available_data(run, warehouse, tmp_path):
    write_file(
        tmp_path / "inbox" / "1.parquet", "case_reports", [make_report("A", 0, -1)]
    )
    run("stream", "quality", str(tmp_path / "inbox"))
    assert warehouse.quality_counters.read().first()["negative_case_rows"] == 1


@pytest.mark.parametrize(
    ("arguments", "status"), [(["waves"], 1), (["cluster", "--n-clusters=11"], 2)]
)
def test_failed_command_exits_with_error_code(run, arguments, status):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == status
