"""Run a batch or streaming job from a folder of raw sources into a warehouse folder."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from epitide.files import scratch_scope
from epitide.model import (
    N_CLUSTERS_PARAM,
    CONFIRMED,
    HORIZON_PARAM,
    WINDOW_PARAM,
    IntParameter,
)
from epitide.operators import rollup, series
from epitide.plans import (
    audit,
    documents,
    enrichment,
    models,
    national,
    rebuild,
    refresh,
    repairs,
    serving,
    waves,
)
from epitide.session import get_session
from epitide.sources import RawSources, SourceError, Warehouse, catalog, json_lines
from epitide.sources.tables import TableNotReady
from epitide.sources.warehouse import PERIODS, Layout
from epitide.streaming import jobs
from epitide.streaming.arrivals import read_parquet_stream

Options = argparse.Namespace

# Source table consumed by each streaming job.
_STREAM_SOURCE_TABLES = {
    "national": "case_reports",
    "waves": "case_reports",
    "enriched": "case_reports",
    "quality": "case_reports",
    "corrections": "report_changes",
    "indicators": "indicators",
    "posts": "api_requests",
}


def _run_rebuild(
    sources: RawSources, warehouse: Warehouse, options: Options
) -> DataFrame:
    """Build every table; rerun with the same --run-id to resume."""
    return rebuild.full_rebuild(sources, warehouse, options.run_id)


def _run_national(sources: RawSources, warehouse: Warehouse, options: Options) -> None:
    """Build the national daily table."""
    sources = replace(sources, loaded_before=options.loaded_before)
    national.build_national(sources, warehouse, options.keep_reports)


def _publish(_: RawSources, warehouse: Warehouse, options: Options) -> None:
    """Copy the national table as it is now to a database of the catalog."""
    table = warehouse.national_daily
    catalog.publish(
        table.read(), options.database, "national_daily_cases", table.sort_by
    )


def _run_compact(_sources: RawSources, warehouse: Warehouse, _: Options) -> DataFrame:
    """Fold all updates into whole tables, and list the folders that are no longer read."""
    refresh.compact(warehouse)
    unused_folder_rows = [(folder,) for folder in warehouse.unused_folders()]
    return warehouse.spark.createDataFrame(unused_folder_rows, "unused_folder string")


def _run_refresh(sources: RawSources, warehouse: Warehouse, _: Options) -> None:
    """Apply report_changes to the national table and to the tables that depend on it."""
    sources.check("case_reports", "report_changes")
    refresh.apply_corrections(sources, warehouse, sources.read("report_changes"))


def _run_audit(sources: RawSources, warehouse: Warehouse, _: Options) -> DataFrame:
    """Check the raw sources and store the findings."""
    return audit.audit_sources(sources, warehouse)


def _run_repair(sources: RawSources, warehouse: Warehouse, _: Options) -> DataFrame:
    """Store copies of the sources with near-miss names and codes repaired, and audit them."""
    return repairs.repair_sources(sources, warehouse)


def _run_enrich(sources: RawSources, warehouse: Warehouse, _: Options) -> None:
    """Add coverage, GDP and population to the national table's confirmed cases."""
    enrichment.build_enriched(
        sources, warehouse, warehouse.national_partitions(CONFIRMED)
    )


def _run_report(sources: RawSources, warehouse: Warehouse, _: Options) -> DataFrame:
    """Enrich and profile the raw reports."""
    return enrichment.build_eda_report(sources, warehouse)


def _run_waves(_sources: RawSources, warehouse: Warehouse, _: Options) -> None:
    """Store the national table's trend flags and waves."""
    waves.build_flags(warehouse.national_partitions(CONFIRMED), warehouse)
    waves.build_waves(warehouse)


def _run_forecast(sources: RawSources, warehouse: Warehouse, options: Options) -> None:
    """Forecast every country of the national table, or every county of the reports."""
    if options.counties:
        models.build_county_forecasts(sources, warehouse, options.horizon)
    else:
        models.build_forecasts(
            warehouse.national_partitions(CONFIRMED), warehouse, options.horizon
        )


def _run_cluster(sources: RawSources, warehouse: Warehouse, options: Options) -> None:
    """Cluster the national table's countries by outcome."""
    models.build_clusters(
        warehouse.national_daily.read(), sources, warehouse, options.n_clusters
    )


def _run_documents(sources: RawSources, warehouse: Warehouse, _: Options) -> None:
    """Create the two collections and add the starter records they lack."""
    documents.set_up_collections(sources, warehouse)


def _run_posts(sources: RawSources, warehouse: Warehouse, _: Options) -> None:
    """Validate and store the documents posted in api_requests."""
    sources.check("api_requests")
    documents.ingest_posts(sources.read("api_requests"), warehouse)


def _run_forms(sources: RawSources, warehouse: Warehouse, _: Options) -> DataFrame:
    """Check and store the entries of annotation_forms."""
    sources.check("annotation_forms")
    countries = rollup.list_countries(warehouse.national_daily.read())
    results_df = documents.submit_forms(
        sources.read("annotation_forms"), countries, warehouse
    )
    return results_df.groupBy("status").count()


def _run_lookup(_: RawSources, warehouse: Warehouse, options: Options) -> DataFrame:
    """Print one country's series from the national table."""
    return national.lookup_series(
        warehouse, options.country, options.case_type, options.start, options.end
    )


def _run_serve(sources: RawSources, warehouse: Warehouse, _: Options) -> DataFrame:
    """Answer the reads in api_requests, and prepare the dashboard, from the national table."""
    sources.check("api_requests", "vaccinations")
    responses_df = serving.build_serving_tables(
        sources.read("api_requests"), sources.read("vaccinations"), warehouse
    )
    return (
        responses_df.select("request_id", "status").distinct().groupBy("status").count()
    )


def _run_chart(_: RawSources, warehouse: Warehouse, options: Options) -> None:
    """Prepare every country's infection chart from the national table."""
    serving.build_infection_panel(warehouse, options.forecast)


def _run_notes(_: RawSources, warehouse: Warehouse, options: Options) -> DataFrame:
    """Print the stored annotations that meet the filters."""
    return documents.search_annotations(
        warehouse, options.country, options.case_type, options.tag
    )


def _run_links(_: RawSources, warehouse: Warehouse, options: Options) -> DataFrame:
    """Print the stored external sources, or those of one country."""
    return documents.search_sources(warehouse, options.country)


def _run_export(_: RawSources, warehouse: Warehouse, options: Options) -> None:
    """Export all national series with their rolling average as JSON lines."""
    smoothed_df = series.rolling_average(
        warehouse.national_daily.read(), options.window
    )
    json_lines.write_records(smoothed_df, warehouse.path("exports/case_series"))


def _run_stream(sources: RawSources, warehouse: Warehouse, options: Options) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    interval = options.every
    source = _STREAM_SOURCE_TABLES[options.job]
    stream_df = read_parquet_stream(
        warehouse.spark, options.arrivals, source, options.files_per_batch
    )
    job_launchers = {
        "national": lambda: jobs.stream_national_daily(
            stream_df, sources, warehouse, interval
        ),
        "waves": lambda: jobs.stream_waves(stream_df, sources, warehouse, interval),
        "enriched": lambda: jobs.stream_enriched_cases(
            stream_df, sources, warehouse, interval
        ),
        "quality": lambda: jobs.stream_quality_counters(stream_df, warehouse, interval),
        "corrections": lambda: jobs.stream_corrections(
            stream_df, sources, warehouse, interval
        ),
        "indicators": lambda: jobs.stream_latest_indicators(
            stream_df, warehouse, interval
        ),
        "posts": lambda: jobs.stream_posts(stream_df, warehouse, interval),
    }
    job_launchers[options.job]().awaitTermination()


def _run_upkeep(sources: RawSources, warehouse: Warehouse, options: Options) -> None:
    """Keep the case tables current from both arriving reports and arriving corrections."""
    spark = warehouse.spark
    files_per_batch = options.files_per_batch
    reports_df = read_parquet_stream(
        spark, options.reports, "case_reports", files_per_batch
    )
    changes_df = read_parquet_stream(
        spark, options.changes, "report_changes", files_per_batch
    )
    jobs.stream_upkeep(
        reports_df, changes_df, sources, warehouse, options.every
    ).awaitTermination()


def _add_parameter(parser: argparse.ArgumentParser, parameter: IntParameter) -> None:
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=int,
        default=parameter.default,
        choices=range(parameter.least, parameter.most + 1),
        metavar=f"{parameter.least}..{parameter.most}",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epitide", description=__doc__)
    parser.add_argument(
        "--source", default=".", help="folder of the raw <name>.parquet tables"
    )
    parser.add_argument("--target", required=True, help="warehouse folder")
    layout_group = parser.add_argument_group("layout of a new warehouse")
    layout_group.add_argument("--period", choices=PERIODS, default=Layout.period)
    layout_group.add_argument("--buckets", type=int, default=Layout.buckets)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("rebuild", _run_rebuild).add_argument("--run-id", default="initial")
    national_parser = add_command("national", _run_national)
    national_parser.add_argument(
        "--loaded-before",
        type=datetime.date.fromisoformat,
        help="leave later reports to a stream",
    )
    national_parser.add_argument(
        "--keep-reports",
        action="store_true",
        help="keep a partitioned copy for corrections",
    )
    add_command("publish", _publish).add_argument("database")
    add_command("compact", _run_compact)
    add_command("repair", _run_repair)
    add_command("refresh", _run_refresh)
    add_command("audit", _run_audit)
    add_command("enrich", _run_enrich)
    add_command("report", _run_report)
    add_command("waves", _run_waves)
    forecast_parser = add_command("forecast", _run_forecast)
    forecast_parser.add_argument("--counties", action="store_true")
    _add_parameter(forecast_parser, HORIZON_PARAM)
    _add_parameter(add_command("cluster", _run_cluster), N_CLUSTERS_PARAM)
    add_command("documents", _run_documents)
    add_command("posts", _run_posts)
    add_command("forms", _run_forms)
    lookup_parser = add_command("lookup", _run_lookup)
    lookup_parser.add_argument("country")
    lookup_parser.add_argument("--case-type", default=CONFIRMED)
    lookup_parser.add_argument("--start", type=datetime.date.fromisoformat)
    lookup_parser.add_argument("--end", type=datetime.date.fromisoformat)
    add_command("serve", _run_serve)
    chart_parser = add_command("chart", _run_chart)
    chart_parser.add_argument(
        "--forecast", action=argparse.BooleanOptionalAction, default=True
    )
    notes_parser = add_command("notes", _run_notes)
    for flag in "--country", "--case-type", "--tag":
        notes_parser.add_argument(flag)
    add_command("links", _run_links).add_argument("--country")
    _add_parameter(add_command("export", _run_export), WINDOW_PARAM)
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=_STREAM_SOURCE_TABLES)
    stream_parser.add_argument("arrivals", help="folder in which new files appear")
    upkeep_parser = add_command("upkeep", _run_upkeep)
    upkeep_parser.add_argument("reports", help="folder in which new reports appear")
    upkeep_parser.add_argument("changes", help="folder in which corrections appear")
    for job_parser in stream_parser, upkeep_parser:
        job_parser.add_argument(
            "--every", help="an interval such as '1 hour'; else stop when caught up"
        )
        job_parser.add_argument("--files-per-batch", type=int)
    return parser


def _open_warehouse(sources: RawSources, options: Options) -> Warehouse:
    reader_commands = (
        _run_lookup,
        _run_export,
        _run_waves,
        _publish,
        _run_compact,
        _run_serve,
        _run_chart,
        _run_notes,
        _run_links,
    )
    layout = (
        None
        if options.run in reader_commands
        else Layout(options.period, options.buckets)
    )
    return Warehouse.open(sources.spark, options.target, if_new=layout)


@scratch_scope()
def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and print its summary, if any, as JSON lines."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("epitide").setLevel(logging.INFO)

    sources = RawSources(get_session(), options.source)
    try:
        summary_df = options.run(sources, _open_warehouse(sources, options), options)
    except (SourceError, TableNotReady, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if summary_df is not None:
        for (record,) in json_lines.to_json_records(summary_df).toLocalIterator():
            print(record)
