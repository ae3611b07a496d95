import json
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from epitide import files
from epitide.plans.national import build_national
from epitide.sources import RawSources, SourceError, Warehouse, catalog, json_lines
from tests.compare import sorted_rows
from tests.datasets import INFINITY, NAN, FIXED_TIMESTAMP


def test_schema_mismatch_fails_job_before_writing(sources, warehouse, tmp_path):
    invalid_sources = RawSources(sources.spark, str(tmp_path / "raw"))
    reports_df = sources.read("case_reports").withColumn(
        "cases", col("cases").cast("string")
    )
    reports_df.drop("difference").write.parquet(invalid_sources.path("case_reports"))
    with pytest.raises(
        SourceError, match="cases should be bigint but is string.*is missing"
    ):
        build_national(invalid_sources, warehouse)
    assert not warehouse.national_daily.exists()


def test_unmanaged_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "audit").mkdir()
    (tmp_path / "audit" / "minutes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path)).save("audit", spark.range(1))
    with pytest.raises(FileExistsError):
        json_lines.write_records(spark.range(1), str(tmp_path / "audit"))
    assert (tmp_path / "audit" / "minutes.txt").read_text() == "keep"


def test_missing_source_error_includes_source_name(spark, tmp_path):
    with pytest.raises(SourceError, match="vaccinations: not found"):
        RawSources(spark, str(tmp_path)).check("vaccinations")


def test_catalog_reads_file_schemas_and_filters_by_name_pattern(spark, tmp_path):
    sources = RawSources(spark, str(tmp_path))
    for name in "geo_index", "indicators":
        spark.range(2).toDF("Extra").write.parquet(sources.path(name))
    catalog_df = catalog.describe_sources(
        sources, ["geo_index", "indicators"], like="GEO%"
    )
    assert sorted_rows(catalog_df) == [("geo_index", "extra", 1, "bigint", 2)]


def test_publish_creates_database_and_replaces_table(spark):
    catalog.publish(spark.range(5), "published", "numbers")
    assert catalog.publish(spark.range(2), "published", "numbers").count() == 2
    assert sorted_rows(catalog.list_tables(spark, "num%", "published")) == [
        ("numbers",)
    ]


def make_failing_df(spark):
    assertion = assert_true(col("id") < 7, "stopped on purpose")
    return spark.range(8, numPartitions=4).filter(assertion.isNull())


def test_snapshot_stays_readable_after_failed_and_successful_publish(spark):
    first_df = catalog.publish(spark.range(3), "snapshots", "numbers")
    with pytest.raises(Exception, match="stopped on purpose"):
        catalog.publish(make_failing_df(spark), "snapshots", "numbers")
    assert spark.table("snapshots.numbers").count() == 3

    second_df = catalog.publish(spark.range(1).toDF("renamed"), "snapshots", "numbers")
    assert (first_df.count(), second_df.count(), second_df.columns) == (
        3,
        1,
        ["renamed"],
    )


def test_publish_does_not_overwrite_regular_table_with_same_name(spark):
    spark.range(3).write.saveAsTable("default.ledger")
    with pytest.raises(Exception, match="(?i)view"):
        catalog.publish(spark.range(1), "default", "ledger")
    assert spark.table("default.ledger").count() == 3
    spark.sql("DROP TABLE default.ledger")


@pytest.mark.parametrize(
    "export", [json_lines.write_records, json_lines.write_documents]
)
def test_export_is_replaced_only_after_successful_write(spark, warehouse, export):
    path = warehouse.path("exports/numbers")
    export(spark.range(3), path)
    with pytest.raises(Exception, match="stopped on purpose"):
        export(make_failing_df(spark), path)
    assert spark.read.text(path).count() == 3
    assert warehouse.unused_folders() == []

    export(spark.range(5), path)
    assert [
        spark.read.text(p).count() for p in (path, *warehouse.unused_folders())
    ] == [5, 3]


def test_parameterized_query_prevents_sql_injection(spark):
    value = "x' OR '1'='1"
    assert (
        catalog.run_parameterized_query(spark, "SELECT :name", name=value).first()[0]
        == value
    )


def test_json_records_serialize_non_finite_values_as_null(spark):
    df = spark.createDataFrame(
        [(NAN, INFINITY, None, FIXED_TIMESTAMP)],
        "a double, b double, c string, at timestamp_ntz",
    )
    record = json.loads(
        json_lines.to_json_records(df).first()[0], parse_constant=pytest.fail
    )
    assert record == {
        "a": None,
        "b": None,
        "c": None,
        "at": FIXED_TIMESTAMP.isoformat(),
    }


def make_fake_cluster_session(settings):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_dirs_are_created_under_cluster_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    paths = {files.create_scratch_dir(session, "step").path for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith("hdfs:///shared/epitide") for path in paths
    )


def test_cluster_scratch_dir_does_not_fall_back_to_local_disk():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.create_scratch_dir(make_fake_cluster_session({}), "step")
