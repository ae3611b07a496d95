from epitide.operators import repairs
from epitide.plans.audit import audit_sources
from epitide.plans.repairs import repair_sources
from epitide.queries.quality import REPAIR_EFFECTS_SQL
from epitide.sources import RawSources, Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, sorted_rows
from tests.datasets import make_report, write_sources


def keys(spark, column, *values):
    return spark.createDataFrame([(value,) for value in values], f"{column} string")


def test_name_repair_is_suggested_only_for_unique_match(spark):
    published = [
        "Arvo",
        "ARVO ",
        "ARVO ",
        "Ore\N{COMBINING GRAVE ACCENT}le",
        "TWIN",
        "World",
        None,
    ]
    reported = ["Arvo", "Arvo", "Orèle", "Twin", "twin", None]
    suggestions_df = repairs.suggest_name_repairs(
        keys(spark, "country_region", *published),
        keys(spark, "country_region", *reported),
    )
    assert sorted_rows(suggestions_df) == [
        ("ARVO ", 2, 1, "Arvo"),
        (published[3], 1, 1, "Orèle"),
        ("TWIN", 1, 2, None),
        ("World", 1, 0, None),
    ]


def test_suggests_repairs_for_fips_codes_corrupted_by_numeric_cast(spark):
    reported_df = keys(spark, "fips", "01003", "1003", "01003.0", "10030", "02001")
    suggestions_df = repairs.suggest_fips_repairs(
        reported_df, keys(spark, "fips", "01003", "2001")
    )
    assert [(row[0], row[-1]) for row in sorted_rows(suggestions_df)] == [
        ("01003.0", "01003"),
        ("02001", "2001"),
        ("1003", "01003"),
        ("10030", None),
    ]


def test_repair_writes_same_source_findings_as_audit(spark, warehouse, tmp_path):
    unique_reports = [
        make_report("A", 0, 9, fips=code) for code in ("1003", "01003", "01003.0")
    ]
    duplicate_reports = [
        make_report("A", 2, 1, fips="1003"),
        make_report("A", 3, -1, fips="01003"),
        make_report("", 3, fips=""),
        make_report(None, None, fips="1003", case_type=None),
        make_report(None, None, case_type=None),
    ]
    data_dir = write_sources(
        tmp_path / "raw",
        case_reports=unique_reports + duplicate_reports * 2,
        vaccinations=[{"country_region": name} for name in ("a", "a", None)],
        demographics=[{"fips": code} for code in ("01003", "01003", None)],
    )
    sources = RawSources(spark, data_dir)
    audited = Warehouse(spark, str(tmp_path / "audited"))
    scorecard_df = repair_sources(sources, warehouse)
    audit_sources(sources, audited)

    assert_matches_sql(scorecard_df, data_dir, REPAIR_EFFECTS_SQL)
    assert ("duplicate_keys", 5, 6) in sorted_rows(scorecard_df)
    findings = [
        path.name for path in (tmp_path / "audited/findings").iterdir() if path.is_dir()
    ]
    assert len(findings) == 7
    for name in ("audit", *(f"findings/{name}" for name in findings)):
        assert_same_rows(warehouse.result(name).read(), audited.result(name).read())
    assert sorted_rows(warehouse.result("repaired/fips_replacements").read()) == [
        ("", 2, 0, None),
        ("01003.0", 1, 1, "01003"),
        ("1003", 5, 1, "01003"),
    ]
