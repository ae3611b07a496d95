"""Small source datasets for tests. All names, annotations and malformed strings are synthetic."""

import datetime
import json
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitide.operators.enrichment import GDP_PER_CAPITA, POPULATION
from epitide.sources import schemas

FIRST_DAY = datetime.date(2022, 11, 20)
FIXED_TIMESTAMP = datetime.datetime(2023, 3, 10, 12, 0, 0, 123456)
NAN, INFINITY = float("nan"), float("inf")


def day(offset: int | None) -> datetime.date | None:
    return None if offset is None else FIRST_DAY + datetime.timedelta(offset)


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_source_df(
    spark: SparkSession, source: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the source's schema, filling omitted columns with null."""
    return spark.createDataFrame(make_arrow_table(schemas.SOURCES[source], rows))


def write_file(path: Path, source: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schemas.SOURCES[source], rows), path)


def write_sources(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source to ``data_dir``, using an empty table for any that is omitted."""
    for name in schemas.SOURCES:
        write_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_report(
    country: str | None, offset: int | None, cases=None, difference=None, **overrides
) -> dict:
    """Build a confirmed-case report; keyword arguments override or add columns."""
    row = {"country_region": country, "date": day(offset), "case_type": "Confirmed"}
    return (
        row
        | {"cases": cases, "difference": difference, "loaded_at": FIXED_TIMESTAMP}
        | overrides
    )


def make_change(change_id: int, op: str, row: Mapping) -> dict:
    return {**row, "change_id": change_id, "changed_at": FIXED_TIMESTAMP, "op": op}


def make_request(request_id: int, endpoint: str, **parameters) -> dict:
    return {
        "request_id": request_id,
        "received_at": FIXED_TIMESTAMP,
        "endpoint": endpoint,
        **parameters,
    }


def make_national_daily_df(
    spark: SparkSession, series: Mapping[str, Sequence | Mapping]
) -> DataFrame:
    """Build a national DataFrame from each country's new cases, as a list or by day offset."""
    rows = [
        make_report(country, offset, new_cases=count)
        for country, counts in series.items()
        for offset, count in (
            counts.items() if isinstance(counts, Mapping) else enumerate(counts)
        )
    ]
    return spark.createDataFrame(make_arrow_table(schemas.NATIONAL_DAILY, rows))


SAMPLE_NOTE = {
    "country_region": "Kelmarra",
    "iso3166_1": "KK",
    "date": "2023-01-05",
    "author": "desk",
    "comment_text": "Backlog cleared.",
}
SAMPLE_LINK = {
    "title": "Bulletin",
    "description": "Restated.",
    "url": "https://example.org",
    "added_by": "desk",
}

# Names differing only in case, whitespace or Unicode normalization, plus two that UTF-16 missorts.
_COUNTRIES = {
    "Kelmarra": ["KK"],
    "kelmarra": ["KK"],
    "Sant'Or\u00e8le": ["SO", "SP", None],
    "Sant'Ore\u0300le": ["so"],
    'The "Cape"\\/=%': ["", "CP"],
    "": ["EM"],
    "\uffe0land": ["\uffe0", "\U0001f600"],
    "\U0001f600land": ["LONG-CODE-0001", "LONG-CODE-0002"],
    "Nocode ": [None],
    "Arvo": ["AR"],
    None: ["KK", None],
}
_TEXTS = [
    "Peak.",
    "peak. ",
    "",
    " ",
    '100% of %s\n"all"\r\u2028\\',
    "\U0001f600",
    "long " * 4000,
]
_DATE_STRINGS = [
    *(day(offset).isoformat() for offset in (-400, 0, 10, 35, 36, 70, 99, 500)),
    *(
        "0001-01-01",
        "9999-12-31",
        "0000-01-01",
        "2023-02-29",
        "2023-1-05",
        "2023-01-05\n",
    ),
    *("2023", "", "\uff12\uff10\uff12\uff13-01-05"),
]
_WINDOW_STRINGS = [
    None,
    None,
    "1",
    "3",
    "007",
    "30",
    "0",
    "31",
    "+7",
    "7 ",
    ".5",
    "\u0663",
    "9" * 20,
]
_UNITS = [
    (None, None),
    ("", "01003"),
    ("North", "1003"),
    ("North", None),
    ("South", "02001"),
]


class _EdgeCaseGenerator:
    """Generates source data with duplicate keys and occasional nulls in every nullable column."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.codes = sorted(
            {code for codes in _COUNTRIES.values() for code in codes}, key=repr
        )

    def pick(self, *values):
        return self.random.choice(values)

    def some(self, *values) -> list | None:
        return self.pick(
            None, *(self.random.choices(values, k=size) for size in range(5))
        )

    def country(self) -> str | None:
        return self.pick(*_COUNTRIES, "Kelmarra", "Kelmarra", "Unknown", "Undated")

    def day(self) -> datetime.date | None:
        return day(self.pick(None, *range(-5, 110, 3)))

    def holed(self, row: dict, null_rate: float = 0.1) -> dict:
        return {
            name: None if self.random.random() < null_rate else row[name]
            for name in row
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 25)
        return self.random.sample(rows, len(rows))

    def case_reports(self) -> list[dict]:
        rows = [
            make_report("Undated", None, 1, 1),
            make_report("Early", -380, 5, 5, case_type="Active"),
        ]
        for index, (country, codes) in enumerate(_COUNTRIES.items()):
            for province, fips in (
                _UNITS if index == 0 else self.random.sample(_UNITS, 2)
            ):
                unit = {"province_state": province, "fips": fips}
                for case_type, scale in (
                    ("Confirmed", 40 + 30 * index),
                    ("Deaths", 3),
                    ("", 1),
                ):
                    total = 0
                    for offset in range(self.pick(9, 60, 100, 100, 100)):
                        new_cases = round(
                            scale * (0.8 + math.sin(offset / (2 + index % 3)))
                        )
                        total += new_cases
                        row = make_report(
                            country, offset, total, new_cases, case_type=case_type
                        )
                        row |= unit | {"iso3166_1": self.pick(*codes)}
                        if self.random.random() < 0.93:
                            rows.append(
                                self.holed(row, 0.02) | {"loaded_at": FIXED_TIMESTAMP}
                            )
        rows += [
            make_report("Arvo", 50, -7, -9, case_type=case_type)
            for case_type in ("Deaths", "Deaths ", None)
        ]
        rows += [
            make_report("Blank", offset, iso3166_1="AR") for offset in range(70, 100)
        ]
        rows += [
            make_report("Short", offset, offset, 1, iso3166_1="AR")
            for offset in range(87, 100)
        ]
        return self.repeated(rows)

    def report_changes(self, reports: list[dict]) -> list[dict]:
        targets = self.random.choices(self.random.sample(reports, 120), k=200)
        changes = [
            (
                self.pick("upsert", "upsert", "delete", "Delete"),
                self.holed(row | {"cases": index}),
            )
            for index, row in enumerate(targets)
        ]
        changes += [
            ("delete", row)
            for row in reports
            if row["country_region"] in ("Early", "Arvo")
        ]
        changes += [
            ("upsert", make_report("Newland", 200, 3, 3)),
            ("delete", make_report("Never", 1)),
        ]
        return self.repeated(
            [make_change(index, *change) for index, change in enumerate(changes)]
        )

    def vaccinations(self) -> list[dict]:
        rates = (None, NAN, 0.0, 12.5, 40.25, 101.0, 77.0, INFINITY)
        columns = ("country_region", "date", "people_fully_vaccinated_per_hundred")
        rows = [(self.country(), self.day(), self.pick(*rates)) for _ in range(500)]
        return self.repeated([dict(zip(columns, row)) for row in rows])

    def geo_index(self) -> list[dict]:
        areas = [("KK", "State"), ("SO", "country"), ("so", None), (None, "Country")]
        areas += [
            (code, "Country")
            for code in [*self.codes, "KK"]
            if code not in ("SO", "so")
        ]
        return [
            {"geo_id": f"area/{index:02}", "iso_alpha2": code, "level": level}
            for index, (code, level) in enumerate(areas)
        ]

    def indicators(self) -> list[dict]:
        rows = []
        for area in range(22):
            for variable in (GDP_PER_CAPITA, POPULATION, POPULATION.lower()):
                for offset in (None, -700, -324, -324):
                    value = self.pick(None, NAN, 0.0, *(1e4 * n for n in range(1, 9)))
                    row = {
                        "geo_id": f"area/{area:02}",
                        "variable": variable,
                        "date": day(offset),
                    }
                    rows.append(self.holed(row, 0.05) | {"value": value})
        inf_row = {
            "geo_id": "area/07",
            "variable": POPULATION,
            "date": day(0),
            "value": INFINITY,
        }
        return self.repeated([*rows, inf_row])

    def demographics(self) -> list[dict]:
        counties = [("01003", 5000), ("01003", 7000), ("01003", None), ("1003", 900)]
        counties += [("02001", 300), ("01003.0", 0), ("", 10), (None, 10), (None, None)]
        return [
            {"fips": fips, "total_population": population}
            for fips, population in counties
        ]

    def note(self, **metadata) -> dict:
        return metadata | {
            "country_region": self.country(),
            "iso3166_1": self.pick("KK", "KK", *self.codes),
            "date": self.day(),
            "case_type": self.pick(
                "Confirmed", "Confirmed", "Confirmed", "Deaths", "", None
            ),
            "author": self.pick("desk", "", None),
            "comment_text": self.pick(None, *_TEXTS),
            "tags": self.some("peak", "Peak", "peak ", "", None),
        }

    def link(self, **metadata) -> dict:
        return metadata | {
            "title": self.pick(*_TEXTS),
            "description": self.pick(None, *_TEXTS),
            "url": self.pick(None, "https://example.org"),
            "related_countries": self.some(*_COUNTRIES, "Unknown", "Blank"),
            "date_range": self.pick(
                None, *[{"start": self.day(), "end": self.day()}] * 5
            ),
            "added_by": self.pick("desk", None),
        }

    def starter(self, list_no: int) -> dict:
        headline = self.pick(None, *_TEXTS, "new", "New", "ne\u0301w", "n\u00e9w")
        collection = self.pick("annotations", "external_sources", "Annotations")
        keys = {"list_no": list_no, "collection": collection}
        return (
            self.note()
            | self.link()
            | keys
            | {"comment_text": headline, "title": headline}
        )

    def body(self, fields: dict, optional_fields: Sequence[str]) -> str | None:
        values = [
            None,
            42,
            True,
            "",
            "42",
            [],
            ["a", "", "a"],
            ["a", None],
            [1],
            {"a": "b"},
        ]
        pairs = [pair for pair in fields.items() if self.random.random() < 0.97]
        for _ in range(self.pick(0, 1, 1, 2)):
            name = self.pick(
                *fields, *optional_fields, *optional_fields, "extra", "AUTHOR"
            )
            value = self.pick(*values, self.pick(*_DATE_STRINGS), self.pick(*_TEXTS))
            pairs.insert(self.random.randint(0, len(pairs)), (name, value))
        escaped = self.pick(True, False)
        members = [
            f'"{name}": {json.dumps(value, ensure_ascii=escaped)}'
            for name, value in pairs
        ]
        text = "{" + ", ".join(members) + "}"
        malformed = [
            None,
            "",
            "null",
            f"[{text}]",
            text[:-9],
            text + "x",
            text * 2,
            text[:-1] + ",}",
        ]
        return self.pick(text, text, text, f" {text}\n", self.pick(*malformed))

    def api_requests(self) -> list[dict]:
        reads = [
            {
                "endpoint": self.pick(
                    "cases", "rolling_average", "vaccinations", "Cases"
                ),
                "country": self.pick(
                    self.country(), self.country(), "x' OR '1'='1", "Blank"
                ),
                "case_type": self.pick(
                    None, None, "Confirmed", "Deaths", "", "confirmed"
                ),
                "start_date": self.pick(
                    None, self.pick(*_DATE_STRINGS[:9]), self.pick(*_DATE_STRINGS)
                ),
                "end_date": self.pick(
                    None, self.pick(*_DATE_STRINGS[:10]), self.pick(*_DATE_STRINGS)
                ),
                "window_size": self.pick(*_WINDOW_STRINGS[:6], *_WINDOW_STRINGS),
            }
            for _ in range(700)
        ]
        body_specs = {
            "annotations": (SAMPLE_NOTE, ["case_type", "tags"]),
            "external_sources": (
                SAMPLE_LINK,
                ["related_countries", "date_range_start", "date_range_end"],
            ),
        }
        posts = [
            {"endpoint": endpoint, "body": self.body(*spec)}
            for endpoint, spec in body_specs.items()
            for _ in range(200)
        ]
        return [
            make_request(index, **params)
            for index, params in enumerate(self.repeated(reads + posts))
        ]

    def form(self, entry_id: int) -> dict:
        form_fields = {
            "country": self.country(),
            "author": self.pick("desk", "desk", " ", ""),
            "date_text": self.pick(*_DATE_STRINGS),
            "comment_text": self.pick(*_TEXTS),
            "tags_text": self.pick(
                "", " ", "a, ,b,", "\ta\u00a0,\u3000b c\n", ",", "a,a"
            ),
        }
        return self.holed(form_fields) | {
            "entry_id": entry_id,
            "submitted_at": FIXED_TIMESTAMP,
        }

    def statement(self, index: int) -> dict:
        query_texts = (
            "SELECT *\nFROM National_Daily_Cases",
            "\U0001f600" * 70 + " national-daily\ncases",
            "from CASE_REPORTS group by date",
            "GROUP BY DATE -- case\U0001f600reports",
            "from case_reports group  by date",
            "national__daily_cases",
        )
        metrics = {
            "bytes_scanned": self.pick(0, 5, 900),
            "total_elapsed_time": self.pick(0, 7),
        }
        start_time = FIXED_TIMESTAMP + datetime.timedelta(seconds=self.pick(0, 1, 2))
        log_entry = self.holed({"query_text": self.pick(*query_texts), **metrics})
        return log_entry | {"query_id": f"q{index}", "start_time": start_time}


def write_edge_case_sources(data_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    reports = generator.case_reports()
    return write_sources(
        data_dir,
        case_reports=reports,
        report_changes=generator.report_changes(reports),
        vaccinations=generator.vaccinations(),
        geo_index=generator.geo_index(),
        indicators=generator.indicators(),
        demographics=generator.demographics(),
        annotations=[
            generator.note(annotation_id=f"n{n}", created_at=FIXED_TIMESTAMP)
            for n in range(300)
        ],
        external_sources=[
            generator.link(source_id=f"s{n}", added_at=FIXED_TIMESTAMP)
            for n in range(150)
        ],
        starter_documents=[
            generator.starter(n) for n in generator.random.sample(range(80), 80)
        ],
        api_requests=generator.api_requests(),
        annotation_forms=[generator.form(n) for n in range(200)],
        query_log=[generator.statement(n) for n in range(60)],
    )
