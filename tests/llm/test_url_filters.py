"""The hosts and lists in these tests are made up."""

import datetime
import random

from pyspark.sql.functions import lit

from epitide.llm.url_filters import flag_blocked_captures, build_validity_intervals
from tests.llm.corpus import sorted_rows, table


def day_to_timestamp(day):
    return (
        None if day is None else datetime.datetime(2024, 1, 1) + datetime.timedelta(day)
    )


def make_entries_df(spark, rows):
    schema = (
        "list_name string, pattern string, action string, effective_at timestamp_ntz"
    )
    return table(spark, schema, [(*row[:3], day_to_timestamp(row[3])) for row in rows])


def make_captures_df(spark, rows):
    schema = "page_id long, url string, fetched_at timestamp_ntz"
    conflicting_columns = dict.fromkeys(
        ["domain", "path", "action", "fetch", "entry", "blocked"], lit(0)
    )
    return table(
        spark, schema, [(*row[:2], day_to_timestamp(row[2])) for row in rows]
    ).withColumns(conflicting_columns)


def lookup_as_of(history, host, path, day):
    """Replay the list history through ``day`` and return whether the most specific match blocks."""
    state = {}
    for list_name, pattern, action, effective_day in sorted(
        history, key=lambda entry: (entry[3], "rab".find(entry[2][0]))
    ):
        if effective_day <= day:
            state[list_name, pattern] = action
    matches = [(0, 0, False)]
    for (_, pattern), action in state.items():
        domain, _, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and (
            not prefix or f"{path}/".startswith(f"{prefix}/")
        )
        if is_match and action != "remove":
            matches.append((len(domain), len(prefix), action == "block"))
    return max(matches)[2]


def test_blocked_flags_match_reference_on_random_histories(spark):
    rng = random.Random(0)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "ba.example", "d.example"]
    paths = ["", "x", "x/y", "xy", "x/y/z"]
    history = [
        (
            rng.choice(["one", "two", None]),
            f"{rng.choice(hosts[:4])}/{rng.choice(paths[:3])}",
            rng.choice(["block", "block", "allow", "remove", "remove"]),
            rng.randrange(1, 15),
        )
        for _ in range(200)
    ]
    captures = [
        (host, path, day) for host in hosts for path in paths for day in range(16)
    ]
    rows = [
        (i, f"https://{host}/{path}?q=/x", day)
        for i, (host, path, day) in enumerate(captures)
    ]
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, rows), make_entries_df(spark, history)
    )
    expected = {
        i: lookup_as_of(history, *capture) for i, capture in enumerate(captures)
    }
    assert dict(flagged_df.select("page_id", "blocked").collect()) == expected
    assert 0.2 < sum(expected.values()) / len(expected) < 0.8


def test_repeated_entries_merge_into_one_interval(spark):
    actions_by_day = {
        1: "block",
        2: "block",
        3: "remove",
        4: "remove",
        5: "allow",
        6: "block",
        7: "unknown",
    }
    history = [
        ("l", "HTTP://A.example./X/", action, day)
        for day, action in actions_by_day.items()
    ]
    assert sorted_rows(
        build_validity_intervals(make_entries_df(spark, history * 2)).collect()
    ) == [
        ("l", "a.example", "x", "allow", day_to_timestamp(5), day_to_timestamp(6)),
        ("l", "a.example", "x", "block", day_to_timestamp(1), day_to_timestamp(3)),
        ("l", "a.example", "x", "block", day_to_timestamp(6), None),
    ]


def test_flagging_handles_edge_case_rows(spark):
    history = [
        ("l", "bad.example", "block", 1),
        ("l", "bad.example", "allow", 1),
        ("l", "bad.example", "remove", 5),
        ("l", "good.example", "block", None),
        ("l", "good.example", None, 0),
        ("l", None, "block", 0),
        ("l", "", "block", 0),
    ]
    cases = [
        (0, None, 2, False),
        (1, "", 2, False),
        (2, "http://bad.example", None, False),
        (3, "http://bad.example", 1, True),
        (3, "http://bad.example", 1, True),
        (4, "http://bad.example", 5, False),
        (None, " HTTPS://user:pw@WWW.Bad.Example.:8080/#top", 2, True),
        (5, "http://bad.example@good.example/bad.example", 2, False),
        (6, "http://" + "a." * 50_000 + "bad.example" + "/b" * 50_000, 2, True),
        (7, "not a url %%", 2, False),
    ]
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, cases), make_entries_df(spark, history)
    )
    expected = [(page_id, blocked) for page_id, _, _, blocked in cases]
    assert sorted_rows(
        flagged_df.select("page_id", "blocked").collect()
    ) == sorted_rows(expected)


def test_flagging_handles_empty_tables(spark):
    assert flag_blocked_captures(
        make_captures_df(spark, []),
        make_entries_df(spark, [("l", "a.example", "block", 0)]),
    ).isEmpty()
    assert (
        not flag_blocked_captures(
            make_captures_df(spark, [(1, "a.example", 0)]), make_entries_df(spark, [])
        )
        .first()
        .blocked
    )
