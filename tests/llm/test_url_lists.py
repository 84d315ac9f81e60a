"""Test the point-in-time URL list join with hand-written cases and against a per-capture replay of all entries.

All hostnames are fictitious.
"""

import random

from daybrief.llm.url_lists import (
    filter_captures,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import january_utc, collect_tuples


def make_intervals(spark, entries):
    schema = "list_name string, pattern string, action string, effective_at timestamp"
    return build_validity_intervals(spark.createDataFrame(entries, schema))


def make_captures(spark, captures):
    indexed_rows = [(n, *row[:2]) for n, row in enumerate(captures)]
    return spark.createDataFrame(
        indexed_rows, "n int, url string, fetched_at timestamp"
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", " HTTP://*.Bad.example./ ", "Block", january_utc(1)),
        ("spam", "bad.example", "block", january_utc(1)),
        ("spam", "bad.example", "remove", january_utc(5)),
        ("spam", "bad.example", "remove", january_utc(9)),
        ("spam", "bad.example", "allow", january_utc(9)),
        (None, "bad.example/A/?q", "block", january_utc(3)),
        ("spam", "never.example", "remove", january_utc(1)),
        ("spam", None, "block", january_utc(1)),
        ("spam", "/path", "block", january_utc(1)),
        ("spam", "bad.example", "ban", january_utc(2)),
        ("spam", "bad.example", None, january_utc(2)),
        ("spam", "bad.example", "block", None),
    ]
    assert collect_tuples(make_intervals(spark, entries), "*") == [
        ("bad.example", "spam", "allow", january_utc(9), None),
        ("bad.example", "spam", "block", january_utc(1), january_utc(5)),
        ("bad.example/A", "", "block", january_utc(3), None),
    ]


def test_interval_boundaries_and_url_edge_cases(spark):
    entries = [
        ("spam", "bad.example", "block", january_utc(2)),
        ("spam", "bad.example", "remove", january_utc(5)),
        ("trusted", "bad.example/docs", "allow", january_utc(3)),
        ("spam", "[::1]", "block", january_utc(1)),
    ]
    captures = [
        ("https://bad.example/", january_utc(2, micros=-1), False),
        ("https://bad.example/", january_utc(2), True),
        ("https://bad.example/", january_utc(2), True),
        ("https://bad.example/", january_utc(5, micros=-1), True),
        ("https://bad.example/", january_utc(5), False),
        ("http://user@WWW.Bad.Example.:8080/x?y#z", january_utc(3), True),
        ("bad.example/docs/intro", january_utc(2), True),
        ("bad.example/docs/intro", january_utc(3), False),
        ("https://bad.example/docs2", january_utc(3), True),
        ("https://notbad.example/", january_utc(3), False),
        ("https://bad.example@good.example/bad.example", january_utc(3), False),
        (
            "https://" + "a." * 20_000 + "bad.example" + "/b" * 20_000,
            january_utc(3),
            True,
        ),
        ("http://[::1]:80/", january_utc(3), True),
        ("", january_utc(3), False),
        (None, january_utc(3), False),
        ("https://bad.example/", None, False),
    ]
    captures_df = with_conflicting_columns(
        make_captures(spark, captures), "blocked", "rule", "at"
    )
    intervals_df = make_intervals(spark, entries)
    assert collect_tuples(
        flag_blocked_captures(captures_df, intervals_df), "n", "blocked"
    ) == [(n, row[2]) for n, row in enumerate(captures)]
    filtered_df = filter_captures(captures_df, intervals_df)
    assert filtered_df.columns == captures_df.columns
    assert collect_tuples(filtered_df, "n", "blocked") == [
        (n, "extra") for n, row in enumerate(captures) if not row[2]
    ]


def test_skewed_host_with_long_history_matches_replay(spark, at_scale):
    rng = random.Random(0)
    action_precedence = ["remove", "allow", "block"]
    hosts = ["hot.example"] * 4 + ["a.hot.example", "b.a.hot.example", "cold.example"]
    paths = ["", "/x", "/x/y", "/z"]

    def sample_host_path_time():
        return rng.choice(hosts), rng.choice(paths), january_utc(rng.randint(1, 200))

    entries = [
        (
            *sample_host_path_time(),
            rng.choice("pq"),
            rng.choice(action_precedence + ["remove"] * 2),
        )
        for _ in range(600)
    ]
    captures = [sample_host_path_time() for _ in range(1500)]

    def resolve_effective_rule(host, path, timestamp):
        history = sorted(
            (entry for entry in entries if entry[2] <= timestamp),
            key=lambda e: (e[2], action_precedence.index(e[4])),
        )
        latest_actions = {
            (domain, prefix, list_name): action
            for domain, prefix, _, list_name, action in history
        }
        matching_rules = [
            (len(domain), len(prefix), action == "block", list_name, domain + prefix)
            for (domain, prefix, list_name), action in latest_actions.items()
            if action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{prefix}/")
        ]
        return max(matching_rules)[2:] if matching_rules else (False, None, None)

    flagged_df = flag_blocked_captures(
        make_captures(
            spark,
            [
                (f"https://{host}{path}", timestamp)
                for host, path, timestamp in captures
            ],
        ),
        make_intervals(
            spark,
            [
                (list_name, host + path, action, timestamp)
                for host, path, timestamp, list_name, action in entries
            ],
        ),
    )
    actual = collect_tuples(
        flagged_df, "n", "blocked", "listing.list_name", "listing.rule"
    )
    assert actual == [
        (n, *resolve_effective_rule(*capture)) for n, capture in enumerate(captures)
    ]


def test_handles_empty_entries_and_empty_captures(spark):
    captures_df = make_captures(spark, [("https://bad.example/", january_utc(2))])
    assert collect_tuples(
        flag_blocked_captures(captures_df, make_intervals(spark, [])),
        "blocked",
        "listing",
    ) == [(False, None)]
    intervals_df = make_intervals(
        spark, [("spam", "bad.example", "block", january_utc(1))]
    )
    assert flag_blocked_captures(captures_df.limit(0), intervals_df).isEmpty()
