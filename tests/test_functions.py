"""Tests for column expressions, using hand-written cases and plain-Python references on random text."""

import html
import sys
from datetime import date, time, timedelta
from itertools import product
from random import Random

import numpy as np
import pytest
import regex
from pyspark.sql.functions import array, col

from daybrief.days import DayRange, Periods
from daybrief.functions import (
    addresses,
    cadence,
    events,
    markup,
    numbers,
    phrases,
    prompts,
    text,
    times,
    urls,
)
from tests.support import assert_same_rows, january_utc, collect_rows


@pytest.fixture
def evaluate(spark):
    """Evaluate a column function on each case, which is a value or a tuple of values of the given types."""

    def _evaluate(func, cases, types="string"):
        columns = [f"c{index}" for index, _ in enumerate(types.split())]
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in zip(columns, types.split())
        )
        df = spark.createDataFrame(
            [case if isinstance(case, tuple) else (case,) for case in cases], schema
        )
        return [
            row["result"]
            for row in collect_rows(df.select(func(*map(col, columns)).alias("result")))
        ]

    return _evaluate


@pytest.fixture
def check(evaluate):
    """Assert that a column function maps each key of `expected` to its value."""

    def _check(func, expected, types="string"):
        assert dict(zip(expected, evaluate(func, list(expected), types))) == expected

    return _check


def random_texts(alphabet, count, max_length, seed=0):
    rng = Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


def mentions(typed_phrases, *fields):
    return phrases.contains_any_phrase(
        phrases.normalize_phrases(typed_phrases), *fields
    )


def test_whitespace_chars_match_python_isspace():
    assert set(text.WHITESPACE_CHARS) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_trimming_matches_python(evaluate):
    cases = random_texts(
        [*text.WHITESPACE_CHARS, "a", "😀", "\N{ZERO WIDTH SPACE}"], 500, 6
    )
    assert evaluate(text.trimmed, cases) == [case.strip() for case in cases]


def test_comma_list_preserves_order_case_and_duplicates(check):
    check(text.comma_list, {" B,,a ,\tB": ["B", "a", "B"], " , ": [], None: []})


def test_first_sentences(check):
    cases = {
        " A. B!\nC? D ": "A. B!",
        "A. B.": "A. B.",
        "St. 3.5 km?! Yes.": "St. 3.5 km?!",
        ". . .": ". .",
        " ": "",
    }
    check(lambda value: text.first_sentences(value, 2), cases)


def test_article_text_falls_back_only_when_description_is_empty(check):
    check(
        text.article_text,
        {("", "c"): "c", (" ", "c"): " ", (None, None): ""},
        "string string",
    )


def test_long_texts_are_processed_in_full(evaluate):
    long_text = "word " * 200_000 + "harbour"
    assert evaluate(lambda value: text.first_sentences(value, 2), [long_text]) == [
        long_text
    ]
    assert evaluate(mentions, [(["Harbour"], long_text)], "array<string> string") == [
        True
    ]
    assert evaluate(cadence.reply_command, ["> quoted\n \n" * 100_000 + "daily"]) == [
        "DAILY"
    ]


def test_phrase_matching_agrees_with_reference_regex(evaluate):
    alphabet = "aaSeXÉ𠀀_1+.  \\$😀\N{COMBINING ACUTE ACCENT}"
    cases = list(
        zip(
            random_texts(alphabet, 25_000, 3),
            random_texts(alphabet, 25_000, 14, seed=1),
        )
    )

    def contains_phrase(phrase, field):
        pattern = rf"(?<![\pL\pM\p{{Nd}}_]){regex.escape(phrase.strip().lower())}(?![\pL\pM\p{{Nd}}_])"
        return bool(phrase.strip() and regex.search(pattern, field.lower()))

    expected = [contains_phrase(*case) for case in cases]
    assert sum(expected) > 500
    assert (
        evaluate(
            lambda phrase, field: mentions(array(phrase), field), cases, "string string"
        )
        == expected
    )


def test_phrase_does_not_match_across_fields(evaluate):
    cases = [
        (["old harbour"], "the old", "harbour"),
        (["old harbour"], None, "Old Harbour"),
        (None, "a", "a"),
    ]
    assert evaluate(mentions, cases, "array<string> string string") == [
        False,
        True,
        False,
    ]


def test_url_key_strips_only_query_string(check):
    check(
        urls.url_key,
        {"/a?x=1?y": "/a", "/a#top": "/a#top", "/A/": "/A/", "?x": "", None: None},
    )


def test_url_host(check):
    expected = {
        "HTTPS://Me:p@w@WWW.News.Example:80/a b@c": "www.news.example",
        "http://news.example?to=me@other.org": "news.example",
        "http://news.example#x": "news.example",
        "news.example/a": None,
        " http://news.example": None,
        "h2://news.example": None,
        "http:///a": None,
    }
    check(urls.url_host, expected)


def test_enclosing_domains(check):
    check(
        urls.enclosing_domains,
        {
            "www.a.example": ["example", "a.example", "www.a.example"],
            "a": ["a"],
            None: None,
        },
    )


def test_is_host_name_and_outlet_name(check):
    check(
        urls.is_host_name,
        {
            "a-1.example": True,
            "example": False,
            "a..b": False,
            "a b.c": False,
            "a.b\n": False,
        },
    )
    check(
        urls.outlet_name,
        {"WWW.a.example": "a.example", "www.m.a": "m.a", "mm.a": "mm.a"},
    )


def test_pct_change_divides_first_and_rounds_half_to_even(evaluate):
    pairs = list(product(range(130), repeat=2))
    changes = evaluate(
        lambda current, previous: numbers.round_change(
            numbers.pct_change(current, previous)
        ),
        pairs,
        "bigint bigint",
    )
    assert changes == [
        np.round((current - previous) / (previous or 1) * 100, 1)
        for current, previous in pairs
    ]
    change_by_pair = dict(zip(pairs, changes))
    assert [change_by_pair[pair] for pair in [(7, 0), (0, 4), (17, 16), (103, 80)]] == [
        700.0,
        -100.0,
        6.2,
        28.7,
    ]


def test_round_change_avoids_negative_zero(evaluate):
    assert list(map(str, evaluate(numbers.round_change, [-0.01], "double"))) == ["0.0"]


def test_get_event_param_supports_single_struct(evaluate):
    data_type = "struct<value:struct<string_value:string>>"
    cases = [{"value": {"string_value": "Home"}}, None]
    assert evaluate(
        lambda param: events.get_event_param(param, key=None), cases, data_type
    ) == ["Home", None]


def test_reply_command(check):
    commands = {
        "Daily": "DAILY",
        "  WEEKLY \r\nthanks": "WEEKLY",
        "> daily\n\nfortnightly": "FORTNIGHTLY",
    }
    invalid_commands = [
        "weekly please",
        "weekly.",
        "thanks\ndaily",
        "> weekly",
        "daıly",
        "",
        None,
    ]
    check(cadence.reply_command, commands | dict.fromkeys(invalid_commands))


def test_first_own_line_matches_python(evaluate):
    bodies = random_texts(
        [*text.LINE_BREAK_CHARS, "\r\n", " ", "\xa0", "\x1f", ">", ">", "a"], 3000, 9
    )
    unquoted_lines = (
        [line for line in map(str.strip, body.splitlines()) if line and line[0] != ">"]
        for body in bodies
    )
    assert evaluate(cadence.first_own_line, bodies) == [
        next(iter(lines), None) for lines in unquoted_lines
    ]


def test_fortnightly_is_due_every_other_week_before_and_after_anchor_date(evaluate):
    days = [
        date(2024, 5, 6) + timedelta(days=offset) for offset in (-14, -7, 0, 1, 7, 14)
    ]
    due_flags = evaluate(
        cadence.is_due, [("FORTNIGHTLY", day) for day in days], "string date"
    )
    assert due_flags == [True, False, True, False, False, True]


def test_unknown_cadence_is_never_due(check):
    monday = date(2024, 1, 29)
    check(
        cadence.is_due,
        {("MONTHLY", monday): False, ("", monday): False, ("WEEKLY", monday): True},
        "string date",
    )
    check(
        cadence.next_due,
        {("MONTHLY", monday): None, ("WEEKLY", monday): date(2024, 2, 5)},
        "string date",
    )


def test_date_boundaries_have_microsecond_precision(check):
    before_epoch = january_utc(1).replace(year=1970) - timedelta(microseconds=1)
    check(
        times.utc_date,
        {january_utc(2, 0, -1): date(2024, 1, 1), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    expected_run_dates = {
        january_utc(2, 8): date(2024, 1, 2),
        january_utc(2, 8, 1): date(2024, 1, 3),
    }
    check(lambda ts: times.next_run_date(ts, time(8)), expected_run_dates, "timestamp")


def test_email_address_validation_and_parsing(check):
    check(
        addresses.is_deliverable,
        {"a@b": True, "a@@b": False, "@b": False, "a\xa0c@b": False, "a@b\n": False},
    )
    check(
        addresses.sender_address,
        {
            '"A <x>" <B@C.example>': "b@c.example",
            " A@b ": "a@b",
            "<>": None,
            None: None,
        },
    )


def test_escape_html_matches_standard_library(evaluate):
    cases = random_texts(["&", "<", ">", '"', "'", "&amp;", "é", "%s"], 200, 6)
    assert evaluate(markup.escape_html, cases) == list(map(html.escape, cases))


def test_each_chart_is_scaled_to_its_max_value(evaluate):
    bars = [("sources", "a<b", 8), ("sources", None, 2), ("countries", "Peru", 0)]
    rendered_html, empty_html = evaluate(
        markup.charts_html,
        [bars, []],
        "array<struct<metric:string,label:string,value:bigint>>",
    )
    assert regex.findall(r"<h3>(.*?)<", rendered_html) == [
        "Top sources",
        "Top countries",
    ]
    widths = regex.findall(r"<tr><td>(.*?)<.*?width:(\d+)", rendered_html)
    assert widths == [("a&lt;b", "300"), ("(not set)", "75"), ("Peru", "0")]
    assert empty_html == ""


def test_is_relevant_ignores_trailing_period_only_in_lenient_mode(check):
    check(
        prompts.is_relevant,
        {
            "Not relevant.": False,
            "NOT RELEVANT": False,
            "Not relevant to us": True,
            "": True,
        },
    )
    check(
        lambda summary: prompts.is_relevant(summary, strict=True),
        {"Not relevant.": True, "NOT RELEVANT": False},
    )


def test_reversed_ranges_are_rejected():
    with pytest.raises(ValueError, match="after the last day"):
        DayRange(date(2024, 1, 2), date(2024, 1, 1))
    with pytest.raises(ValueError, match="larger offset"):
        Periods(recent=(0, 3))


@pytest.mark.parametrize(
    "other",
    [[], [{"a": 0.0}] * 2, [{"a": 1e-18}], [{"a": 0}], [{"a": None}], [{"b": 0.0}]],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 0.0}], other)
