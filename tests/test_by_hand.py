"""Edge-case tests for each job, with expected rows computed by hand independently of the reference SQL."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from daybrief.catalog import JOBS
from daybrief.functions.markup import NO_NEWS_MESSAGE
from tests.support import (
    make_article,
    assert_same_rows,
    make_event,
    january_utc,
    single_report_tables,
    collect_rows,
    write_inputs,
)

CASES = {}


def case(build):
    """Register a test case: a function named after its job that returns the input tables and expected rows."""
    CASES[build.__name__] = build


def day(day_of_month):
    return date(2024, 1, day_of_month)


def session(day_of_month=28, **overrides):
    return make_event(day_of_month, "session_start", **overrides)


def make_report_tables(*cadences, **overrides):
    """Build tables for reports 1, 2, ... with the given cadences and the watch lists of `single_report_tables`."""
    report_ids = range(1, len(cadences) + 1)
    tables = {
        name: [{**rows[0], "report_id": n} for n in report_ids]
        for name, rows in single_report_tables().items()
    }
    tables["cadence_settings"] = [
        {"report_id": n, "cadence": cadence} for n, cadence in zip(report_ids, cadences)
    ]
    for name, values in overrides.items():
        for row, value in zip(tables["subscriptions"], values):
            row[name] = value
    return tables


@case
def all_sites_comparison():
    events = [
        session(),
        session(site_id=2),
        session(site_id=3, user_pseudo_id=None),
        make_event(23),
        make_event(23, site_id=2),
    ]
    return {"web_events": events}, [
        ("countries", 1, "Wales", 1, 0, 100.0, 3),
        ("sources", 1, "search / organic", 3, 0, 300.0, 3),
        ("pageviews", 1, "Home", 0, 2, -100.0, 0),
    ]


@case
def article_summaries():
    articles = [
        make_article(1, description=" Dr. Lee  left.\nShe is back."),
        make_article(2, description="  ", content="Unused."),
        make_article(3, description="", content="Version 1.5 is out!"),
        make_article(4, title="Harbours", description="Nothing.", content="harbour"),
    ]
    return {"articles": articles, **single_report_tables()}, [
        (1, 1, True, "Dr. Lee  left."),
        (1, 2, True, ""),
        (1, 3, True, "Version 1.5 is out!"),
        (1, 4, False, "Not relevant."),
    ]


@case
def cadence_catch_up_news():
    timestamps = [
        january_utc(28, 8),
        january_utc(28, 8, -1),
        january_utc(22, 8),
        january_utc(22, 8, -1),
    ]
    articles = [make_article(n, published_at=ts) for n, ts in enumerate(timestamps)]
    return {
        "articles": articles,
        **make_report_tables("daily", " Weekly", "monthly"),
    }, [
        (1, 1, 1, 0, timestamps[0], False),
        (2, 1, 7, 0, timestamps[0], False),
        (2, 2, 7, 1, timestamps[1], True),
        (2, 3, 7, 2, timestamps[2], True),
    ]


@case
def cadence_traffic_comparison():
    events = [
        make_event(day_of_month)
        for day_of_month in (29, 28, 28, 27, 22, 21, 15, 14, 1, 0)
    ]
    return {
        "web_events": events,
        **make_report_tables(
            "DAILY", "WEEKLY", "FORTNIGHTLY", "DAILY", site_id=[1, 1, 1, None]
        ),
    }, [
        (1, 1, "pageviews", 1, "Home", 2, 1, 100.0),
        (2, 7, "pageviews", 1, "Home", 4, 2, 100.0),
        (3, 14, "pageviews", 1, "Home", 6, 2, 200.0),
    ]


@case
def coverage_traffic_correlation():
    # Articles are published on days 1 and 2. Within the window, site 1 has sessions only then; site 2 on alternate days.
    articles = [
        make_article(1, published_at=january_utc(1)),
        make_article(2, published_at=january_utc(2)),
    ]
    articles.append(
        make_article(
            3, url=articles[0]["url"] + "?copy", published_at=january_utc(1, 23)
        )
    )
    events = [
        session(1),
        session(2),
        session(29),
        *(session(day_of_month, site_id=2) for day_of_month in range(1, 29, 2)),
    ]
    tables = {
        "articles": articles,
        "web_events": events,
        **make_report_tables(*["DAILY"] * 3, site_id=[1, 2, None]),
    }
    return tables, [(1, 2, 2, 1.0), (2, 2, 14, 0.0), (3, 2, 0, None)]


@case
def daily_metrics_merge():
    arrival_times = [
        january_utc(28, 8, -1),
        january_utc(28, 8),
        january_utc(29, 8, -1),
        january_utc(29, 8),
    ]
    return {"web_events": [session(20, received_at=ts) for ts in arrival_times]}, [
        (1, day(20), "countries", "Wales", 1),
        (1, day(20), "sources", "search / organic", 4),
    ]


@case
def dedup_by_url():
    urls, ts = ["/a", "/a?x", "/a?y", "/a/", "/A#b?c", "?q", None], january_utc(29, 7)
    articles = [
        make_article(n, url=url, title=None, published_at=ts if n else None)
        for n, url in enumerate(urls)
    ]
    return {"articles": articles}, [
        ("/a", 1, "/a?x", None, ts, 3),
        ("/a/", 3, "/a/", None, ts, 1),
        ("/A#b", 4, "/A#b?c", None, ts, 1),
        ("", 5, "?q", None, ts, 1),
    ]


@case
def domain_matches():
    urls = [
        "http://me@WWW.a.example:80/x",
        "ftp://www.a.example",
        "http://a.example?x",
        "http://nota.example",
    ]
    urls += ["a.example/x", "http://a.example@b.example", None]
    domains = [
        {"report_id": 9, "domain": domain}
        for domain in (" A.example", "www.a.example", "a.example", " ", None)
    ]
    tables = {
        "articles": [make_article(n, url=url) for n, url in enumerate(urls)],
        "watch_domains": domains,
    }
    return tables, [
        (9, "www.a.example", "www.a.example", 2),
        (9, "a.example", "a.example", 1),
    ]


@case
def domain_yield():
    articles = [
        make_article(1),
        make_article(2, url="http://m.news.example", published_at=None),
    ]
    articles.append(make_article(3, language="fr", published_at=january_utc(30)))
    domains = [
        {"report_id": 1, "domain": domain}
        for domain in ("news.example", "M.news.example ", "no host", "")
    ]
    return {**single_report_tables(), "articles": articles, "watch_domains": domains}, [
        (1, "news.example", True, False, 3, 2, january_utc(29, 7)),
        (1, "m.news.example", True, True, 1, 1, None),
        (1, "no host", False, False, 0, 0, None),
    ]


@case
def event_quality_audit():
    events = [
        make_event(title=None),
        make_event(title=None),
        make_event(title=""),
        make_event(name="Page_View", title=None),
    ]
    events += [
        session(geo=None),
        session(country=None),
        session(user_pseudo_id=None, medium=None, country=""),
    ]
    events += [
        make_event(received_at=january_utc(29, 12)),
        make_event(received_at=january_utc(29, 12, 1)),
    ]
    return {"web_events": events}, [(1, day(28), 9, 1, 2, 1, 2, 1, 1)]


@case
def feed_health():
    payloads = [
        {"status": "ok", "totalResults": 2, "articles": [None, {}]},
        {"status": "ok", "totalResults": 1},
        {"status": "ok", "articles": []},
        {"status": "error", "code": "first"},
        {"code": "second"},
        [],
    ]
    bodies = [*map(json.dumps, payloads), '{"status": "ok"', None]
    responses = [
        {
            "response_id": n,
            "report_id": 1,
            "fetched_at": january_utc(30, micros=-1),
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
    return {"feed_responses": responses}, [(1, day(29), 3, 2, 3, 2, 1, "second")]


@case
def keyword_matches():
    keywords = [
        {"report_id": 9, "keyword": word}
        for word in (" Thing", "thing", "c++", "new thing", "café", " ")
    ]
    articles = [
        make_article(1, title="A NEW Thing.", description="In C++!"),
        make_article(2, title="nothing thing_ things", description="cafe c++x"),
        make_article(
            3,
            title="Brand new",
            description="thing",
            content="CAFÉ new  thing",
            language="fr",
            url=None,
        ),
    ]
    expected = [(9, 1, ["c++", "new thing", "thing"]), (9, 3, ["café", "thing"])]
    return {"watch_keywords": keywords, "articles": articles}, expected


@case
def keyword_trends():
    timestamps = [
        january_utc(23, micros=-1),
        january_utc(23),
        january_utc(26),
        january_utc(27),
        january_utc(30, micros=-1),
        january_utc(30),
        None,
    ]
    articles = [make_article(n, published_at=ts) for n, ts in enumerate(timestamps)]
    articles.append(
        make_article(9, url=articles[3]["url"] + "?copy", published_at=january_utc(28))
    )
    keywords = [
        {"report_id": 1, "keyword": word} for word in ("harbour", "Boats", "unseen")
    ]
    tables = {
        **single_report_tables(),
        "articles": articles,
        "watch_keywords": keywords,
    }
    return tables, [(1, 1, "boats", 3, 2, 50.0), (1, 2, "harbour", 3, 2, 50.0)]


@case
def late_event_restatement():
    run_time = january_utc(29, 8)
    after_run = january_utc(29, 8, 1)
    events = [
        make_event(29, title="On time", event_ts=after_run, received_at=run_time),
        make_event(29, title="Late", event_ts=run_time, received_at=after_run),
        make_event(29, title="Afterwards", event_ts=after_run, received_at=after_run),
        session(),
        session(received_at=after_run),
    ]
    return {"web_events": events}, [
        (1, "pageviews", "Late", 0, 1),
        (1, "sources", "search / organic", 1, 2),
    ]


@case
def news_brief_replay():
    article_replies = [
        (1, "Not relevant."),
        (1, " "),
        (1, None),
        (2, " NOT relevant\n"),
        (3, None),
    ]
    replies = [
        {
            "reply_id": n,
            "report_id": 1,
            "article_id": article_id,
            "replied_at": january_utc(31 - n),
            "reply": reply,
        }
        for n, (article_id, reply) in enumerate(article_replies)
    ]
    item_html = "<b>Harbour news</b><br><br><a href='https://news.example/1'>https://news.example/1</a><br><br>"
    tables = {
        "articles": [make_article(n) for n in (1, 2, 3)],
        "model_replies": replies,
        **make_report_tables("DAILY", "DAILY"),
    }
    return tables, [(1, 3, 1, 1, 1, item_html), (2, 3, 3, 0, 0, NO_NEWS_MESSAGE)]


@case
def news_selection_counts():
    articles = [make_article(n) for n in range(2, 42)]
    articles += [
        make_article(0, url=articles[0]["url"] + "?copy"),
        make_article(1, title="", description="-", content="harbour"),
    ]
    articles += [
        make_article(50, title="", description=""),
        make_article(51, url="http://x.example"),
        make_article(52, language="EN"),
    ]
    return {"articles": articles, **single_report_tables()}, [
        (1, 44, 43, 42, 40, 39, 38)
    ]


@case
def page_trend_slopes():
    events = [make_event(day_of_month, title="Flat") for day_of_month in range(0, 30)]
    events += [
        make_event(day_of_month, title="Rising")
        for day_of_month in range(1, 29)
        for _ in range(day_of_month + 1)
    ]
    events += [make_event(1, title=None), make_event(28, title=None)]
    return {"web_events": events}, [
        (1, "Flat", 28, 0.0, 1.0, None),
        (1, "Rising", 434, 1.0, 2.0, 1.0),
        (1, None, 2, 0.0, 2 / 28, 0.0),
    ]


@case
def search_reconciliation():
    articles = [make_article(n) for n in range(41)] + [
        make_article(50, language="fr"),
        make_article(51, published_at=None),
    ]
    entries = [
        {"url": f"https://news.example/{path}"}
        for path in ("0", "0?again", 40, 50, 51, 52)
    ]
    bodies = [
        json.dumps({"status": "ok"}),
        json.dumps({"status": "ok", "articles": entries}),
        "<html>",
    ]
    responses = [
        {"response_id": n, "report_id": 1, "fetched_at": january_utc(29), "body": b}
        for n, b in enumerate(bodies)
    ]
    outcomes = [
        (0, 1, 1, "both"),
        *((n, None, n + 1, "search_only") for n in range(1, 40)),
    ]
    outcomes += [(40, 3, None, "over_limit"), (50, 4, None, "ineligible")]
    outcomes += [(51, 5, None, "out_of_range"), (52, 6, None, "not_indexed")]
    expected = [
        (1, day(29), f"https://news.example/{n}", *rest) for n, *rest in outcomes
    ]
    return {
        "articles": articles,
        "feed_responses": responses,
        **single_report_tables(),
    }, expected


@case
def sessions_by_source():
    events = [
        session(source="a / b", medium="c"),
        session(source="a", medium="b / c"),
        session(source="", medium=None),
    ]
    events += [
        session(traffic_source=None),
        session(-400, source=None, medium=None),
        make_event(name="Session_Start"),
    ]
    return {"web_events": events}, [
        (1, "a / b", "c", "a / b / c", 1, 0.2),
        (1, "a", "b / c", "a / b / c", 1, 0.2),
        (1, "", None, None, 1, 0.2),
        (1, None, None, None, 2, 0.4),
    ]


@case
def site_visits():
    start = january_utc(1, 23.75)
    end = january_utc(2, 0.25)
    next_start = january_utc(2, 0.75, 1)
    events = [
        make_event(title=title, event_ts=ts)
        for ts in (start, end)
        for title in (None, "b", str(ts.day))
    ]
    events += [
        session(event_ts=start, source=None),
        session(event_ts=end),
        session(event_ts=next_start),
    ]
    return {"web_events": [*events, make_event(user_pseudo_id=None)]}, [
        (1, "visitor", start, end, 8, 6, 2, "1", "2", None),
        (1, "visitor", next_start, next_start, 1, 0, 1, None, None, "search / organic"),
    ]


@case
def stream_window_comparison():
    timestamps = [
        january_utc(23, micros=-1),
        january_utc(23),
        january_utc(26),
        january_utc(27),
        january_utc(30, micros=-1),
        january_utc(30),
    ]
    events = [make_event(1, event_ts=ts, received_at=ts) for ts in timestamps]
    events += [
        make_event(28, received_at=january_utc(29, 12)),
        make_event(28, received_at=january_utc(29, 12, 1)),
    ]
    return {"web_events": events}, [(1, "pageviews", 1, "Home", 4, 2, 100.0)]


@case
def subscription_audit():
    tables = make_report_tables(
        " weekly\n",
        "",
        site_id=[1, 2],
        recipients=["x", " , "],
        themes=[["a"], [None, " "]],
    )
    tables["watch_keywords"][1]["keyword"] = "\t"
    tables["watch_domains"][1]["report_id"] = tables["allowed_senders"][1][
        "report_id"
    ] = 3
    events = [
        make_event(23),
        make_event(22, site_id=2),
        make_event(30, site_id=2),
        make_event(25, "scroll", site_id=2),
    ]
    problems = "no_recipients no_keywords no_domains no_senders no_themes invalid_cadence no_traffic".split()
    return {**tables, "web_events": events}, [
        *((2, problem) for problem in problems),
        (3, "not_subscribed"),
    ]


@case
def three_day_comparison():
    events = [
        make_event(22),
        *[make_event(25)] * 16,
        *[make_event(26)] * 17,
        make_event(29),
        make_event(23, title=None),
    ]
    events.append(session(user_pseudo_id=None))
    return {"web_events": events}, [
        (1, "pageviews", "Home", 17, 16, 6.2, "both"),
        (1, "pageviews", None, 0, 1, -100.0, "gone"),
        (1, "countries", "Wales", 0, 0, 0.0, "new"),
        (1, "sources", "search / organic", 1, 0, 100.0, "new"),
    ]


@case
def traffic_anomalies():
    # The first 14 days have mean 10 and variance (25 + 25 + 1 + 1) / 13, so the standard deviation is exactly 2.
    baseline = [15, 5, 11, 9, *[10] * 10]
    daily_views = {
        1: [*baseline, 14, *[10] * 14],
        2: [*baseline, 15, *[10] * 14],
        3: [3] * 28,
    }
    events = [
        make_event(day_of_month, site_id=site)
        for site in daily_views
        for day_of_month, n in enumerate(daily_views[site], 1)
        for _ in range(n)
    ]
    return {"web_events": events}, [
        (2, day(15), 15, 10.0, 2.0, "spike"),
        (3, day(29), 0, 3.0, 0.0, "drop"),
    ]


@case
def traffic_movers():
    events = [
        make_event(26, title="Shared day"),
        make_event(23, title="Gone"),
        make_event(29, title=None),
        make_event(29, title="New"),
    ]
    events += [make_event(25, title="Grown"), *[make_event(27, title="Grown")] * 3]
    return {"web_events": events}, [
        (1, "pageviews", "up", 1, "Grown", 3, 1, 2, 200.0),
        (1, "pageviews", "up", 2, "New", 1, 0, 1, 100.0),
        (1, "pageviews", "up", 3, None, 1, 0, 1, 100.0),
        (1, "pageviews", "down", 1, "Gone", 0, 1, -1, -100.0),
    ]


@case
def users_by_country():
    events = [
        session(),
        session(),
        session(country=""),
        session(geo=None, user_pseudo_id=None),
    ]
    events += [
        session(country=None, user_pseudo_id=None),
        session(site_id=2),
        make_event(country="Peru"),
    ]
    return {"web_events": events}, [
        (1, "Wales", 1, 2, 0),
        (1, "", 1, 1, 0),
        (1, None, 0, 2, 2),
        (2, "Wales", 1, 1, 0),
    ]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Map each job to a future of its actual and expected rows. The jobs are small, so they run concurrently."""

    def run_case(job, data_dir):
        tables, expected = CASES[job]()
        result_df = JOBS[job](spark, write_inputs(data_dir, **tables))
        return collect_rows(result_df), [
            dict(zip(result_df.columns, row, strict=True)) for row in expected
        ]

    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(run_case, job, tmp_path_factory.mktemp(job))
            for job in CASES
        }


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_rows(outcomes, job):
    assert_same_rows(*outcomes[job].result())
