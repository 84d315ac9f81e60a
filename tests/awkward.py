"""Generators for small edge-case input tables with many nulls, ties, boundary timestamps and malformed text.

All data is synthetic, including the addresses and the corrupted email and JSON.
"""

import base64
import json
import quopri
from datetime import datetime, timedelta
from random import Random

from tests.support import Rows, january_utc

REPORT_IDS = range(1, 13)
PAGE_TITLES = ["Home", "home", "Home ", "", "(not set)", "a<b", "😀", "～"]
PHRASES = [
    "harbour",
    "old harbour",
    "c++",
    "st. ives",
    "(trust)",
    "café",
    "a a",
    "o'neil",
    "☀",
    "++",
    "мир",
    "x_y",
    "%s",
    "a\\b",
    "two  spaces",
]
FILLER_WORDS = [
    "the",
    "Harbours",
    "harbour_",
    "CAFÉ",
    "cafe",
    "ba a a",
    "c++x",
    "st ives",
    "МИР.",
    "<b>&\"'",
    "end.",
    "Why?",
    "No!",
    "old\nharbour",
    "harbour\N{COMBINING ACUTE ACCENT}",
    "harbour\N{ARABIC-INDIC DIGIT ONE}",
    "two spaces",
    "+++",
]
HOSTS = [
    "news.example",
    "www.news.example",
    "m.news.example",
    "NEWS.EXAMPLE",
    "badnews.example",
    "wire.test",
    "local.wire.test",
    "me:pw@wire.test:8080",
    "news.example@other.org",
    "a..example",
    "",
    "news.example.",
]
DOMAINS = [
    "news.example",
    " News.Example\t",
    "www.news.example",
    "wire.test",
    "local.wire.test",
    "example",
    ".example",
    "https://wire.test/",
    "la gazette",
    "",
    " ",
    None,
]
ANSWERS = [
    "Not relevant.",
    " NOT RELEVANT\n",
    "not relevant..",
    "Not relevant to us",
    "",
    "\xa0",
    "A <short> summary.",
    "It's fine. Really.",
    None,
    None,
]
BODIES = [
    "Daily",
    "  WEEKLY \r\nthanks",
    "> daily\n\nfortnightly",
    "\xa0daily\t",
    "weekly please",
    "weekly.",
    "thanks\ndaily",
    "> weekly",
    "",
    "\n\x0c >x\x85Weekly\N{LINE SEPARATOR}bye",
    "biweekly, daily_ or é",
    "Make it (Fortnightly), not daily",
]
SENDERS = [
    "owner@mail.example",
    "The Owner <OWNER@Mail.Example>",
    '"Owner, The" <owner@mail.example>',
    "Folded\r\n <owner@mail.example>",
    "owner@mail.example (me)",
    "=?utf-8?q?=C3=98?= <second@mail.example>",
    '"owner@mail.example" <stranger@mail.example>',
    "<>",
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate all input tables, with keys skewed towards site 1, report 1 and article 1."""
    rng = Random(seed)
    choice = rng.choice

    def vary_formatting(phrase: str) -> str:
        return choice([phrase, phrase.upper(), f"\xa0{phrase} \n"])

    events = [_random_event(rng) for _ in range(2500)]
    messages = [_random_message(rng, message_id) for message_id in range(1, 260)]
    return {
        "web_events": events + rng.sample(events, 150),
        "articles": [_random_article(rng, article_id) for article_id in range(1, 700)],
        "feed_responses": [
            _random_response(rng, response_id) for response_id in range(1, 90)
        ],
        "model_replies": [
            _random_model_reply(rng, reply_id) for reply_id in range(1, 2500)
        ],
        "subscriptions": [
            {
                "report_id": report_id,
                "site_id": choice([1, 1, 1, 2, 3, 4, 99, None]),
                "subject": choice(["Brief", "", None]),
                "recipients": choice(
                    [
                        None,
                        " , ",
                        "A@x.example, a@X.example,,b c@x , @x,a@@x,\xa0d@x.example",
                        "solo",
                    ]
                ),
                "themes": choice(
                    [None, [], [None, " "]]
                    + [[vary_formatting(theme) for theme in rng.sample(PHRASES, 4)]] * 9
                ),
            }
            for report_id in REPORT_IDS[:-1]
        ],
        "watch_keywords": [
            {
                "report_id": report_id,
                "keyword": choice([vary_formatting(choice(PHRASES))] * 8 + [None, " "]),
            }
            for report_id in [1] * 40 + [*REPORT_IDS[2:]] * 6
        ],
        "watch_domains": [
            {"report_id": report_id, "domain": choice(DOMAINS)}
            for report_id in [1] * 25 + [2, *REPORT_IDS[3:]] * 4
        ],
        "raw_messages": messages + rng.sample(messages, 20),
        "processed_messages": [{"message_id": rng.randrange(300)} for _ in range(90)],
        "allowed_senders": [
            {
                "report_id": report_id,
                "address": choice(
                    ["Owner@mail.example"] * 3 + [" second@mail.example", "", None]
                ),
            }
            for report_id in [1, 1, *REPORT_IDS[2:]] * 2
        ],
        "cadence_settings": [
            {"report_id": report_id, "cadence": cadence}
            for report_id, cadence in zip(
                [3, 4, 5, 6, 7, 8, 9, 40],
                [
                    "daily",
                    " Weekly\n",
                    "FORTNIGHTLY",
                    "",
                    "monthly",
                    "\xa0weekly",
                    "fortnightly",
                    "DAILY",
                ],
            )
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp that is usually near the default run date and often at or next to midnight or the report hour."""
    day = rng.choice([28, 28, 28, 29, 29, rng.randint(22, 30), rng.randint(-1, 32)])
    hour = rng.choice([0, 8, 8, rng.randrange(24), rng.randrange(24)])
    return january_utc(day, hour, rng.choice([-1, 0, 0, 1]))


def _random_arrival_time(rng: Random, event_time: datetime) -> datetime:
    delay_hours = rng.choice([0, 0, 1, 1, 24, 24, -3, 70])
    return event_time + timedelta(hours=delay_hours, microseconds=rng.choice([0, 0, 1]))


def _random_event(rng: Random) -> dict:
    choice = rng.choice
    site_id = choice([1, 1, 1, 2, 2, 3, choice([4, 5, 6, 7, 8, 9])])
    event_time = choice(
        [_random_timestamp(rng), january_utc(rng.randint(1, 30), 5)]
    ) - timedelta(days=11 * (site_id == 5))
    title = {"key": "page_title", "value": {"string_value": choice(PAGE_TITLES)}}
    invalid_title = {"key": "page_title", "value": choice([None, {"int_value": 7}])}
    other_param = choice(
        [None, {"key": None}, {"key": "page_location", "value": {"string_value": "/"}}]
    )
    source = choice(
        [
            "a",
            "a / b",
            "",
            None,
            "WWW.news.example",
            "news.example",
            "m.wire.test",
            "www.m.news.example",
        ]
    )
    return {
        "site_id": site_id,
        "event_date": (event_time + timedelta(hours=choice([0, 0, -9]))).date(),
        "event_ts": event_time,
        "received_at": _random_arrival_time(rng, event_time),
        "user_pseudo_id": choice(
            [None, None, "", "crawler", f"visitor {rng.randrange(40)}"]
        ),
        "event_name": (
            "scroll"
            if site_id == 6
            else choice(["page_view", "session_start"] * 5 + ["Page_View", "scroll"])
        ),
        "geo": choice(
            [None]
            + [
                {
                    "country": choice(
                        [None, "", "(not set)", "Wales", "wales", "Éire", "Peru"]
                    )
                }
            ]
            * 6
        ),
        "traffic_source": choice(
            [None]
            + [{"source": source, "medium": choice(["c", "b / c", "", None])}] * 9
        ),
        "event_params": choice(
            [None, [], [other_param], [invalid_title, title], [title, invalid_title]]
            + [[other_param, title]] * 6
        ),
    }


def _random_text(rng: Random) -> str | None:
    words = rng.choices(PHRASES + FILLER_WORDS * 2, k=rng.randint(1, 9))
    text = "".join(
        word + rng.choice([" ", " ", " ", ". ", "\n", "\xa0", "", ", "])
        for word in words
    )
    return rng.choice([text] * 9 + [None, "", " ", "Not relevant"])


def _random_url(rng: Random) -> str | None:
    choice = rng.choice
    path = choice(["/gone"] + [f"/{rng.randrange(60)}"] * 8 + ["", "#top", "/a b"])
    url = (
        choice(["https://"] * 8 + ["HTTP://", "", "h2://"])
        + choice(HOSTS)
        + path
        + choice(["", "", "?", "?a=1&b='2'?"])
    )
    return choice([url] * 25 + [None, "", "?only"])


def _random_article(rng: Random, article_id: int) -> dict:
    published_at = _random_timestamp(rng)
    return {
        "article_id": article_id,
        "url": _random_url(rng),
        "title": _random_text(rng),
        "description": _random_text(rng),
        "content": _random_text(rng),
        "language": rng.choice(["en"] * 14 + ["EN", "en-GB", None]),
        "published_at": rng.choice(
            [published_at] * 20 + [None, january_utc(1) - timedelta(days=20000)]
        ),
        "indexed_at": _random_arrival_time(rng, published_at),
    }


def _random_response(rng: Random, response_id: int) -> dict:
    choice = rng.choice

    def random_entry() -> object:
        published_at = _random_timestamp(rng).replace(tzinfo=None).isoformat()
        fields = {
            "url": choice([_random_url(rng)] * 9 + [7]),
            "title": choice([_random_text(rng)] * 9 + [{"text": "nested"}]),
            "description": choice([_random_text(rng)] * 9 + [True]),
            "content": _random_text(rng),
            "language": "en",
            "publishedAt": choice(
                [f"{published_at}Z"] * 5
                + [f"{published_at}-01:30", published_at, "2024-02-30T00:00:00Z", 5]
            ),
            "extra": [1, {"url": "elsewhere"}],
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() > 0.05
        }
        return choice(
            [sampled_fields] * 12
            + [None, 3, '{"url": "in a string"}', [sampled_fields]]
        )

    entries = [random_entry() for _ in range(rng.randrange(25))]
    payload = {
        "status": "ok",
        "totalResults": choice([len(entries), 99, "99", None]),
        "articles": entries + entries[:2],
    }
    valid_body = json.dumps(
        payload, indent=choice([None, 1]), ensure_ascii=choice([True, False])
    )
    edge_case_bodies = [
        None,
        "",
        "null",
        "[]",
        f"[{valid_body}]",
        "<html>",
        valid_body[:-1],
        valid_body + " x",
        valid_body + valid_body,
        valid_body + "] ",
        '"ok"',
        "{}",
        "{'status': 'ok'}",
        '{"status": "OK"}',
        '{"status": "ok"}',
        '{"status": "ok", "articles": {"url": "x"}}',
        '{"status": "error", "code": "rateLimited"}',
        '{"status": "error", "code": 429}',
        f" \n{valid_body}\n",
    ]
    body = (
        edge_case_bodies[response_id % len(edge_case_bodies)]
        if response_id % 2
        else valid_body
    )
    report_id = choice([1, 1, 3, 4, 12])
    return {
        "response_id": response_id,
        "report_id": report_id,
        "fetched_at": _random_timestamp(rng),
        "body": body,
    }


def _random_model_reply(rng: Random, reply_id: int) -> dict:
    return {
        "reply_id": reply_id,
        "report_id": rng.choice([1, rng.choice(REPORT_IDS)]),
        "article_id": rng.choice([1] + [rng.randrange(720)] * 4),
        "replied_at": _random_arrival_time(rng, _random_timestamp(rng)),
        "reply": rng.choice(ANSWERS),
        "error": rng.choice([None, "timeout", "quota"]),
    }


def _random_text_part(rng: Random, content_type: str = "text/plain") -> bytes:
    charset = rng.choice(["utf-8"] * 8 + ["utf-16", "iso-8859-1", "x-unknown"])
    payload = rng.choice(BODIES).encode(
        charset.replace("x-unknown", "utf-8"), errors="ignore"
    )
    encoders = {
        "base64": base64.encodebytes,
        "quoted-printable": quopri.encodestring,
        "8bit": bytes,
    }
    encoding = "base64" if charset == "utf-16" else rng.choice(list(encoders))
    headers = f"Content-Type: {content_type}; charset={charset}\r\nContent-Transfer-Encoding: {encoding}\r\n\r\n"
    return headers.encode() + encoders[encoding](payload)


def _random_message(rng: Random, message_id: int) -> dict:
    choice = rng.choice
    headers = {
        "From": choice(SENDERS),
        choice(["Message-ID", "message-id"]): choice(
            [f"<{message_id}@mx>"] * 8 + ["<shared@mx>", "", None]
        ),
        "In-Reply-To": choice(
            [f"\r\n <{message_id - choice([1, 1, 2, 3, 0, -1])}@mx> "] * 8
            + ["<shared@mx>", "", None]
        ),
    }
    parts = [_random_text_part(rng, "text/html"), _random_text_part(rng)]
    multipart = (
        b"Content-Type: multipart/alternative; boundary=cut\r\n\r\n--cut\r\n"
        + b"\r\n--cut\r\n".join(parts)
    )
    raw_headers = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ).encode()
    return {
        "message_id": message_id,
        "report_id": choice([1, 1, choice(REPORT_IDS)]),
        "received_at": choice(
            [_random_timestamp(rng), january_utc(message_id // 9, 8)]
        ),
        "raw": choice(
            [raw_headers + choice(parts)] * 15
            + [raw_headers + multipart + b"\r\n--cut--\r\n"] * 8
            + [None, b""]
        ),
    }
