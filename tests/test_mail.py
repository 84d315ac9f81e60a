"""Test the mail jobs against a pure-Python reference implementation. All messages defined here are synthetic."""

from collections import Counter
from email import message_from_bytes

import pytest
import regex

from daybrief import plans
from daybrief.storage.batches import BatchLog
from tests.mailbox import read_mailbox, expected_settings
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    group_rows,
    january_utc,
    single_report_tables,
    make_reply,
    crash_before,
    read_stored_rows,
    collect_tuples,
    write_inputs,
)


def make_multipart(*parts, boundary=b"cut"):
    header = b"Content-Type: multipart/mixed; boundary=" + boundary + b"\n\n"
    return (
        header
        + b"".join(b"--" + boundary + b"\n" + part + b"\n" for part in parts)
        + b"--"
        + boundary
        + b"--\n"
    )


def decode_messages(spark, data_dir, raw_messages, *columns):
    messages = [
        make_reply(message_id, "", raw=raw)
        for message_id, raw in enumerate(raw_messages)
    ]
    rows = collect_tuples(
        plans.message_text(spark, write_inputs(data_dir, raw_messages=messages)),
        "message_id",
        *columns,
    )
    return [row[1:] for row in rows]


def test_decodes_message_bodies(spark, tmp_path):
    html = b"Content-Type: text/html; charset=x-unknown\n\n<p>daily</p>"
    forwarded = b"Content-Type: message/rfc822\n\nFrom: inner@mail.example\n\n!"
    nested = b"Content-Transfer-Encoding: base64\n\nd2Vla2x5"
    for depth in range(1200):
        nested = make_multipart(b"\n<", nested, b"\n>", boundary=b"cut%d" % depth)
    cases = {
        make_multipart(
            b"\nweek",
            make_multipart(html, b"content-type: TEXT/plain\n\nly", boundary=b"in"),
            forwarded,
        ): "weekly!",
        make_multipart(html): "",
        b"Content-Type: text/html\r\n\r\n<p>daily</p>\r\n": "<p>daily</p>\r\n",
        b"Content-Type: text/plain; charset=latin1\nContent-Transfer-Encoding: quoted-printable\n\ncaf=E9=\ns": "cafés",
        b"Content-Transfer-Encoding: BASE64\n\nY2Fmw6k=": "café",
        b"\nbad \xff byte \xc3\xa9": "bad  byte é",
        b"Content-Type: text/plain; charset=utf-7\n\nhalf +2AA- pair": "half  pair",
        b"": "",
        b"Content-Type: text/plain; charset=x-unknown\n\n": None,
        b"Content-Type: text/plain; charset=hex\n\n00": None,
        b"Content-Type: message/rfc822\n\n" * 3000 + "\ndéep".encode(): "déep",
        nested: "<" * 1200 + "weekly" + ">" * 1200,
        None: None,
    }
    assert decode_messages(spark, tmp_path, cases, "body", "failed") == [
        (body, body is None) for body in cases.values()
    ]


def test_parses_sender_addresses(spark, tmp_path):
    cases = {
        b'FROM: "boss@mail.example"\r\n\t<Other@Mail.Example>\r\nFrom: b@mail.example\r\n\r\n': "other@mail.example",
        b"From: a@mail.example (A <b@mail.example>)\n\n": "a@mail.example",
        "From: Øy <Ø@mail.example>\n\n".encode(): "ø@mail.example",
        b"From: a@mail.example\nContent-Type: text/plain; charset=x-unknown\n\nx": "a@mail.example",
        b"From: Doe, Jo <jo@b.example>\n\n": "jo@b.example",
        b"From: Jo [Ops] <jo@b.example> (was (once) <old@b.example>)\n\n": "jo@b.example",
        b"From: boss@a.example <eve@b.example>\n\n": "eve@b.example",
        b'From: <eve@b.example> "\\" <boss@a.example>"\n\n': "eve@b.example",
        b"From: deep@mail.example\n"
        + b"Content-Type: message/rfc822\n\n" * 3000: "deep@mail.example",
        b"From: <>\n\n": None,
        b"Subject: none\n\nFrom: body@mail.example\n": None,
    }
    assert decode_messages(spark, tmp_path, cases, "sender") == [
        (sender,) for sender in cases.values()
    ]


def test_message_text(spark, dataset):
    fields = "message_id", "report_id", "sender", "body"
    expected = [
        {**message.fields(*fields), "failed": message.body is None}
        for message in read_mailbox(dataset)
    ]
    assert_same_rows(plans.message_text(spark, dataset.folder), expected)


def test_reply_commands(spark, dataset):
    expected = [
        {
            "message_id": message.message_id,
            "first_line": next(iter(message.own_lines), None),
            "command": message.command,
        }
        for message in read_mailbox(dataset)
    ]
    assert_same_rows(plans.reply_commands(spark, dataset.folder), expected)


def test_message_triage(spark, dataset):
    expected, applied_report_ids = [], set()
    for message in reversed(read_mailbox(dataset)):
        conditions = {
            "read": message.is_read,
            "denied": not message.is_allowed,
            "failed": message.body is None,
            "no_command": message.command is None,
            "superseded": message.report_id in applied_report_ids,
        }
        outcome = next(
            (name for name, applies in conditions.items() if applies), "applied"
        )
        if outcome == "applied":
            applied_report_ids.add(message.report_id)
        expected.append(
            {
                **message.fields("message_id", "report_id", "sender", "command"),
                "outcome": outcome,
            }
        )
    assert len({row["outcome"] for row in expected}) == 6
    assert_same_rows(plans.message_triage(spark, dataset.folder), expected)


def test_missed_commands(spark, dataset):
    expected, reports_with_later_command = [], set()
    for message in reversed(read_mailbox(dataset)):
        words = regex.findall(r"[\pL\pM\p{Nd}_]+", " ".join(message.own_lines).lower())
        mentioned_cadences = [
            word.upper() for word in words if word in ("daily", "weekly", "fortnightly")
        ]
        if message.is_accepted:
            reports_with_later_command.add(message.report_id)
        elif message.is_allowed and mentioned_cadences:
            fields = message.fields("message_id", "report_id", "sender")
            expected.append(
                {
                    **fields,
                    "wanted": mentioned_cadences[0],
                    "followed_up": message.report_id in reports_with_later_command,
                }
            )
    assert_same_rows(plans.missed_commands(spark, dataset.folder), expected)


def test_sender_audit_flags_malformed_allowlist_entries(spark, tmp_path):
    entries = [
        "The Owner <Owner@mail.example>",
        " quiet@mail.example",
        " b@mail.example",
        "B@mail.example",
        "x",
        None,
    ]
    messages = [
        make_reply(1, "weekly"),
        make_reply(1, "weekly"),
        make_reply(2, "hello"),
        make_reply(3, "daily", report_id=2),
    ]
    senders = [{"report_id": 1, "address": entry} for entry in entries]
    audit_df = plans.sender_list_audit(
        spark, write_inputs(tmp_path, raw_messages=messages, allowed_senders=senders)
    )
    assert collect_tuples(audit_df, "address", "typed_as", "n_denied") == [
        ("owner@mail.example", entries[0], 1),
        ("quiet@mail.example", entries[1], 0),
    ]


def test_cadence_update(spark, dataset, tmp_path):
    unread = [message for message in read_mailbox(dataset) if not message.is_read]
    existing_report_ids = {row["report_id"] for row in dataset.rows("cadence_settings")}
    settings = expected_settings(dataset, unread)
    for row in settings:
        row["action"] = (
            "kept"
            if row["message_id"] is None
            else "updated" if row["report_id"] in existing_report_ids else "inserted"
        )
    assert_same_rows(
        plans.cadence_update(spark, dataset.folder, out_dir=tmp_path), settings
    )

    unchanged = [{**row, "message_id": None, "action": "kept"} for row in settings]
    assert_same_rows(
        plans.cadence_update(spark, dataset.folder, out_dir=tmp_path), unchanged
    )
    assert_same_rows(
        read_stored_rows(tmp_path / "processed_messages"),
        [message.fields("message_id") for message in unread],
    )
    quarantined_ids = sorted(
        row["message_id"] for row in read_stored_rows(tmp_path / "mail_quarantine")
    )
    assert quarantined_ids == [
        message.message_id
        for message in unread
        if message.is_allowed and message.body is None
    ]


@pytest.mark.parametrize("table", ["cadence_settings", "processed_messages"])
def test_crash_between_writes_does_not_lose_commands(spark, tmp_path, table):
    messages = [
        make_reply(1, "weekly"),
        make_reply(2, "hello"),
        make_reply(3, "daily", sender="stranger@mail.example"),
        make_reply(4, "daily", charset="x-unknown"),
    ]
    data_dir = write_inputs(
        tmp_path / "in", raw_messages=messages, **single_report_tables()
    )
    with crash_before(BatchLog, "append", table), pytest.raises(SimulatedCrash):
        plans.cadence_update(spark, data_dir, out_dir=tmp_path)
    assert collect_tuples(
        plans.cadence_update(spark, data_dir, out_dir=tmp_path), "cadence", "message_id"
    ) == [("WEEKLY", 1)]
    assert len(read_stored_rows(tmp_path / "processed_messages")) == 4
    assert [row["raw"] for row in read_stored_rows(tmp_path / "mail_quarantine")] == [
        messages[3]["raw"]
    ]


def expected_cadence_history(dataset):
    commands = [
        vars(message) | {"command": message.command}
        for message in read_mailbox(dataset)
        if message.is_accepted
    ]
    for report_id, messages in group_rows(commands, "report_id").items():
        periods = []
        for message in messages:
            if not periods or periods[-1][0]["command"] != message["command"]:
                periods.append([])
            periods[-1].append(message)
        start_times = [period[0]["received_at"] for period in periods] + [None]
        for version, period in enumerate(periods, 1):
            yield {
                "report_id": report_id,
                "version": version,
                "cadence": period[0]["command"],
                "message_id": period[0]["message_id"],
                "n_commands": len(period),
                "valid_from": start_times[version - 1],
                "valid_to": start_times[version],
            }


def test_cadence_history_is_idempotent(spark, dataset, at_scale, tmp_path):
    for _ in range(2):
        assert_same_rows(
            plans.cadence_history(spark, dataset.folder, out_dir=tmp_path),
            expected_cadence_history(dataset),
        )


def test_cadence_as_of(spark, dataset):
    accepted = [message for message in read_mailbox(dataset) if message.is_accepted]
    due_days = {
        "DAILY": range(1, 30),
        "WEEKLY": range(1, 30, 7),
        "FORTNIGHTLY": range(1, 30, 14),
    }
    expected = []
    for report_id in (row["report_id"] for row in dataset.rows("subscriptions")):
        for day in range(1, 30):
            received = [
                message
                for message in accepted
                if message.report_id == report_id
                and message.received_at <= january_utc(day, 8)
            ]
            cadence, message_id = (
                (received[-1].command, received[-1].message_id)
                if received
                else ("DAILY", None)
            )
            run_key = {"report_id": report_id, "report_date": january_utc(day).date()}
            expected.append(
                {
                    **run_key,
                    "cadence": cadence,
                    "message_id": message_id,
                    "due": day in due_days[cadence],
                }
            )
    assert_same_rows(plans.cadence_as_of(spark, dataset.folder), expected)


def expected_threads(messages):
    rows, first_id_by_header = {}, {}
    for message_id, message in sorted(
        {message["message_id"]: message for message in messages}.items()
    ):
        headers = message_from_bytes(message["raw"] or b"")
        header_values = headers.get("Message-ID", ""), headers.get("In-Reply-To", "")
        header_id, in_reply_to = (
            "".join(value.splitlines()).strip() for value in header_values
        )
        parent_id = first_id_by_header.get((message["report_id"], in_reply_to))
        parent = rows.get(parent_id, {"root_id": message_id, "depth": -1})
        thread_fields = {
            "parent_id": parent_id,
            "root_id": parent["root_id"],
            "depth": parent["depth"] + 1,
        }
        rows[message_id] = {
            "message_id": message_id,
            "report_id": message["report_id"],
            **thread_fields,
        }
        if header_id:
            first_id_by_header.setdefault((message["report_id"], header_id), message_id)
    thread_sizes = Counter(row["root_id"] for row in rows.values())
    return [
        {**row, "thread_size": thread_sizes[row["root_id"]]} for row in rows.values()
    ]


def test_reply_threads(spark, dataset):
    assert_same_rows(
        plans.reply_threads(spark, dataset.folder),
        expected_threads(dataset.rows("raw_messages")),
    )


def test_reply_threads_resolves_long_chains_across_partitions(
    spark, tmp_path, at_scale
):
    messages = [
        make_reply(
            n,
            "",
            report_id=1 + (n % 3 == 0),
            raw=f"Message-ID: <{n}>\nIn-Reply-To: <{n - 3}>".encode(),
        )
        for n in range(6000)
    ]
    assert_same_rows(
        plans.reply_threads(spark, write_inputs(tmp_path, raw_messages=messages)),
        expected_threads(messages),
    )
