"""Tests for the traffic jobs: edge cases, report text, incremental loads, approximations and forecasting."""

import html
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from daybrief import plans
from daybrief.days import DayRange, Periods
from daybrief.functions.events import METRICS
from daybrief.functions.markup import NO_TRAFFIC_MESSAGE
from daybrief.operators.comparison import join_periods, top_compared
from daybrief.operators.dry_run import DRY_RUN_MODEL
from daybrief.operators.models import ModelConfig
from daybrief.plans.dry_runs import dry_run_trend_narrative
from daybrief.plans.traffic.loads import daily_metrics_table, merge_load
from daybrief.sources.inputs import InputTables
from daybrief.storage.daily import DailyTable
from daybrief.storage.files import Location
from tests.support import (
    Dataset,
    RecordingModel,
    SimulatedCrash,
    assert_close_estimates,
    assert_same_rows,
    list_data_files,
    make_event,
    group_rows,
    january_utc,
    collect_rows,
    crash_before,
    read_stored_rows,
    collect_tuples,
    write_inputs,
)


def test_overlapping_day_counts_in_both_periods(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        web_events=[make_event(day, title=str(day)) for day in (22, 23, 26, 29, 30)],
    )
    columns = "label", "value_now", "value_prev"
    assert collect_tuples(plans.traffic_comparison(spark, data_dir), *columns) == [
        ("23", 0, 1),
        ("26", 1, 1),
        ("29", 1, 0),
    ]
    non_overlapping = plans.traffic_comparison(
        spark, data_dir, run_date=date(2024, 1, 30), periods=Periods.back_to_back(3)
    )
    assert collect_tuples(non_overlapping, *columns) == [("26", 0, 1), ("29", 1, 0)]


def test_countries_count_visitors_and_sources_count_sessions(spark, tmp_path):
    sessions = [
        make_event(name="session_start", user_pseudo_id=user)
        for user in ("a", "a", "a", None)
    ]
    anonymous = make_event(
        name="session_start", user_pseudo_id=None, country="Peru", source=None
    )
    metrics = plans.period_metrics(
        spark, write_inputs(tmp_path, web_events=[*sessions, anonymous])
    )
    assert collect_tuples(metrics, "position", "label", "value") == [
        (1, "Wales", 1),
        (2, "Peru", 0),
        (3, "search / organic", 4),
        (4, None, 1),
    ]


def test_ties_are_broken_by_label_with_nulls_last(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        web_events=[
            make_event(title=title) for title in (None, "e", "d", "c", "b", "Z")
        ],
    )
    assert collect_tuples(
        plans.traffic_comparison(spark, data_dir), "rank", "label"
    ) == list(enumerate("Zbcde", 1))


def test_join_periods_sums_duplicate_labels_and_is_null_safe(spark):
    schema = "metric string, label string, value bigint"
    current_df = spark.createDataFrame(
        [("sources", None, 2), ("sources", None, 3), ("sources", "new", 1)], schema
    )
    previous_df = spark.createDataFrame(
        [("sources", None, 4), ("sources", "gone", 1)], schema
    )
    joined = collect_tuples(
        join_periods(current_df, previous_df), "label", "recent", "previous"
    )
    assert joined == [(None, 5, 4), ("gone", None, 1), ("new", 1, None)]


def sort_in_report_order(rows, metrics=METRICS):
    ordered = sorted(rows, key=lambda row: (metrics.index(row["metric"]), row["rank"]))
    return [
        {name: value for name, value in row.items() if name != "site_id"}
        for row in ordered
    ]


def format_label(label):
    return "(not set)" if label is None else label


def format_comparison_tables(comparison):
    blocks = []
    for metric in METRICS:
        lines = [
            f"Top {metric} (current vs. previous 3 days):",
            "label value_now value_prev change",
        ]
        for row in comparison:
            if row["metric"] == metric:
                lines.append(
                    f"{format_label(row['label'])} {row['value_now']} {row['value_prev']} {row['change']:.1f}"
                )
        blocks.append("\n".join(lines))
    return "\n\n".join(blocks)


def test_comparison_text(spark, dataset):
    comparisons = group_rows(dataset.rows("traffic_comparison"), "site_id")
    texts = collect_rows(plans.comparison_text(spark, dataset.folder))
    assert sorted(row["site_id"] for row in texts) == sorted(comparisons)
    for row in texts:
        comparison = sort_in_report_order(comparisons[row["site_id"]])
        assert (row["n_rows"], row["text"]) == (
            len(comparison),
            format_comparison_tables(comparison),
        )
        assert row["prompt"].startswith(row["text"])
        assert row["prompt"].endswith("in under five sentences.")


def test_narrative_highlights_largest_change_per_metric(spark, dataset):
    expected = []
    for site_id, rows in group_rows(
        dataset.rows("traffic_comparison"), "site_id"
    ).items():
        highlights, sentences = [], []
        for metric, metric_rows in group_rows(
            sort_in_report_order(rows), "metric"
        ).items():
            top_mover = max(metric_rows, key=lambda row: abs(row["change"]))
            direction = (
                "rose"
                if top_mover["change"] > 0
                else "fell" if top_mover["change"] < 0 else "stayed level"
            )
            highlights.append(
                {
                    "metric": metric,
                    "label": top_mover["label"],
                    "change": top_mover["change"],
                }
            )
            sentences.append(
                f"In {metric}, {format_label(top_mover['label'])} {direction}, a change of {top_mover['change']:.1f}%."
            )
        expected.append(
            {
                "site_id": site_id,
                "highlights": highlights,
                "narrative": " ".join(sentences),
            }
        )
    assert_same_rows(plans.trend_narrative(spark, dataset.folder), expected)


def test_traffic_section(spark, dataset):
    comparisons, chart_series = (
        group_rows(dataset.rows(name), "site_id")
        for name in ("traffic_comparison", "chart_series")
    )
    narratives = dict(
        collect_tuples(
            plans.trend_narrative(spark, dataset.folder), "site_id", "narrative"
        )
    )
    expected = []
    for report in dataset.rows("subscriptions"):
        site_id = report["site_id"]
        section = NO_TRAFFIC_MESSAGE
        comparison = sort_in_report_order(comparisons[site_id])
        if comparison:
            tables = html.escape(format_comparison_tables(comparison))
            narrative = html.escape(narratives[site_id])
            section = f"<pre>{tables}</pre><br><b>AI Summary:</b><br>{narrative}"
        expected.append(
            {
                "report_id": report["report_id"],
                "site_id": site_id,
                "has_traffic": bool(comparison),
                "comparison": comparison,
                "charts": sort_in_report_order(
                    chart_series[site_id], ("sources", "countries")
                ),
                "section_html": section,
            }
        )
    assert_same_rows(plans.traffic_section(spark, dataset.folder), expected)


def test_narrative_failure_does_not_affect_other_reports(spark, tmp_path):
    def complete(prompts, max_tokens):
        if any("Broken" in prompt for prompt in prompts):
            raise TimeoutError("<slow>")
        return [f" Fine & within {max_tokens}.\n"] * len(prompts)

    data_dir = write_inputs(
        tmp_path / "in",
        web_events=[make_event(), make_event(site_id=2, title="Broken")],
        subscriptions=[{"report_id": 1, "site_id": 1}, {"report_id": 2, "site_id": 2}],
    )
    model = ModelConfig(complete, concurrency=1)
    sections = dict(
        collect_tuples(
            plans.traffic_section(spark, data_dir, model=model),
            "report_id",
            "section_html",
        )
    )
    assert sections[1].endswith("<b>AI Summary:</b><br>Fine &amp; within 180.")
    assert sections[2].endswith("could not be written: TimeoutError: &lt;slow&gt;")

    narratives = plans.model_trend_narrative(
        spark, data_dir, model=model, out_dir=tmp_path / "out"
    )
    assert collect_tuples(narratives, "site_id", "narrative", "error") == [
        (1, "Fine & within 180.", None),
        (2, None, "TimeoutError: <slow>"),
    ]


def test_dry_run_model_builds_narrative_from_comparison_tables(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, web_events=[make_event(24), make_event(), make_event(), make_event()]
    )
    assert collect_tuples(dry_run_trend_narrative(spark, data_dir), "narrative") == [
        ("Home went from 1 to 3.",)
    ]


def test_dry_run_model_does_not_overwrite_cached_narrative(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", web_events=[make_event()])
    recorder = RecordingModel(tmp_path / "calls")
    narratives = [
        plans.model_trend_narrative(
            spark, data_dir, model=model, out_dir=tmp_path
        ).first()["narrative"]
        for model in (
            recorder.model("Real."),
            DRY_RUN_MODEL,
            recorder.model("Never asked."),
        )
    ]
    assert narratives == ["Real.", "Home went from 0 to 1.", "Real."]


def test_backfill_overwrites_only_target_partitions(spark, awkward, tmp_path):
    for first_day, last_day in [(1, 20), (15, 30)]:
        days = DayRange(date(2024, 1, first_day), date(2024, 1, last_day))
        plans.traffic_comparison_backfill(
            spark, awkward.folder, days=days, out_dir=tmp_path
        )
    assert len(read_stored_rows(tmp_path / "traffic_comparisons")) == len(
        awkward.rows("traffic_comparison_backfill")
    )


def test_event_shard_load_is_lossless_and_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        plans.event_shard_load(spark, awkward.folder, out_dir=tmp_path)
    events = awkward.rows("web_events")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "event_shards")).select(*events[0]), events
    )


def test_late_load_is_idempotent_and_updates_only_its_partition(spark, tmp_path):
    output_location = Location(spark, tmp_path / "out")
    session = make_event(20, "session_start")
    initial_df, late_df = (
        InputTables(spark, write_inputs(tmp_path / name, web_events=events)).read(
            "web_events"
        )
        for name, events in {
            "first": [session, make_event(21)],
            "late": [session],
        }.items()
    )
    merge_load(initial_df, 0, output_location)
    files_before = list_data_files(tmp_path / "out/daily_metrics/event_date=2024-01-21")
    merge_load(late_df, 1, output_location)
    merge_load(late_df, 1, output_location)
    values = collect_tuples(
        daily_metrics_table(output_location).read(), "metric", "value"
    )
    assert values == [("countries", 1), ("pageviews", 1), ("sources", 2)]
    assert (
        list_data_files(tmp_path / "out/daily_metrics/event_date=2024-01-21")
        == files_before
    )


def test_incremental_runs_count_events_once_and_leave_old_partitions_unchanged(
    spark, tmp_path
):
    def run_merge(day, events):
        data_dir = write_inputs(tmp_path / f"in-{day}", web_events=events)
        merged = plans.daily_metrics_merge(
            spark, data_dir, run_time=january_utc(day, 8), out_dir=tmp_path
        )
        return {
            event_date.day: value
            for event_date, value in collect_tuples(merged, "event_date", "value")
        }

    events = [
        make_event(10),
        make_event(20, received_at=january_utc(27, 9)),
        make_event(21, received_at=january_utc(28, 9)),
        make_event(29),
    ]
    assert run_merge(28, events) == {10: 1, 20: 1, 21: 1, 29: 1}
    files_before = list_data_files(tmp_path / "daily_metrics/event_date=2024-01-10")
    events += [make_event(21, received_at=january_utc(29, 1)), make_event(31)]
    assert run_merge(29, events) == {10: 1, 20: 1, 21: 2, 29: 1, 31: 1}
    with crash_before(
        DailyTable, "write", "daily_metrics", after_calls=1
    ), pytest.raises(SimulatedCrash):
        run_merge(30, events)
    assert run_merge(33, events) == {10: 1, 20: 1, 21: 2, 29: 1, 31: 1}
    assert (
        list_data_files(tmp_path / "daily_metrics/event_date=2024-01-10")
        == files_before
    )


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Return a dataset whose visitor and title cardinalities are too high for a sketch to count exactly."""
    data_dir = tmp_path_factory.mktemp("crowded")
    spark.range(400_000, numPartitions=4).selectExpr(
        "id % 3 as site_id",
        "date_add(date '2024-01-22', cast(id % 8 as int)) as event_date",
        "timestamp_micros(0) as event_ts",
        "timestamp_micros(cast(exp(rand(1) * 25) as bigint)) as received_at",
        "cast(pmod(hash(id), 150000) as string) as user_pseudo_id",
        "if(id % 5 < 3, 'session_start', 'page_view') as event_name",
        "named_struct('country', if(id % 11 = 0, 'Peru', null)) as geo",
        "named_struct('source', 'a', 'medium', 'b') as traffic_source",
        """array(named_struct('key', 'page_title', 'value', named_struct(
            'string_value', nullif(cast(floor(exp(rand(2) * 10)) as string), '1'), 'int_value', 0L
        ))) as event_params""",
    ).write.parquet(str(data_dir / "web_events.parquet"))
    return Dataset(data_dir)


@pytest.fixture(params=["sample", "awkward", "crowded"])
def any_events(request):
    return request.getfixturevalue(request.param)


def test_approx_users_by_country_are_within_tolerance(spark, any_events):
    exact = any_events.query(
        """SELECT site_id, period, country, count(DISTINCT user_pseudo_id) AS users
           FROM period_events WHERE event_name = 'session_start' GROUP BY ROLLUP (site_id), period, country""",
        uses="period_events",
    )
    assert_close_estimates(
        plans.approx_users_by_country(spark, any_events.folder), exact
    )


def test_approx_rolling_visitors_are_within_tolerance(spark, any_events, tmp_path):
    exact = any_events.query(
        """SELECT site_id, report_date AS end_date, span_days, count(*) AS sessions,
                  count(DISTINCT user_pseudo_id) AS users
           FROM web_events JOIN (SELECT *, unnest([4, 7, 14]) AS span_days FROM history_days)
                ON event_date BETWEEN report_date - span_days + 1 AND report_date
           WHERE event_name = 'session_start' GROUP BY ALL""",
        uses="history_days",
    )
    assert_close_estimates(
        plans.approx_rolling_visitors(spark, any_events.folder, out_dir=tmp_path), exact
    )
    assert (
        max(
            len(row["sketch"])
            for row in read_stored_rows(tmp_path / "visitor_summaries")
        )
        < 9000
    )


def test_approx_top_pages_finds_heavy_hitters(spark, any_events):
    exact = {
        (row["site_id"], row["page_title"]): row["views"]
        for row in any_events.rows("pageviews_by_title")
    }
    totals = defaultdict(int)
    for (site_id, _), views in exact.items():
        totals[site_id] += views
    estimates = collect_rows(plans.approx_top_pages(spark, any_events.folder))
    estimates_by_page = {(row["site_id"], row["page_title"]): row for row in estimates}
    assert set(estimates_by_page) >= {
        page for page, views in exact.items() if views > 0.02 * totals[page[0]]
    }
    for page, row in estimates_by_page.items():
        assert row["total_views"] == totals[page[0]]
        assert (
            exact[page] >= 0.01 * row["total_views"] >= abs(row["views"] - exact[page])
        )


def test_delay_quantiles_are_within_rank_tolerance(spark, any_events):
    sites = any_events.query(
        """SELECT site_id, list_sort(list(epoch_us(received_at) - epoch_us(event_ts))) AS delays
           FROM web_events GROUP BY site_id"""
    )
    quantiles_by_site = group_rows(
        collect_rows(plans.arrival_delay_quantiles(spark, any_events.folder)), "site_id"
    )
    assert len(quantiles_by_site) == len(sites)
    for site in sites:
        (row,), delays = quantiles_by_site[site["site_id"]], site["delays"]
        assert (row["n_events"], row["max_delay"]) == (len(delays), delays[-1])
        tolerance = 0.002 * len(delays) + 1
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            min_rank = bisect_left(delays, row[name]) + 1
            max_rank = bisect_right(delays, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(delays) <= max_rank + tolerance
            )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    counts = sample.query(
        "SELECT site_id, event_date, count(*) FROM web_events WHERE event_name = 'page_view' GROUP BY ALL"
    )
    views = {(site_id, day): n for site_id, day, n in map(dict.values, counts)}
    rows = collect_tuples(
        plans.traffic_forecast(spark, sample.folder),
        "site_id",
        "event_date",
        "views",
        "forecast",
    )
    assert len(rows) == 4 * len(
        {site_id for site_id, day in views if day < date(2024, 1, 26)}
    )
    assert all(
        actual == views.get((site_id, day), 0) for site_id, day, actual, _ in rows
    )
    forecast_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    baseline_error = sum(
        abs(actual - views.get((site_id, day - timedelta(days=7)), 0))
        for site_id, day, actual, _ in rows
    )
    assert forecast_error < 0.95 * baseline_error


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    past = [make_event(25), make_event(3, site_id=2), make_event(-900, site_id=3)]
    future = [make_event(26)] * 50 + [make_event(27, site_id=4)]
    data_dirs = write_inputs(tmp_path / "past", web_events=past), write_inputs(
        tmp_path / "all", web_events=past + future
    )
    past_only, with_future = (
        collect_tuples(plans.traffic_forecast(spark, data_dir), "site_id", "forecast")
        for data_dir in data_dirs
    )
    assert past_only == with_future
    assert len(past_only) == 12
    assert all(0 <= forecast <= 1 for _, forecast in past_only)


def test_weekly_seasonality_uses_history_older_than_one_year(spark, tmp_path):
    # 27 January 2024 is a Saturday. Saturdays had more traffic than other days, but only until 400 days earlier.
    baseline_events = [make_event(day) for day in range(-900, 26)]
    old_saturdays = [make_event(day) for day in range(27 - 7 * 132, -400, 7)] * 3
    forecast = plans.traffic_forecast(
        spark, write_inputs(tmp_path, web_events=baseline_events + old_saturdays)
    )
    (_, friday), (_, saturday), *_ = collect_tuples(forecast, "event_date", "forecast")
    assert saturday > 1.5 * friday


def test_backfill_avoids_partition_skew_when_ranking_large_site(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, web_events=[make_event(1, title=str(i)) for i in range(2000)]
    )
    with mock.patch(
        "daybrief.plans.traffic.comparisons.top_compared", side_effect=top_compared
    ) as rank_spy:
        assert plans.traffic_comparison_backfill(spark, data_dir).count() == 7 * 5
    partition_counts = rank_spy.call_args.args[0].groupBy(spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 7 * 2000 / 25


def test_backfill_matches_single_run_with_nulls_and_duplicates(spark, tmp_path):
    sessions = [
        make_event(day, "session_start", country=None, source=None)
        for day in (24, 26, 29)
    ]
    events = [
        *sessions,
        make_event(name="session_start", user_pseudo_id=None),
        make_event(title=None),
        make_event(site_id=None),
    ]
    data_dir = write_inputs(tmp_path, web_events=2 * events)
    single_day_df = (
        plans.traffic_comparison_backfill(spark, data_dir)
        .filter("report_date = '2024-01-29'")
        .drop("report_date")
    )
    assert_same_rows(
        single_day_df, collect_rows(plans.traffic_comparison(spark, data_dir))
    )
