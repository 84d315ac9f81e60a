"""Tests for the physical plan properties that determine performance at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from daybrief import plans
from daybrief.days import DayRange
from daybrief.defaults import RUN_DATE
from daybrief.functions.markup import NO_TRAFFIC_MESSAGE
from daybrief.operators import sections, watch
from daybrief.operators.commands import filter_allowed_senders
from daybrief.operators.search import page_candidate_hits
from daybrief.operators.watch import WatchIndex
from daybrief.plans.reports import outbox
from daybrief.sources.inputs import InputTables
from tests.support import make_event, collect_tuples, write_inputs


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_traffic_comparison_scans_once_with_pruning_and_pushdown(
    spark, awkward, plan_of, tmp_path
):
    events_df = InputTables(spark, awkward.folder).read("web_events")
    events_df.write.partitionBy("event_date").parquet(
        str(tmp_path / "web_events.parquet")
    )
    plan = plan_of(plans.traffic_comparison(spark, tmp_path))
    assert plan.count("FileScan") == 1
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2024-01-23[^\]]*<= 2024-01-29", plan
    )
    assert "In(event_name, [page_view,session_start])" in plan
    assert not re.search("int_value|received_at|Python", plan)
    assert plan.count("Exchange hashpartitioning") == 3
    assert "row_number(), 5, Partial" in plan


def test_search_uses_only_equi_joins_and_limits_before_shuffle(
    spark, awkward, plan_of, at_scale
):
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        result_df = plans.article_search(spark, awkward.folder)
    *_, candidates_plan, matches_plan = (
        plan_of(call.args[0]._df) for call in parquet_spy.call_args_list
    )
    for plan in (candidates_plan, matches_plan, pages_plan := plan_of(result_df)):
        assert not re.search("NestedLoop|Cartesian|SinglePartition|Python", plan)
        assert "GreaterThanOrEqual(published_at" in plan
    # Only the prefilters are broadcast: by domain and word, then by domain and articles needing a phrase check.
    assert [
        plan.count("BroadcastExchange")
        for plan in (candidates_plan, matches_plan, pages_plan)
    ] == [2, 2, 0]
    assert "EqualTo(language,en)" in candidates_plan
    assert re.search(
        r"Generate .*regexp_extract_all.*\n(.*\n)?.*xxhash64\(domain.*LeftSemi",
        candidates_plan,
    )
    assert re.search(
        r"AS searchable.*\n.*BroadcastHashJoin.*xxhash64\(article_id.*LeftSemi",
        matches_plan,
    )
    assert ", 40, Partial" in matches_plan and ", 40, Partial" in pages_plan


@pytest.fixture
def one_crowd(spark):
    """Return watchlists for 600 reports sharing one keyword and one domain, and 3,000 articles matching both."""
    watchlists_df = spark.range(600).selectExpr(
        "id report_id", "'all' keyword", "'all' domain"
    )
    articles_df = spark.range(3000).selectExpr(
        *(
            "id article_id",
            "'http://all' url",
            "'all' title",
            "'' description",
            "'' content",
        ),
        *("'en' language", "timestamp_seconds(id) published_at"),
    )
    return watchlists_df, articles_df


@pytest.mark.parametrize(
    "crowded", ["keyword", "keyword of a search", "outlet of a search"]
)
def test_hot_term_join_is_spread_across_partitions(
    spark, configure, one_crowd, crowded
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    watchlists_df, articles_df = one_crowd
    # The join key is the keyword or the domain, whichever is watched by fewer reports.
    keywords_df = (
        watchlists_df.union(spark.sql("select -1L, 'all', 'all'"))
        if crowded.startswith("outlet")
        else watchlists_df
    )
    with mock.patch.object(watch, "fan_out", side_effect=watch.fan_out) as fan_out_spy:
        index = WatchIndex(keywords_df, watchlists_df)
        assert (index.match_keywords if crowded == "keyword" else index.hits)(
            articles_df
        ).count() == 600 * 3000
    partition_counts_df = (
        watch.fan_out(*fan_out_spy.call_args.args).groupBy(spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 600 * 3000 / 3


def test_paged_search_joins_only_latest_articles_to_reports(one_crowd):
    watchlists_df, articles_df = one_crowd
    hits_df = page_candidate_hits(articles_df, WatchIndex(watchlists_df, watchlists_df))
    assert hits_df.agg(count("*"), F.min("article_id")).first() == (600 * 40, 2960)


def test_mail_and_responses_are_decoded_once(spark, awkward, plan_of):
    assert (
        plan_of(plans.cadence_as_of(spark, awkward.folder)).count("ArrowEvalPython")
        == 1
    )
    assert plan_of(plans.feed_health(spark, awkward.folder)).count("parseJson") == 1


def test_hot_sender_triggers_adaptive_skew_join(spark, plan_of, at_scale, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    replies_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 > 0, 0, id) report_id", "'a' sender"
    )
    senders_df = spark.range(1000).selectExpr(
        "id report_id", "if(id < 500, 'A', 'B') address"
    )
    assert "skew=true" in plan_of(filter_allowed_senders(replies_df, senders_df))


@pytest.mark.parametrize(("keyword", "domain"), [("'all'", "id"), ("id", "'all'")])
def test_term_shared_by_all_reports_avoids_cartesian_product(spark, keyword, domain):
    """Joining every report to every article would produce ten billion rows."""
    watchlists_df = spark.range(100_000).selectExpr(
        "id report_id", f"string({keyword}) keyword", f"string({domain}) domain"
    )
    articles_df = watchlists_df.selectExpr(
        "report_id article_id",
        "concat('http://', domain) url",
        "keyword title",
        "'' description",
        "'' content",
    )
    hits_df = WatchIndex(watchlists_df, watchlists_df).hits(articles_df)
    assert hits_df.agg(
        count("*"), count_if(col("report_id") == col("article_id"))
    ).first() == (100_000, 100_000)


def test_event_audit_compares_full_rows_only_when_hashes_match(
    spark, plan_of, at_scale, tmp_path
):
    # Nulls do not affect the hash, so each of these two pairs of distinct events is a hash collision.
    colliding_events = [
        make_event(geo=None),
        make_event(country=None),
        make_event(source="a", medium=None),
        make_event(source=None, medium="a"),
    ]
    audit_df = plans.event_quality_audit(
        spark,
        write_inputs(
            tmp_path,
            web_events=[*colliding_events, *[make_event()] * 3, make_event(27)],
        ),
    )
    plan = plan_of(audit_df)
    assert collect_tuples(audit_df, "n_events", "n_repeats") == [(1, 0), (7, 2)]
    *_, aggregate_input_plan = re.split(
        r"HashAggregate\(keys=\[[^\]]*event_params", plan
    )
    assert re.search(r"HashJoin \[_hash.*LeftSemi", aggregate_input_plan)


def test_backfill_does_not_shuffle_section_html_or_unranked_values(
    spark, plan_of, at_scale, tmp_path
):
    reports = [
        {"report_id": report_id, "site_id": site_id}
        for report_id, site_id in enumerate([1, 1, 2, None])
    ]
    data_dir = write_inputs(
        tmp_path,
        subscriptions=reports,
        web_events=[make_event(title=None)] * 2 + [make_event(site_id=None)],
    )
    with (
        mock.patch.object(
            sections, "materialize", side_effect=sections.materialize
        ) as materialize_spy,
        mock.patch.object(outbox, "write_report_outbox") as mock_write_outbox,
    ):
        plans.report_backfill(spark, data_dir, days=DayRange.ending(RUN_DATE, 2))
    assert "SortMergeJoin" not in plan_of(materialize_spy.call_args.args[0])

    assembled_df = mock_write_outbox.call_args.args[0]
    last_stage, earlier_stages = plan_of(assembled_df).split("Exchange", 1)
    assert "<pre>" in last_stage and "<pre>" not in earlier_stages
    actual = [
        (
            row.report_id,
            "(not set) 2 0 200.0" in row.body,
            NO_TRAFFIC_MESSAGE in row.body,
        )
        for row in assembled_df.collect()
    ]
    assert sorted(actual) == sorted(
        2 * [(0, True, False), (1, True, False), (2, False, True), (3, False, True)]
    )
