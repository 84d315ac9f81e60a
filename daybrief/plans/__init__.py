"""Batch jobs.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
persist tables write them under `out_dir`, or to a new scratch directory if it is not given.
"""

from daybrief.plans.feeds.briefs import feed_news_brief
from daybrief.plans.feeds.health import feed_health
from daybrief.plans.feeds.ingest import feed_article_merge, feed_ingest
from daybrief.plans.feeds.reconciliation import search_reconciliation
from daybrief.plans.learning.topics import news_topics
from daybrief.plans.learning.verdicts import keyword_suggestions, relevance_classifier
from daybrief.plans.mail.cadence import cadence_as_of, cadence_history, cadence_update
from daybrief.plans.mail.messages import (
    message_text,
    message_triage,
    missed_commands,
    reply_commands,
)
from daybrief.plans.mail.threads import reply_threads
from daybrief.plans.news.briefs import (
    article_prompts,
    article_summaries,
    model_article_summaries,
    news_brief,
    news_brief_replay,
)
from daybrief.plans.news.impact import article_referrals, coverage_traffic_correlation
from daybrief.plans.news.matching import domain_matches, keyword_matches
from daybrief.plans.news.replies import (
    model_call_audit,
    model_call_resume,
    relevance_verdicts,
)
from daybrief.plans.news.selection import (
    article_search,
    article_search_backfill,
    cadence_catch_up_news,
    news_selection_counts,
)
from daybrief.plans.news.stories import dedup_by_url, story_groups
from daybrief.plans.news.watch_lists import (
    domain_yield,
    keyword_cover,
    keyword_trends,
    keyword_yield,
)
from daybrief.plans.reports.archive import model_report_archive
from daybrief.plans.reports.assembly import report_assembly
from daybrief.plans.reports.audit import sender_list_audit, subscription_audit
from daybrief.plans.reports.outbox import outbox_deliveries, report_backfill, report_run
from daybrief.plans.reports.schedule import due_calendar, search_requests
from daybrief.plans.traffic.comparisons import (
    all_sites_comparison,
    cadence_traffic_comparison,
    three_day_comparison,
    traffic_comparison,
    traffic_comparison_backfill,
    traffic_movers,
)
from daybrief.plans.traffic.estimates import (
    approx_rolling_visitors,
    approx_top_pages,
    approx_users_by_country,
)
from daybrief.plans.traffic.loads import daily_metrics_merge, event_shard_load
from daybrief.plans.traffic.narratives import (
    comparison_text,
    model_trend_narrative,
    traffic_section,
    trend_narrative,
)
from daybrief.plans.traffic.periods import chart_series, period_events, period_metrics
from daybrief.plans.traffic.quality import (
    arrival_delay_quantiles,
    event_quality_audit,
    late_event_restatement,
)
from daybrief.plans.traffic.totals import (
    pageviews_by_title,
    sessions_by_source,
    users_by_country,
)
from daybrief.plans.traffic.trends import (
    page_trend_slopes,
    traffic_anomalies,
    traffic_forecast,
)
from daybrief.plans.traffic.visits import site_visits

__all__ = [
    "all_sites_comparison",
    "approx_rolling_visitors",
    "approx_top_pages",
    "approx_users_by_country",
    "arrival_delay_quantiles",
    "article_prompts",
    "article_referrals",
    "article_search",
    "article_search_backfill",
    "article_summaries",
    "cadence_as_of",
    "cadence_catch_up_news",
    "cadence_history",
    "cadence_traffic_comparison",
    "cadence_update",
    "chart_series",
    "comparison_text",
    "coverage_traffic_correlation",
    "daily_metrics_merge",
    "dedup_by_url",
    "domain_matches",
    "domain_yield",
    "due_calendar",
    "event_quality_audit",
    "event_shard_load",
    "feed_article_merge",
    "feed_health",
    "feed_ingest",
    "feed_news_brief",
    "keyword_cover",
    "keyword_matches",
    "keyword_suggestions",
    "keyword_trends",
    "keyword_yield",
    "late_event_restatement",
    "message_text",
    "message_triage",
    "missed_commands",
    "model_article_summaries",
    "model_call_audit",
    "model_call_resume",
    "model_report_archive",
    "model_trend_narrative",
    "news_brief",
    "news_brief_replay",
    "news_selection_counts",
    "news_topics",
    "outbox_deliveries",
    "page_trend_slopes",
    "pageviews_by_title",
    "period_events",
    "period_metrics",
    "relevance_classifier",
    "relevance_verdicts",
    "reply_commands",
    "reply_threads",
    "report_assembly",
    "report_backfill",
    "report_run",
    "search_reconciliation",
    "search_requests",
    "sender_list_audit",
    "sessions_by_source",
    "site_visits",
    "story_groups",
    "subscription_audit",
    "three_day_comparison",
    "traffic_anomalies",
    "traffic_comparison",
    "traffic_comparison_backfill",
    "traffic_forecast",
    "traffic_movers",
    "traffic_section",
    "trend_narrative",
    "users_by_country",
]
