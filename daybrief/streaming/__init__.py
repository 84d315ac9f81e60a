"""Structured Streaming jobs.

Each job reads its input table as a file stream, writes its tables and checkpoints under `out_dir`,
and returns the current result. Rerunning with the same `out_dir` resumes from the checkpoint.
"""

from daybrief.streaming.feeds import stream_feed_ingest
from daybrief.streaming.mail import stream_cadence, stream_delivery_queue
from daybrief.streaming.news import (
    stream_article_dedup,
    stream_digest_items,
    stream_news_alerts,
)
from daybrief.streaming.traffic import (
    stream_approx_visitors,
    stream_event_shards,
    stream_metrics,
    stream_traffic_comparison,
    stream_window_comparison,
)

__all__ = [
    "stream_approx_visitors",
    "stream_article_dedup",
    "stream_cadence",
    "stream_delivery_queue",
    "stream_digest_items",
    "stream_event_shards",
    "stream_feed_ingest",
    "stream_metrics",
    "stream_news_alerts",
    "stream_traffic_comparison",
    "stream_window_comparison",
]
