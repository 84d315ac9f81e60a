"""Reconstruct reply threads from email headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from daybrief.operators.graphs import find_tree_roots
from daybrief.operators.skew import MergeableAggregate, with_group_aggregates
from daybrief.sources.inputs import InputTables
from daybrief.sources.mail import header_value
from daybrief.storage.scratch import materialize


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's parent, root, depth and thread size, which help detect auto-reply loops.

    The parent is the earliest message in the same inbox whose Message-ID matches the message's
    In-Reply-To header, provided that it precedes the message.
    """
    raw = col("raw")
    messages = InputTables(spark, data_dir).read("raw_messages")
    headers = materialize(
        messages.select(
            "message_id",
            "report_id",
            header_value(raw, "Message-ID").alias("name"),
            header_value(raw, "In-Reply-To").alias("replies_to"),
        ).distinct()
    )
    parent_lookup = materialize(
        headers.dropna(subset="name")
        .groupBy("report_id", col("name").alias("replies_to"))
        .agg(F.min("message_id").alias("bearer"))
    )
    parent_id = when(col("bearer") < col("message_id"), col("bearer"))
    edges = headers.join(parent_lookup, ["report_id", "replies_to"], "left").select(
        "report_id", "message_id", parent_id
    )
    nodes_with_roots = find_tree_roots(edges.toDF("forest", "node", "parent"))
    return with_group_aggregates(
        nodes_with_roots,
        ["root"],
        ["node"],
        thread_size=MergeableAggregate(F.sum, lit(1)),
    ).select(
        col("node").alias("message_id"),
        col("forest").alias("report_id"),
        col("parent").alias("parent_id"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
        "thread_size",
    )
