"""Report configuration checks to run before sending."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    lower,
    size,
    when,
)

from daybrief.days import REPORT_PERIODS
from daybrief.defaults import RUN_DATE
from daybrief.functions.addresses import is_deliverable, sender_address
from daybrief.functions.cadence import cadence_days, normalize_cadence
from daybrief.functions.events import PAGE_VIEW, SESSION_START
from daybrief.functions.numbers import zero_fill
from daybrief.functions.text import comma_list, is_filled, non_blank_entries
from daybrief.operators.commands import SENDER_KEY, parse_replies
from daybrief.operators.metrics import filter_days, filter_event_name
from daybrief.operators.skew import prepare_skew_join_lookup, prefilter_by_keys
from daybrief.sources.inputs import InputTables
from daybrief.sources.settings import current_settings


def subscription_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None
) -> DataFrame:
    """Return one row per report and `problem` that prevents it from being sent, updated or populated.

    A report that appears only in lists or settings gets the single problem 'not_subscribed'.
    """
    inputs = InputTables(spark, data_dir)
    is_unknown_cadence = cadence_days(normalize_cadence(col("cadence"))).isNull()
    flag_rules = {
        "has_keywords": (inputs.read("watch_keywords"), is_filled(col("keyword"))),
        "has_domains": (inputs.read("watch_domains"), is_filled(col("domain"))),
        "has_senders": (inputs.read("allowed_senders"), is_filled(col("address"))),
        "bad_cadence": (current_settings(inputs, out_dir), is_unknown_cadence),
    }
    flag_dfs = (
        df.select("report_id", when(condition, flag).alias("fact"))
        for flag, (df, condition) in flag_rules.items()
    )
    report_flags = (
        reduce(DataFrame.union, flag_dfs)
        .groupBy("report_id")
        .agg(collect_set("fact").alias("facts"))
    )

    events = filter_days(inputs.read("web_events"), REPORT_PERIODS.span(run_date))
    active_sites = prepare_skew_join_lookup(
        filter_event_name(events, PAGE_VIEW, SESSION_START).select("site_id").distinct()
    )
    reports = (
        inputs.read("subscriptions")
        .withColumn("is_subscribed", lit(True))
        .join(active_sites.withColumn("is_active", lit(True)), "site_id", "left")
        .join(report_flags, "report_id", "full")
        .withColumn("facts", coalesce("facts", array()))
    )
    checks = {
        "no_recipients": size(comma_list(col("recipients"))) == 0,
        "no_keywords": ~array_contains("facts", "has_keywords"),
        "no_domains": ~array_contains("facts", "has_domains"),
        "no_senders": ~array_contains("facts", "has_senders"),
        "no_themes": size(non_blank_entries(col("themes"))) == 0,
        "invalid_cadence": array_contains("facts", "bad_cadence"),
        "no_traffic": isnull("is_active"),
    }
    failed_checks = array(
        *(when(condition, problem) for problem, condition in checks.items())
    )
    problems = when(col("is_subscribed"), failed_checks).otherwise(
        lit(["not_subscribed"])
    )
    return reports.select("report_id", explode(problems).alias("problem")).dropna(
        subset="problem"
    )


def sender_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find allowed senders who are denied because their allowlist entry has a display name or extra whitespace.

    Senders are matched against the raw entry. For each `address` that a report lists only in such a
    form, `typed_as` shows one of the raw entries and `n_denied` counts the commands denied as a result.
    """
    inputs = InputTables(spark, data_dir)
    raw_address = col("address")
    locked_out_senders = (
        inputs.read("allowed_senders")
        .withColumn("sender", sender_address(raw_address))
        .filter(is_deliverable(col("sender")))
        .groupBy(*SENDER_KEY)
        .agg(
            F.min(raw_address).alias("typed_as"),
            bool_or(lower(raw_address) == col("sender")).alias("has_working_entry"),
        )
        .filter(~col("has_working_entry"))
    )
    messages = prefilter_by_keys(
        inputs.read_spread("raw_messages"), locked_out_senders, ["report_id"]
    )
    command_counts = (
        parse_replies(messages)
        .groupBy(*SENDER_KEY)
        .agg(count("command").alias("n_denied"))
    )
    return locked_out_senders.join(command_counts, SENDER_KEY, "left").select(
        "report_id",
        col("sender").alias("address"),
        "typed_as",
        zero_fill(col("n_denied")).alias("n_denied"),
    )
