"""LLM prompt construction and response parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, format_string, lower

from daybrief.functions.text import is_filled, or_empty

# The model's response for an irrelevant article, and length limits for its other responses.
NOT_RELEVANT = "Not relevant."
SUMMARY_SENTENCES = 2
SUMMARY_MAX_TOKENS = 100
NARRATIVE_MAX_TOKENS = 180

ARTICLE_TEMPLATE = "Title: %s\nContent: %s\n"
ARTICLE_PROMPT = (
    "A reader follows these themes: %s\n"
    f"If the article below is relevant to one of them, summarise it in {SUMMARY_SENTENCES} sentences. "
    f"Otherwise answer '{NOT_RELEVANT}'\n%s"
)
TREND_PROMPT = (
    "%s\n\nThe tables above compare a web site's traffic in two periods. "
    "Summarise its spikes, trends and drops in under five sentences."
)


def build_prompt(template: str, *values: Column) -> Column:
    """Fill each %s in `template`. Nulls render as empty strings rather than as 'null'."""
    return format_string(template, *map(or_empty, values))


def format_article(title: Column, text: Column) -> Column:
    """Format an article as model input, without truncation or escaping."""
    return build_prompt(ARTICLE_TEMPLATE, title, text)


def build_article_prompt(themes: Column, title: Column, text: Column) -> Column:
    """Build the prompt that checks an article's relevance to a report's themes and summarizes it."""
    return build_prompt(
        ARTICLE_PROMPT,
        array_join(F.filter(themes, is_filled), "; "),
        format_article(title, text),
    )


def build_trend_prompt(tables: Column) -> Column:
    """Build the prompt that summarizes a site's comparison tables."""
    return build_prompt(TREND_PROMPT, tables)


def is_relevant(summary: Column, strict: bool = False) -> Column:
    """Check whether a trimmed response is a summary rather than the 'not relevant' rejection, ignoring case.

    `strict` mode only recognizes the rejection without its trailing period, so it treats the exact
    response that the prompt asks for as relevant. It exists to measure how often that happens.
    """
    rejections = ["not relevant"] if strict else ["not relevant", "not relevant."]
    return ~lower(summary).isin(rejections)
