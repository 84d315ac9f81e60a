"""HTML rendering for reports. Every value that comes from data is escaped."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    ceil,
    coalesce,
    format_string,
    greatest,
    lit,
    printf,
    replace,
    transform,
    when,
)

from daybrief.functions.cadence import CADENCE_DAYS
from daybrief.functions.narration import display_label
from daybrief.functions.text import or_empty

# User-facing templates and messages.
NEWS_ITEM_TEMPLATE = "<b>%1$s</b><br>%2$s<br><a href='%3$s'>%3$s</a><br><br>"
NO_NEWS_MESSAGE = "No relevant news articles today."
INCOMPLETE_NEWS_TEMPLATE = (
    "The news is incomplete: %d of %d articles could not be summarised."
)
TRAFFIC_SECTION_TEMPLATE = "<pre>%s</pre><br><b>AI Summary:</b><br>%s"
NO_TRAFFIC_MESSAGE = "No traffic was recorded for this site in the report period."
NARRATIVE_ERROR_TEMPLATE = (
    "<pre>%s</pre><br>The summary of this traffic could not be written: %s"
)
CHART_TEMPLATE = "<h3>Top %s</h3><table>%s</table>"
CHART_BAR_TEMPLATE = "<tr><td>%s</td><td><div style='width:%dpx;height:1em;background:steelblue'></div></td><td>%d</td></tr>"
CHART_WIDTH = 300
REPORT_BODY_TEMPLATE = (
    "<html><body><h2>In the news</h2>%s<h2>Site traffic</h2>%s%s"
    "<p>To change how often this report comes, reply with one of these words alone on the first line: "
    f"{', '.join(cadence.title() for cadence in CADENCE_DAYS)}.</p></body></html>"
)

# The ampersand must come first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def escape_html(text: Column) -> Column:
    """Escape `text` for HTML content and quoted attributes. Null becomes an empty string."""
    escaped = or_empty(text)
    for char, entity in _HTML_ENTITIES.items():
        escaped = replace(escaped, lit(char), lit(entity))
    return escaped


def render_news_item(title: Column, summary: Column, url: Column) -> Column:
    """Render one digest article as a bold title, a summary and a link."""
    return format_string(
        NEWS_ITEM_TEMPLATE, escape_html(title), escape_html(summary), escape_html(url)
    )


def render_traffic_section(tables: Column, narrative: Column, error: Column) -> Column:
    """Render the comparison tables with their narrative, or with an error notice if the narrative is null."""
    template = when(narrative.isNull(), NARRATIVE_ERROR_TEMPLATE).otherwise(
        TRAFFIC_SECTION_TEMPLATE
    )
    return printf(
        template, escape_html(tables), escape_html(coalesce(narrative, error))
    )


def charts_html(charts: Column) -> Column:
    """Render an array of bars as one chart per metric, using plain HTML tables so emails need no images."""

    def render_chart(metric: Column) -> Column:
        bars = F.filter(charts, lambda bar: bar["metric"] == metric)
        max_value = greatest(array_max(bars["value"]), lit(1))

        def render_bar(bar: Column) -> Column:
            width = ceil(bar["value"] * CHART_WIDTH / max_value)
            return format_string(
                CHART_BAR_TEMPLATE, escape_html(display_label(bar)), width, bar["value"]
            )

        return format_string(
            CHART_TEMPLATE, metric, array_join(transform(bars, render_bar), "")
        )

    return array_join(transform(array_distinct(charts["metric"]), render_chart), "")


def render_report(news_html: Column, traffic_html: Column, charts: Column) -> Column:
    """Render the full report: news, traffic section, charts and instructions for changing the cadence."""
    return format_string(
        REPORT_BODY_TEMPLATE, news_html, traffic_html, charts_html(charts)
    )
