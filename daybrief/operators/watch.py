"""Match articles against the watch lists of all reports at once.

The lists grow with the number of reports, so they are joined rather than compiled into one regex
or tested against each article in turn. Every step is an equi-join on a token, domain or report.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    explode_outer,
    length,
    lit,
    when,
)

from daybrief.functions.phrases import (
    has_word,
    contains_phrase,
    build_search_text,
    tokens,
)
from daybrief.functions.text import normalize_text, is_filled
from daybrief.functions.urls import enclosing_domains, url_host
from daybrief.operators.skew import (
    prepare_skew_join_lookup,
    fan_out,
    prefilter_by_keys,
    top_k,
)
from daybrief.storage.scratch import materialize

SEARCHED_FIELDS = ("title", "description", "content")

_TERM_KEYS = ["is_keyword", "term"]

Transform = Callable[[DataFrame], DataFrame]


def normalize_list_entries(entries: DataFrame, column: str) -> DataFrame:
    """Normalize a user-entered list to distinct (report_id, `column`) rows: trimmed, lower-cased and non-blank."""
    return (
        _normalize_terms(entries, column)
        .select("report_id", col("term").alias(column))
        .distinct()
    )


def join_allowed_domains(rows: DataFrame, domains: DataFrame) -> DataFrame:
    """Join each row to every entry of `domains` whose `domain` is the row's `host` or a parent domain of it."""
    return rows.withColumn("domain", explode(enclosing_domains(col("host")))).join(
        domains, "domain"
    )


def count_articles_per_host(articles: DataFrame) -> DataFrame:
    """Return (host, n_articles) for every non-null host in `articles`."""
    counts = articles.groupBy(url_host(col("url")).alias("host")).agg(
        count("*").alias("n_articles")
    )
    return counts.dropna(subset="host")


class WatchIndex:
    """An inverted index of the watch lists, used to look up the reports that an article matches.

    Building it materializes two narrow tables: the terms each report follows, and the distinct terms
    with their follower counts and, for keywords, the anchor token they are indexed by.
    """

    def __init__(
        self,
        keywords: DataFrame,
        domains: DataFrame | None = None,
        reports: DataFrame | None = None,
    ) -> None:
        """Index the watch lists of `reports`, or all watch lists if `reports` is None."""
        entries = _normalize_terms(keywords, "keyword")
        if domains is not None:
            entries = entries.union(_normalize_terms(domains, "domain"))
        entries = entries.distinct()
        if reports is not None:
            entries = entries.join(reports, "report_id", "left_semi")
        self._follows = materialize(entries)
        self._terms = materialize(
            _with_anchor_token(
                self._follows.groupBy(*_TERM_KEYS).agg(count("*").alias("followers"))
            )
        )

    @property
    def keywords(self) -> DataFrame:
        """The distinct (report_id, keyword) entries, trimmed and lower-cased."""
        return self._follows.filter("is_keyword").select(
            "report_id", col("term").alias("keyword")
        )

    @property
    def domains(self) -> DataFrame:
        """The distinct (report_id, domain) entries, trimmed and lower-cased."""
        return self._follows.filter("not is_keyword").select(
            "report_id", col("term").alias("domain")
        )

    def match_keywords(self, articles: DataFrame) -> DataFrame:
        """Return one row per article, matching `keyword` and `report_id` that follows the keyword."""
        matches = materialize(
            self._find_keywords(
                articles.select("article_id", *SEARCHED_FIELDS), materialize
            )
        )
        return fan_out(
            matches.drop("keyword_followers"),
            self.keywords,
            ["keyword"],
            "article_id",
            "report_id",
        )

    def hits(
        self,
        articles: DataFrame,
        prune: Transform | None = None,
        keep: Transform = materialize,
        sift: Transform | None = None,
    ) -> DataFrame:
        """Return one row per article, `report_id`, and matching `keyword` and `domain` of that report.

        Article columns are preserved, except for the searched fields. For each keyword and domain pair,
        the term with fewer followers is the join key that generates candidate reports, and the other is
        verified with a semi-join. This keeps a widely followed phrase or outlet from exploding the join.

        `prune` optionally reduces the (article, keyword, domain) rows before they are joined to reports.
        `sift` optionally filters candidate (article, report) pairs before they are shuffled for verification.
        `keep` persists the narrow intermediate tables that are read more than once.
        """
        domains = self._terms.filter("not is_keyword").select(
            col("term").alias("domain"), "followers"
        )
        articles_with_host = articles.withColumn("host", url_host(col("url")))
        # Apply the cheap domain filter first to avoid tokenizing articles from outlets that no report follows.
        prefiltered_df = prefilter_by_keys(
            articles_with_host.withColumn(
                "domain", explode(enclosing_domains(col("host")))
            ),
            domains,
            ["domain"],
        )
        matches = self._find_keywords(prefiltered_df, keep)
        term = when(col("is_keyword"), col("keyword")).otherwise(col("domain"))
        keyed_matches = keep(
            (prune(matches) if prune else matches)
            .join(domains, "domain")
            .withColumn("is_keyword", col("keyword_followers") <= col("followers"))
            .withColumn("term", term)
            .drop("keyword_followers", "followers")
        )
        candidates = fan_out(
            keyed_matches, self._follows, _TERM_KEYS, "article_id", "report_id"
        )
        return (
            (sift(candidates) if sift else candidates)
            .withColumn("is_keyword", ~col("is_keyword"))
            .withColumn("term", term)
            .join(self._follows, ["report_id", *_TERM_KEYS], "left_semi")
            .drop(*_TERM_KEYS)
        )

    def _find_keywords(self, articles: DataFrame, keep: Transform) -> DataFrame:
        """Return each row of `articles` once per distinct `keyword` it contains, without the searched fields.

        Candidates are found by joining on tokens, without shuffling the text. Single-word keywords need no further
        check. Phrases are verified against the full text, which is shuffled only if it has a phrase candidate.
        """
        keywords = self._terms.filter("is_keyword").select(
            "anchor",
            "is_one_word",
            col("term").alias("keyword"),
            col("followers").alias("keyword_followers"),
        )
        search_text = build_search_text(*SEARCHED_FIELDS)
        article_tokens = articles.withColumn(
            "anchor", explode(tokens(search_text))
        ).drop(*SEARCHED_FIELDS)
        candidates = keep(
            prefilter_by_keys(article_tokens, keywords, ["anchor"])
            .join(keywords, "anchor")
            .drop("anchor")
        )

        phrase_candidates = candidates.filter("not is_one_word")
        # If domains were exploded, an article has one row per domain, so the join key must include it.
        join_keys = [
            name for name in ("article_id", "domain") if name in articles.columns
        ]
        texts = prefilter_by_keys(articles, phrase_candidates, join_keys).select(
            *join_keys, search_text.alias("searchable")
        )
        phrase_matches = phrase_candidates.join(texts, join_keys).filter(
            contains_phrase(col("keyword"), col("searchable"))
        )
        return (
            candidates.filter("is_one_word")
            .unionByName(phrase_matches.drop("searchable"))
            .drop("is_one_word")
        )


def _normalize_terms(entries: DataFrame, column: str) -> DataFrame:
    raw_term = col(column)
    is_keyword = lit(column == "keyword").alias("is_keyword")
    return entries.filter(is_filled(raw_term)).select(
        "report_id", is_keyword, normalize_text(raw_term).alias("term")
    )


def _with_anchor_token(terms: DataFrame) -> DataFrame:
    """Add each keyword's `anchor`: its word shared by the fewest other keywords, or a symbol if it has no words.

    If indexed by its first word, 'st. ives' would be a candidate for every article containing 'st.'.
    """
    token = col("token")
    term_tokens = terms.withColumn(
        "token", explode_outer(when(col("is_keyword"), tokens(col("term"))))
    )
    shared_token_counts = (
        term_tokens.dropna(subset="token")
        .groupBy(token)
        .count()
        .filter(col("count") > 1)
    )
    anchor_order = [
        has_word(token).desc(),
        asc_nulls_first("count"),
        length(token).desc(),
        token,
    ]
    anchors = top_k(
        term_tokens.join(
            prepare_skew_join_lookup(shared_token_counts), "token", "left"
        ),
        _TERM_KEYS,
        anchor_order,
        1,
    )
    is_one_word = (token == col("term")) & has_word(token)
    return anchors.select(
        *terms.columns, token.alias("anchor"), is_one_word.alias("is_one_word")
    )
