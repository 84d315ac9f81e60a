"""Stub language model for running the inference jobs without network access or API costs."""

import re

from daybrief.functions.prompts import NOT_RELEVANT, SUMMARY_SENTENCES
from daybrief.operators.models import ModelConfig

_ARTICLE_PROMPT_PATTERN = re.compile(
    r"[^\n]*? themes: (?P<themes>.*?)\n.*?Title: (?P<title>.*?)\nContent: (?P<text>.*)",
    re.S,
)
_TABLE_ROW_PATTERN = re.compile(
    r"^(?P<label>.*) (?P<now>\d+) (?P<prev>\d+) -?\d+\.\d$", re.M
)


def _complete(prompts: list[str], max_tokens: int) -> list[str]:
    """Build an answer from each prompt's text, truncated to `max_tokens` words."""
    answers = []
    for prompt in prompts:
        article_match = _ARTICLE_PROMPT_PATTERN.match(prompt)
        answer = (
            _summarize_article(**article_match.groupdict())
            if article_match
            else _summarize_tables(prompt)
        )
        answers.append(" ".join(answer.split()[:max_tokens]))
    return answers


def _summarize_article(themes: str, title: str, text: str) -> str:
    article = f"{title}\n{text}".lower()
    if not any(
        theme and theme.strip() in article for theme in themes.lower().split("; ")
    ):
        return NOT_RELEVANT
    return " ".join(
        re.split(r"(?<=[.!?])\s+", text.strip() or title)[:SUMMARY_SENTENCES]
    )


def _summarize_tables(tables: str) -> str:
    rows = sorted(
        _TABLE_ROW_PATTERN.finditer(tables),
        key=lambda row: -abs(int(row["now"]) - int(row["prev"])),
    )
    return " ".join(
        f"{row['label']} went from {row['prev']} to {row['now']}." for row in rows[:3]
    )


DRY_RUN_MODEL = ModelConfig(_complete, name="dry_run", batch_size=1000)
