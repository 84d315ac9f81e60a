"""Deduplicate repeated passages using a sliding window of sentences."""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from xxhash import xxh3_128_digest

from daybrief.llm.arrays import Batches, chunks, map_batches, mix_hashes, concat_ranges
from daybrief.llm.documents import (
    DOCUMENT_KEY,
    doc_id_from_key,
    document_key,
    alias_columns,
    materialize,
    materialize_without_broadcast,
    text_bytes,
)
from daybrief.llm.spans import remove_spans

# A sentence terminator and its trailing whitespace: terminal punctuation followed by optional closing
# quotes or brackets and then whitespace; full-width terminal punctuation; or a newline.
_SENTENCE_END = re.compile(
    r"""(\.["')\]]*\s+|!["')\]]*\s+|\?["')\]]*\s+|。\s*|！\s*|？\s*|\n\s*)""".encode()
)
_SCHEMA = "high long, low long, doc long, version long, start int, end int"
_CHUNK_BYTES = 2 << 20
_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])
# Excerpts are selected by their first eight bytes, and this many words are always at least that long.
_MIN_EXCERPT_WORDS = 5


class SpanRule(NamedTuple):
    """Parameters that determine which runs of sentences are compared.

    Every run of `sentences` sentences is compared. To avoid chance matches between short sentences, a
    run is first extended to `min_words` words: forwards, or backwards at the end of the text. To catch
    passages of one or two long sentences, a shorter run is also compared if it has at least
    `long_words` words.

    Transcripts and other run-on text have too few sentence boundaries for this. Wherever `passage_words`
    words contain no complete run, an excerpt of half that length is used instead. Excerpt selection is
    content-defined, so every repeated passage of that length shares a span with its first occurrence.
    """

    sentences: int = 3
    min_words: int = 16
    long_words: int = 20
    passage_words: int = 51

    @property
    def excerpt_words(self) -> int:
        """The excerpt length: half a passage, so that the excerpts of a longer passage leave no gaps."""
        return (self.passage_words + 1) // 2


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every sentence within a span that occurs earlier, in the same or another document.

    Duplicates are detected on the original input. A sentence is removed with its trailing whitespace,
    while an excerpt removes only its own words. All rows are kept, with the columns added by
    `remove_spans`. Null, empty and short texts are unchanged, long texts are never truncated, and
    repeated input rows do not count as duplicates of each other.
    """
    return remove_spans(docs, _find_duplicate_spans(docs, rule))


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return the byte range (doc_id, start, end) of each duplicate span and its first occurrence (first_doc_id, first_start)."""
    duplicates = _find_duplicate_spans(docs, rule).distinct()
    first_occurrence_cols = doc_id_from_key(col("first.doc")).alias(
        "first_doc_id"
    ), col("first.start").alias("first_start")
    return duplicates.select(
        doc_id_from_key(col("doc")).alias("doc_id"),
        "start",
        "end",
        *first_occurrence_cols,
    )


def _find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Join each duplicate span to the first with the same hash. Partial aggregation reduces a frequent span to one row per task."""
    if min(rule) < 1 or rule.excerpt_words < _MIN_EXCERPT_WORDS:
        raise ValueError(
            f"a run needs at least one sentence and one word, and an excerpt {_MIN_EXCERPT_WORDS} words"
        )
    texts = docs.select(*alias_columns(document_key()), text_bytes().alias("data"))
    spans = materialize(map_batches(texts, partial(_hash_spans, rule=rule), _SCHEMA))
    location = struct(*DOCUMENT_KEY, "start")
    hash_counts = spans.groupBy("high", "low").agg(
        F.min(location).alias("first"), count("*").alias("occurrences")
    )
    duplicate_hashes = materialize_without_broadcast(
        hash_counts.filter("occurrences > 1").drop("occurrences")
    )
    return spans.join(duplicate_hashes, ["high", "low"]).filter(
        location != col("first")
    )


def _hash_spans(batches: Batches, rule: SpanRule) -> Batches:
    """Compute a 128-bit hash of each span's words after normalizing ASCII case and whitespace."""
    for chunk in chunks(batches, _CHUNK_BYTES, "data"):
        texts = [_split_sentences(text) for text in chunk["data"].to_pylist()]
        sentences = [sentence for text in texts for sentence in text]
        normalized = [b" ".join(sentence.lower().split()) for sentence in sentences]
        text_bounds = _sizes_to_bounds(map(len, texts))
        word_bounds = _sizes_to_bounds(
            sentence.count(b" ") + 1 for sentence in normalized
        )
        enclosing_text_bounds = (
            np.repeat(bounds, np.diff(text_bounds))
            for bounds in (text_bounds[:-1], text_bounds[1:])
        )

        # From here on, spans and texts are ranges of word indices within the chunk.
        span_starts, span_ends = (
            word_bounds[bounds]
            for bounds in _sentence_run_bounds(
                word_bounds, *enclosing_text_bounds, rule
            )
        )
        words, text_word_bounds = (
            b" ".join([*normalized, b""]),
            word_bounds[text_bounds],
        )
        offsets = np.append(
            0, np.flatnonzero(np.frombuffer(words, np.uint8) == ord(" ")) + 1
        )
        excerpt_starts = _select_excerpts(
            words,
            offsets,
            _find_uncovered_passages(text_word_bounds, span_starts, span_ends, rule),
            rule,
        )
        span_starts, span_ends = np.append(span_starts, excerpt_starts), np.append(
            span_ends, excerpt_starts + rule.excerpt_words
        )

        span_texts = (
            words[start:end]
            for start, end in zip(
                offsets[span_starts].tolist(), offsets[span_ends].tolist()
            )
        )
        hash_halves = np.frombuffer(b"".join(map(xxh3_128_digest, span_texts)), "<i8")
        raw_offsets, row_indices = (
            _word_offsets(sentences, word_bounds),
            np.searchsorted(text_word_bounds, span_starts, "right") - 1,
        )
        text_offsets = raw_offsets[text_word_bounds[row_indices]]
        yield pa.record_batch(
            {
                "high": hash_halves[0::2],
                "low": hash_halves[1::2],
                **{name: chunk[name].take(row_indices) for name in DOCUMENT_KEY},
                "start": (raw_offsets[span_starts] - text_offsets).astype(np.int32),
                "end": (raw_offsets[span_ends] - text_offsets).astype(np.int32),
            }
        )


def _split_sentences(text: bytes) -> list[bytes]:
    """Split `text` into sentences of at least one word that concatenate back to it. Blank text has no sentences."""
    body = text.lstrip()
    parts = [*_SENTENCE_END.split(body), b""]
    parts[0] = text[: len(text) - len(body)] + parts[0]
    return (
        list(filter(None, map(bytes.__add__, parts[0::2], parts[1::2]))) if body else []
    )


def _sentence_run_bounds(
    word_bounds: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
    rule: SpanRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the runs defined by `rule`. The text of sentence i spans sentences `text_starts[i]` to `text_ends[i]`."""
    start = np.arange(len(text_starts))
    end = np.maximum(
        start + rule.sentences,
        np.searchsorted(word_bounds, word_bounds[start] + rule.min_words),
    )
    in_bounds = end <= text_ends
    runs = [(start[in_bounds], end[in_bounds])]

    trailing_starts = np.flatnonzero((start + rule.sentences == text_ends) & ~in_bounds)
    extended_starts = (
        np.searchsorted(
            word_bounds,
            word_bounds[text_ends[trailing_starts]] - rule.min_words,
            "right",
        )
        - 1
    )
    in_bounds = extended_starts >= text_starts[trailing_starts]
    runs.append((extended_starts[in_bounds], text_ends[trailing_starts][in_bounds]))

    for num_sentences in range(1, rule.sentences):
        short_starts = start[start + num_sentences <= text_ends]
        short_starts = short_starts[
            word_bounds[short_starts + num_sentences] - word_bounds[short_starts]
            >= rule.long_words
        ]
        runs.append((short_starts, short_starts + num_sentences))
    starts, ends = zip(*runs)
    return np.concatenate(starts), np.concatenate(ends)


def _find_uncovered_passages(
    text_word_bounds: np.ndarray,
    run_starts: np.ndarray,
    run_ends: np.ndarray,
    rule: SpanRule,
) -> np.ndarray:
    """Return the starting word index of each passage that contains no complete run.

    A run that touches the edge of a passage does not count, as another text may have no sentence boundary there.
    """
    earliest_end = np.full(text_word_bounds[-1] + 1, text_word_bounds[-1])
    np.minimum.at(earliest_end, run_starts, run_ends)
    earliest_end = np.minimum.accumulate(earliest_end[::-1])[::-1]
    passage_starts = concat_ranges(
        text_word_bounds[:-1],
        np.maximum(np.diff(text_word_bounds) - rule.passage_words + 1, 0),
    )
    return passage_starts[
        earliest_end[passage_starts + 1] >= passage_starts + rule.passage_words
    ]


def _select_excerpts(
    words: bytes, offsets: np.ndarray, passage_starts: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the starting word indices of the excerpts: in each passage, the leftmost with the minimum prefix hash (winnowing)."""
    if not passage_starts.size:
        return passage_starts
    prefixes = np.ndarray(len(words) + 1, "<u8", words + bytes(8), strides=1)[offsets]
    sort_keys = mix_hashes(prefixes) >> 32 << 32 | np.arange(
        len(offsets), dtype=np.uint64
    )
    minimizers = sliding_window_view(
        sort_keys, rule.passage_words - rule.excerpt_words + 1
    ).min(axis=1)
    return np.unique(minimizers[passage_starts].astype(np.uint32)).astype(np.int64)


def _word_offsets(sentences: list[bytes], word_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries in the concatenated `sentences`. Whitespace belongs to the preceding word, if any."""
    byte_bounds = _sizes_to_bounds(map(len, sentences))
    is_space = _IS_SPACE[np.frombuffer(b"".join(sentences), np.uint8)]
    follows_break = np.append(True, is_space)
    follows_break[byte_bounds] = True
    offsets = np.flatnonzero(follows_break & np.append(~is_space, True))
    offsets[word_bounds] = byte_bounds
    return offsets


def _sizes_to_bounds(sizes: Iterator[int]) -> np.ndarray:
    return np.append(0, np.cumsum(np.fromiter(sizes, np.int64)))
