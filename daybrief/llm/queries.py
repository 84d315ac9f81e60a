"""Queries that run each operator with default settings over the full `documents` table in a data directory.

Results contain digests instead of long values, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_join, col, crc32, length, lit, sha2

from daybrief.llm import bpe
from daybrief.llm.documents import read_table, text_bytes
from daybrief.llm.language import LanguageModel, identify_language, train_language_model
from daybrief.llm.minhash import to_hex
from daybrief.llm.packing import pack_documents
from daybrief.llm.prefix_bpe import Vocabulary
from daybrief.llm.quality import evaluate_quality
from daybrief.llm.repeats import remove_repeats
from daybrief.llm.sentence_spans import remove_repeated_sentences
from daybrief.llm.simhash import find_near_duplicate_groups
from daybrief.llm.toxicity import score_toxicity, train_toxicity_model

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its group's thresholds."""
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers")
    )


def sentence_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen sentence spans removed, plus removal counts."""
    deduplicated = remove_repeated_sentences(_read_texts_with_size(spark, data_dir))
    return deduplicated.select("doc_id", "n_bytes", *_removal_counts(), "text")


def repeat_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by a previously seen 100-byte substring, and hash the remaining bytes."""
    deduplicated = remove_repeats(_read_texts_with_size(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        *_removal_counts(),
        sha2("kept_bytes", 256).alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    texts = docs.select("doc_id", _in_language_holdout().alias("held_out"), "text")
    return identify_language(texts, train_corpus_language_model(docs)).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex(col("fingerprint")))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and their decoded output."""
    vocabulary = Vocabulary.read(_tokenizer_path(tokenizer_dir, RANK_FILE))
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    return bpe.decode(encoded.drop("text"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the `labels` table, holding out a quarter of the documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(4, 2).alias("held_out"), "text"
    )
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(4, 2))
    return score_toxicity(docs, train_toxicity_model(docs, labels)).drop("text")


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return pack_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def train_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on the language labels of the two thirds of `docs` that are not held out."""
    return train_language_model(docs.filter(~_in_language_holdout()))


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` with the default sequence length and tokenizer, adding an `ids_crc32` checksum of the token ids."""
    pieces = pack_documents(docs, _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a document's id hashes to `fold`. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _in_language_holdout() -> Column:
    return _in_fold(3, 1)


def _read_texts_with_size(spark: SparkSession, data_dir: str) -> DataFrame:
    size = length(text_bytes()).cast("long")
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", size.alias("n_bytes")
    )


def _removal_counts() -> list[Column]:
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return [
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]
