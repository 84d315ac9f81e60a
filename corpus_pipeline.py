"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage and the input directory. All stages
except the last return document rows and pass any extra columns through. Every stage returns an empty
DataFrame for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybrief.llm.cli import main
from daybrief.llm.documents import read_table, materialize
from daybrief.llm.language import filter_language
from daybrief.llm.quality import filter_quality
from daybrief.llm.queries import pack_with_checksums, train_corpus_language_model
from daybrief.llm.repeats import remove_repeats
from daybrief.llm.simhash import drop_near_duplicates
from daybrief.llm.spans import only_texts


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the corpus languages.

    The language model is trained on the `lang` column. Rows with a null `lang` are classified like any
    other. If there is no usable training data, every text that contains a letter is kept.
    """
    return filter_language(docs, train_corpus_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or extreme outliers for their language and source."""
    return filter_quality(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate SimHash clusters linked by Hamming distance <= 3, keeping the lowest id (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 100 or more bytes that duplicate earlier text and update `n_chars`. No rows are dropped."""
    return only_texts(remove_repeats, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, one row per document segment. Null text is treated as empty."""
    return pack_with_checksums(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediates as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    main({"pipeline": run})
