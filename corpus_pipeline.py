"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, regardless of their names, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from placeflow.llm.contamination import (
    MIN_PARTIAL_MATCH_WORDS,
    MatchTolerance,
    remove_contaminated_docs,
)
from placeflow.llm.languages import LanguageModel
from placeflow.llm.near_duplicates import remove_near_duplicates
from placeflow.llm.packing import pack_documents
from placeflow.llm.queries import PACKING_TOKENIZER_FILE, read_table
from placeflow.llm.repeats import without_repeats
from placeflow.storage.scratch import keeps_only_result


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes a row from training;
    if no row is labelled, all texts with a letter are kept. IDs are ignored, and duplicate rows are kept or
    dropped together. Long texts are not truncated, other columns pass through, and empty input gives empty output.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% similarity of five-word shingles and keep the lowest ID in each cluster.

    Null or blank texts and rows with a null ID are kept. Duplicate rows are reduced to one.
    Long texts are not truncated, other columns pass through, and empty input gives empty output.
    """
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of 35 or more words, and drop documents that lose every word.

    Null or short texts and rows with a null ID are unchanged; duplicate rows count as duplicated passages.
    If the ``n_chars`` column exists, it is recomputed for modified texts.
    Long texts are not truncated, other columns pass through, and empty input gives empty output.
    """
    return without_repeats(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or 17 consecutive words of one.

    Partial matching catches fragments left behind by substring deduplication.
    Null and empty texts are kept, IDs are ignored, and duplicate rows are kept or dropped together.
    Long texts are not truncated, other columns pass through, and empty input gives empty output.
    """
    return remove_contaminated_docs(
        docs,
        read_table(spark, sf_dir, "benchmark"),
        MatchTolerance(part_words=MIN_PARTIAL_MATCH_WORDS),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a 1,024-token sequence.

    A null or empty text yields only the separator token. Every row is packed, even with a null or duplicate ID.
    Long texts are split into multiple chunks, other columns are ignored, and empty input gives empty output.
    """
    return pack_documents(docs, PACKING_TOKENIZER_FILE)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is written to the checkpoint directory and read back. It is deleted once the next
    stage's output is complete, so the directory never holds more than two of them.
    """

    @keeps_only_result
    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        *upstream_stages, (_, stage) = stages
        return stage(
            spark,
            apply_stages(docs, upstream_stages) if upstream_stages else docs,
            sf_dir,
        )

    return apply_stages(read_table(spark, sf_dir, "documents"), STAGES)
