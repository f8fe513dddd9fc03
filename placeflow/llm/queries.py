"""Queries that run the LLM operators on the tables in a data directory, with production settings."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_replace, sha2, trim

from placeflow.llm.contamination import find_leaks
from placeflow.llm.exact_duplicates import exact_duplicate_groups
from placeflow.llm.languages import LanguageModel
from placeflow.llm.licenses import scan_licenses
from placeflow.llm.near_duplicates import Resemblance, near_duplicate_groups
from placeflow.llm.packing import split_into_pieces, place_pieces
from placeflow.llm.repeats import remove_repeats
from placeflow.llm.similar_vectors import similar_vector_groups
from placeflow.llm.token_alignment import alignment_profile
from placeflow.llm.token_counts import count_tokens
from placeflow.llm.toxicity import ToxicityModel
from placeflow.llm.warc import describe_records, read_chunks, write_archives
from placeflow.storage.files import literal_path
from placeflow.storage.scratch import new_scratch_path

COUNTING_TOKENIZER_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses declared in each document, with the position and text of each match."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), Resemblance(threshold=0.85)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every occurrence of a benchmark item in a document. Uncontaminated documents produce no rows."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and cluster, using a cosine similarity threshold of 0.95."""
    return similar_vector_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a fifth of the documents are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(f"NOT {held_out}")
    )
    return model.score(docs).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "score",
        "CAST(score >= 0.5 AS int) AS predicted",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str = COUNTING_TOKENIZER_FILE
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the model's context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = LanguageModel.fit(docs.where(f"NOT {held_out}")).identify(docs)
    return predictions.selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str = PACKING_TOKENIZER_FILE
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(docs, tokenizer_file).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return place_pieces(pieces, docs.count())


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC files to ``output_dir`` (default: a scratch directory) and describe the records read back."""
    files = write_archives(
        read_table(spark, data_dir, "pages"), output_dir or new_scratch_path(spark)
    )
    records = describe_records(read_chunks(files))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35+ words and return each document's removed word count and a digest of the rest."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"), min_words=35)
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the one with the largest id in each group as kept."""
    groups = exact_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr("* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256")


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    tokenizer_a_file: str = PACKING_TOKENIZER_FILE,
    tokenizer_b_file: str = COUNTING_TOKENIZER_FILE,
) -> DataFrame:
    """Profile the token alignment of two tokenizers for each document, with a digest of its token groups."""
    profile = alignment_profile(
        read_table(spark, data_dir, "documents"),
        tokenizer_a_file,
        tokenizer_b_file,
        _sha256_digests,
    )
    return profile.selectExpr("* EXCEPT (groups)", "groups AS groups_sha256")


def _sha256_digests(values: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(value).hexdigest() if value else ""
            for value in values.to_pylist()
        ]
    )


def _in_fold(fold: int, of: int) -> str:
    return f"(crc32(CAST(doc_id AS string)) % {of} = {fold})"
