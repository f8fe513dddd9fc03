"""Count tokens map-side with a two-tier lookup and no shuffle.

The first tier is a compact broadcast hash table of token counts for frequent pre-tokens. Misses are
encoded through the worker's cache. The table is only an optimization: counts always match the
tokenizer's output, regardless of which pre-tokens it contains.

Frequent pre-tokens are identified from all documents. Each task builds a bounded Misra-Gries summary,
and the materialized summaries are merged by tree reduction (Agarwal et al., 2012), also without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from placeflow.llm.batches import (
    Batches,
    lengths_to_offsets,
    split_batches,
    select_doc_texts,
)
from placeflow.llm.pre_token_table import MAX_KEY_BYTES, insert, look_up, create_table
from placeflow.llm.tokenization import ID_BYTES, SharedTokenizer
from placeflow.storage.scratch import materialize_and_count, scratch_scope

TABLE_ENTRIES = 100_000
SUMMARIES_PER_MERGE = 16

_FREQUENCY_SCHEMA = pa.schema({"pre_token": pa.binary(), "uses": pa.int64()})


def count_tokens(
    docs: DataFrame, tokenizer_file: str, frequent_pre_tokens: pa.Array | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row, without adding special tokens.

    Null and empty texts count as zero, and long texts are not truncated. Null and duplicate ids are preserved.
    To skip a scan, pass an earlier result of ``find_frequent_pre_tokens`` as ``frequent_pre_tokens``.
    Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    texts = select_doc_texts(docs)
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_file)
    frequent_pre_tokens = (
        _find_frequent_pre_tokens(texts, tokenizer)
        if frequent_pre_tokens is None
        else frequent_pre_tokens
    )
    table = create_table(2 * len(frequent_pre_tokens) + 1)
    insert(
        table,
        frequent_pre_tokens,
        _count_tokens_per_pre_token(tokenizer, frequent_pre_tokens),
    )
    count_batch_tokens = partial(
        _count_batch_tokens, tokenizer, docs.sparkSession.sparkContext.broadcast(table)
    )
    return texts.mapInArrow(
        count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def find_frequent_pre_tokens(docs: DataFrame, tokenizer_file: str) -> pa.Array:
    """Return up to ``TABLE_ENTRIES`` frequent short pre-tokens.

    Any whose relative frequency exceeds ``1 / TABLE_ENTRIES`` are guaranteed to be included.
    """
    return _find_frequent_pre_tokens(
        select_doc_texts(docs), SharedTokenizer.load(docs.sparkSession, tokenizer_file)
    )


def _count_tokens_per_pre_token(
    tokenizer: SharedTokenizer, pre_tokens: pa.Array
) -> np.ndarray:
    return (
        pc.binary_length(tokenizer.encoder().encode(pre_tokens)).to_numpy() // ID_BYTES
    )


def _find_frequent_pre_tokens(texts: DataFrame, tokenizer: SharedTokenizer) -> pa.Array:
    summaries = texts.select("text").mapInArrow(
        partial(_count_pre_tokens, tokenizer), from_arrow_schema(_FREQUENCY_SCHEMA)
    )
    num_partitions = None
    with scratch_scope(texts.sparkSession):
        while num_partitions != 1:
            materialized, row_count = materialize_and_count(summaries)
            num_partitions = row_count // (SUMMARIES_PER_MERGE * TABLE_ENTRIES) + 1
            summaries = materialized.coalesce(num_partitions).mapInArrow(
                _merge_frequency_summaries, materialized.schema
            )
        return summaries.toArrow()["pre_token"].combine_chunks()


def _count_pre_tokens(tokenizer: SharedTokenizer, batches: Batches) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        pre_tokens, _ = tokenizer.encoder().cut(batch["text"])
        counts = pa.record_batch(
            [pre_tokens.dictionary, np.bincount(pre_tokens.indices.to_numpy())],
            schema=_FREQUENCY_SCHEMA,
        )
        return counts.filter(
            pc.less_equal(pc.binary_length(pre_tokens.dictionary), MAX_KEY_BYTES)
        )

    return _merge_frequency_summaries(map(count_batch, split_batches(batches)))


def _merge_frequency_summaries(tallies: Batches) -> Batches:
    buffer = []
    for summary in tallies:
        buffer.append(summary)
        if sum(map(len, buffer)) > 4 * TABLE_ENTRIES:
            buffer = _keep_heavy_hitters(buffer)
    yield from _keep_heavy_hitters(buffer)


def _keep_heavy_hitters(tallies: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Sum counts per pre-token, then decrement them all equally so at most ``TABLE_ENTRIES`` remain positive."""
    grouped = pa.Table.from_batches(tallies, _FREQUENCY_SCHEMA).group_by(
        "pre_token", use_threads=False
    )
    totals = grouped.aggregate([("uses", "sum")])
    counts = totals["uses_sum"].to_numpy()
    if len(counts) > TABLE_ENTRIES:
        counts = counts - np.partition(counts, -TABLE_ENTRIES - 1)[-TABLE_ENTRIES - 1]
    return (
        pa.table([totals["pre_token"], counts], schema=_FREQUENCY_SCHEMA)
        .filter(counts > 0)
        .to_batches()
    )


def _count_batch_tokens(
    tokenizer: SharedTokenizer, table: Broadcast, batches: Batches
) -> Batches:
    for batch in split_batches(batches):
        pre_tokens, doc_offsets = tokenizer.encoder().cut(batch["text"])
        counts = look_up(table.value, pre_tokens.dictionary)
        is_miss = counts < 0
        counts[is_miss] = _count_tokens_per_pre_token(
            tokenizer, pre_tokens.dictionary.filter(is_miss)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"])
                .fill_null(0)
                .cast(pa.int64()),
                "n_tokens": np.diff(
                    lengths_to_offsets(counts[pre_tokens.indices.to_numpy()])[
                        doc_offsets
                    ]
                ),
            }
        )
