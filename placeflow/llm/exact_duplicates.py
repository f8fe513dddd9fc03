"""Exact document deduplication using counting quotient filters.

Each task counts its text fingerprints in one filter per *shard* of the fingerprint range. The filters
for a shard merge losslessly, so they identify exactly which fingerprints are duplicated. Only texts
with a duplicate fingerprint are compared byte for byte; the rest are filtered out during the scan.
Duplicates are aggregated map-side, so each task shuffles a heavily duplicated text only once.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from placeflow.llm.batches import Batches, find_run_starts, use_small_batches
from placeflow.llm.neighbourhoods import join_skewed_groups
from placeflow.llm.quotient_filter import QuotientFilter
from placeflow.relational.joins import repartition_for_fanout
from placeflow.relational.keyed import aggregate
from placeflow.relational.membership import bloom_filter, anti_join
from placeflow.session import get_shuffle_partitions
from placeflow.storage.scratch import (
    keeps_only_result,
    materialize,
    materialize_and_count,
)

FINGERPRINT_BITS = 56
# Approximate limit on the fingerprints a task buffers while building or merging filters.
MAX_FILTER_ENTRIES = 1 << 20
FILTERS_PER_BATCH = 1024

_FILTER_SCHEMA = pa.schema(
    {"shard": pa.int64(), "quotient_bits": pa.int32(), "remainder_bits": pa.int32()}
    | dict.fromkeys(["occupied", "run_ends", "is_digit", "slots"], pa.binary())
)
_DIGEST_EXPR = "unhex(sha2(content, 256)) AS digest"


@keeps_only_result
def exact_duplicate_groups(
    docs: DataFrame, normalised: str = "text", fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest`` for each input row.

    Documents are duplicates if the SQL expression ``normalised`` evaluates to the same bytes, and the one
    with the largest id is kept. Lowering ``fingerprint_bits`` only increases the number of texts compared.

    Null text is treated as empty, and texts are never truncated. Each repeated row counts towards the
    group size, and all rows tied for the largest id are kept. A row with a null id is kept only if every
    id in its group is null.
    Extra columns are ignored regardless of name. Empty input gives an empty result.
    """
    if not 0 < fingerprint_bits < 64:
        raise ValueError("A fingerprint has 1 to 63 bits.")
    contents = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", f"{_content_expr(normalised)} AS content"
    ).selectExpr(
        "*",
        f"shiftrightunsigned(xxhash64(content), {64 - fingerprint_bits}) AS fingerprint",
    )
    doc_hashes, row_count = materialize_and_count(
        contents.selectExpr("doc_id", "fingerprint", _DIGEST_EXPR)
    )
    duplicate_fingerprints = materialize(
        find_duplicate_fingerprints(doc_hashes, row_count, fingerprint_bits)
    )

    candidates = bloom_filter(contents, duplicate_fingerprints, ["fingerprint"])
    verified = aggregate(
        candidates, ["content"], "max(doc_id) AS keep_id", "count(*) AS size"
    ).where("size > 1")
    # Groups were formed by exact content. Use the digest as the join key to avoid shuffling the text again.
    groups = materialize(
        verified.selectExpr(_DIGEST_EXPR, "keep_id", "size", "size AS group_size")
    )
    return join_skewed_groups(
        doc_hashes.drop("fingerprint"), groups, "digest", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id, doc_id) <=> doc_id AS kept",
        "digest",
    )


def remove_exact_duplicates(docs: DataFrame, normalised: str = "text") -> DataFrame:
    """Return the rows kept by ``exact_duplicate_groups``, preserving all columns regardless of name."""
    format_join_key = (
        "concat(binary(coalesce(string(CAST(doc_id AS bigint)), '')), {}) AS key".format
    )
    duplicate_keys = (
        exact_duplicate_groups(docs, normalised)
        .where("NOT kept")
        .selectExpr(format_join_key("digest"))
        .distinct()
    )
    keyed_docs = docs.selectExpr(
        format_join_key(f"unhex(sha2({_content_expr(normalised)}, 256))"),
        "struct(*) AS document",
    )
    return anti_join(keyed_docs, materialize(duplicate_keys), ["key"]).select(
        "document.*"
    )


def find_duplicate_fingerprints(
    df: DataFrame, row_count: int, fingerprint_bits: int
) -> DataFrame:
    """Return each duplicated ``fingerprint`` with its row count as ``size``. Only the filters are shuffled."""
    use_small_batches(df.sparkSession)
    num_shards = max(
        row_count // MAX_FILTER_ENTRIES, 2 * get_shuffle_partitions(df.sparkSession)
    )
    stored_bits = max(fingerprint_bits - num_shards.bit_length(), 0)
    filters = df.select("fingerprint").mapInArrow(
        partial(_build_shard_filters, stored_bits), from_arrow_schema(_FILTER_SCHEMA)
    )
    by_shard = repartition_for_fanout(filters, ["shard"]).sortWithinPartitions("shard")
    return by_shard.mapInArrow(
        partial(_merge_shards, stored_bits), "fingerprint bigint, size bigint"
    )


def _content_expr(normalised: str) -> str:
    return f"binary(coalesce(string({normalised}), ''))"


def _build_shard_filters(stored_bits: int, batches: Batches) -> Batches:
    """Build per-shard quotient filters, using the fingerprint bits above ``stored_bits`` as the shard id."""
    for chunk in _buffer_fingerprints(batches):
        fingerprints, counts = np.unique(chunk, return_counts=True)
        shards, low_bits = (
            fingerprints >> stored_bits,
            fingerprints & (1 << stored_bits) - 1,
        )
        filters = (
            (
                shards[start],
                *QuotientFilter.from_sorted(
                    low_bits[start:end], counts[start:end], stored_bits
                ),
            )
            for start, end in pairwise([*find_run_starts(shards), len(shards)])
        )
        while filter_rows := list(islice(filters, FILTERS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*filter_rows))), schema=_FILTER_SCHEMA
            )


def _buffer_fingerprints(batches: Batches) -> Iterator[np.ndarray]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        row_count += batch.num_rows
        if row_count >= MAX_FILTER_ENTRIES:
            yield np.concatenate(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield np.concatenate(buffer)


def _merge_shards(stored_bits: int, batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, filter_rows in groupby(rows, lambda row: row["shard"]):
        filters, unmerged_slots = [], 0
        for filter_row in filter_rows:
            filters.append(QuotientFilter(*map(filter_row.get, QuotientFilter._fields)))
            unmerged_slots += 8 * len(filter_row["run_ends"])
            if unmerged_slots > MAX_FILTER_ENTRIES:
                filters = [QuotientFilter.merge(filters)]
                unmerged_slots = 0
        low_bits, counts = QuotientFilter.merge(filters).entries()
        yield pa.record_batch(
            {
                "fingerprint": shard << stored_bits | low_bits[counts > 1],
                "size": counts[counts > 1],
            }
        )
