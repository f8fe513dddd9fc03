"""Key membership filters that avoid shuffling wide rows with no matching join key.

The keys are counted to size a Bloom filter with a false positive rate of about 1 in 500, and only the
filter is broadcast. If it would exceed ``FILTER_WORDS``, the keys are joined to a projection of the
key columns instead. That produces an exact row bitmap, sharded by file.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from placeflow.relational.joins import is_small, skew_join
from placeflow.relational.positions import Positioned
from placeflow.storage.scratch import materialize

FILTER_WORDS = 1 << 20
KEYS_PER_WORD = 3
BITS_PER_KEY = 5


def bloom_filter(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows whose ``on`` columns match ``keys``, plus a few false positives, without shuffling full rows."""
    size = _bloom_filter_size(keys)
    return (
        _filter_by_locator(df, keys, on, "semi")
        if size > FILTER_WORDS
        else _probe_bloom_filter(df, keys, on, size, "semi")
    )


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi join without shuffling full rows. ``keys`` is broadcast if its files fit under the broadcast threshold."""
    keys = keys.select(*on) if is_small(keys) else materialize(keys.select(*on))
    return (
        df.join(broadcast(keys), list(on), "semi")
        if is_small(keys)
        else _filter_by_locator(df, keys, on, "semi")
    )


def anti_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti join by scanning ``df`` twice and shuffling at most the candidate matches."""
    size = _bloom_filter_size(keys)
    if size > FILTER_WORDS:
        return _filter_by_locator(df, keys, on, "anti")
    candidates = _probe_bloom_filter(df, keys, on, size, "semi")
    join_keys = keys.select(*(keys[name].alias(name) for name in on))
    false_positives = candidates.join(
        join_keys, [candidates[name] == join_keys[name] for name in on], "anti"
    )
    return _probe_bloom_filter(df, keys, on, size, "anti").union(false_positives)


def _bloom_filter_size(keys: DataFrame) -> int:
    return keys.count() // KEYS_PER_WORD + 1


def _filter_by_locator(
    df: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    table = Positioned.of(df)
    key_positions = table.rows.select(*on, *table.locator)
    selected_positions = skew_join(
        key_positions, keys.select(*on).distinct(), on, how, costly_rows=True
    )
    return table.pick(selected_positions).drop(*table.locator)


def _probe_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str], size: int, how: str
) -> DataFrame:
    word_index, mask = _word_and_mask(
        [keys[name].try_cast(df.schema[name].dataType) for name in on], size
    )
    filter_words = broadcast(
        keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    word_index, mask = _word_and_mask([df[name] for name in on], size)
    return df.join(
        filter_words,
        (filter_words["word"] == word_index)
        & (filter_words["bits"].bitwiseAND(mask) == mask),
        how,
    )


def _word_and_mask(key: Sequence[Column], size: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. All its bits are in one 64-bit word, so a probe takes one lookup."""
    key_hash = xxhash64(*key)
    bit_offsets = (
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    return shiftrightunsigned(key_hash, 32) % size, reduce(Column.bitwiseOR, bits)
