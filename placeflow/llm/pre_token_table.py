"""A vectorized hash table from short byte strings to integers, backed by a single array.

Each slot is four 64-bit words: three for the key bytes and a trailing length, and one for the value. Keys are
stored inline, so lookups are exact and the table can be broadcast as is. Collisions use linear probing.
"""

from functools import reduce

import numpy as np
import pyarrow as pa

from placeflow.llm.batches import to_flat_bytes
from placeflow.llm.words import chain, leading_bytes

MAX_KEY_BYTES = 23

_TAIL, _VALUE = 2, 3


def create_table(num_slots: int) -> np.ndarray:
    """Create an empty table. Callers must always leave at least one slot free."""
    return np.zeros((num_slots, 4), np.uint64)


def insert(table: np.ndarray, keys: pa.Array, values: np.ndarray) -> None:
    """Insert entries. Keys must be 1 to ``MAX_KEY_BYTES`` bytes long and not already in the table."""
    key_words, slots = _words_and_slots(keys, len(table))
    entries = np.column_stack([*key_words, values.astype(np.uint64)])
    while len(entries):
        _, to_insert = np.unique(slots, return_index=True)
        to_insert = to_insert[table[slots[to_insert], _TAIL] == 0]
        table[slots[to_insert]] = entries[to_insert]
        entries = np.delete(entries, to_insert, axis=0)
        slots = (np.delete(slots, to_insert) + 1) % len(table)


def look_up(table: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Return the value for each key, or -1 if the key is missing."""
    key_words, slots = _words_and_slots(keys, len(table))
    values, pending = np.full(len(keys), -1), np.arange(len(keys))
    while len(pending):
        entries = table.take(slots, axis=0).T
        found = np.logical_and.reduce(
            [stored == word[pending] for stored, word in zip(entries, key_words)]
        )
        values[pending[found]] = entries[_VALUE, found]
        keep_probing = ~found & (entries[_TAIL] != 0)
        pending, slots = pending[keep_probing], (slots[keep_probing] + 1) % len(table)
    return values


def drop_values_from(table: np.ndarray, min_value: int) -> None:
    """Delete entries with values >= ``min_value``. Entries that probed past them also become unreachable."""
    table[table[:, _VALUE] >= min_value] = 0


def _words_and_slots(
    keys: pa.Array, num_slots: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each key's 64-bit words and initial slot. Oversized keys get a length that matches no entry."""
    data, offsets = to_flat_bytes(keys)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), MAX_KEY_BYTES + 1)
    stored_lengths = np.minimum(lengths, MAX_KEY_BYTES)
    key_words = [
        leading_bytes(
            data, starts + np.minimum(stored_lengths, offset), stored_lengths - offset
        )
        for offset in (0, 8, 16)
    ]
    key_words[_TAIL] |= lengths.astype(np.uint64) << 56
    return key_words, (reduce(chain, key_words) % num_slots).view(np.int64)
