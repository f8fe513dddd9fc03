"""Vectorized tokenization of text batches into word offsets and 64-bit hashes, with no per-word Python objects."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placeflow.llm.batches import (
    to_flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Lookup tables that flag which byte values are part of a word.
NOT_ASCII_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
NOT_ASCII_PUNCTUATION = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# SplitMix64 increment and multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word i is ``data[starts[i]:ends[i]]``.

    Text t spans the word range ``first[t]:first[t + 1]`` and the byte range ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes = NOT_ASCII_SPACE) -> "Words":
        """Tokenize each text into maximal runs of ``word_bytes``. Null texts produce no words."""
        data, offsets = to_flat_bytes(texts)
        in_word = np.frombuffer(
            b"\0" + data.tobytes().translate(word_bytes) + b"\0", bool
        )
        prev_in_word = in_word[:-1]
        curr_in_word = in_word[1:]
        is_start = curr_in_word & ~prev_in_word
        is_end = prev_in_word & ~curr_in_word
        is_start[offsets], is_end[offsets] = (
            curr_in_word[offsets],
            prev_in_word[offsets],
        )
        starts = np.flatnonzero(is_start)
        return cls(
            data,
            offsets,
            starts,
            np.flatnonzero(is_end),
            np.searchsorted(starts, offsets),
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenize into case-folded alphanumeric runs. Scripts written without spaces are split per character."""
        texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        data, _ = to_flat_bytes(texts)
        # Accented Latin letters have UTF-8 lead bytes C3 to C9 and can skip both slower regex passes.
        if ((data == 0xC2) | (data > 0xC9)).any():
            texts = pc.replace_substring_regex(
                texts, r"[^\x00-\x7F\x{C0}-\x{27F}\pL\pN\pM]+", " "
            )
            texts = pc.replace_substring_regex(
                texts, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
            )
        return cls.split(texts, NOT_ASCII_PUNCTUATION)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.first[1:], self.counts()) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as integer IDs that are collision-free within this batch."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = from_flat_bytes(self.data, bounds)
        return _dictionary_indices(
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def number_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a unique ID to each distinct ordered pair of 31-bit integers."""
    return _dictionary_indices(pa.array(first << 32 | second))


def _dictionary_indices(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes from each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    strided_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    return strided_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in eight-byte blocks."""

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        # Mix the bytes first so that a difference in content does not cancel out a difference in length.
        return chain(
            remaining_bytes.astype(np.uint64),
            mix64(leading_bytes(data, offsets, remaining_bytes)),
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        extra_blocks = (lengths[long_indices] - 1) // 8
        offsets = np.repeat(starts[long_indices], extra_blocks) + 8 * concat_ranges(
            np.ones_like(extra_blocks), extra_blocks
        )
        hashes[long_indices] += np.add.reduceat(
            hash_blocks(offsets, np.repeat(ends[long_indices], extra_blocks) - offsets),
            lengths_to_offsets(extra_blocks)[:-1],
        )
    return hashes


def sliding_reduce(values: np.ndarray, window_size: int, combine=chain) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by repeated doubling. A window's two halves may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values
