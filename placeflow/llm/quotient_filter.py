"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017) with vectorised encoding and decoding.

The high bits of a fingerprint, its *quotient*, index a slot, and only the *remainder* is stored. Remainders
with the same quotient are stored contiguously in ascending order, as a *run* that starts at that slot or,
if earlier runs overflow into it, directly after them. A remainder that occurs more than once is followed by
the digits of its count, so space grows only logarithmically with the count. The k-th occupied quotient maps
to the k-th run, so all fingerprints can be recovered in sorted order, making merging and resizing lossless.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from placeflow.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

MAX_LOAD = 0.95


class QuotientFilter(NamedTuple):
    """An immutable filter. ``occupied`` has one bit per quotient; ``run_ends`` and ``is_digit`` have one per slot."""

    quotient_bits: int
    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    is_digit: bytes
    slots: bytes

    @classmethod
    def from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, num_bits: int
    ) -> "QuotientFilter":
        """Build the smallest filter for sorted, distinct fingerprints of ``num_bits`` <= 63 bits and their counts."""
        min_slots = int((len(counts) + np.count_nonzero(counts > 1)) / MAX_LOAD)
        quotient_bits = min(min_slots.bit_length(), num_bits)
        remainder_bits = num_bits - quotient_bits
        slot_bytes, digit_bits = _slot_size(remainder_bits)
        quotients = fingerprints >> remainder_bits
        num_digits = np.searchsorted(
            1 << np.arange(0, 63, digit_bits), counts - 1, "right"
        )

        packed_offsets = lengths_to_offsets(1 + num_digits)[:-1]
        remainder_slots = packed_offsets + np.maximum.accumulate(
            quotients - packed_offsets
        )
        digit_slots = concat_ranges(remainder_slots + 1, num_digits)
        num_slots = max(
            1 << quotient_bits, (remainder_slots + num_digits).max(initial=0) + 1
        )
        values = np.zeros(num_slots, "<i8")
        values[remainder_slots] = fingerprints & (1 << remainder_bits) - 1
        shifted_counts = np.repeat(counts - 1, num_digits) >> _digit_shifts(
            num_digits, digit_bits
        )
        values[digit_slots] = shifted_counts & (1 << digit_bits) - 1
        return cls(
            quotient_bits,
            remainder_bits,
            _pack_bit_vector(quotients, 1 << quotient_bits),
            _pack_bit_vector(
                (remainder_slots + num_digits)[np.diff(quotients, append=-1) != 0],
                num_slots,
            ),
            _pack_bit_vector(digit_slots, num_slots),
            values.view(np.uint8).reshape(num_slots, 8)[:, :slot_bytes].tobytes(),
        )

    @classmethod
    def merge(cls, filters: Sequence["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters of any size into one, summing the counts of equal fingerprints."""
        (num_bits,) = {qf.quotient_bits + qf.remainder_bits for qf in filters}
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # Each filter's entries are already sorted, so a stable sort only has to merge them.
        order = np.argsort(fingerprints, kind="stable")
        run_starts = find_run_starts(fingerprints[order])
        return cls.from_sorted(
            fingerprints[order[run_starts]],
            np.add.reduceat(counts[order], run_starts),
            num_bits,
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        slot_bytes, digit_bits = _slot_size(self.remainder_bits)
        quotients = np.flatnonzero(_unpack_bit_vector(self.occupied))
        ends = np.flatnonzero(_unpack_bit_vector(self.run_ends)) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        used_slots = concat_ranges(starts, ends - starts)
        padded = np.zeros((len(used_slots), 8), np.uint8)
        padded[:, :slot_bytes] = np.frombuffer(self.slots, np.uint8).reshape(
            -1, slot_bytes
        )[used_slots]
        values = padded.view("<i8").ravel()
        is_digit = _unpack_bit_vector(self.is_digit)[used_slots]

        entry_starts = np.flatnonzero(~is_digit)
        num_digits = np.diff(entry_starts, append=len(used_slots)) - 1
        counts = np.ones(len(entry_starts), np.int64)
        entry_idx = np.repeat(np.arange(len(entry_starts)), num_digits)
        np.add.at(
            counts, entry_idx, values[is_digit] << _digit_shifts(num_digits, digit_bits)
        )
        return (
            np.repeat(quotients, ends - starts)[entry_starts] << self.remainder_bits
            | values[entry_starts],
            counts,
        )


def _slot_size(remainder_bits: int) -> tuple[int, int]:
    """Return the number of bytes per slot and the number of bits per counter digit."""
    slot_bytes = max(-(-remainder_bits // 8), 1)
    return slot_bytes, 8 * min(slot_bytes, 4)


def _digit_shifts(num_digits: np.ndarray, digit_bits: int) -> np.ndarray:
    return digit_bits * concat_ranges(np.zeros_like(num_digits), num_digits)


def _pack_bit_vector(indices: np.ndarray, size: int) -> bytes:
    bits = np.zeros(size, bool)
    bits[indices] = True
    return np.packbits(bits).tobytes()


def _unpack_bit_vector(vector: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(vector, np.uint8)).view(bool)
