"""Parity bitmap filter that prunes dissimilar pairs without comparing full sets (Sandes, Teodoro and Melo, 2020).

Each element flips one bit. Shared elements cancel out, even an entire template, so the Hamming distance between
two bitmaps is a lower bound on the size of the sets' symmetric difference. Widths are powers of two, so a
bitmap can be XOR-folded to a narrower width.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from placeflow.llm.batches import to_flat_bytes

BITS_PER_ELEMENT = 2
WORDS_PER_COMPARISON = 1 << 18


def parity_bitmap(elements: np.ndarray) -> bytes:
    """Build the parity bitmap of a set of 64-bit hashes."""
    width = max(1 << (BITS_PER_ELEMENT * len(elements)).bit_length(), 64)
    return np.packbits(
        np.bincount((elements & width - 1).view(np.int64), minlength=width) & 1
    ).tobytes()


def find_candidate_pairs(
    bitmaps: pa.Array, sizes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of candidate row pairs, including every pair with Jaccard similarity >= ``threshold``."""
    data, offsets = to_flat_bytes(bitmaps)
    widths = np.diff(offsets) // 8
    words = np.split(data.copy().view(np.uint64), offsets[1:-1] // 8)
    # Two matching sets differ by at most the sum of their tolerances. The epsilon covers rounding error.
    tolerances = sizes * (1 - threshold) / (1 + threshold) + 0.01
    for width in np.unique(widths):
        probe_rows = np.flatnonzero(widths == width)
        rows = np.append(
            probe_rows,
            np.flatnonzero(
                (widths > width) & (threshold * sizes < sizes[probe_rows].max() + 1)
            ),
        )
        folded = np.stack(
            [np.bitwise_xor.reduce(words[row].reshape(-1, width)) for row in rows],
            axis=1,
        )
        chunk_size = max(WORDS_PER_COMPARISON // folded.size, 1)
        for start in range(0, len(probe_rows), chunk_size):
            left_rows = probe_rows[start : start + chunk_size]
            right_rows = rows[start + 1 :]
            diff_bits = (
                folded[:, start : start + len(left_rows), None]
                ^ folded[:, None, start + 1 :]
            )
            distances = np.bitwise_count(diff_bits).sum(axis=0, dtype=np.uint32)
            left, right = np.nonzero(
                distances <= tolerances[left_rows, None] + tolerances[right_rows]
            )
            yield left_rows[left[right >= left]], right_rows[right[right >= left]]
