"""Fuzzy matching of word sequences using exact edit distances, up to a maximum number of edits."""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import lru_cache


def find_fuzzy_matches(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, edit distance) for non-overlapping matches in ``text`` within ``max_edits``, best first."""
    pending_ranges = [(0, len(text))]
    while pending_ranges:
        low, high = pending_ranges.pop()
        if high - low < len(pattern) - max_edits:
            continue
        distances = _edit_distances(pattern, text[low:high], free_start=True)
        if (min_distance := min(distances)) > max_edits:
            continue
        for end in [
            low + offset
            for offset, distance in enumerate(distances)
            if distance == min_distance
        ]:
            window = text[max(low, end - len(pattern) - min_distance) : end]
            reverse_distances = _edit_distances(
                pattern[::-1], window[::-1], free_start=False
            )
            if min_distance in reverse_distances:
                start = end - reverse_distances.index(min_distance)
                yield start, end, min_distance
                pending_ranges.append((low, start))
                low = end
        pending_ranges.append((low, high))


def _edit_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable], *, free_start: bool
) -> list[int]:
    """Compute the edit distance from ``pattern`` to each prefix of ``text``.

    With ``free_start``, use the best-matching suffix of each prefix instead.
    Implements the bit-parallel algorithm of Myers (1999).
    """
    positions = defaultdict(list)
    for position, symbol in enumerate(pattern):
        positions[symbol].append(position)
    # Bound the cache: storing every bitmask would take memory quadratic in the pattern length.
    get_mask = lru_cache(1024)(
        lambda symbol: sum(1 << position for position in positions[symbol])
    )
    last_bit = len(pattern) - 1
    all_ones = vert_pos = (2 << last_bit) - 1
    vert_neg, distances = 0, [len(pattern)]
    for symbol in text:
        match_or_neg = get_mask(symbol) | vert_neg if symbol in positions else vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distances.append(
            distances[-1] + (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        )
        horiz_pos = horiz_pos << 1 | (not free_start)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & all_ones
        vert_neg = horiz_pos & diag_zero & all_ones
    return distances
