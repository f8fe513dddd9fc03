"""Vectorized two-pointer alignment of two tokenizations of a batch of texts.

Each text is a *lane* in a shared state array, with one pointer into each token sequence. Every iteration
advances the pointer whose token ends first, across all lanes at once. When both tokens end on the same
byte, the current *group* is emitted as two token ranges, linking every token on one side to every token
on the other. Finished lanes are dropped from the array. Long texts are split into multiple lanes at
shared token boundaries, so they widen the array instead of adding iterations.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from placeflow.llm.batches import (
    to_flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

LANE_TOKENS = 256
# Number of tokens to check for a shared boundary when splitting a long text.
MAX_SPLIT_ATTEMPTS = 16
# Groups with more links are aggregated by distinct id, since the link count can be quadratic in text length.
LISTED_LINKS = 4096
# An id pair is packed into one integer, with the second id in this many low bits.
ID_BITS = 23

_TEXT_BITS = 16
# Separator after an id in serialized groups: within a side, after side A, after side B, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")


class Tokens(NamedTuple):
    """A tokenized batch. Token i has id ``ids[i]`` and bytes ``bounds[i]:bounds[i + 1]``; text t starts at token ``first[t]``."""

    ids: np.ndarray
    bounds: np.ndarray
    first: np.ndarray

    def only(self, text_mask: np.ndarray) -> "Tokens":
        """Keep the tokens of the texts selected by ``text_mask``, leaving the other texts empty."""
        if text_mask.all():
            return self
        counts = np.diff(self.first)
        token_mask = np.repeat(text_mask, counts)
        return Tokens(
            self.ids[token_mask],
            lengths_to_offsets(np.diff(self.bounds)[token_mask]),
            lengths_to_offsets(counts * text_mask),
        )


class Alignment(NamedTuple):
    """Aligned token groups. Group g links ``a_starts[g]:a_ends[g]`` of ``a`` to ``b_starts[g]:b_ends[g]`` of ``b``."""

    a: Tokens
    b: Tokens
    a_starts: np.ndarray
    b_starts: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    @classmethod
    def merge(cls, a: Tokens, b: Tokens) -> "Alignment":
        """Align two tokenizations of the same bytes. All tokens must be non-empty."""
        starts = _lane_starts(a, b)
        a_pos = starts[:-1]
        b_pos = np.searchsorted(b.bounds, a.bounds[starts[:-1]])
        a_byte_ends = a.bounds[1:]
        b_byte_ends = b.bounds[1:]
        # Per-lane state: the current group's start in A and B, the A and B pointers, and the lane's end in A.
        state = np.stack([a_pos, b_pos, a_pos, b_pos, starts[1:]])
        group_chunks = [state[:4, :0]]
        while state.size:
            _, _, a_pos, b_pos, lane_ends = state
            end_diff = a_byte_ends.take(a_pos) - b_byte_ends.take(b_pos)
            a_pos += end_diff <= 0
            b_pos += end_diff >= 0
            is_boundary = end_diff == 0
            group_chunks.append(state[:4].compress(is_boundary, axis=1))
            np.maximum(state[:2], state[2:4] * is_boundary, out=state[:2])
            if not (is_active := a_pos < lane_ends).all():
                state = state.compress(is_active, axis=1)
        groups = np.concatenate(group_chunks, axis=1)
        group_by_start = np.full(len(a.ids), -1)
        group_by_start[groups[0]] = np.arange(groups.shape[1])
        return cls(a, b, *groups.take(group_by_start[group_by_start >= 0], axis=1))

    def first_groups(self) -> np.ndarray:
        """Return the offset of each text's first group."""
        return np.searchsorted(self.a_starts, self.a.first)

    def link_totals(self) -> np.ndarray:
        """Return the number of links in each text."""
        return np.diff(
            lengths_to_offsets(
                (self.a_ends - self.a_starts) * (self.b_ends - self.b_starts)
            )[self.first_groups()]
        )

    def linked_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct (packed id pair, text index) combinations and their link counts."""
        a_sizes = self.a_ends - self.a_starts
        b_sizes = self.b_ends - self.b_starts
        is_small_group = a_sizes * b_sizes <= LISTED_LINKS
        text_indices = np.repeat(
            np.arange(len(self.a.first) - 1), np.diff(self.a.first)
        )
        a_keys = self.a.ids << ID_BITS + _TEXT_BITS | text_indices
        b_keys = self.b.ids << _TEXT_BITS

        group_indices = np.repeat(np.arange(len(a_sizes)), a_sizes)
        links_per_token = (b_sizes * is_small_group).take(group_indices)
        keys = np.repeat(a_keys, links_per_token) | b_keys.take(
            concat_ranges(self.b_starts.take(group_indices), links_per_token)
        )
        keys.sort()
        run_starts = find_run_starts(keys)
        keys, counts = keys.take(run_starts), np.diff(run_starts, append=len(keys))

        if not is_small_group.all():
            partial_counts = [(keys, counts)]
            for group in np.flatnonzero(~is_small_group):
                a_unique, a_counts = np.unique(
                    a_keys[self.a_starts[group] : self.a_ends[group]],
                    return_counts=True,
                )
                b_unique, b_counts = np.unique(
                    b_keys[self.b_starts[group] : self.b_ends[group]],
                    return_counts=True,
                )
                partial_counts.append(
                    (
                        (a_unique[:, None] | b_unique).ravel(),
                        np.outer(a_counts, b_counts).ravel(),
                    )
                )
            keys, counts = map(np.concatenate, zip(*partial_counts))
            order = np.argsort(keys, kind="stable")
            run_starts = find_run_starts(keys[order])
            keys = keys[order[run_starts]]
            counts = np.add.reduceat(counts[order], run_starts)
        return keys >> _TEXT_BITS, keys & (1 << _TEXT_BITS) - 1, counts

    def spelled(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``, using the lookup table from ``build_id_strings``."""
        stride = len(_SEPARATORS)
        sizes = np.stack(
            [self.a_ends - self.a_starts, self.b_ends - self.b_starts], axis=1
        ).ravel()
        is_a = np.repeat(np.tile([True, False], len(self.a_starts)), sizes)
        codes = np.empty(len(is_a), np.int32)
        text_offsets = self.a.first + self.b.first
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = (
            stride * self.a.ids,
            stride * self.b.ids,
        )
        codes[self.a_ends + self.b_starts - 1] += 1
        codes[self.a_ends + self.b_ends - 1] += 2
        codes[text_offsets[1:][np.diff(text_offsets) > 0] - 1] += 1
        data, byte_offsets = to_flat_bytes(id_strings.take(codes))
        return from_flat_bytes(data, byte_offsets[text_offsets])


def build_id_strings(id_count: int) -> pa.Array:
    """Build a lookup table of every decimal token id suffixed with each separator."""
    id_strings = [
        f"{token_id}{separator}"
        for token_id in range(id_count)
        for separator in _SEPARATORS
    ]
    return pa.array(id_strings, pa.large_binary())


def _lane_starts(a: Tokens, b: Tokens) -> np.ndarray:
    """Return the token index in A where each lane starts, followed by the end of the last lane."""
    split_counts = np.maximum(np.diff(a.first) - MAX_SPLIT_ATTEMPTS, 0) // LANE_TOKENS
    split_targets = np.repeat(a.first[:-1], split_counts) + LANE_TOKENS * concat_ranges(
        np.ones_like(split_counts), split_counts
    )
    candidate_bounds = a.bounds[split_targets[:, None] + np.arange(MAX_SPLIT_ATTEMPTS)]
    is_shared = (
        b.bounds[np.searchsorted(b.bounds, candidate_bounds)] == candidate_bounds
    )
    return np.union1d(
        a.first, (split_targets + is_shared.argmax(axis=1))[is_shared.any(axis=1)]
    )
