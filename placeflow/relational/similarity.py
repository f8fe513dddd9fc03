"""Exact similarity joins using signature-based candidate generation with no false negatives."""

from fractions import Fraction

from pyspark.sql import DataFrame

from placeflow.functions.sql import comma_separated
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import aggregate
from placeflow.storage.scratch import materialize

# Sets up to this size use token pairs as signatures; larger sets would generate too many pairs.
PAIRED_SET_SIZE = 64


def with_segment_keys(
    df: DataFrame, text_col: str, blocking_key: str, max_edits: int
) -> DataFrame:
    """Explode each distinct row into ``segment`` keys for ``max_edits + 1`` non-overlapping segments of its text.

    At least one segment is unchanged after ``max_edits`` edits. The text is split into that many segments,
    or into twice as many keeping the rarest within its ``blocking_key``, whichever yields fewer candidates.
    This keeps a suffix shared by all the texts, such as "Kitchen", from becoming a join key.
    """
    num_segments = max_edits + 1
    segments = df.selectExpr("*", _cuts(max_edits)).selectExpr(
        "*", f"{_segment_hash(text_col, f'length({text_col})', '0')} AS segment"
    )
    with_frequencies = skew_join(
        segments,
        aggregate(segments, [blocking_key, "segment"], "count(*) AS uses"),
        [blocking_key, "segment"],
        "inner",
    )
    ranked_segments = aggregate(
        with_frequencies,
        df.columns,
        "sort_array(collect_list(struct(parts, uses, segment))) AS options",
    )
    coarse, fine = (
        f"slice(options, {start}, {num_segments})" for start in (1, num_segments + 1)
    )
    coarse_cost, fine_cost = (
        f"aggregate({segmentation}.uses, 0L, (sum, uses) -> sum + uses)"
        for segmentation in (coarse, fine)
    )
    best_segmentation = f"IF({fine_cost} < {coarse_cost}, {fine}, {coarse})"
    return ranked_segments.selectExpr(
        *df.columns, f"explode({best_segmentation}.segment) AS segment"
    )


def with_segment_probes(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Explode each row into ``segment`` probe keys for texts of equal or shorter length within ``max_edits``.

    An unchanged segment is shifted by the edits before it; later edits cover the remaining length difference.
    """
    alignments = comma_separated(
        f"struct({length_diff} AS shorter_by, {shift} AS shift)"
        for length_diff in range(max_edits + 1)
        for shift in range(-max_edits, max_edits + 1)
        if abs(shift) + abs(length_diff - shift) <= max_edits
    )
    probe_key = _segment_hash(text_col, f"(length({text_col}) - shorter_by)", "shift")
    return df.selectExpr(
        "*", _cuts(max_edits), f"inline(array({alignments}))"
    ).selectExpr(*df.columns, f"{probe_key} AS segment")


def _cuts(max_edits: int) -> str:
    segment_counts = (max_edits + 1, 2 * max_edits + 2)
    return f"inline(array({comma_separated(f'struct({n} AS parts, {index} AS part)' for n in segment_counts for index in range(n))}))"


def _segment_hash(text_col: str, length: str, shift: str) -> str:
    start = f"{length} * part div parts"
    end = f"{length} * (part + 1) div parts"
    return f"xxhash64({length}, parts, part, substring({text_col}, {start} + {shift} + 1, {end} - {start}))"


def bigram_mask(text_col: str) -> str:
    """Return a SQL expression that hashes a text's character bigrams into a 64-bit mask."""
    bigram_bit = f"shiftleft(1L, hash(substring({text_col}, at, 2)))"
    return f"aggregate(sequence(1, length({text_col})), 0L, (bits, at) -> bits | {bigram_bit})"


def may_be_within_edit_distance(mask_a: str, mask_b: str, max_edits: int) -> str:
    """Return a cheap ``bigram_mask`` prefilter with no false negatives: an edit changes at most two bigrams."""
    return f"greatest(bit_count({mask_a} & ~{mask_b}), bit_count({mask_b} & ~{mask_a})) <= {2 * max_edits}"


def find_similar_sets(
    df: DataFrame, threshold: Fraction, paired_size: int = PAIRED_SET_SIZE
) -> DataFrame:
    """Return all pairs of rows whose ``tokens`` have a Jaccard similarity of at least ``threshold``.

    Rows must have a unique ``id`` and a non-empty array of distinct ``tokens``. The result has ``id_a``,
    ``id_b``, ``shared`` and ``similarity``, with ``id_a < id_b``. Identical sets are deduplicated before
    comparison and expanded back to row IDs only in the final output.
    """
    members = materialize(
        df.selectExpr(
            "id", "tokens", "unhex(sha2(to_json(sort_array(tokens)), 256)) AS set_id"
        )
    )
    sets = materialize(members.select("set_id", "tokens").dropDuplicates(["set_id"]))
    matches = _verify_candidates(
        _generate_candidate_pairs(sets, threshold, paired_size), sets, threshold
    ).unionByName(
        sets.selectExpr(
            "set_id AS set_a",
            "set_id AS set_b",
            "size(tokens) AS shared",
            "1D AS similarity",
        )
    )
    left_expanded = skew_join(
        members.selectExpr("set_id AS set_a", "id AS a"),
        materialize(matches),
        ["set_a"],
        "inner",
    )
    pairs = skew_join(
        left_expanded,
        members.selectExpr("set_id AS set_b", "id AS b"),
        ["set_b"],
        "inner",
    )
    return pairs.where("set_a != set_b OR a < b").selectExpr(
        "least(a, b) AS id_a",
        "greatest(a, b) AS id_b",
        "CAST(shared AS bigint) AS shared",
        "similarity",
    )


def _generate_candidate_pairs(
    sets: DataFrame, threshold: Fraction, paired_size: int
) -> DataFrame:
    """Return pairs of distinct sets that share a signature built from their rarest tokens.

    The smaller set in each pair determines whether the signature is a token pair or a single token.
    """

    def build_pair_signatures(prefix_col: str) -> str:
        return f"""flatten(transform({prefix_col},
            (one, at) -> transform(slice({prefix_col}, at + 2, size({prefix_col})), two -> xxhash64(one, two))))"""

    prefixes = materialize(_select_prefix_tokens(sets, threshold))
    min_paired_size = 1 // threshold + 1
    index_signatures = f"IF(size BETWEEN {min_paired_size} AND {paired_size}, {build_pair_signatures('as_smaller')}, as_smaller)"
    probe_signatures = f"""concat(IF(size >= {min_paired_size} AND least_other <= {paired_size}, {build_pair_signatures("as_larger")}, array()),
        IF(least_other < {min_paired_size} OR size > {paired_size}, as_larger, array()))"""
    smaller = prefixes.selectExpr(
        "set_id AS set_a", "size AS size_a", f"explode({index_signatures}) AS signature"
    )
    larger = prefixes.selectExpr(
        "set_id AS set_b",
        "size AS size_b",
        "least_other",
        f"explode({probe_signatures}) AS signature",
    )
    candidates = skew_join(larger, smaller, ["signature"], "inner")
    is_ordered = "size_a < size_b OR (size_a = size_b AND set_a < set_b)"
    return (
        candidates.where(f"size_a >= least_other AND ({is_ordered})")
        .select("set_a", "set_b")
        .distinct()
    )


def _select_prefix_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefixes, which contain the first two tokens shared with any smaller or larger match.

    If a match can lack at most n of a set's tokens, the prefix is its n + 2 rarest. Frequent tokens sort
    last and so rarely appear in a prefix. Tokens unique to one set are dropped, as they cannot match.
    """

    def build_min_overlap_expr(overlap_ratio: Fraction) -> str:
        return f"(size * {overlap_ratio.numerator} + {overlap_ratio.denominator - 1}) div {overlap_ratio.denominator}"

    def build_prefix_expr(overlap_ratio: Fraction) -> str:
        return f"filter(slice(ranked, 1, size - {build_min_overlap_expr(overlap_ratio)} + 2), entry -> entry.uses > 1).token"

    tokens = sets.selectExpr(
        "set_id", "explode(transform(tokens, token -> xxhash64(token))) AS token"
    )
    with_frequencies = skew_join(
        tokens, aggregate(tokens, ["token"], "count(*) AS uses"), ["token"], "inner"
    )
    ranking_expr = "sort_array(collect_list(struct(uses, token))) AS ranked"
    return aggregate(
        with_frequencies, ["set_id"], ranking_expr, "count(*) AS size"
    ).selectExpr(
        "set_id",
        "size",
        f"{build_min_overlap_expr(threshold)} AS least_other",
        f"{build_prefix_expr(threshold)} AS as_larger",
        f"{build_prefix_expr(2 * threshold / (1 + threshold))} AS as_smaller",
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in "ab":
        tokens = sets.selectExpr(f"set_id AS set_{side}", f"tokens AS tokens_{side}")
        candidates = skew_join(
            candidates, tokens, [f"set_{side}"], "inner", costly_rows=side == "a"
        )
    overlaps = candidates.selectExpr(
        "set_a",
        "set_b",
        "size(array_intersect(tokens_a, tokens_b)) AS shared",
        "size(tokens_a) + size(tokens_b) AS sizes",
    )
    matches = overlaps.where(
        f"shared * {threshold.denominator}L >= (sizes - shared) * {threshold.numerator}L"
    )
    return matches.selectExpr(
        "set_a", "set_b", "shared", "shared / (sizes - shared) AS similarity"
    )
