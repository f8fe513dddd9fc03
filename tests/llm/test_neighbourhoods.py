"""Tests for building neighbourhoods from hash buckets."""

from placeflow.llm.neighbourhoods import build_neighbourhoods
from tests.support import assert_same_rows


def test_skewed_bucket_is_grouped_like_other_buckets(spark):
    entries_df = spark.range(9000).selectExpr(
        "id", "IF(id < 3000, -1, id div 2) AS bucket", "id % 4 = 1 AS resident"
    )
    small_bucket_pairs = [
        (pivot, member)
        for pivot in range(3001, 9000, 4)
        for member in (pivot - 1, pivot)
    ]
    assert_same_rows(
        build_neighbourhoods(entries_df),
        [*((1, member) for member in range(3000)), *small_bucket_pairs],
    )
