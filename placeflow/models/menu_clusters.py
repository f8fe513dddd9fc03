"""Unsupervised clustering of menus by the words in their dish names."""

import math
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame

from placeflow.functions.sql import comma_separated, quote
from placeflow.functions.text import words
from placeflow.relational.joins import hot_keys, skew_join
from placeflow.relational.keyed import aggregate
from placeflow.storage.scratch import (
    keeps_only_result,
    materialize,
    materialize_measuring,
)

# Stop when an iteration reduces the inertia (sum of squared distances) by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-3
# Number of trials and of sampled word sets used to choose the best initial centroids.
SEEDING_TRIALS = 20
SEEDING_SAMPLE_SIZE = 400


@keeps_only_result
def cluster_pages(page_items: DataFrame, clusters: int = 8, seed: int = 1) -> DataFrame:
    """Cluster pages with k-means on L2-normalized binary vectors of their dish words.

    Each word is a dimension, and the centroids are stored as a table with one row per word. Identical
    word sets are deduplicated into one weighted point, so a menu shared by many pages is processed once.
    Given enough distinct sets, no cluster is empty, because each cluster's initial medoid is pinned to it.
    """
    dish_words_expr = (
        f"""sort_array(array_distinct({words("array_join(items.item_name, ' ')")}))"""
    )
    pages = page_items.selectExpr(
        "url", f"{dish_words_expr} AS words", "md5(array_join(words, ' ')) AS point"
    )
    pages = materialize(pages).where("size(words) > 0")
    points = materialize(aggregate(pages, ["point", "words"], "count(*) AS pages"))
    weighted_sample_key = (
        f"ln((pmod(xxhash64(point, {seed}), 1L << 40) + 1) / (1L << 40)) / pages"
    )
    sample = (
        points.selectExpr("*", f"{weighted_sample_key} AS lot")
        .orderBy("lot", ascending=False)
        .take(SEEDING_SAMPLE_SIZE)
    )
    if len(sample) < 2:
        return pages.selectExpr("url", "size(words) AS word_count", "0 AS cluster_id")
    labels, medoid_indices = _init_clusters(
        [set(row.words) for row in sample], min(clusters, len(sample)), seed
    )
    initial_assignments = [
        (row.point, label, 1) for row, label in zip(sample, labels.tolist())
    ]
    assignments = _run_lloyd_iterations(
        points,
        pages.sparkSession.createDataFrame(
            initial_assignments, "point string, cluster_id int, pages bigint"
        ),
        np.bincount(labels).tolist(),
        [sample[index].point for index in medoid_indices],
    )
    clustered_pages = skew_join(
        pages, assignments.select("point", "cluster_id"), ["point"], "inner"
    )
    return clustered_pages.selectExpr("url", "size(words) AS word_count", "cluster_id")


def _run_lloyd_iterations(
    points: DataFrame,
    assignments: DataFrame,
    sizes: list[int],
    pinned_points: list[str],
) -> DataFrame:
    """Run Lloyd's algorithm on all points, starting from partial ``assignments`` with the given cluster ``sizes``."""
    entries = points.selectExpr(
        "point", "pages", "1 / sqrt(size(words)) AS value", "explode(words) AS word"
    )
    get_hot_words = cache(partial(hot_keys, entries, ["word"]))
    cluster_ids = range(len(sizes))
    inertia = math.inf
    pinned_map_args = comma_separated(
        f"{quote(point)}, {cluster_id}"
        for cluster_id, point in enumerate(pinned_points)
    )
    while True:
        mean_exprs = (
            f"sum(IF(cluster_id = {n}, pages * value, 0)) / {sizes[n]} AS centre_{n}"
            for n in cluster_ids
        )
        centroids, squared_norms = materialize_measuring(
            aggregate(
                entries.drop("pages").join(assignments, "point"), ["word"], *mean_exprs
            ),
            *(f"sum(centre_{n} * centre_{n})" for n in cluster_ids),
        )
        distances = comma_separated(
            f"1 + double('{squared_norms[n]}') - 2 * coalesce(sum(value * centre_{n}), 0)"
            for n in cluster_ids
        )
        with_centroids = skew_join(entries, centroids, ["word"], hot=get_hot_words)
        cluster_id_expr = f"coalesce(map({pinned_map_args})[point], int(array_position(distances, array_min(distances))) - 1)"
        assignments, (new_inertia, *sizes) = materialize_measuring(
            aggregate(
                with_centroids, ["point", "pages"], f"array({distances}) AS distances"
            ).selectExpr("*", f"{cluster_id_expr} AS cluster_id"),
            "sum(pages * abs(distances[cluster_id]))",
            *(f"sum(IF(cluster_id = {n}, pages, 0))" for n in cluster_ids),
        )
        if new_inertia >= (1 - CONVERGENCE_TOLERANCE) * inertia:
            return assignments
        inertia = new_inertia


def _init_clusters(
    word_sets: list[set[str]], clusters: int, seed: int
) -> tuple[np.ndarray, list[int]]:
    """Cluster a small sample of distinct word sets with k-means++. Return the labels and each cluster's medoid index."""
    similarities = np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b)) for b in word_sets]
            for a in word_sets
        ]
    )
    rng, trials = np.random.default_rng(seed), []
    for _ in range(SEEDING_TRIALS):
        centroid_indices = [rng.integers(len(word_sets))]
        while len(centroid_indices) < clusters:
            min_distances = 1 - similarities[centroid_indices].max(axis=0)
            centroid_indices.append(
                rng.choice(len(word_sets), p=min_distances / min_distances.sum())
            )
        labels = similarities[centroid_indices].argmax(axis=0)
        inertia = math.inf
        while len(set(labels)) == clusters:
            weights = np.eye(clusters)[labels] / np.bincount(labels)
            distances = (
                1
                + (weights * (similarities @ weights)).sum(axis=0)
                - 2 * similarities @ weights
            )
            if (new_inertia := distances[weights > 0].sum()) >= inertia:
                break
            trials.append(
                (
                    new_inertia,
                    labels,
                    np.where(weights > 0, distances, math.inf).argmin(axis=0).tolist(),
                )
            )
            labels = distances.argmin(axis=1)
            inertia = new_inertia
    return min(trials, key=lambda trial: trial[0])[1:]
