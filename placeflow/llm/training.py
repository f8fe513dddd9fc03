"""Shared classifier training utilities: bounded, deterministic sampling of labelled rows, and an optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, xxhash64


def sample_balanced_by_label(examples: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Sample at most ``max_rows`` rows with a non-null ``label``, roughly balanced across labels.

    Sampling uses a hash of the ``key`` column, added as ``draw``, so it is independent of row order and
    partitioning. ``label_rows`` is the size of the row's class before sampling. Identical rows are
    deduplicated, and only about as many rows as requested pass the map-side filter.
    """
    labelled = examples.where("label IS NOT NULL")
    label_counts = labelled.groupBy("label").count().orderBy("label").take(max_rows + 1)
    if len(label_counts) > max_rows:
        raise ValueError(
            f"There are more labels than the {max_rows} rows to learn them from."
        )
    rows_per_label = max_rows // max(len(label_counts), 1)
    count_by_label = create_map(*(lit(value) for row in label_counts for value in row))
    hashed = labelled.withColumns(
        {
            "draw": xxhash64(key),
            "label_rows": (
                count_by_label[col("label")] if label_counts else lit(0)
            ).cast("bigint"),
        }
    )
    sampled = hashed.where(
        f"pmod(draw, 1L << 40) / (1L << 40) * label_rows < {rows_per_label}"
    )
    return sampled.distinct().orderBy("draw", "label").limit(max_rows)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Sequence[np.ndarray]) -> None:
        self._weights, self._steps = weights, 0
        self._means = [np.zeros_like(param) for param in weights]
        self._squares = [np.zeros_like(param) for param in weights]

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, gradient, first_moment, second_moment in zip(
            self._weights, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
