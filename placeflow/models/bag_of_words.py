"""Shared model utilities: an 80/20 train/holdout split and bag-of-words learning on ``tokens`` arrays."""

from pyspark.sql import DataFrame

from placeflow.functions.sql import let
from placeflow.relational.joins import skew_join
from placeflow.relational.keyed import aggregate
from placeflow.storage.scratch import materialize, materialize_and_count

# Additive smoothing pseudocount for every (token, label) pair.
SMOOTHING = 0.5


def is_training_row(row_id: str) -> str:
    """Return a SQL predicate that selects 80% of rows for training. The rest are held out for evaluation."""
    return f"{row_id} % 5 != 0"


def prefix_tokens(prefix: str, tokens: str) -> str:
    """Prefix tokens to distinguish them from the same words in other fields."""
    return f"transform({tokens}, token -> concat('{prefix}:', token))"


def with_bigrams(tokens: str) -> str:
    """Return a SQL expression for the tokens followed by their bigrams."""
    return let(
        "concat(singles, transform(singles, (token, at) -> concat_ws(' ', '+', get(singles, at - 1), token)))",
        singles=tokens,
    )


def explode_tokens(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each row by distinct ``token``, keeping ``columns``. An empty token is added so no row is dropped."""
    return df.selectExpr(*columns, "explode(array_union(tokens, array(''))) AS token")


def classify(
    train_df: DataFrame, df: DataFrame, key: str, weight: str = "1"
) -> DataFrame:
    """Train naive Bayes on the string ``label`` of ``train_df`` and add a ``predicted`` column to ``df``.

    ``key`` must be unique in ``df``. Predictions are null if the training set is empty.

    The model is a table with one row per token and no vocabulary limit, and scoring is a join. Each
    token lists only the labels it was observed with. The total used to score a label's unobserved
    tokens is stored with its prior, under the empty token.
    """
    occurrences = explode_tokens(train_df, "label", f"{weight} AS weight")
    counts = materialize(
        aggregate(occurrences, ["token", "label"], "sum(weight) AS seen")
    )
    priors = aggregate(
        counts,
        ["label"],
        "'' AS token",
        "ln(max(seen)) AS evidence",
        "sum(seen) AS total",
    )
    token_weights = counts.where("token != ''").selectExpr(
        "label", "token", f"ln(1 + seen / {SMOOTHING})", "NULL"
    )
    model, vocabulary_size = materialize_and_count(
        aggregate(
            priors.union(token_weights),
            ["token"],
            "collect_list(struct(label, evidence, total)) AS entries",
        )
    )
    matched = skew_join(explode_tokens(df, key), model, ["token"], "inner")
    matched = matched.selectExpr(
        key, "entries", f"count(*) OVER (PARTITION BY {key}) - 1 AS known_tokens"
    )
    score_expr = f"bround(sum(evidence) - max(known_tokens) * ln(max(total) + {SMOOTHING * vocabulary_size}), 9) AS score"
    scores = aggregate(
        matched.selectExpr(key, "known_tokens", "inline(entries)"),
        [key, "label"],
        score_expr,
    )
    return df.join(
        aggregate(scores, [key], "min(struct(-score, label)).label AS predicted"),
        key,
        "left",
    )
