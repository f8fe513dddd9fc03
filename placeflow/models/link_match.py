"""Whether an ordering link belongs to a place, which a live status cannot tell."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from placeflow.functions.text import strip_accents_and_apostrophes, words
from placeflow.functions.urls import percent_decode
from placeflow.models.bag_of_words import is_training_row
from placeflow.relational.joins import skew_join
from placeflow.storage.scratch import materialize_and_count


def predict_matches(reviews: DataFrame, places: DataFrame) -> DataFrame:
    """Score the undecided and the held-out reviews by a logistic regression on the decided ones.

    Store addresses spell out the shop and often its town, so the model weighs how much of the
    place's name, town and street the link repeats, and how much of the link is left over.
    """
    is_example = f"is_match IS NOT NULL AND {is_training_row('review_id')}"
    pairs, example_count = materialize_and_count(
        _with_features(skew_join(reviews, places, ["place_id"], "inner")), is_example
    )
    score = _fit_score_expr(pairs.where(is_example)) if example_count else "evidence[0]"
    return pairs.where(f"NOT ({is_example})").selectExpr(
        "* EXCEPT (evidence)",
        f"bround({score}, 6) AS match_score",
        "match_score >= 0.5 AS predicted_match",
    )


def _fit_score_expr(examples: DataFrame) -> str:
    """The fitted model as an expression over ``evidence``, which is scored in generated code."""
    labelled = examples.select(
        array_to_vector("evidence").alias("features"),
        examples["is_match"].cast("double").alias("label"),
    )
    # The penalised loss is strictly convex, so the tolerance is always reached and no count of steps ends the fit.
    model = LogisticRegression(
        regParam=0.01, maxIter=2**31 - 1, tol=1e-6, family="binomial"
    ).fit(labelled)
    terms = (
        f"double('{weight}') * evidence[{index}]"
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return f"1 / (1 + exp(-(double('{model.intercept}') + {' + '.join(terms)})))"


def _with_features(pairs: DataFrame) -> DataFrame:
    def plain_words(text: str) -> str:
        return words(strip_accents_and_apostrophes(text))

    def repeated(part: str) -> str:
        return f"size(filter({part}, word -> contains(spelled, word))) / greatest(size({part}), 1)"

    link = plain_words(percent_decode("regexp_replace(url, '^[^/]*//[^/]*', '')"))
    split = pairs.selectExpr(
        "review_id",
        "place_id",
        "url",
        "is_match",
        f"{link} AS link",
        "array_join(link, '') AS spelled",
        *(
            f"{plain_words(column)} AS {column}"
            for column in ("shop_name", "city", "address")
        ),
    )
    evidence = f"""array({repeated("shop_name")}, {repeated("city")}, {repeated("address")},
        double(contains(spelled, array_join(shop_name, ''))),
        size(array_except(link, concat(shop_name, city, address))) / greatest(size(link), 1))"""
    return split.selectExpr(
        "review_id", "place_id", "url", "is_match", f"{evidence} AS evidence"
    )
