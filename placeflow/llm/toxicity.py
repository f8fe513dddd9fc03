"""Score toxicity with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a small latent factor vector, and each pair of terms in a document adds the
dot product of their vectors to its score. This lets the model learn that an insult is toxic alongside
the name of a group even if neither is toxic alone, at a cost linear in the number of terms.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from placeflow.llm.batches import (
    Batches,
    to_list_array,
    split_batches,
    concat_ranges,
    find_run_starts,
    select_doc_texts,
)
from placeflow.llm.near_duplicates import Resemblance
from placeflow.llm.training import sample_balanced_by_label
from placeflow.llm.words import Words, hash_spans
from placeflow.relational.graph import union_find
from placeflow.relational.keyed import aggregate
from placeflow.storage.scratch import materialize, scratch_scope

# Longer words also emit a prefix of this length as a stem, so inflected forms share a term.
STEM_BYTES = 6
# A term's value grows with its log odds ratio once its likelihood-ratio statistic exceeds this threshold. Otherwise
# it stays at ``BASE_TERM_VALUE``, so the many uninformative words in a long text do not outweigh the predictive ones.
SIGNIFICANCE_THRESHOLD = 9.0
BASE_TERM_VALUE = 0.02
DOCUMENTS_PER_BATCH = 64
# Examples with the same label that share an LSH band count as duplicates. Bands are long enough that unrelated
# texts do not collide.
NEAR_DUPLICATE_CONFIG = Resemblance(threshold=0.9, band_size=12, miss_rate=0.01)

_EXAMPLE_SCHEMA = "draw bigint, label boolean, label_rows bigint, terms array<int>, buckets array<bigint>"


class FactorizationMachine(NamedTuple):
    """Model parameters: a hash, feature value, weight and factor column per known term, plus a global bias."""

    terms: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: np.ndarray

    def log_odds(
        self, term_indices: np.ndarray, doc_indices: np.ndarray, num_docs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's log odds and factor sums, given parallel arrays of term and document indices.

        Pairwise interactions are computed as (square of the sum - sum of the squares) / 2.
        """
        values = self.values[term_indices]
        scaled_factors = self.factors.take(term_indices, axis=1) * values
        factor_sums = np.array(
            [np.bincount(doc_indices, row, num_docs) for row in scaled_factors]
        )
        term_scores = (
            self.weights[term_indices] * values
            - (scaled_factors * scaled_factors).sum(axis=0) / 2
        )
        return (
            self.bias
            + np.bincount(doc_indices, term_scores, num_docs)
            + (factor_sums * factor_sums).sum(axis=0) / 2,
            factor_sums,
        )


@dataclass(frozen=True)
class ToxicityModel:
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 12_000,
        max_terms: int = 10_000_000,
        rank: int = 4,
        steps: int = 600,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on the full text of at most ``max_examples`` documents, up to half of them toxic.

        ``max_terms`` caps the total number of terms across examples, which also bounds the model size.
        Examples are considered in random order, regardless of size, and included if they fit the remaining
        budget. Exact and near duplicates count as one example; otherwise, harmless words in a heavily
        duplicated toxic text would be learned as toxic.

        ``labels`` has the columns ``doc_id`` and ``toxic``. Rows with a null id, label or text are dropped,
        as are labels with no matching document. Documents with conflicting labels are treated as toxic.
        With no training examples, every score is just under 0.5.
        """
        with scratch_scope(docs.sparkSession):
            sample = _collect_deduplicated_examples(
                materialize(_sample_examples(docs, labels, max_examples)),
                max_examples,
                max_terms,
            )
        is_toxic, class_sizes, cluster_sizes = (
            sample[name].to_numpy() for name in ("label", "label_rows", "copies")
        )
        doc_terms = sample["terms"].combine_chunks()
        model = _train(
            doc_terms.values.to_numpy(),
            doc_terms.offsets.to_numpy(),
            is_toxic,
            rank,
            steps,
            seed,
        )
        # Correct the bias for unequal class sampling rates, which only shift the log odds by a constant.
        sampling_rates = [
            (cluster_sizes[mask].sum() + 1) / (class_sizes[mask].max(initial=0) + 1)
            for mask in (is_toxic, ~is_toxic)
        ]
        return cls(
            model._replace(
                bias=model.bias - np.log(sampling_rates[0] / sampling_rates[1])
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the toxicity probability ``score`` for each input row.

        Long texts are not truncated. Null and empty texts score the same as a text with no known terms.
        Null and duplicate ids are preserved.
        Extra columns are ignored regardless of name, and empty input returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(self.machine))
        return select_doc_texts(docs).mapInArrow(
            partial(_score_batches, broadcast_model), "doc_id bigint, score double"
        )


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 32-bit hashes of each text's words and stems, and the text index of each hash."""
    words = Words.folded(texts)
    doc_indices = words.owners()
    long_word_indices = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    stem_hashes = hash_spans(
        words.data,
        words.starts[long_word_indices],
        words.starts[long_word_indices] + STEM_BYTES,
    )
    hashes = (np.concatenate([words.hashes(), stem_hashes]) >> 32).view(np.int64)
    keys = np.sort(
        np.concatenate([doc_indices, doc_indices[long_word_indices]]) << 32 | hashes
    )
    keys = keys[find_run_starts(keys)]
    return keys.astype(np.int32), keys >> 32


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample documents and return their ``terms``, term count (``size``), ``label`` and a pseudorandom ``key``."""
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = aggregate(
        valid_labels,
        ["CAST(doc_id AS bigint) AS doc_id"],
        "max(CAST(toxic AS int)) > 0 AS label",
    )
    matched_labels = materialize(
        doc_labels.join(
            select_doc_texts(docs).select("doc_id").distinct(), "doc_id", "semi"
        )
    )
    sampled_labels = materialize(
        sample_balanced_by_label(matched_labels, max_examples, "doc_id")
    )
    # The sample size is bounded, so broadcast it to avoid shuffling the texts.
    texts = (
        select_doc_texts(docs)
        .where("text IS NOT NULL")
        .join(broadcast(sampled_labels), "doc_id")
    )
    examples = texts.mapInArrow(_extract_terms, _EXAMPLE_SCHEMA)
    return examples.selectExpr(
        "* EXCEPT (draw)",
        "xxhash64(draw, terms, buckets) AS key",
        "size(terms) AS size",
    )


def _collect_deduplicated_examples(
    examples: DataFrame, max_examples: int, max_terms: int
) -> pa.Table:
    """Collect one example per near-duplicate cluster, subject to ``max_examples`` and ``max_terms``.

    ``copies`` holds the cluster size. Only the terms of selected examples are sent to the driver.
    """
    metadata = examples.drop("terms").orderBy("key").limit(max_examples).toArrow()
    doc_indices = np.repeat(np.arange(len(metadata)), NEAR_DUPLICATE_CONFIG.bands)
    buckets = (
        metadata["buckets"].combine_chunks().flatten().to_numpy()
        ^ metadata["label"].to_numpy()[doc_indices]
    )
    _, first_indices, bucket_ids = np.unique(
        buckets, return_index=True, return_inverse=True
    )
    cluster_sizes = np.bincount(
        union_find(len(metadata), doc_indices, doc_indices[first_indices[bucket_ids]]),
        minlength=len(metadata),
    )
    is_selected = cluster_sizes > 0
    term_budget = max_terms
    for row_index, size in enumerate(metadata["size"].to_pylist()):
        is_selected[row_index] &= size <= term_budget
        term_budget -= size * is_selected[row_index]
    selected_keys = examples.sparkSession.createDataFrame(
        pa.table({"key": metadata["key"], "copies": cluster_sizes}).filter(is_selected)
    )
    return (
        examples.drop("buckets")
        .join(broadcast(selected_keys), "key")
        .distinct()
        .toArrow()
        .sort_by("key")
    )


def _extract_terms(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        terms, doc_indices = hash_terms(batch["text"])
        doc_terms = to_list_array(
            terms, np.searchsorted(doc_indices, np.arange(batch.num_rows + 1))
        )
        examples = batch.select(["draw", "label", "label_rows"]).append_column(
            "terms", doc_terms
        )
        yield examples.append_column(
            "buckets",
            pa.concat_batches(NEAR_DUPLICATE_CONFIG.sketch([batch]))["buckets"],
        )


def _score_batches(shared: Broadcast, batches: Batches) -> Batches:
    model = FactorizationMachine(*shared.value)
    vocab = pd.Index(model.terms)
    for batch in split_batches(batches):
        terms, doc_indices = hash_terms(batch["text"])
        term_indices = vocab.get_indexer(terms)
        log_odds, _ = model.log_odds(
            term_indices[term_indices >= 0],
            doc_indices[term_indices >= 0],
            batch.num_rows,
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": _sigmoid(log_odds)})


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _compute_term_values(
    toxic_counts: np.ndarray, total_counts: np.ndarray
) -> np.ndarray:
    toxic_rate = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    clean_counts = total_counts - toxic_counts
    g_statistic = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / (total_counts * expected_rate))
        for observed, expected_rate in (
            (toxic_counts, toxic_rate),
            (clean_counts, 1 - toxic_rate),
        )
    )
    log_ratio = np.log(
        (toxic_counts / toxic_rate + 1) / (clean_counts / (1 - toxic_rate) + 1)
    )
    return np.float32(
        BASE_TERM_VALUE
        + np.abs(log_ratio)
        / 4
        * (1 - SIGNIFICANCE_THRESHOLD / np.maximum(g_statistic, SIGNIFICANCE_THRESHOLD))
    )


def _train(
    hashes: np.ndarray,
    offsets: np.ndarray,
    is_toxic: np.ndarray,
    rank: int,
    steps: int,
    seed: int,
) -> FactorizationMachine:
    """Minimize logistic loss with AdaGrad over random mini-batches, updating only the terms in each batch."""
    term_indices, terms = pd.factorize(hashes)
    lengths = np.diff(offsets)
    rng = np.random.default_rng(seed)
    counts = (
        np.bincount(indices, minlength=len(terms))
        for indices in (term_indices[np.repeat(is_toxic, lengths)], term_indices)
    )
    model = FactorizationMachine(
        terms,
        _compute_term_values(*counts),
        np.zeros(len(terms), np.float32),
        0.05 * rng.standard_normal((rank, len(terms)), np.float32),
        np.log([(is_toxic.sum() + 0.9) / ((~is_toxic).sum() + 1)]),
    )
    weight_optimizer = _AdaGrad(model.weights[None], rate=3.0, penalty=0.001)
    factor_optimizer = _AdaGrad(model.factors, rate=1.0, penalty=0.02)
    bias_optimizer = _AdaGrad(model.bias[None], rate=3.0, penalty=0.0)
    for _ in range(steps if len(is_toxic) else 0):
        batch_docs = rng.integers(len(is_toxic), size=DOCUMENTS_PER_BATCH)
        batch_terms = term_indices[
            concat_ranges(offsets[batch_docs], lengths[batch_docs])
        ]
        doc_indices = np.repeat(np.arange(DOCUMENTS_PER_BATCH), lengths[batch_docs])
        log_odds, factor_sums = model.log_odds(
            batch_terms, doc_indices, DOCUMENTS_PER_BATCH
        )
        errors = _sigmoid(log_odds) - is_toxic[batch_docs]
        values = model.values[batch_terms]
        weight_gradients, other_factor_sums = (
            errors[doc_indices] * values,
            factor_sums[:, doc_indices] - model.factors[:, batch_terms] * values,
        )
        inverse_indices, active_terms = pd.factorize(batch_terms)
        weight_optimizer.step(
            active_terms, np.bincount(inverse_indices, weight_gradients)
        )
        factor_optimizer.step(
            active_terms,
            np.array(
                [
                    np.bincount(inverse_indices, row)
                    for row in weight_gradients * other_factor_sums
                ]
            ),
        )
        bias_optimizer.step([0], errors.sum())
    return model


class _AdaGrad:
    """Sparse AdaGrad optimizer. Each column's learning rate decays as its squared gradients accumulate."""

    def __init__(self, params: np.ndarray, rate: float, penalty: float) -> None:
        self._array = params
        self._rate = rate
        self._penalty = penalty
        self._squares = np.ones(params.shape[1], np.float32)

    def step(self, columns: np.ndarray | list[int], gradient: np.ndarray) -> None:
        gradient = gradient + self._penalty * self._array[:, columns]
        self._squares[columns] += (gradient * gradient).sum(axis=0)
        self._array[:, columns] -= (
            self._rate * gradient / np.sqrt(self._squares[columns])
        )
