"""Language identification with a byte-level bidirectional GRU.

The network predicts language probabilities for each byte from its left and right context, and a
document's probabilities are the mean over its bytes. Texts are split into segments that are batched
into one matrix, so a long text costs no more per byte than many short ones. The network is trained in
NumPy using backpropagation through time. An extra class represents scripts absent from the training
data, so text in an unseen script scores low for every language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from placeflow.llm.batches import (
    Batches,
    to_flat_bytes,
    split_batches,
    concat_ranges,
    find_run_starts,
    select_doc_texts,
    use_small_batches,
)
from placeflow.llm.training import Adam, sample_balanced_by_label

UNDETERMINED = "und"
SEGMENT_BYTES = 64
SEGMENTS_PER_BATCH = 512
TRAINING_LANES, FOREIGN_LANES = 64, 6

# Padding after the end of a text. It leaves the hidden state unchanged.
_PAD_SYMBOL = 256
# UTF-8 multi-byte lead bytes start at this value; bytes from 128 up to it are continuation bytes.
_FIRST_LEAD_BYTE = 0xC0


class Network(NamedTuple):
    """GRU weights. The first axis of ``inputs`` and ``recurrent`` indexes the gate: update, reset, candidate.

    Their second axis, and the first axis of ``readout``, indexes the direction. The update and reset gates
    use a hard sigmoid, which is several times cheaper than the logistic sigmoid.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "Network":
        def sample_normal(std: float, *shape: int) -> np.ndarray:
            return std * rng.standard_normal(shape, np.float32)

        inputs = sample_normal(1.0, 3, 2, _PAD_SYMBOL + 1, hidden_size) * np.float32(
            [0.05, 0.05, 0.5]
        ).reshape(3, 1, 1, 1)
        inputs[0] -= 0.3
        inputs[0, :, _PAD_SYMBOL] = -1000
        recurrent = sample_normal(0.2 / hidden_size, 3, 2, hidden_size, hidden_size)
        return cls(
            inputs,
            recurrent,
            sample_normal(0.3, 2, hidden_size, num_classes),
            np.zeros(num_classes, np.float32),
        )

    def run(
        self, symbols: np.ndarray, tape: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (class, position, segment) probabilities and bidirectional states for (position, segment) symbols.

        If ``tape`` is given, each step appends the activations that ``gradients`` needs.
        """
        hidden_size = self.recurrent.shape[-1]
        embeddings = self.inputs.reshape(3, -1, hidden_size)
        indices = _embedding_indices(symbols)
        state = np.zeros((2, symbols.shape[1], hidden_size), embeddings.dtype)
        states = np.empty((2, *symbols.shape, hidden_size), embeddings.dtype)
        for step, step_indices in enumerate(indices):
            gates = embeddings.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            gates[:2] += hidden_proj[:2]
            gates[:2] += 0.5
            update, reset = np.minimum(
                np.maximum(gates[:2], 0, out=gates[:2]), 1, out=gates[:2]
            )
            candidate = np.tanh(gates[2] + reset * hidden_proj[2])
            if tape is not None:
                tape.append((state, update, reset, candidate, hidden_proj[2]))
            state = state + update * (candidate - state)
            states[0, step], states[1, -1 - step] = state
        flat_states = states.reshape(2, -1, hidden_size)
        scores = (
            self.readout[0].T @ flat_states[0].T
            + self.readout[1].T @ flat_states[1].T
            + self.bias[:, None]
        )
        scores = np.exp(scores - scores.max(axis=0))
        return (scores / scores.sum(axis=0)).reshape(-1, *symbols.shape), states

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean per-byte cross-entropy loss, given one label per segment."""
        tape, hidden_size = [], self.recurrent.shape[-1]
        grad_logits, states = self.run(symbols, tape)
        grad_logits[labels, :, np.arange(len(labels))] -= 1
        grad_logits *= (symbols != _PAD_SYMBOL) / np.float32(
            (symbols != _PAD_SYMBOL).sum()
        )
        grad_logits = grad_logits.reshape(len(grad_logits), -1)
        grad_output = (grad_logits.T @ self.readout.swapaxes(1, 2)).reshape(
            states.shape
        )
        grad_output[1] = grad_output[1, ::-1]

        grad_gates = np.empty(
            (3, len(tape), 2, symbols.shape[1], hidden_size), states.dtype
        )
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = 0
        for step, (state, update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(tape))
        ):
            grad_state = grad_state + grad_output[:, step]
            grad_candidate = grad_state * update * (1 - candidate * candidate)
            grad_update = (
                grad_state * (candidate - state) * ((update > 0) & (update < 1))
            )
            grad_reset = grad_candidate * hidden_proj * ((reset > 0) & (reset < 1))
            grad_gates[:, step] = grad_update, grad_reset, grad_candidate
            grad_hidden_proj = np.stack(
                [grad_update, grad_reset, grad_candidate * reset]
            )
            grad_recurrent += state.swapaxes(1, 2) @ grad_hidden_proj
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        flat_indices = (
            hidden_size * _embedding_indices(symbols)[..., None]
            + np.arange(hidden_size)
        ).ravel()
        grad_inputs = np.array(
            [
                np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
                for grad in grad_gates
            ],
            states.dtype,
        )
        grad_readout = (grad_logits @ states.reshape(2, -1, hidden_size)).swapaxes(1, 2)
        return Network(
            grad_inputs.reshape(self.inputs.shape),
            grad_recurrent,
            grad_readout,
            grad_logits.sum(axis=1),
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = 8000,
        hidden_size: int = 8,
        steps: int = 300,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang`` from at most ``max_examples`` rows, skipping rows that lack either.

        All languages are weighted equally. Each update uses segments extracted on the executors from random
        offsets in the sampled texts, regardless of length. The default ``hidden_size`` (units per direction)
        and ``steps`` (updates) suit a handful of languages; increase both for more.
        """
        texts = docs.where("text <> ''").selectExpr(
            "text", "xxhash64(text) AS id", "CAST(lang AS string) AS label"
        )
        sample = sample_balanced_by_label(
            texts.drop("text"), max_examples, "id"
        ).toArrow()
        sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
        languages, label_starts, label_counts = np.unique(
            sample["label"].to_pylist(), return_index=True, return_counts=True
        )
        rng = np.random.default_rng(seed)
        network = Network.random(hidden_size, len(languages) + 1, rng)
        if not len(languages):
            return cls((), network)

        labels_by_step = rng.integers(len(languages), size=(steps, TRAINING_LANES))
        sampled_ids = sample["id"].to_numpy()[
            label_starts[labels_by_step] + rng.integers(label_counts[labels_by_step])
        ]
        data, offsets = to_flat_bytes(_sample_segments(texts, sampled_ids.ravel(), rng))
        optimizer = Adam(network)
        unseen_lead_bytes = np.setdiff1d(
            np.arange(_FIRST_LEAD_BYTE, 256), data[data >= _FIRST_LEAD_BYTE]
        )
        for step, labels in enumerate(labels_by_step):
            bounds = offsets[step * TRAINING_LANES : (step + 1) * TRAINING_LANES + 1]
            symbols = np.hstack(
                [
                    _build_segment_matrix(data, bounds[:-1], bounds[1:]),
                    _generate_unknown_script_segments(unseen_lead_bytes, rng),
                ]
            )
            labels = np.append(labels, [len(languages)] * FOREIGN_LANES)
            optimizer.step(
                network.gradients(symbols, labels), 0.03 * (1 - step / steps)
            )
        return cls(tuple(languages.tolist()), network)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most likely language (``lang_pred``) and its probability (``score``) for each row.

        Texts are never truncated. Ties go to the language that sorts first. Texts that are null or contain
        no letters are labelled ``und`` with score 0, as are all texts if the model has no languages.
        Null and duplicate ids are preserved.
        Extra columns are ignored regardless of name. Empty input gives an empty result.
        """
        return (
            select_doc_texts(docs)
            .select("doc_id", self.verdict("text").alias("verdict"))
            .select("doc_id", "verdict.*")
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.4) -> DataFrame:
        """Keep documents that score at least ``min_score`` for one of the model's languages.

        The default threshold keeps texts split evenly between two languages. If the model has no languages,
        only texts without letters are dropped.
        All columns are preserved regardless of name. Empty input gives an empty result.
        """
        if not self.languages:
            return docs.where(col("text").rlike(r"\p{L}"))
        use_small_batches(docs.sparkSession)
        return docs.where(
            self.verdict("text")["score"] >= max(min_score, np.finfo(float).tiny)
        )

    def passages(self, docs: DataFrame, radius_bytes: int = 128) -> DataFrame:
        """Return one row per monolingual span: ``doc_id``, ``start``, ``end``, ``lang_pred`` and ``score``.

        Each character is assigned the most likely language within ``radius_bytes``, or ``und`` for an unseen
        script. Ties go to the language that sorts first. The half-open character ranges cover the entire text.
        Texts that are null or contain no letters produce no rows. Null and duplicate ids are preserved.
        Extra columns are ignored regardless of name. Empty input gives an empty result.
        """
        schema = (
            "doc_id bigint, start bigint, end bigint, lang_pred string, score double"
        )
        docs_with_letters = select_doc_texts(docs).where(col("text").rlike(r"\p{L}"))
        return docs_with_letters.mapInArrow(
            partial(_detect_passages, self, radius_bytes), schema
        )

    def verdict(self, text: str | Column) -> Column:
        """Return the prediction as a struct column with ``lang_pred`` and ``score`` fields."""

        def predict_language(texts: pa.Array) -> pa.Array:
            return _classify_texts(self, texts)

        return arrow_udf(predict_language, "lang_pred string, score double")(text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a (text, language) array of probabilities averaged over each text's bytes, with zeros for empty texts."""
        data, offsets = to_flat_bytes(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for text_idx, probs, byte_mask in _predict_segments(
            self.network, data, offsets
        ):
            np.add.at(totals, text_idx, (probs[:-1] * byte_mask).sum(axis=1).T)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]


def _sample_segments(
    texts: DataFrame, ids: np.ndarray, rng: np.random.Generator
) -> pa.Array:
    """For each id, extract a segment at a random offset in the corresponding text."""
    draws = pa.table(
        {"id": ids, "number": np.arange(len(ids)), "share": rng.random(len(ids))}
    )
    start_expr = (
        f"1 + int(share * greatest(octet_length(text) - {SEGMENT_BYTES // 4}, 1))"
    )
    sampled_texts = texts.join(
        broadcast(texts.sparkSession.createDataFrame(draws)), "id"
    )
    segments = sampled_texts.selectExpr(
        "number", f"substring(binary(text), {start_expr}, {SEGMENT_BYTES}) AS segment"
    )
    # Duplicate texts yield identical segments, so keep one per draw.
    return (
        segments.groupBy("number")
        .agg(F.min("segment"))
        .toArrow()
        .sort_by("number")[1]
        .combine_chunks()
    )


def _predict_segments(
    network: Network, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text indices, probabilities and non-padding mask for each batch of segments."""
    segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
    text_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = offsets[text_idx] + SEGMENT_BYTES * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    for low in range(0, len(starts), SEGMENTS_PER_BATCH):
        batch_slice = slice(low, low + SEGMENTS_PER_BATCH)
        symbols = _build_segment_matrix(
            data, starts[batch_slice], offsets[text_idx[batch_slice] + 1]
        )
        yield text_idx[batch_slice], network.run(symbols)[0], symbols != _PAD_SYMBOL


def _detect_passages(model: LanguageModel, reach: int, batches: Batches) -> Batches:
    class_names = pa.array([*model.languages, UNDETERMINED])
    for batch in split_batches(batches):
        data, offsets = to_flat_bytes(batch["text"])
        byte_probs = (
            probs.T[byte_mask.T]
            for _, probs, byte_mask in _predict_segments(model.network, data, offsets)
        )
        prefix_sums = np.concatenate(
            [np.zeros((1, len(class_names))), *byte_probs]
        ).cumsum(axis=0)
        char_offsets = np.flatnonzero((data < 128) | (data >= _FIRST_LEAD_BYTE))
        text_starts = np.searchsorted(char_offsets, offsets)
        text_idx = np.repeat(np.arange(batch.num_rows), np.diff(text_starts))
        low, high = (
            np.clip(char_offsets + delta, offsets[text_idx], offsets[text_idx + 1])
            for delta in (-reach, reach + 1)
        )
        labels = (prefix_sums[high] - prefix_sums[low]).argmax(axis=1)

        char_bounds = np.append(find_run_starts(text_idx, labels), len(char_offsets))
        text_idx, labels, byte_bounds = (
            text_idx[char_bounds[:-1]],
            labels[char_bounds[:-1]],
            np.append(char_offsets, len(data))[char_bounds],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "start": char_bounds[:-1] - text_starts[text_idx],
                "end": char_bounds[1:] - text_starts[text_idx],
                "lang_pred": class_names.take(labels),
                "score": np.minimum(
                    (
                        prefix_sums[byte_bounds[1:], labels]
                        - prefix_sums[byte_bounds[:-1], labels]
                    )
                    / np.diff(byte_bounds),
                    1,
                ),
            }
        )


def _classify_texts(model: LanguageModel, texts: pa.Array) -> pa.Array:
    probs = np.zeros((len(texts), 1 + len(model.languages)))
    if model.languages and len(texts):
        batches = split_batches([pa.record_batch({"text": texts})])
        probs[:, 1:] = np.concatenate(
            [model.probabilities(batch["text"]) for batch in batches]
        )
    probs *= (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)[:, None]
    )
    predictions = pa.array([UNDETERMINED, *model.languages]).take(probs.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [predictions, np.minimum(probs.max(axis=1), 1)], ["lang_pred", "score"]
    )


def _build_segment_matrix(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a (position, segment) array of the bytes from ``starts``, padded from ``ends`` onwards."""
    positions = starts + np.arange(SEGMENT_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int64(_PAD_SYMBOL)
    )


def _generate_unknown_script_segments(
    lead_bytes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Simulate an unseen script with random two- to four-byte characters that use the given lead bytes."""
    shape = SEGMENT_BYTES, FOREIGN_LANES
    is_lead_byte = np.arange(SEGMENT_BYTES)[:, None] % rng.integers(
        2, 5, FOREIGN_LANES
    ) == rng.integers(2)
    return np.where(
        is_lead_byte,
        rng.choice(lead_bytes, shape),
        rng.integers(128, _FIRST_LEAD_BYTE, shape),
    )


def _embedding_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the embedding table row index for each (step, direction, segment)."""
    return np.stack([symbols, symbols[::-1] + _PAD_SYMBOL + 1], axis=1)
