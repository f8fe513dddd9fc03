"""Wrappers for pretrained tokenizers that encode and cache individual pre-tokens.

A *pre-token* is a span of text whose boundaries no token can cross, so a text's tokens are the
concatenation of its pre-tokens' tokens. Most pre-tokens repeat, which makes caching effective. Texts
are split only where the tokenizer's rules guarantee identical output. For other tokenizers, the whole
text is treated as one pre-token, which is slower but yields the same tokens.
"""

import json
import os
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from placeflow.llm.batches import to_flat_bytes, from_flat_bytes, lengths_to_offsets
from placeflow.llm.pre_token_table import (
    MAX_KEY_BYTES,
    drop_values_from,
    insert,
    look_up,
    create_table,
)

ID_BYTES = 4
# Maximum number of pre-tokens cached per worker (about 40 MB).
CACHE_ENTRIES = 500_000

_SPACE = ord(" ")
_WORDS_PER_CALL = 200


@dataclass(frozen=True)
class SharedTokenizer:
    """A ``.json`` or ``.model`` tokenizer that is read on the driver and broadcast to the workers."""

    state: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        """Load and broadcast a tokenizer file, resolving relative paths against ``TOKENIZER_DIR``."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        return cls(
            spark.sparkContext.broadcast(
                {"suffix": file.suffix, "content": file.read_bytes()}
            )
        )

    def encoder(self) -> "Encoder":
        """Return the per-process encoder, stored in the broadcast value so its cache is reused across tasks."""
        state = self.state.value
        if "encoder" not in state:
            state["encoder"] = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}[
                state["suffix"]
            ](state["content"])
        return state["encoder"]


class Encoder:
    """Splits texts into pre-tokens and encodes them using a bounded cache."""

    def __init__(self) -> None:
        self._cache = create_table(3 * CACHE_ENTRIES // 2)
        self._cached_ids = pa.array([], pa.binary())

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all pre-tokens in order and each text's offset into them. Null texts are treated as empty."""
        data, offsets = to_flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = self._cuts(data[:-2], data[1:-1], data[2:])
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_flat_bytes(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, packed as little-endian uint32 values."""
        if len(self._cached_ids) == CACHE_ENTRIES:
            # Evict the newer half, since pre-tokens seen first are more likely to be frequent.
            self._cached_ids = self._cached_ids[: CACHE_ENTRIES // 2]
            drop_values_from(self._cache, CACHE_ENTRIES // 2)
        cache_indices = look_up(self._cache, pre_tokens)
        misses = pre_tokens.filter(cache_indices < 0)
        encoded = self._encode(misses)
        free_slots = CACHE_ENTRIES - len(self._cached_ids)
        to_cache = np.flatnonzero(pc.binary_length(misses).to_numpy() <= MAX_KEY_BYTES)[
            :free_slots
        ]
        insert(
            self._cache,
            misses.take(to_cache),
            len(self._cached_ids) + np.arange(len(to_cache)),
        )
        self._cached_ids = pa.concat_arrays([self._cached_ids, encoded.take(to_cache)])
        return _interleave(
            cache_indices < 0,
            encoded,
            self._cached_ids.take(cache_indices[cache_indices >= 0]),
        )

    def _cuts(
        self, before: np.ndarray, current: np.ndarray, after: np.ndarray
    ) -> np.ndarray | bool:
        """Return whether a pre-token can start at each byte, given the adjacent bytes."""
        raise NotImplementedError

    def _encode(self, pre_tokens: pa.Array) -> pa.Array:
        raise NotImplementedError


class _JsonEncoder(Encoder):
    """Encoder for Hugging Face ``.json`` tokenizers.

    Byte-level BPE always splits before a word's leading space, and between a letter and punctuation or a newline.
    """

    _MARKS = b".,;:!?\n"
    # UTF-8 lead bytes of non-ASCII whitespace characters.
    _WIDE_SPACES = b"\xc2\xe1\xe2\xe3"

    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        rules = json.loads(content)
        pre_tokenizer = rules["pre_tokenizer"] or {}
        model = rules["model"]
        added_tokens = rules["added_tokens"]
        self._may_cut = (
            (
                rules["normalizer"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("add_prefix_space"),
            )
            == (None, "ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and model.get("type") == "BPE"
            and not (
                model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(
                set(token["content"].encode()) & {_SPACE, *self._MARKS}
                for token in added_tokens
            )
        )
        token_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        token_lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self._token_bytes = np.array(
            [
                token_lengths.get(token_id, 0)
                for token_id in range(max(token_lengths) + 1)
            ]
        )
        ambiguous_bytes = self._WIDE_SPACES + bytes(
            token["content"].encode()[0] for token in added_tokens
        )
        self._opens_word = np.array(
            [byte > _SPACE and byte not in ambiguous_bytes for byte in range(256)]
        )
        self._is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
        self._is_mark = np.array([byte in self._MARKS for byte in range(256)])

    def _cuts(
        self, before: np.ndarray, current: np.ndarray, after: np.ndarray
    ) -> np.ndarray | bool:
        return self._may_cut and (
            (current == _SPACE) & self._opens_word.take(after)
            | self._is_letter.take(before) & self._is_mark.take(current)
        )

    def _encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode pre-tokens, concatenating those the tokenizer will split again to amortize per-call overhead."""
        data, offsets = to_flat_bytes(pre_tokens)
        first_bytes = data[offsets[:-1]]
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        starts_word = (
            (first_bytes == _SPACE) & self._opens_word[second_bytes] & self._may_cut
        )
        data, offsets = to_flat_bytes(pre_tokens.filter(starts_word))
        texts = _to_strings(
            from_flat_bytes(data, np.append(offsets[:-1:_WORDS_PER_CALL], len(data)))
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, texts)), "<u4")
        encoded_words = from_flat_bytes(
            ids,
            ID_BYTES
            * np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets),
        )
        return _interleave(
            starts_word,
            encoded_words,
            _pack_ids(
                list(map(self._ids, _to_strings(pre_tokens.filter(~starts_word))))
            ),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _SentencePieceEncoder(Encoder):
    """Encoder for SentencePiece ``.model`` tokenizers.

    If no piece contains a space after a non-space character, each run of spaces starts a pre-token.
    The model prepends a space to each text, so ``cut`` does the same. ``_encode`` strips the leading
    space because the model adds it back.
    """

    # Last UTF-8 byte of the whitespace marker (U+2581), which also counts as a space in input text.
    _SIGN_END = "▁".encode()[-1]

    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        preserves_text = self._model.normalize("a  \t ﬁ ") == "▁a▁▁\t ﬁ▁"
        self._may_cut = preserves_text and not any(
            re.search("[^▁]▁", piece) for piece in pieces
        )

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        return super().cut(pc.utf8_replace_slice(texts, 0, 0, " "))

    def _cuts(
        self, before: np.ndarray, current: np.ndarray, after: np.ndarray
    ) -> np.ndarray | bool:
        return self._may_cut and (current == _SPACE) & (before != _SPACE) & (
            before != self._SIGN_END
        )

    def _encode(self, pre_tokens: pa.Array) -> pa.Array:
        return _pack_ids(
            self._model.encode(
                [text[1:] for text in _to_strings(pre_tokens)], num_threads=1
            )
        )


def _to_strings(pre_tokens: pa.Array) -> list[str]:
    return pre_tokens.view(pa.string()).to_numpy(zero_copy_only=False).tolist()


def _pack_ids(id_lists: list[list[int]]) -> pa.Array:
    ids = pa.array(id_lists, pa.list_(pa.uint32()))
    return from_flat_bytes(
        ids.values.to_numpy(), ID_BYTES * ids.offsets.to_numpy().astype(np.int64)
    )


def _interleave(mask: np.ndarray, selected: pa.Array, others: pa.Array) -> pa.Array:
    """Merge two arrays that were split by ``mask`` back into their original order."""
    indices = np.where(mask, np.cumsum(mask), len(selected) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([selected, others]).take(indices)
