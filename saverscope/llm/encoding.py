"""Encode text to token ids from a `tokenizers` definition, caching the ids of each distinct word.

A byte-level BPE tokenizer never merges across the boundary before a word's leading space, so texts
are split there and each worker caches the ids per word. Any other tokenizer encodes whole texts.
Both paths produce the same ids as the library.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Fits about 800,000 words. Their token ids use about the same amount of memory on top of this.
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 256

# Bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.zeros(256, bool)
_IS_WHITESPACE_LEAD_BYTE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the cached encoder shared by all tasks in a worker process."""
    return Encoder(definition)


class Encoder:
    """Encodes whole texts, with no special tokens added, no truncation and no padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._id_type = np.min_scalar_type(self.largest_id)
        self._is_cuttable = _supports_per_word_encoding(json.loads(definition))
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        # A byte-level token has one character per byte, so its length is its size in bytes.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, decoding invalid UTF-8 as replacement characters."""
        if not self._is_cuttable:
            return [self._ids([text.decode(errors="replace")]) for text in texts]
        texts = [
            raw if raw.isascii() else raw.decode(errors="replace").encode()
            for raw in texts
        ]
        words, word_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        _, offsets, values = (
            self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(offsets, np.int64)[word_offsets] // self._id_type.itemsize
        )
        ids = np.frombuffer(values, self._id_type, token_offsets[-1])
        return [ids[start:end] for start, end in zip(token_offsets, token_offsets[1:])]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, caching new words if they fit."""
        word_indices = pc.index_in(self._known_words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )

        new_words = words.take(cache_misses)
        batches = batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        new_ids = pa.array(
            (ids for batch in batches for ids in self._encode_words(batch)), words.type
        )
        all_ids = pa.concat_arrays([self._known_ids, new_ids])
        if self._known_words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = all_ids
        return all_ids.take(cache_indices)

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words in one tokenizer call, then split the ids per word using byte offsets."""
        ids = self._ids([word.decode() for word in words])
        token_ends = np.cumsum(self._token_bytes[ids])
        word_ends = np.cumsum(list(map(len, words)))
        ends = (
            np.searchsorted(token_ends, word_ends, side="right") * ids.itemsize
        ).tolist()
        packed = ids.tobytes()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    def _ids(self, parts: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self._id_type)


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE that encodes each byte exactly once."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            _is_plain_added_token(token)
            for token in definition.get("added_tokens") or []
        )
    )


def _is_plain_added_token(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token.get(option) for option in ("lstrip", "rstrip", "single_word")
    )
    return not is_context_sensitive and all(
        "!" <= char <= "~" for char in added_token["content"]
    )


def _split_into_words(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including their leading spaces, and each text's offset into that array."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices] = ~_IS_WHITESPACE_LEAD_BYTE[data[space_indices + 1]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, text_offsets)
