"""Encode batches of texts as token IDs using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimlake.llm.words import Words, sizes_to_offsets, concat_ranges

_SPACING_PROBE = " It's  a\ttest,\nin 2 parts.\r\n\x0b\x0cÉté ́x "


class BatchEncoder:
    """Produces the same IDs as the tokenizer, without special tokens, padding or truncation.

    A tokenizer that discards whitespace encodes each word independently. In that case, the IDs of up
    to `max_cached_words` words are cached and only new words are encoded, which is many times faster.
    """

    def __init__(self, tokenizer_file: str, max_cached_words: int = 3_000_000):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        encoded_text = self._encode([_SPACING_PROBE])
        encoded_words = self._encode(_SPACING_PROBE.split())
        self._by_word = np.array_equal(encoded_text[0], encoded_words[0])
        self._remembered_words = max_cached_words
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._starts = np.empty(0, np.int32)
        self._sizes = np.empty(0, np.int32)
        self._ids = np.empty(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _learn(self, words: Words, unique_indices: np.ndarray) -> np.ndarray:
        """Return the cache index of each given distinct word, encoding and caching any misses."""
        if max(len(self._hashes), len(self._ids) // 8) > self._remembered_words:
            self._forget()
        order = np.argsort(words.hashes[unique_indices])
        hashes = words.hashes[unique_indices[order]]
        positions = np.searchsorted(self._hashes, hashes)
        is_miss = positions == np.searchsorted(self._hashes, hashes, side="right")
        ids, sizes = self._encode(
            words.spell(unique_indices[order[is_miss]]).to_pylist()
        )
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
        self._starts = np.insert(
            self._starts,
            positions[is_miss],
            len(self._ids) + sizes_to_offsets(sizes)[:-1],
        )
        self._sizes = np.insert(self._sizes, positions[is_miss], sizes)
        self._ids = np.concatenate([self._ids, ids])
        cache_indices = np.empty_like(positions)
        cache_indices[order] = positions + np.cumsum(is_miss) - is_miss
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids, sizes = self._encode(texts.to_pylist())
            return ids, sizes_to_offsets(sizes)
        words = Words(texts)
        unique_indices, inverse_indices = words.distinct()
        cache_indices = self._learn(words, unique_indices)
        starts = self._starts[cache_indices][inverse_indices]
        sizes = self._sizes[cache_indices][inverse_indices]
        return (
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[words.bounds],
        )


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str) -> BatchEncoder:
    """Return the encoder shared by a worker process's tasks, single-threaded by default as each has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchEncoder(tokenizer_file)
