"""Split batches of texts into words using NumPy arrays, without creating a Python object per word.

Words are delimited by ASCII whitespace. Words and n-grams are compared by hash.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# SplitMix64 constants: the increment and the finalizer multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixing function."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


class Words:
    """The words in a batch of non-null texts. Text i spans word indices `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array):
        lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.text_bounds = sizes_to_offsets(pc.binary_length(lines).to_numpy())
        content = np.frombuffer(lines.buffers()[2], np.uint8, self.text_bounds[-1])
        self.data = np.concatenate([content, np.full(8, ord(" "), np.uint8)])
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.sizes = boundaries[1::2] - self.starts
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def load(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset in `starts` as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        starts, sizes = self.starts, self.sizes
        hashes = mix64(
            self.load(starts, sizes) ^ (sizes.view(np.uint64) * _GOLDEN_GAMMA)
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ self.load(starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : starts[index] + sizes[index]]
            )
        return hashes

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of one occurrence of each distinct word, and the inverse indices for all words."""
        encoded = pa.array(self.hashes).dictionary_encode()
        inverse_indices = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[inverse_indices] = np.arange(len(inverse_indices))
        return unique_indices, inverse_indices

    def spell(self, word_indices: np.ndarray) -> pa.StringArray:
        """Return the words at the given indices as strings."""
        sizes = self.sizes[word_indices]
        content = self.data[concat_ranges(self.starts[word_indices], sizes)]
        offsets = sizes_to_offsets(sizes).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(word_indices), pa.py_buffer(offsets), pa.py_buffer(content)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the `width`-word window starting at each word, and a mask of complete windows.

        Windows never cross text boundaries; they are truncated at the end of each text.
        """
        num_words = len(self.hashes)
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(num_words)
        hashes = self.hashes.copy()
        for step in range(1, width):
            hashes *= _FIRST_MULTIPLIER
            hashes[:-step] += self.hashes[step:] * (remaining[:-step] > step)
        return mix64(hashes), remaining >= width

    def code_points(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within the corresponding texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_bounds[text_indices]
        continuation_counts = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - continuation_counts
