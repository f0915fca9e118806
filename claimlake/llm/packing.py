"""Pack documents into training sequences along a space-filling curve.

Each document's bag of tokens is projected to a low-dimensional vector. Sorting the vectors along a
Hilbert curve places similar documents together, and the resulting token stream is split into
fixed-length sequences. Only document IDs and sort keys are sorted; the tokens are materialized once
and joined to their positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.frames import whole_text
from claimlake.llm.tokens import worker_encoder
from claimlake.llm.words import sizes_to_offsets, concat_ranges, mix64
from claimlake.llm.workers import with_arrow_columns
from claimlake.operators import aggregate
from claimlake.operators.ordering import with_exclusive_running_sum
from claimlake.sources.scratch import materialize

_DIMENSIONS = 4
_BITS = 15
_PLACEMENT_COLUMNS = (
    "copy",
    "curve_key",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
)


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            invert = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - invert)
            axes[0] ^= low_mask * invert | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


@lru_cache(maxsize=1)
def _projection_matrix(vocabulary_size: int) -> np.ndarray:
    """Build a projection matrix with a hash-derived weight in [-1, 1] per dimension and token."""
    hashes = mix64(np.arange(_DIMENSIONS * vocabulary_size, dtype=np.uint64))
    return (hashes.view(np.int64) / 2.0**63).reshape(_DIMENSIONS, vocabulary_size)


def _curve_keys(
    ids: np.ndarray, offsets: np.ndarray, vocabulary_size: int
) -> np.ndarray:
    """Project each document's token counts, normalize to unit length and return the Hilbert key."""
    vectors = np.stack(
        [
            np.add.reduceat(axis[ids], offsets[:-1])
            for axis in _projection_matrix(vocabulary_size)
        ],
        1,
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return hilbert_keys(np.rint((vectors + 1) / 2 * ((1 << _BITS) - 1)), _BITS)


def _as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (byte_offsets, ids))]
    )


def _tokenize_documents(docs: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    """Return each document's curve key and token IDs, stored as uint16 if the vocabulary fits, else uint32."""

    def tokenize(texts: pa.Array) -> tuple:
        encoder = worker_encoder(tokenizer_file)
        vocabulary_size = max(encoder.vocabulary_size, eos_id + 1)
        ids, offsets = encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        compact_ids = ids.astype("<u2" if vocabulary_size <= 1 << 16 else "<u4")
        return (
            _curve_keys(ids.astype(np.intp), offsets, vocabulary_size),
            np.diff(offsets),
            _as_binary(compact_ids, offsets),
        )

    tokenized = with_arrow_columns(
        docs,
        tokenize,
        "curve_key long, doc_tokens long, ids binary",
        whole_text("text"),
    )
    return tokenized.select("doc_id", "curve_key", "doc_tokens", "ids")


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, sequence_length: int
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, based on their `position` in the token stream."""
    positions = batch["position"].to_numpy()
    sizes = batch["doc_tokens"].to_numpy()
    first_sequence_ids = positions // sequence_length
    piece_counts = (positions + sizes - 1) // sequence_length - first_sequence_ids + 1
    doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
    sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
    piece_starts = np.maximum(sequence_ids * sequence_length, positions[doc_indices])
    lengths = (
        np.minimum(
            (sequence_ids + 1) * sequence_length, (positions + sizes)[doc_indices]
        )
        - piece_starts
    )
    id_bytes = b"".join(batch["ids"].to_pylist())
    ids = np.frombuffer(id_bytes, f"<u{len(id_bytes) // sizes.sum()}").astype("<u4")
    passthrough_columns = {
        name: batch[name].take(doc_indices)
        for name in ("doc_id", "copy", "curve_key", "doc_tokens")
    }
    return pa.record_batch(
        {
            **passthrough_columns,
            "start": piece_starts - positions[doc_indices],
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "ids": _as_binary(ids, sizes_to_offsets(lengths)),
        }
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, sequence_length: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Every sequence except the last is full. Each document is encoded as its token IDs followed by
    `eos_id`, so a null or empty text yields only `eos_id`. A piece holds `length` of the document's
    `doc_tokens` tokens, beginning at `start`, stored in `ids` as little-endian uint32 values. It is
    placed at `offset` within the zero-based `sequence_id`.

    Rows with the same `doc_id`, including null, are numbered by `copy`. Sorting by `copy` before
    `curve_key` keeps intentional duplicates of a document apart. Ties on `curve_key` are broken by
    `doc_id`, so the result does not depend on partitioning. Other columns are dropped.
    `tokenizer_file` must be readable from every executor.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    tokenized = materialize(
        _tokenize_documents(docs, tokenizer_file, eos_id).selectExpr(
            "*", "xxhash64(ids) AS content", "monotonically_increasing_id() AS row"
        )
    )
    tiebreakers = ["content", "row"]
    numbered = with_exclusive_running_sum(
        tokenized.drop("ids"), ["doc_id"], tiebreakers, "1", "copy"
    )
    positioned = with_exclusive_running_sum(
        numbered,
        [],
        ["copy", "curve_key", "doc_id", *tiebreakers],
        "doc_tokens",
        "position",
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_at_sequence_boundaries(batch, sequence_length) for batch in batches
        )

    columns = [
        tokenized.select("doc_id").schema.toDDL(),
        *(f"{name} long" for name in _PLACEMENT_COLUMNS),
        "ids binary",
    ]
    return tokenized.join(
        positioned.select("row", "copy", "position"), "row"
    ).mapInArrow(split_documents, ", ".join(columns))


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, `ids` and the `piece_offsets` for attention masks.

    A short sequence is padded to `sequence_length` unless its own length is a power of two.
    """
    sequences = aggregate(
        pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        pieces="array_sort(collect_list(struct(offset, ids)))",
    )
    padded_bytes = F.expr(
        f"int(4 * if(bit_count(n_tokens) = 1, n_tokens, {sequence_length}))"
    )
    concatenated_ids = F.expr(
        "aggregate(pieces.ids, X'', (head, more) -> concat(head, more))"
    )
    ids = F.rpad(concatenated_ids, padded_bytes, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        F.col("pieces.offset").alias("piece_offsets"),
    )
