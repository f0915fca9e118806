import os
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimlake.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from claimlake.llm.queries import default_tokenizer_file
from claimlake.llm.tokens import BatchEncoder
from tests.llm.corpus import (
    ODD_DOCUMENTS,
    SYLLABLES,
    make_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.results import sort_rows, rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

SEQUENCE_LENGTH = 256
PROSE_DOCS = [
    (n, generate_prose(n, 300, lang), lang, "web")
    for n, lang in enumerate(list(SYLLABLES) * 20)
]
DOCS = PROSE_DOCS + ODD_DOCUMENTS


@pytest.fixture(scope="module")
def pieces(spark):
    docs = with_conflicting_columns(make_df(spark, DOCS), "ids", "copy", "position")
    return (
        pack_documents(docs, default_tokenizer_file(), SEQUENCE_LENGTH)
        .orderBy("sequence_id", "offset")
        .collect()
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("remembered_words", [50, 100_000])
def test_batch_encoder_matches_reference_tokenizer(name, remembered_words):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = BatchEncoder(tokenizer_path, remembered_words)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for batch in (
        ODD_DOCUMENTS[:3],
        PROSE_DOCS[:9],
        ODD_DOCUMENTS[:6],
        PROSE_DOCS[5:14],
    ):
        texts = [text or "" for _, text, *_ in batch]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected


def test_pieces_reconstruct_every_document(pieces):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id, piece["copy"], piece.doc_tokens]
        assert (piece.start, 4 * piece.length) == (len(token_ids), len(piece.ids))
        token_ids += np.frombuffer(piece.ids, "<u4").tolist()
    expected = [
        (row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1])
        for row in DOCS
    ]
    assert sort_rows(
        (key[0], token_ids) for key, token_ids in tokens_by_doc.items()
    ) == sort_rows(expected)
    assert all(key[2] == len(token_ids) for key, token_ids in tokens_by_doc.items())


def test_sequences_are_contiguous_and_fully_packed(pieces):
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, SEQUENCE_LENGTH)
        assert 0 < piece.length <= SEQUENCE_LENGTH - piece.offset
        position += piece.length


def test_hilbert_order_clusters_similar_documents(pieces):
    sort_keys = [(piece["copy"], piece.curve_key) for piece in pieces]
    assert sort_keys == sorted(sort_keys)
    languages = [
        PROSE_DOCS[p.doc_id][2]
        for p in pieces
        if p.start == 0 and p.doc_id in range(len(PROSE_DOCS))
    ]
    assert (
        sum(prev != curr for prev, curr in pairwise(languages)) <= len(PROSE_DOCS) // 4
    )


def test_packing_is_independent_of_input_order_and_partitioning(spark, pieces):
    repacked_df = pack_documents(
        make_df(spark, DOCS[::-1]).repartition(3),
        default_tokenizer_file(),
        SEQUENCE_LENGTH,
    )
    assert repacked_df.orderBy("sequence_id", "offset").collect() == pieces


def test_empty_input_produces_no_pieces(spark):
    assert rows(pack_documents(make_df(spark, []), default_tokenizer_file())) == []


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def to_bytes(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    piece_rows = [
        (0, 1, 2, to_bytes(6, 7)),
        (0, 0, 1, to_bytes(5)),
        (1, 0, 2, to_bytes(8, 9)),
    ]
    sequences = assemble_sequences(
        make_df(
            spark, piece_rows, "sequence_id long, offset long, length long, ids binary"
        ),
        8,
        2,
    )
    assert rows(sequences) == [
        (0, 3, to_bytes(5, 6, 7, 2, 2, 2, 2, 2), [0, 1]),
        (1, 2, to_bytes(8, 9), [0]),
    ]
