"""Test sequence packing against the reference tokenizer: each token is emitted once, in order."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyard.llm import batches, queries
from tallyard.llm.byte_bpe import ByteBpeEncoder, read_tokenizer_json
from tallyard.llm.packing import (
    ID_TYPE,
    HarmonicSizeClasses,
    explode_pieces,
    pack_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_prose,
    sample_rows,
)

TOKENIZER_PATH = queries.tokenizer_path(queries.PACKING_TOKENIZER)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.,sdA1é字😀 \u0085 　\x1c",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return ByteBpeEncoder(read_tokenizer_json(TOKENIZER_PATH))


@settings(
    max_examples=300,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=2,
    )
)
def test_fragment_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder(pa.array(texts)[1:])
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(ids_of, texts[1:])
    )


def test_encoding_is_correct_after_full_cache_resets(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 100)
    for seed in range(3):
        assert encoder(pa.array([generate_prose(seed)]))[0].tolist() == ids_of(
            generate_prose(seed)
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level tokenizer"):
        read_tokenizer_json(queries.tokenizer_path("word_bpe_49k.json"))


def test_sample_is_packed_losslessly_with_high_utilization(spark, sample_dir, ids_of):
    packed_df = queries.harmonic_packing(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(packed_df)
    texts = sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = {key: np.array([*ids_of(text), 1], ID_TYPE) for key, text in texts}
    pieces = packed_df.collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start :][: piece.length].tobytes()
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {key: len(ids) for key, ids in expected.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) > 0.98 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize("max_padding", [0, 1])
def test_edge_cases_round_trip_with_one_size_class_per_sequence(
    spark, ids_of, max_padding
):
    rows = EDGE_CASE_ROWS + [(n, generate_prose(n, n % 40)) for n in range(200)]
    size_classes = HarmonicSizeClasses(capacity=100, count=6, max_padding=max_padding)
    sequences_df = pack_documents(
        documents(spark, rows).coalesce(2), TOKENIZER_PATH, 7, size_classes
    )
    sequences = sequences_df.collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for _, size_class, ids, pieces in sequences:
        assert len(ids) == 4 * sum(piece.length for piece in pieces) <= 400
        assert size_class == 0 or {
            size_classes.of(piece.length) for piece in pieces
        } == {size_class}
        assert size_class in (0, 6) or len(pieces) == size_class

    pieces, token_ids_by_doc = explode_pieces(sequences_df).collect(), defaultdict(dict)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids_by_doc[piece.doc_id][piece.start] = piece.token_ids
        assert max_padding == 0 or piece.start % 100 == 0
    for key, text in rows:
        assert (
            b"".join(token_ids_by_doc[key].values())
            == np.array([*ids_of(text), 7], ID_TYPE).tobytes()
        )
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_of(text)) + 1 for _, text in rows
    )


def test_empty_input(spark):
    assert (
        explode_pieces(
            pack_documents(documents(spark, []), TOKENIZER_PATH, 1)
        ).collect()
        == []
    )
