from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import DOCS_SCHEMA, frame, generate_text
from tests.support import collect_rows
from tickweave.llm.piece_lattice import find_best_states, multiply_transfer_matrices
from tickweave.llm.pieces import (
    PieceModel,
    decode_pieces,
    encode_and_verify,
    encode_pieces,
)

FRAGMENTS = [
    "a",
    "aaaa",
    " ",
    " " * 9,
    "-",
    "-" * 11,
    "the",
    "ing",
    "nation",
    "é",
    "\n",
    "\0",
    "𓀀",
    "<s>",
    "1",
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def encode_in_chunks(model, raw_text, chunk_size):
    lattice = model.lattice()
    text = model.processor().normalize(raw_text)
    chunks = []
    for chunk_start in range(0, len(text), chunk_size):
        context_start = max(chunk_start - model.longest, 0)
        chunk_end = min(chunk_start + chunk_size, len(text))
        chunks.append(
            (
                text[context_start : chunk_end + model.longest],
                chunk_start - context_start,
                chunk_end - context_start,
            )
        )
    state_pairs = pairwise(
        find_best_states([lattice.transfer(*chunk) for chunk in chunks], 0, None)
    )
    return [
        piece_id
        for chunk, states in zip(chunks, state_pairs, strict=True)
        for piece_id in lattice.backtrace(*chunk, *states)
    ]


@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=30).map("".join),
    st.integers(1, 40),
)
@settings(max_examples=150, deadline=None, derandomize=True)
def test_chunked_encoding_matches_full_text_encoding(model, text, size):
    assert encode_in_chunks(model, text, size) == model.processor().encode(text)


def test_chunked_encoding_supports_unigram_model(model):
    # The appended field sets the model type to unigram, keeping the same pieces and scores.
    unigram = PieceModel(model.data + b"\x12\x02\x18\x01", model.longest)
    text = generate_text(1, 60)
    assert unigram.processor().encode(text) != model.processor().encode(text)
    assert encode_in_chunks(unigram, text, 5) == unigram.processor().encode(text)


def test_transfer_matrix_product_is_associative(model):
    a, b, c = (
        model.lattice().transfer(
            "▁internationalisation" + "-" * 30, offset, offset + 10
        )
        for offset in (3, 13, 23)
    )
    assert min(b.shape) > 1
    assert np.array_equal(
        multiply_transfer_matrices([multiply_transfer_matrices([a, b]), c]),
        multiply_transfer_matrices([a, multiply_transfer_matrices([b, c])]),
    )


def test_multilevel_scan_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        " ",
        "short",
        generate_text(1, 150, "de"),
        "=" * 400,
        " x\t\r\n𓀀\0 " * 20,
        "a" * 17,
        "a" * 18,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (4, texts[5]), (None, texts[6])]
    docs = frame(
        spark, rows, f"{DOCS_SCHEMA}, piece_ids string, key string, number string"
    )
    encoded_df = encode_pieces(docs, model, chunk_chars=17, fan_in=4)
    assert encoded_df.columns == ["doc_id", "text", "key", "number", "piece_ids"]
    actual = collect_rows(
        encoded_df.select(
            "doc_id",
            "text",
            "piece_ids",
            decode_pieces("piece_ids", model).alias("decoded"),
        )
    )
    encode = model.processor().encode
    expected = [
        (doc_id, text, None if text is None else encode(text), text)
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_encodes_very_long_text(spark, model):
    text = generate_text(2, 200_000, "fr")
    assert collect_rows(
        encode_pieces(frame(spark, [(1, text)]), model), "piece_ids"
    ) == [(model.processor().encode(text),)]


def test_flags_text_that_fails_round_trip(spark, model):
    docs = frame(
        spark,
        [(1, "a b"), (2, "a▁b"), (3, ""), (4, None)],
        f"{DOCS_SCHEMA}, pieces string, _digest string",
    )
    actual = collect_rows(
        encode_and_verify(docs, model), "doc_id", "pieces", "round_trip"
    )
    assert actual == [(1, 2, True), (2, 2, False), (3, 0, True), (4, None, None)]


def test_handles_empty_input(spark, model):
    assert collect_rows(encode_pieces(frame(spark, []), model)) == []
