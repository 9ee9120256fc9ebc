"""Test token id parity with SentencePiece, optimal segmentation and encode/decode round trips."""

import random
from array import array
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.helpers import frame, random_text, add_conflicting_columns
from tillmark.llm import pieces, queries
from tillmark.llm.pieces import (
    NORMAL,
    UNKNOWN,
    Lattice,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tillmark.llm.runtime import read_table
from tillmark.llm.standard import load_piece_model


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialised)


@pytest.fixture(scope="module")
def lattice(model):
    return Lattice(model)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text() | st.text(" \n\r▁=-.eterna;Жé😀", max_size=80))
def test_token_ids_match_sentencepiece_for_any_text(lattice, library, text):
    words = lattice.split(library.normalize(text))
    ids_by_word = dict(lattice.segment(set(words)))
    assert array("i", b"".join(map(ids_by_word.get, words))).tolist() == library.encode(
        text
    )


def test_each_trie_node_is_scored_once(model):
    words = ["▁" + "".join(letters) for letters in product("abc", repeat=5)]
    lattice = Lattice(model)
    list(lattice.segment(random.Random(1).sample(words, len(words))))
    assert lattice.nodes_scored == len(
        {word[:end] for word in words for end in range(1, 7)}
    )


def test_unigram_model_returns_most_probable_segmentation():
    rng = random.Random(2)
    texts = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("ab", repeat=size)
    ]
    scores = {
        text: -rng.uniform(1, 9)
        for text in texts
        if len(text) == 1 or rng.random() < 0.6
    }
    vocab = (
        ("<unk>", 0.0, UNKNOWN),
        *((text, score, NORMAL) for text, score in scores.items()),
    )

    def list_segmentations(word: str) -> list[list[str]]:
        prefixes = [prefix for prefix in scores if word.startswith(prefix)]
        return [
            [prefix, *rest]
            for prefix in prefixes
            for rest in list_segmentations(word[len(prefix) :])
        ] or [[]]

    lattice = Lattice(PieceModel(b"", vocab, merges=False, marks_start=False))
    for word, token_ids in lattice.segment(
        "".join(letters) for letters in product("ab", repeat=8)
    ):
        best_score = max(
            sum(map(scores.get, segmentation))
            for segmentation in list_segmentations(word)
        )
        tokens = [vocab[token_id][0] for token_id in array("i", token_ids)]
        assert "".join(tokens) == word and sum(
            map(scores.get, tokens)
        ) == pytest.approx(best_score)
    assert array("i", dict(lattice.segment(["a??b"]))["a??b"]).tolist() == [1, 0, 2]


def test_edge_case_rows_round_trip_with_small_cache_limits(
    spark, model, library, monkeypatch
):
    for limit in ("_REMEMBERED_CHARS", "_REMEMBERED_STEPS", "_CHARS_PER_WALK"):
        monkeypatch.setattr(pieces, limit, 2000)
    texts = [None, "", " ", "  two\r\n\ttabs \x00", "<s>", "same", "same", "x" * 50_000]
    texts += [random_text(random.Random(3), 5_000), "没有空格的句子" * 3_000]
    docs = add_conflicting_columns(
        frame(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    result_df = decode_pieces(encode_pieces(docs, model), model, target="decoded")
    assert result_df.columns == docs.columns
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == (None if row.text is None else library.encode(row.text))
        assert row.decoded == row.text


def test_decodes_special_and_invalid_token_ids(spark, model, library):
    token_ids = [
        [1, *library.encode("a b"), 2],
        [0],
        [None],
        [-1],
        [32_000],
        [3 + 0xFF],
    ]
    result_df = decode_pieces(
        frame(spark, enumerate(token_ids), "n int, token_ids array<int>"), model
    )
    assert_rows_equal(
        result_df.drop("token_ids"), list(enumerate(["a b", *[" ⁇ "] * 4, "�"]))
    )


def test_empty_input_returns_no_rows(spark, model):
    assert encode_pieces(frame(spark, []), model).collect() == []


def test_sample_encoding_matches_sentencepiece_without_shuffle(spark, sample, library):
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    result_df = queries.sentencepiece_round_trip(spark, sample)
    assert "Exchange" not in get_physical_plan(result_df)
    for row in result_df.collect():
        assert row.token_ids == library.encode(texts.pop(row.doc_id)) and row.round_trip
    assert not texts
