"""Encoding and packing give exactly the libraries' ids, whatever the text."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelclean.llm.byte_tokens import ByteTokens
from reelclean.llm.packing import balance, pack_documents
from reelclean.llm.piece_codec import PieceCodec, encode_and_decode

# Made up for the tests: runs of spaces, control characters, marks, emoji and strings of special tokens.
ODD_TEXTS = [
    "", " ", "  ", " a  b\tc\n ﬁ Å  ", "▁a▁ ▁", "x_{y}².a it's 'll", "日本語 テキスト,한국", "a" * 3000, "\x00\x01 é́ 😀",
    "  \n  x \n \n y   z ", "<|endoftext|> <s> </s>", "ab_c,d_,e½. 5,6a", "end ",
]
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(PIECES)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return tokenizer


def same_pieces(codec, texts):
    ours = [np.frombuffer(ids, "<i4").tolist() for ids in codec.encode_batch(texts)]
    assert ours == [codec.library.encode(text) for text in texts]
    assert [codec.decode(ids) for ids in ours] == [codec.library.decode(ids) for ids in ours]


def test_pieces_of_odd_texts(codec):
    same_pieces(codec, ODD_TEXTS)


@settings(max_examples=150, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" ▁\n.,ab"), st.characters(exclude_categories=["Cs"]))))
def test_pieces_of_any_text(codec, text):
    same_pieces(codec, [text])


@settings(max_examples=150, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n.'ts1"), st.characters(exclude_categories=["Cs"]))))
def test_byte_tokens_of_any_text(library, text):
    ours = np.frombuffer(BYTES.encode(text), "<u4").tolist()
    assert ours == library.encode(text, add_special_tokens=False).ids


BYTES = ByteTokens(VOCABULARY)


def test_encode_and_decode_keeps_rows(spark, codec):
    rows = [(1, None, "x"), (1, None, "x"), (None, "a b", "y"), (2, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted(map(repr, encode_and_decode(docs, PIECES).collect()))
    assert len(got) == 4
    assert sum("ids=[], decoded=''" in row for row in got) == 3
    assert encode_and_decode(docs.limit(0), PIECES).count() == 0


def test_balance_fills_sequences():
    random = np.random.default_rng(3)
    lengths = np.r_[random.integers(1, 900, 400), 64, 128, 5000, 1]
    pieces = balance(lengths, 64)
    used = {}
    for document, start, length, sequence, offset in pieces:
        used.setdefault(sequence, []).append((offset, length))
        assert 0 < length <= 64 and start + length <= lengths[document]
    for parts in used.values():
        place = 0
        for offset, length in sorted(parts):
            assert offset == place
            place += length
        assert place <= 64
    assert len(used) == -(-lengths.sum() // 64)


def test_balance_spreads_cost():
    pieces = balance(np.array([30, 30, 10, 10, 10, 10]), 50, linear=0, quadratic=1)
    costs = {}
    for _, _, length, sequence, _ in pieces:
        costs[sequence] = costs.get(sequence, 0) + length**2
    assert sorted(costs.values()) == [1100, 1100]


def test_packed_tokens_are_whole(spark, library):
    rows = [(at, text, "x") for at, text in enumerate([*ODD_TEXTS, None, "word " * 5000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(2)
    pieces = pack_documents(docs, VOCABULARY).toPandas()
    for at, text, _ in rows:
        own = pieces[pieces.doc_id == at].sort_values("start")
        ids = np.frombuffer(b"".join(map(bytes, own.tokens)), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert own.start.tolist() == [0, *np.cumsum(own.length).tolist()[:-1]]
        assert set(own.doc_tokens) == {len(ids)}
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048


@pytest.mark.parametrize("text", ["{}", "a b\n\n{}c d", "\t{}\u3000x {} y"])
@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space(library, text, space):
    text = text.replace("{}", space * 1_500_000)
    assert np.frombuffer(BYTES.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
