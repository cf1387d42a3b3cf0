"""BPE against the tokenizers library with the same vocabulary."""

import os
import sys
import unicodedata

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civitas.llm.bpe import BytePairCodec, codec, encode_documents, encoded

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "\n\n  x", "it's we'LL", "<|endoftext|>", "a<|endoftext|>b <|endoftext|", "éñß 漢字 \U0001f600", "a" * 5000, "x1 22 %%%    y", "tab\tend \r\n"]


@pytest.fixture(scope="module")
def codecs():
    from tokenizers import Tokenizer

    with open(FILE, encoding="utf-8") as f:
        return BytePairCodec(f.read()), Tokenizer.from_file(FILE)


def same(codecs, text):
    own, library = codecs
    packed = own.encode(text)
    ids = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packed, "<u4").tolist() == ids, repr(text[:80])
    assert own.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_odd_texts(codecs):
    for text in ODD:
        same(codecs, text)


def test_every_assigned_character_between_letters(codecs):
    chars = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) not in ("Cs", "Cn", "Co")]
    for i in range(0, len(chars), 4000):
        same(codecs, "".join(f"a{c} {c}{c}" for c in chars[i : i + 4000]))


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_random_texts(codecs, text):
    same(codecs, text)


def test_documents(spark):
    rows = [(i, t, 1) for i, t in enumerate([None, *ODD])]
    got = {r.doc_id: r for r in encode_documents(spark.createDataFrame(rows, "doc_id int, text string, ids int"), FILE).collect()}
    assert {i: r.decoded for i, r in got.items()} == {i: t or "" for i, t, _ in rows}
    assert all(len(r.ids) == 4 * r.n_tokens for r in got.values()) and got[0].n_tokens == 0
    assert encode_documents(spark.createDataFrame([], "doc_id int, text string"), FILE).count() == 0


def test_words_are_forgotten_after_a_task():
    with open(FILE, encoding="utf-8") as f:
        definition = f.read()
    frames = encoded(iter([pd.DataFrame({"id": [1], "text": ["some words"]})] * 2), definition)
    assert next(frames).decoded.tolist() == ["some words"] and len(codec(definition)) == 2
    assert len(list(frames)) == 1 and not codec(definition)
