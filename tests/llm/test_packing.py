"""Packed sequences hold every token once, and as many sequences as need be; texts are made up."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from civitas.llm import packing
from civitas.llm.packing import WordTokenizer, best_fit, local_search, pack, token_pieces

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids(spark):
    rng = random.Random(3)
    odd = [None, "", " \n", "É é a ́b", "<|endoftext|>x <|startoftext|>", "a\x0bb\x85c d'S 'll it'specific", "ΑΣ ΑΣ. İ I", "x_y 1234 !!'s  ", "각 가 日本", "a b c"]
    texts = odd + [" ".join(rng.choice(("the", "Some", "word,", "x7", "naïve")) for _ in range(n)) for n in (3, 4094, 4095, 4096, 9000)] + ["same"] * 2
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, piece string")
    found: dict[int, list] = {}
    for r in token_pieces(docs, TOKENIZER_FILE).orderBy("doc_id", "piece").collect():
        parts = found.setdefault(r.doc_id, [])
        assert (r.piece, r.start, r.length) == (len(parts), 4096 * len(parts), len(r.ids) // 4)
        parts.append(np.frombuffer(r.ids, "<u4").tolist())
    library = Tokenizer.from_file(TOKENIZER_FILE)
    for i, text in enumerate(texts):
        assert sum(found[i], []) == [*library.encode(text or "", add_special_tokens=False).ids, 1], text
        assert all(len(p) == 4096 for p in found[i][:-1]) and 0 < len(found[i][-1]) <= 4096


def test_plain_words_need_only_the_merges():
    class Recorder:
        def encode_batch_fast(self, units, **settings):
            seen.extend(units)
            return library.encode_batch_fast(units, **settings)

    seen: list[str] = []
    with open(TOKENIZER_FILE, encoding="utf-8") as f:
        coder = WordTokenizer(f.read())
    library, coder.tokenizer = coder.tokenizer, Recorder()
    text = "The x_Y's 'LL, 42%%\x00\x7f naïve <|endoftext|>END <| <|startoftext Köln"
    assert coder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
    assert sorted(seen) == sorted(["%%\x00\x7f", "naïve", "<|endoftext|>END", "<|", "<|startoftext", "köln"])


@pytest.mark.parametrize("group", [20_000, 150])
def test_sequences_have_no_gaps_and_are_few(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP_PIECES", group)
    rng = random.Random(group)
    rows = [(rng.randrange(50), min(4096, int(rng.lognormvariate(6, 1.2)) + 1), "a") for _ in range(2_000)] + [(1, 4096, "b")] * 5
    packed = pack(spark.createDataFrame(rows, "doc_id int, length int, key string")).collect()
    assert sorted((r.doc_id, r.length, r.key) for r in packed) == sorted(rows)
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    least = -(-sum(r[1] for r in rows) // 4096)
    assert least <= len(sequences) <= least + 1


def test_local_search_empties_bins():
    def total(bins):
        return sorted(i for b in bins for i in b)

    lengths = np.array([5, 5, 4, 3, 3])
    wasteful = [[0, 2], [1, 3], [4]]  # 9, 8 and 3 of 10: 5 for 4 makes room for the last 3
    assert len(local_search(wasteful, lengths, 10)) == 2
    rng = np.random.default_rng(4)
    lengths = rng.integers(500, 2500, 1_000)
    first = best_fit(lengths.tolist(), 4096)
    better = local_search([list(b) for b in first], lengths, 4096)
    assert total(better) == total(first) == list(range(1_000)) and len(better) <= len(first)
    assert all(lengths[b].sum() <= 4096 for b in better)


def test_odd_pieces(spark):
    schema = "doc_id int, length int"
    assert pack(spark.createDataFrame([], schema)).count() == 0
    for length in (None, 0, 4097):
        with pytest.raises(Exception, match="a piece must have"):
            pack(spark.createDataFrame([(1, length)], schema)).collect()
