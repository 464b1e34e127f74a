"""Encoding, decoding and packing against the tokenizers library."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from taxogap.llm.bpe import encode_documents
from taxogap.llm.packing import CLOSING_ID, SEQUENCE, evolve, pack_documents, token_pieces
from tests.llm.helpers import documents, prose

ODD = [
    None, "", " ", "a", "Hello  World\t\x1c\x1fx\u0085y　z ΣΑΣ İstanbul é Å", "<|endoftext|>", "a <|startoftext|>b<|endoftext|><|endoftext|> c <|x",
    "don't we'll 12345 !!!??? 你好世界", "a" * 3000, "\n\n x", "ǅ ß ẞ 𝒳 😀😀 à́", "the" * 2000 + "x" * 500, "a\nb c\nd\n", "a  b ", prose(4000, 3),
]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_word_tokens_round_trip(spark):
    coder = library("word_bpe_49k.json")
    for row in encode_documents(documents(spark, ODD), decode=True).collect():
        want = coder.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want, row["doc_id"]
        assert row["decoded"] == coder.decode(want, skip_special_tokens=False)


def test_pieces_hold_all_ids(spark):
    coder = library("byte_bpe_50k.json")
    pieces = defaultdict(list)
    for row in token_pieces(documents(spark, ODD)).collect():
        pieces[row["doc_id"]].append(row)
    for i, text in enumerate(ODD):
        own = sorted(pieces[i], key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == coder.encode(text or "", add_special_tokens=False).ids + [CLOSING_ID]
        assert [r["length"] for r in own[1:]] == [SEQUENCE] * (len(own) - 1)
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own[:-1])]).tolist()


def test_sequences_are_gapless_and_few(spark):
    docs = documents(spark, ODD + [prose(20 + 37 * i % 900, i) for i in range(300)])
    sequences = defaultdict(list)
    for row in pack_documents(spark, docs).collect():
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    total = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= SEQUENCE
        total += at
    assert len(sequences) <= -(-total // SEQUENCE) * 1.02 + 1
    assert pack_documents(spark, docs.where("doc_id < 0")).isEmpty()


@pytest.mark.parametrize("seed", range(3))
def test_evolution_keeps_every_item_and_never_loses_to_best_fit(seed):
    from taxogap.llm.packing import Grouping

    lengths = [int(x) for x in np.random.default_rng(seed).integers(200, 700, 400)]
    plain = Grouping(lengths, SEQUENCE)
    plain.fit(list(range(len(lengths))))
    best = evolve(lengths, SEQUENCE, seed, migrants=[[600, 424], [512, 512]])
    assert sorted(i for group in best.groups for i in group) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in group) <= SEQUENCE for group in best.groups)
    assert len(best.groups) <= len(plain.groups)
