"""Alignment of two tokenizers against a plain version that follows each token. Texts are made up for the tests."""

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from taxogap.llm.alignment import align_tokenizers, aligned_documents
from taxogap.llm.bpe import byte_letters
from tests.conftest import scale_dir

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
ODD_TEXTS = [
    None, "", " ", "  ", "\n", " a", "a ", "a  b", "a \n b\n\n  c ", "aaa aaaa aaaaa", "x  y 　z", "tab\t tab \tend\t", "<|endoftext|> <s> </s> <unk> <0x41>",
    "U+2581 ▁ stands for a space", "naïve café é 😀 漢字仮名 ﬁ ½", "a\x00b \x1c c\x1c d", "it's we'll 12345 1,000", "漢" * 3000, "long " * 3000,
]


def by_following_tokens(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    value = {c: b for b, c in enumerate(byte_letters())}
    links, written = [], []
    for _, text in rows:
        a = [(i, bytes(value[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            links.append([])
            written.append(None)
            continue
        mine, groups, i, j, end_a, end_b = [], [([], [])], 0, 0, len(a[0][1]), len(b[0][1])
        groups[0][0].append(a[0][0])
        groups[0][1].append(b[0][0])
        while True:
            mine.append((a[i][0], b[j][0]))
            step_a, step_b = end_a <= end_b, end_b <= end_a
            i, j = i + step_a, j + step_b
            if i == len(a) or j == len(b):
                break
            if step_a and step_b:
                groups.append(([], []))
            if step_a:
                groups[-1][0].append(a[i][0])
                end_a += len(a[i][1])
            if step_b:
                groups[-1][1].append(b[j][0])
                end_b += len(b[j][1])
        links.append(mine)
        written.append((len(a), len(b), groups))
    counts, highest = Counter(pair for mine in links for pair in mine), defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    found = []
    for (doc_id, _), mine, text in zip(rows, links, written):
        if text is None:
            found.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        digest = hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in text[2]).encode()).hexdigest()
        found.append((doc_id, text[0], text[1], len(text[2]), len(mine), sum(counts[p] == highest[p[1]] for p in mine), sum(counts[p] for p in mine), digest))
    return sorted(found, key=repr), counts


def test_odd_texts(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (7, "aaa aaaa"), (7, "aaa aaaa")]
    docs = spark.createDataFrame([(t, i, 5) for i, t in rows], "text string, doc_id long, row int").repartition(3)
    want, counts = by_following_tokens(rows)
    for known_pairs in (1 << 19, 20):  # with few known pairs most counts come through the join
        found, pairs = align_tokenizers(spark, docs, known_pairs=known_pairs)
        assert found.columns == COLUMNS
        assert sorted(map(tuple, found.collect()), key=repr) == want
        assert {(r["a"], r["b"]): r["links"] for r in pairs.collect()} == counts


def test_documents(spark):
    for scale in ("sf0.01", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{scale_dir(scale)}/documents.parquet").select("doc_id", "text").collect()]
        assert sorted(map(tuple, aligned_documents(spark, scale_dir(scale)).collect()), key=repr) == by_following_tokens(rows)[0]


def test_no_documents(spark):
    assert align_tokenizers(spark, spark.createDataFrame([], "doc_id long, text string"))[0].isEmpty()
