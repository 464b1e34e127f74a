"""Removed passages equal those of a brute-force search over all 50-byte strings."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxogap.llm import repeats
from taxogap.llm.repeats import WINDOW, cut_repeats, find_repeats
from tests.llm.helpers import documents, prose


def brute_force(texts):
    seen, kept = set(), []
    for text in texts:
        data = (text or "").encode()
        covered = bytearray(len(data))
        windows = [data[i : i + WINDOW] for i in range(len(data) - WINDOW + 1)]
        for i, window in enumerate(windows):
            if window in seen:
                covered[i : i + WINDOW] = b"\1" * WINDOW
        seen.update(windows)
        kept.append((bytes(b for b, c in zip(data, covered) if not c), sum(covered), len([r for r in bytes(covered).split(b"\0") if r])))
    return kept


def test_removals_equal_brute_force(spark):
    draw = random.Random(5)
    passages = [prose(n, n) for n in (6, 9, 15, 40, 90)]
    texts = [None, "", "short", "x" * 300, "y" + "x" * 120, passages[4], passages[4], "é" * 40 + passages[2] + "ß" * 30]
    for i in range(60):
        parts = [prose(draw.randint(1, 30), 100 + i)] + [draw.choice(passages)[draw.randint(0, 20) :] for _ in range(draw.randint(0, 3))]
        draw.shuffle(parts)
        texts.append(" ".join(parts))
    found = cut_repeats(find_repeats(spark, documents(spark, texts))).collect()
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in found}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)
    assert sum(removed > 0 for _, removed, _ in got.values()) > 20


def test_rows_with_one_id_do_not_cut_each_other(spark):
    text = prose(30, 1)
    docs = documents(spark, [text]).union(documents(spark, [text])).union(documents(spark, [text], first=7))
    assert sorted((r["doc_id"], r["n_removed"]) for r in cut_repeats(find_repeats(spark, docs)).collect()) == [(0, 0), (0, 0), (7, len(text))]


@pytest.mark.parametrize("shared_id", [None, 7])
def test_rows_that_share_an_id_keep_their_own_spans(spark, shared_id):
    passage, own = prose(30, 1), prose(60, 2)
    repeating = passage + " " + prose(40, 3)
    ends_alike = (t for t in (f"{own} {i}" for i in range(10**7)) if (zlib.crc32(t.encode()) ^ zlib.crc32(repeating.encode())) & 0xFFFF == 0)
    docs = documents(spark, [passage]).select("doc_id", "text")
    others = [(shared_id, t) for t in (repeating, next(ends_alike), "short")]
    found = cut_repeats(find_repeats(spark, docs.union(spark.createDataFrame(others, docs.schema)).withColumn("was", F.col("text")))).collect()
    removed = {r["was"]: r["n_removed"] for r in found}
    assert [removed[t] for _, t in others] == [len(passage), 0, 0]


def test_whole_characters_stay_valid_text(spark):
    shared = "é" * 60
    docs = documents(spark, ["a" + shared, "bb" + shared + "ü"])
    rows = cut_repeats(find_repeats(spark, docs), characters=True).collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in rows}[1] == "bbü"


def test_empty_table(spark):
    assert cut_repeats(find_repeats(spark, documents(spark, [None]).where("doc_id < 0"))).isEmpty()


def test_entries_are_sent_off_before_many_gather(spark):
    def every_place(texts, raw, starts):
        entries = np.zeros(len(raw), repeats.WINDOW_ENTRY)
        entries["window"] = np.arange(len(raw))
        return entries

    docs = documents(spark, ["x" * 200_000] * 12).coalesce(1)
    sent = repeats.text_entries(docs.select("doc_id", "text"), 1, every_place).collect()
    sizes = [len(repeats.unpack(row["entries"], repeats.WINDOW_ENTRY)) for row in sent]
    assert sum(sizes) == 12 * 200_000 and max(sizes) <= repeats.SEND_ENTRIES + repeats.SLICE_BYTES
