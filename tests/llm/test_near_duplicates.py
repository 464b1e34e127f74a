"""Groups equal those of all pairs compared by brute force."""

import random

import numpy as np

from taxogap.llm import near_duplicates
from taxogap.llm.near_duplicates import SIMILARITY, WORDS, attach, dart_signatures, group_documents, in_blocks, keep_first_documents
from tests.llm.helpers import documents, prose


def brute_force(texts):
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i : i + WORDS]) for i in range(max(1, len(words) - WORDS + 1))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and both >= SIMILARITY * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def edited(text, edits, seed):
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"edit{draw.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_brute_force(spark):
    base, other = prose(300, 1), prose(200, 2)
    texts = [None, "", "one", "one", "two words", base, base, base.replace(" ", "  ")]
    texts += [edited(base, 1 + i % 9, i) for i in range(60)] + [edited(other, i % 7, i) for i in range(20)] + [prose(100, 50 + i) for i in range(40)]
    docs = documents(spark, texts)
    groups = {r["doc_id"]: r["group_id"] for r in group_documents(spark, docs).collect()}
    want = brute_force(texts)
    assert [groups[i] for i in range(len(texts))] == want
    kept = keep_first_documents(spark, docs.union(docs.where("doc_id = 5")))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want))


def test_signatures_agree_as_often_as_weighted_sets_are_alike():
    draw = np.random.default_rng(8)
    elements, sets = draw.integers(1, 1 << 62, 60).astype(np.uint64), []
    for _ in range(3):
        weights = draw.choice([0.0, 0.3, 1.0, 2.5, 7.0], 60)
        sets.append(np.where(draw.random(60) < 0.8, sets[0], weights) if sets else weights)
    row = np.repeat(np.arange(3), 60)
    signatures = dart_signatures(np.tile(elements, 3), np.concatenate(sets), row, 3, 4000)
    for i, j in ((0, 1), (0, 2), (1, 2)):
        alike = np.minimum(sets[i], sets[j]).sum() / np.maximum(sets[i], sets[j]).sum()
        assert abs((signatures[i] == signatures[j]).mean() - alike) < 0.04


def test_hot_keys_are_joined_whole(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "HOT_PART", 4)
    rows = spark.createDataFrame([(i, 0 if i % 2 else i) for i in range(100)], "row long, key long")
    known = rows.groupBy("key").count()
    assert sorted(map(tuple, attach(rows, known, "key").select("row", "count").collect())) == [(i, 51 if i % 2 or not i else 1) for i in range(100)]


def test_tasks_of_a_crowded_band_stay_small(spark, monkeypatch):
    """300 members of one band, 260 of them outside its largest group: all pairs meet once, in small blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 50)
    rows = [(1, i, 300, 0 if i < 40 else i, 0, 260) for i in range(300)]
    placed = spark.createDataFrame(rows, "band long, copy long, n long, label long, largest long, outsiders long")
    members, outside = in_blocks(placed, ["copy"])
    for side in (members, outside):
        assert max(r["count"] for r in side.groupBy("band", "block", "outer").count().collect()) < 100
    met = members.join(outside.withColumnRenamed("copy", "other"), ["band", "block", "outer"]).select("copy", "other")
    assert met.count() == met.distinct().count() == 300 * 260


def test_small_blocks_find_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 3)
    test_groups_equal_brute_force(spark)


def test_empty_table(spark):
    assert group_documents(spark, documents(spark, [None]).where("doc_id < 0")).isEmpty()
