"""Neighbours against brute force: recall on random vectors, exact results on odd ones."""

import numpy as np

from taxogap.llm import neighbours
from taxogap.llm.neighbours import LEAST_COSINE, Tables, nearest_vectors

SCHEMA = "id long, vector array<float>"


def exact(vectors, query, nearest=5):
    values = {i: np.array(v, float) for i, v in vectors}
    unit = {i: v / np.linalg.norm(v) for i, v in values.items()}
    scores = sorted((-float(unit[query] @ u), i) for i, u in unit.items() if i != query)
    return [i for _, i in scores[:nearest]]


def test_recall_on_random_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.standard_normal((6000, 32)).astype(np.float32))]
    rows = nearest_vectors(spark, spark.createDataFrame(vectors, SCHEMA), "id % 100 = 0").collect()
    found = {}
    for r in rows:
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert len(found) == 60 and all(len(f) == 5 for f in found.values())
    assert sum(len(f & set(exact(vectors, q))) for q, f in found.items()) >= 0.9 * 5 * 60


def test_buckets_come_in_the_order_of_their_chance():
    tables, unit = Tables(8, 5), np.eye(8)[0]
    every = [tables.probes(0, unit, share) for share in (0.2, 0.9, 0.999999)]
    assert len(every[2]) == len(set(every[2].tolist())) <= 4**5
    for few, more in zip(every, every[1:]):
        assert len(few) < len(more) and more[: len(few)].tolist() == few.tolist()
    draw = np.random.default_rng(2)  # near vectors fall into the visited buckets as often as estimated
    noise = draw.standard_normal((20_000, 8)) @ np.diag([0] + [1] * 7)
    near = LEAST_COSINE * unit + np.sqrt(1 - LEAST_COSINE**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    assert np.isin(tables.buckets(0, near), every[1]).mean() > 0.85


def test_blocks_of_queries_find_the_same(spark, monkeypatch):
    draw = np.random.default_rng(4)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(draw.standard_normal((900, 8)))], SCHEMA)
    whole = sorted(map(tuple, nearest_vectors(spark, rows, "id % 10 = 0").collect()))
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    assert sorted(map(tuple, nearest_vectors(spark, rows, "id % 10 = 0").collect())) == whole


def test_odd_vectors_take_no_part_and_ties_go_to_small_ids(spark):
    same = [(i, [1.0, 1.0]) for i in range(1, 12)]
    odd = [(20, None), (21, [0.0, 0.0]), (22, [float("nan"), 1.0]), (23, [None, 1.0]), (24, [1.0]), (None, [1.0, 1.0]), (3, [1.0, 1.0])]
    rows = nearest_vectors(spark, spark.createDataFrame(same + odd + [(0, [2.0, 2.0])], SCHEMA), "id in (0, 2, 21)").collect()
    got = {q: [r["vec_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 2, 21)}
    assert got == {0: [1, 2, 3, 4, 5], 2: [0, 1, 3, 4, 5], 21: []}


def test_fewer_candidates_than_asked_for(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [-1.0, 0.0])], SCHEMA)
    assert [(r["vec_id"], r["rank"]) for r in nearest_vectors(spark, few, "id = 1").orderBy("rank").collect()] == [(2, 1), (3, 2)]
    assert nearest_vectors(spark, few.where("id > 9"), "id = 1").isEmpty()
