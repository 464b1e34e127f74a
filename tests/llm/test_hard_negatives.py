"""Hard negatives against a brute-force search. Vectors and labels are made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from taxogap.llm.hard_negatives import embedding_hard_negatives, mine_hard_negatives, multiply
from tests.conftest import scale_dir

SCHEMA = "id long, label int, vector array<double>, tag string"


def by_brute_force(rows, is_anchor):
    """Rows are (id, label, whole numbers)."""
    found = []

    def score(a, b):
        return sum(x * y for x, y in zip(a[2], b[2]))

    for anchor in filter(lambda r: is_anchor(r[0]), rows):
        def best(some):
            return sorted((-score(anchor, r), r[0]) for r in some)

        for positive_score, positive in best(r for r in rows if r[1] == anchor[1] and r[0] != anchor[0])[:5]:
            window = [(s, i) for s, i in best(r for r in rows if r[1] != anchor[1]) if 50 * -positive_score <= 100 * -s <= 95 * -positive_score]
            found += [(anchor[0], positive, rank + 1, i, -positive_score, -s) for rank, (s, i) in enumerate(window[:3])]
    return sorted(found)


def test_products_are_exact_for_odd_shapes_and_large_numbers():
    draw = np.random.default_rng(5)
    for m, k, n, top in ((33, 65, 71, 300), (67, 64, 129, 1 << 28), (1, 3, 5, 9), (100, 50, 40, 1 << 27)):
        a, b = draw.integers(-top, top, (m, k)), draw.integers(-top, top, (k, n))
        assert (multiply(a, b) == (a.astype(object) @ b.astype(object)).astype(np.int64)).all()


def test_embeddings_equal_brute_force(spark):
    for scale in ("sf0.01", "odd"):
        table = spark.read.parquet(f"{scale_dir(scale)}/embeddings.parquet")
        rows = {}
        for r in table.collect():
            if r["vec_id"] is None or r["label"] is None or r["embedding"] is None or any(x is None or not math.isfinite(x) for x in r["embedding"]):
                continue
            label = (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"]
            row = (r["vec_id"], label, [math.floor(256 * x) for x in r["embedding"]])
            rows[r["vec_id"]] = min(rows.get(r["vec_id"], row), row)
        got = embedding_hard_negatives(spark, scale_dir(scale))
        assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert sorted(map(tuple, got.collect())) == by_brute_force(list(rows.values()), lambda i: i % 50 == 0)


def test_odd_rows_and_ties(spark):
    draw = np.random.default_rng(7)
    plain = [(i, int(draw.integers(3)), [float(x) for x in draw.integers(-3, 9, 3 + i % 3)]) for i in range(300)]
    alone = [(900, 77, [1.0, 1.0])]
    odd = [(None, 1, [1.0]), (400, None, [1.0]), (401, 1, None), (402, 1, [1.0, None]), (403, 1, [math.nan]), (404, 1, [math.inf]), (405, 1, [1e300]), (406, 2, [])]
    table = spark.createDataFrame([(*r, "x") for r in plain + plain[:40] + alone + odd], SCHEMA)
    got = mine_hard_negatives(spark, table, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == by_brute_force([(i, label, [int(x) for x in v]) for i, label, v in plain + alone + odd[-1:]], lambda i: i % 10 == 0)


def test_no_rows(spark):
    assert mine_hard_negatives(spark, spark.createDataFrame([], SCHEMA), "id % 10 = 0").isEmpty()
