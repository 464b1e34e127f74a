"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products of whole numbers, so they are exact and ties are real. Anchors and candidates are dealt out
to tiles of bounded size. A tile's scores come from Strassen's recursive multiplication on 64-bit integers, padded with
zeros where a side is odd. Each tile keeps a short list of best positives for every anchor, and lists of different
tiles merge into one. With the positives known, a second pass keeps in the same way the best rows of other labels
within the window below each positive.

Rows take no part that lack an id, a label or a vector, hold null, NaN or infinite components, or are so long that
scores could leave 64 bits. Shorter vectors count as padded with zeros. Of rows that share an id, the least by label
and then vector takes part. An anchor without another row of its label has no result, nor has a positive without a row
in its window; an empty table gives an empty result. Further columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxogap.llm.arrays import ranges
from taxogap.settings import run_folder

POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of its positive.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Rows on a side of a tile: few enough to fit into a task, many enough to be worth sending.
LEAST_SIDE, MOST_SIDE = 4096, 65536
#: Rows of each side that are multiplied at once.
ANCHOR_ROWS, CANDIDATE_ROWS = 512, 8192
#: A side so short is multiplied directly.
LEAF = 32
NONE = np.iinfo(np.int64).min  # the score of no row

Best = tuple[np.ndarray, np.ndarray]  # scores and ids of each anchor's best rows, best first


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices, exact wherever it fits 64 bits, by Strassen's seven half-size products."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        largest = max(int(a.max(initial=0)), -int(a.min(initial=0))) * max(int(b.max(initial=0)), -int(b.min(initial=0)))
        if largest * k < 1 << 53:  # doubles hold every sum exactly, and multiply much faster
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def padded(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, filled up with zeros."""
    vectors = column.combine_chunks()
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks)
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros(len(vectors) * width, np.int64)
    matrix[ranges(np.arange(len(vectors)) * width, sizes)] = vectors.flatten().to_numpy()
    return matrix.reshape(-1, width)


def best_of(scores: np.ndarray, among: np.ndarray, ids: np.ndarray, count: int) -> Best:
    """The highest scores of each row where ``among`` holds; ``ids`` ascend, so ties go to the smallest."""
    scores = np.where(among, scores, NONE)
    rows, found = np.arange(len(scores)), []
    for _ in range(min(count, scores.shape[1])):
        at = scores.argmax(axis=1)
        found.append((scores[rows, at], ids[at]))
        scores[rows, at] = NONE
    return np.stack([s for s, _ in found], axis=1), np.stack([i for _, i in found], axis=1)


def merged(one: Best | None, other: Best, count: int) -> Best:
    """The best rows of two lists for the same anchors."""
    if one is None:
        return other
    scores, ids = np.hstack([one[0], other[0]]), np.hstack([one[1], other[1]])
    order = np.lexsort((ids, ~scores), axis=1)[:, :count]  # the complement falls as scores rise, without overflow
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


class Tile:
    """A block of anchors against a block of candidates."""

    def __init__(self, anchors: pa.Table, candidates: pa.Table, width: int):
        self.anchors, candidates = anchors.sort_by("id"), candidates.sort_by("id")
        self.anchor_ids, self.anchor_labels = (self.anchors.column(n).to_numpy() for n in ("id", "label"))
        self.ids, self.labels = (candidates.column(n).to_numpy() for n in ("id", "label"))
        self.wanted, self.values = padded(self.anchors.column("vector"), width), padded(candidates.column("vector"), width).T

    def parts(self, first: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Scores of the anchors from ``first`` on, whether labels are the same, and ids of anchors and candidates."""
        anchors = slice(first, first + ANCHOR_ROWS)
        for begin in range(0, len(self.ids), CANDIDATE_ROWS):
            rows = slice(begin, begin + CANDIDATE_ROWS)
            same = self.anchor_labels[anchors, None] == self.labels[None, rows]
            yield multiply(self.wanted[anchors], self.values[:, rows]), same, self.anchor_ids[anchors, None], self.ids[rows]


def listed(names: list[str], keys: list[np.ndarray], best: Best) -> pa.Table:
    """One row for each anchor (and further keys) and each of its best rows."""
    real = best[0] != NONE
    columns = [np.broadcast_to(key[:, None], real.shape)[real] for key in keys] + [best[1][real], best[0][real]]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def mine_hard_negatives(
    spark: SparkSession,
    rows: DataFrame,
    is_anchor: str | Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``rows`` has an ``id``, a ``label`` and a ``vector`` of numbers, which are rounded down; ``is_anchor`` is a
    condition on the id. An anchor's positives are the other rows of its label with the highest scores.
    """
    root = run_folder(spark, "hard-negatives")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    numbers = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    short = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.floor(x).cast("double") * F.floor(x).cast("double")) < float(1 << 62)
    usable = numbers.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound).where(short)
    usable = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x).cast("long")))
    usable = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector"), "rows")
    anchors = usable.where(is_anchor)

    size = usable.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_anchor if isinstance(is_anchor, Column) else F.expr(is_anchor)).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    side = min(MOST_SIDE, max(LEAST_SIDE, size["rows"] // (4 * spark.sparkContext.defaultParallelism)))
    across, down, width = max(1, -(-size["rows"] // side)), max(1, -(-size["anchors"] // MOST_SIDE)), max(1, size["width"] or 1)

    def dealt(frame: DataFrame, mine: str, parts: int, others: str, copies: int) -> DataFrame:
        """Deal rows out to the parts of their side, with a copy for every part of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(others)
        return frame.select("*", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(mine), every)

    def in_tiles(frame: DataFrame, work, schema: str) -> DataFrame:
        left, right = dealt(frame, "down", down, "across", across), dealt(usable, "across", across, "down", down)
        return left.groupBy("down", "across").cogroup(right.groupBy("down", "across")).applyInArrow(work, schema)

    def find_positives(asked: pa.Table, found: pa.Table) -> pa.Table:
        tables = [pa.table([pa.array([], pa.int64())] * 3, names := ["anchor_id", "positive_id", "positive_score"])]
        if asked.num_rows and found.num_rows:
            tile = Tile(asked, found, width)
            for first in range(0, asked.num_rows, ANCHOR_ROWS):
                best = None
                for scores, same, anchor, ids in tile.parts(first):
                    best = merged(best, best_of(scores, same & (anchor != ids), ids, positives), positives)
                tables.append(listed(names, [tile.anchor_ids[first : first + ANCHOR_ROWS]], best))
        return pa.concat_tables(tables)

    def find_negatives(asked: pa.Table, found: pa.Table) -> pa.Table:
        tables = [pa.table([pa.array([], pa.int64())] * 5, names := ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])]
        if asked.num_rows and found.num_rows:
            tile = Tile(asked, found, width)
            known = tile.anchors.column("positives").to_pylist()
            for first in range(0, asked.num_rows, ANCHOR_ROWS):
                mine = known[first : first + ANCHOR_ROWS]
                bounds = np.array([[(-(-p["score"] * least_percent // 100), p["score"] * most_percent // 100) for p in (a + a[:1] * positives)[:positives]] for a in mine], np.int64)
                best: list[Best | None] = [None] * positives
                for scores, same, _, ids in tile.parts(first):
                    for place in range(max(map(len, mine))):
                        within = ~same & (scores >= bounds[:, place, :1]) & (scores <= bounds[:, place, 1:])
                        best[place] = merged(best[place], best_of(scores, within, ids, negatives), negatives)
                for place in range(max(map(len, mine))):
                    has = np.array([len(a) > place for a in mine])
                    keys = [tile.anchor_ids[first : first + ANCHOR_ROWS][has], *(np.array([a[place][n] for a in mine if len(a) > place], np.int64) for n in ("id", "score"))]
                    tables.append(listed(names, keys, (best[place][0][has], best[place][1][has])))
        return pa.concat_tables(tables)

    def ranked(found: DataFrame, keys: list[str], score: str, row: str, count: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row))
        return found.withColumn("rank", place).where(F.col("rank") <= count)

    near = ranked(in_tiles(anchors, find_positives, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    asked = stored(anchors.join(near, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    return ranked(in_tiles(asked, find_negatives, schema), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, with components in steps of 1/256.

    Every seventh row first moves to the next of the ten labels, so that near rows with different labels exist.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * 256)
    return mine_hard_negatives(spark, rows.select(F.col("vec_id").alias("id"), label.alias("label"), steps.alias("vector")), "id % 50 = 0")
