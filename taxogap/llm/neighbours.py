"""Nearest vectors by cosine with multiprobe p-stable hashing.

Each table hashes a unit vector by the slots that its projections on a few random directions fall into. For a query
the chance that a near vector lies in a bucket follows from the query's own projections, so buckets are visited in
the order of that estimate until the wanted share of near vectors is expected to be found. Candidates of all tables
are merged and ranked by exact cosines in double precision.

Vectors take no part that are null, zero or of another length than most, or hold null, NaN or infinite components;
nor do rows without an id. Repeated rows count once. Of equal vectors only those with the smallest ids can be among a
query's nearest, so no more than needed are compared. Queries whose buckets held too few candidates visit all buckets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxogap.settings import run_folder

NEAREST = 5
TABLES = 2
#: Width of a slot, for projections of unit vectors with a standard deviation of 1.
SLOT = 2.0
SLOTS = 4  # slots of each direction from below -SLOT to above it
#: Cosine of the farthest neighbours that the estimate is for, and the share of them to be found.
LEAST_COSINE = 0.3
FOUND_SHARE = 0.975
BUCKET_VECTORS = 400
#: Vectors of a bucket that are compared in one task; larger buckets are split.
PART_VECTORS = 20_000
#: Queries that meet the vectors of a task at once; more are split.
BLOCK_QUERIES = 20_000


def normal_below(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(x / math.sqrt(2)))


class Tables:
    """Random directions and shifts of all tables, the same on every machine."""

    def __init__(self, dimension: int, directions: int, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.directions = draw.standard_normal((TABLES, dimension, directions))
        self.shifts = draw.uniform(0, SLOT, (TABLES, directions))
        self.places = SLOTS ** np.arange(directions, dtype=np.int64)

    def buckets(self, table: int, units: np.ndarray) -> np.ndarray:
        slots = np.floor((units @ self.directions[table] + self.shifts[table]) / SLOT).astype(np.int64) + SLOTS // 2 - 1
        return np.clip(slots, 0, SLOTS - 1) @ self.places

    def probes(self, table: int, unit: np.ndarray, share: float) -> np.ndarray:
        """Buckets in the order of their chance to hold a near vector, up to the wanted share of it.

        Directions are added one by one to the buckets that are still likely enough, so only about as many are looked
        at as are visited, however many there are.
        """
        if share >= 1:
            return np.arange(SLOTS ** len(self.places))
        middle, spread = LEAST_COSINE * (unit @ self.directions[table]), math.sqrt(1 - LEAST_COSINE**2)
        edges = (np.arange(1, SLOTS) - SLOTS // 2 + 1)[:, None] * SLOT - self.shifts[table][None, :]
        below = np.vstack([np.zeros(len(middle)), normal_below((edges - middle) / spread), np.ones(len(middle))])
        of_slots = np.diff(below, axis=0).T
        least = 1.0
        while True:
            least /= 8
            chance, bucket = np.ones(1), np.zeros(1, np.int64)
            for of_slot, place in zip(of_slots, self.places):
                chance = (of_slot[:, None] * chance[None, :]).reshape(-1)
                bucket = (np.arange(SLOTS)[:, None] * place + bucket[None, :]).reshape(-1)
                likely = chance >= least
                chance, bucket = chance[likely], bucket[likely]
            if chance.sum() >= share:
                order = np.argsort(-chance, kind="stable")
                return bucket[order[: np.searchsorted(np.cumsum(chance[order]), share) + 1]]


def matrix(column: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, dimension).astype(np.float64)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an ``id`` and a ``vector`` that can be compared, each once."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0)).dropDuplicates(["id", "vector"])


def search(vectors: DataFrame, queries: DataFrame, tables: Tables, dimension: int, share: float, nearest: int) -> DataFrame:
    """For each query the best candidates that its buckets hold: query_id, vec_id, score."""
    per_table = 1 - (1 - share) ** (1 / TABLES)

    def place(batches):
        for batch in batches:
            values = matrix(batch.column("vector"), dimension)
            units = values / np.linalg.norm(values, axis=1, keepdims=True)
            for table in range(TABLES if share < 1 else 1):
                bucket = pa.array(tables.buckets(table, units) * TABLES + table)
                yield pa.RecordBatch.from_arrays([bucket, batch.column("id"), batch.column("vector")], ["bucket", "id", "vector"])

    def probe(batches):
        for batch in batches:
            values = matrix(batch.column("vector"), dimension)
            units = values / np.linalg.norm(values, axis=1, keepdims=True)
            visits = [np.concatenate([tables.probes(t, u, per_table if share < 1 else 1) * TABLES + t for t in range(TABLES if share < 1 else 1)]) for u in units]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(visits, pa.list_(pa.int64()))], ["query_id", "buckets"])

    def compare(found: pa.Table, asked: pa.Table) -> pa.Table:
        best = {"query_id": [], "vec_id": [], "score": []}
        if found.num_rows and asked.num_rows:
            found = found.sort_by("bucket")
            ids, bucket, values = found.column("id").to_numpy(), found.column("bucket").to_numpy(), matrix(found.column("vector"), dimension)
            values /= np.linalg.norm(values, axis=1, keepdims=True)
            wanted = matrix(asked.column("vector"), dimension)
            wanted /= np.linalg.norm(wanted, axis=1, keepdims=True)
            visits = asked.column("buckets").combine_chunks()
            visitor = np.repeat(np.arange(asked.num_rows), np.diff(visits.offsets.to_numpy()))
            visited = visits.flatten().to_numpy()
            names = asked.column("query_id").to_numpy()
            for first in range(0, asked.num_rows, 256):  # a block of queries against all vectors of the task
                mine = (visitor >= first) & (visitor < first + 256)
                block = wanted[first : first + 256]
                scores = block @ values.T
                seen = np.zeros((len(block), len(kinds := np.unique(bucket))), bool)
                at = np.minimum(np.searchsorted(kinds, visited[mine]), len(kinds) - 1)
                seen[visitor[mine] - first, at] = kinds[at] == visited[mine]
                scores[~seen[:, np.searchsorted(kinds, bucket)] | (names[first : first + 256, None] == ids[None, :])] = -np.inf
                for row, name in zip(scores, names[first : first + 256]):
                    few = np.flatnonzero(row >= np.partition(row, -nearest)[-nearest]) if len(row) > nearest else np.arange(len(row))
                    few = few[np.isfinite(row[few])]
                    few = few[np.lexsort((ids[few], -row[few]))][:nearest]
                    best["query_id"] += [name] * len(few)
                    best["vec_id"] += ids[few].tolist()
                    best["score"] += row[few].tolist()
        return pa.table({"query_id": pa.array(best["query_id"], pa.int64()), "vec_id": pa.array(best["vec_id"], pa.int64()), "score": pa.array(best["score"], pa.float64())})

    placed = vectors.select("id", "vector").mapInArrow(place, "bucket long, id long, vector array<float>")
    sizes = placed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).alias("parts"))
    shards = max(1, -(-vectors.count() * TABLES // PART_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    shard = F.pmod(F.xxhash64("bucket", "part"), F.lit(shards)).alias("shard")
    found = placed.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).select(shard, "bucket", "id", "vector")
    found = found.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    visits = queries.select("id", "vector").mapInArrow(probe, "query_id long, buckets array<long>").select("query_id", F.explode("buckets").alias("bucket"))
    visits = visits.join(sizes, "bucket").select("query_id", "bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    asked = visits.groupBy("query_id", shard).agg(F.collect_set("bucket").alias("buckets")).join(queries.select(F.col("id").alias("query_id"), "vector"), "query_id")
    asked = asked.select("shard", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"), "query_id", "buckets", "vector")
    return found.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(compare, "query_id long, vec_id long, score double")


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: str, nearest: int = NEAREST, share: float = FOUND_SHARE) -> DataFrame:
    """The nearest other vectors of each query, best first: query_id, rank, vec_id, score.

    ``vectors`` has an ``id`` and a ``vector``; ``is_query`` is a condition on the id.
    """
    root = run_folder(spark, "neighbours")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    rows = stored(usable_vectors(vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<float>"))), "vectors")
    queries = rows.where(is_query)
    among_equals = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = stored(rows.withColumn("place", among_equals).where(F.col("place") <= nearest + 1).drop("place"), "candidates")
    count, sample = candidates.count(), candidates.first()
    dimension = len(sample["vector"]) if sample else 1
    tables = Tables(dimension, max(0, round(math.log(max(count, 1) / BUCKET_VECTORS, 2.2))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)

    first = stored(ranked(search(candidates, queries, tables, dimension, share, nearest)), "found")
    enough = first.groupBy("query_id").count().where(F.col("count") >= min(nearest, max(count - 1, 1)))
    short = queries.join(enough, F.col("id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        again = ranked(search(candidates, short, tables, dimension, 1.0, nearest))
        first = first.join(enough, "query_id", "left_semi").select("query_id", "vec_id", "score", "rank").unionByName(again)
    return first.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(spark, rows, "id % 50 = 0")
