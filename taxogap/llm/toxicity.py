"""Toxicity by compression distance: how much shorter a text gets with a dictionary of toxic words than with an ordinary one.

Two zstandard dictionaries are trained on labelled texts, one on toxic and one on ordinary text; each holds the words
whose beginnings are more common in its texts than in the others, or more often repeated there. Texts are compressed
window by window with both. A window counts when the toxic dictionary saves at least a calibrated number of bytes
more, and a calibrated curve turns the counts into a score. Some words tell a toxic text when they occur once, others
only when they occur often, above all in languages with few toxic texts. So the curve looks at how far the count
exceeds that of ordinary texts, and once more at the windows that also save with a dictionary of the former words.

Null and empty texts get the score of a text without toxic windows. Repeated rows score alike. Without labelled rows
of both kinds no dictionary can be trained, and every text scores 0. Further columns pass through.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxogap.llm.arrays import in_small_batches, text_slices

#: Labelled texts of each kind that the dictionaries are trained on at most.
TRAINING_TEXTS = 3000
#: Longer texts are trained on by so many passages of so many characters, spread over the whole text.
PASSAGES, PASSAGE_CHARACTERS = 10, 500
#: A space and the first bytes of a word: the shortest string that a dictionary match can have.
STEM = 6
#: A stem belongs to one kind of text if it is so many times as common there, beyond chance; calibration picks the ratio.
TIMES_AS_COMMON = (2, 4, 8)
#: It tells a text alone if it is this many times that ratio as common.
ALONE = 8
STANDARD_ERRORS = 6
#: Stems are counted by the texts that hold them once, twice and so on, up to this often.
REPEATS = 3

PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 or 48 <= b <= 57 else 32 for b in range(256))
#: Windows end between words and stay below the size from which zstandard also packs what it finds no match for.
WINDOWS = re.compile(rb" .{1,42}(?= )|.{1,42}", re.DOTALL)
#: Opens both dictionaries and every window, so that what a first match costs is the same for both and drops out.
OPENING = bytes(range(1, 17))
#: Closes every window, as FILLER does every dictionary, because no match can start in the last bytes.
CLOSING = bytes(range(17, 27))
FILLER = b"\0" * 32
STEMS = re.compile(rb"(?=( [^ ]{%d}.))" % (STEM - 2), re.DOTALL)


def plain(text: str | None) -> bytes:
    """Lower-case words with single characters of space around them."""
    return b" " + (text or "").encode("utf-8", "replace").translate(PLAIN) + b" "


def texts_with(texts: list[bytes]) -> list[Counter[bytes]]:
    """How many texts hold each stem at least once, at least twice and so on."""
    counts: list[Counter[bytes]] = [Counter() for _ in range(REPEATS)]
    for text in texts:
        stems = Counter(STEMS.findall(text))
        counts[0].update(stems.keys())
        for least in range(2, REPEATS + 1):
            counts[least - 1].update(stem for stem, times in stems.items() if times >= least)
    return counts


def train_dictionary(own: list[Counter[bytes]], others: list[Counter[bytes]], sizes: tuple[int, int], ratio: float) -> bytes:
    """The beginnings of words that mark one kind of text, the most common last, where they are cheapest to refer to.

    ``own`` and ``others`` count the texts with each stem, ``sizes`` all texts of both kinds.
    """
    telling: Counter[bytes] = Counter()
    for mine, theirs in zip(own, others):
        for stem, count in mine.items():
            here, there = count / sizes[0], theirs.get(stem, 0) / sizes[1]
            share = (count + theirs.get(stem, 0)) / sum(sizes)
            error = (share * (1 - share) * (1 / sizes[0] + 1 / sizes[1])) ** 0.5
            if here - there > STANDARD_ERRORS * error and here > ratio * (there + 0.5 / sizes[1]):
                telling[stem] = max(telling[stem], count)
    return b"".join(b"\0" + stem for _, stem in sorted((count, stem) for stem, count in telling.items()))


@dataclass(frozen=True)
class Model:
    toxic: bytes
    alone: bytes
    ordinary: bytes
    saved_bytes: int = 1
    usual: tuple[float, ...] = (0.0, 0.0)
    weights: tuple[float, ...] = ()

    def savings(self, texts: list[bytes]) -> list[np.ndarray]:
        """By how many bytes each window of each text gets shorter than with the ordinary dictionary: two rows.

        The first is for all toxic words, the second for those that tell alone.
        """
        toxic, alone, ordinary = compressor(self.toxic), compressor(self.alone), compressor(self.ordinary)
        found = []
        for text in texts:
            windows = [OPENING + w + CLOSING for w in WINDOWS.findall(text)]
            saved = np.zeros((2, len(windows)), int)
            for i, window in enumerate(windows):
                plainly = len(ordinary.compress(window))
                saved[0, i] = plainly - len(toxic.compress(window))
                if saved[0, i] > 0:
                    saved[1, i] = plainly - len(alone.compress(window))
            found.append(saved)
        return found

    def scores(self, texts: list[bytes]) -> np.ndarray:
        features = curve_features(*counted(self.savings(texts), self.saved_bytes), self.usual)
        return 1 / (1 + np.exp(-np.clip(features @ np.array(self.weights), -30, 30)))


def counted(savings: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the windows that save at least so many bytes with either dictionary, and all windows."""
    hits = np.array([(s >= least).sum(axis=1) for s in savings], float).reshape(-1, 2)
    return hits, np.array([s.shape[1] for s in savings], float)


def curve_features(hits: np.ndarray, windows: np.ndarray, usual: tuple[float, ...]) -> np.ndarray:
    """Per text: how far the windows that count exceed their ``usual`` share, against chance and in a hundred windows."""
    expected = windows[:, None] * np.array(usual)
    beyond = np.maximum(hits - expected, 0)
    share = np.log1p(100 * beyond[:, 0] / np.maximum(windows, 1))
    return np.column_stack([np.ones(len(hits)), np.log1p(beyond / np.sqrt(expected + 1)), share])


@lru_cache(maxsize=6)
def compressor(content: bytes) -> zstandard.ZstdCompressor:
    reach = max(14, (2 * len(content)).bit_length())  # matches must reach the whole dictionary
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=STEM, window_log=reach, hash_log=reach - 2, chain_log=reach - 2, search_log=4,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


def fit_curve(features: np.ndarray, labels: np.ndarray, ridge: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights of a logistic curve by Newton's method, and its loss."""
    weights = np.zeros(features.shape[1])
    penalty = ridge * np.eye(len(weights))
    penalty[0, 0] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - labels) + penalty @ weights
        weights -= np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + penalty, slope)
    p = np.clip(1 / (1 + np.exp(-np.clip(features @ weights, -30, 30))), 1e-9, 1 - 1e-9)
    return weights, float(-(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean())


def train(texts: list[bytes], labels: np.ndarray) -> Model | None:
    """Dictionaries from two thirds of the texts; the threshold and the curve from the others."""
    third = np.arange(len(texts)) % 3 == 0
    kinds = [[t for t, y, held in zip(texts, labels, third) if y == kind and not held] for kind in (1, 0)]
    held = [t for t, h in zip(texts, third) if h]
    if not (kinds[0] and kinds[1] and 0 < labels[third].sum() < third.sum()):
        return None
    toxic, ordinary = map(texts_with, kinds)
    sizes = len(kinds[0]), len(kinds[1])
    clean, fits = labels[third] == 0, []
    for ratio in TIMES_AS_COMMON:
        words = (
            train_dictionary(toxic, ordinary, sizes, ratio),
            train_dictionary(toxic[:1], ordinary[:1], sizes, ratio * ALONE),
            train_dictionary(ordinary, toxic, sizes[::-1], ratio),
        )
        draft = Model(*(FILLER + OPENING + FILLER + w.rjust(max(map(len, words)), b"\0") + FILLER for w in words))
        savings = draft.savings(held)
        for least in (1, 2, 3, 4):
            hits, windows = counted(savings, least)
            usual = tuple((hits[clean].sum(axis=0) / max(windows[clean].sum(), 1)).tolist())
            weights, loss = fit_curve(curve_features(hits, windows, usual), labels[third])
            fits.append((loss, -ratio, least, replace(draft, saved_bytes=least, usual=usual, weights=tuple(weights.tolist()))))
    return min(fits, key=lambda fit: fit[:3])[-1]


def passages(text: Column) -> Column:
    """Texts as they are, and of long ones passages from their beginning to their end."""
    step = (F.length(text) - PASSAGE_CHARACTERS) / (PASSAGES - 1)
    spread = [F.substring(text, (step * i).cast("int") + 1, F.lit(PASSAGE_CHARACTERS)) for i in range(PASSAGES)]
    return F.when(F.length(text) <= PASSAGES * PASSAGE_CHARACTERS, text).otherwise(F.concat_ws(" ", *spread))


def training_rows(docs: DataFrame, labels: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """Texts of a bounded number of labelled documents of each kind, drawn by a hash of their ids."""
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic_")).withColumn("draw_", F.xxhash64("doc_id", F.lit(7)))
    by_draw = [marked.where(F.col("toxic_") == kind).orderBy("draw_", "doc_id").limit(TRAINING_TEXTS) for kind in (1, 0)]
    drawn = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(by_draw[0].union(by_draw[1])), "doc_id")
    rows = drawn.select(passages(F.col("text")).alias("text"), "toxic_", "draw_").collect()
    rows.sort(key=lambda r: (r["draw_"], r["text"]))
    return [plain(r["text"]) for r in rows], np.array([r["toxic_"] for r in rows], float)


def score_toxicity(docs: DataFrame, model: Model | None, column: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to documents with a ``text``."""
    if model is None:
        return docs.withColumn(column, F.lit(0.0))
    kept = [f for f in docs.schema.fields if f.name != column]

    def run(batches):
        for batch in text_slices(batches):
            scores = model.scores([plain(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(scores)], [f.name for f in kept] + [column])

    return in_small_batches(docs).mapInArrow(run, T.StructType([*kept, T.StructField(column, T.DoubleType())]))


def held_out() -> Column:
    """The fifth of all documents that no dictionary or curve may learn from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(*training_rows(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
