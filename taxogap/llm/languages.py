"""Language identification by multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and everything between words counts as one gap, so digits, marks and layout tell nothing. All
labelled texts are counted where they lie: each task adds up how often every bucket of n-grams occurs in each language
and only those sums are shuffled. The logarithms of the bucket probabilities go to every task as one table of
bounded size, and texts are scored in batches by adding up the entries of their n-grams.

The language of null texts and of texts without a letter is ``und``, with a score of 0; so is that of every text if no
labelled one has a letter. Ties go to the first language in code-point order. Repeated rows are counted and scored each
for itself. Further columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxogap.llm.arrays import in_small_batches, text_slices

#: Lengths of the n-grams.
ORDERS = (1, 2, 3, 4)
#: Entries of the table of probabilities at most; with many languages, each gets fewer buckets.
TABLE_ENTRIES = 1 << 24
MOST_BUCKETS = 1 << 17
#: A label is learned if at least one in so many labelled texts has it, which bounds the number of languages.
RAREST_LABEL = 1 << 14
#: What is added to each count, so that an n-gram unseen in a language does not rule it out.
SMOOTHING = 0.5
UNKNOWN = "und"
#: Text bytes that are worked on at once; one longer text stands alone. The arrays of a slice take eight bytes for each
#: letter: small ones stay in a core's cache, and their memory is used again instead of being asked for anew.
SCORED_BYTES = 1 << 17
LETTER = regex.compile(r"\p{L}")


@lru_cache(maxsize=1)
def folded() -> np.ndarray:
    """The lower-case letter of each code point, 0 for all that are no letters or marks."""
    table = np.zeros(0x110000, np.uint32)
    text = "".join(map(chr, (i for i in range(0x110000) if not 0xD800 <= i < 0xE000)))
    for match in regex.finditer(r"[\p{L}\p{M}]", text):
        table[ord(match[0])] = ord(match[0].lower()[0])
    return table


def grams(texts: list[str], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the bucket of every n-gram and the text that it belongs to, in the order of the texts."""
    codes = folded()[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != 0) | (codes[:-1] != 0) | (owner[1:] != owner[:-1])
    codes, owner = codes[kept].astype(np.uint64), owner[kept]
    shift, value = np.uint64(64 - buckets.bit_length() + 1), np.zeros(len(codes), np.uint64)
    for step in range(max(ORDERS)):
        end = max(0, len(codes) - step)
        value[:end] += codes[step:] * (owner[step:] == owner[:end])  # past the end of a text comes nothing but gaps
        value += np.uint64(step + 1)
        value *= np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
        if step + 1 in ORDERS:
            yield ((value * np.uint64(0xBF58476D1CE4E5B9)) >> shift).astype(np.int64), owner


@dataclass
class Model:
    """Learned languages, with the logarithms of how often each occurs and of the probability of each bucket in it."""

    languages: list[str]
    priors: np.ndarray
    table: np.ndarray  # one row for each language

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        told = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if self.languages else []
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if told:
            sums = np.repeat(self.priors[:, None], len(told), axis=1)
            for bucket, owner in grams([texts[i] for i in told], self.table.shape[1]):
                starts = np.searchsorted(owner, np.arange(len(told)))
                for of_language, row in zip(sums, self.table):
                    of_language += np.add.reduceat(row[bucket], starts, dtype=float)
            best = sums.argmax(axis=0)
            scores[told] = 1 / np.exp(sums - sums.max(axis=0)).sum(axis=0)
            for i, language in zip(told, best):
                names[i] = self.languages[language]
        return names, scores


def train(docs: DataFrame) -> Model:
    """Learn from every row with a ``text`` and a ``lang``."""
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    labels = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # The sum joins the counts that it is made of, so the texts are read once for both.
    found = labels.crossJoin(labels.agg(F.sum("n").alias("total"))).where(F.col("n") * RAREST_LABEL >= F.col("total")).collect()
    total = found[0]["total"] if found else 0
    frequent = sorted((r["lang"], r["n"]) for r in found)
    languages = [language for language, _ in frequent]
    buckets = min(MOST_BUCKETS, 1 << (TABLE_ENTRIES // max(1, len(languages))).bit_length() - 1)

    def count(batches):
        place = {language: i for i, language in enumerate(languages)}
        counts = np.zeros(len(languages) * buckets, np.int64)
        for batch in text_slices(batches, limit=SCORED_BYTES):
            rows = [(t, place[lang]) for t, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()) if lang in place and LETTER.search(t)]
            if rows:
                of_text = np.array([i for _, i in rows]) * buckets
                for bucket, owner in grams([t for t, _ in rows], buckets):
                    np.add.at(counts, of_text[owner] + bucket, 1)
        entries = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(entries), pa.array(counts[entries])], ["entry", "n"])

    sums = in_small_batches(labelled).mapInArrow(count, "entry long, n long").groupBy("entry").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(languages) * buckets)
    counts[sums.column("entry").to_numpy()] = sums.column("n").to_numpy()
    counts = counts.reshape(len(languages), buckets)
    seen = counts.any(axis=1)  # a language whose texts have no letter can't be told
    counts = counts[seen] + SMOOTHING
    priors = np.log(np.array([n for _, n in frequent], float)[seen] / max(1, total))
    return Model([language for language, has in zip(languages, seen) if has], priors, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def identify_languages(spark: SparkSession, docs: DataFrame, model: Model, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the likeliest language of each ``text`` and its probability; columns of these names are replaced."""
    kept = [f for f in docs.schema.fields if f.name not in (language, score)]
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        for batch in text_slices(batches, limit=SCORED_BYTES):
            names, scores = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(names, pa.string()), pa.array(scores)], [*(f.name for f in kept), language, score])

    return in_small_batches(docs).mapInArrow(run, T.StructType([*kept, T.StructField(language, T.StringType()), T.StructField(score, T.DoubleType())]))


def held_out() -> Column:
    """The quarter of all documents that the model may not learn from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(spark, docs.select("doc_id", "text"), train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
