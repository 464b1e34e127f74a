"""Alignment of two tokenizers over a corpus: which token ids of one stand for which ids of the other.

Each text is encoded by a byte-level vocabulary (A) and a piece vocabulary (B). Places where tokens of both end cut a
text into groups, and an A token and a B token are linked where they share bytes. Links of an A id with the B id of the
same bytes, which a table made beforehand tells, are counted in vectors as long as the vocabulary. Only other links
enter the shuffle that counts pairs of ids over the whole corpus.

The counts then go back to the documents. Pairs that hold at least a fixed part of all links are sent to every task;
there can be no more of them than that part allows, however large the corpus. The others are rare by that definition,
so they are joined without a hot key.

Null and empty texts have no tokens, nor have texts that the tokens of B don't give back byte by byte, such as those
with U+2581, which B uses for a space. Repeated rows are aligned and counted each for itself, rows without an id too. An
empty table gives an empty result. Further columns are not read.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxogap.llm.arrays import in_small_batches, packed, text_slices
from taxogap.llm.bpe import byte_letters
from taxogap.llm.chunks import ChunkTable
from taxogap.llm.packing import SPLIT
from taxogap.settings import run_folder

#: Pairs with at least this part of all links are looked up in every task, so there are at most this many.
KNOWN_PAIRS = 1 << 19
#: Text bytes whose tokens are aligned at once; one longer text stands alone.
ALIGNED_BYTES = 2 << 20
#: Links that a task gathers before it adds up equal pairs.
GATHERED_LINKS = 4_000_000
#: Neither vocabulary has a token across a space that follows another character, so texts are encoded between those.
UNIT_BREAK = re.compile(r"(?<=\S) ")

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


class Vocabularies:
    """Both tokenizers with the bytes of each id. A pair of ids is written as one number: the A id times ``size_b`` plus the B id."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file, encoding="utf-8") as f:
            spec = json.load(f)
        values = {c: b for b, c in enumerate(byte_letters())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(values.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.coder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.size_a, self.size_b = max(ranks.values()) + 1, self.pieces.get_piece_size()
        names = self.pieces.id_to_piece(list(range(self.size_b)))
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.lone_space = self.pieces.piece_to_id("▁")
        self.lengths = np.zeros(self.size_a + self.size_b, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        self.lengths[self.size_a :] = list(map(len, self.bytes_b))
        self.same = np.full(self.size_a, -1, np.int64)  # the B id with the bytes of an A id
        for i in range(self.size_b - 1, -1, -1):
            if (a := ranks.get(self.bytes_b[i])) is not None and not self.pieces.is_byte(i):
                self.same[a] = i
        a, b = range(self.size_a), range(self.size_b)
        self.written = pa.array([f"{i}," for i in (*a, *b)] + [f"{i}|" for i in a] + [f"{i};" for i in b], pa.large_string())
        self.units = ChunkTable(self.encode_units, remembered=300_000)

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each unit with a space before it: those of A, then those of B moved up by ``size_a``.

        A unit that B does not give back is the single number after all ids.
        """
        found, sizes = [], []
        for unit, b in zip(units, self.pieces.encode(units, num_threads=1)):
            b = b or [self.lone_space]
            text = " " + unit
            if b"".join(map(self.bytes_b.__getitem__, b)) == text.encode():
                a = self.coder.encode_ordinary(text)
                found += a
                found += [i + self.size_a for i in b]
                sizes.append(len(a) + len(b))
            else:
                found.append(self.size_a + self.size_b)
                sizes.append(1)
        return np.array(found, np.uint32), np.array(sizes, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts as in ``encode_units``, the text that each belongs to, and whether each text has tokens."""
        parts = [UNIT_BREAK.split(t) if t else [] for t in texts]
        ids, sizes = self.units.look_up(pa.array([u for p in parts for u in p], pa.large_string()))
        owner = np.repeat(np.repeat(np.arange(len(texts)), list(map(len, parts))), sizes)
        sound = np.array(list(map(bool, parts)), bool)
        sound[owner[ids == self.size_a + self.size_b]] = False
        kept = sound[owner]
        return ids[kept].astype(np.int64), owner[kept], sound


@lru_cache(maxsize=1)
def vocabularies(byte_file: str, piece_file: str) -> Vocabularies:
    return Vocabularies(byte_file, piece_file)


def align(texts: list[str], both: Vocabularies) -> dict[str, np.ndarray | list]:
    """Tokens, groups and links of each text, with its distinct pairs of linked ids and how often each is linked."""
    ids, owner, sound = both.encode(texts)
    of_a = ids < both.size_a
    a, b = ids[of_a], ids[~of_a] - both.size_a
    n_a, n_b = (np.bincount(owner[side], minlength=len(texts)) for side in (of_a, ~of_a))
    ends_a, ends_b = np.cumsum(both.lengths[a]), np.cumsum(both.lengths[b + both.size_a])
    ending = np.zeros((ends_a[-1] if len(a) else 0) + 1, np.uint8)  # at each byte: 1 if an A token ends there, 2 for B
    ending[ends_a] |= 1
    ending[ends_b] |= 2
    links = np.flatnonzero(ending)  # every piece between two ends belongs to one token of each side
    ending = ending[links]
    at_a, at_b, at_group = (np.cumsum(ends) - ends for ends in (ending & 1, ending >> 1, ending == 3))
    pairs = a[at_a] * both.size_b + b[at_b]
    of_text = np.repeat(np.arange(len(texts)), n_a)[at_a]
    cuts = ending == 3
    n_groups, n_links = np.bincount(of_text[cuts], minlength=len(texts)), np.bincount(of_text, minlength=len(texts))

    # Each group is written as its A ids, then its B ids; the last of each side has another mark behind it.
    last_a, last_b = cuts[(ending & 1) > 0], cuts[(ending >> 1) > 0]
    group_a, group_b = at_group[(ending & 1) > 0], at_group[(ending >> 1) > 0]
    before_b = np.concatenate([[0], np.flatnonzero(last_b) + 1])  # B tokens before each group
    through_a = np.flatnonzero(last_a) + 1  # A tokens up to the end of each group
    order = np.zeros(len(ids), np.int64)
    shift = both.size_a + both.size_b
    order[np.arange(len(a)) + before_b[group_a]] = a + last_a * shift
    order[np.arange(len(b)) + through_a[group_b]] = b + both.size_a + last_b * shift
    written = both.written.take(pa.array(order))
    offsets, data = np.frombuffer(written.buffers()[1], np.int64), memoryview(written.buffers()[2] or b"")
    ends = offsets[np.concatenate([[0], np.cumsum(n_a + n_b)])] if len(ids) else np.zeros(len(texts) + 1, np.int64)
    digests = [hashlib.sha256(data[start : end - 1]).hexdigest() if has else "" for has, start, end in zip(sound, ends, ends[1:])]

    size = both.size_a * both.size_b
    distinct, times = np.unique(of_text * size + pairs, return_counts=True)
    starts = np.searchsorted(distinct, np.arange(len(texts) + 1) * size)
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": digests,
        "pairs": packed((distinct % size).astype("<u4" if size <= 1 << 32 else "<u8"), starts), "times": packed(times.astype("<u4"), starts),
    }


def unpacked(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of packed values end to end, and the row of each."""
    values = column.to_pylist()
    numbers = np.frombuffer(b"".join(values), kind)
    return numbers.astype(np.int64), np.repeat(np.arange(len(values)), [len(v) // numbers.dtype.itemsize for v in values])


def align_tokenizers(spark: SparkSession, docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, known_pairs: int = KNOWN_PAIRS) -> tuple[DataFrame, DataFrame]:
    """Align the texts of ``docs`` (``doc_id``, ``text``). Returns the documents and the pairs of linked ids.

    Documents have the numbers of tokens, groups and links, ``n_best`` links whose pair is the most frequent of its B
    id, ``count_sum``, the summed frequencies of their pairs, and the SHA-256 of their groups written as
    ``a1,a2|b1;a3|b2,b3``. Pairs have ``a``, ``b``, the number of ``links`` and whether they are the ``best`` of their B id.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = byte_file or os.path.join(folder, "byte_bpe_50k.json"), piece_file or os.path.join(folder, "piece_bpe_32k.model")
    root = run_folder(spark, "alignment")
    both = vocabularies(*files)
    size_b, kind = both.size_b, "<u4" if both.size_a * both.size_b <= 1 << 32 else "<u8"

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    def read(batches):
        for batch in text_slices(batches, limit=ALIGNED_BYTES):
            found = align([t or "" for t in batch.column("text").to_pylist()], vocabularies(*files))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *map(pa.array, found.values())], ["row", "doc_id", *found])

    def count(batches):
        same = vocabularies(*files).same
        equal, others = np.zeros(len(same), np.int64), []

        def added(gathered: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            pairs, place = np.unique(np.concatenate([p for p, _ in gathered]), return_inverse=True)
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(sums, place, np.concatenate([t for _, t in gathered]))
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(sums)], ["pair", "links"])

        for batch in batches:
            pairs, times = unpacked(batch.column("pairs"), kind)[0], unpacked(batch.column("times"), "<u4")[0]
            alike = same[pairs // size_b] == pairs % size_b
            np.add.at(equal, pairs[alike] // size_b, times[alike])
            others.append((pairs[~alike], times[~alike]))
            if sum(len(p) for p, _ in others) > GATHERED_LINKS:
                yield added(others)
                others = []
        if others:
            yield added(others)
        ids = np.flatnonzero(equal)
        yield pa.RecordBatch.from_arrays([pa.array(ids * size_b + same[ids]), pa.array(equal[ids])], ["pair", "links"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    aligned = stored(in_small_batches(texts).mapInArrow(read, ALIGNED), "documents")
    counts = stored(aligned.select("pairs", "times").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links")), "counts")
    highest = counts.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("links").alias("highest"))
    pairs = counts.withColumn("b", F.col("pair") % size_b).join(highest, "b")
    pairs = stored(pairs.select("pair", F.floor(F.col("pair") / size_b).alias("a"), "b", "links", (F.col("links") == F.col("highest")).alias("best")), "pairs")

    least = -(-(pairs.agg(F.sum("links")).first()[0] or 0) // known_pairs)
    known = pairs.where(F.col("links") >= least).select("pair", "links", "best").toArrow().sort_by("pair")
    known_pair, known_links, known_best = (known.column(n).to_numpy() for n in ("pair", "links", "best"))

    def looked_up(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every distinct pair of the documents, its times and row, its place among the known pairs and whether it is one."""
        (pair, row), times = unpacked(batch.column("pairs"), kind), unpacked(batch.column("times"), "<u4")[0]
        place = np.searchsorted(known_pair, pair)
        place[place == len(known_pair)] = 0
        return pair, times, row, place, known_pair[place] == pair if len(known_pair) else np.zeros(len(pair), bool)

    def rare_pairs(batches):
        for batch in batches:
            pair, times, row, _, is_known = looked_up(batch)
            rows = batch.column("row").take(pa.array(row[~is_known]))
            yield pa.RecordBatch.from_arrays([rows, pa.array(pair[~is_known]), pa.array(times[~is_known])], ["row", "pair", "times"])

    def known_sums(batches):
        for batch in batches:
            _, times, row, place, is_known = looked_up(batch)
            times, row, place = times[is_known], row[is_known], place[is_known]
            n_best, count_sum = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(n_best, row, times * known_best[place])
            np.add.at(count_sum, row, times * known_links[place])
            names = [n for n in batch.schema.names if n not in ("pairs", "times")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(n_best), pa.array(count_sum)], [*names, "known_best", "known_sum"])

    rare = aligned.select("row", "pairs", "times").mapInArrow(rare_pairs, "row long, pair long, times long")
    rare = rare.join(pairs.where(F.col("links") < least), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("links")).alias("rare_sum")
    )
    result = aligned.mapInArrow(known_sums, ALIGNED.split(", pairs")[0] + ", known_best long, known_sum long").join(rare, "row", "left")
    return result.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("known_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("known_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    ), pairs.drop("pair")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece vocabulary cut each document, and how usual its links are in the corpus."""
    return align_tokenizers(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))[0]
