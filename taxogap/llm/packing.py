"""Packing documents into sequences of fixed length with a grouping genetic algorithm on islands.

Documents become token pieces (``token_pieces``); ``pack_pieces`` deals the pieces that do not fill a sequence out
to islands of bounded size. Each island evolves groupings of its pieces: a crossover takes over whole well-filled
sequences of another grouping, dissolves the sequences that held the same pieces and puts what was displaced where
it fits best. The best sequences of each island then migrate to the next island as patterns of lengths.

Null and empty texts are one piece that holds only the closing id. Repeated rows are packed each for itself. An
empty table gives an empty result. Other columns of the documents are not read.
"""

from __future__ import annotations

import json
import os
import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxogap.llm.arrays import in_small_batches, packed, text_slices
from taxogap.llm.bpe import byte_letters
from taxogap.llm.chunks import ChunkTable, split_spaces
from taxogap.settings import run_folder

SEQUENCE = 1024
CLOSING_ID = 2
#: Pieces that an island packs at once; more documents make more islands.
ISLAND_PIECES = 40_000
POPULATION = 4
GENERATIONS = 12
MIGRANTS = 400

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that does not stand alone between two words.
ODD_SPACE = re.compile(r"^ | $| \s|\s ")


class ByteTokenizer:
    """Byte-level tokenizer read from a tokenizer file; chunks that begin at single spaces are encoded once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        values = {c: b for b, c in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(values.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.coder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)
        self.opens_chunk = np.zeros(max(ranks.values()) + 1, bool)
        self.opens_chunk[[i for t, i in ranks.items() if t.startswith(b" ")]] = True
        self.chunks = ChunkTable(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks with the space before each as one text; only the first token of a chunk holds a space."""
        ids = self.coder.encode_to_numpy(" " + " ".join(chunks), disallowed_special=())
        return ids, np.diff(np.flatnonzero(self.opens_chunk[ids]), append=len(ids))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin (one more entry than texts)."""
        odd = {i: self.coder.encode(t, allowed_special="all") for i, t in enumerate(texts) if ODD_SPACE.search(t) or any(s in t for s in self.special)}
        chunks, starts = split_spaces(pa.array(["" if i in odd else t for i, t in enumerate(texts)], pa.large_string()))
        leads = [self.coder.encode_ordinary(c) for c in chunks.take(pa.array(starts[:-1])).to_pylist()]
        rest = np.ones(len(chunks), bool)
        rest[starts[:-1]] = False
        ids, sizes = self.chunks.look_up(chunks.filter(pa.array(rest)))
        ends = np.concatenate([[0], np.cumsum(sizes)])[starts - np.arange(len(starts))]
        leads = [odd.get(i, lead) for i, lead in enumerate(leads)]
        parts = [part for i, lead in enumerate(leads) for part in (np.array(lead, np.uint32), ids[ends[i] : ends[i + 1]])]
        lengths = np.fromiter(map(len, leads), np.int64, len(leads)) + np.diff(ends)
        return np.concatenate([np.zeros(0, np.uint32), *parts]), np.concatenate([[0], np.cumsum(lengths)])


@lru_cache(maxsize=1)
def tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of each document's ids and its closing id: doc_id, piece, start, length and the packed ids.

    All pieces but a document's first fill a sequence. ``ids`` holds unsigned 32-bit little-endian numbers.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches):
        coder = tokenizer(path)
        for batch in text_slices(batches):
            ids, starts = coder.encode([t or "" for t in batch.column("text").to_pylist()])
            ids = np.insert(ids, starts[1:], CLOSING_ID)
            starts = starts + np.arange(len(starts))
            counts = -(-np.diff(starts) // sequence)
            row = np.repeat(np.arange(len(counts)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            end = starts[1:][row] - (counts[row] - 1 - piece) * sequence
            begin = np.maximum(end - sequence, starts[:-1][row])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(begin - starts[:-1][row]),
                    pa.array(end - begin),
                    packed(ids.astype("<u4"), np.append(begin, len(ids))),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


class Grouping:
    """Pieces dealt to sequences, with the room left in each."""

    def __init__(self, lengths: list[int], sequence: int):
        self.lengths, self.sequence = lengths, sequence
        self.groups: list[list[int]] = []

    def copy(self) -> Grouping:
        other = Grouping(self.lengths, self.sequence)
        other.groups = list(self.groups)
        return other

    def room(self, group: list[int]) -> int:
        return self.sequence - sum(map(self.lengths.__getitem__, group))

    def fit(self, items: list[int]) -> None:
        """Put each item, the longest first, where it leaves the least room; open a sequence where none has room."""
        lengths, groups = self.lengths, self.groups
        by_room: dict[int, list[int]] = {}
        open_rooms = 0  # bit r: there is a sequence with r tokens of room
        for at, group in enumerate(groups):
            if room := self.room(group):
                by_room.setdefault(room, []).append(at)
                open_rooms |= 1 << room
        changed: set[int] = set()
        for item in sorted(items, key=lengths.__getitem__, reverse=True):
            size = lengths[item]
            if fitting := open_rooms >> size:
                room = size + (fitting & -fitting).bit_length() - 1
                at = by_room[room].pop()
                if not by_room[room]:
                    open_rooms ^= 1 << room
                if at not in changed:  # other groupings share the list
                    groups[at] = list(groups[at])
                    changed.add(at)
                groups[at].append(item)
            else:
                room, at = self.sequence, len(groups)
                groups.append([item])
                changed.add(at)
            if room > size:
                by_room.setdefault(room - size, []).append(at)
                open_rooms |= 1 << (room - size)

    def inject(self, whole: list[list[int]]) -> None:
        """Take over whole sequences, dissolve those that held the same items and fit in what that displaces."""
        taken = {item for group in whole for item in group}
        kept, displaced = [], []
        for group in self.groups:
            if taken.isdisjoint(group):
                kept.append(group)
            else:
                displaced += [item for item in group if item not in taken]
        self.groups = kept + whole
        self.fit(displaced)

    def score(self) -> tuple[int, int]:
        """Fewer sequences are better, then more uneven room."""
        return len(self.groups), -sum(self.room(g) ** 2 for g in self.groups)

    def patterns(self, most: int) -> list[list[int]]:
        """Lengths in the fullest sequences that hold more than one item."""
        best = sorted((g for g in self.groups if len(g) > 1), key=self.room)[:most]
        return [sorted((self.lengths[i] for i in g), reverse=True) for g in best]


def realise(patterns: list[list[int]], lengths: list[int]) -> list[list[int]]:
    """Sequences with these lengths, made of items that are there."""
    left: dict[int, list[int]] = {}
    for item, size in enumerate(lengths):
        left.setdefault(size, []).append(item)
    made = []
    for pattern in patterns:
        if all(len(left.get(size, ())) >= pattern.count(size) for size in set(pattern)):
            made.append([left[size].pop() for size in pattern])
    return made


def evolve(lengths: list[int], sequence: int, seed: int, migrants: list[list[int]] = ()) -> Grouping:
    """The best grouping found. Stops early at the least number of sequences that could hold the items."""
    draw = random.Random(seed)
    least = -(-sum(lengths) // sequence)
    first = Grouping(lengths, sequence)
    first.fit(list(range(len(lengths))))
    people = [first]
    for _ in range(POPULATION - 1):
        if len(people[0].groups) <= least:
            return people[0]
        other = Grouping(lengths, sequence)
        items = list(range(len(lengths)))
        draw.shuffle(items)
        half = len(items) // 2
        other.fit(items[:half])
        other.fit(items[half:])
        people.append(other)
    if migrants:
        settled = first.copy()
        settled.inject(realise(migrants, lengths))
        people.append(settled)
    people.sort(key=Grouping.score)
    for _ in range(GENERATIONS):
        if len(people[0].groups) <= least:
            break
        mother, father = draw.sample(people, 2)
        child = mother.copy()
        full = [g for g in father.groups if father.room(g) <= sequence // 256]
        child.inject(draw.sample(full, min(len(full), max(1, len(father.groups) // 8))))
        people = sorted([*people, child], key=Grouping.score)[:POPULATION]
    return people[0]


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a ``length`` of at most ``sequence``.

    Pieces that fill a sequence take one each. The others are packed on islands, twice: once alone, once with the
    best sequences of the island before.
    """
    numbered = pieces.withColumn("row_", F.monotonically_increasing_id())
    whole = numbered.where(F.col("length") == sequence).select(*pieces.columns, (-1 - F.col("row_")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    parts = numbered.where(F.col("length") < sequence)
    islands = max(1, -(-parts.count() // island_pieces))
    parts = parts.withColumn("island_", F.pmod(F.hash("row_"), F.lit(islands)))

    def sizes_and_seed(table: pa.Table) -> tuple[list[int], int]:
        return table.column("length").to_pylist(), table.column("island_")[0].as_py()

    def emigrate(table: pa.Table) -> pa.Table:
        lengths, island = sizes_and_seed(table)
        best = evolve(lengths, sequence, island).patterns(MIGRANTS)
        return pa.table({"island_": pa.array([(island + 1) % islands] * len(best), pa.int32()), "lengths": pa.array(best, pa.list_(pa.int64()))})

    def settle(table: pa.Table, migrants: pa.Table) -> pa.Table:
        if not table.num_rows:
            return schema_of(table)
        table = table.sort_by("row_")
        lengths, island = sizes_and_seed(table)
        groups = evolve(lengths, sequence, island, migrants.column("lengths").to_pylist()).groups
        sequence_id, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, group in enumerate(groups):
            at = 0
            for item in group:
                sequence_id[item], offset[item] = (island << 32) + number, at
                at += lengths[item]
        return schema_of(table).append_column("sequence_id", pa.array(sequence_id)).append_column("offset", pa.array(offset)) if len(groups) else schema_of(table)

    def schema_of(table: pa.Table) -> pa.Table:
        return table.select(names)

    names = pieces.columns
    lean = parts.select("island_", "row_", "length")
    migrants = lean.groupBy("island_").applyInArrow(emigrate, "island_ int, lengths array<long>")
    fields = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    packed_parts = parts.groupBy("island_").cogroup(migrants.groupBy("island_")).applyInArrow(settle, f"{fields}, sequence_id long, offset long")
    return whole.unionByName(packed_parts)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pack documents with a ``doc_id`` and a ``text``: one row per piece with its place and its ids' checksum.

    With ``with_ids`` the packed ids come along, and islands are smaller for it.
    """
    stored = run_folder(spark, "token-pieces")
    pieces = token_pieces(docs, tokenizer_file).withColumn("ids_crc32", F.crc32("ids"))
    pieces.select("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids).write.parquet(stored)
    return pack_pieces(spark.read.parquet(stored), island_pieces=ISLAND_PIECES // 4 if with_ids else ISLAND_PIECES)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of 1024 tokens as the islands find."""
    return pack_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file)
