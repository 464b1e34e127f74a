"""Exact removal of passages that an earlier document also holds, by buckets of strings.

A string's bucket is named by a number that is made from the numbers of its parts: the bucket of 2 bytes from those of
its bytes, of 4 bytes from that of 2 and the one at the later offset, and so on. That gives buckets of whole contexts
without comparing strings, and every length reuses what was worked out for the shorter ones.

1. ``anchor_entries``: each task names the 12-byte buckets at all positions and keeps the least of every 50-byte
   window. Equal windows keep the same position, so about a twentieth of the positions stands for all windows.
2. ``refine``: entries of equal buckets meet. Where all that a window can reach around the position agrees, all but
   the least document repeat them; where only the near side agrees, the border of the repeat is looked at byte by byte
   in step 3.
3. ``border_entries``, ``repeated_windows``: the 50-byte windows at such borders are named one by one and meet.

Matches never cross documents. Null texts are empty. Rows with the same ``doc_id`` are documents of equal rank and
remove nothing from each other; a null ``doc_id`` ranks after all others. Further columns pass through.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxogap.llm.arrays import in_small_batches, packed, packed_texts, text_bytes, text_slices, with_texts
from taxogap.settings import run_folder

WINDOW = 50
GRAM = 12
SIDE = WINDOW - GRAM  # bytes that a window can reach beyond its gram on one side
NEAR = SIDE // 2  # a window reaches at least this far on one side
#: Entries that one task refines at once; more text makes more buckets.
BUCKET_ENTRIES = 350_000
#: Text bytes whose buckets a task names at once.
SLICE_BYTES = 256 << 10
#: Text bytes that a task reads before it sends entries off.
SEND_BYTES = 8 << 20
#: Entries that a task gathers before it sends them off; texts with many open borders have far more of them than others.
SEND_ENTRIES = 400_000
LAST_ID = np.iinfo(np.int64).max

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SECOND = np.uint64(0xC2B2AE3D27D4EB4F)

ENTRY = np.dtype([("gram", "<u8"), ("around", "<u4"), ("left", "<u2"), ("right", "<u2"), ("doc", "<i8"), ("tag", "<i8"), ("at", "<i4")])
WINDOW_ENTRY = np.dtype([("window", "<u8"), ("doc", "<i8"), ("tag", "<i8"), ("at", "<i4")])


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Bucket numbers of strings from those of their first and second parts."""
    mixed = first * MULTIPLIER
    mixed += second
    mixed ^= mixed >> np.uint64(29)
    mixed *= SECOND
    mixed ^= mixed >> np.uint64(32)
    return mixed


class Buckets:
    """Bucket numbers of the strings of 1, 2, 4, 8 bytes at every position, and of other lengths on request.

    Up to 8 bytes the number is the string itself.
    """

    def __init__(self, raw: np.ndarray):
        self.levels = [raw.astype(np.uint64)]
        for power in range(3):
            last, reach = self.levels[-1], 1 << power
            self.levels.append((last[:-reach] << np.uint64(8 * reach)) | last[reach:] if len(last) > reach else last[:0])

    def at(self, positions: np.ndarray | slice, size: int) -> np.ndarray:
        """Bucket numbers of the strings of ``size`` bytes at some positions, joined from the longest parts."""
        found, done = None, 0
        for power in range(3, -1, -1):
            while size - done >= 1 << power:
                part = self.levels[power][slice(done, done + positions.stop) if isinstance(positions, slice) else positions + done]
                found = part if found is None else joined(found, part)
                done += 1 << power
        return found


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def anchors(buckets: Buckets, starts: np.ndarray, total: int) -> np.ndarray:
    """Positions whose gram has the least bucket of some 50-byte window inside one text."""
    grams = total - GRAM + 1
    if total < WINDOW:
        return np.zeros(0, np.int64)
    order = buckets.at(np.s_[:grams], GRAM) | np.uint64(1)
    least = sliding(order, SIDE + 1, np.minimum)
    for start in starts[1:-1]:  # windows across the border of two texts do not count
        least[max(0, start - WINDOW + 1) : start] = 0
    edge = np.zeros(SIDE, np.uint64)
    return np.flatnonzero(sliding(np.concatenate([edge, least, edge]), SIDE + 1, np.maximum) == order)


def describe(raw: np.ndarray, starts: np.ndarray, docs: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Entries of all anchors: the gram's bucket, the buckets around it, and where it stands."""
    buckets = Buckets(raw)
    at = anchors(buckets, starts, len(raw))
    row = np.searchsorted(starts, at, side="right") - 1
    entries = np.zeros(len(at), ENTRY)
    before, after = at - starts[row], starts[row + 1] - at - GRAM
    padded = np.clip(at - SIDE, 0, None)
    entries["gram"] = buckets.at(at, GRAM) >> np.uint64(16)
    inner = (before >= SIDE) & (after >= SIDE)
    full = at[inner]
    entries["around"][inner] = joined(buckets.at(full - SIDE, SIDE), buckets.at(full + GRAM, SIDE)) >> np.uint64(32)
    for i in np.flatnonzero(~inner):  # near a text's ends the context is shorter, and equal only if it ends there too
        ends = (max(starts[row[i]], padded[i]), min(starts[row[i] + 1], at[i] + WINDOW))
        place = f"{min(before[i], SIDE)} {min(after[i], SIDE)}".encode()
        entries["around"][i] = zlib.crc32(raw[ends[0] : ends[1]].tobytes(), zlib.crc32(place))
    for name, good, shift in (("left", before >= NEAR, -NEAR), ("right", after >= NEAR, GRAM)):
        entries[name][good] = (buckets.at(at[good] + shift, NEAR) >> np.uint64(48)) | np.uint64(1)
    entries["doc"], entries["tag"], entries["at"] = docs[row], tags[row], before
    return entries


def pack(entries: np.ndarray) -> bytes:
    """Entries column by column, numbers byte by byte and places as steps, so that what is alike stands together."""
    planes = []
    for name in entries.dtype.names:
        column = entries[name]
        if name in ("doc", "at"):
            column = np.diff(column, prepend=column.dtype.type(0))
        planes.append(np.ascontiguousarray(column).view(np.uint8).reshape(len(column), -1).T.tobytes())
    return zstandard.compress(b"".join(planes), 1)


def unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    plain = np.frombuffer(zstandard.decompress(data), np.uint8)
    entries = np.zeros(len(plain) // kind.itemsize, kind)
    at = 0
    for name in kind.names:
        width = kind[name].itemsize
        planes = plain[at : at + width * len(entries)].reshape(width, len(entries))
        column = np.ascontiguousarray(planes.T).view(kind[name]).reshape(-1)
        entries[name] = np.cumsum(column, dtype=kind[name]) if name in ("doc", "at") else column
        at += planes.size
    return entries


def whole_contexts(entries: np.ndarray) -> np.ndarray:
    """One number for each gram with all that surrounds it."""
    near = entries["left"].astype(np.uint64) << np.uint64(16) | entries["right"]
    return joined(entries["gram"], entries["around"].astype(np.uint64) << np.uint64(32) | near)


def split_repeats(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries that are the first with their window or context, and those that repeat it in a later document."""
    if not len(entries):
        return entries, entries
    name = entries["window"] if "window" in entries.dtype.names else whole_contexts(entries)
    order = np.lexsort((entries["doc"], name))
    entries, name = entries[order], name[order]
    new = np.append(True, name[1:] != name[:-1])
    again = entries["doc"] > entries["doc"][np.flatnonzero(new)[np.cumsum(new) - 1]]
    return entries[~again], entries[again]


def deal(parts: list[np.ndarray], buckets: int):
    """Packed entries by bucket. What repeats inside one task's text is settled at once and goes to a bucket below 0."""
    for sign, some in zip((1, -1), split_repeats(np.concatenate(parts))):
        bucket = (some[some.dtype.names[0]] % np.uint64(buckets)).astype(np.int64) + 1
        order = np.lexsort((some["at"], some["doc"], bucket))
        some, bucket = some[order], bucket[order]
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        groups = [pack(g) for g in np.split(some, cuts) if len(g)]
        numbers = sign * bucket[np.append(0, cuts)] if len(some) else bucket
        yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), pa.array(groups, pa.binary())], ["bucket", "entries"])


def text_entries(docs: DataFrame, buckets: int, describe_batch) -> DataFrame:
    """Deal out the entries that ``describe_batch`` makes of the texts, a bounded amount of text at a time."""

    def run(batches):
        parts, read, gathered = [], 0, 0
        for batch in batches:
            for texts in text_slices([with_texts(batch)], limit=SLICE_BYTES):
                raw, starts = text_bytes(texts.column("text"))
                parts.append(describe_batch(texts, raw, starts))
                read += len(raw)
                gathered += len(parts[-1])
                if read > SEND_BYTES or gathered > SEND_ENTRIES:
                    yield from deal(parts, buckets)
                    parts, read, gathered = [], 0, 0
        if parts:
            yield from deal(parts, buckets)

    return in_small_batches(docs).mapInArrow(run, "bucket int, entries binary")


def anchor_entries(docs: DataFrame, buckets: int) -> DataFrame:
    """Entries for the anchors of all documents."""

    def run(batch: pa.RecordBatch, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return describe(raw, starts, batch.column("doc").to_numpy(), batch.column("tag").to_numpy())

    return text_entries(docs.select("doc", "tag", "text"), buckets, run)


def refine(dealt: DataFrame) -> DataFrame:
    """Where documents repeat an earlier one (``side`` 0), or may do so left (1) or right (2) of a gram."""

    def run(table: pa.Table) -> pa.Table:
        entries = np.concatenate([unpack(e.as_py(), ENTRY) for e in table.column("entries")])
        if table.column("bucket")[0].as_py() < 0:
            return rows(entries, 0)
        first, again = split_repeats(entries)
        side = np.zeros(len(first), np.int8)
        for bit, name in ((1, "left"), (2, "right")):
            near = joined(first["gram"], first[name].astype(np.uint64))
            order = np.argsort(near)
            same = np.flatnonzero((near[order][1:] == near[order][:-1]) & (first[name][order][1:] > 0))
            side[order[same]] |= bit
            side[order[same + 1]] |= bit
        return pa.concat_tables([rows(again, 0), rows(first[side > 0], side[side > 0])])

    def rows(entries: np.ndarray, side) -> pa.Table:
        return pa.table({"doc": entries["doc"], "tag": entries["tag"], "at": entries["at"], "side": np.broadcast_to(np.int8(side), len(entries)).copy()})

    return dealt.groupBy("bucket").applyInArrow(run, "doc long, tag long, at int, side byte")


def border_entries(docs: DataFrame, places: DataFrame, buckets: int) -> DataFrame:
    """Entries for the windows around open borders, without those that are known to repeat an earlier document."""

    def run(batch: pa.RecordBatch, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        found = batch.column("places")
        row = np.repeat(np.arange(len(batch)), np.diff(found.offsets.to_numpy()))
        at, side = (found.flatten().field(n).to_numpy() for n in ("at", "side"))
        size = np.diff(starts)
        keys = []
        for bit, reach in ((1, np.arange(NEAR, SIDE + 1)), (2, np.arange(SIDE - NEAR + 1))):
            of_side = (side & bit) > 0
            begin = at[of_side][:, None].astype(np.int64) - reach[None, :]
            of_row = np.broadcast_to(row[of_side][:, None], begin.shape)
            good = (begin >= 0) & (begin + WINDOW <= size[of_row])
            keys.append(starts[of_row[good]] + begin[good])
        begin = np.unique(np.concatenate(keys))
        known = np.zeros(len(raw) + 1, np.int32)  # how many known repeats begin before a byte and end after a window from there
        sure = side == 0
        np.add.at(known, starts[row[sure]] + np.maximum(at[sure] - SIDE, 0), 1)
        np.add.at(known, starts[row[sure]] + np.maximum(np.minimum(at[sure] + 1, size[row[sure]] - WINDOW + 1), 0), -1)
        begin = begin[np.cumsum(known)[begin] <= 0]
        row = np.searchsorted(starts, begin, side="right") - 1
        entries = np.zeros(len(begin), WINDOW_ENTRY)
        entries["window"] = Buckets(raw).at(begin, WINDOW)
        entries["doc"], entries["tag"] = batch.column("doc").to_numpy()[row], batch.column("tag").to_numpy()[row]
        entries["at"] = begin - starts[row]
        return entries

    borders = places.groupBy("doc", "tag").agg(F.collect_list(F.struct("at", "side")).alias("places"), F.max("side").alias("open")).where("open > 0")
    return text_entries(docs.join(borders.drop("open"), ["doc", "tag"]).select("doc", "tag", "packed", "places"), buckets, run)


def repeated_windows(dealt: DataFrame) -> DataFrame:
    """Windows that an earlier document holds too: doc, tag, at (the window's start)."""

    def run(table: pa.Table) -> pa.Table:
        entries = np.concatenate([unpack(e.as_py(), WINDOW_ENTRY) for e in table.column("entries")])
        again = entries if table.column("bucket")[0].as_py() < 0 else split_repeats(entries)[1]
        return pa.table({"doc": again["doc"], "tag": again["tag"], "at": again["at"]})

    return dealt.groupBy("bucket").applyInArrow(run, "doc long, tag long, at int")


def find_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with ``spans``, the byte ranges that an earlier document holds too, and their ``packed`` text.

    ``docs`` has a ``doc_id`` and a ``text``; they are read several times and should be a stored table.
    """
    size, known, distinct = docs.agg(F.sum(F.octet_length("text")), F.count("doc_id"), F.count_distinct("doc_id")).first()
    size = size or 0
    # Ids name the rows if no two are equal. A hash of the text tells apart the rows that they do not name.
    named = F.col("doc_id").isNotNull() if known == distinct else F.lit(False)
    keyed = docs.withColumns({"doc": F.coalesce("doc_id", F.lit(int(LAST_ID))), "tag": F.when(named, F.lit(0).cast("long")).otherwise(F.xxhash64("text"))})
    buckets = max(8, -(-size * 2 // (SIDE + 2) // BUCKET_ENTRIES))
    stored = run_folder(spark, "repeats")
    refine(anchor_entries(keyed, buckets)).write.parquet(stored)
    places = spark.read.parquet(stored)
    lean = packed_texts(keyed)
    sure = places.where("side = 0").select("doc", "tag", F.greatest(F.col("at") - SIDE, F.lit(0)).alias("start"), (F.col("at") + WINDOW).alias("end"))
    exact = repeated_windows(border_entries(lean.select("doc", "tag", "packed"), places, buckets))
    exact = exact.select("doc", "tag", F.col("at").alias("start"), (F.col("at") + WINDOW).alias("end"))
    spans = sure.unionByName(exact).groupBy("doc", "tag").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    return lean.join(spans, ["doc", "tag"], "left").drop("doc", "tag")


def removed_bytes(raw: np.ndarray, starts: np.ndarray, spans: pa.Array, characters: bool) -> np.ndarray:
    """Which bytes of texts laid end to end lie in their spans, of characters only those that lie there as a whole."""
    row = np.repeat(np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy())
    begin, end = (starts[row] + np.minimum(spans.flatten().field(name).to_numpy(), np.diff(starts)[row]) for name in ("start", "end"))
    depth = np.bincount(begin, minlength=len(raw) + 1) - np.bincount(end, minlength=len(raw) + 1)
    gone = np.cumsum(depth[:-1]) > 0
    if characters and len(raw):
        character = np.cumsum((raw & 0xC0) != 0x80)
        stays = np.zeros(character[-1] + 1, bool)
        stays[character[~gone]] = True
        gone &= ~stays[character]
    return gone


def cut_repeats(found: DataFrame, characters: bool = False) -> DataFrame:
    """Replace ``spans`` by ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    With ``characters`` only whole characters go, so that ``kept`` stays valid text.
    """
    rest = [f for f in found.schema.fields if f.name not in ("spans", "packed", "kept", "n_bytes", "n_removed", "n_spans")]

    def run(batches):
        for batch in batches:
            for texts in text_slices([with_texts(batch)], limit=SLICE_BYTES):
                raw, starts = text_bytes(texts.column("text"))
                gone = removed_bytes(raw, starts, texts.column("spans"), characters)
                before = np.append(0, np.cumsum(gone))[starts]
                begins = gone & ~np.append(False, gone[:-1])[: len(gone)]
                begins[starts[:-1][np.diff(starts) > 0]] = gone[starts[:-1][np.diff(starts) > 0]]
                counts = [np.diff(starts), np.diff(before), np.diff(np.append(0, np.cumsum(begins))[starts])]
                columns = [packed(raw[~gone], starts - before), *(pa.array(c.astype(np.int64)) for c in counts)]
                yield pa.RecordBatch.from_arrays([texts.column(f.name) for f in rest] + columns, [f.name for f in rest] + ["kept", "n_bytes", "n_removed", "n_spans"])

    added = [T.StructField("kept", T.BinaryType()), *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans"))]
    return in_small_batches(found).mapInArrow(run, T.StructType([*rest, *added]))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without the 50-byte passages that documents before it hold, as a digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = cut_repeats(find_repeats(spark, docs))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
