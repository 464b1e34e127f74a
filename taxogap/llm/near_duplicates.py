"""Near-duplicate documents by dart-throwing weighted minwise hashing of their five-word shingles.

``dart_signatures``: every shingle owns a region as high as its weight. Hashed darts fall on all regions in an order
that depends on the shingle alone; a document keeps the earliest dart for each coordinate of its signature. Two
documents agree in a coordinate with the probability of their weighted Jaccard similarity, and the work per document
is a few darts per coordinate, however many shingles it has.

Documents with equal sets of shingles are one copy class and go on as one. Classes that share a band of coordinates
are compared, first with two hubs of the band: the class that shares most bands with others, as the text that all
others were made from does, and one drawn by a hash. Where a band still spans several groups, those outside its
largest group are compared with the others, block against block, and one link is kept for each group they belong to: no
group is torn, and a band of many like documents does not need all pairs. Signatures settle clear cases; near the
limit the shingles themselves are compared. Groups are the connected components of the links.

Null texts and texts without words are like no other document. Texts of fewer than five words are one shingle.
Repeated rows are copies. Null ids are allowed and rank last.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxogap.llm.arrays import in_small_batches, packed, packed_texts, text_bytes, text_slices, with_texts
from taxogap.operators.components import linked_components
from taxogap.settings import run_folder

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
#: Signature agreement that settles a pair without a look at its shingles: four standard errors from the limit.
SURELY_LESS, SURELY_MORE = 0.65, 0.94
#: Members of a band, and of those outside its largest group, that one task compares at once; more are split.
BLOCK_MEMBERS = 500
#: A key that at least one in so many rows has is joined by sending its few matches to all tasks.
HOT_PART = 1000
LAST_ID = np.iinfo(np.int64).max

STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    values = (values ^ (values >> np.uint64(30))) * MIX
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def words_of(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts laid end to end, and the text each belongs to; white space is that of ASCII."""
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    begins = ~blank
    begins[1:] &= blank[:-1]
    inner = starts[(starts > 0) & (starts < len(raw))]
    begins[inner] = ~blank[inner]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(len(raw)) - np.repeat(first, np.diff(np.append(first, len(raw)))) if first[0] == 0 else None
    if place is None:
        place = np.arange(len(raw)) - np.concatenate([np.zeros(first[0], np.int64), np.repeat(first, np.diff(np.append(first, len(raw))))])
    letters = mixed(raw.astype(np.uint64) + place.astype(np.uint64) * np.uint64(256) + STEP)
    letters[blank] = 0
    return mixed(np.add.reduceat(letters, first)), np.searchsorted(starts, first, side="right") - 1


def shingles_of(raw: np.ndarray, starts: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of texts laid end to end, sorted within each text, and the text each belongs to."""
    words, row = words_of(raw, starts)
    count = np.bincount(row, minlength=len(starts) - 1)
    short = np.minimum(count, size)
    hashes = words.copy()
    for step in range(1, size):  # a shingle shorter than the others ends with its text
        there = np.zeros(len(words), np.uint64)
        there[:-step] = np.where(row[step:] == row[:-step], words[step:], 0)
        hashes = mixed(hashes * STEP + there)
    place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
    whole = place <= (count - short)[row]
    hashes, row = hashes[whole], row[whole]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], row[new]


def dart_signatures(elements: np.ndarray, weights: np.ndarray, row: np.ndarray, rows: int, size: int) -> np.ndarray:
    """The earliest dart for each of ``size`` coordinates, for every set of weighted elements; 0 for empty sets.

    Darts reach each unit of an element's height at random times, as hashed from the element. Only those up to a
    time that should fill the whole signature are thrown; sets with a gap left get twice the time.
    """
    signatures = np.zeros((rows, size), np.uint64)
    total = np.bincount(row, weights, minlength=rows)
    limit = (size * np.log(size) + 2 * size) / np.maximum(total, 1e-300)
    units = np.ceil(weights).astype(np.int64)
    source = np.repeat(np.arange(len(elements)), units)
    unit = np.arange(len(source)) - np.repeat(np.cumsum(units) - units, units)
    seeds = mixed(elements[source] + unit.astype(np.uint64) * STEP)
    height, of_row = weights[source] - unit, row[source]
    open_rows = total > 0
    while open_rows.any():
        live = np.flatnonzero(open_rows[of_row])
        time, seed, found = np.zeros(len(live)), seeds[live], []
        while len(live):
            seed = mixed(seed + STEP)
            time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
            early = time <= limit[of_row[live]]
            live, time, seed = live[early], time[early], seed[early]
            dart = mixed(seed ^ MIX)
            hit = ((dart >> np.uint64(40)).astype(np.float64) * 2.0**-24) < height[live]
            place = of_row[live[hit]] * size + (dart[hit] & np.uint64(0xFFFFFF)).astype(np.int64) % size
            found.append((place, time[hit], dart[hit]))
        place, time, dart = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(-time, kind="stable")  # the earliest is written last and stays
        signatures.reshape(-1)[place[order]] = dart[order] | np.uint64(1)
        open_rows &= (signatures == 0).any(axis=1)
        limit[open_rows] *= 2
    return signatures


def signatures_of(docs: DataFrame, weigh: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Copy class, band keys and a one-byte-per-coordinate sketch of every document with a ``doc``, ``tag`` and ``text``.

    ``weigh`` gives the weights of an array of shingle hashes; without it all weigh 1.
    """
    size = BANDS * ROWS

    def run(batches):
        for batch in text_slices(batches, limit=512 << 10):
            raw, starts = text_bytes(batch.column("text"))
            shingles, row = shingles_of(raw, starts)
            n = len(batch)
            signatures = dart_signatures(shingles, weigh(shingles) if weigh else np.ones(len(shingles)), row, n, size)
            sums = np.zeros((n, 2), np.uint64)
            np.add.at(sums[:, 0], row, mixed(shingles))
            np.add.at(sums[:, 1], row, mixed(shingles ^ STEP))
            bands = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64) * STEP
            for column in range(ROWS):
                bands = mixed(bands + signatures[:, column::ROWS])
            some = np.flatnonzero(np.bincount(row, minlength=n))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(some)),
                    batch.column("tag").take(pa.array(some)),
                    packed(sums[some].reshape(-1).view(np.uint8), np.arange(len(some) + 1) * 16),
                    pa.ListArray.from_arrays(pa.array((np.arange(len(some) + 1) * BANDS).astype(np.int32)), pa.array(bands[some].reshape(-1).view(np.int64))),
                    packed((signatures[some] >> np.uint64(32)).astype(np.uint8).reshape(-1), np.arange(len(some) + 1) * size),
                ],
                ["doc", "tag", "copy", "bands", "sketch"],
            )

    return in_small_batches(docs.select("doc", "tag", "text")).mapInArrow(run, "doc long, tag long, copy binary, bands array<long>, sketch binary")


def agreement(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add the share of equal signature coordinates to pairs of copy classes (``a``, ``b``)."""
    size = BANDS * ROWS

    def run(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, size) for c in ("of_a", "of_b"))
            equal = ((left == right).mean(axis=1) - 1 / 256) / (1 - 1 / 256)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(equal)], ["a", "b", "equal"])

    both = pairs.join(sketches.toDF("a", "of_a"), "a").join(sketches.toDF("b", "of_b"), "b")
    return both.select("a", "b", "of_a", "of_b").mapInArrow(run, "a binary, b binary, equal double")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """The packed shingles of documents with a ``copy`` class and ``packed`` texts."""

    def run(batches):
        for batch in batches:
            for texts in text_slices([with_texts(batch)], limit=512 << 10):
                shingles, row = shingles_of(*text_bytes(texts.column("text")))
                starts = np.searchsorted(row, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays([texts.column("copy"), packed((shingles >> np.uint64(32)).astype(np.uint32), starts)], ["copy", "shingles"])

    return in_small_batches(docs.select("copy", "packed")).mapInArrow(run, "copy binary, shingles binary")


def similar(left: bytes, right: bytes) -> bool:
    """Whether two packed shingle sets have at least the least similarity."""
    both = len(np.intersect1d(np.frombuffer(left, np.uint32), np.frombuffer(right, np.uint32), assume_unique=True))
    return both >= SIMILARITY * (len(left) // 4 + len(right) // 4 - both)


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets have at least the least similarity."""

    def run(batches):
        for batch in batches:
            good = list(map(similar, batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist()))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    return both.select("a", "b", "of_a", "of_b").mapInArrow(run, "a binary, b binary")


def in_blocks(placed: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """All members of each band, and those outside its largest group, dealt to blocks of both in which each pair meets once."""
    known = placed.withColumns({"blocks": F.ceil(F.col("n") / BLOCK_MEMBERS), "outers": F.ceil(F.col("outsiders") / BLOCK_MEMBERS)})

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("copy"), blocks)

    def each(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    members = known.select("band", own("blocks").alias("block"), each("outers").alias("outer"), *columns)
    outside = known.where("label != largest").select("band", each("blocks").alias("block"), own("outers").alias("outer"), *columns)
    return members, outside


def links_across(placed: DataFrame, sets: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links between the groups (``label``) that still share a band: ``a``, ``b``.

    Every member outside a band's ``largest`` group meets all members of other groups, block by block. The likeliest
    come first, and the first similar one of a group settles it, so a task returns one link for each group at most.
    """
    size = BANDS * ROWS

    def run(members: pa.Table, outside: pa.Table) -> pa.Table:
        links: list[tuple[bytes, bytes]] = []
        if members.num_rows and outside.num_rows:
            copies, labels, shingles = (members.column(c).to_pylist() for c in ("copy", "label", "shingles"))
            signed = np.frombuffer(b"".join(members.column("sketch").to_pylist()), np.uint8).reshape(-1, size)
            for copy, label, sketch, own in zip(*(outside.column(c).to_pylist() for c in ("copy_", "label_", "sketch_", "shingles_"))):
                equal = (signed == np.frombuffer(sketch, np.uint8)).mean(axis=1)
                settled = {label}
                for i in np.argsort(-equal, kind="stable"):
                    if equal[i] < SURELY_LESS:
                        break
                    if labels[i] not in settled and (equal[i] >= SURELY_MORE or similar(own, shingles[i])):
                        settled.add(labels[i])
                        links.append((copy, copies[i]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    members, outside = in_blocks(placed.join(sketches, "copy").join(sets, "copy"), ["copy", "label", "sketch", "shingles"])
    outside = outside.toDF("in_band", "in_block", "in_outer", "copy_", "label_", "sketch_", "shingles_")
    return members.groupBy("band", "block", "outer").cogroup(outside.groupBy("in_band", "in_block", "in_outer")).applyInArrow(run, "a binary, b binary")


def attach(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Join stored rows with what is known of their keys, one row each, however many rows share one key."""
    hot = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_")).where(F.col("n_") * HOT_PART >= rows.count()).select(key)
    often = rows.join(F.broadcast(known.join(F.broadcast(hot), key)), key)
    return often.unionByName(rows.join(F.broadcast(hot), key, "left_anti").join(known, key))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The group of every document with words: doc, tag, ``first`` (the group's least doc and tag) and ``size``.

    ``docs`` has a ``doc``, a ``tag`` that tells texts with the same ``doc`` apart, and a ``text``.
    """
    root = run_folder(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    signed = stored(signatures_of(docs), "signatures")
    classes = stored(signed.groupBy("copy").agg(F.first("bands").alias("bands"), F.first("sketch").alias("sketch"), F.min(F.struct("doc", "tag")).alias("at"), F.count(F.lit(1)).alias("copies")), "classes")
    sketches = classes.select("copy", "sketch")
    members = classes.select("copy", F.explode("bands").alias("band"))
    crowds = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(members.join(crowds, "band"), "shared-bands")
    central = shared.join(shared.groupBy("copy").agg(F.sum("n").alias("company")), "copy")
    hubs = central.groupBy("band").agg(F.max_by("copy", F.struct("company", "copy")).alias("hub"), F.min_by("copy", F.xxhash64("copy", "band")).alias("second"))
    shared = stored(shared.join(hubs, "band"), "bands")

    def sets_of(copies: DataFrame, name: str) -> DataFrame:
        asked = copies.join(classes.select("copy", "at.*"), "copy")
        texts = packed_texts(docs.select("doc", "tag", "text")).join(asked, ["doc", "tag"]).dropDuplicates(["doc", "tag", "copy"])
        return stored(shingle_sets(texts), name)

    with_hubs = shared.select("copy", F.explode(F.array("hub", "second")).alias("other")).where("copy != other")
    pairs = with_hubs.select(F.least("copy", "other").alias("a"), F.greatest("copy", "other").alias("b")).distinct()
    compared = stored(agreement(pairs, sketches).where(F.col("equal") >= SURELY_LESS), "hub-pairs")
    unsure = compared.where(F.col("equal") < SURELY_MORE).select("a", "b")
    close = similar_pairs(unsure, sets_of(unsure.select(F.col("a").alias("copy")).union(unsure.select("b")).distinct(), "hub-shingles"))
    links = stored(compared.where(F.col("equal") >= SURELY_MORE).select("a", "b").unionByName(close), "hub-links")
    groups = stored(linked_components(links, "a", "b"), "groups")
    placed = shared.where("n > 2").join(groups, F.col("copy") == F.col("item"), "left").select("band", "copy", "n", F.coalesce("label", "copy").alias("label"))
    largest = placed.groupBy("band", "label").count().groupBy("band").agg(F.max_by("label", F.struct("count", "label")).alias("largest"), F.count(F.lit(1)).alias("labels"), (F.sum("count") - F.max("count")).alias("outsiders"))
    placed = stored(placed.join(largest.where("labels > 1"), "band"), "split-bands")
    if not placed.isEmpty():
        more = stored(links_across(placed, sets_of(placed.select("copy").distinct(), "split-shingles"), sketches), "more-links")
        groups = stored(linked_components(links.unionByName(more), "a", "b"), "all-groups")
    labelled = classes.join(groups, F.col("copy") == F.col("item"), "left").select("copy", "at", "copies", F.coalesce("label", "copy").alias("label"))
    labelled = stored(labelled, "labels")
    whole = stored(labelled.groupBy("label").agg(F.min("at").alias("first"), F.sum("copies").alias("size")), "group-sizes")
    of_copies = stored(attach(labelled.select("copy", "label"), whole, "label").drop("label"), "copy-groups")
    return attach(signed.select("doc", "tag", "copy"), of_copies, "copy").drop("copy")


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with their keys; the other columns lie together in ``row``, so that no name can clash."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    return docs.select(row, "text", F.coalesce("doc_id", F.lit(int(LAST_ID))).alias("doc"), F.xxhash64("text").alias("tag"))


def group_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: its group's smallest ``doc_id`` as ``group_id`` and the group's number of documents."""
    rows = keyed(docs)
    known = near_duplicate_groups(spark, rows).select("doc", "tag", F.col("first.doc").alias("group_id"), F.col("size").alias("group_size")).distinct()
    return (
        rows.select("row.doc_id", "doc", "tag").join(known, ["doc", "tag"], "left")
        .select("doc_id", F.nullif(F.coalesce("group_id", "doc"), F.lit(int(LAST_ID))).alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
    )


def keep_first_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents without those that are near duplicates or repetitions of a document with a smaller ``doc_id``."""
    rows = keyed(docs)
    later = near_duplicate_groups(spark, rows).where(F.struct("doc", "tag") != F.col("first")).select("doc", "tag").distinct()
    return rows.join(later, ["doc", "tag"], "left_anti").dropDuplicates(["doc", "tag"]).select(*("text" if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles have a similarity of 0.8 or more."""
    return group_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
