"""Web pages as WARC archives: writing with revisit records for equal payloads, and reading back by boundary chains.

Archives are written and read by Spark's text files, with the end of a record as the line separator for writing and
the magic word that begins a record as the separator for reading. A magic word inside a payload therefore looks like
a record, too. Each reading task gives, for every such candidate, where it begins and where its successor must begin
by its declared length; pointer jumping from the start of the file then keeps the candidates that the chain reaches.

A record whose length is missing or unreadable is none. A payload is hashed while it is read, but not what looks like
records inside it; should one of those prove real, because the task began in the middle of a payload, its digest is
the one that its header declares. So the work grows with the text, whatever pages contain.

Null payloads are empty. A null id is written as no id and read back as null. Of repeated rows with the least id all
are responses. Further columns are not written.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxogap.settings import run_folder

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Payloads below this size are always written in full.
LEAST_REVISIT_BYTES = 100
#: Bounds the size of an archive file, which one task reads.
RECORDS_PER_FILE = 50_000

#: What a revisit record says about how its payload was found to be the same.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LENGTH = re.compile(r"[0-9]{1,15}")

CANDIDATE = (
    "file string, block long, block_bytes long, begins long, successor long, id string, type string, refers_to string, "
    "payload_bytes long, payload_digest string, whole boolean"
)


def header(name: str, value: Column) -> Column:
    """A header line, left out where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), "[\r\n]", " "), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as gzipped archives; equal payloads refer to the least page id."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({"size": F.octet_length("payload"), "digest": F.sha2(F.col("payload").cast("binary"), 256)})
    large = F.col("size") >= LEAST_REVISIT_BYTES
    firsts = rows.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(firsts, "digest", "left").withColumn("revisit", F.coalesce(large & ~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False)))
    record = F.concat(
        F.lit(MAGIC),
        header("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Profile", F.when(F.col("revisit"), PROFILE)),
        header("WARC-Refers-To", F.when(F.col("revisit"), F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">")))),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        header("WARC-Payload-Length", F.col("size")),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        F.concat(F.lit("Content-Length: "), F.when(F.col("revisit"), 0).otherwise(F.col("size")), F.lit(END)),
        F.when(F.col("revisit"), "").otherwise(F.col("payload")),
    )
    rows.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


class Candidate:
    """A possible record: its header, and the digest of its payload as more of the file comes by."""

    def __init__(self, begins: int, head: bytes):
        self.begins, self.missing = begins, -1
        self.fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
        self.successor = -1
        if (length := self.length("content-length")) is not None:
            self.missing = self.size = length
            self.successor = begins + len(MAGIC) + len(head) + len(END) + self.size + len(END)
        self.digest = hashlib.sha256()

    def length(self, name: str) -> int | None:
        value = self.fields.get(name, "")
        return int(value) if LENGTH.fullmatch(value) else None

    def feed(self, data: bytes) -> None:
        part = data[: self.missing]
        self.digest.update(part)
        self.missing -= len(part)

    def row(self, file: str, block: int, total: int) -> tuple:
        named = [f[10:-1] if (f := self.fields.get(name, "")).startswith("<urn:page:") else None for name in ("warc-record-id", "warc-refers-to")]
        size, digest = self.size, self.digest.hexdigest()
        if self.missing or self.fields.get("warc-type") == "revisit":  # what the header says of the payload
            declared = self.length("warc-payload-length")
            size, digest = size if declared is None else declared, self.fields.get("warc-payload-digest", "").removeprefix("sha256:")
        return (file, block, total, self.begins, self.successor, named[0], self.fields.get("warc-type"), named[1], size, digest, not self.missing)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every place of the archives that looks like a record, with offsets from the start of the task's file block.

    ``whole`` is false where a payload with a magic word inside goes on in another block; its digest is the declared.
    """
    lines = spark.read.option("lineSep", MAGIC).text(path)
    lines = lines.select(F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    names = [field.split()[0] for field in CANDIDATE.split(", ")]

    def finish(place: tuple[str, int], found: list[Candidate], total: int) -> pa.RecordBatch:
        rows = [c.row(*place, total) for c in found if c.successor >= 0]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    def run(batches):
        place, at, found, going = None, 0, [], None
        for batch in batches:
            for value, file, block in zip(*(batch.column(i) for i in range(3))):
                here, data = (file.as_py(), block.as_py()), value.as_py()
                first = here != place
                if first:
                    if place:
                        yield finish(place, found, at)
                    place, at, found, going = here, 0, [], None
                if first and not here[1]:  # what stands before the first magic word of a file
                    at = len(data)
                    continue
                if going:
                    going.feed(MAGIC.encode() + data)
                head, end, rest = data.partition(END.encode())
                if end:
                    found.append(candidate := Candidate(at, head))
                    if candidate.missing > 0 and not going:
                        candidate.feed(rest)
                        going = candidate
                if going and not going.missing:
                    going = None
                at += len(MAGIC) + len(data)
        if place:
            yield finish(place, found, at)

    return lines.mapInArrow(run, CANDIDATE)


def reached_records(candidates: DataFrame) -> DataFrame:
    """The candidates that the chain of successors reaches from the start of their file."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("begins", "ascending")])
        block, size, begins, successor = (table.column(n).to_numpy() for n in ("block", "block_bytes", "begins", "successor"))
        new = np.append(True, block[1:] != block[:-1])
        base = (np.cumsum(np.where(new, size, 0)) - size)  # bytes in the blocks before
        begins, successor = begins + base, successor + base
        place = np.searchsorted(begins, successor)
        ends = len(begins)
        place[(place == ends) | (begins[np.minimum(place, ends - 1)] != successor)] = ends
        jump, reached = np.append(place, ends), np.zeros(ends + 1, bool)
        reached[0] = begins[0] == 0
        for _ in range(int(ends).bit_length()):  # twice as far each time
            reached[jump[reached]] = True
            jump = jump[jump]
        return table.filter(pa.array(reached[:ends]))

    return candidates.groupBy("file").applyInArrow(run, CANDIDATE)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives, with the size and digest of each payload."""
    return reached_records(read_candidates(spark, path)).drop("block", "block_bytes")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives, read them back and return what each record holds or refers to."""
    path = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"),
    )
