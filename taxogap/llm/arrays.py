"""Numpy views of Arrow columns, for operators that work on batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Rows that a task gets from Spark at once.
BATCH_ROWS = 1000
#: Text bytes that a task works on at once; one longer text stands alone.
SLICE_BYTES = 4 << 20


def in_small_batches(frame: DataFrame) -> DataFrame:
    """Have Spark hand rows to Python in small batches, as whole texts can be long; lowers the session's setting."""
    conf, name = frame.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return frame


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``limit`` bytes of one column, or a single row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(sizes):
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each text begins (one more entry than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one range after the other."""
    sizes = sizes.astype(np.int64)
    shift = starts.astype(np.int64) - (np.cumsum(sizes) - sizes)
    return np.repeat(shift, sizes) + np.arange(sizes.sum(), dtype=np.int64)


def packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Cut an array into binary values; ``starts`` has one more entry than there are values."""
    width = values.dtype.itemsize
    offsets = pa.py_buffer((starts * width).astype(np.int64).tobytes())
    column = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values).tobytes())])
    return column.cast(pa.binary())


def with_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Unpack the ``packed`` texts of a batch, if it has any."""
    if "packed" not in batch.schema.names:
        return batch
    texts = pa.array([None if t is None else zstandard.decompress(t) for t in batch.column("packed").to_pylist()], pa.large_binary())
    return pa.RecordBatch.from_arrays([texts if n == "packed" else batch.column(n) for n in batch.schema.names], ["text" if n == "packed" else n for n in batch.schema.names])


def packed_texts(docs: DataFrame) -> DataFrame:
    """Compress each ``text`` for the way to another task; the column is ``packed`` then."""
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches):
        press = zstandard.ZstdCompressor(level=3)
        for batch in text_slices(batches):
            texts = [None if t is None else press.compress(t.encode("utf-8", "surrogatepass")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(texts, pa.binary())], [f.name for f in kept] + ["packed"])

    return in_small_batches(docs).mapInArrow(run, T.StructType([*kept, T.StructField("packed", T.BinaryType())]))
