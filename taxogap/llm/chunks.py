"""Token ids of whole text batches by way of their distinct space-separated chunks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxogap.llm.arrays import ranges

#: Distinct chunks a worker remembers between batches; a memory bound without effect on results.
REMEMBERED = 600_000


class ChunkTable:
    """Encodes each distinct chunk of text once and looks the others up.

    ``encode`` gets a list of chunks and returns their ids end to end with the number of ids of each chunk.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], remembered: int = REMEMBERED):
        self.encode, self.remembered = encode, remembered
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _add(self, chunks: list[str]) -> None:
        flat, sizes = self.encode(chunks)
        n, used = len(self.slots), self.used + len(flat)
        if used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(used, len(self.ids)), np.uint32)])
        if n + len(chunks) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(max(n + len(chunks) + 1, len(self.ends)), np.int64)])
        self.ids[self.used : used] = flat
        self.ends[n + 1 : n + 1 + len(chunks)] = self.used + np.cumsum(sizes)
        self.used = used
        self.slots.update(zip(chunks, range(n, n + len(chunks))))

    def look_up(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks end to end, and the number of ids of each chunk."""
        if not len(chunks):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.slots) + len(distinct) > self.remembered:
            self._clear()
        slots = self.slots
        if missing := [c for c in distinct if c not in slots]:
            self._add(missing)
        slot = np.fromiter(map(slots.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        starts = self.ends[slot]
        sizes = self.ends[slot + 1] - starts
        return self.ids[ranges(starts, sizes)], sizes


def split_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All space-separated chunks of the texts, and where each text's chunks begin (one more entry than texts)."""
    parts = pc.split_pattern(texts.cast(pa.large_string()), " ")
    starts = parts.offsets.to_numpy()
    return parts.values.slice(starts[0], starts[-1] - starts[0]), starts - starts[0]
