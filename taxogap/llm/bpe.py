"""Exact byte-pair encoding in linear time by backtracking over longest matches, and decoding by an offset table.

``encode_documents`` adds ``ids`` (unsigned 32-bit little-endian numbers, packed) and, on request, ``decoded``.
Any number of rows and any text length work: null and empty texts have no ids, repeated rows are encoded alike,
and further columns pass through unless they bear the name of an added one, which then replaces them.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxogap.llm.arrays import in_small_batches, packed, ranges, text_slices
from taxogap.llm.chunks import ChunkTable, split_spaces

#: Moves the last character of a word to a range of its own, so that word ends are symbols like any other.
WORD_END = 0x1000
NEVER = 1 << 40


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies use for each byte value."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class MergeEncoder:
    """Encodes words as the merge list does, without running the merges.

    A sequence of tokens is what the merges give if and only if every two neighbours are, so the encoder takes
    the longest token at each place and steps back where neighbours do not fit.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        letters = byte_letters()
        symbols = {c: c for c in letters} | ({c + suffix: chr(ord(c) + WORD_END) for c in letters} if suffix else {})
        self.last = WORD_END if suffix else 0
        self.made = dict.fromkeys((vocabulary[t] for t in symbols if t in vocabulary), (-1, -1, -1))
        self.rank: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            token, pair = vocabulary[left + right], (vocabulary[left], vocabulary[right])
            symbols[left + right] = symbols[left] + symbols[right]
            self.rank[pair] = rank
            self.made[token] = (rank, *pair)
        self.automaton = ahocorasick.Automaton()
        for text, spelled in symbols.items():
            if text in vocabulary:
                self.automaton.add_word(spelled, (len(spelled), vocabulary[text]))
        self.automaton.make_automaton()
        self.letters = {b: letters[b] for b in range(256)}
        self.fits: dict[tuple[int, int], bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges can leave these two tokens side by side.

        Undoes the merges at the border from the latest to the first; no pair that stood there may have had a
        merge that came earlier than the one that took it apart. Equal merges run from left to right.
        """
        rank, made, before = self.rank, self.made, NEVER
        while True:
            if rank.get((left, right), NEVER) < before:
                return False
            (of_left, _, tail), (of_right, head, _) = made[left], made[right]
            if of_left < 0 and of_right < 0:
                return True
            if of_left > of_right:
                left, before = tail, of_left
            else:
                right, before = head, of_right + 1

    def encode(self, word: str) -> list[int]:
        """Token ids of one word."""
        spelled = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters)
        if self.last:
            spelled = spelled[:-1] + chr(ord(spelled[-1]) + self.last)
        choices: list[list[tuple[int, int]]] = [[] for _ in spelled]
        for end, match in self.automaton.iter(spelled):
            choices[end - match[0] + 1].append(match)
        ids: list[int] = []
        sizes: list[int] = []
        closed: set[int] = set()
        at, fits = 0, self.fits
        while at < len(spelled):
            here = choices[at]
            while here:
                size, token = here.pop()
                if at + size in closed:
                    continue
                if ids:
                    pair = (ids[-1], token)
                    if (good := fits.get(pair)) is None:
                        if len(fits) > 1_000_000:
                            fits.clear()
                        good = fits[pair] = self.compatible(*pair)
                    if not good:
                        continue
                ids.append(token)
                sizes.append(size)
                at += size
                break
            else:
                closed.add(at)
                at -= sizes.pop()
                ids.pop()
        return ids


class WordTokenizer:
    """Lower-case word tokenizer with word-end symbols, read from a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merger = MergeEncoder(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        tokens = {i: t for t, i in (model["vocab"] | self.special).items()}
        spelled = [(tokens.get(i, "") + " ").encode() for i in range(max(tokens) + 1)]
        self.table = np.frombuffer(b"".join(spelled), np.uint8)
        self.table_sizes = np.array([len(s) for s in spelled], np.int64)
        self.table_starts = np.cumsum(self.table_sizes) - self.table_sizes
        self.known: dict[str, list[int]] = {}
        self.chunks = ChunkTable(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        known, ids, ends = self.known, array("I"), []
        if len(known) > 300_000:
            known.clear()
        for chunk in chunks:
            for word in self.words.findall(chunk):
                if (of_word := known.get(word)) is None:
                    of_word = known[word] = array("I", self.merger.encode(word))
                ids += of_word
            ends.append(len(ids))
        return np.frombuffer(ids, np.uint32) if ids else np.zeros(0, np.uint32), np.diff(ends, prepend=0)

    @staticmethod
    def _plain(text: str) -> str:
        text = unicodedata.normalize("NFC", text)
        if "Σ" in text:  # lower case letter by letter, whatever stands beside it
            text = text.replace("Σ", "σ")
        return text.lower().replace("\n", " ")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin (one more entry than texts)."""
        parts: list[str] = []
        marks: list[tuple[int, int]] = []  # special tokens found in the texts: part and id
        first = [0]
        for text in texts:
            if "<|" in text:
                for piece in self.cut.split(text):
                    if piece in self.special:
                        marks.append((len(parts), self.special[piece]))
                        parts.append("")
                    else:
                        parts.append(self._plain(piece))
            else:
                parts.append(self._plain(text))
            first.append(len(parts))
        chunks, starts = split_spaces(pa.array(parts, pa.large_string()))
        ids, sizes = self.chunks.look_up(chunks)
        ends = np.concatenate([[0], np.cumsum(sizes)])[starts]
        if marks:
            at, special = np.array(marks).T
            ids = np.insert(ids, ends[at], special)
            ends = ends + np.searchsorted(at, np.arange(len(ends)), side="left")
        return ids, ends[np.array(first)]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The tokens of each text with a space between them, copied from one table of all spellings."""
        sizes = self.table_sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])[starts]
        data = self.table[ranges(self.table_starts[ids], sizes)]
        keep = np.ones(len(data), bool)
        keep[ends[1:][np.diff(ends) > 0] - 1] = False  # no space after a text's last token
        cut = np.concatenate([[0], np.cumsum(np.diff(ends) > 0)])
        return packed(data[keep], ends - cut).cast(pa.string())


@lru_cache(maxsize=1)
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, decode: bool = False) -> DataFrame:
    """Add ``ids`` to documents with a ``text``, and with ``decode`` also the ``decoded`` text of those ids.

    ``tokenizer_file`` must be readable on every machine; the default lies in the folder TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    added = {"ids": T.BinaryType()} | ({"decoded": T.StringType()} if decode else {})
    kept = [f for f in docs.schema.fields if f.name not in added]

    def run(batches):
        coder = tokenizer(path)
        for batch in text_slices(batches):
            ids, starts = coder.encode([t or "" for t in batch.column("text").to_pylist()])
            columns = [batch.column(f.name) for f in kept] + [packed(ids.astype("<u4"), starts)]
            if decode:
                columns.append(coder.decode(ids, starts))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + list(added))

    return in_small_batches(docs).mapInArrow(run, T.StructType(kept + [T.StructField(n, t) for n, t in added.items()]))


def token_digests(spark, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document, and return token counts with digests of the ids and the decoded text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_documents(docs, tokenizer_file, decode=True)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
