"""Personal data and secrets in text, by fixed patterns and a linear-chain conditional random field.

The field labels space-separated tokens from the shape of each word and of its neighbours. It is trained on the small
labelled table in ``private_examples`` and decoded by Viterbi in numpy batches. A token can only be private if it
holds a digit, ``@`` or ``=``; all others are certain to be plain, so texts fall into short independent chains at
them, and the most likely labels of a whole text are those of its chains.

Pattern spans (email, ip, card, phone) always stay. Spans of the field are added where they touch no other span.
Null and empty texts have no spans, repeated rows the same ones. Positions count code points. Further columns pass
through unless they are called ``spans``.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxogap.llm.arrays import in_small_batches, text_slices
from taxogap.llm.private_examples import LABELLED_LINES

KINDS = ("email", "ip", "card", "phone", "secret")
#: Labels: plain, then for each kind its first token and its further ones.
LABELS = ["plain", *(f"{part}-{kind}" for kind in KINDS for part in ("first", "next"))]
SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("pattern", T.BooleanType())])

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
#: The look-behinds keep long runs of digits linear; a match that begins inside a run would end as the run's does.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Tokens that can be private. It begins only behind a blank and never goes back, so long text without blanks is read once.
TOKEN = re.compile(r"(?<![^ \t\n\r\f\v])[^ \t\n\r\f\v0-9@=]*+[0-9@=][^ \t\n\r\f\v]*+")
EDGES = ".,;:!?\"'()[]{}<>|"


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns, kind by kind and from left to right."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not LOCAL_END.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            spans.append(("email", start, domain.end()))
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.groups()):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 13 and 13 <= len(digits := re.sub("[ -]", "", match[0])) <= 19 and luhn(digits):
            spans.append(("card", *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def shape(word: str) -> str:
    """Letters and digits by class, with runs shortened to their rough length."""
    classes = re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", word)))
    return re.sub(r"(.)\1+", lambda run: run[1] + ("2" if len(run[0]) < 5 else "5" if len(run[0]) < 12 else "12"), classes)


def features(word: str) -> list[str]:
    """Names of a token's features."""
    digits, letters = sum(c.isdigit() for c in word), sum(c.isalpha() for c in word)
    runs = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "9", word)))
    mix = len(re.findall(r"[0-9][A-Za-z]|[A-Za-z][0-9]", word))
    return [
        "bias",
        f"shape {shape(word)[:24]}",
        f"runs {runs if len(runs) < 12 else 'long'}",
        f"begins {shape(word[:1])}",
        f"digits {min(digits, 20) if digits < 5 else 5 + digits // 4 if digits < 20 else 20}",
        f"letters {'none' if not letters else 'few' if letters < 4 else 'many'}",
        f"dots {min(word.count('.'), 4)}",
        f"at {'@' in word[1:]} {'.' in word.partition('@')[2]}",
        f"equals {'=' in word[1:-1]} {len(word.partition('=')[2]) > 7} {mix > 2}",
        f"mixed {min(mix, 6)} {len(word) > 15}",
        f"key {word[:4].isupper()} {mix > 2} {word.isalnum()}",
    ]


def examples() -> list[tuple[list[str], list[int]]]:
    """Token chains of the labelled table, cut at tokens that cannot be private."""
    chains = []
    for line in LABELLED_LINES.splitlines():
        words: list[str] = []
        labels: list[int] = []
        for kind, private, plain in re.findall(r"\[(\w+) ([^\]]+)\]|(\S+)", line):
            for place, word in enumerate((private or plain).split()):
                if TOKEN.fullmatch(word):
                    words.append(word)
                    labels.append(1 + 2 * KINDS.index(kind) + (place > 0) if kind else 0)
                elif words:
                    chains.append((words, labels))
                    words, labels = [], []
        if words:
            chains.append((words, labels))
    return chains


class RandomField:
    """Weights of features and label changes, fitted to maximise the likelihood of the labelled table."""

    def __init__(self, chains: list[tuple[list[str], list[int]]], steps: int = 300, rate: float = 0.5, decay: float = 0.01):
        names = sorted({name for words, _ in chains for word in words for name in features(word)})
        self.places = {name: place for place, name in enumerate(names)}
        size = len(LABELS)
        self.emit, self.change, self.begin = np.zeros((len(names), size)), np.zeros((size, size)), np.zeros(size)
        self.allowed = np.array([[0.0 if b % 2 or not b or a in (b, b - 1) else -1e9 for b in range(size)] for a in range(size)])
        self.may_begin = np.array([0.0 if b % 2 or not b else -1e9 for b in range(size)])
        coded = [([self._code(w) for w in words], labels) for words, labels in chains]
        for _ in range(steps):
            slopes = [np.zeros_like(w) for w in (self.emit, self.change, self.begin)]
            for codes, labels in coded:
                self._add_slopes(codes, labels, *slopes)
            for weights, slope in zip((self.emit, self.change, self.begin), slopes):
                weights += rate * (slope / len(coded) ** 0.5 - decay * weights)

    def _code(self, word: str) -> list[int]:
        return [self.places[name] for name in features(word) if name in self.places]

    def _add_slopes(self, codes, labels, emit, change, begin) -> None:
        """Observed minus expected counts, by the forward-backward recursion."""
        scores = np.array([self.emit[code].sum(axis=0) for code in codes])
        steps, size = self.change + self.allowed, scores.shape[1]
        forward, backward = np.zeros((len(codes), size)), np.zeros((len(codes), size))
        forward[0] = scores[0] + self.begin + self.may_begin
        for t in range(1, len(codes)):
            forward[t] = scores[t] + np.logaddexp.reduce(forward[t - 1][:, None] + steps, axis=0)
        for t in range(len(codes) - 2, -1, -1):
            backward[t] = np.logaddexp.reduce(steps + (scores[t + 1] + backward[t + 1])[None, :], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        expected = np.exp(forward + backward - total)
        for t, (code, label) in enumerate(zip(codes, labels)):
            emit[code] -= expected[t]
            emit[code, label] += 1
            if t:
                change -= np.exp(forward[t - 1][:, None] + steps + (scores[t] + backward[t])[None, :] - total)
                change[labels[t - 1], label] += 1
        begin -= expected[0]
        begin[labels[0]] += 1

    def decode(self, chains: list[list[str]]) -> list[np.ndarray]:
        """The most likely labels of each chain; chains of like length run through Viterbi together."""
        found: list[np.ndarray] = [np.zeros(0, int)] * len(chains)
        order = sorted(range(len(chains)), key=lambda i: len(chains[i]))
        steps = self.change + self.allowed
        for first in range(0, len(order), 512):
            batch = order[first : first + 512]
            lengths = np.array([len(chains[i]) for i in batch])
            scores = np.zeros((len(batch), lengths.max(), len(LABELS)))
            for row, i in enumerate(batch):
                for t, word in enumerate(chains[i]):
                    scores[row, t] = self.emit[self._code(word)].sum(axis=0)
            best = scores[:, 0] + self.begin + self.may_begin
            back = np.zeros(scores.shape, np.int8)
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + steps[None]
                back[:, t] = ways.argmax(axis=1)
                going = (t < lengths)[:, None]
                best = np.where(going, ways.max(axis=1) + scores[:, t], best)
            label = best.argmax(axis=1)
            labels = np.zeros(scores.shape[:2], int)
            for t in range(scores.shape[1] - 1, -1, -1):
                inside = t < lengths
                labels[inside, t] = label[inside]
                label = np.where(inside & (t > 0), back[np.arange(len(batch)), t, label], label)
            for row, i in enumerate(batch):
                found[i] = labels[row, : lengths[row]]
        return found


@lru_cache(maxsize=1)
def trained_field() -> RandomField:
    return RandomField(examples())


def field_spans(texts: list[str], field: RandomField) -> list[list[tuple[str, int, int]]]:
    """Spans of the labels that the field finds in each text."""
    chains: list[list[str]] = []
    places: list[tuple[int, list[tuple[int, int]]]] = []
    for number, text in enumerate(texts):
        end = -1
        for token in TOKEN.finditer(text):
            word = token[0].strip(EDGES if not token[0].startswith("(") or "(" not in token[0] else ".,;:!?\"'[]{}<>|")
            start = token.start() + token[0].find(word)
            if not word:
                continue
            if end < 0 or text[end : token.start()].strip():
                chains.append([])
                places.append((number, []))
            chains[-1].append(word)
            places[-1][1].append((start, start + len(word)))
            end = token.end()
    spans: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for (number, at), labels in zip(places, field.decode(chains)):
        for (start, end), label in zip(at, labels):
            if label % 2:
                spans[number].append((KINDS[label // 2], start, end))
            elif label:
                kind, begin, _ = spans[number].pop()
                spans[number].append((kind, begin, end))
    return spans


def all_spans(texts: list[str], field: RandomField) -> list[list[tuple[str, int, int, bool]]]:
    """Pattern spans and those the field adds, by kind and start."""
    merged = []
    for fixed, more in zip(map(pattern_spans, texts), field_spans(texts, field)):
        taken = sorted((start, end) for _, start, end in fixed)
        reach = list(accumulate((end for _, end in taken), max))  # how far the spans up to each one go
        added = [s for s in more if not (before := bisect_left(taken, (s[2],))) or reach[before - 1] <= s[1]]
        both = [(*s, True) for s in fixed] + [(*s, False) for s in added]
        merged.append(sorted(both, key=lambda s: (KINDS.index(s[0]), s[1], not s[3])))
    return merged


def find_private_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to documents with a ``text``: kind, start, end, and whether a fixed pattern matched."""
    field = trained_field()
    kept = [f for f in docs.schema.fields if f.name != "spans"]
    schema = T.StructType([*kept, T.StructField("spans", T.ArrayType(SPAN))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))

    def run(batches):
        for batch in text_slices(batches):
            spans = all_spans([t or "" for t in batch.column("text").to_pylist()], field)
            named = [[dict(zip(("kind", "start", "end", "pattern"), s)) for s in of_text] for of_text in spans]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(named, kind)], schema.names)

    return in_small_batches(docs).mapInArrow(run, schema)


def masked(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """A text with the kind in angle brackets in place of each span; spans that overlap get the mark of the first."""
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end, _ in spans):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_private_data(docs: DataFrame) -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets; ``n_chars``, if there, is counted anew."""
    field = trained_field()

    def run(batches):
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            clean = [t and masked(t, spans) for t, spans in zip(texts, all_spans([t or "" for t in texts], field))]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(clean, batch.schema.field(at).type))

    found = in_small_batches(docs).mapInArrow(run, docs.schema)
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in all documents."""
    found = find_private_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    fixed = F.filter("spans", lambda s: s["pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["pattern"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(span_list(fixed).cast("binary"), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
