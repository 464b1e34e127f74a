"""Spans in made-up texts; no address, number or key belongs to anybody."""

import re
import time

from taxogap.llm.private_data import find_private_data, mask_private_data
from tests.llm.helpers import documents

TEXTS = [
    None, "", "nothing here , 12 apples and 3.5 pears", "Mail a.b@c.example, x@y and q@r.s@t.u or 10.20.30.40 but not 999.1.1.1 or 1.2.3.4.5.6.7.8",
    "Ähm +1 (212) 555-0147! card 4539 1488 0343 6467 and 4539 1488 0343 6468", "9" * 5000 + "@" * 50, "use password=f3a9b1c8d7e6 to log in",
]
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def test_patterns_and_added_spans(spark):
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["pattern"]) for s in r["spans"]] for r in find_private_data(documents(spark, TEXTS)).collect()}
    assert found[0] == found[1] == found[2] == []
    for i, text in enumerate(TEXTS):
        assert [s[1:3] for s in found[i] if s[0] == "email" and s[3]] == [m.span() for m in EMAIL.finditer(text or "")]

    def text(i, kind):
        return [TEXTS[i][s[1] : s[2]] for s in found[i] if s[0] == kind and s[3] == (kind != "secret")]

    assert text(3, "ip") == ["10.20.30.40", "1.2.3.4", "5.6.7.8"]
    assert text(4, "phone") == ["+1 (212) 555-0147"] and text(4, "card")[0] == "4539 1488 0343 6467"
    assert text(6, "secret") == ["password=f3a9b1c8d7e6"] and not found[6][0][3]


def test_long_texts_take_seconds(spark):
    """Text without blanks, as in Chinese, and a made-up log of many addresses."""
    log = " ".join(f"10.0.{i // 250 % 250}.{i % 250}" for i in range(50_000))
    began = time.monotonic()
    found = mask_private_data(documents(spark, ["\u6f22\u5b57" * 500_000, log])).orderBy("doc_id").collect()
    assert found[0]["text"] == "\u6f22\u5b57" * 500_000 and found[1]["text"] == " ".join(["<ip>"] * 50_000)
    assert time.monotonic() - began < 60


def test_masks(spark):
    masked = mask_private_data(documents(spark, TEXTS))
    rows = {r["doc_id"]: r for r in masked.collect()}
    assert masked.columns == documents(spark, TEXTS).columns
    assert rows[0]["text"] is None and rows[2]["text"] == TEXTS[2]
    assert rows[6]["text"] == "use <secret> to log in" and rows[6]["n_chars"] == len(rows[6]["text"])
