"""Archives read back as written, also with made-up records inside payloads."""

import hashlib
import re

from taxogap.llm.warc import END, MAGIC, read_archives, write_archives


def test_round_trip_with_records_inside_payloads(spark, scratch):
    inner = f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3{END}abc{END}"
    pages = [(1, "a" + inner * 3 + "b"), (2, None), (3, ""), (4, inner * 2), (5, inner * 2), (6, "é\r\n\r\n" * 40), (7, "é\r\n\r\n" * 40), (8, MAGIC), (9, "x" * 99), (10, "x" * 99), (11, "y" * 5_000_000)]
    write_archives(spark.createDataFrame([(i, "http://a.example/\r\nx", h) for i, h in pages], "page_id long, url string, html string"), f"{scratch}/w")
    rows = {int(r["id"]): r for r in read_archives(spark, f"{scratch}/w").collect()}
    assert sorted(rows) == [i for i, _ in pages]
    for i, html in pages:
        payload = (html or "").encode()
        assert (rows[i]["payload_bytes"], rows[i]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i: r["refers_to"] for i, r in rows.items() if r["type"] == "revisit"} == {5: "4", 7: "6"}


def test_unreadable_records_inside_payloads(spark, scratch):
    """Payloads with made-up records whose lengths are missing, no numbers, too large or swallow all that follows."""
    lengths = ["", "abc", "\u00b2", "9" * 20, "-1", "99999999"]
    pages = [f"{MAGIC}WARC-Type: revisit\r\nWARC-Payload-Length: {bad}\r\nContent-Length: {length}{END}text" for bad in lengths for length in (*lengths, "0", "4")]
    pages.append("".join(f"{MAGIC}Content-Length: 99999999{END}{i}" for i in range(100_000)))
    write_archives(spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string"), f"{scratch}/w")
    rows = {int(r["id"]): r for r in read_archives(spark, f"{scratch}/w").collect()}
    assert sorted(rows) == list(range(len(pages)))
    assert all(rows[i]["payload_digest"] == hashlib.sha256(p.encode()).hexdigest() and rows[i]["type"] == "response" for i, p in enumerate(pages))


def test_records_have_the_headers_of_the_format(spark, scratch):
    write_archives(spark.createDataFrame([(1, "u", "x" * 200), (2, "u", "x" * 200)], "page_id long, url string, html string"), f"{scratch}/w")
    records = "".join(r["value"] for r in spark.read.text(f"{scratch}/w", wholetext=True).collect()).split(MAGIC)[1:]
    for record in records:
        names = {line.split(":")[0] for line in record.split(END)[0].split("\r\n")}
        assert names >= {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"}
        assert ("WARC-Profile" in names) == ("WARC-Refers-To" in names) == ("revisit" in record)
        assert re.search(r"WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", record)


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/w")
    assert read_archives(spark, f"{scratch}/w").isEmpty()
