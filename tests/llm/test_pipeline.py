"""The corpus pipeline stage by stage on a made-up corpus with toxic texts, copies, a shared passage and an address."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import documents, prose, stored

INSULTS = ["blorfhead", "snarkwit", "gruntface"]
PASSAGE = prose(60, 5077)


def corpus():
    draw, texts, toxic = random.Random(3), [], []
    for i in range(400):
        words = prose(60, i).split()
        toxic.append(i % 4 == 0)
        for _ in range(3 if toxic[-1] else 0):
            words.insert(draw.randint(0, len(words)), draw.choice(INSULTS))
        texts.append(" ".join(words))
    return texts + [texts[1], texts[2] + " end", f"{prose(50, 900)} {PASSAGE}", f"{prose(70, 901)} {PASSAGE}", "write to jo@mail.example now", None, ""], toxic


def test_stages(spark, scratch):
    """Columns with the names of the operators' own go through unchanged, as do clean documents."""
    texts, toxic = corpus()
    own = {"doc": F.lit("mine"), "tag": F.col("doc_id") * 2, "row": F.array("lang"), "kept": F.lit(1), "spans": F.lit(2), "n_bytes": F.lit(None).cast("int")}
    stored(spark, documents(spark, texts).withColumns(own), scratch)
    stored(spark, spark.createDataFrame([(i, 1, int(t)) for i, t in enumerate(toxic)], "doc_id long, quality int, toxic int"), scratch, "labels")
    docs = before = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == before.columns and docs.dtypes == before.dtypes
        rows = {r["doc_id"]: r for r in docs.collect()}
        assert all((r["doc"], r["tag"], r["row"], r["kept"], r["spans"], r["n_bytes"]) == ("mine", 2 * i, ["en"], 1, 2, None) for i, r in rows.items())
        left.append({i: r["text"] for i, r in rows.items()})
    clean = {i for i in range(len(texts)) if i >= len(toxic) or not toxic[i]}
    assert len(clean ^ set(left[0])) <= 3  # the scorer may err on a few of the random texts
    clean = {i: texts[i] for i in left[0]}
    assert left[0] == clean
    copies = {400, 401}
    assert left[1] == {i: t for i, t in clean.items() if i not in copies}
    cut = left[1] | {403: texts[403].removesuffix(" " + PASSAGE)}
    assert left[2] == cut
    assert left[3] == cut | {404: "write to <email> now"}
    name, pack = corpus_pipeline.STAGES[-1]
    pieces = pack(spark, docs, scratch).collect()
    assert {p["doc_id"] for p in pieces} == set(cut) and all(p["offset"] + p["length"] <= 1024 for p in pieces)
