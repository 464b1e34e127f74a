"""Accuracy on held-out documents of a made-up corpus, where toxic texts use a few made-up insults."""

import random

import numpy as np

from taxogap.llm.toxicity import held_out, plain, score_toxicity, toxicity_scores, train, training_rows
from tests.llm.helpers import documents, prose, stored

INSULTS = ["blorfhead", "snarkwit", "gruntface", "dribbler"]


def corpus(n=600):
    draw, texts, toxic = random.Random(2), [], []
    for i in range(n):
        words = prose(60, i).split()
        toxic.append(i % 4 == 0)
        for _ in range(3 if toxic[-1] else 0):
            words.insert(draw.randint(0, len(words)), draw.choice(INSULTS))
        texts.append(" ".join(words))
    return texts, toxic


def test_held_out_accuracy(spark, scratch):
    texts, toxic = corpus()
    stored(spark, documents(spark, texts + [None, ""]), scratch)
    stored(spark, spark.createDataFrame([(i, 1, int(t)) for i, t in enumerate(toxic)], "doc_id long, quality int, toxic int"), scratch, "labels")
    rows = toxicity_scores(spark, scratch).collect()
    assert len(rows) == len(texts) + 2 and all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < len(texts)]
    assert len(held) > 80 and sum(r["predicted"] == toxic[r["doc_id"]] for r in held) >= 0.97 * len(held)
    assert all(r["predicted"] == 0 for r in rows if r["doc_id"] >= len(texts))


def test_words_that_tell_only_when_repeated():
    """A quarter of the toxic texts repeat a made-up word that one in ten texts, all ordinary, holds once."""
    texts, toxic = corpus(1800)
    draw = random.Random(4)
    for i, text in enumerate(texts):
        if i % 16 == 0 or i % 10 == 1:
            words = [w for w in text.split() if w not in INSULTS]
            for _ in range(6 if toxic[i] else 1):
                words.insert(draw.randint(0, len(words)), "quibberly")
            texts[i] = " ".join(words)
    model = train([plain(t) for t in texts[:1200]], np.array(toxic[:1200], float))
    found = dict(zip(range(1200, 1800), model.scores([plain(t) for t in texts[1200:]]) >= 0.5))
    repeating = [i for i in found if i % 16 == 0]
    assert sum(found[i] for i in repeating) >= 0.9 * len(repeating)
    assert sum(found[i] == toxic[i] for i in found) >= 0.97 * len(found)


def test_one_very_long_text_leaves_the_others_in_training(spark):
    texts, toxic = corpus(60)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(60, 1), (61, 0)], "doc_id long, toxic int")
    long = "".join(f"{i:07d} " for i in range(2_000_000))
    rows, marks = training_rows(documents(spark, [*texts, long, long]), labels)
    assert len(rows) == 62 and sum(marks) == sum(toxic) + 1
    sampled = max(rows, key=len)
    assert len(sampled) < 10_000 and b" 0000001 " in sampled and b" 1999998 " in sampled


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, ["a text", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = train(*training_rows(docs, none))
    assert model is None and {r["score"] for r in score_toxicity(docs, model).collect()} == {0.0}
    assert score_toxicity(docs.where("doc_id < 0"), model).isEmpty() and held_out() is not None
