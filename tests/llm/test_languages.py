"""Language identification: n-grams against a plain version, held-out accuracy and odd rows. Texts are made up."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import regex
from pyspark.sql import functions as F

from taxogap.llm.languages import ORDERS, SMOOTHING, Model, document_languages, grams, identify_languages, train
from tests.conftest import scale_dir

SYLLABLES = {"xa": ["ka", "ro", "mi", "tu", "sen"], "xb": ["ka", "schl", "ung", "üb", "er"], "xc": ["ção", "mi", "lh", "os", "er"]}
ODD_TEXTS = ["", "a", "Ab", "a1b", "a  --  b", "ÀÉ İß", "é", "漢字 かな", "x" * 50, "...", "no\nline"]


def plain_grams(text):
    """The text with every run of other characters as one gap, cut at every place into n-grams that gaps fill up."""
    folded = regex.sub(r"[^\p{L}\p{M}]+", "\0", "".join(c.lower()[0] for c in text))
    return {n: [(folded + "\0" * n)[i : i + n] for i in range(len(folded))] for n in ORDERS}


def made_up(language, words, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 3))) for _ in range(words))


def test_equal_grams_share_a_bucket():
    want = [plain_grams(t) for t in ODD_TEXTS]
    bucket_of = {}
    for order, (buckets, owner) in zip(ORDERS, grams(ODD_TEXTS, 1 << 17)):
        mine = [(i, g) for i, of_text in enumerate(want) for g in of_text[order]]
        assert owner.tolist() == [i for i, _ in mine]
        for (_, gram), bucket in zip(mine, buckets.tolist()):
            assert bucket_of.setdefault((order, gram), bucket) == bucket
    together = len(bucket_of) - len(set(bucket_of.values()))
    assert together <= 2  # different n-grams hardly ever meet


def test_texts_score_the_same_alone_and_together():
    draw = np.random.default_rng(1)
    model = Model(["xa", "xb", "xc"], np.log([0.5, 0.3, 0.2]), np.log(draw.dirichlet(np.ones(1 << 10), 3)).astype(np.float32))
    texts = [*ODD_TEXTS, "ab", None, "a b", *(made_up(lang, 50, i) for i, lang in enumerate(SYLLABLES))]
    names, scores = model.predict(texts)
    alone = [model.predict([t]) for t in texts]
    assert names == [name for (name,), _ in alone] and scores.tolist() == [score for _, (score,) in alone]
    for text, name, score in zip(texts, names, scores):
        sums = model.priors + sum(model.table[:, bucket].sum(axis=1, dtype=float) for bucket, _ in grams([text or ""], 1 << 10))
        want = ("und", 0.0) if not regex.search(r"\p{L}", text or "") else (model.languages[sums.argmax()], 1 / np.exp(sums - sums.max()).sum())
        assert name == want[0] and math.isclose(score, want[1], rel_tol=1e-9)


def test_probabilities_equal_a_plain_version(spark):
    rows = [(made_up(lang, 30, i), lang, i) for i, lang in enumerate(["xa", "xb", "xc", "xa"] * 10)]
    model = train(spark.createDataFrame([*rows, (None, "xa", 1), ("kami", None, 2)], "text string, lang string, n int").repartition(3))
    buckets, counts, texts = model.table.shape[1], defaultdict(Counter), Counter(lang for _, lang, _ in rows)
    for text, lang, _ in rows:
        for bucket, _ in grams([text], buckets):
            counts[lang].update(bucket.tolist())
    asked = made_up("xb", 2, 99)
    sums = {}
    for lang, seen in counts.items():
        total = sum(seen.values()) + SMOOTHING * buckets
        sums[lang] = math.log((texts[lang] + (lang == "xa")) / (len(rows) + 1))
        sums[lang] += sum(math.log((seen[b] + SMOOTHING) / total) for bucket, _ in grams([asked], buckets) for b in bucket.tolist())
    (name,), (score,) = model.predict([asked])
    assert name == max(sums, key=sums.get)
    assert abs(score - 1 / sum(math.exp(s - sums[name]) for s in sums.values())) < 1e-4


def test_labels_and_their_sum_are_counted_in_one_reading(spark):
    read = spark.sparkContext.accumulator(0)

    def row(number):
        read.add(1)
        return f"text {number}", "xa"

    train(spark.createDataFrame(spark.sparkContext.parallelize(range(40), 2).map(row), "text string, lang string"))
    assert read.value == 2 * 40  # once for the labels and once for the n-grams


def test_held_out_accuracy(spark):
    found = document_languages(spark, scale_dir("sf0.01"))
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = found.join(spark.read.parquet(f"{scale_dir('sf0.01')}/documents.parquet"), "doc_id").where("held_out and text is not null").collect()
    assert len(rows) > 200 and sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.99 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts_and_columns(spark):
    labelled = spark.createDataFrame([(made_up(lang, 40, i), lang) for i, lang in enumerate(["xa", "xb"] * 20)] + [("123", "digits")], "text string, lang string")
    model = train(labelled)
    assert model.languages == ["xa", "xb"]
    docs = spark.createDataFrame([(None, 1, 5.0), ("", 1, 5.0), ("12 ²_Ⅷ!", 2, 5.0), ("KAROMI, TUSEN", None, 5.0), ("schlung " * 100_000, 3, 5.0)], "text string, lang_pred int, score double")
    found = identify_languages(spark, docs.withColumn("extra", F.array("text")), model)
    assert found.columns == ["text", "extra", "lang_pred", "score"]
    assert [r["lang_pred"] for r in found.collect()] == ["und", "und", "und", "xa", "xb"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    assert [(r["lang_pred"], r["score"]) for r in identify_languages(spark, docs, train(docs)).collect()] == [("und", 0.0)]
    assert identify_languages(spark, docs.limit(0), train(docs.limit(0))).isEmpty()
