"""Quality rules against brute force and exact binomial sums; weak labels on a made-up corpus."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from taxogap.llm.quality_labels import score_quality
from taxogap.llm.quality_rules import chance_of_so_few, controlled_cutoffs, judge, measure, quality_verdicts
from tests.llm.helpers import documents, prose, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_brute_force(spark):
    texts = [None, "", " \t\n", "a b c d e", "a b c d e a b c d e", "x " * 40, "a\x0bb\x0cc\rd e f", "l1 x\nl1 x\n \nl1 x", "#*$ % & 😀", prose(3000, 1) + " " + prose(50, 2) * 2]
    rows = measure(documents(spark, texts)).collect()
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows}
    assert [got[i] for i in range(len(texts))] == list(map(counts, texts))


def test_binomial_chance(spark):
    for rejected, good, share in ((0, 100, 0.05), (3, 1000, 0.01), (90, 100_000, 0.001)):
        want = sum(math.exp(math.lgamma(good + 1) - math.lgamma(j + 1) - math.lgamma(good - j + 1) + j * math.log(share) + (good - j) * math.log1p(-share)) for j in range(rejected + 1))
        got = spark.range(1).select(chance_of_so_few(F.lit(rejected), F.lit(good), share)).first()[0]
        assert abs(got - want) < 1e-9 + 1e-6 * want


def measured(spark, rows, symbols):
    """Texts of 100 words and 500 characters that differ in their number of symbols alone."""
    return spark.range(rows).select(
        F.lit("en").alias("lang"), F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"), F.lit(10).alias("n_lines"), F.lit(0).alias("n_dup_lines"),
        F.lit(0).alias("n_repeat_words"), symbols.alias("n_symbols"),
    )


def test_cutoffs_spare_good_documents(spark):
    good = measured(spark, 20_000, F.when(F.col("id") % 10 == 0, 100).when(F.col("id") % 500 == 1, 400).otherwise(30))
    cutoffs = controlled_cutoffs(good)
    assert [tuple(r) for r in cutoffs.collect()] == [("en", 20)]  # one in ten has 20 %, which must stay; one in 500 may go
    verdicts = judge(measured(spark, 3, F.element_at(F.array(*map(F.lit, (100, 101, 106))), (F.col("id") + 1).cast("int"))), cutoffs).orderBy("n_symbols")
    assert [r["kept"] for r in verdicts.collect()] == [True, False, False]


def test_few_good_documents_prove_nothing(spark):
    assert controlled_cutoffs(measured(spark, 298, F.lit(0))).isEmpty()
    assert [tuple(r) for r in controlled_cutoffs(measured(spark, 299, F.lit(0))).collect()] == [("en", 1)]  # 0.99 ** 299 < 0.05
    two_strata = measured(spark, 299, F.lit(0)).unionByName(measured(spark, 5, F.lit(0)).withColumn("lang", F.lit("fr")))
    assert controlled_cutoffs(two_strata).isEmpty()


def test_verdicts_on_all_documents(spark, scratch):
    texts = [prose(40, i) for i in range(400)] + [prose(40, i % 7) for i in range(50)] + ["a|b | c|d | " * 2 + prose(40, 1000), "#" * 30 + " " + prose(30, 1001), "too short", None]
    stored(spark, documents(spark, texts), scratch)
    stored(spark, spark.createDataFrame([(i, 1, 0) for i in range(450)], "doc_id long, quality int, toxic int"), scratch, "labels")
    rows = quality_verdicts(spark, scratch).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == list(map(counts, texts))
    assert [r["base_failed"] for r in rows] == [False] * 452 + [True] * 2
    assert [r["kept"] for r in rows] == [True] * 450 + [False] * 4


def test_weak_labels_tell_junk_from_prose(spark):
    good = [". ".join(prose(12, 40 * i + k) for k in range(12)) + "." for i in range(150)]
    junk = ["%%% ### " * 40 + prose(5, i) for i in range(50)]
    rows = {r["doc_id"]: r["quality"] for r in score_quality(spark, documents(spark, good + junk + [None])).collect()}
    assert len(rows) == 201
    assert sum(rows[i] >= 0.5 for i in range(150)) >= 147 and sum(rows[i] < 0.5 for i in range(150, 200)) >= 48
    assert score_quality(spark, documents(spark, [None]).where("doc_id < 0")).isEmpty()


def test_quality_needs_no_ids(spark):
    docs = documents(spark, [prose(60, i) + "." for i in range(60)] + ["$$$ ### " * 40] * 40).withColumn("doc_id", F.lit(None).cast("long"))
    rows = score_quality(spark, docs).collect()
    assert len(rows) == 100 and all((r["quality"] >= 0.5) == (not r["text"].startswith("$")) for r in rows)
