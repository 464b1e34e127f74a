"""Text quality from weak labels: heuristic labellers, their accuracies by expectation-maximisation, and a linear scorer.

Seven heuristics vote good, poor or nothing on each text. All documents are counted by their pattern of votes, at most
3 to the 7th, and expectation-maximisation on these counts estimates how often each labeller is right. The posterior of
a document's pattern then is its training label: a linear scorer over hashed words and runs of symbols is fitted to a
bounded sample, drawn by a hash of the texts, and scores every whole text.

Null and empty texts are poor by their votes and score by the scorer's intercept. Repeated rows score alike. With no
documents nothing is fitted and the result is empty. Further columns pass through unless they bear an added name.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxogap.settings import run_folder

#: Different texts that the scorer is fitted to at most.
TRAINING_TEXTS = 20_000
HASHED_WORDS = 1 << 15
PUNCTUATION = "#*$%&|<>{}[]=_~^\\"


def words(text: Column) -> Column:
    return F.filter(F.split(F.translate(F.lower(text), "\t\n\r", "   "), " "), lambda w: w != "")


def vote(good: Column, poor: Column) -> Column:
    return F.when(good, 1).when(poor, -1).otherwise(0)


def with_votes(docs: DataFrame) -> DataFrame:
    """Add the array ``votes`` of all labellers to documents with a ``text``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line) != "")
    known = [c for c in docs.columns if c != "votes"]
    parts = docs.select(*known, F.length(text).alias("chars_"), F.length(F.translate(text, PUNCTUATION, "")).alias("clean_"), lines.alias("lines_"), words(text).alias("words_"))
    counted = parts.select(
        *known, "chars_", "clean_",
        F.size("words_").alias("n_"),
        F.size(F.array_distinct("words_")).alias("distinct_"),
        (F.size("lines_") - F.size(F.array_distinct("lines_"))).alias("again_"),
        F.size("lines_").alias("all_"),
        F.size(F.filter("words_", lambda w: F.translate(w, PUNCTUATION, "") != w)).alias("marked_"),
        F.size(F.regexp_extract_all(text, F.lit("[.!?]([ \n]|$)"), F.lit(0))).alias("ends_"),
    )
    n, odd, kinds = F.col("n_"), F.col("chars_") - F.col("clean_"), F.col("distinct_") / F.greatest("n_", F.lit(1))
    letters = F.col("chars_") / F.greatest("n_", F.lit(1))
    votes = F.array(
        vote(n.between(50, 100_000), n < 20),
        vote(odd * 200 < F.col("chars_"), odd * 20 > F.col("chars_")),
        vote(F.col("marked_") * 50 < n, F.col("marked_") * 10 > n),
        vote(F.col("again_") == 0, F.col("again_") * 5 > F.col("all_")),
        vote((kinds * F.log(n + 10)).between(2, 8), kinds * F.log(n + 10) < 1.2),
        vote(letters.between(4, 10), ~letters.between(3, 14)),
        vote((F.col("ends_") > 0) & (n / F.greatest("ends_", F.lit(1))).between(3, 60), (F.col("ends_") == 0) | (n / F.greatest("ends_", F.lit(1)) > 150)),
    )
    return counted.select(*known, votes.alias("votes"))


def labeller_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The posterior of each vote pattern that its texts are good.

    Labellers are taken to vote independently for texts of one quality; smoothing keeps every chance above 0.
    """
    good = np.clip(0.5 + 0.4 * patterns.mean(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.log((good @ counts + 1) / ((1 - good) @ counts + 1))
        for votes in patterns.T:
            for value in (-1, 0, 1):
                cast = votes == value
                of_good = ((good * counts)[cast].sum() + 0.5) / (good @ counts + 1.5)
                of_poor = (((1 - good) * counts)[cast].sum() + 0.5) / ((1 - good) @ counts + 1.5)
                log_odds = log_odds + cast * np.log(of_good / of_poor)
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


def hashed(docs: DataFrame) -> DataFrame:
    """Add the length-normalised counts of hashed words and runs of symbols as ``features``."""
    text = F.coalesce("text", F.lit(""))
    symbols = F.filter(F.split(F.regexp_replace(text, r"[\p{L}\p{N}\s.,;:!?'()-]++", " "), " "), lambda run: run != "")
    table = HashingTF(inputCol="words_", outputCol="counts_", numFeatures=HASHED_WORDS)
    return Normalizer(inputCol="counts_", outputCol="features").transform(table.transform(docs.withColumn("words_", F.concat(words(text), symbols)))).drop("words_", "counts_")


def score_quality(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``quality``, the scorer's probability that a text is good, to documents with a ``text``."""
    docs = docs.drop("quality", "features")
    stored = run_folder(spark, "quality-votes")
    keyed = docs.select(F.xxhash64("text").alias("key"), "text")
    with_votes(keyed).select("key", F.array_join("votes", ",").alias("votes")).write.parquet(stored)
    votes = spark.read.parquet(stored)
    counted = votes.groupBy("votes").count().collect()
    if not counted:
        return docs.withColumn("quality", F.lit(None).cast("double"))
    posterior = labeller_accuracies(np.array([r["votes"].split(",") for r in counted], float), np.array([r["count"] for r in counted], float))
    of_votes = F.create_map(*(F.lit(x) for r, p in zip(counted, posterior) for x in (r["votes"], float(p))))
    drawn = votes.groupBy("key").agg(F.min("votes").alias("votes")).orderBy("key").limit(TRAINING_TEXTS)
    sample = hashed(keyed.join(F.broadcast(drawn.withColumn("weak_label", F.element_at(of_votes, F.col("votes")))), "key").dropDuplicates(["key"]))
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("weak_label").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("weak_label")).alias("weight"))))
    path = run_folder(spark, "quality-training")
    sample.select("features", both.alias("of")).select("features", "of.*").where("weight > 0.001").write.parquet(path)
    scorer = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=40).fit(spark.read.parquet(path))
    return scorer.transform(hashed(docs)).select(*docs.columns, vector_to_array("probability")[1].alias("quality"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents and keep those that are more likely good than poor."""
    scored = score_quality(spark, spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))
