"""Quality rules with risk-controlled cutoffs, all in DataFrame functions.

``measure`` counts words, symbols, repeated lines and repeated word windows of each whole text. Fixed base rules
reject texts that are too short or repeat themselves. A further cutoff on what part of a text is symbols, repeated words
or repeated lines is learned per stratum (the language) from labelled documents. It is used only if an exact binomial
test shows that it falsely rejects at most a given share of the good documents. Cutoffs of a stratum are tested from
the loosest to the strictest up to the first that fails, which keeps the error level whole; it is divided by the number
of strata.

Null and empty texts have no words and fail the base rules. Repeated rows are measured alike; a document whose
labels disagree counts as good, and equal texts are one piece of evidence. Without labels, or with too few, no cutoff passes its test and only the base rules
reject. Further columns pass through unless they bear the name of a measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxogap.settings import run_folder

BLANKS = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: Cutoffs tried, in hundredths.
CUTOFFS = list(range(1, 51))
#: Share of a stratum's good documents that its cutoff may reject, and the chance that any cutoff rejects more.
MOST_FALSE_REJECTIONS = 0.01
ERROR_LEVEL = 0.05


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of the rules to documents with a ``text``.

    Arrays are built in steps of their own, so that no function over their elements builds them again. Store the
    result before filtering on a measure: a filter is moved below these steps and would repeat them inside each other.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" " + BLANKS)) != "")
    words = F.filter(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), lambda word: word != "")
    known = [c for c in docs.columns if c not in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")]
    counted = docs.select(
        *known,
        F.length(F.translate(text, " " + BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines_"),
        F.transform(words, lambda word: F.xxhash64(word)).alias("words_"),
    )
    counted = counted.select(
        *known, "word_chars", "n_symbols", "words_",
        F.size("words_").cast("long").alias("n_words"),
        F.size("lines_").cast("long").alias("n_lines"),
        (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long").alias("n_dup_lines"),
    )

    def window(start: Column) -> Column:
        return F.xxhash64(*(F.get("words_", start + step) for step in range(WINDOW_WORDS)))

    last = F.size("words_") - WINDOW_WORDS
    rest = [*known, "word_chars", "n_symbols", "n_words", "n_lines", "n_dup_lines"]
    counted = counted.select(*rest, F.when(last >= 1, F.transform(F.sequence(F.lit(0), last), window)).alias("windows_"))
    repeated = F.size(F.array_distinct("windows_")) < F.size("windows_")
    placed = F.transform("windows_", lambda name, i: F.struct(name.alias("name"), i.alias("at")))
    counted = counted.select(*rest, F.when(repeated, F.array_sort(placed)).alias("sorted_"))

    def has_twin(entry: Column, i: Column) -> Column:
        before, after = (F.when(j >= 0, F.get("sorted_", j)["name"]) == entry["name"] for j in (i - 1, i + 1))
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    twice = F.filter("sorted_", has_twin)
    counted = counted.select(*rest, F.array_sort(F.transform(twice, lambda w: w["at"])).alias("starts_"))
    covered = F.transform("starts_", lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("starts_", i + 1) - at, F.lit(WINDOW_WORDS))))
    return counted.select(*rest, F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def chance_of_so_few(rejected: Column, good: Column, share: float) -> Column:
    """The exact probability of at most ``rejected`` of ``good`` documents if each is rejected with this probability."""
    odds = share / (1 - share)
    ways = F.aggregate(F.sequence(F.lit(1), rejected), F.lit(0.0), lambda total, j: total + F.log((good - j + 1) / j))
    top = F.when(rejected > 0, ways).otherwise(0.0) + rejected * F.log(F.lit(odds)) + good * F.log(F.lit(1 - share))
    terms = F.aggregate(
        F.sequence(F.lit(0), rejected),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda acc, i: F.struct((acc["term"] * (rejected - i) / (good - rejected + i + 1) / odds).alias("term"), (acc["total"] + acc["term"]).alias("total")),
        lambda acc: acc["total"],
    )
    return F.when(rejected >= share * good, F.lit(1.0)).otherwise(F.exp(top) * terms)


def junk_percent() -> Column:
    """The largest of the parts of a text that are symbols, repeated words and repeated lines."""
    parts = (("n_symbols", "word_chars"), ("n_repeat_words", "n_words"), ("n_dup_lines", "n_lines"))
    return F.greatest(*(100 * F.col(part) / F.greatest(whole, F.lit(1)) for part, whole in parts))


def controlled_cutoffs(good: DataFrame, stratum: str = "lang") -> DataFrame:
    """The strictest cutoff of each stratum that passes its test on good documents: stratum, cutoff.

    Documents are first counted by the number of cutoffs they exceed, so the tests run on a few rows per stratum. A
    stricter cutoff rejects no fewer documents, so those that pass are the loosest ones, without a gap.
    """
    exceeded = F.least(F.ceil(junk_percent()).cast("int") - CUTOFFS[0], F.lit(len(CUTOFFS)))
    counts = good.where(~base_failed()).groupBy(F.col(stratum).alias("stratum"), exceeded.alias("exceeded")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("*", F.posexplode(F.array(*map(F.lit, CUTOFFS))).alias("place", "cutoff"))
    rejected = F.sum(F.when(F.col("exceeded") > F.col("place"), F.col("n")).otherwise(0)).alias("rejected")
    tests = counts.groupBy("stratum", "cutoff").agg(F.sum("n").alias("good"), rejected)
    strata = tests.agg(F.count_distinct(F.struct("stratum")).alias("strata"))
    passed = chance_of_so_few(F.col("rejected"), F.col("good"), MOST_FALSE_REJECTIONS) <= ERROR_LEVEL / F.col("strata")
    return tests.join(F.broadcast(strata)).where(passed).groupBy("stratum").agg(F.min("cutoff").alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents."""
    limits = cutoffs.select(F.col("stratum").alias("stratum_"), F.col("cutoff").alias("cutoff_"))
    joined = measured.join(limits, F.col(stratum).eqNullSafe(F.col("stratum_")), "left")
    junk = F.coalesce(junk_percent() > F.col("cutoff_"), F.lit(False))
    return joined.select(*measured.columns, base_failed().alias("base_failed"), (~base_failed() & ~junk).alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure all documents and judge them by the base rules and by cutoffs learned from the labelled ones."""
    stored = run_folder(spark, "quality-measures")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text", F.xxhash64("text").alias("same_text"))
    measure(docs).drop("text").write.parquet(stored)
    measured = spark.read.parquet(stored)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality")).where("quality = 1")
    cutoffs = controlled_cutoffs(measured.join(labels, "doc_id").dropDuplicates(["lang", "same_text"]))
    return judge(measured, cutoffs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
