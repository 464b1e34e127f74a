"""A name-type classifier learned from parser verdicts.

Names the parser never answered can still be screened: a multinomial naive
Bayes model learns each verdict from the name text alone. Features are built
with Spark SQL expressions (word, suffix, shape and character trigram tokens,
hashed into a sparse binary vector), so feature extraction stays in the JVM.
Training is a single distributed aggregation of token counts per verdict, so
its cost grows linearly with the labelled names and the model size is fixed
by the hash width.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxogap.criteria import NAME_TYPES

NUM_FEATURES = 1 << 15
HELD_OUT_BUCKETS = 5  # one bucket of five, i.e. 20 % of the labelled names, is held out


def _shape(text: Column) -> Column:
    return (
        F.when(text.rlike(r"^\p{Lu}"), F.lit("U"))
        .when(text.rlike(r"^\p{Ll}"), F.lit("L"))
        .when(text.rlike(r"^[0-9]"), F.lit("D"))
        .when(text.isNull() | (text == ""), F.lit("E"))
        .otherwise(F.lit("O"))
    )


def name_tokens(name: str = "name") -> Column:
    """Tokens describing a name's text: words, word endings, shape flags and character trigrams."""
    text = F.col(name)
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lower = F.transform(words, lambda w: F.lower(w))
    word_tokens = F.transform(lower, lambda w: F.concat(F.lit("w:"), w))
    endings = F.transform(lower, lambda w: F.concat(F.lit("e:"), F.substring(w, -5, 5)))
    first_shapes = F.transform(words, lambda w: F.concat(F.lit("s:"), _shape(w)))
    padded = F.concat(F.lit("^"), F.lower(text), F.lit("$"))
    trigrams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))),
        lambda i: F.concat(F.lit("t:"), F.substring(padded, i, 3)),
    )
    flags = F.array(
        F.concat(F.lit("first:"), _shape(text)),
        F.concat(F.lit("second:"), _shape(F.element_at(F.concat(words, F.array(F.lit(""), F.lit(""))), 2))),
        F.concat(F.lit("words:"), F.least(F.size(words), F.lit(6)).cast("string")),
        F.when(text.rlike("[0-9]"), F.lit("has:digit")),
        F.when(text.rlike(r"^[0-9\s]+$"), F.lit("all:digits")),
        F.when(text.contains("("), F.lit("has:paren")),
        F.when(text.contains(":"), F.lit("has:colon")),
        F.when(text.contains("_"), F.lit("has:underscore")),
        F.when(text.rlike(r"\s\s"), F.lit("has:double_space")),
        F.when(text.rlike(r"^\s|\s$"), F.lit("has:outer_space")),
        F.when(text.rlike(r"[^\x00-\x7F]"), F.lit("has:non_ascii")),
        F.when(text.rlike(r"\S\s+(?:x|×)(?=\s|$)"), F.lit("has:hybrid_sign")),
    )
    flags = F.filter(flags, lambda t: t.isNotNull())
    return F.concat(word_tokens, endings, first_shapes, flags, trigrams)


def type_index(type_col: str = "type") -> Column:
    """0-based position of a verdict in ``NAME_TYPES``."""
    return (F.array_position(F.array(*[F.lit(t) for t in NAME_TYPES]), F.col(type_col)) - 1).cast("double")


def index_type(index_col: str = "prediction") -> Column:
    return F.element_at(F.array(*[F.lit(t) for t in NAME_TYPES]), F.col(index_col).cast("int") + 1)


def labelled_names(parsed: DataFrame) -> DataFrame:
    """One row per answered name with a single, known verdict; conflicting names are dropped."""
    pairs = parsed.select(F.col("scientificName").alias("name"), "type").distinct()
    per_name = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("_n"), F.first("type").alias("type"))
    known = per_name.filter((F.col("_n") == 1) & F.col("type").isin(list(NAME_TYPES)))
    return known.select("name", "type", (F.abs(F.xxhash64("name")) % HELD_OUT_BUCKETS == 0).alias("held_out"))


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", name_tokens("name"))


def train_name_type_model(labelled: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    """Fit hashing + multinomial naive Bayes on the names not held out."""
    train = _features(labelled.filter(~F.col("held_out"))).withColumn("label", type_index())
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True),
            NaiveBayes(modelType="multinomial", smoothing=smoothing),
        ]
    )
    return pipeline.fit(train)


def predict_name_types(model: PipelineModel, names: DataFrame) -> DataFrame:
    """``predicted_type`` for every row of ``names`` (column ``name``), from its text only."""
    scored = model.transform(_features(names))
    return scored.withColumn("predicted_type", index_type("prediction")).drop(
        "tokens", "features", "rawPrediction", "probability", "prediction"
    )


def name_type_classifier(occurrences: DataFrame, parsed: DataFrame) -> DataFrame:
    """Predicted verdict for every distinct non-null verbatim name of ``occurrences``."""
    model = train_name_type_model(labelled_names(parsed))
    names = occurrences.select(F.col("v_scientificname").alias("name")).filter(F.col("name").isNotNull()).distinct()
    return predict_name_types(model, names).select(F.col("name").alias("v_scientificname"), "predicted_type")


def held_out_accuracy(predictions: DataFrame, parsed: DataFrame) -> float:
    """Share of held-out labelled names whose prediction equals the label."""
    labels = labelled_names(parsed).filter(F.col("held_out"))
    joined = predictions.join(labels, predictions["v_scientificname"] == labels["name"])
    row = joined.agg(F.avg((F.col("predicted_type") == F.col("type")).cast("double")).alias("acc")).first()
    return float(row["acc"]) if row["acc"] is not None else float("nan")
