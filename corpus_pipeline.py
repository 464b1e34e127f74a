"""Prepares the documents table for language-model training, stage by stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxogap.llm.near_duplicates import keep_first_documents
from taxogap.llm.packing import pack_documents
from taxogap.llm.private_data import mask_private_data
from taxogap.llm.repeats import cut_repeats, find_repeats
from taxogap.llm.toxicity import score_toxicity, train, training_rows
from taxogap.settings import run_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score 0.5 or more for toxicity."""
    model = train(*training_rows(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return score_toxicity(docs, model, "toxicity_").where("toxicity_ < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_first_documents(spark, docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes and more that an earlier document holds, in whole characters."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    had_text = F.col("text").isNotNull().alias("had_text")
    kept = cut_repeats(find_repeats(spark, docs.select("doc_id", "text", others, had_text)), characters=True)
    text = F.when(F.col("had_text"), F.col("kept").cast("string"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return kept.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of data in place of personal data and secrets."""
    return mask_private_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens, with the token ids of each piece."""
    return pack_documents(spark, docs, with_ids=True)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("private data", mask_private),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is stored and read again by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
