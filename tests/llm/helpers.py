"""Small document tables for the tests; all texts, names and numbers are made up."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0):
    """Documents with running ids; ``None`` and empty texts are allowed."""
    rows = [(first + i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(words, seed):
    """Random words, seldom equal between seeds."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(2, 9))) for _ in range(words))


def stored(spark, frame, path, table="documents"):
    """Write a table as the jobs find it in a data folder."""
    frame.write.parquet(f"{path}/{table}.parquet")
    return path
