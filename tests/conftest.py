"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from pathlib import Path

import pytest

TABLES = ("occurrence", "occurrence_previous", "rank_vocabulary", "parsed_name")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def scale_dir(name: str) -> str:
    return str(data_root() / name)


@pytest.fixture(scope="session")
def spark():
    from taxogap.settings import builder

    session = (
        builder("taxogap-tests", master="local[8]", shuffle_partitions=8)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="taxogap-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="taxogap-test-")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    con.sql("SET TimeZone = 'UTC'")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, con, sql, columns=None):
    """The Spark result equals the SQL result as a multiset of rows, columns in order."""
    got = spark_rows(spark_df)
    rel = con.sql(sql)
    want = rel.fetchall()
    if columns is not None:
        assert spark_df.columns == list(columns)
    assert spark_df.columns == list(rel.columns), (spark_df.columns, rel.columns)
    g, w = normalise_rows(got), normalise_rows(want)
    if g != w:
        extra = [r for r in g if r not in w][:5]
        lost = [r for r in w if r not in g][:5]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected; unexpected {extra}; missing {lost}")
