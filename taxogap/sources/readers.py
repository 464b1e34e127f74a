"""Readers with declared schemas and required-column checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxogap.schemas import (
    OCCURRENCE_REQUIRED,
    OCCURRENCE_SCHEMA,
    PARSED_NAME_REQUIRED,
    PARSED_NAME_SCHEMA,
    PUBLISHER_SCHEMA,
    RANK_VOCABULARY_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from taxogap.sources.text import read_options


class MissingColumnsError(ValueError):
    """An input lacks columns the analysis needs."""


def _declared(spark: SparkSession, path: str, schema: T.StructType, required, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` as ``schema``, failing when a required column is missing.

    The files are listed once; the stored schema comes from their footers.
    Declared columns are selected in declared order and cast where the stored
    type differs; optional columns that are absent read as nulls; other
    stored columns are pruned.
    """
    df = spark.read.format(fmt).load(path)
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{path} lacks required columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif present[f.name] == f.dataType:
            cols.append(F.col(f"`{f.name}`"))
        else:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_occurrences(spark: SparkSession, source: str, snapshot: str | None = None) -> DataFrame:
    """Occurrence records from a Parquet path or a catalog table.

    ``source`` is a path (containing '/') or a table name; ``snapshot``
    (YYYYMMDD) selects the dated copy ``<source>_<snapshot>`` instead.
    """
    name = f"{source}_{snapshot}" if snapshot else source
    if "/" in name or name.endswith(".parquet"):
        return _declared(spark, name, OCCURRENCE_SCHEMA, OCCURRENCE_REQUIRED)
    table = spark.table(name)
    missing = [c for c in OCCURRENCE_REQUIRED if c not in table.columns]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns: {', '.join(missing)}")
    return table.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in table.columns else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in OCCURRENCE_SCHEMA.fields
        ]
    )


def read_rank_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """The rank vocabulary (``Value``, ``Concept``) from Parquet or a headed TSV.

    Values are kept exactly as stored, including the text ``NA`` and the empty
    string (written ``""`` in a TSV); an empty concept becomes null.
    """
    if path.endswith((".tsv", ".txt", ".csv")):
        df = spark.read.options(**read_options("\t", True)).schema(RANK_VOCABULARY_SCHEMA).csv(path)
    else:
        df = _declared(spark, path, RANK_VOCABULARY_SCHEMA, ("Value", "Concept"))
    concept = F.col("Concept")
    return df.select("Value", F.when(concept == "", F.lit(None).cast("string")).otherwise(concept).alias("Concept"))


def validate_rank_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Fail when a ``Value`` is null or repeated, naming every offending value.

    A vocabulary is a lookup that people maintain, so its faults fit into one message.
    """
    bad = (
        vocabulary.groupBy("Value")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("Value").isNull() | (F.col("n") > 1))
    )
    offending = bad.orderBy(F.col("Value").asc_nulls_first()).collect()
    if offending:
        names = ", ".join("<null>" if r["Value"] is None else repr(r["Value"]) for r in offending)
        raise ValueError(f"rank vocabulary has null or repeated Value entries: {names}")
    return vocabulary


def read_parsed_names(
    spark: SparkSession, path: str, multiline: bool = False, required=PARSED_NAME_REQUIRED
) -> DataFrame:
    """Name-parser answers from Parquet or JSON, the known fields first and in declared order.

    Parsers leave null fields out of their JSON, so a known field that no
    answer holds still gives its column there, filled with nulls; any further
    fields follow. ``required`` lists the fields whose absence fails the read;
    in JSON only those of ``PARSED_NAME_REQUIRED`` can be found absent, and
    only where there are answers at all.
    """
    if path.endswith((".json", ".jsonl")):
        df = spark.read.json(path, multiLine=multiline)
        missing = [c for c in PARSED_NAME_REQUIRED if df.columns and c in required and c not in df.columns]
        if missing:
            raise MissingColumnsError(f"{path} lacks required columns: {', '.join(missing)}")
        known = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in PARSED_NAME_SCHEMA.fields]
        return df.select(*known, *[F.col(f"`{c}`") for c in df.columns if c not in PARSED_NAME_SCHEMA.fieldNames()])
    return _declared(spark, path, PARSED_NAME_SCHEMA, required)


def read_name_snapshot(spark: SparkSession, root: str, date: str) -> DataFrame:
    """One dated name snapshot written by ``write_name_snapshot``."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{root.rstrip('/')}/snapshot={date}")


def read_name_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every dated snapshot under ``root``, with its date in a ``snapshot`` column.

    The dates are folder partitions, so a filter on ``snapshot`` reads only
    the folders it names.
    """
    schema = T.StructType(list(SNAPSHOT_SCHEMA.fields) + [T.StructField("snapshot", T.StringType(), True)])
    return spark.read.schema(schema).parquet(root)


def read_report(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Read a headed report back by its header, casting each column to ``schema``.

    Columns are matched by the names in the header, not by position. A value
    that does not parse as its declared type becomes null.
    """
    raw = spark.read.options(**read_options(sep, True)).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise MissingColumnsError(f"{path} lacks columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.col(f"`{f.name}`").alias(f.name))
        else:
            cols.append(F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").alias(f.name))
    return raw.select(*cols)


class Tables:
    """The input tables of one data folder: ``<root>/<table>.parquet``.

    ``places`` gives other locations by table name, such as a catalog table of
    occurrences, a tab-separated vocabulary or a JSON file of parser answers.
    """

    def __init__(self, spark: SparkSession, root: str, places: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.places = places or {}

    def path(self, table: str) -> str:
        return self.places.get(table) or f"{self.root}/{table}.parquet"

    def publisher(self) -> DataFrame:
        return _declared(self.spark, self.path("publisher"), PUBLISHER_SCHEMA, ("publishingorgkey",))

    def occurrence(self) -> DataFrame:
        return read_occurrences(self.spark, self.path("occurrence"))

    def occurrence_previous(self) -> DataFrame:
        return read_occurrences(self.spark, self.path("occurrence_previous"))

    def rank_vocabulary(self) -> DataFrame:
        return read_rank_vocabulary(self.spark, self.path("rank_vocabulary"))

    def parsed_name(self, required=PARSED_NAME_REQUIRED) -> DataFrame:
        return read_parsed_names(self.spark, self.path("parsed_name"), required=required)
