"""What is kept between backbone releases: candidate and wanted names, parser answers and dated release copies."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxogap.criteria import ACCEPTED_NAME_TYPES
from taxogap.functions import utc_day
from taxogap.schemas import OCCURRENCE_SCHEMA, PARSED_NAME_SCHEMA
from taxogap.sources.writers import copy_release, write_name_requests

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("v_scientificname", T.StringType(), True),
        T.StructField("first_release", T.StringType(), True),
        T.StructField("last_release", T.StringType(), True),
        T.StructField("occ_count", T.LongType(), True),
        T.StructField("wanted_now", T.BooleanType(), True),
    ]
)


VERSION_SCHEMA = "version long, release string, path string"
LIST_SCHEMA = "release_date string, path string"
RUN_SCHEMA = "release_date string, requests string, answers string"
NAMES_SCHEMA = "v_scientificname string, occ_count long"


def checked_date(date: str) -> str:
    if not (len(date) == 8 and date.isdigit()):
        raise ValueError(f"release date must be YYYYMMDD, got {date!r}")
    return date


class NameHistory:
    """A versioned table of candidate names, one row per name, stored under ``root``.

    Every merge writes a complete new folder and then appends a record with its
    version, release and path to ``<root>/_versions``. Readers use only folders
    named there, so a merge that fails part-way never shows, and a rerun writes a
    new folder. Nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> DataFrame | None:
        """Committed versions, one row each; None before ``create``."""
        try:
            return self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.root}/_versions")
        except AnalysisException:
            return None

    def _latest(self):
        versions = self.versions()
        latest = versions and versions.orderBy(F.col("version").desc()).first()
        if not latest:
            raise FileNotFoundError(f"no name history at {self.root}; call create() first")
        return latest

    def _commit(self, version: int, release: str | None, rows: DataFrame) -> None:
        path = f"{self.root}/names-{version:06d}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame([(version, release, path)], VERSION_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")

    def create(self) -> "NameHistory":
        """Create the empty history (version 0) unless it already exists."""
        if self.versions() is None:
            self._commit(0, None, self.spark.createDataFrame([], HISTORY_SCHEMA))
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self._latest()["path"])

    def merge(self, release: str, candidates: DataFrame) -> DataFrame:
        """Merge one release's candidate names into the history and return the new version.

        New names get ``first_release`` and ``last_release`` = ``release``;
        names seen again get ``last_release`` = ``release``; other rows stay.
        ``occ_count`` is the name's total over its candidate rows in its last
        release, and ``wanted_now`` says whether that is the release merged
        last. A release that was merged before, last or earlier, changes nothing.
        """
        latest = self._latest()
        if not self.versions().filter(F.col("release") == release).isEmpty():
            return self.read()
        current = self.read()
        seen = (
            candidates.filter(F.col("v_scientificname").isNotNull())
            .groupBy("v_scientificname")
            .agg(F.sum("occ_count").cast("long").alias("_occ"))
            .withColumnRenamed("v_scientificname", "_name")
        )
        joined = current.join(seen, current["v_scientificname"] == seen["_name"], "full_outer")
        present = F.col("_name").isNotNull()
        label = F.lit(release)
        merged = joined.select(
            F.coalesce(F.col("v_scientificname"), F.col("_name")).alias("v_scientificname"),
            F.coalesce(F.col("first_release"), label).alias("first_release"),
            F.when(present, label).otherwise(F.col("last_release")).alias("last_release"),
            F.when(present, F.col("_occ")).otherwise(F.col("occ_count")).alias("occ_count"),
        ).withColumn("wanted_now", F.col("last_release") == label)
        self._commit(latest["version"] + 1, release, merged)
        return self.read()


class WantedNameLists:
    """Dated lists of wanted names under ``root``, each visible only once it is complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def dates(self) -> dict[str, str]:
        """Folder of every complete list by its date (YYYYMMDD)."""
        try:
            records = self.spark.read.schema(LIST_SCHEMA).parquet(f"{self.root}/_lists")
        except AnalysisException:
            return {}
        return {r["release_date"]: r["path"] for r in records.collect()}

    def read(self, path: str | None) -> DataFrame:
        if path is None:
            return self.spark.createDataFrame([], NAMES_SCHEMA)
        return self.spark.read.schema(NAMES_SCHEMA).parquet(path)

    def run(self, date: str, names: DataFrame) -> DataFrame:
        """Store a release's names (``v_scientificname``, ``occ_count``) and compare them with the latest earlier list.

        Fails, changing nothing, when the date is taken. ``change`` is ADDED,
        KEPT or DROPPED; a name missing from a list has 0 records there.
        """
        stored = self.dates()
        if checked_date(date) in stored:
            raise FileExistsError(f"{self.root} already holds a list for {date}")
        path = f"{self.root}/names-{date}-{uuid.uuid4().hex[:12]}"
        names.select("v_scientificname", F.col("occ_count").cast("long")).write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame([(date, path)], LIST_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_lists")
        earlier = max((d for d in stored if d < date), default=None)
        old = self.read(stored.get(earlier)).toDF("_name", "_count")
        new = self.read(path)
        change = F.when(F.col("_name").isNull(), "ADDED").when(F.col("v_scientificname").isNull(), "DROPPED").otherwise("KEPT")
        return new.join(old, new["v_scientificname"] == old["_name"], "full_outer").select(
            F.lit(date).alias("release_date"),
            F.coalesce("v_scientificname", "_name").alias("v_scientificname"),
            change.alias("change"),
            F.coalesce("occ_count", F.lit(0)).cast("long").alias("occ_count"),
            F.coalesce("_count", F.lit(0)).cast("long").alias("earlier_occ_count"),
        )


class AnswerStore:
    """Answers of a name parser under ``root``, kept so that each release only asks about names without one.

    Every run writes its request list and its answers to new folders and then
    appends a record of them to ``<root>/_runs``. Answers count only once that
    record is there, so a run that stops part-way can simply be started again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def runs(self) -> DataFrame:
        """The complete runs: ``release_date`` and the folders of ``requests`` and ``answers``."""
        try:
            return self.spark.read.schema(RUN_SCHEMA).parquet(f"{self.root}/_runs")
        except AnalysisException:
            return self.spark.createDataFrame([], RUN_SCHEMA)

    def answers(self) -> DataFrame:
        """All answers kept so far; there is one folder of them for each release."""
        folders = [r["answers"] for r in self.runs().select("answers").collect()]
        if not folders:
            return self.spark.createDataFrame([], PARSED_NAME_SCHEMA)
        return self.spark.read.schema(PARSED_NAME_SCHEMA).parquet(*folders)

    def run(self, date: str, names: DataFrame, parser: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Ask ``parser`` about the names (``v_scientificname``) without an answer, keep what it says and report on every name.

        The parser gets the names as they stand on the request list, and gives
        rows of ``PARSED_NAME_SCHEMA``. ``source`` is STORED, ANSWERED or
        UNANSWERED; unanswered names are asked again in the next run. So are
        names with a line break, which can't stand on the list. Fails, changing nothing, when the date is taken.
        """
        if not self.runs().filter(F.col("release_date") == checked_date(date)).isEmpty():
            raise FileExistsError(f"{self.root} already holds answers for {date}")
        names = names.select("v_scientificname").filter(F.col("v_scientificname").isNotNull()).distinct()
        known = self.answers().select(F.col("scientificName").alias("v_scientificname")).distinct()
        folder = f"{self.root}/{{}}-{date}-{uuid.uuid4().hex[:12]}"
        requests, answers = folder.format("requests"), folder.format("answers")
        write_name_requests(names.join(known, "v_scientificname", "left_anti"), requests)
        listed = self.spark.read.text(requests).select(F.col("value").alias("v_scientificname"))
        given = parser(listed).select(*PARSED_NAME_SCHEMA.fieldNames())
        given.join(listed, given["scientificName"] == listed["v_scientificname"], "left_semi").distinct().write.mode("errorifexists").parquet(answers)
        self.spark.createDataFrame([(date, requests, answers)], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_runs")

        accepted = F.col("type").isin(*ACCEPTED_NAME_TYPES)
        verdicts = self.answers().groupBy(F.col("scientificName").alias("v_scientificname")).agg(F.count(F.lit(1)).alias("answers"), F.bool_or(accepted).alias("wanted"))
        earlier = known.withColumn("_stored", F.lit(True))
        source = F.when(F.col("_stored"), "STORED").when(F.col("answers").isNotNull(), "ANSWERED").otherwise("UNANSWERED")
        return names.join(verdicts, "v_scientificname", "left").join(earlier, "v_scientificname", "left").select(
            F.lit(date).alias("release_date"), "v_scientificname", source.alias("source"),
            F.coalesce("answers", F.lit(0)).alias("answers"), F.coalesce("wanted", F.lit(False)).alias("wanted"),
        )


def answers_from(parsed: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A parser for ``AnswerStore.run`` that looks names up in a table of answers."""
    return lambda names: parsed.join(names, parsed["scientificName"] == names["v_scientificname"], "left_semi")


def release_date_of(occurrences: DataFrame) -> str:
    """The UTC day (YYYYMMDD) of a table's latest interpretation, a natural release label."""
    row = occurrences.agg(F.date_format(utc_day(F.max("lastinterpreted")), "yyyyMMdd").alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("the table has no interpretation time to date the release by")
    return row["d"]


def snapshot_occurrence_release(spark: SparkSession, occurrences: DataFrame, root: str, date: str) -> DataFrame:
    """Copy every occurrence row to a dated release table under ``root`` and read it back.

    The copy fails, leaving an existing one unchanged, when the date is taken.
    """
    path = copy_release(occurrences.select(*OCCURRENCE_SCHEMA.fieldNames()), root, date)
    return spark.read.schema(OCCURRENCE_SCHEMA).parquet(path)
