"""Streaming candidate counts, wanted names and daily higher-rank rates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from taxogap.criteria import DEFAULT_SCREEN, HIGHER_RANK_FLAG, Screen
from taxogap.functions import has_flag, utc_day
from taxogap.operators.aggregates import summarize_names
from taxogap.operators.filters import keep_frequent
from taxogap.operators.screens import screen_candidates
from taxogap.operators.joins import attach_parsed_names
from taxogap.plans.candidates import EXACT_MEASURES, accepted_answers, candidate_columns
from taxogap.schemas import CANDIDATE_OUTPUT_KEYS, CANDIDATE_SCHEMA, OCCURRENCE_SCHEMA, WANTED_SCHEMA
from taxogap.streaming.tables import CommittedTable


#: Bytes of arriving files that one micro-batch takes.
BATCH_BYTES = 4 << 30


def occurrence_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Occurrence files arriving in ``source_dir``, read with the declared schema.

    Micro-batches hold up to ``BATCH_BYTES`` of files, or a fixed number of files if one is given.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(OCCURRENCE_SCHEMA).option(*limit).parquet(source_dir)


def candidate_stream(stream: DataFrame, vocabulary: DataFrame, screen: Screen = DEFAULT_SCREEN) -> DataFrame:
    """Running per-group candidate measures over a stream of occurrence records.

    The screen is the batch screen (the vocabulary is a static broadcast
    side). Groups are keyed by the full classification and never expire: no
    watermark is set, so a record arriving however late still counts.
    """
    return summarize_names(screen_candidates(stream, vocabulary, screen), two_level=False)


class CandidateSink:
    """``foreachBatch`` sink: publishes the groups a batch updated, committed atomically."""

    def __init__(self, table: CommittedTable, screen: Screen = DEFAULT_SCREEN):
        self.table, self.screen = table, screen

    def rows(self, updated: DataFrame) -> DataFrame:
        return candidate_columns(self.frequent(updated), EXACT_MEASURES)

    def frequent(self, updated: DataFrame) -> DataFrame:
        """Groups above the threshold; counts only grow, so none has to be taken back."""
        return keep_frequent(updated, self.screen.min_records_exclusive)

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        self.table.write_batch(self.rows(updated), batch_id)


class WantedSink(CandidateSink):
    """Publishes the updated groups joined with the static accepted parser answers."""

    def __init__(self, table: CommittedTable, answers: DataFrame):
        super().__init__(table)
        self.answers = answers

    def rows(self, updated: DataFrame) -> DataFrame:
        return attach_parsed_names(super().rows(updated), self.answers)


def start_stream(writer: DataStreamWriter, checkpoint: str, mode: str, available_now: bool, name: str) -> StreamingQuery:
    """Start a writer that takes what has arrived and ends, or goes on until it is stopped."""
    writer = writer.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # A unique name per run, so several jobs can be active in one session.
    return writer.queryName(f"{name}-{uuid.uuid4().hex[:8]}").start()


def start_candidate_job(
    spark: SparkSession,
    source_dir: str,
    vocabulary: DataFrame,
    result_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    sink: CandidateSink | None = None,
) -> StreamingQuery:
    """Start the streaming candidate-name job.

    Update mode emits only the groups a batch changed; each is written with
    its new totals, so the published table costs work in proportion to the
    changes, not to the whole result. Stopping and starting again with the
    same ``checkpoint`` resumes exactly where the last committed batch ended.
    """
    stream = occurrence_stream(spark, source_dir, max_files_per_trigger)
    sink = sink or CandidateSink(CommittedTable(spark, result_root, CANDIDATE_OUTPUT_KEYS))
    return start_stream(candidate_stream(stream, vocabulary).writeStream.foreachBatch(sink), checkpoint, "update", available_now, "candidates")


def start_wanted_job(
    spark: SparkSession,
    source_dir: str,
    vocabulary: DataFrame,
    parsed: DataFrame,
    result_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming wanted-name job; parser answers come from a static table."""
    stream = occurrence_stream(spark, source_dir, max_files_per_trigger)
    sink = WantedSink(CommittedTable(spark, result_root, CANDIDATE_OUTPUT_KEYS), accepted_answers(parsed))
    return start_stream(candidate_stream(stream, vocabulary).writeStream.foreachBatch(sink), checkpoint, "update", available_now, "wanted")


def read_stream_candidates(spark: SparkSession, result_root: str, screen: Screen = DEFAULT_SCREEN) -> DataFrame:
    """The current candidate names: each group's latest totals, above the threshold."""
    latest = CommittedTable(spark, result_root).read_latest_per_key(CANDIDATE_OUTPUT_KEYS)
    if latest is None:
        return spark.createDataFrame([], CANDIDATE_SCHEMA)
    return latest.filter(F.col("occ_count") > screen.min_records_exclusive)


def read_stream_wanted(spark: SparkSession, result_root: str, screen: Screen = DEFAULT_SCREEN) -> DataFrame:
    """The current wanted names: each group's rows from the last batch that updated it."""
    latest = CommittedTable(spark, result_root).read_latest_per_key(CANDIDATE_OUTPUT_KEYS)
    if latest is None:
        return spark.createDataFrame([], WANTED_SCHEMA)
    return latest.filter(F.col("occ_count") > screen.min_records_exclusive)


def flagged_daily_stream(stream: DataFrame, flag: str = HIGHER_RANK_FLAG) -> DataFrame:
    """Per UTC day of interpretation and kingdom: records and higher-rank matches.

    The state is one row per day and kingdom; late records update their own
    day however late they arrive.
    """
    return stream.groupBy(utc_day("lastinterpreted").alias("day"), "kingdom").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(has_flag(flag)).alias("flagged")
    )


def start_flagged_daily_job(
    spark: SparkSession,
    source_dir: str,
    result_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    stream = occurrence_stream(spark, source_dir, max_files_per_trigger)
    table = CommittedTable(spark, result_root, ["day", "kingdom"])
    writer = flagged_daily_stream(stream).writeStream.foreachBatch(lambda df, i: table.write_batch(df, i))
    return start_stream(writer, checkpoint, "update", available_now, "daily")


def read_flagged_daily(spark: SparkSession, result_root: str) -> DataFrame:
    latest = CommittedTable(spark, result_root).read_latest_per_key(["day", "kingdom"])
    if latest is None:
        return spark.createDataFrame([], "day date, kingdom string, records long, flagged long")
    return latest.select("day", "kingdom", "records", "flagged")
