"""Alerts for new candidate names: each name is reported once, when arriving records make it a candidate."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from taxogap.criteria import DEFAULT_SCREEN, Screen
from taxogap.operators.screens import screen_candidates
from taxogap.schemas import CANDIDATE_KEYS
from taxogap.streaming.jobs import occurrence_stream, start_stream

# The state function runs in Python workers; ship it by value so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERT_SCHEMA = "v_scientificname string, records long"
#: What is kept for a name: whether it was reported, else the records of each of its groups so far.
NAME_STATE = "reported boolean, groups array<long>, counts array<long>"


def new_name_alerts(stream: DataFrame, vocabulary: DataFrame, screen: Screen = DEFAULT_SCREEN) -> DataFrame:
    """Each name once, with the ``records`` of its groups above the threshold at that time.

    The screen is the batch screen. A name's groups are counted in a state of
    its own, which shrinks to a mark once the name is reported. Nothing expires, so
    a record counts however late it arrives.
    """
    threshold = screen.min_records_exclusive

    def follow(key: tuple[str], batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        reported, groups, counts = state.get if state.exists else (False, [], [])
        if reported:
            return
        found = dict(zip(groups, counts))
        for batch in batches:
            for group, records in batch["group"].value_counts().items():
                found[int(group)] = found.get(int(group), 0) + int(records)
        enough = sum(n for n in found.values() if n > threshold)
        state.update((True, [], []) if enough else (False, list(found), list(found.values())))
        if enough:
            yield pd.DataFrame({"v_scientificname": [key[0]], "records": [enough]})

    records = screen_candidates(stream, vocabulary, screen).select("v_scientificname", F.xxhash64(*CANDIDATE_KEYS).alias("group"))
    return records.groupBy("v_scientificname").applyInPandasWithState(follow, ALERT_SCHEMA, NAME_STATE, "append", GroupStateTimeout.NoTimeout)


def start_alert_job(
    spark: SparkSession, source_dir: str, vocabulary: DataFrame, reports: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the alert job, which appends its reports to the folder ``reports``.

    The file sink lists a batch's files only when the batch is complete, so a
    report shows once even if the job stops in the middle and starts again.
    """
    alerts = new_name_alerts(occurrence_stream(spark, source_dir, max_files_per_trigger), vocabulary)
    return start_stream(alerts.writeStream.format("parquet").option("path", reports), checkpoint, "append", available_now, "alerts")


def read_alerts(spark: SparkSession, reports: str) -> DataFrame:
    """All reports so far."""
    try:
        return spark.read.schema(ALERT_SCHEMA).parquet(reports)
    except AnalysisException:  # no batch has ended yet
        return spark.createDataFrame([], ALERT_SCHEMA)
