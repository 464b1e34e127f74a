"""Exports: the parser request list and the wanted-name reports, with read-back checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxogap.operators.ordering import ranking_order
from taxogap.plans import candidates as cand
from taxogap.schemas import LEADERBOARD_SCHEMA, WANTED_SCHEMA
from taxogap.settings import ensure_checkpoint_dir
from taxogap.sources.readers import read_report
from taxogap.sources.text import read_options
from taxogap.sources.writers import (
    write_name_requests,
    write_report_csv,
    write_report_parts,
    write_report_tsv,
)


def report_order(df: DataFrame, measure: str = "occ_count"):
    """Most records first, ties broken on every other column (nulls last)."""
    return ranking_order(measure, [c for c in df.columns if c != measure])


def name_request_list(spark: SparkSession, candidates: DataFrame, path: str):
    """Write the distinct candidate names as a plain request list and read it back.

    Names holding a line break cannot be one request line; they are listed
    as JSON lines (which escape the breaks) in ``<path>_rejected``. Returns
    ``(names, rejected)``: the names read back from the request file, and the
    rejected names.
    """
    _, rejected = write_name_requests(candidates, path)
    rejected.write.mode("overwrite").json(f"{path.rstrip('/')}_rejected")
    names = spark.read.text(path).select(F.col("value").alias("v_scientificname"))
    return names, rejected


@dataclass
class ExportResult:
    report: DataFrame
    requests: DataFrame
    rejected: DataFrame
    report_path: str
    requests_path: str


def wanted_names_export(
    spark: SparkSession,
    occurrences: DataFrame,
    vocabulary: DataFrame,
    parsed: DataFrame,
    root: str,
) -> ExportResult:
    """Screen occurrences, write the request list, attach verdicts and publish the report.

    The candidates are checkpointed to the shared folder, so the occurrence
    table is scanned once for both outputs and a lost executor recomputes
    nothing upstream of them. The report is one headed tab-separated file in
    leaderboard order under ``<root>/report``; the request list is
    ``<root>/requests``. Both are replaced on rerun.
    """
    ensure_checkpoint_dir(spark)
    candidates = cand.candidate_names(occurrences, vocabulary).checkpoint(eager=True)
    requests_path = f"{root.rstrip('/')}/requests"
    report_path = f"{root.rstrip('/')}/report"
    requests, rejected = name_request_list(spark, candidates, requests_path)
    wanted = cand.wanted_names(candidates, parsed)
    write_report_tsv(wanted, report_path, report_order(wanted))
    report = read_report(spark, report_path, WANTED_SCHEMA)
    return ExportResult(report, requests, rejected, report_path, requests_path)


def wanted_report_parts(spark: SparkSession, wanted: DataFrame, path: str) -> DataFrame:
    """Write the wanted names as headerless tab-separated parts and read them back."""
    write_report_parts(wanted, path)
    return spark.read.options(**read_options("\t", False)).schema(WANTED_SCHEMA).csv(path)


def top_wanted_csv(spark: SparkSession, wanted: DataFrame, path: str, n: int = 10) -> DataFrame:
    """Publish the top-``n`` leaderboard as one headed CSV file and read it back in order."""
    board = cand.top_wanted_names(wanted, n)
    write_report_csv(board, path, report_order(board))
    return read_report(spark, path, LEADERBOARD_SCHEMA, sep=",")
