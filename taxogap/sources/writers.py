"""Writers for request lists, reports, snapshots and release copies.

Single-file outputs are folders holding exactly one part file, written by one
task after the upstream work ran in parallel. ``write_report_parts`` is the
parallel alternative for large reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxogap.settings import ensure_checkpoint_dir
from taxogap.sources.text import write_options


def write_name_requests(names: DataFrame, path: str, name_col: str = "v_scientificname"):
    """Write distinct non-null names as plain UTF-8 text, one per line, replacing ``path``.

    No header, quoting or escaping, and values are not trimmed or normalised;
    names are sorted so a rerun writes identical content.
    A name holding a line break (CR or LF) cannot be one line, so it is left
    out and returned apart. The distinct names are checkpointed, so what they come
    from is read once. Returns ``(written, rejected)`` one-column frames.
    """
    ensure_checkpoint_dir(names.sparkSession)
    distinct = names.select(F.col(name_col).alias(name_col)).filter(F.col(name_col).isNotNull()).distinct().checkpoint()
    has_break = F.col(name_col).rlike("[\r\n]")
    written = distinct.filter(~has_break)
    rejected = distinct.filter(has_break)
    written.repartition(1).sortWithinPartitions(name_col).write.mode("overwrite").text(path)
    return written, rejected


def _single_file(df: DataFrame, order) -> DataFrame:
    one = df.repartition(1)
    return one.sortWithinPartitions(*order) if order else one


def write_report_tsv(df: DataFrame, path: str, order=None, header: bool = True) -> None:
    """Write ``df`` as one headed tab-separated UTF-8 file in ``order``, replacing ``path``."""
    _single_file(df, order).write.mode("overwrite").options(**write_options("\t", header)).csv(path)


def write_report_csv(df: DataFrame, path: str, order=None) -> None:
    """Write ``df`` as one headed comma-separated UTF-8 file in ``order``, replacing ``path``."""
    _single_file(df, order).write.mode("overwrite").options(**write_options(",", True)).csv(path)


def write_report_parts(df: DataFrame, path: str, header: bool = False) -> None:
    """Write ``df`` as parallel tab-separated parts (no header by default), replacing ``path``."""
    df.write.mode("overwrite").options(**write_options("\t", header)).csv(path)


def snapshot_path(root: str, date: str) -> str:
    if not (len(date) == 8 and date.isdigit()):
        raise ValueError(f"release date must be YYYYMMDD, got {date!r}")
    return f"{root.rstrip('/')}/snapshot={date}"


def write_name_snapshot(df: DataFrame, root: str, date: str) -> str:
    """Write a dated Parquet snapshot under ``root``; fail, changing nothing, if it exists."""
    path = snapshot_path(root, date)
    df.write.mode("errorifexists").parquet(path)
    return path


def copy_release(df: DataFrame, root: str, date: str, name: str = "occurrence") -> str:
    """Copy every row to ``<root>/<name>_<date>``; fail, changing nothing, if it exists.

    Parquet keeps column names, types, microsecond timestamps, array element
    order and null elements, so the copy reads back equal to the source.
    """
    if not (len(date) == 8 and date.isdigit()):
        raise ValueError(f"release date must be YYYYMMDD, got {date!r}")
    path = f"{root.rstrip('/')}/{name}_{date}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_record_buckets(df: DataFrame, table: str, buckets: int = 2000) -> None:
    """Store records as a new catalog table dealt out and sorted by ``recordkey``.

    Two releases stored with the same number of ``buckets`` are compared record
    by record without moving either. Fails, changing nothing, if the table exists.
    """
    df.repartition(buckets, "recordkey").write.bucketBy(buckets, "recordkey").sortBy("recordkey").mode("errorifexists").saveAsTable(table)
