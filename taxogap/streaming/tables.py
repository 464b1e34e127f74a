"""A result table written one micro-batch at a time, with atomic per-batch commits."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "_batch_id"
COMMIT_SCHEMA = "batch_id long, path string, kind string"


class CommittedTable:
    """Keyed rows under ``root``, updated batch by batch and visible only once committed.

    ``write_batch`` puts a batch's rows (the new values of the keys it
    changed) in a new folder and then appends one commit record (batch id,
    folder) to ``<root>/_commits``. Readers use only folders named there, so a
    batch interrupted before its commit never shows. Streaming replays an
    interrupted batch with the same id and the same rows; a batch already
    committed is skipped, so every batch counts once. Nothing is deleted or
    overwritten.

    Every ``compact_every`` batches the latest rows of every key are written
    as a new base and noted in ``<root>/_bases``. Commit records are
    partitioned by epoch (``batch_id // compact_every``), so a reader reads
    the base log, then only the commit records of the epochs since the
    latest base, and at most ``compact_every`` batch folders besides the
    base, however long the stream has run.
    """

    def __init__(self, spark: SparkSession, root: str, keys=None, compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commit_path = f"{self.root}/_commits"
        self.base_path = f"{self.root}/_bases"
        self.keys = list(keys) if keys else None
        self.compact_every = max(1, compact_every)
        self._known: set[int] = set()
        self._known_epochs: set[int] = set()

    def _epoch(self, batch_id: int) -> int:
        return batch_id // self.compact_every

    def _read_log(self, path: str, partitioned: bool) -> DataFrame:
        schema = COMMIT_SCHEMA + (", epoch int" if partitioned else "")
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def commits(self, from_epoch: int | None = None) -> DataFrame:
        """Commit records, optionally only those of ``from_epoch`` onwards (partition-pruned)."""
        log = self._read_log(self.commit_path, partitioned=True)
        if from_epoch is not None:
            log = log.filter(F.col("epoch") >= from_epoch)
        return log.drop("epoch")

    def latest_base(self) -> tuple[int, str] | None:
        """(batch id, folder) of the newest base, from the small base log."""
        rows = (
            self._read_log(self.base_path, partitioned=False)
            .orderBy(F.col("batch_id").desc(), F.col("path").asc())
            .limit(1)
            .collect()
        )
        return (rows[0]["batch_id"], rows[0]["path"]) if rows else None

    def committed_paths(self) -> list[tuple[int, str]]:
        """(batch id, folder) to read: the latest base, then every later batch, in order.

        Only commit records reach the driver: those of the epochs since the
        latest base, at most ``compact_every`` of them plus replays.
        """
        base = self.latest_base()
        if base is None:
            log = self.commits()
            paths = []
        else:
            log = self.commits(self._epoch(base[0])).filter(F.col("batch_id") > base[0])
            paths = [base]
        rows = log.filter(F.col("kind") == "batch").groupBy("batch_id").agg(F.min("path").alias("path")).collect()
        return paths + sorted((r["batch_id"], r["path"]) for r in rows)

    def is_committed(self, batch_id: int) -> bool:
        """Whether ``batch_id`` has a commit record.

        The records of the batch's epoch are read once per table object and
        then kept up to date by ``commit``, so a running stream does not
        re-read the log every batch.
        """
        epoch = self._epoch(batch_id)
        if epoch not in self._known_epochs:
            log = self.commits(epoch).filter(F.col("kind") == "batch").select("batch_id").distinct()
            self._known |= {r["batch_id"] for r in log.collect()}
            self._known_epochs.add(epoch)
        return batch_id in self._known

    def write_data(self, df: DataFrame, batch_id: int, kind: str = "batch") -> str:
        folder = f"{self.root}/{kind}/{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(folder)
        return folder

    def commit(self, batch_id: int, folder: str, kind: str = "batch") -> None:
        record = self.spark.createDataFrame([(batch_id, folder, kind)], COMMIT_SCHEMA)
        if kind == "base":
            record.coalesce(1).write.mode("append").parquet(self.base_path)
            return
        epoch_path = f"{self.commit_path}/epoch={self._epoch(batch_id)}"
        record.coalesce(1).write.mode("append").parquet(epoch_path)
        self._known.add(batch_id)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        if self.is_committed(batch_id):
            return
        self.commit(batch_id, self.write_data(df, batch_id))
        if self.keys and self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, batch_id: int) -> None:
        """Write every key's latest rows as of ``batch_id`` as a new base."""
        latest = self.read_latest_per_key(self.keys)
        if latest is not None:
            self.commit(batch_id, self.write_data(latest, batch_id, kind="base"), kind="base")

    def read_all(self) -> DataFrame | None:
        """The committed rows to consider, with ``_batch_id``; None before the first commit."""
        paths = [p for _, p in self.committed_paths()]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def read_latest_per_key(self, keys=None) -> DataFrame | None:
        """For every key (null equal to null), the rows of the last batch that updated it."""
        keys = list(keys or self.keys)
        rows = self.read_all()
        if rows is None:
            return None
        latest = F.max(BATCH_COL).over(Window.partitionBy(*keys))
        return rows.withColumn("_latest", latest).filter(F.col(BATCH_COL) == F.col("_latest")).drop(
            "_latest", BATCH_COL
        )
