"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Keeps the state of streaming jobs, which never expires, off the heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that persist intermediate tables, snapshots or streaming state write
    below it, so every executor can reach them. When the setting is unset on
    a local session (as in tests) a private folder is created and registered
    as the checkpoint folder; on a cluster the setting must be given.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="taxogap-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder path below the work root, unique to this run."""
    return f"{work_root(spark)}/taxogap/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(spark)}/taxogap/rdd-checkpoints")


def builder(app: str = "taxogap", master: str | None = None, shuffle_partitions: int | None = None):
    """A session builder with the settings the analyses are tuned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns joins into broadcasts when a side proves small.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
