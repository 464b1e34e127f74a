"""Streaming jobs end equal to the batch jobs, across restarts and an interrupted batch."""

import os
import shutil

from pyspark.sql import functions as F

from taxogap.plans import candidates as cand
from taxogap.sources import Tables
from taxogap.streaming import (
    read_alerts,
    read_flagged_daily,
    read_stream_candidates,
    read_stream_wanted,
    start_alert_job,
    start_candidate_job,
    start_flagged_daily_job,
    start_wanted_job,
)
from taxogap.streaming.jobs import CandidateSink
from taxogap.streaming.tables import CommittedTable
from taxogap.schemas import CANDIDATE_OUTPUT_KEYS
from tests.conftest import normalise_rows, scale_dir, spark_rows


def _arrivals(spark, scratch, slices=4):
    occ = Tables(spark, scale_dir("sf0.001")).occurrence()
    occ.withColumn("_a", F.monotonically_increasing_id()).repartitionByRange(slices, "_a").drop("_a").write.parquet(
        f"{scratch}/stage"
    )
    return sorted(os.path.join(scratch, "stage", f) for f in os.listdir(f"{scratch}/stage") if f.startswith("part-"))


def _feed(files, source, start, stop):
    os.makedirs(source, exist_ok=True)
    for i in range(start, stop):
        target = os.path.join(source, f"a{i:03d}.parquet")
        shutil.copyfile(files[i], target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


class _FailFirst(CandidateSink):
    def __init__(self, table):
        super().__init__(table)
        self.failed = False

    def __call__(self, updated, batch_id):
        if not self.failed:
            self.failed = True
            self.table.write_data(self.rows(updated), batch_id)
            raise RuntimeError("interrupted for the test")
        super().__call__(updated, batch_id)


def test_candidate_stream_survives_restarts(spark, scratch):
    files = _arrivals(spark, scratch)
    vocab = Tables(spark, scale_dir("sf0.001")).rank_vocabulary()
    source, result, ckpt = f"{scratch}/src", f"{scratch}/result", f"{scratch}/ckpt"
    # Compact after every second batch so the reader also exercises bases.
    table = CommittedTable(spark, result, CANDIDATE_OUTPUT_KEYS, compact_every=2)
    _feed(files, source, 0, 2)
    start_candidate_job(spark, source, vocab, result, ckpt, max_files_per_trigger=1, sink=CandidateSink(table)).awaitTermination()
    _feed(files, source, 2, 4)
    q = start_candidate_job(spark, source, vocab, result, ckpt, max_files_per_trigger=1, sink=_FailFirst(table))
    try:
        q.awaitTermination()
        raise AssertionError("the sink should have failed")
    except Exception as e:
        assert "interrupted" in str(e)
    start_candidate_job(spark, source, vocab, result, ckpt, max_files_per_trigger=1, sink=CandidateSink(table)).awaitTermination()
    got = read_stream_candidates(spark, result)
    occ = Tables(spark, scale_dir("sf0.001")).occurrence()
    want = cand.candidate_names(occ, vocab)
    assert normalise_rows(spark_rows(got)) == normalise_rows(spark_rows(want))
    assert table.latest_base() is not None
    read_set = table.committed_paths()
    assert "/base/" in read_set[0][1] and all("/batch/" in p for _, p in read_set[1:])


def test_wanted_stream_equals_the_batch_job(spark, scratch):
    files = _arrivals(spark, scratch)
    tables = Tables(spark, scale_dir("sf0.001"))
    source, result, ckpt = f"{scratch}/src", f"{scratch}/result", f"{scratch}/ckpt"
    _feed(files, source, 0, 4)
    start_wanted_job(spark, source, tables.rank_vocabulary(), tables.parsed_name(), result, ckpt, max_files_per_trigger=2).awaitTermination()
    want = cand.wanted_names(cand.candidate_names(tables.occurrence(), tables.rank_vocabulary()), tables.parsed_name())
    assert normalise_rows(spark_rows(read_stream_wanted(spark, result))) == normalise_rows(spark_rows(want))
    published = CommittedTable(spark, result).read_all()
    assert published is None or published.filter("occ_count <= 10").isEmpty()


def test_flagged_daily_stream(spark, scratch):
    files = _arrivals(spark, scratch)
    source, result, ckpt = f"{scratch}/src", f"{scratch}/result", f"{scratch}/ckpt"
    _feed(files, source, 0, 4)
    start_flagged_daily_job(spark, source, result, ckpt).awaitTermination()
    got = read_flagged_daily(spark, result)
    occ = Tables(spark, scale_dir("sf0.001")).occurrence()
    want = occ.groupBy(F.to_date("lastinterpreted").alias("day"), "kingdom").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.array_contains("issue", "TAXON_MATCH_HIGHERRANK")).alias("flagged"),
    )
    assert normalise_rows(spark_rows(got)) == normalise_rows(spark_rows(want))


def test_committed_table_reads_only_recent_epochs(spark, scratch):
    # Batches of made-up keyed rows written straight to the table.
    table = CommittedTable(spark, f"{scratch}/t", ["k"], compact_every=3)
    for batch in range(8):
        rows = spark.createDataFrame([(batch % 2, batch)], "k int, v int")
        table.write_batch(rows, batch)
    table.write_batch(spark.createDataFrame([(0, 99)], "k int, v int"), 7)  # a replay is skipped
    paths = table.committed_paths()
    assert paths[0][0] == 5 and "/base/" in paths[0][1]
    assert [b for b, _ in paths[1:]] == [6, 7]
    got = sorted(tuple(r) for r in table.read_latest_per_key().collect())
    assert got == [(0, 6), (1, 7)]
    fresh = CommittedTable(spark, f"{scratch}/t", ["k"], compact_every=3)
    assert fresh.is_committed(7) and not fresh.is_committed(8)


def test_each_new_candidate_is_reported_once(spark, scratch):
    files = _arrivals(spark, scratch)
    tables = Tables(spark, scale_dir("sf0.001"))
    source, reports, ckpt = f"{scratch}/src", f"{scratch}/reports", f"{scratch}/ckpt"
    assert read_alerts(spark, reports).isEmpty()
    earlier = []
    for start, stop in ((0, 2), (2, 4), (4, 4)):  # the job starts anew each time, the last time for nothing
        _feed(files, source, start, stop)
        start_alert_job(spark, source, tables.rank_vocabulary(), reports, ckpt, max_files_per_trigger=1).awaitTermination()
        found = sorted(map(tuple, read_alerts(spark, reports).collect()))
        assert set(earlier) <= set(found)
        earlier = found
    final = cand.count_candidates(tables.occurrence(), tables.rank_vocabulary()).groupBy("v_scientificname").agg(F.sum("occ_count"))
    final = dict(map(tuple, final.collect()))
    assert final and sorted(name for name, _ in found) == sorted(final)
    assert all(11 <= records <= final[name] for name, records in found)
