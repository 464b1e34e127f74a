"""Laws of the release jobs: write-once snapshots, idempotent merges, self-comparison."""

import pytest
from pyspark.sql import functions as F

from taxogap import jobs
from taxogap.plans import candidates as cand
from taxogap.plans import history as hist
from taxogap.plans import releases as rel
from taxogap.sources import Tables
from tests.conftest import normalise_rows, scale_dir, spark_rows


def test_snapshot_write_refuses_existing_date(spark, scratch):
    d = scale_dir("sf0.001")
    first = jobs.name_snapshot_write(spark, d, release_date="20260410", root=scratch)
    before = normalise_rows(spark_rows(first))
    with pytest.raises(Exception):
        jobs.name_snapshot_write(spark, d, release_date="20260410", root=scratch)
    again = spark.read.parquet(f"{scratch}/snapshot=20260410")
    assert normalise_rows(spark_rows(again)) == before


def test_snapshot_write_keeps_types(spark, scratch):
    d = scale_dir("sf0.001")
    written = jobs.name_snapshot_write(spark, d, release_date="20260101", root=scratch)
    assert written.dtypes == jobs.name_snapshot(spark, d).dtypes


def test_snapshot_compared_with_itself_shows_no_improvement(spark):
    t = Tables(spark, scale_dir("odd"))
    snap = rel.name_snapshot(t.occurrence(), t.rank_vocabulary())
    assert rel.improved_names(snap, snap).count() == 0
    marks = rel.still_unmatched_marks(snap, snap)
    assert marks.count() == snap.count()
    assert marks.filter(~F.col("in_new")).count() == 0


def test_flagged_status_rows_equal_snapshot(spark):
    t = Tables(spark, scale_dir("odd"))
    status = rel.current_name_status(t.occurrence(), t.rank_vocabulary())
    flagged = status.filter(F.col("is_hrank_new")).drop("is_hrank_new")
    snap = rel.name_snapshot(t.occurrence(), t.rank_vocabulary())
    assert normalise_rows(spark_rows(flagged)) == normalise_rows(spark_rows(snap))


def test_history_merge_is_idempotent(spark, scratch):
    t = Tables(spark, scale_dir("sf0.01"))
    vocab = t.rank_vocabulary()
    history = hist.NameHistory(spark, scratch).create()
    history.merge("previous", cand.candidate_names(t.occurrence_previous(), vocab))
    once = normalise_rows(spark_rows(history.merge("current", cand.candidate_names(t.occurrence(), vocab))))
    twice = normalise_rows(spark_rows(history.merge("current", cand.candidate_names(t.occurrence(), vocab))))
    assert once == twice
    assert len(once) > 0


def test_release_comparison_fails_on_existing_snapshot(spark, scratch):
    d = scale_dir("sf0.001")
    jobs.release_comparison(spark, d, "20250901", "20260301", root=scratch).collect()
    with pytest.raises(Exception):
        jobs.release_comparison(spark, d, "20250901", "20260302", root=scratch)


def test_occurrence_release_copy_refuses_existing_date(spark, scratch):
    d = scale_dir("sf0.001")
    copy = jobs.snapshot_occurrence_release(spark, d, "20260410", root=scratch)
    assert copy.count() == Tables(spark, d).occurrence().count()
    with pytest.raises(Exception):
        jobs.snapshot_occurrence_release(spark, d, "20260410", root=scratch)


def test_dated_copy_reads_back_as_occurrences(spark, scratch):
    from taxogap.sources import read_occurrences

    d = scale_dir("sf0.001")
    jobs.snapshot_occurrence_release(spark, d, "20260301", root=scratch)
    copy = read_occurrences(spark, f"{scratch}/occurrence", snapshot="20260301")
    source = Tables(spark, d).occurrence()
    assert copy.exceptAll(source).count() == 0 and source.exceptAll(copy).count() == 0


def test_catalog_table_source(spark):
    from taxogap.sources import read_occurrences

    Tables(spark, scale_dir("sf0.001")).occurrence().createOrReplaceTempView("occurrence_view")
    assert read_occurrences(spark, "occurrence_view").count() == Tables(spark, scale_dir("sf0.001")).occurrence().count()


def test_all_snapshots_prune_by_date(spark, scratch):
    from pyspark.sql import functions as F

    from taxogap.sources import read_name_snapshots

    d = scale_dir("sf0.001")
    jobs.name_snapshot_write(spark, d, release_date="20260101", root=scratch)
    jobs.name_snapshot_write(spark, d, release_date="20260201", root=scratch)
    both = read_name_snapshots(spark, scratch)
    one = both.filter(F.col("snapshot") == "20260201")
    assert one.count() * 2 == both.count()
    assert "PartitionFilters: [isnotnull(snapshot" in one._jdf.queryExecution().executedPlan().toString()
