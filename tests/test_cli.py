"""The command line lists the jobs and runs one."""

from taxogap.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "candidate_names" in out and "stream" not in out
    assert set(available_jobs()) >= {"candidate_names", "wanted_names_export", "spelling_variant_groups"}


def test_writes_a_result(spark, scratch):
    from tests.conftest import scale_dir

    assert main(["kingdom_gap_summary", scale_dir("sf0.001"), "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
