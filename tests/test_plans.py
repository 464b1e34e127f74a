"""Physical plans: pushed filters, one occurrence scan, broadcast lookups, no Python in the hot path."""

import contextlib
import io
import re

from taxogap import jobs
from tests.conftest import scale_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def occurrence_scans(text: str) -> int:
    return len(re.findall(r"Location: InMemoryFileIndex[^\n]*/occurrence\.parquet", text))


def test_candidate_plan(spark):
    text = plan_text(jobs.candidate_names(spark, scale_dir("sf0.01")))
    assert occurrence_scans(text) == 1
    assert "BroadcastHashJoin" in text
    assert "In(kingdom, [Animalia,Fungi,Plantae])" in text
    assert "Not(In(basisofrecord, [FOSSIL_SPECIMEN,MATERIAL_SAMPLE]))" in text
    assert "PythonUDF" not in text and "EvalPython" not in text
    # Two small shuffles: counts per group, dataset and publisher, then per group.
    assert len(re.findall(r"Arguments: hashpartitioning\(", text)) == 2
    assert "Expand" not in text


def test_inline_typed_wanted_names_stay_in_the_jvm(spark):
    text = plan_text(jobs.wanted_names_inline_types(spark, scale_dir("sf0.01")))
    assert occurrence_scans(text) == 1
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.kingdom_gap_summary(spark, scale_dir("sf0.01")))
    read_schema = re.search(r"ReadSchema: struct<([^>]*(?:<[^>]*>)?[^>]*)>", text).group(1)
    names = {part.split(":")[0] for part in re.split(r",(?![^<]*>)", read_schema)}
    assert names == {"kingdom", "issue", "v_scientificname"}


def test_status_changes_need_no_join(spark):
    text = plan_text(jobs.name_status_changes(spark, scale_dir("sf0.01")))
    assert "Join" not in text
    assert len(re.findall(r"Arguments: hashpartitioning\(", text)) == 1


def test_top_k_is_bounded(spark):
    text = plan_text(jobs.approx_top_unmatched_names(spark, scale_dir("sf0.01")))
    assert "TakeOrderedAndProject" in text
