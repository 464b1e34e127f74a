"""Round trips of the report writers keep every value; the leaderboard keeps its order."""

import os

from pyspark.sql import functions as F

from taxogap import jobs
from taxogap.plans import exports
from taxogap.schemas import LEADERBOARD_SCHEMA, WANTED_SCHEMA
from taxogap.sources.readers import read_report
from taxogap.sources.writers import write_name_requests, write_report_tsv
from tests.conftest import normalise_rows, scale_dir, spark_rows

# Awkward values made up for the test: separators, quotes, spaces, accents, empties and nulls.
AWKWARD = ["Abies alba, 1768", 'Abies "alba"', "tab\there", " lead", "trail ", "Espèce", "", None, "two\nlines", "x\\ssp"]


def _wanted_rows(spark):
    row = {f.name: None for f in WANTED_SCHEMA.fields}
    rows = []
    for i, v in enumerate(AWKWARD):
        r = dict(row)
        r.update(kingdom=v, v_scientificname=v, datasetkeys=v, occ_count=i, familykey=i, parsed=(i % 2 == 0))
        rows.append(r)
    return spark.createDataFrame(rows, WANTED_SCHEMA)


def test_tsv_report_round_trip_keeps_values(spark, scratch):
    df = _wanted_rows(spark)
    write_report_tsv(df, f"{scratch}/r", exports.report_order(df))
    back = read_report(spark, f"{scratch}/r", WANTED_SCHEMA)
    assert normalise_rows(spark_rows(back)) == normalise_rows(spark_rows(df))
    files = [f for f in os.listdir(f"{scratch}/r") if f.startswith("part-")]
    assert len(files) == 1


def test_parts_round_trip_keeps_values(spark, scratch):
    df = _wanted_rows(spark)
    back = exports.wanted_report_parts(spark, df, f"{scratch}/parts")
    assert normalise_rows(spark_rows(back)) == normalise_rows(spark_rows(df))


def test_request_list_is_plain_lines(spark, scratch):
    names = spark.createDataFrame([(v,) for v in AWKWARD + ["Abies alba, 1768"]], "v_scientificname string")
    written, rejected = write_name_requests(names, f"{scratch}/req")
    part = [f for f in os.listdir(f"{scratch}/req") if f.startswith("part-")][0]
    lines = open(f"{scratch}/req/{part}", encoding="utf-8").read().split("\n")
    expected = sorted({v for v in AWKWARD if v is not None and "\n" not in v})
    assert lines[:-1] == expected and lines[-1] == ""
    assert [r[0] for r in rejected.collect()] == ["two\nlines"]


def test_top_wanted_csv_keeps_order(spark):
    d = scale_dir("sf0.01")
    board = jobs.top_wanted_names(spark, d).collect()
    back = jobs.top_wanted_csv(spark, d).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in board]
    assert len(back) == 10


def test_top_wanted_names_order(spark):
    rows = jobs.top_wanted_names(spark, scale_dir("sf0.01")).collect()
    counts = [r["occ_count"] for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_export_rerun_gives_identical_files(spark, scratch):
    d = scale_dir("sf0.001")
    jobs.wanted_names_export(spark, d, root=scratch)

    def contents():
        out = {}
        for sub in ("report", "requests"):
            for f in sorted(os.listdir(f"{scratch}/{sub}")):
                if f.startswith("part-"):
                    out[sub] = open(f"{scratch}/{sub}/{f}", "rb").read()
        return out

    first = contents()
    jobs.wanted_names_export(spark, d, root=scratch)
    assert contents() == first
    assert first["report"].startswith(b"kingdom\tphylum\t")


def test_export_fails_on_missing_column(spark, scratch):
    import pytest

    from taxogap.sources import MissingColumnsError, Tables

    src = Tables(spark, scale_dir("sf0.001")).occurrence().drop("issue")
    src.write.parquet(f"{scratch}/occurrence.parquet")
    with pytest.raises(MissingColumnsError):
        Tables(spark, scratch).occurrence()


def test_leaderboard_schema(spark):
    df = jobs.top_wanted_csv(spark, scale_dir("sf0.001"))
    assert df.dtypes == [(f.name, f.dataType.simpleString()) for f in LEADERBOARD_SCHEMA.fields]
    assert df.filter(F.col("occ_count") <= 10).count() == 0


def test_request_list_reports_rejected_names(spark, scratch):
    # Candidate names made up for the test; one holds a line break.
    names = spark.createDataFrame([("Abies alba",), ("Abies\nalba",), ("Picea abies",)], "v_scientificname string")
    written, rejected = exports.name_request_list(spark, names, f"{scratch}/req")
    assert sorted(r[0] for r in written.collect()) == ["Abies alba", "Picea abies"]
    listed = spark.read.json(f"{scratch}/req_rejected").collect()
    assert [r["v_scientificname"] for r in listed] == ["Abies\nalba"]
