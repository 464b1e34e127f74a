"""Small hand-made tables with the expected rows written out. All names, keys and dates are made up for the tests."""

import datetime
import random
import unicodedata

import pandas as pd
import pytest

from taxogap.operators.components import linked_components
from taxogap.plans import candidates as cand
from taxogap.plans import diagnostics, estimates, parsing
from taxogap.plans import history as hist
from taxogap.plans import releases as rel
from taxogap.plans import variants
from taxogap.plans.exports import name_request_list, wanted_report_parts
from taxogap.schemas import CANDIDATE_SCHEMA, OCCURRENCE_SCHEMA, PARSED_NAME_SCHEMA, WANTED_SCHEMA
from taxogap.sources.readers import validate_rank_vocabulary

RECORD = {
    "recordkey": 1, "datasetkey": "d1", "publishingorgkey": "p1", "basisofrecord": "HUMAN_OBSERVATION", "kingdom": "Animalia",
    "class": "Aves", "classkey": 7, "family": "Larida", "familykey": 70, "scientificname": "Larida", "taxonrank": "FAMILY",
    "v_scientificname": "Larus fictus", "v_taxonrank": "species", "issue": ["TAXON_MATCH_HIGHERRANK"],
}


def occurrences(spark, *changes, times=1):
    rows = [tuple((RECORD | change).get(f.name) for f in OCCURRENCE_SCHEMA.fields) for change in changes for _ in range(times)]
    return spark.createDataFrame(rows, OCCURRENCE_SCHEMA)


def vocabulary(spark):
    return spark.createDataFrame([("species", "SPECIES"), ("genus", "GENUS"), ("junk", None)], "Value string, Concept string")


def answers(spark, *rows):
    names = [f.name for f in PARSED_NAME_SCHEMA.fields]
    return spark.createDataFrame([tuple(dict(zip(("scientificName", "type"), r)).get(n) for n in names) for r in rows], PARSED_NAME_SCHEMA)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_every_bad_vocabulary_value_is_named(spark):
    bad = spark.createDataFrame([(f"rank{i:02d}", "SPECIES") for i in range(60) for _ in range(2)], "Value string, Concept string")
    with pytest.raises(ValueError) as error:
        validate_rank_vocabulary(bad)
    assert all(f"rank{i:02d}" in str(error.value) for i in range(60))


def test_history_keeps_the_latest_state_when_an_old_release_comes_again(spark, scratch):
    def names(*pairs):
        return spark.createDataFrame(list(pairs), "v_scientificname string, occ_count long")

    history = hist.NameHistory(spark, scratch).create()
    history.merge("previous", names(("Aaaa bbbb", 20), ("Cccc dddd", 30)))
    after = rows_of(history.merge("current", names(("Aaaa bbbb", 25))), "*")
    assert after == [("Aaaa bbbb", "previous", "current", 25, True), ("Cccc dddd", "previous", "previous", 30, False)]
    assert rows_of(history.merge("previous", names(("Eeee ffff", 99))), "*") == after


def test_history_survives_an_empty_merge_and_a_torn_write(spark, scratch):
    none = spark.createDataFrame([], "v_scientificname string, occ_count long")
    hist.NameHistory(spark, scratch).create().merge("first", none)
    none.write.parquet(f"{scratch}/names-000002-torn")  # a merge that never committed
    one = spark.createDataFrame([("Aaaa bbbb", 11)], none.schema)
    assert rows_of(hist.NameHistory(spark, scratch).create().merge("second", one), "v_scientificname", "wanted_now") == [("Aaaa bbbb", True)]


def test_release_date_is_the_utc_day(spark):
    late = datetime.datetime(2026, 4, 10, 20, tzinfo=datetime.timezone.utc)
    rows = occurrences(spark, {"lastinterpreted": late})
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert hist.release_date_of(rows) == "20260410"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_sample_does_not_depend_on_how_files_are_split(spark, scratch):
    occurrences(spark, {}, {"kingdom": "Fungi"}, times=3000).repartition(2).write.parquet(f"{scratch}/o")
    found = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(rows_of(estimates.sampled_flag_rate(spark.read.parquet(f"{scratch}/o"), seed=3, fraction=0.1), "*"))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and 400 < sum(r[1] for r in found[0]) < 800


def test_carriage_returns_survive_report_parts(spark, scratch):
    row = [None] * len(WANTED_SCHEMA.fields)
    row[WANTED_SCHEMA.fieldNames().index("v_scientificname")] = "Abies\ralba"
    wanted = spark.createDataFrame([tuple(row)], WANTED_SCHEMA)
    assert rows_of(wanted_report_parts(spark, wanted, f"{scratch}/parts"), "v_scientificname") == [("Abies\ralba",)]


def test_family_report_without_any_class_is_empty(spark):
    rows = occurrences(spark, {"classkey": None, "class": None}, times=3)
    assert diagnostics.family_gap_report(rows, vocabulary(spark)).isEmpty()


def test_request_list_scans_its_input_once(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    names = spark.createDataFrame([("Aaaa bbbb",), ("Cccc\ndddd",)], "v_scientificname string").coalesce(1).mapInArrow(count, "v_scientificname string")
    written, rejected = name_request_list(spark, names, f"{scratch}/requests")
    assert rows_of(written, "*") == [("Aaaa bbbb",)] and rows_of(rejected, "*") == [("Cccc\ndddd",)]
    assert reads.value == 2


def test_long_chains_take_few_steps(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(64)], "left long, right long")
    assert {tuple(r) for r in linked_components(chain).collect()} == {(i, 0) for i in range(65)}


def test_parser_gets_each_name_once_in_as_many_tasks_as_asked(spark):
    def parser(names):
        return pd.DataFrame({f.name: None for f in PARSED_NAME_SCHEMA.fields} | {"scientificName": names, "type": "DOUBTFUL"})

    names = spark.createDataFrame([(f"Aaaa bb{i % 200}",) for i in range(400)], "v_scientificname string")
    found = parsing.parse_names_batched(names, parser, partitions=5)
    assert found.rdd.getNumPartitions() == 5
    assert rows_of(found, "scientificName", "type") == sorted((f"Aaaa bb{i}", "DOUBTFUL") for i in range(200))


def test_rules_answer_names_without_a_parser(spark):
    names = spark.createDataFrame([("Larus  fictus L., 1758",), ("Larus fictus L., 1758",), ("Larus cf. fictus",), ("Rotavirus",), ("",), (None,)], "v_scientificname string")
    found = parsing.parse_names_batched(names)
    assert found.columns == PARSED_NAME_SCHEMA.fieldNames()
    assert rows_of(found, "*") == sorted([
        ("Larus fictus L., 1758", "SCIENTIFIC", "Larus fictus", "Larus", "fictus", "L., 1758", "sp.", True, False),
        ("Larus  fictus L., 1758", "UNPARSED", "Larus", "Larus", None, None, None, False, True),
        ("Larus cf. fictus", "INFORMAL", "Larus cf.", "Larus", "cf.", "fictus", "sp.", True, False),
        ("Rotavirus", "VIRUS", "Rotavirus", "Rotavirus", None, None, None, False, True),
        ("", "UNPARSED", None, None, None, None, None, False, True),
    ], key=repr)


def test_candidates_and_their_missing_answers(spark):
    rows = occurrences(spark, {}, times=11).unionByName(occurrences(spark, {"v_scientificname": "Larus rarus"}, times=10))
    rows = rows.unionByName(occurrences(spark, {"v_scientificname": "Larus novus", "publishingorgkey": "p2"}, times=12))
    counts = cand.count_candidates(rows, vocabulary(spark))
    assert rows_of(counts, "v_scientificname", "occ_count") == [("Larus fictus", 11), ("Larus novus", 12)]
    parsed = answers(spark, ("Larus fictus", "SCIENTIFIC"), ("Larus fictus", "INFORMAL"))
    assert rows_of(cand.candidates_missing_parse(counts, parsed), "v_scientificname", "groups", "occ_count") == [("Larus novus", 1, 12)]
    registry = spark.createDataFrame([("p1", "Museum", "SE")], "publishingorgkey string, title string, countrycode string")
    both = answers(spark, ("Larus fictus", "SCIENTIFIC"), ("Larus fictus", "INFORMAL"), ("Larus novus", "SCIENTIFIC"))
    got = cand.wanted_names_by_publisher(rows, vocabulary(spark), both, registry)
    assert rows_of(got, "*") == [("SE", "p1", "Museum", "Larus fictus", 11, 1), (None, "p2", None, "Larus novus", 12, 1)]


def test_names_split_over_groups(spark):
    rows = occurrences(spark, {}, {"v_family": "Laridae"}, times=11)
    assert rows_of(cand.names_in_several_groups(cand.count_candidates(rows, vocabulary(spark))), "*") == [("Larus fictus", 2, 22)]


def test_lost_species(spark):
    fine = {"taxonrank": "SPECIES", "scientificname": "Larus fictus L.", "issue": None}
    before = occurrences(spark, fine, fine, fine | {"recordkey": 2}, fine | {"recordkey": 3, "scientificname": "Larus alter L."})
    now = occurrences(spark, {}, {}, fine | {"recordkey": 2}, fine | {"recordkey": 3})
    assert rows_of(rel.species_lost_in_release(before, now), "*") == [("Larus fictus L.", 2, 1, True)]


def test_dated_lists_compare_with_the_latest_earlier_one(spark, scratch):
    def names(*pairs):
        return spark.createDataFrame(list(pairs), "v_scientificname string, occ_count long")

    first = hist.WantedNameLists(spark, scratch).run("20250101", names(("Aaaa bbbb", 20), ("Cccc dddd", 30)))
    assert rows_of(first, "change") == [("ADDED",), ("ADDED",)]
    second = hist.WantedNameLists(spark, scratch).run("20260101", names(("Aaaa bbbb", 25), ("Eeee ffff", 11)))
    assert rows_of(second, "v_scientificname", "change", "occ_count", "earlier_occ_count") == [
        ("Aaaa bbbb", "KEPT", 25, 20), ("Cccc dddd", "DROPPED", 0, 30), ("Eeee ffff", "ADDED", 11, 0),
    ]
    with pytest.raises(FileExistsError):
        hist.WantedNameLists(spark, scratch).run("20260101", names())


def test_name_type_counts_and_informal_names(spark):
    parsed = answers(spark, ("A", "INFORMAL"), ("A", "INFORMAL"), ("B", "VIRUS"))
    assert rows_of(parsing.name_type_counts(parsed), "*") == [("INFORMAL", 2), ("VIRUS", 1)]
    assert rows_of(parsing.informal_names(parsed), "*") == [("A",), ("A",)]
    assert parsing.load_parsed_names(parsed).count() == 2


def test_candidate_schema_holds_for_no_rows(spark):
    none = cand.candidate_names(spark.createDataFrame([], OCCURRENCE_SCHEMA), vocabulary(spark))
    assert none.isEmpty() and none.columns == CANDIDATE_SCHEMA.fieldNames()


# Reports on a few records: two names stuck at family level, one at kingdom level, one matched.
KINGDOM_ONLY = {"taxonrank": "KINGDOM", "scientificname": "Animalia", "v_scientificname": "Mus novus", "datasetkey": "d2", "familykey": None, "family": None}
MATCHED = {"taxonrank": "SPECIES", "scientificname": "Larus alter", "v_scientificname": "Larus alter", "issue": [], "v_taxonrank": "odd"}


def report_records(spark):
    return occurrences(spark, {}, {}, {"v_scientificname": "Larus rarus", "v_taxonrank": "junk"}, KINGDOM_ONLY, MATCHED, MATCHED | {"v_taxonrank": None})


def test_rank_gap_reports(spark):
    rows, ranks = report_records(spark), vocabulary(spark)
    assert rows_of(diagnostics.rank_pair_counts(rows), "*") == [
        ("junk", "FAMILY", "Animalia", 1, 1), ("species", "FAMILY", "Animalia", 2, 1), ("species", "KINGDOM", "Animalia", 1, 1),
    ]
    kingdom = ("Animalia", "species", "KINGDOM", "SPECIES", 1, 1, 7, 1, 6)
    assert rows_of(diagnostics.rank_gap_matrix(rows, ranks, 1), "*") == [("Animalia", "species", "FAMILY", "SPECIES", 2, 1, 3, 1, 2), kingdom]
    assert rows_of(diagnostics.rank_gap_matrix(rows, ranks), "*") == [kingdom]
    assert rows_of(diagnostics.rank_gap_report(rows, ranks), "*") == [kingdom]
    assert rows_of(diagnostics.rank_gap_distribution(rows, ranks), "*") == [("Animalia", 2, 2, 1), ("Animalia", 6, 1, 1), ("Animalia", None, 1, 1)]
    assert rows_of(diagnostics.kingdom_gap_summary(rows), "*") == [("Animalia", 6, 4, 3)]


def test_family_reports(spark):
    rows, ranks = report_records(spark), vocabulary(spark)
    assert rows_of(diagnostics.family_totals(rows), "*") == [(70, 5), (None, 1)]
    assert rows_of(diagnostics.family_name_breakdown(rows, ranks, 70), "v_scientificname", "n_occ", "n_ds") == [("Larus fictus", 2, 1)]
    assert rows_of(diagnostics.family_name_breakdown_all(rows, ranks), "familykey", "v_scientificname", "n_occ") == [(70, "Larus fictus", 2)]


def test_spelling_reports(spark):
    rows, ranks = report_records(spark), vocabulary(spark)
    assert rows_of(diagnostics.rank_spelling_coverage(rows, ranks), "*") == [
        ("junk", 1, "empty", None), ("odd", 1, "absent", None), ("species", 3, "mapped", "SPECIES"), (None, 1, "absent", None),
    ]
    assert rows_of(diagnostics.dataset_unmapped_spellings(rows, ranks), "*") == [("d1", "junk", 1, "empty"), ("d1", "odd", 1, "absent")]


def test_flag_rate_by_event_year(spark):
    old = datetime.datetime(1999, 12, 31, 23, 30, tzinfo=datetime.timezone.utc)
    rows = occurrences(spark, {"eventdate": old}, MATCHED | {"eventdate": old}, {})
    assert rows_of(diagnostics.flag_rate_by_event_year(rows), "*") == [("Animalia", 1999, 2, 1, 0.5), ("Animalia", None, 1, 1, 1.0)]


def test_name_status(spark):
    before, now = report_records(spark), occurrences(spark, MATCHED, {"issue": None})
    assert rows_of(rel.previous_name_status(occurrences(spark, {}, {}, MATCHED, {"issue": None})), "*") == [
        (False, "SPECIES", "Larus alter", 1), (None, "FAMILY", "Larus fictus", 1), (True, "FAMILY", "Larus fictus", 2),
    ]
    assert rows_of(rel.name_status_changes(before, now), "*") == [
        ("Larus alter", 2, 0, 1, 0), ("Larus fictus", 2, 2, 1, 0), ("Larus rarus", 1, 1, 0, 0), ("Mus novus", 1, 1, 0, 0),
    ]
    assert rows_of(rel.name_snapshot(before, vocabulary(spark)), "v_scientificname", "count", "datasets") == [("Larus fictus", 2, 1)]


def test_leaderboards(spark):
    rows = occurrences(spark, {"countrycode": "SE"}, times=9).unionByName(occurrences(spark, {"countrycode": "NO", "datasetkey": "d2", "publishingorgkey": "p2"}, times=2))
    rows = rows.unionByName(occurrences(spark, {"v_scientificname": "Larus rarus"}, times=10))
    assert rows_of(cand.publisher_gap_leaderboard(rows, vocabulary(spark)), "*") == [("p1", 9, 1, 1), ("p2", 2, 1, 1)]
    assert rows_of(cand.dataset_gap_leaderboard(rows, vocabulary(spark)), "*") == [("d1", "p1", 9, 1), ("d2", "p2", 2, 1)]
    assert rows_of(cand.country_gap_leaderboard(rows, vocabulary(spark)), "*") == [("NO", 2, 1, 1), ("SE", 9, 1, 1)]


def test_wanted_name_changes(spark):
    ranks, parsed = vocabulary(spark), answers(spark, ("Larus fictus", "SCIENTIFIC"), ("Larus fictus", "INFORMAL"), ("Larus novus", "SCIENTIFIC"), ("Larus rarus", "VIRUS"))

    def wanted(*changes, times):
        return cand.wanted_groups(cand.count_candidates(occurrences(spark, *changes, times=times), ranks), parsed)

    before = wanted({}, {"v_family": "Laridae"}, {"v_scientificname": "Larus rarus"}, times=11)
    now = wanted({}, {"v_scientificname": "Larus novus"}, times=12)
    assert rows_of(rel.wanted_name_changes(before, now), "*") == [("Larus fictus", "kept", 22, 12, 2, 1), ("Larus novus", "added", 0, 12, 0, 1)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_corrections_equal_all_pairs_compared(spark):
    draw, letters = random.Random(4), "abcé"
    made = ["".join(draw.choices(letters, k=draw.randint(1, 5))) + " " + "".join(draw.choices(letters, k=draw.randint(1, 6))) for _ in range(160)]
    wanted, species = [*made[:60], "Xx", "LARUS  fictus Smith"], [*made[40:], "Larus fictus L.", "larus fictu"]
    rows = occurrences(spark, *({"taxonrank": "SPECIES", "scientificname": s} for s in species))
    names = spark.createDataFrame([(w, 7) for w in set(wanted)], "v_scientificname string, occ_count long")

    def plain(name):
        return " ".join([w for w in unicodedata.normalize("NFC", name).lower().split(" ") if w][:2])

    want = {(w, s, edits(plain(w), plain(s)), 7) for w in wanted for s in species if " " in w and edits(plain(w), plain(s)) <= 2}
    got = [tuple(r) for r in variants.wanted_name_corrections(names, rows).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert ("LARUS  fictus Smith", "Larus fictus L.", 0, 7) in want
