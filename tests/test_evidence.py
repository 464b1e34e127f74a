"""Reports on publishers' records as evidence, on small made-up tables with the expected rows written out."""

import datetime
import random
import uuid
from itertools import combinations
from pathlib import Path

import pytest

from taxogap.plans import candidates as cand
from taxogap.plans import diagnostics, evidence, feedback, suggestions
from taxogap.plans import history as hist
from taxogap.plans import releases as rel
from taxogap.sources import write_record_buckets
from tests.test_hand_made import answers, occurrences, rows_of, vocabulary

FINE = {"issue": [], "taxonrank": "SPECIES", "scientificname": "Larus alter L."}


def test_names_lost_by_splitting(spark):
    rows = occurrences(spark, {"v_family": "Laridae"}, {"v_family": "Larida", "datasetkey": "d2"}, times=6)
    rows = rows.unionByName(occurrences(spark, {"v_scientificname": "Larus rarus"}, {"v_scientificname": "Larus rarus", "v_genus": "Larus"}, times=5))
    rows = rows.unionByName(occurrences(spark, {"v_scientificname": "Larus communis"}, times=11)).unionByName(occurrences(spark, {"v_scientificname": "Larus communis", "v_genus": "L."}))
    assert rows_of(cand.names_lost_by_splitting(rows, vocabulary(spark)), "*") == [("Larus fictus", 12, 2, 2, 1)]


def test_rank_suggestions(spark):
    def spelled(*ranks, **changes):
        return [FINE | {"v_taxonrank": "Art ", "taxonrank": r} | changes for r in ranks]

    rows = occurrences(spark, *spelled("SPECIES", "GENUS", "GENUS", "SPECIES", None), *spelled("FAMILY", issue=["TAXON_MATCH_HIGHERRANK"]), FINE | {"v_taxonrank": "junk"},
                       {"v_taxonrank": ""}, FINE | {"v_taxonrank": None})
    assert rows_of(suggestions.rank_vocabulary_suggestions(rows, vocabulary(spark)), "*") == [("", None, 0, 0, 1, 1), ("Art ", "GENUS", 2, 4, 1, 6)]


def test_gap_rollup(spark):
    rows = occurrences(spark, {}, {"v_scientificname": "Larus rarus"}, {"class": None, "taxonrank": "KINGDOM", "family": None}, FINE | {"phylum": "Chordata"})
    animals = ("Animalia", None)
    assert rows_of(diagnostics.gap_rollup(rows), "*") == sorted([
        ("KINGDOM", *animals, None, None, None, 4, 3, 0.75, 2, 1),
        ("PHYLUM", "Animalia", "Chordata", None, None, None, 1, 0, 0.0, 0, 0),
        ("CLASS", *animals, "Aves", None, None, 2, 2, 1.0, 2, 0),
        ("CLASS", "Animalia", "Chordata", "Aves", None, None, 1, 0, 0.0, 0, 0),
        ("FAMILY", *animals, "Aves", None, "Larida", 2, 2, 1.0, 2, 2),
        ("FAMILY", "Animalia", "Chordata", "Aves", None, "Larida", 1, 0, 0.0, 0, 0),
    ], key=repr)


def test_classification_conflicts(spark):
    rows = occurrences(spark, {"v_genus": "Larus", "v_family": " LARIDAE "}, {"v_genus": "larus ", "v_family": "laridae", "publishingorgkey": "p2"},
                       {"v_genus": "Larus", "v_family": "Sternidae"}, {"v_genus": "Larus", "v_family": "  "}, {"v_genus": "Mus", "v_family": "Muridae", "v_order": None})
    assert rows_of(evidence.classification_conflicts(rows), "*") == [("GENUS", "larus", "laridae", 2, 2), ("GENUS", "larus", "sternidae", 1, 1)]


def test_overlap_equals_comparing_all_pairs(spark):
    draw = random.Random(3)
    sets = {f"d{i:02d}": {f"Name {int(80 * draw.random() ** 3)}" for _ in range(draw.choice([2, 4, 10, 40]))} for i in range(40)}
    sets |= {"copy": set(sets["d07"]), "all": {f"Name {i}" for i in range(80)}}
    rows = occurrences(spark, *[{"datasetkey": d, "v_scientificname": n} for d, names in sets.items() for n in [*names, min(names)]], {"v_scientificname": None})
    for least, fewest in ((0.3, 3), (0.6, 1), (0.1, 2)):
        want = []
        for a, b in combinations(sorted(sets), 2):
            shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if shared >= fewest and shared / union >= least:
                want.append((a, b, len(sets[a]), len(sets[b]), shared, shared / union))
        assert want and rows_of(evidence.dataset_name_overlap(rows, least, fewest), "*") == sorted(want, key=repr)


def rows_shuffled(frame, metric="shuffleRecordsWritten"):
    """Rows, or what another metric counts, that went through exchanges while the frame was collected."""
    def visit(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return visit(node.plan())
        own = node.metrics().apply(metric).value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(visit(node.children().apply(i)) for i in range(node.children().size()))

    frame.collect()
    return visit(frame._jdf.queryExecution().executedPlan())


def test_publishers_of_a_taxon_are_shuffled_together(spark):
    families = ["Laridae", "Sternidae"]
    rows = occurrences(spark, *[{"v_genus": "Larus", "v_family": f, "v_order": "Aves", "publishingorgkey": f"p{p}"} for f in families for p in range(200)],
                       {"v_genus": "Larus", "v_family": "Laridae", "publishingorgkey": None}, {"v_genus": "Larus", "v_family": "Alcidae", "publishingorgkey": None})
    found = evidence.classification_conflicts(rows)
    assert rows_of(found, "*") == [("GENUS", "larus", "alcidae", 1, 0), ("GENUS", "larus", "laridae", 201, 200), ("GENUS", "larus", "sternidae", 200, 200)]
    assert rows_shuffled(found) < 402 + 150  # one row for each classification and publisher, then a few for each parent


def test_pairs_of_datasets_that_share_little_are_not_shuffled(spark):
    draw = random.Random(5)
    sets = [draw.sample(range(150), 20) for _ in range(200)]
    rows = occurrences(spark, *[{"datasetkey": f"d{d}", "v_scientificname": f"Name {n}"} for d, names in enumerate(sets) for n in names])
    assert 0 < rows_shuffled(evidence.dataset_name_overlap(rows)) < 4 * 200 * 20


def test_publisher_bursts(spark):
    def day(number, flagged, times, publisher="p1"):
        when = datetime.datetime(2026, 3, number, 23, 59, tzinfo=datetime.timezone.utc)
        return occurrences(spark, {"lastinterpreted": when, "publishingorgkey": publisher, "issue": ["TAXON_MATCH_HIGHERRANK"] if flagged else None}, times=times)

    # 3 of 10 on the 9th are exactly 0.2 more than 1 of 10 a week before; on the 17th that week has passed.
    rows = day(2, True, 1).unionByName(day(2, False, 9)).unionByName(day(9, True, 3)).unionByName(day(9, False, 7)).unionByName(day(17, True, 30)).unionByName(day(9, True, 30, "p2"))
    assert rows_of(diagnostics.publisher_gap_bursts(rows), "*") == [("p1", datetime.date(2026, 3, 9), 10, 3, 0.3, 10, 0.1)]
    assert diagnostics.publisher_gap_bursts(rows, jump=0.21).isEmpty() and diagnostics.publisher_gap_bursts(rows, least_records=11).isEmpty()


def changed_records(spark):
    before = occurrences(spark, *[{"recordkey": i} for i in (1, 1, 2)], *[FINE | {"recordkey": i} for i in (3, 4, 5, 6)])
    now = occurrences(spark, FINE | {"recordkey": 1}, FINE | {"recordkey": 1}, {"recordkey": 3, "v_scientificname": None}, FINE | {"recordkey": 4, "taxonrank": None},
                      FINE | {"recordkey": 5, "issue": None, "datasetkey": "d9"}, {"recordkey": 7}, FINE | {"recordkey": 6, "v_scientificname": "L. alter"})
    return before, now


def test_record_match_changes(spark):
    found = rel.record_match_changes(*changed_records(spark))
    assert rows_of(found, "recordkey", "datasetkey", "change", "name_edited", "previous_taxonrank", "taxonrank") == [
        (1, "d1", "IMPROVED", False, "FAMILY", "SPECIES"), (2, "d1", "WITHDRAWN", None, "FAMILY", None), (3, "d1", "WORSENED", True, "SPECIES", "FAMILY"),
        (4, "d1", "MOVED", False, "SPECIES", None), (5, "d9", "SAME", False, "SPECIES", "SPECIES"), (6, "d1", "SAME", True, "SPECIES", "SPECIES"), (7, "d1", "NEW", None, None, "FAMILY"),
    ]


def test_copies_of_a_record_move_as_one_plain_row(spark, scratch):
    for name in ("before", "now"):
        rows = occurrences(spark, *[{"recordkey": k, "datasetkey": name} for k in [None, None, *range(30)]], times=20)
        rows.repartition(2).write.parquet(f"{scratch}/{name}")
    before, now = (spark.read.parquet(f"{scratch}/{name}").coalesce(2) for name in ("before", "now"))
    found = rel.record_match_changes(before, now)
    assert rows_of(found.groupBy("change").count(), "*") == [("NEW", 1), ("SAME", 30), ("WITHDRAWN", 1)]  # without a key, records can't be told to be the same
    moved = rows_shuffled(found)
    assert moved <= 2 * 2 * 31  # a row for each record, table and task
    plain = before.unionByName(now).selectExpr("recordkey", "true", "datasetkey", "scientificname", "taxonrank", "v_scientificname").repartition(4, "recordkey")
    assert rows_shuffled(found, "dataSize") / moved < 1.1 * rows_shuffled(plain, "dataSize") / (2 * 20 * 32)


def test_records_stored_by_key_are_compared_where_they_lie(spark):
    names = [f"release_{uuid.uuid4().hex[:8]}" for _ in range(2)]
    before, now = changed_records(spark)
    for table, name in zip((before, now), names):
        write_record_buckets(table, name, buckets=4)
    found = rel.record_match_changes(*map(spark.table, names))
    assert rows_of(found, "*") == rows_of(rel.record_match_changes(before, now), "*")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    for name in names:
        spark.sql(f"DROP TABLE {name}")


def test_answer_store_asks_only_for_names_without_an_answer(spark, scratch):
    asked = []

    def parser(names):
        asked.append(sorted(r[0] for r in names.collect()))
        return answers(spark, ("Larus fictus", "SCIENTIFIC"), ("Larus fictus", "DOUBTFUL"), ("Larus fictus", "DOUBTFUL"), ("Larus rarus", "VIRUS"), ("Mus alius", "SCIENTIFIC"))

    def run(date, *names):
        store = hist.AnswerStore(spark, scratch)  # each run finds the answers in the store alone
        return rows_of(store.run(date, spark.createDataFrame([(n,) for n in names], "v_scientificname string"), parser), "*")

    assert run("20250101", "Larus fictus", "Larus fictus", "Mus ignotus", None) == [
        ("20250101", "Larus fictus", "ANSWERED", 2, True), ("20250101", "Mus ignotus", "UNANSWERED", 0, False),
    ]
    assert run("20260101", "Larus fictus", "Mus ignotus", "Larus rarus", "Two\nlines") == [
        ("20260101", "Larus fictus", "STORED", 2, True), ("20260101", "Larus rarus", "ANSWERED", 1, False),
        ("20260101", "Mus ignotus", "UNANSWERED", 0, False), ("20260101", "Two\nlines", "UNANSWERED", 0, False),
    ]
    assert asked == [["Larus fictus", "Mus ignotus"], ["Larus rarus", "Mus ignotus"]]
    with pytest.raises(FileExistsError):
        run("20260101", "Larus fictus")


def test_publishers_get_reports_of_their_own(spark, scratch):
    rows = occurrences(spark, {"v_scientificname": "Larus altar"}, times=11).unionByName(occurrences(spark, {"v_scientificname": "Larus altar", "publishingorgkey": "p2", "datasetkey": "d2"}))
    rows = rows.unionByName(occurrences(spark, FINE | {"v_taxonrank": 'a\t"rank"', "publishingorgkey": "p2"}, FINE | {"v_taxonrank": "junk"}, FINE | {"scientificname": "Larus alter"}))
    parsed = answers(spark, ("Larus altar", "SCIENTIFIC"))
    problems = feedback.publisher_feedback(rows, vocabulary(spark), parsed)
    want = [
        ("p1", "NAME", "Larus altar", 11, "d1", "Larus alter"), ("p1", "RANK", "junk", 1, "d1", None),
        ("p2", "NAME", "Larus altar", 1, "d2", "Larus alter"), ("p2", "RANK", 'a\t"rank"', 1, "d1", "SPECIES"),
    ]
    assert rows_of(feedback.write_publisher_reports(spark, problems, f"{scratch}/reports"), "*") == want
    assert sorted(p.name for p in Path(f"{scratch}/reports").glob("publishing*")) == ["publishingorgkey=p1", "publishingorgkey=p2"]
    again = feedback.write_publisher_reports(spark, problems.filter("publishingorgkey = 'p1'"), f"{scratch}/reports")
    assert rows_of(again, "*") == want[:2]


def test_exclusion_terms_follow_many_genera_and_no_matched_names(spark):
    # Names made up for the test: "tissue sample" marks specimens, "vulgaris" and "L." belong to good names too.
    wanted = [(f"{genus} {rest}", 11) for genus in ("Larus", "Mus", "Abies") for rest in ("vulgaris L.", "tissue sample 7", f"{genus.lower()}oides L.")]
    good = occurrences(spark, *[FINE | {"v_scientificname": f"{genus} vulgaris L."} for genus in ("Rana", "Bufo", "Hyla")])
    found = suggestions.exclusion_term_suggestions(spark.createDataFrame(wanted, "v_scientificname string, occ_count long"), good)
    example = "Abies tissue sample 7"
    assert rows_of(found, "*") == [(term, 3, 3, 33, 0, example) for term in ("sample", "tissue sample", "tissue")]
