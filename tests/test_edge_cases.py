"""Hand-built edge cases of the screens, thresholds and comparisons.

All rows are made up for the tests. The base input is 11 identical records
that qualify as one candidate group; each case changes something and states
whether the group survives.
"""

import datetime

import pytest

from taxogap.criteria import DEFAULT_SCREEN
from taxogap.functions import percent_of, rank_gap
from taxogap.plans import candidates as cand
from taxogap.plans import diagnostics as diag
from taxogap.plans import releases as rel
from taxogap.schemas import OCCURRENCE_SCHEMA, RANK_VOCABULARY_SCHEMA

BASE = {
    "recordkey": 1,
    "datasetkey": "ds-1",
    "publishingorgkey": "org-1",
    "basisofrecord": "HUMAN_OBSERVATION",
    "kingdom": "Plantae",
    "phylum": "Tracheophyta",
    "class": "Pinopsida",
    "order_": "Pinales",
    "family": "Pinaceae",
    "kingdomkey": 6,
    "phylumkey": 7707728,
    "classkey": 180,
    "orderkey": 640,
    "familykey": 3925,
    "scientificname": "Pinaceae",
    "taxonrank": "FAMILY",
    "v_kingdom": "Plantae",
    "v_phylum": None,
    "v_class": None,
    "v_order": None,
    "v_family": "Pinaceae",
    "v_genus": "Abies",
    "v_scientificname": "Abies alba",
    "v_taxonrank": "species",
    "issue": ["TAXON_MATCH_HIGHERRANK"],
    "countrycode": "DK",
    "eventdate": datetime.datetime(2020, 5, 1),
    "lastinterpreted": datetime.datetime(2026, 3, 2),
}
VOCAB = [
    ("species", "SPECIES"),
    ("Especie", "SPECIES"),
    ("Espèce", "SPECIES"),
    ("Genus", "GENUS"),
    ("Clade", None),
    ("NA", None),
]


def occ(spark, rows):
    full = [{**BASE, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in OCCURRENCE_SCHEMA.fields) for r in full], OCCURRENCE_SCHEMA)


def vocab(spark):
    return spark.createDataFrame(VOCAB, RANK_VOCABULARY_SCHEMA)


def candidates(spark, rows, screen=DEFAULT_SCREEN):
    return cand.candidate_names(occ(spark, rows), vocab(spark), screen).collect()


def copies(n=11, **change):
    return [dict(change) for _ in range(n)]


def test_base_group_qualifies(spark):
    rows = candidates(spark, copies())
    assert len(rows) == 1
    r = rows[0]
    assert (r["occ_count"], r["n_dataset"], r["n_publisher"], r["datasetkeys"]) == (11, 1, 1, "ds-1")
    assert r["interpreted_scientificname"] == "Pinaceae" and r["publisher_rank"] == "SPECIES"


def test_threshold_is_strict_and_per_group(spark):
    assert candidates(spark, copies(10)) == []
    split = copies(6, v_family="Pinaceae") + copies(6, v_family="PINACEAE")
    assert candidates(spark, split) == []


@pytest.mark.parametrize(
    "name,kept",
    [
        ("Abies alba Mill., 1768", True),
        ("abies alba", True),
        ("1234 5678", True),
        ("Poa annua", False),
        ("Abies", False),
        ("Abies albaé", False),
        (" Abies alba", False),
        ("Abies  alba", False),
        ("Rumex crispus", False),
        ("Potentilla argentea", False),
        ("Abies alba sp", False),
        ("Unknown plant", False),
        ("unknown plant", True),
        ("", False),
        (None, False),
    ],
)
def test_name_screen(spark, name, kept):
    assert bool(candidates(spark, copies(v_scientificname=name))) is kept


@pytest.mark.parametrize("name", ["Rumex crispus", "Potentilla argentea", "Abies alba sp"])
def test_literal_exclusions_keep_look_alikes(spark, name):
    screen = DEFAULT_SCREEN.with_(literal_exclusions=True)
    assert len(candidates(spark, copies(v_scientificname=name), screen)) == 1


@pytest.mark.parametrize(
    "change,kept",
    [
        ({"kingdom": "Bacteria"}, False),
        ({"kingdom": None}, False),
        ({"basisofrecord": "FOSSIL_SPECIMEN"}, False),
        ({"basisofrecord": "MATERIAL_SAMPLE"}, False),
        ({"basisofrecord": None}, False),
        ({"basisofrecord": "FOSSIL_SPECIMEN_CAST"}, True),
        ({"issue": []}, False),
        ({"issue": None}, False),
        ({"issue": [None, "OTHER"]}, False),
        ({"issue": ["OTHER", "TAXON_MATCH_HIGHERRANK", "TAXON_MATCH_HIGHERRANK"]}, True),
        ({"v_taxonrank": "Espèce"}, True),
        ({"v_taxonrank": "sPecies"}, False),
        ({"v_taxonrank": "species "}, False),
        ({"v_taxonrank": "Clade"}, False),
        ({"v_taxonrank": None}, False),
        ({"taxonrank": "SUBGENUS"}, False),
        ({"taxonrank": "SUBSPECIES"}, False),
        ({"taxonrank": None}, False),
        ({"taxonrank": "VARIETY"}, True),
        ({"taxonrank": "UNRANKED"}, True),
        ({"family": None, "familykey": None}, True),
    ],
)
def test_record_tests(spark, change, kept):
    assert bool(candidates(spark, copies(**change))) is kept


def test_null_dataset_keys(spark):
    rows = candidates(spark, copies(datasetkey=None))
    assert (rows[0]["n_dataset"], rows[0]["datasetkeys"]) == (0, "")


def test_dataset_keys_sorted_and_distinct(spark):
    rows = candidates(spark, copies(4, datasetkey="b") + copies(4, datasetkey="a") + copies(3, datasetkey="c"))
    assert rows[0]["datasetkeys"] == "a;b;c" and rows[0]["n_dataset"] == 3


def test_unranked_screen_needs_null_rank(spark):
    screen = DEFAULT_SCREEN.with_(publisher_rank=None)
    assert len(candidates(spark, copies(v_taxonrank=None), screen)) == 1
    assert candidates(spark, copies(), screen) == []


def test_wanted_names_pairs_answers(spark):
    c = cand.candidate_names(occ(spark, copies() + copies(v_family="X")), vocab(spark))
    # Parser answers made up for the test: one name answered twice identically and once differently.
    answers = spark.createDataFrame(
        [
            ("Abies alba", "SCIENTIFIC", "Abies alba", "Abies", "alba", None, None, True, False),
            ("Abies alba", "SCIENTIFIC", "Abies alba", "Abies", "alba", None, None, True, False),
            ("Abies alba", "INFORMAL", None, None, None, None, None, False, True),
            ("Abies alba", "DOUBTFUL", None, None, None, None, None, False, True),
            ("Abies alba ", "SCIENTIFIC", None, None, None, None, None, False, True),
        ],
        "scientificName string, type string, canonicalName string, genusOrAbove string, specificEpithet string, "
        "authorship string, rankMarker string, parsed boolean, parsedPartially boolean",
    )
    wanted = cand.wanted_names(c, answers).collect()
    assert len(wanted) == 4  # two groups x two distinct accepted answers
    assert {r["type"] for r in wanted} == {"SCIENTIFIC", "INFORMAL"}


def test_rank_gap_and_percent(spark):
    df = spark.createDataFrame(
        [("KINGDOM", "SPECIES", 1, 8), ("SPECIES", "GENUS", 23, 40), ("TRIBE", "SPECIES", 1, 0)],
        "i string, p string, part long, total long",
    )
    rows = df.select(rank_gap("i", "p").alias("g"), percent_of("part", "total").alias("per")).collect()
    assert [(r["g"], r["per"]) for r in rows] == [(6, 13.0), (-1, 57.0), (None, None)]


def test_snapshot_comparison_null_names(spark):
    cols = "kingdom string, class string, v_scientificname string, count long"
    old = spark.createDataFrame(
        [("P", "c1", "a", 1), ("P", "c1", "b", 3), ("P", "c1", "b", 4), ("P", "c2", None, 5)], cols
    )
    new = spark.createDataFrame([("P", "c1", "a", 1), ("P", "c1", "a", 2), ("P", "c2", None, 1)], cols)
    improved = rel.improved_names(old, new).collect()
    assert sorted(r["count"] for r in improved) == [3, 4]
    marks = rel.still_unmatched_marks(old, new).collect()
    assert len(marks) == 4 and sorted(r["in_new"] for r in marks) == [False, False, True, True]
    by_class = rel.improvement_by_class(old, new).collect()
    assert [(r["class"], r["occ_count"], r["names"]) for r in by_class] == [("c1", 7, 2)]
    newly = rel.newly_unmatched_names(old, new).collect()
    assert newly == []


def test_status_flag_is_three_valued(spark):
    rows = copies(1, issue=["TAXON_MATCH_HIGHERRANK"]) + copies(1, issue=["OTHER"]) + copies(1, issue=None) + copies(
        1, issue=[None, "OTHER"]
    )
    status = rel.current_name_status(occ(spark, rows), vocab(spark)).collect()
    assert sorted((r["is_hrank_new"] is None, r["is_hrank_new"], r["count"]) for r in status) == [
        (False, False, 1),
        (False, True, 1),
        (True, None, 2),
    ]


def test_family_gap_denominator_is_unfiltered(spark):
    rows = copies(23) + copies(17, issue=["OTHER"], kingdom="Bacteria")
    report = diag.family_gap_report(occ(spark, rows), vocab(spark), classkey=180).collect()
    assert [(r["n_occ"], r["n_tot"], r["per"]) for r in report] == [(23, 40, 57.0)]


def test_funnel_never_increases(spark):
    rows = copies(12) + copies(5, kingdom="Bacteria") + copies(3, v_taxonrank="Clade") + copies(2, issue=None)
    funnel = diag.filter_funnel(occ(spark, rows), vocab(spark)).orderBy("position").collect()
    records = [r["records"] for r in funnel]
    assert records == sorted(records, reverse=True)
    assert records[0] == 22 and records[-1] == 12


def test_blacklist_hits_lists_every_term(spark):
    rows = copies(2, v_scientificname="Abies gen. nov") + copies(1, v_scientificname=None)
    hits = {r["term"]: (r["records"], r["names"]) for r in diag.blacklist_hits(occ(spark, rows)).collect()}
    assert len(hits) == 14 and hits["gen."] == (2, 1) and hits["BOLD"] == (0, 0)


@pytest.mark.parametrize(
    "name,expected",
    [
        ("Abies sp. BOLD:AAA1234", "OTU"),
        ("OTU_12", "OTU"),
        ("OTU 7 sample", "OTU"),
        ("Tobacco mosaic virus", "VIRUS"),
        ("Abies albavirus", "VIRUS"),
        ("Phagus alba", "SCIENTIFIC"),
        ("unknown plant", "PLACEHOLDER"),
        ("INCERTAE SEDIS Abies", "PLACEHOLDER"),
        ("Abies x alba", "HYBRID"),
        ("Abies × alba", "HYBRID"),
        ("x alba", "UNPARSED"),
        ("Abies cf. alba", "INFORMAL"),
        ("Abies alba aff.", "INFORMAL"),
        ("abies cf. alba", "UNPARSED"),
        ("Abies cf.alba", "SCIENTIFIC"),
        ("Ábies alba", "SCIENTIFIC"),
        ("Abies  alba", "UNPARSED"),
        ("Abies Alba", "UNPARSED"),
        ("Abie\u0301s alba", "UNPARSED"),
        ("Abi\u00e9s alba", "SCIENTIFIC"),
        ("9254 5679", "UNPARSED"),
    ],
)
def test_name_type_cascade(spark, name, expected):
    from taxogap.functions import name_type

    got = spark.createDataFrame([(name,)], "n string").select(name_type("n")).first()[0]
    assert got == expected


def test_spelling_variants_chain_through_forms_and_canonical_names(spark):
    from taxogap.plans.variants import spelling_variant_groups

    # Spellings made up for the test: case, spacing and Unicode form variants,
    # and a parser canonical name that links two otherwise unrelated spellings.
    names = ["Abies alba", "abies  alba ", "Abies alba Mill.", "Abie\u0301s", "Abi\u00e9s", "Picea abies", None]
    o = occ(spark, [{"v_scientificname": n} for n in names])
    answers = spark.createDataFrame(
        [("Abies alba Mill.", "Abies alba"), ("Abies alba", "Abies alba"), ("Picea abies", None)],
        "scientificName string, canonicalName string",
    )
    groups = {r[0]: (r[1], r[2]) for r in spelling_variant_groups(o, answers).collect()}
    alba = ("Abies alba", 3)
    assert groups == {
        "Abies alba": alba,
        "abies  alba ": alba,
        "Abies alba Mill.": alba,
        "Abi\u00e9s": ("Abie\u0301s", 2),
        "Abie\u0301s": ("Abie\u0301s", 2),
        "Picea abies": ("Picea abies", 1),
    }


def test_empty_exclusion_list_drops_nothing(spark):
    from taxogap.operators.filters import drop_names_containing, drop_names_matching

    o = occ(spark, [{"v_scientificname": n} for n in ["Abies alba", None, "Unknown x"]])
    assert drop_names_matching(o, []).count() == 3
    assert drop_names_containing(o, ()).count() == 3
    assert drop_names_matching(o, ["Unknown"]).count() == 1


def test_job_parameters(spark):
    from taxogap import jobs
    from tests.conftest import scale_dir

    d = scale_dir("sf0.01")
    assert jobs.top_wanted_names(spark, d, n=3).count() == 3
    assert jobs.approx_top_unmatched_names(spark, d, n=5).count() == 5
    wide = jobs.rank_gap_matrix(spark, d, gap_over=0).count()
    assert wide >= jobs.rank_gap_matrix(spark, d).count()
    everything = jobs.family_gap_report_all_classes(spark, d).collect()
    classkey = everything[0]["classkey"]
    one = jobs.family_gap_report(spark, d, classkey=classkey).collect()
    in_class = {r["familykey"] for r in everything if r["classkey"] == classkey}
    assert one and {r["familykey"] for r in one} == in_class
