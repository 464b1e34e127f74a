"""Properties: partition independence, consistent measures, and a brute-force screen."""

from collections import defaultdict

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taxogap.criteria import DEFAULT_SCREEN, NAME_EXCLUSION_PATTERNS
from taxogap.plans import candidates as cand
from taxogap.plans import releases as rel
from taxogap.schemas import CANDIDATE_KEYS, OCCURRENCE_SCHEMA, RANK_VOCABULARY_SCHEMA
from taxogap.sources import Tables
from tests.conftest import normalise_rows, scale_dir, spark_rows


def test_results_do_not_depend_on_partitioning(spark):
    t = Tables(spark, scale_dir("sf0.01"))
    occ, vocab = t.occurrence(), t.rank_vocabulary()
    one = cand.candidate_names(occ.coalesce(1), vocab)
    many = cand.candidate_names(occ.repartition(13), vocab)
    assert normalise_rows(spark_rows(one)) == normalise_rows(spark_rows(many))
    a = rel.name_status_changes(t.occurrence_previous().repartition(7), occ.coalesce(1))
    b = rel.name_status_changes(t.occurrence_previous(), occ)
    assert normalise_rows(spark_rows(a)) == normalise_rows(spark_rows(b))


def test_dataset_count_matches_listed_keys(spark):
    t = Tables(spark, scale_dir("odd"))
    rows = cand.candidate_names(t.occurrence(), t.rank_vocabulary()).collect()
    assert rows
    for r in rows:
        listed = [k for k in r["datasetkeys"].split(";") if k] if r["datasetkeys"] else []
        assert r["n_dataset"] == len(listed) == len(set(listed))
        assert listed == sorted(listed)


# Value pools for generated records, made up for the test; the names include
# look-alikes of exclusion patterns, short genera, accents and odd spacing.
NAMES = ["Abies alba", "Rumex crispus", "Abies alba sp.", "Poa annua", "Abies  alba", "Abiés alba", "abies alba",
         "Unknown plant", "Abies alba Mill.", None, "Picea abies", "Abies albaé", "1234 5678"]
KINGDOMS = ["Plantae", "Fungi", "Bacteria", None]
BASES = ["HUMAN_OBSERVATION", "FOSSIL_SPECIMEN", "FOSSIL_SPECIMEN_CAST", None]
ISSUES = [["TAXON_MATCH_HIGHERRANK"], [], None, ["OTHER", "TAXON_MATCH_HIGHERRANK"], [None, "OTHER"]]
RANKS = ["species", "Espèce", "Genus", "Clade", "sPecies", None]
BACKBONE = ["FAMILY", "GENUS", "SUBSPECIES", "VARIETY", None]
FAMILIES = ["Pinaceae", "PINACEAE", None]
DATASETS = ["ds-a", "ds-b", None]
VOCAB = {"species": "SPECIES", "Espèce": "SPECIES", "Genus": "GENUS", "Clade": None}

record = st.fixed_dictionaries(
    {
        "v_scientificname": st.sampled_from(NAMES),
        "kingdom": st.sampled_from(KINGDOMS),
        "basisofrecord": st.sampled_from(BASES),
        "issue": st.sampled_from(ISSUES),
        "v_taxonrank": st.sampled_from(RANKS),
        "taxonrank": st.sampled_from(BACKBONE),
        "v_family": st.sampled_from(FAMILIES),
        "datasetkey": st.sampled_from(DATASETS),
    }
)

BINOMIAL = regex.compile(r"^[A-Za-z0-9_]{4,} [A-Za-z0-9_]{4,}(?:$|[^\p{L}\p{Nd}\p{Mn}_])")
# Java semantics: "." excludes line terminators and "\s" includes the vertical tab.
EXCLUDED = regex.compile(
    "|".join(NAME_EXCLUSION_PATTERNS)
    .replace(".", "[^\n\r\u0085\u2028\u2029]")
    .replace("\\ssp", "[ \t\n\x0b\f\r]sp")
)


def brute_force(records, more_than):
    groups = defaultdict(lambda: [0, set(), set()])
    for r in records:
        name = r["v_scientificname"]
        if not (r["issue"] and "TAXON_MATCH_HIGHERRANK" in r["issue"]):
            continue
        if name is None or not BINOMIAL.search(name) or EXCLUDED.search(name):
            continue
        if r["kingdom"] not in ("Animalia", "Plantae", "Fungi") or r["basisofrecord"] is None:
            continue
        if r["basisofrecord"] in ("FOSSIL_SPECIMEN", "MATERIAL_SAMPLE"):
            continue
        if VOCAB.get(r["v_taxonrank"], "missing") != "SPECIES":
            continue
        rank = r["taxonrank"]
        if rank is None or "GENUS" in rank or "SPECIES" in rank:
            continue
        g = groups[(name, r["v_family"], rank, r["kingdom"])]
        g[0] += 1
        if r["datasetkey"] is not None:
            g[1].add(r["datasetkey"])
        g[2].add("org")
    return sorted(
        (k[0], k[1], k[2], k[3], n, len(ds), ";".join(sorted(ds)))
        for k, (n, ds, _) in groups.items()
        if n > more_than
    )


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=0, max_size=40))
def test_candidate_screen_matches_brute_force(spark, records):
    base = {f.name: None for f in OCCURRENCE_SCHEMA.fields}
    base.update(publishingorgkey="org", recordkey=1)
    rows = [tuple({**base, **r}[f.name] for f in OCCURRENCE_SCHEMA.fields) for r in records]
    occ = spark.createDataFrame(rows, OCCURRENCE_SCHEMA)
    vocab = spark.createDataFrame(list(VOCAB.items()), RANK_VOCABULARY_SCHEMA)
    screen = DEFAULT_SCREEN.with_(min_records_exclusive=1)
    got = cand.candidate_names(occ, vocab, screen).select(
        "v_scientificname", "v_family", "taxonrank", "kingdom", "occ_count", "n_dataset", "datasetkeys"
    )
    assert sorted(tuple(r) for r in got.collect()) == brute_force(records, 1)
    assert set(CANDIDATE_KEYS) >= {"v_family", "taxonrank", "kingdom"}
    assert got.filter(F.col("occ_count") <= 1).count() == 0


def test_salted_top_k_with_a_hot_group(spark):
    from taxogap.operators.ordering import ranking_order, top_n_per_group

    # Made-up scores: group "hot" holds almost every row, with ties.
    rows = [("hot", f"n{i:05d}", (i * 7919) % 1000) for i in range(20000)] + [("cold", "a", 5), ("cold", "b", 9)]
    df = spark.createDataFrame(rows, "g string, name string, score long").repartition(16)
    got = top_n_per_group(df, ["g"], ranking_order("score", ["name"]), 5).orderBy("g", "rank").collect()
    want = []
    for g in ("cold", "hot"):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, name, score, i + 1) for i, (_, name, score) in enumerate(members)]
    assert [(r["g"], r["name"], r["score"], r["rank"]) for r in got] == want
