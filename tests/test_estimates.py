"""Estimates, variant groups and learned types checked against brute-force answers."""

import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from taxogap import jobs
from taxogap.plans import classifier, parsing
from taxogap.sources import Tables
from tests.conftest import scale_dir


def test_approx_candidates_close_to_exact(spark):
    d = scale_dir("sf0.01")
    exact = {tuple(r[:20]): r for r in jobs.candidate_names(spark, d).collect()}
    approx = {tuple(r[:20]): r for r in jobs.approx_candidate_names(spark, d).collect()}
    assert exact.keys() == approx.keys() and exact
    for k, e in exact.items():
        a = approx[k]
        assert a["occ_count"] == e["occ_count"]
        for m in ("n_dataset", "n_publisher"):
            assert abs(a[m] - e[m]) <= 0.05 * e[m] + 1e-9


def test_top_unmatched_names_matches_brute_force(spark):
    d = scale_dir("sf0.01")
    from taxogap.operators.screens import screen_candidates

    t = Tables(spark, d)
    names = [r[0] for r in screen_candidates(t.occurrence(), t.rank_vocabulary()).select("v_scientificname").collect()]
    counts = Counter(names)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = jobs.approx_top_unmatched_names(spark, d).orderBy("rank").collect()
    assert [(r["v_scientificname"], r["est_records"]) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))


def test_sampled_flag_rate_is_repeatable(spark):
    d = scale_dir("sf0.1")
    a = sorted(map(tuple, jobs.sampled_flag_rate(spark, d, seed=7).collect()), key=repr)
    b = sorted(map(tuple, jobs.sampled_flag_rate(spark, d, seed=7).collect()), key=repr)
    assert a == b
    total = Tables(spark, d).occurrence().count()
    sampled = sum(r[1] for r in a)
    assert abs(sampled - 0.01 * total) < 5 * (0.01 * total) ** 0.5


def _brute_force_groups(names, answers):
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(list)
    for n in names:
        by_key[("n", " ".join(unicodedata.normalize("NFC", n).casefold().split()))].append(n)
    for name, canonical in answers:
        if name in parent and canonical is not None:
            by_key[("c", canonical)].append(name)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    roots = {n: find(n) for n in names}
    sizes = Counter(roots.values())
    return {n: (r, sizes[r]) for n, r in roots.items()}


def test_spelling_variant_groups_match_union_find(spark):
    for scale in ("sf0.001", "odd"):
        d = scale_dir(scale)
        t = Tables(spark, d)
        names = {r[0] for r in t.occurrence().select("v_scientificname").distinct().collect() if r[0] is not None}
        answers = [(r[0], r[1]) for r in t.parsed_name().select("scientificName", "canonicalName").collect()]
        want = _brute_force_groups(names, answers)
        got = {r[0]: (r[1], r[2]) for r in jobs.spelling_variant_groups(spark, d).collect()}
        assert got == want


def test_classifier_held_out_accuracy(spark):
    d = scale_dir("sf0.01")
    pred = jobs.name_type_classifier(spark, d)
    assert pred.count() == Tables(spark, d).occurrence().select("v_scientificname").dropna().distinct().count()
    assert classifier.held_out_accuracy(pred, Tables(spark, d).parsed_name()) >= 0.85


def test_parse_names_batched_answers_each_name_once(spark):
    d = scale_dir("sf0.01")
    answers = jobs.parse_names_batched(spark, d)
    names = jobs.candidate_names(spark, d).select("v_scientificname").distinct()
    assert answers.count() == names.count()
    assert answers.join(names, answers["scientificName"] == names["v_scientificname"], "left_anti").count() == 0
    # Without a parser the types are those of the rule cascade.
    cascade = parsing.classify_names(Tables(spark, d).occurrence())
    mismatched = answers.join(cascade, "scientificName").filter(answers["type"] != cascade["type"])
    assert mismatched.count() == 0
    assert answers.filter(F.col("type").isNull()).count() == 0
