"""Readers: vocabulary validation, TSV vocabularies and JSON parser answers."""

import json

import pytest

from taxogap.sources import read_parsed_names, read_rank_vocabulary, validate_rank_vocabulary
from taxogap.schemas import PARSED_NAME_SCHEMA


def test_vocabulary_tsv_keeps_spellings(spark, scratch):
    path = f"{scratch}/ranks.tsv"
    rows = ["Value\tConcept", "species\tSPECIES", "NA\t", "Espèce\tSPECIES", "Esp�ce\tSPECIES", " sp \tSPECIES", "Var.\tVARIETY", "var.\t"]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(rows) + "\n")
    got = sorted(map(tuple, read_rank_vocabulary(spark, path).collect()), key=repr)
    want = sorted(
        [("species", "SPECIES"), ("NA", None), ("Espèce", "SPECIES"), ("Esp�ce", "SPECIES"),
         (" sp ", "SPECIES"), ("Var.", "VARIETY"), ("var.", None)],
        key=repr,
    )
    assert got == want


def test_vocabulary_tsv_keeps_an_empty_spelling(spark, scratch):
    path = f"{scratch}/ranks.tsv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('Value\tConcept\n""\tSPECIES\nform\t""\n')
    assert sorted(map(tuple, read_rank_vocabulary(spark, path).collect())) == [("", "SPECIES"), ("form", None)]


def test_vocabulary_validation_names_offenders(spark):
    bad = spark.createDataFrame([("species", "SPECIES"), ("species", "GENUS"), (None, "FAMILY"), ("genus", "GENUS")],
                                "Value string, Concept string")
    with pytest.raises(ValueError) as err:
        validate_rank_vocabulary(bad)
    assert "'species'" in str(err.value) and "<null>" in str(err.value) and "genus" not in str(err.value)
    good = spark.createDataFrame([("species", "SPECIES"), ("Species", "SPECIES")], "Value string, Concept string")
    assert validate_rank_vocabulary(good).count() == 2


def test_parsed_names_from_json_keep_every_field(spark, scratch):
    path = f"{scratch}/answers.json"
    # Parser answers made up for the test, with an extra field the reader must keep.
    answers = [
        {"scientificName": "Abies alba Mill.", "type": "SCIENTIFIC", "canonicalName": "Abies alba", "parsed": True,
         "parsedPartially": False, "nomCode": "BOTANICAL"},
        {"scientificName": "Abies cf. alba", "type": "INFORMAL", "canonicalName": None, "parsed": True,
         "parsedPartially": True, "nomCode": None},
    ]
    with open(path, "w", encoding="utf-8") as f:
        json.dump(answers, f)
    df = read_parsed_names(spark, path, multiline=True)
    assert "nomCode" in df.columns
    assert dict(df.dtypes)["parsed"] == "boolean"
    assert sorted(r["scientificName"] for r in df.collect()) == ["Abies alba Mill.", "Abies cf. alba"]
    assert set(f.name for f in PARSED_NAME_SCHEMA.fields if f.name in df.columns) >= {"scientificName", "type"}


def test_parsed_names_from_json_have_every_known_field_in_order(spark, scratch):
    path = f"{scratch}/answers.jsonl"
    # Parser answers made up for the test: null fields are left out, so no answer holds an authorship.
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"type": "SCIENTIFIC", "scientificName": " Abies \\t\\"alba\\\\ ", "extra": 1}\n{"scientificName": "", "type": "NO_NAME", "canonicalName": "NA"}\n')
    df = read_parsed_names(spark, path, required=PARSED_NAME_SCHEMA.fieldNames())
    assert df.columns == [*PARSED_NAME_SCHEMA.fieldNames(), "extra"]
    assert dict(df.dtypes)["parsed"] == "boolean"
    got = sorted(map(tuple, df.select("scientificName", "type", "canonicalName", "authorship").collect()))
    assert got == [("", "NO_NAME", "NA", None), (' Abies \t"alba\\ ', "SCIENTIFIC", None, None)]
