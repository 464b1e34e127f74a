"""Declared schemas, key lists and output layouts."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B, D = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.DoubleType()


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


OCCURRENCE_FIELDS = (
    ("recordkey", L),
    ("datasetkey", S),
    ("publishingorgkey", S),
    ("basisofrecord", S),
    ("kingdom", S),
    ("phylum", S),
    ("class", S),
    ("order_", S),
    ("family", S),
    ("kingdomkey", I),
    ("phylumkey", I),
    ("classkey", I),
    ("orderkey", I),
    ("familykey", I),
    ("scientificname", S),
    ("taxonrank", S),
    ("v_kingdom", S),
    ("v_phylum", S),
    ("v_class", S),
    ("v_order", S),
    ("v_family", S),
    ("v_genus", S),
    ("v_scientificname", S),
    ("v_taxonrank", S),
    ("issue", T.ArrayType(S, True)),
    ("countrycode", S),
    ("eventdate", T.TimestampType()),
    ("lastinterpreted", T.TimestampType()),
)
OCCURRENCE_SCHEMA = struct(*OCCURRENCE_FIELDS)

# Columns the analyses cannot do without; the rest are optional.
OCCURRENCE_REQUIRED = tuple(
    name for name, _ in OCCURRENCE_FIELDS if name not in ("recordkey", "countrycode", "eventdate")
)

RANK_VOCABULARY_SCHEMA = struct(("Value", S), ("Concept", S))

PARSED_NAME_FIELDS = (
    ("scientificName", S),
    ("type", S),
    ("canonicalName", S),
    ("genusOrAbove", S),
    ("specificEpithet", S),
    ("authorship", S),
    ("rankMarker", S),
    ("parsed", B),
    ("parsedPartially", B),
)
PARSED_NAME_SCHEMA = struct(*PARSED_NAME_FIELDS)
PARSED_NAME_REQUIRED = ("scientificName", "type")

# Grouping keys of a candidate name: its full interpreted and verbatim
# classification, in output order (orderkey precedes classkey).
CANDIDATE_KEYS = (
    "kingdom", "phylum", "class", "order_", "family",
    "v_kingdom", "v_phylum", "v_class", "v_order", "v_family", "v_genus",
    "kingdomkey", "phylumkey", "orderkey", "classkey", "familykey",
    "scientificname", "v_scientificname", "publisher_rank", "taxonrank",
)
# The same keys as they appear in the output.
CANDIDATE_OUTPUT_KEYS = tuple(
    "interpreted_scientificname" if k == "scientificname" else k for k in CANDIDATE_KEYS
)
CANDIDATE_MEASURES = ("occ_count", "n_dataset", "n_publisher", "datasetkeys")

CANDIDATE_SCHEMA = struct(
    *[(k, I if k.endswith("key") else S) for k in CANDIDATE_OUTPUT_KEYS],
    ("occ_count", L), ("n_dataset", L), ("n_publisher", L), ("datasetkeys", S),
)

WANTED_SCHEMA = T.StructType(
    list(CANDIDATE_SCHEMA.fields) + [f for f in PARSED_NAME_SCHEMA.fields if f.name != "scientificName"]
)

# Keys of a release's name snapshot.
SNAPSHOT_KEYS = (
    "kingdom", "phylum", "class", "order_", "family",
    "kingdomkey", "phylumkey", "orderkey", "classkey", "familykey",
    "v_scientificname", "mapped", "taxonrank",
)
SNAPSHOT_SCHEMA = struct(
    *[(k, I if k.endswith("key") else S) for k in SNAPSHOT_KEYS], ("count", L), ("datasets", L)
)

# Columns of the backbone taxa a record belongs to, from the highest rank down.
TAXON_COLUMNS = {"KINGDOM": "kingdom", "PHYLUM": "phylum", "CLASS": "class", "ORDER": "order_", "FAMILY": "family"}

# Seven-column leaderboard of wanted names.
LEADERBOARD_COLUMNS = (
    "kingdom", "v_scientificname", "publisher_rank", "taxonrank", "occ_count", "n_dataset", "n_publisher",
)
LEADERBOARD_SCHEMA = struct(
    ("kingdom", S), ("v_scientificname", S), ("publisher_rank", S), ("taxonrank", S),
    ("occ_count", L), ("n_dataset", L), ("n_publisher", L),
)

PUBLISHER_SCHEMA = struct(("publishingorgkey", S), ("title", S), ("countrycode", S))

# What a publisher is told about its records.
FEEDBACK_SCHEMA = struct(("publishingorgkey", S), ("problem", S), ("value", S), ("records", L), ("datasetkeys", S), ("suggestion", S))
