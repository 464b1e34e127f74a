"""taxogap: find and rank the gaps of a taxonomic backbone with Spark.

The package reads occurrence records that were matched against a backbone
taxonomy, screens the names publishers wrote, and reports which plausible
species names the backbone fails to match, how far matches fall short of the
publisher's rank, and what changed between two backbone releases.

Layout:

* ``functions``  Column expressions (predicates, rank levels, name types).
* ``operators``  DataFrame -> DataFrame building blocks (screens, joins,
  aggregates, top-k, connected components).
* ``sources``    Readers and writers for Parquet, TSV, CSV, JSON and text.
* ``plans``      End-to-end analyses composed from the operators.
* ``streaming``  Structured Streaming versions of the candidate jobs.
* ``jobs``       One ``(spark, data_dir)`` entry point per analysis.
"""

__version__ = "0.1.0"
