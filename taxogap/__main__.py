"""Run one analysis from the command line.

    python -m taxogap candidate_names /data/release --show 20
    python -m taxogap wanted_names /data/release --output /shared/out/wanted --format parquet
    python -m taxogap name_snapshot_write /data/release --set root=/shared/snapshots --set release_date=20260410
    python -m taxogap wanted_names /data/release --place occurrence=prod.occurrence --place parsed_name=/in/names.json
    python -m taxogap --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from taxogap import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_") and "spark" in inspect.signature(fn).parameters
    }


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="taxogap", description="Run one taxonomic-gap analysis with Spark.")
    parser.add_argument("job", nargs="?", help="analysis name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as root or release_date")
    parser.add_argument("--place", action="append", default=[], metavar="TABLE=SOURCE", help="another place of an input: catalog table, TSV or JSON")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list:
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("give a job name and a data folder, or --list")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see --list")

    options = dict(pair.split("=", 1) for pair in args.set)
    wanted = inspect.signature(found[args.job]).parameters
    if unknown := sorted(set(options) - set(wanted)):
        parser.error(f"{args.job} has no parameter {', '.join(unknown)}")
    kinds = {name: next((kind for kind in (int, float) if kind.__name__ in str(wanted[name].annotation)), str) for name in options}
    options = {name: kinds[name](value) for name, value in options.items()}

    from taxogap.settings import builder

    spark = builder(f"taxogap-{args.job}", master=args.master).getOrCreate()
    with jobs.places_of_tables(dict(pair.split("=", 1) for pair in args.place)):
        result = found[args.job](spark, args.data_dir, **options)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
