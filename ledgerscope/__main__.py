"""Run one named job over a folder of tables and write its result.

    python -m ledgerscope monthly_spikes /data/ledger /data/out/monthly_spikes
    python -m ledgerscope --list

The folder holds one ``<table>.parquet`` per table. The result is written as
Parquet (or CSV with a header when ``--csv`` is given). Set the session's
``spark.checkpoint.dir`` to a shared folder when running on a cluster, and
``ledgerscope.salt`` for jobs that pseudonymize names.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import jobs, reports
from .session import build_session


def available() -> dict:
    """Every job that takes ``(spark, folder)``, by name."""
    out = {}
    for module in (reports, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder of <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.folder or not args.output:
        parser.error("give a known job name, a table folder and an output path")
    spark = build_session(f"ledgerscope-{args.job}")
    result = registry[args.job](spark, args.folder)
    writer = result.write.mode("overwrite")
    if args.csv:
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
