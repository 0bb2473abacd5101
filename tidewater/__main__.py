"""Run one job over a dump folder and write its result.

    python -m tidewater <job> <source_dir> <output_dir> [--master local[8]] [--conf k=v ...]

``python -m tidewater --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from tidewater.jobs import catalogue
from tidewater.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.source_dir and args.output_dir) or args.job not in jobs:
        parser.error("give a known job, a source folder and an output folder (see --list)")
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(master=args.master, conf=conf)
    jobs[args.job](spark, args.source_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
