"""Run one job from the command line.

    python -m starledger JOB RAW_FOLDER [--output PATH] [--show N]

JOB is a function name in :mod:`starledger.jobs` without its ``_job``
suffix (``python -m starledger --list`` prints them).  With ``--output`` the
result is written there as Parquet; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse

from starledger import jobs
from starledger.session import build_session


def main(argv=None) -> None:
    names = sorted(n[:-4] for n in dir(jobs) if n.endswith("_job"))
    parser = argparse.ArgumentParser(prog="starledger")
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(names))
        return
    if args.job not in names or not args.raw_folder:
        parser.error(f"unknown job or missing raw folder; choose from: {', '.join(names)}")
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    df = getattr(jobs, f"{args.job}_job")(spark, args.raw_folder)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
