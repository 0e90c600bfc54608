"""Command line: run one batch job over a folder of raw tables.

    python -m tidemark JOB DATA_DIR [--out FOLDER] [--show N] [--master URL]

With ``--out`` the result is written as Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse

from tidemark.plans.catalog import JOBS
from tidemark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
