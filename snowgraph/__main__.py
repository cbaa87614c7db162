"""Run one job and write its result as Parquet.

    python -m snowgraph list
    python -m snowgraph run lecturer_reach --root /data/campus --out /results/reach \\
        --param k=20
"""

from __future__ import annotations

import argparse
import ast
import sys

from snowgraph.jobs import JOBS
from snowgraph.session import build_session


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snowgraph")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--root", required=True, help="folder holding the tables")
    run.add_argument("--out", required=True, help="where to write the result (Parquet)")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    result.write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
