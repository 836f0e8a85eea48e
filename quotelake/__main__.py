"""Run one job from the command line.

    python -m quotelake JOB ROOT [--out PATH] [--format parquet|csv|json] [--show N]
                        [--master URL] [--checkpoint-dir DIR]

ROOT is the folder of stored tables ({ROOT}/{table}.parquet). With --out the result is
written there (overwriting it); otherwise the first N rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from quotelake.jobs import bars, returns, runs, streams, ticks
from quotelake.session import build_session

_MODULES = (bars, ticks, returns, runs, streams)


def find_job(name: str):
    for module in _MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quotelake", description="Run one quotelake job.")
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    args = parser.parse_args(argv)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, **conf)
    result = find_job(args.job)(spark, args.root)
    if args.out:
        writer = result.write.mode("overwrite")
        writer = writer.option("header", "true") if args.format == "csv" else writer
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
