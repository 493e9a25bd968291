"""Run a named job from the command line.

    python -m pulseboard JOB DATA_DIR [--out PATH] [--show N] [--param NAME=VALUE ...]

JOB is a job function of ``pulseboard.plans`` (for example ``top_languages`` or
``ingest_archive``); DATA_DIR holds ``<table>.parquet`` files.  The result is
shown, or written as Parquet to ``--out``.  Parameters are passed as text, with
integers converted (``--param k=5 --param as_of=2025-03-01T00:00:00Z``).
"""

from __future__ import annotations

import argparse
import importlib

from pulseboard.session import build_session

PLAN_MODULES = ["archive_rankings", "archive_reports", "archive_care", "topic_reports", "keyed_tables", "live_boards",
                "notifications", "digests", "jobs", "consumers"]


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"pulseboard.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pulseboard", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--param", action="append", default=[])
    parser.add_argument("--master")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    job = find_job(args.job)
    spark = build_session(f"pulseboard-{args.job}", master=args.master,
                          conf={"spark.ui.enabled": "true" if args.ui else "false"})
    result = job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
