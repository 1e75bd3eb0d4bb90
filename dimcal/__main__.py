"""Run one job from the command line and write its result.

    python -m dimcal report_jobs.employee_details /data/hr /data/out/report \\
        --checkpoint-dir hdfs:///shared/checkpoints --input-gb 500

The job is named ``<module>.<function>`` from :mod:`dimcal.plans`; it reads its tables from
the given folder and its result is written as Parquet to the output folder, which must not
exist yet. ``--set as_of=2024-07-01`` gives a job parameter another value than its default. Inside ``spark-submit`` the session's own settings apply; the options below only
fill in what is missing.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from dimcal.session import build_session

GIB = 1024**3


def _job(name: str):
    module_name, _, function = name.partition(".")
    if not function:
        raise SystemExit("name the job as <module>.<function>, for example report_jobs.employee_details")
    module = importlib.import_module(f"dimcal.plans.{module_name}")
    job = getattr(module, function, None)
    if not callable(job):
        raise SystemExit(f"no job {function!r} in dimcal.plans.{module_name}")
    return job


def _parameters(job, settings: list[str]) -> dict[str, object]:
    """Job parameters from ``name=value`` texts; dates and whole numbers are recognised."""
    known, found = list(inspect.signature(job).parameters)[2:], {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise SystemExit(f"the job has no parameter {name!r}; it has: {', '.join(known) or 'none'}")
        found[name] = value
        for read in (int, dt.date.fromisoformat, dt.datetime.fromisoformat):
            try:
                found[name] = read(value)
                break
            except ValueError:
                pass
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dimcal", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in dimcal.plans")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--checkpoint-dir", required=True, help="shared folder for checkpoints and work tables")
    parser.add_argument("--input-gb", type=float, default=100.0, help="approximate input size, sizes partitions")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8] (default: from spark-submit)")
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a job parameter, such as as_of=2024-07-01"
    )
    args = parser.parse_args(argv)

    job = _job(args.job)
    parameters = _parameters(job, args.set)
    spark = build_session(
        f"dimcal {args.job}", args.checkpoint_dir, int(args.input_gb * GIB), master=args.master
    )
    job(spark, args.tables_dir, **parameters).write.parquet(args.output)


if __name__ == "__main__":
    main()
