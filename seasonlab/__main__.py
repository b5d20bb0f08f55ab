"""Command line: run one job over its input and write its result.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/seasonlab \\
        -m seasonlab training_set /data/league /data/out/training_set --cutoff 30

Every job of ``seasonlab.jobs`` is a command (``--list`` shows them with their
parameters). The input is a folder of tables or, for some jobs, a CSV file. The
result is written to the output folder as parquet (or CSV with a header);
an existing output folder is refused rather than replaced. The session comes
from the launcher (master, executors, checkpoint folder) with the package
defaults added.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from seasonlab import jobs
from seasonlab.session import build_session

# Parameters of jobs that can be set from the command line.
OPTIONS = {
    "cutoff": {"type": int, "metavar": "GAMES", "help": "games of each season that the features cover"},
    "exclude": {"type": int, "nargs": "*", "metavar": "YEAR", "help": "seasons to leave out"},
    "season": {"type": int, "metavar": "YEAR", "help": "season to predict"},
    "model": {"metavar": "PATH", "help": "where the trained model is saved"},
    "labels": {"metavar": "PATH", "help": "new folder for the bare predictions, one per line"},
    "database": {"metavar": "NAME", "help": "database whose tables are replaced"},
}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of ``seasonlab.jobs`` that take a session, an input path
    and options."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        first, *rest = inspect.signature(fn).parameters
        if first == "spark" and rest and rest[0] in ("tables_dir", "rows_csv") and set(rest[1:]) <= set(OPTIONS):
            found[name] = fn
    return found


def _parser(names: Sequence[str]) -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="seasonlab", description=__doc__.split("\n")[0])
    p.add_argument("--list", action="store_true", help="print the jobs with their parameters and exit")
    p.add_argument("job", nargs="?", choices=sorted(names), metavar="JOB")
    p.add_argument("input", nargs="?", help="folder holding {name}.parquet tables, or a CSV file")
    p.add_argument("out", nargs="?", help="new folder for the result")
    p.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    for name, settings in OPTIONS.items():
        p.add_argument(f"--{name}", **settings)
    return p


def _usage(name: str, job: Callable[..., DataFrame]) -> str:
    _, _, *options = inspect.signature(job).parameters.values()
    return " ".join([name, *[f"--{o.name}" if o.default is o.empty else f"[--{o.name}]" for o in options]])


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    registry = available_jobs()
    parser = _parser(list(registry))
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(_usage(name, job) for name, job in sorted(registry.items())))
        return 0
    if not (args.job and args.input and args.out):
        parser.error("JOB, input and out are required")
    given = {name: value for name in OPTIONS if (value := getattr(args, name)) is not None}
    job = registry[args.job]
    try:
        inspect.signature(job).bind(None, args.input, **given)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    session = spark or build_session(app_name=f"seasonlab-{args.job}")
    writer = job(session, args.input, **given).write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
