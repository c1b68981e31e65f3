"""Run one job from the command line.

    python -m credence JOB FOLDER [--set NAME=VALUE ...] [--output PATH] [--show N] [--master URL]

JOB is a function of ``credence.jobs`` (for example ``split_class_counts``); FOLDER holds the
tables (``articles.parquet``, ``predictions.parquet``, ...). ``--set`` gives a parameter of the job,
such as ``--set term=senate --set pages=2`` or ``--set ids=[17,40]``; a text that reads as a number
needs double quotes. With ``--output`` the result is
written as Parquet to a new folder at PATH (which must not exist yet); otherwise its first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect
import json

from credence import jobs
from credence.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]}


def parameter(text: str) -> tuple[str, object]:
    """Name and value of ``NAME=VALUE``; numbers, lists and null are read as JSON, the rest as text."""
    name, given, value = text.partition("=")
    if not given:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    runnable = available_jobs()
    parser = argparse.ArgumentParser(prog="credence", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("folder")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", type=parameter)
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    unknown = {name for name, _ in args.set} - set(inspect.signature(runnable[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = build_session(master=args.master)
    result = runnable[args.job](spark, args.folder, **dict(args.set))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
