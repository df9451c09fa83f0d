"""Run one job from the command line.

    spark-submit --py-files pulseboard.zip -m pulseboard <job> <tables folder> [<output>]
    python -m pulseboard <job> <tables folder> [<output>]

Without an output path the first rows are printed; with one, the result is written there
as Parquet (a new folder; an existing path is an error). `--set as_of=2025-06-30` gives a
job another reporting date, `--set partner_id=7` reports on one partner, and `--current`
reads the tables as earlier jobs left them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pulseboard import data_jobs, jobs
from pulseboard.session import get_session
from pulseboard.sources.io import current_tables, output_root


def job_names() -> list[str]:
    """Public functions of the job modules taking (spark, root) and perhaps parameters."""
    names = set()
    for module in (jobs, data_jobs):
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", "") == module.__name__
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]):
                names.add(name)
    return sorted(names)


def _parameter(text: str) -> tuple[str, int | str]:
    name, _, value = text.partition("=")
    return name, int(value) if value.isdecimal() else value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pulseboard", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without output")
    parser.add_argument("--set", type=_parameter, action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, such as as_of, days or partner_id")
    parser.add_argument("--current", action="store_true",
                        help="read the newest tables published by earlier jobs, if there are any")
    args = parser.parse_args(argv)
    spark = get_session()
    tables = current_tables(spark, output_root(spark), args.tables) if args.current else args.tables
    fn = getattr(jobs, args.job, None) or getattr(data_jobs, args.job)
    df = fn(spark, tables, **dict(args.set))
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
