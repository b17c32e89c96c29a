"""Run one job from the command line.

    python -m emporium JOB EXPORT_FOLDER [--output FOLDER] [--format parquet] [--show N]

or the same arguments after ``spark-submit --py-files emporium.zip emporium/__main__.py``.
Without ``--output`` the first rows are shown; with it the result is written there, and an
existing folder is an error rather than being replaced.
"""

from __future__ import annotations

import argparse
import inspect

from emporium import jobs
from emporium.session import build_session


def job_names() -> list[str]:
    """Every job of :mod:`emporium.jobs`: public functions of ``(spark, source_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params == [
                "spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="emporium", description="Run one emporium job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("exports", help="folder holding the shop_* export files")
    parser.add_argument("--output", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    spark = build_session(f"emporium-{args.job}")
    result = getattr(jobs, args.job)(spark, args.exports)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
