"""Run one job from the command line and write its result as Parquet.

    python -m tickerlens operators.reports.daily_trend_job /lake/market /tmp/out --master local[8]

The job is named as ``<module>.<function>`` under ``tickerlens`` (the
``operators.`` or ``plans.`` prefix may be left out for operators); it is
called with the session and the input folder, and its rows are written to the
output folder, which must not exist yet. Jobs with a period, a list of symbols or a
warehouse to append to take them as options:

    python -m tickerlens transform.load_staged_period_job /lake/market /tmp/out \\
        --from-date 2024-01-29 --to-date 2024-02-26 --target /lake/warehouse/fact_history
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from tickerlens.session import build_session


def resolve(name: str):
    module, _, function = name.rpartition(".")
    for prefix in ("tickerlens.", "tickerlens.operators.", "tickerlens.plans."):
        try:
            return getattr(importlib.import_module(prefix + module), function)
        except (ImportError, AttributeError):
            continue
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, e.g. reports.daily_trend_job")
    parser.add_argument("input", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    chosen = parser.add_argument_group("job options")
    chosen.add_argument("--from-date", help="first day of the period, YYYY-MM-DD")
    chosen.add_argument("--to-date", help="day after the period, YYYY-MM-DD")
    chosen.add_argument("--symbols", help="comma-separated symbols; all when left out")
    chosen.add_argument("--target", help="warehouse folder to append to")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    options = {name: value for name in ("from_date", "to_date", "symbols", "target")
               if (value := getattr(args, name)) is not None}
    unknown = options.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = build_session(app_name=f"tickerlens {args.job}", master=args.master)
    job(spark, args.input, **options).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
