"""Command line: run one named job over a folder of tables.

    python -m starfit <job> --data DIR [--out DIR] [--master local[8]] [--show N]

``<job>`` is any job function of ``starfit.plans`` (for example
``model_comparison`` or ``rating_analysis_run``). Jobs that store tables
take ``--out`` as their output folder; for other jobs ``--out`` stores the
result as a committed table version named after the job.
"""

from __future__ import annotations

import argparse
import inspect

from starfit.plans import archives, catalog, ingest, models, reports, splits, streams, summaries, tuning
from starfit.session import build_session
from starfit.sources import sinks

MODULES = [archives, catalog, ingest, models, reports, splits, streams, summaries, tuning]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starfit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master)
    params = inspect.signature(job).parameters
    kwargs = {}
    for key in ("out_root", "store_root", "model_root"):
        if args.out and key in params:
            kwargs[key] = args.out
    result = job(spark, args.data, **kwargs)
    if args.out and not kwargs and hasattr(result, "write"):
        print(sinks.write_table(result, args.out, args.job))
    elif hasattr(result, "show"):
        result.show(args.show, truncate=False)
    else:
        print(result)


if __name__ == "__main__":
    main()
