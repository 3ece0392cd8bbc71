"""Run one job from the command line.

    python -m jobscope <job> <source_dir> [--output PATH] [--rows N] [--progress PATH]

``<job>`` is a function of ``jobscope.plans`` (for example ``skill_counts``,
``kmeans_report`` or ``stream_upsert_current_postings``); ``--list`` lists
them. The result is shown, or written as Parquet to ``--output``. Session
settings come from the environment (``spark-submit`` or defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from jobscope.plans import datasets, feed, files, postings, streams


def jobs() -> dict:
    found = {}
    for module in (postings, feed, files, datasets, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "source_dir"] and params[2:] in ([], ["folder"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jobscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--progress", help="folder where a stream job keeps its progress and table, to continue there")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(f"{n}: {(f.__doc__ or '').strip().splitlines()[0]}" for n, f in sorted(registry.items())))
        return 0
    if args.job not in registry or not args.source_dir:
        parser.error(f"unknown job or missing source_dir: {args.job}")
    spark = SparkSession.builder.appName(f"jobscope-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.source_dir, **({"folder": args.progress} if args.progress else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
