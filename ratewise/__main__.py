"""Run one job from the command line.

    python -m ratewise list
    python -m ratewise run recommend /data/rating-service --out /data/out/recommend
    spark-submit --master yarn -m ratewise run word_count /data/rating-service --out s3://bucket/wc

``run`` reads the job's tables from the data folder and writes its result as
Parquet to ``--out`` (or prints the first rows with ``--show``).  On a cluster the
session comes from ``spark-submit``; locally one is built with ``--master``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ratewise.plans import flow, graph, matrix, models, ratings, recommender, text, uploads, vectors

MODULES = (text, ratings, recommender, uploads, vectors, matrix, flow, graph, models)


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ratewise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--mode", default="errorifexists", help="save mode for --out")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="master URL when no session is configured")
    words = sub.add_parser("count-words", help="count the words of a folder of text files")
    words.add_argument("input", help="folder to read, with its subfolders")
    words.add_argument("output", help="new folder for word<TAB>count lines")
    words.add_argument("--master", default=None, help="master URL when no session is configured")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.command == "run" and args.job not in registry:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from ratewise.session import build_session, ensure_checkpoint_dir
    if args.master:
        spark = build_session(args.master)
    else:
        spark = SparkSession.builder.getOrCreate()
        ensure_checkpoint_dir(spark)
    if args.command == "count-words":
        text.count_words_in_files(spark, args.input, args.output)
        return 0
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode(args.mode).parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
