"""Run one job from the command line.

    python -m payscope <job> <data_dir> [--out PATH] [--show N] [--master URL]

``data_dir`` holds one ``<table>.parquet`` per table. With ``--out`` the result
is written as Parquet; otherwise the first rows are shown. ``python -m
payscope --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from payscope.plans import answers, deliveries, embed, explain, profile, search, store, streams, train, velocity

_MODULES = (profile, store, search, explain, embed, train, streams, velocity, answers, deliveries)
# Readers and building blocks of the plan modules that are not jobs themselves.
_HELPERS = {"transactions", "batches", "pairs", "justification_log", "search_index", "search_queries", "ivf_lists",
            "searched", "nearest", "prompts_for", "hit_texts", "all_payments", "logged_answers", "loaded_transactions",
            "loaded_batches", "labelled_payment_texts"}


def jobs() -> dict:
    """Every job function of the plan modules: public functions taking (spark, data_dir)."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    out["strip_prompt"] = out.pop("strip_prompt_job", explain.strip_prompt_job)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="payscope", description="Run one payscope job over a data folder.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result to this new folder as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; use --list")
    from pyspark.sql import SparkSession

    from payscope.session import apply_conf

    builder = SparkSession.builder.appName(f"payscope-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    apply_conf(spark)
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
