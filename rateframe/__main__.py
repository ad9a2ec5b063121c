"""Command line: run one job on a release folder and show or save its result.

    python -m rateframe JOB DATA_DIR [--output DIR] [--show N] [--checkpoint-dir DIR]

JOB is the name of a job function in ``rateframe.plans`` or ``rateframe.streaming``
(for example ``top_states_by_rate``); ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ("rateframe.plans.cleaning", "rateframe.plans.profiling", "rateframe.plans.features",
           "rateframe.plans.evaluation", "rateframe.plans.models", "rateframe.plans.revisions",
           "rateframe.streaming.clean_stream", "rateframe.streaming.revision_stream")


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[attr] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m rateframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints, if the session has none")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.data_dir:
        parser.error("give a job name from --list and a release folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"rateframe-{args.job}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
