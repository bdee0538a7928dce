"""Run one job from the command line.

    python -m cinemetrics movies.top_movies_by_watches /data/tables --n 20 --show 20
    spark-submit -m cinemetrics users.user_profiles /data/tables --out /data/out/profiles

The job is ``<module>.<function>`` of :mod:`cinemetrics.plans` (or
``streaming.<function>`` of :mod:`cinemetrics.streaming.jobs`); extra
``--name value`` pairs become keyword arguments (JSON values such as ``10`` or
``[1, 2]`` are decoded, anything else is passed as text). The result is shown
(``--show N``) or written as Parquet to a new folder (``--out PATH``).
"""

from __future__ import annotations

import argparse
import importlib
import json
import sys

from pyspark.sql import SparkSession


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    if module_name == "streaming":
        module = importlib.import_module("cinemetrics.streaming.jobs")
        if not hasattr(module, function_name):
            module = importlib.import_module("cinemetrics.streaming.service")
    else:
        module = importlib.import_module(f"cinemetrics.plans.{module_name}")
    return getattr(module, function_name)


def parse_params(extra: list[str]) -> dict:
    if len(extra) % 2:
        raise SystemExit("parameters come in --name value pairs")
    params = {}
    for key, raw in zip(extra[::2], extra[1::2]):
        if not key.startswith("--"):
            raise SystemExit(f"expected --name, got {key}")
        try:
            value = json.loads(raw)
        except json.JSONDecodeError:
            value = raw
        params[key[2:].replace("-", "_")] = value
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinemetrics", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=None)
    parser.add_argument("--out", default=None)
    args, extra = parser.parse_known_args(argv)
    spark = SparkSession.builder.appName(f"cinemetrics {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.tables_dir, **parse_params(extra))
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
