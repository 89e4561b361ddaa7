"""Run one job from the command line and write its result as parquet.

    python -m tessera <job> <tables_dir> <out_dir> [--master local[8]]

``<job>`` is the name of a ``run_<job>`` function in ``tessera.plans`` (for example
``products_to_buy`` or ``load_product_history``); ``python -m tessera --list`` prints them.
``<out_dir>`` must be new: nothing is overwritten.
Jobs that publish tables write them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tessera.plans import approx, loads, models, orders, privacy, purchasing, quality, sales, service, warehouse

MODULES = (orders, purchasing, service, warehouse, sales, loads, quality, privacy, approx, models)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.startswith("run_"):
                found[name.removeprefix("run_")] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--root", default=None, help="folder of the published tables; a load continues from what it holds")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not (args.tables_dir and args.out_dir):
        parser.error(f"unknown job or missing folders; jobs: {', '.join(sorted(available))}")
    from tessera.session import build_session
    spark = build_session(args.master, f"tessera-{args.job}")
    job = available[args.job]
    options = {"root": args.root} if args.root and "root" in inspect.signature(job).parameters else {}
    job(spark, args.tables_dir, **options).write.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
