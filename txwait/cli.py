"""Run one job from the command line and write its result as Parquet.

    python -m txwait.cli JOB DATA_DIR OUTPUT_DIR [--master local[8]] [--checkpoint-dir DIR] [--set NAME=VALUE ...]

JOB is the name of a job function in ``txwait.plans.*`` or ``txwait.streaming.jobs``;
``--set`` gives one of its other parameters, as JSON or plain text, such as a
topic and an index for ``score_topic_to_index``:

    --set 'kafka_options={"kafka.bootstrap.servers": "broker:9092", "subscribe": "pending-transactions"}'
    --set target=eth-waits --set starting_offsets=latest
"""

from __future__ import annotations

import argparse
import importlib
import json

JOB_MODULES = (
    "txwait.plans.topic", "txwait.plans.activity", "txwait.plans.frames", "txwait.plans.training",
    "txwait.plans.scoring", "txwait.plans.index", "txwait.plans.mining", "txwait.streaming.jobs",
)


def find_job(name: str):
    """The job function called ``name``."""
    for mod_name in JOB_MODULES:
        fn = getattr(importlib.import_module(mod_name), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def parameter(text: str) -> tuple[str, object]:
    """NAME=VALUE as a pair; a value that isn't JSON is plain text."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job")
    p.add_argument("data_dir")
    p.add_argument("output_dir")
    p.add_argument("--master", default=None)
    p.add_argument("--checkpoint-dir", default=None)
    p.add_argument("--set", action="append", type=parameter, default=[], metavar="NAME=VALUE")
    args = p.parse_args(argv)

    from txwait.session import get_session

    spark = get_session(f"txwait-{args.job}", master=args.master, checkpoint_dir=args.checkpoint_dir)
    find_job(args.job)(spark, args.data_dir, **dict(args.set)).write.parquet(args.output_dir)
    spark.stop()


if __name__ == "__main__":
    main()
