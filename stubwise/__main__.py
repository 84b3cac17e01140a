"""Command line: run one job over a folder of input tables.

    python -m stubwise JOB --tables DIR --out DIR [--master URL]

JOB is one of: ingest, apply-edits, test-discovery, stub-discovery,
import-localization, plan, suite-evaluation, outcomes.
"""

from __future__ import annotations

import argparse
import json

from stubwise.plans.jobs import JOBS
from stubwise.session import build_session, checkpoint_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stubwise")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder of input Parquet tables")
    parser.add_argument("--out", required=True, help="folder for the job's tables")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints when spark.checkpoint.dir is unset")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if checkpoint_dir(spark) is None and args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    print(json.dumps(JOBS[args.job](spark, args.tables, args.out)))


if __name__ == "__main__":
    main()
