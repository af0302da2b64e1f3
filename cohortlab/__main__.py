"""Command line: ``python -m cohortlab <job> --input DIR --output DIR``."""

from __future__ import annotations

import argparse

from cohortlab.plans.jobs import JOBS
from cohortlab.session import build_session, join_path, release_scratch


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cohortlab", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder with the input tables")
    parser.add_argument("--output", required=True, help="folder for the job's outputs")
    parser.add_argument("--csv", choices=["header", "plain"],
                        help="the input folder holds CSV files, with or without a header line; they are imported first")
    parser.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        given, options = args.input, {}
        if args.csv and args.job == "csv_source_import":
            options["header"] = args.csv == "header"
        elif args.csv:
            given = join_path(args.output, "imported")
            JOBS["csv_source_import"](spark, args.input, given, header=args.csv == "header")
        result = JOBS[args.job](spark, given, args.output, **options)
        print(f"{args.job}: {result.count()} rows written under {args.output}")
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
