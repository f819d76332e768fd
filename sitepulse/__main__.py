"""Run one job from the command line and store its result.

    python -m sitepulse <job> <data_root> <output_folder> [--hub ID [--site NUMBER]] [--format parquet|json|csv]

or, on a cluster, `spark-submit` a script that calls `main()`. The result is
written to <output_folder>/<job>; jobs that store tables themselves also write
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sitepulse.jobs import JOBS, apply_recommended_conf, rows_of_site


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sitepulse", description="Run one sitepulse job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the input tables, one <name>.parquet each")
    parser.add_argument("out", help="folder for the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--hub", type=int, help="read this hub only")
    parser.add_argument("--site", type=int, help="keep the rows of this site, by its number in the hub")
    args = parser.parse_args(argv)
    if args.site is not None and args.hub is None:
        parser.error("--site needs --hub")

    spark = SparkSession.builder.appName(f"sitepulse-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    job = JOBS[args.job]
    result = job(spark, args.root) if args.hub is None else rows_of_site(job, spark, args.root, args.hub, args.site)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(f"{args.out.rstrip('/')}/{args.job}")


if __name__ == "__main__":
    main()
