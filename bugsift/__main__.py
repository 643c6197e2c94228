"""Command line: run a bugsift job on a folder of tracker tables and write its result as Parquet.

    spark-submit --py-files bugsift.zip --conf spark.checkpoint.dir=hdfs:///shared/ckpt \
        bugsift/__main__.py batch /data/tracker /data/out
    python -m bugsift job technical_term_counts /data/tracker /data/out/top_terms
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from bugsift.plans import batch_job, ingest_jobs, match_jobs, model_jobs, stream_jobs, text_jobs, workload_jobs

MODULES = (text_jobs, model_jobs, match_jobs, ingest_jobs, stream_jobs, batch_job, workload_jobs)
# Functions of (spark, tables_dir) that do not return a single DataFrame.
NOT_JOBS = {"run_batch"}


def job_names() -> dict:
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name in NOT_JOBS or name.startswith("_"):
                continue
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bugsift", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch", help="run the whole batch job (cluster report and run summary)")
    batch.add_argument("tables_dir")
    batch.add_argument("out_dir")
    one = sub.add_parser("job", help="run one job and write its result")
    one.add_argument("name", choices=sorted(job_names()))
    one.add_argument("tables_dir")
    one.add_argument("out_dir")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(job_names())))
        return 0
    spark = SparkSession.builder.appName(f"bugsift-{args.command}").getOrCreate()
    if args.command == "batch":
        result = batch_job.run_batch(spark, args.tables_dir, args.out_dir)
        print(result.report_path)
        print(result.summary_path)
    else:
        job_names()[args.name](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
