"""Command-line entry point for the report jobs.

    spark-submit --py-files farebox.zip -m farebox airport --input IN --output OUT [--skip-bad-lines]
    python -m farebox long-trip --input IN --output OUT
    python -m farebox stream-airport --input INBOX --output OUT --checkpoint CK [--delay "1 hour"]

Batch jobs read every file under --input and write one CSV file to
--output, replacing earlier output. Streaming jobs read the files that have
landed in --input since the last run (one per trigger), append closed
windows to --output and keep their progress in --checkpoint; run them again
to continue.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from farebox.plans import jobs
from farebox.streaming import file_jobs

BATCH = {"airport": jobs.airport_report_job, "long-trip": jobs.long_trip_report_job}
STREAM = {"stream-airport": "airport", "stream-long-trip": "long_trip"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farebox", description="Taxi-trip report jobs on Spark.")
    parser.add_argument("job", choices=sorted(BATCH) + sorted(STREAM))
    parser.add_argument("--input", required=True, help="folder of delivered trip files")
    parser.add_argument("--output", required=True, help="report folder")
    parser.add_argument("--skip-bad-lines", action="store_true", help="skip unusable lines instead of failing on any")
    parser.add_argument("--checkpoint", help="progress folder of a streaming job")
    parser.add_argument("--delay", default="0 seconds", help="lateness allowed by a streaming job")
    parser.add_argument("--files-per-trigger", type=int, default=1, help="files a streaming job reads per trigger")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"farebox-{args.job}").getOrCreate()
    if args.job in BATCH:
        BATCH[args.job](spark, args.input, args.output, on_error="drop" if args.skip_bad_lines else "raise")
    else:
        if not args.checkpoint:
            parser.error("streaming jobs need --checkpoint")
        file_jobs.run_report_job(
            spark, args.input, args.output, args.checkpoint, STREAM[args.job], args.delay, args.files_per_trigger
        )


if __name__ == "__main__":
    main()
