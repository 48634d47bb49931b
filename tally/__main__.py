"""Command-line entry points for the batch jobs, for ``spark-submit`` or ``python -m tally``.

    python -m tally word-count INPUT OUTPUT          # (word,count) text lines into a new folder
    python -m tally top-ads LOG [--n 3] [--skip] [--output DIR]
    python -m tally ingest-clicks LOG OUTPUT         # typed clicks and quarantine, by status

INPUT and LOG are a folder of text files or a parquet table (``*.parquet``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tally.functions.clicklog import FAIL, SKIP
from tally.plans import ads, words


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tally")
    sub = parser.add_subparsers(dest="command", required=True)
    wc = sub.add_parser("word-count", help="count words of text lines")
    wc.add_argument("input")
    wc.add_argument("output")
    top = sub.add_parser("top-ads", help="most-clicked ads per province of a click log")
    top.add_argument("log")
    top.add_argument("--n", type=int, default=ads.TOP_ADS)
    top.add_argument("--skip", action="store_true", help="drop short lines instead of failing")
    top.add_argument("--output", help="write the result as parquet here instead of showing it")
    ingest = sub.add_parser("ingest-clicks", help="typed click table plus quarantined lines")
    ingest.add_argument("log")
    ingest.add_argument("output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tally {args.command}").getOrCreate()
    if args.command == "word-count":
        words.word_count_files(spark, args.input, args.output)
    elif args.command == "top-ads":
        result = ads.top_ads_by_province(spark, args.log, args.n, SKIP if args.skip else FAIL)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.orderBy("province", "rn").show(1000, truncate=False)
    else:
        ads.ingest_click_log(ads.read_click_log(spark, args.log), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
