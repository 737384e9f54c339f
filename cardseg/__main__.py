"""Command line: run a job on a data folder.

    spark-submit --py-files cardseg.zip cardseg/__main__.py segment-holders /data/extract
    python -m cardseg segment-holders /data/extract --show 20
    python -m cardseg segment-csv /data/holders.csv --k 4

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings
(master, ``spark.checkpoint.dir`` and the rest) are whatever spark-submit passes.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from cardseg.plans import extracts, feeds, jobs, segments

JOBS = {
    "segment-holders": jobs.segment_holders_kmeans,
    "segment-holders-gmm": jobs.segment_holders_gmm,
    "choose-segment-count": jobs.choose_segment_count,
    "holdout": jobs.kmeans_holdout,
    "compare-models": segments.compare_models,
    "score-new-summaries": jobs.score_new_summaries,
    "segment-questions": segments.segment_questions_report,
    "clean-feed": feeds.dedupe_card_txns,
    "validate-summaries": feeds.summary_validation,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardseg", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, "segment-csv"]))
    parser.add_argument("data", help="folder holding the input tables as <name>.parquet; for segment-csv, the CSV file")
    parser.add_argument("--k", type=int, help="segment-csv: number of segments (default: chosen by silhouette)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"cardseg {args.job}").getOrCreate()
    if args.job == "segment-csv":
        result = extracts.segment_csv_extract(spark, args.data, args.k)
    else:
        result = JOBS[args.job](spark, args.data)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        logging.getLogger("cardseg").info("%s: %d rows", args.job, result.count())


if __name__ == "__main__":
    main()
