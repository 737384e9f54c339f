"""Holder extracts delivered as CSV files: loading, and segmentation straight from the file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardseg import KEY
from cardseg.operators.plane import build_plane
from cardseg.plans import segments
from cardseg.plans.tables import PublishedTable
from cardseg.session import shared_dir
from cardseg.sources.csv import parse_summaries_csv, split_parsed

log = logging.getLogger(__name__)


def load_csv_extract(spark: SparkSession, csv_path: str) -> DataFrame:
    """Parse the CSV under the declared types, land it as Parquet, quarantine malformed lines.

    Landing parses every column of every line exactly once; the accepted rows are
    then read from the landed table and malformed lines are published with their
    text to the ``csv_quarantine`` table.
    """
    root = f"{shared_dir(spark)}/cardseg/tables"
    landed = spark.read.parquet(PublishedTable(spark, f"{root}/csv_landing").publish(parse_summaries_csv(spark, csv_path)))
    accepted, rejected = split_parsed(landed)
    PublishedTable(spark, f"{root}/csv_quarantine").publish(rejected)
    return accepted


def segment_csv_extract(spark: SparkSession, csv_path: str, k: int | None = None) -> DataFrame:
    """Segment the complete holders of a CSV extract and publish the segment table.

    Without ``k``, the segment count with the best silhouette among 2 to 9 is taken (3 if
    none has a silhouette), and every candidate's silhouette and cost are reported. An
    extract without ``extract_ts`` is one delivery: equal rows of a holder count once,
    and a holder with different rows is left out.
    """
    extract = load_csv_extract(spark, csv_path)
    extract = extract.withColumn("extract_ts", F.coalesce("extract_ts", F.timestamp_seconds(F.lit(0))))
    plane = build_plane(extract, keep=segments.REPORT_COLUMNS)
    counts = plane.row_counts().first()
    log.info("extract rows: total %s, current %s, complete %s", counts["total"], counts["current"], counts["complete"])
    if k is None:
        sweep = segments.sweep_plane(plane).collect()
        for row in sweep:
            log.info("k = %s: silhouette %s, cost %s", row["k"], row["silhouette"], row["cost"])
        k = segments.choose_from_sweep(sweep)["silhouette"][0] or 3
    found = segments.segment_plane(plane, k)
    out = plane.points.select(KEY, F.lit(k).alias("k"), found.segment().cast("int").alias("segment"), "pc1", "pc2")
    table = PublishedTable(spark, f"{shared_dir(spark)}/cardseg/tables/segments_csv")
    return spark.read.parquet(table.publish(out))
