"""Published tables: each write is a new version folder, made visible by one manifest row.

A job writes its result into a fresh folder and only then appends one row
(version, path, time) to the table's ``_versions`` log; readers take the newest
logged version. A failed or repeated attempt therefore never exposes partial
output, and nothing is ever deleted: replacing a table means publishing a newer
version. Streams use their micro-batch id as the version, which makes a replayed
batch a no-op.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG = "_versions"


class PublishedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version STRING, path STRING, published_ts TIMESTAMP").parquet(
                f"{self.root}/{LOG}"
            )
        except AnalysisException:
            return None

    def latest(self) -> tuple[str, str] | None:
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max(F.struct("version", "path")).alias("v")).first()["v"]
        return None if row is None else (row["version"], row["path"])

    def latest_before(self, version: str) -> tuple[str, str] | None:
        """The newest logged version older than ``version``."""
        log = self._log()
        if log is None:
            return None
        row = log.where(F.col("version") < version).agg(F.max(F.struct("version", "path")).alias("v")).first()["v"]
        return None if row is None else (row["version"], row["path"])

    def has_version(self, version: str) -> bool:
        log = self._log()
        return log is not None and log.where(F.col("version") == version).limit(1).count() > 0

    def publish(self, df: DataFrame, version: str | None = None, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version and log it; returns the version's folder."""
        seconds, nanos = divmod(time.time_ns(), 10**9)  # one reading: versions sort in time order
        version = version or time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds)) + f"-{nanos:09d}"
        path = f"{self.root}/v={version}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame(
            [(version, path, dt.datetime.now(dt.timezone.utc))], "version STRING, path STRING, published_ts TIMESTAMP"
        )
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/{LOG}")
        return path

    def read(self) -> DataFrame | None:
        latest = self.latest()
        return None if latest is None else self.spark.read.parquet(latest[1])


def append_rows(df: DataFrame, path: str) -> None:
    """Append to a results table (append never removes earlier rows)."""
    df.write.mode("append").parquet(path)
