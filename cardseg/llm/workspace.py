"""What jobs need from the cluster: a shared folder for tables, and this package on the executors."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from cardseg.session import new_run_dir


_SENT: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let Python tasks import this package, once per application.

    The same as ``spark-submit --py-files``; nothing to do if the package came that way.
    """
    context: SparkContext = spark.sparkContext
    package = Path(__file__).resolve().parents[1]
    if context.applicationId in _SENT or not package.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="cardseg-")) / "cardseg.zip"
    with zipfile.ZipFile(archive, "w") as packed:
        for source in sorted(package.rglob("*.py")):
            packed.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _SENT.add(context.applicationId)


def set_aside(docs: DataFrame, added: list[str]) -> DataFrame:
    """``docs`` with columns named like one of ``added`` renamed, in the same order."""
    free = "_" * (1 + max(map(len, docs.columns)))
    taken = {name.lower() for name in added}
    return docs.toDF(*[free + c if c.lower() in taken else c for c in docs.columns])


class Workspace:
    """A folder of this run under ``spark.checkpoint.dir``.

    A written table cuts the lineage: it survives lost executors, is computed once
    however often it is read, and later scans take only the columns they need.
    """

    def __init__(self, spark: SparkSession, job: str):
        send_package(spark)
        self.spark = spark
        self.root = new_run_dir(spark, job)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` under ``name`` and return the written table."""
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables of this run that no result reads any more."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
