"""Where jobs keep their intermediate and output tables.

Jobs write to the shared folder that the cluster names in ``spark.checkpoint.dir``
(every executor must reach it). Only a local session without that setting gets a
folder of its own, created here for the life of the process.
"""

from __future__ import annotations

import sys
import tempfile
import time
import uuid

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="cardseg-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/cardseg/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used for tables that iterative fits scan many times: the copy survives the
    loss of an executor and keeps every later plan short.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_with_tasks(module_name: str) -> None:
    """Pickle the named module's functions by value into Python tasks.

    Executors then need only pyspark, numpy and pandas installed, not this package.
    """
    module = sys.modules.get(module_name)
    if module is not None and module_name not in _SHIPPED:
        cloudpickle.register_pickle_by_value(module)
        _SHIPPED.add(module_name)
