"""Reading the delivered tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Tables are read under their declared schemas so Spark prunes columns and pushes
filters into the scan without a schema-inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardseg.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    schema = schemas.BY_NAME.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """A fingerprint of the table's files: it changes when one is added, removed or replaced.

    Names, sizes and times are listed by Spark; no file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return ":".join(map(str, state))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream table ``name`` from, be it one file or a folder of part files."""
    path = table_path(data_dir, name)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.getFileStatus(location).isDirectory():
        return path, "*.parquet"
    return data_dir, f"{name}.parquet"


def card_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_summaries")


def card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statements")


def merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchants")
