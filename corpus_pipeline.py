"""From raw documents to training tokens.

Each stage reads all that the one before it kept, and its result is written as Parquet
and read again, so a lost executor repeats one stage at most:

1. quality: documents that the learned score rejects go;
2. near duplicates: of each class of near copies, the first document stays;
3. decontamination: documents that hold benchmark passages go;
4. mixing: each source's documents are taken as often as its target weight asks;
5. token files: what is left becomes memory-mapped token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardseg.llm.decontamination import clean_documents
from cardseg.llm.mixing import mixed_documents
from cardseg.llm.near_duplicates import first_of_each_class
from cardseg.llm.quality import good_documents
from cardseg.llm.token_files import tokenized
from cardseg.llm.workspace import Workspace
from cardseg.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return good_documents(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return first_of_each_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return tokenized(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    work = Workspace(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.table(name, stage(spark, docs, data_dir))
    return docs
