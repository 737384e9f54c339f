"""Stages that only drop rows return the given columns as they are, whatever their names."""

from cardseg.llm.decontamination import clean_documents
from cardseg.llm.near_duplicates import first_of_each_class
from cardseg.llm.quality import good_documents

WORDS = " ".join(f"word{i}" for i in range(30))
ROWS = [(1, WORDS, "a", "b", 5, "c"), (2, "plain text of its own", None, "d", 6, None), (3, None, "e", None, None, "f")]
SCHEMA = "doc_id LONG, text STRING, Score STRING, row_key STRING, n_words INT, `found items` STRING"


def test_given_columns_stay(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "doc_id LONG, quality INT")
    items = spark.createDataFrame([("i", "something else entirely")], "item_id STRING, text STRING")
    for kept in (good_documents(docs, labels), first_of_each_class(docs), clean_documents(docs, items)):
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect())) == ROWS
