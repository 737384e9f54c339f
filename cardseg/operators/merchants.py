"""Merchant name keys, so that chains registered twice roll up together."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from cardseg.session import ship_with_tasks


def normalise_name(name: str | None) -> str | None:
    """Unicode NFC, trimmed, inner white space collapsed to one space, case-folded."""
    if name is None:
        return None
    text = unicodedata.normalize("NFC", name)
    return " ".join(text.split()).casefold()


@pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    # Spark has no NFC normalisation or full Unicode case folding; this runs on Arrow batches.
    return names.map(normalise_name, na_action="ignore")


def merchant_name_keys(merchants: DataFrame) -> DataFrame:
    """Per merchant: its name key, the smallest id sharing the key, and how many ids share it."""
    ship_with_tasks(__name__)
    keyed = merchants.select("merchant_id", name_key("merchant_name").alias("name_key"))
    # Partitions hold the ids of one name, a handful for a chain registered twice.
    w = Window.partitionBy("name_key")
    return keyed.select(
        "merchant_id",
        "name_key",
        F.min("merchant_id").over(w).alias("canonical_id"),
        F.count(F.lit(1)).over(w).alias("ids_sharing"),
    )
