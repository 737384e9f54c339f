"""Holder extracts delivered as CSV.

Columns are matched by the names in the header, in any order; ``extract_ts`` may be
missing. The file is read under the declared types (no inference), in permissive mode
with a corrupt-record column: a line with a non-numeric token in a numeric column or a
wrong field count is set aside with its text instead of failing the job or turning into
nulls. Values come back exactly: spaces and line breaks stay, and an empty text is not a null.

A quoted value may span lines. Large files are still read by many tasks (``csv_records``), be
the extract one file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardseg.sources.csv_records import csv_records
from cardseg.sources.schemas import CARD_SUMMARIES

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_line"
OPTIONAL = ("extract_ts",)
# Stands for a quoted empty text while a file is parsed; an unquoted empty field is a null.
EMPTY = "\u0001empty\u0001"


def csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "timestampFormat": TIMESTAMP_FORMAT,
        "nullValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true",
        "lineSep": "\n",
    }


def write_summaries_csv(df: DataFrame, path: str) -> None:
    """Write an extract as a folder of CSV files, each with the header, nulls as empty fields, ISO timestamps."""
    df.write.options(**csv_options(), emptyValue='""').csv(path)


def parse_summaries_csv(spark: SparkSession, path: str) -> DataFrame:
    """The declared columns plus ``_line``, the text of lines that did not parse.

    A column that the file does not have is null if it may be missing, else an error;
    columns that are not declared are left out. Files of one folder must share their header.

    Spark parses only the columns a query uses, so the parsed result must be
    written with every column (as ``load_csv_extract`` does) before malformed lines
    can be told apart.
    """
    header = spark.read.options(**csv_options()).csv(path).columns
    declared = {f.name: f for f in CARD_SUMMARIES.fields}
    missing = [c for c in declared if c not in header and c not in OPTIONAL]
    if missing:
        raise ValueError(f"the CSV header lacks: {', '.join(missing)}")
    fields = [declared.get(c, T.StructField(c, T.StringType())) for c in header]
    ddl = lambda columns: ", ".join(f"`{c.name.replace('`', '``')}` {c.dataType.simpleString()}" for c in columns)
    options = {**csv_options(), "emptyValue": EMPTY, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    titles = F.from_csv(F.lower("record"), ddl(T.StructField(c, T.StringType()) for c in header), csv_options())
    shared = F.coalesce(titles == F.struct(*[F.lit(c.lower()).alias(c) for c in header]), F.lit(False))
    is_data = F.when(~F.col("header"), True).when(shared, False).otherwise(
        F.raise_error(F.concat(F.lit("the CSV files differ in their header: "), "record")).cast("boolean")
    )
    schema = ddl([*fields, T.StructField(CORRUPT, T.StringType())])
    parsed = csv_records(spark, path).where(is_data).select(F.from_csv("record", schema, options).alias("row")).select("row.*")

    def value(field: T.StructField):
        if field.name not in header:
            return F.lit(None).cast(field.dataType).alias(field.name)
        column = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            column = F.when(column == EMPTY, "").otherwise(column)
        return column.alias(field.name)

    return parsed.select(*[value(f) for f in CARD_SUMMARIES.fields], CORRUPT)


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with the declared columns, quarantined lines with their text) of a landed parse."""
    accepted = parsed.where(F.col(CORRUPT).isNull()).select(*CARD_SUMMARIES.fieldNames())
    rejected = parsed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"))
    return accepted, rejected
