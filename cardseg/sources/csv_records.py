"""The records of CSV files, cut by many tasks at once although quoted values may span lines.

Whether a line break ends a record depends on the quotes before it. So each stretch of lines
first reports how it would end if it began outside or inside a quoted value. Put in order, these
reports (one small row per stretch) tell how every stretch begins, and all are cut side by side.
A record that runs on into other stretches is joined from its pieces.
"""

from __future__ import annotations

import itertools
import re
import zlib
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardseg.session import materialize, ship_with_tasks

# A quoted value up to its closing quote; a backslash takes the next character with it.
INSIDE = r'(?:[^"\\]|\\.?)*+'
# Whole fields, then one whose quote is still open. Text after a closing quote runs to the comma.
OPEN_FIELD = rf'(?:(?:"{INSIDE}"[^,]*+|(?!")[^,]*+),)*+"{INSIDE}'
OPENS = re.compile(OPEN_FIELD, re.DOTALL)
STAYS_OPEN = re.compile(rf'{INSIDE}(?:"[^,]*+,{OPEN_FIELD})?', re.DOTALL)

STRETCH = 10_000  # lines


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a quoted value is open at the end of ``line``, given whether one was at its start."""
    if '"' not in line:
        return quoted
    return (STAYS_OPEN if quoted else OPENS).fullmatch(line) is not None


def _stretches(batches):
    """Each stretch of lines, packed, with its place in file order and how it ends."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (file, start), block in itertools.groupby(rows, key=lambda row: row[:2]):
        for number in itertools.count():
            lines = [line for _, _, line in itertools.islice(block, STRETCH)]
            if not lines:
                break
            opens, stays, closed = False, True, False
            for line in lines:
                if '"' in line:
                    opens, stays = ends_quoted(line, opens), ends_quoted(line, stays)
                    closed = closed or not stays
            # A block has more bytes than stretches, so places never meet those of the next block.
            row = {"file": file, "place": start + number, "opens": opens, "stays": stays, "closed": closed}
            yield pa.RecordBatch.from_pylist([row | {"lines": zlib.compress("\n".join(lines).encode(), 1)}])


def _open_records(ends) -> dict[int, tuple[list[int], list[int | None]]]:
    """Per file: places of stretches, and the place where the record that is open at their end began."""
    files: dict[int, tuple[list[int], list[int | None]]] = {}
    for file, place, opens, stays, closed in sorted(ends):
        places, open_after = files.setdefault(file, ([], []))
        before = open_after[-1] if open_after else None
        if before is None:
            after = place if opens else None
        else:
            after = (place if closed else before) if stays else None
        places.append(place)
        open_after.append(after)
    return files


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record`` (its text) and ``header`` (whether it is its file's first) of each record that is not blank."""
    ship_with_tasks(__name__)
    lines = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.make_valid_utf8("value").alias("line"),
    )
    # Kept, as another scan of the files might divide them into other blocks.
    stretches = materialize(
        lines.mapInArrow(_stretches, "file LONG, place LONG, opens BOOLEAN, stays BOOLEAN, closed BOOLEAN, lines BINARY")
    )
    files = _open_records(map(tuple, stretches.where("opens OR closed").drop("lines").collect()))

    def cut(batches):
        names = ["file", "began", "place", "header", "record"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string()]
        stored = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for file, place, packed in stored:
            places, open_after = files.get(file, ([], []))
            at = bisect_left(places, place)
            began = open_after[at - 1] if at else None
            quoted, header, pieces, rows = began is not None, place == 0, [], []
            for line in zlib.decompress(packed).decode().split("\n"):
                pieces.append(line)
                quoted = ends_quoted(line, quoted)
                if quoted:
                    continue
                if began is not None or pieces != [""]:
                    rows.append((file, began, place, header, "\n".join(pieces)))
                    header = False
                began, pieces = None, []
            if pieces:
                rows.append((file, place if began is None else began, place, header, "\n".join(pieces)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    found = stretches.select("file", "place", "lines").mapInArrow(
        cut, "file LONG, began LONG, place LONG, header BOOLEAN, record STRING"
    )
    whole = found.where("began IS NULL").select("record", "header")
    if all(began is None for _, open_after in files.values() for began in open_after):
        return whole
    pieces = F.array_sort(F.collect_list(F.struct("place", "record")))
    joined = found.where("began IS NOT NULL").groupBy("file", "began").agg(
        F.array_join(pieces["record"], "\n").alias("record"), F.bool_or("header").alias("header")
    )
    return whole.unionByName(joined.select("record", "header"))
