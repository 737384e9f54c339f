"""CSV extracts: exact values, columns by name, and segmentation straight from the file."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardseg import FEATURES, KEY
from cardseg.plans import feeds, jobs, segments, streams
from cardseg.plans.extracts import load_csv_extract, segment_csv_extract
from cardseg.plans.tables import PublishedTable
from cardseg.session import shared_dir
from cardseg.sources.csv import parse_summaries_csv, write_summaries_csv
from cardseg.sources.schemas import CARD_SUMMARIES
from cardseg.sources.tables import card_summaries, card_txns


def test_values_round_trip_exactly(spark, tmp_path):
    stamp = dt.datetime(2027, 1, 2, 3, 4, 5, 678901)
    row = lambda key, v: (key, *[v] * 10, 1, 2, *[v] * 4, 6, stamp)
    rows = [row(" C 1 ", 0.1), row("", -1e-300), row('a,"b"', None), row("C2", float("inf"))]
    rows += [row("a\nb", 1.5), row('two\n\n"lines"\r\n', 2.5), row("\n", None)]
    write_summaries_csv(spark.createDataFrame(rows, CARD_SUMMARIES), f"{tmp_path}/csv")
    assert sorted(map(str, load_csv_extract(spark, f"{tmp_path}/csv").collect())) == sorted(
        map(str, spark.createDataFrame(rows, CARD_SUMMARIES).collect())
    )


def test_a_bad_line_spoils_no_other(spark, tmp_path):
    # Made-up delivery lines for the test: the first and the last are good.
    names = ",".join(f.name for f in CARD_SUMMARIES.fields)
    good = lambda key: ",".join([key, *["1.5"] * 10, "2", "3", *["4.0"] * 4, "12", "2027-01-02T01:00:00.000000Z"])
    lines = [names, good('"line one\nline two"'), good("C2").replace("1.5", "n/a", 1), "C3,1.5", good("C4")]
    (tmp_path / "extract.csv").write_text("\n".join(lines) + "\n")
    assert [r[KEY] for r in load_csv_extract(spark, f"{tmp_path}/extract.csv").collect()] == ["line one\nline two", "C4"]
    rejected = PublishedTable(spark, f"{shared_dir(spark)}/cardseg/tables/csv_quarantine").read()
    assert sorted(r["line"].strip() for r in rejected.collect()) == sorted(lines[2:4])


def test_every_partition_writes_its_own_file(spark, sf0001, tmp_path):
    summaries = card_summaries(spark, sf0001)
    write_summaries_csv(summaries.repartition(3), f"{tmp_path}/csv")
    assert len(list(tmp_path.glob("csv/*.csv"))) == 3
    assert sorted(map(str, load_csv_extract(spark, f"{tmp_path}/csv").collect())) == sorted(map(str, summaries.collect()))


@pytest.mark.parametrize("block", [150, 4000])
def test_one_file_is_read_by_many_tasks(spark, tmp_path, block):
    # Made-up ids full of the characters that CSV must quote or escape.
    draw = random.Random(block)
    ids = ["".join(draw.choices('ab ,"\\\n\ré', k=draw.randrange(1, 40))) for _ in range(300)] + ["\n" * 9000]
    rows = [(key, *[1.5] * 10, 1, 2, *[None] * 4, 6, dt.datetime(2027, 1, 2)) for key in ids]
    write_summaries_csv(spark.createDataFrame(rows, CARD_SUMMARIES).coalesce(1), f"{tmp_path}/csv")
    assert len(list(tmp_path.glob("csv/*.csv"))) == 1
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        parsed = parse_summaries_csv(spark, f"{tmp_path}/csv").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert sorted(r[KEY] for r in parsed) == sorted(ids) and {r["_line"] for r in parsed} == {None}
    tasks = [r["task"] for r in parsed]
    assert max(map(tasks.count, set(tasks))) < len(ids) / 2


def test_files_of_one_folder_share_their_header(spark, sf0001, tmp_path):
    holders = card_summaries(spark, sf0001).limit(5)
    write_summaries_csv(holders.coalesce(1), f"{tmp_path}/csv")
    holders.select(*reversed(holders.columns)).coalesce(1).write.mode("append").csv(f"{tmp_path}/csv", header=True)
    with pytest.raises(Exception, match="header"):
        load_csv_extract(spark, f"{tmp_path}/csv")


def test_segments_from_a_file_in_any_column_order(spark, sf0001, tmp_path):
    holders = segments.current_summaries_table(spark, sf0001).drop("extract_ts")
    write_summaries_csv(holders, f"{tmp_path}/plain")
    write_summaries_csv(holders.select(*reversed(holders.columns)), f"{tmp_path}/reversed")
    first, second = (sorted(map(tuple, segment_csv_extract(spark, f"{tmp_path}/{x}", 4).collect())) for x in ("plain", "reversed"))
    assert first == second and {r[1] for r in first} == {4} and {r[2] for r in first} == {0, 1, 2, 3}
    three = {r[KEY]: r["segment"] for r in segment_csv_extract(spark, f"{tmp_path}/plain", 3).collect()}
    assert three == {r[KEY]: r["segment"] for r in jobs.segment_holders_kmeans(spark, sf0001).collect()}
    write_summaries_csv(holders.drop("BALANCE"), f"{tmp_path}/short")
    with pytest.raises(ValueError, match="BALANCE"):
        load_csv_extract(spark, f"{tmp_path}/short")


@pytest.fixture()
def folder_tables(spark, sf0001, tmp_path):
    """The tables as folders of several part files."""
    card_summaries(spark, sf0001).repartition(3).write.parquet(f"{tmp_path}/card_summaries.parquet")
    card_txns(spark, sf0001).repartition(3).write.parquet(f"{tmp_path}/card_txns.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("name", ["stream_score_summaries", "stream_segment_counts", "stream_daily_spend", "stream_weekly_spend_watermark"])
def test_streams_read_folders_of_part_files(spark, sf0001, folder_tables, name):
    whole, parts = (getattr(streams, name)(spark, d).collect() for d in (sf0001, folder_tables))
    rounded = lambda rows: sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in rows)
    assert whole and rounded(whole) == rounded(parts)


def _holders(spark, tmp_path, rows):
    path = f"{tmp_path}/{len(rows)}-{abs(hash(str(rows)))}"
    full = [(f"C{i}", *[float(v) for v in r[:10]], int(r[10]), int(r[11]), *[float(v) for v in r[12:16]], int(r[16]), dt.datetime(2027, 1, 1)) for i, r in enumerate(rows)]
    spark.createDataFrame(full, CARD_SUMMARIES).write.parquet(f"{path}/card_summaries.parquet")
    return path


def test_a_constant_feature_changes_nothing(spark, tmp_path):
    vary = lambda i, c: [c] + [(i * p) % 11 + 1 for p in range(1, 17)]
    results = []
    for constant in (0.1, 1.0):
        path = _holders(spark, tmp_path, [vary(i, constant) for i in range(30)])
        scaled = segments.scaled_features(spark, path).where("position = 0").collect()
        assert {r["scaled"] for r in scaled} == {0.0}
        fitted = [(r["loading"], r["explained_variance"]) for r in sorted(segments.pca_fit(spark, path).collect())]
        results.append(fitted)
    assert [pytest.approx(a) for a in results[0]] == results[1]


@pytest.mark.parametrize("count", [0, 1, 2])
def test_hardly_any_holders(spark, tmp_path, count):
    path = _holders(spark, tmp_path, [[i + p for p in range(17)] for i in range(count)])
    assert segments.kmeans_fit(spark, path).count() == count
    assert segments.scaled_features(spark, path).count() == count * len(FEATURES)


def test_an_infinite_value_leaves_the_scaler_usable(spark, tmp_path):
    path = _holders(spark, tmp_path, [[float("inf") if (i, p) == (0, 0) else i + p for p in range(17)] for i in range(5)])
    assert segments.scaled_features(spark, path).where("position = 1 AND scaled > 0").count() == 5


def test_feed_is_shuffled_once_and_filtered_in_the_scan(spark, sf0001):
    from cardseg.operators import txns

    rollup = txns.holder_txn_rollup(feeds._window_feed(spark, sf0001))
    plan = rollup._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "GreaterThanOrEqual(txn_ts" in plan.split("PushedFilters")[1]
