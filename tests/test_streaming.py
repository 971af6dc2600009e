"""Streams over a feed split into several files equal the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from placewise.functions.text import normalize
from placewise.operators.decode import component_map, tag
from placewise.plans import feed, inputs, streams, tagging
from placewise.sources.tables import read_table
from placewise.streaming import feed_stream as fs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def staged(spark, folder):
    """The feed written as one file per ingestion week, in ingestion order."""
    import tempfile

    out = tempfile.mkdtemp(prefix="placewise-stream-src-")
    df = read_table(spark, folder, "address_feed")
    week = F.date_trunc("week", "ingested_at")
    weeks = [r.w for r in df.select(week.alias("w")).distinct().orderBy("w").collect()]
    for i, w in enumerate(weeks):
        df.where(week == F.lit(w)).coalesce(1).write.parquet(os.path.join(out, f"part-{i:04d}"))
    return out


@pytest.fixture(scope="module")
def shuffled(spark, folder):
    """A folder whose feed table is six part files in no order of time."""
    import tempfile

    out = tempfile.mkdtemp(prefix="placewise-stream-shuffled-")
    df = read_table(spark, folder, "address_feed")
    df.repartition(6, F.hash("feed_seq", F.lit(3))).write.parquet(os.path.join(out, "address_feed.parquet"))
    return out


def test_a_stream_reads_a_table_of_part_files(spark, folder, shuffled):
    cols = ["record_key", "feed_seq", "addr_text", "submitted_at"]
    got = streams.stream_latest_address(spark, shuffled)
    assert _set(got, cols) == _set(feed.upsert_standardized_addresses(spark, folder), cols)


def _stream(spark, staged):
    return fs.read_feed_stream(spark, staged + "/*", files_per_trigger=3)


def _paths(scratch):
    return os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")


def _set(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_stream_latest_equals_upsert(spark, folder, staged, scratch):
    cols = ["record_key", "feed_seq", "addr_text", "submitted_at"]
    expected = _set(feed.upsert_standardized_addresses(spark, folder), cols)
    for compact_after in (50, 3):
        sink, checkpoint = _paths(os.path.join(scratch, str(compact_after)))
        for _ in range(2):  # a restart finds nothing new and returns the same table
            got = fs.stream_latest(spark, _stream(spark, staged), sink, checkpoint, compact_after)
            assert _set(got, cols) == expected
        names = os.listdir(sink)
        assert any(n.startswith("table=") for n in names) == (compact_after == 3)


def test_a_batch_writes_only_its_own_keys(spark, folder, staged, scratch):
    sink, checkpoint = _paths(scratch)
    fs.stream_latest(spark, _stream(spark, staged), sink, checkpoint)
    batches = spark.read.parquet(sink)
    assert batches.count() == batches.select("batch", "record_key").distinct().count()
    assert batches.groupBy("batch").count().count() > 3


def test_stream_hourly_counts_equal_batch(spark, folder, staged, scratch):
    got = fs.stream_hourly_counts(spark, _stream(spark, staged), *_paths(scratch))
    d = inputs.deliveries(spark, folder).where(F.col("submitted_at").isNotNull())
    exp = d.groupBy(F.window("submitted_at", "1 hour")["start"].alias("window_start"), "source").agg(
        F.count("*").alias("deliveries"), F.round(F.sum("declared_value"), 6).alias("value")
    )
    cols = ["window_start", "source", "deliveries", "value"]
    assert _set(got.withColumn("value", F.round("value", 6)), cols) == _set(exp, cols)


def test_stop_and_resume_loses_and_repeats_nothing(spark, folder, staged, scratch):
    got = fs.stop_and_resume(spark, lambda: fs.read_feed_stream(spark, staged + "/*", files_per_trigger=1), *_paths(scratch))
    exp = inputs.deliveries(spark, folder).select(
        "feed_seq", "record_key", normalize("addr_text").alias("normalized_text"), "ingested_at"
    )
    cols = ["feed_seq", "record_key", "normalized_text", "ingested_at"]
    assert got.count() == got.select("feed_seq").distinct().count()
    assert _set(got, cols) == _set(exp, cols)


def test_first_seen_follows_its_time_bound(spark, folder, scratch):
    # Made-up deliveries: (number, address, day and hour of ingestion, expected to pass).
    rows = [
        (1, "1 Main St", "2026-01-05 10:00", False),
        (2, "1 MAIN STREET", "2026-01-05 09:00", True),
        (3, "1 main st", "2026-01-11 23:00", False),
        (4, "1 main st", "2026-01-18 22:00", False),
        (5, "1 main st", "2026-01-26 00:00", True),
        (6, "2 Main St", "2026-01-06 00:00", True),
        (7, None, "2026-01-06 00:00", False),
        (8, "!!", "2026-01-06 00:00", False),
    ]
    feed_rows = spark.createDataFrame(
        [(n, f"k{n}", text, f"{at}:00") for n, text, at, _ in rows],
        "feed_seq long, record_key string, addr_text string, ingested_at string",
    ).withColumn("ingested_at", F.to_timestamp("ingested_at"))
    source = os.path.join(scratch, "feed")
    for n in (5, 3, 8, 1, 7, 4, 2, 6, 3):  # late files and a redelivery
        feed_rows.where(F.col("feed_seq") == n).coalesce(1).write.mode("append").parquet(source)
    expected = {n for n, _, _, passes in rows if passes}
    for files in (1, 100):
        got = fs.stream_first_seen(
            spark, fs.read_feed_stream(spark, source, files_per_trigger=files), inputs.dictionary(spark, folder),
            "7 days", *_paths(os.path.join(scratch, f"seen-{files}")),
        ).collect()
        assert sorted(r.feed_seq for r in got) == sorted(expected)


@pytest.fixture
def large_dictionary(spark, folder):
    """The dictionary with 250,000 made-up abbreviations more, too many for a constant."""
    more = spark.range(250_000).selectExpr("concat('zz', id) as abbreviation", "concat('made up ', id) as expansion")
    return inputs.dictionary(spark, folder).unionByName(more)


def test_sql_takes_a_dictionary_of_any_size(spark, folder, large_dictionary, monkeypatch):
    cols = ["record_key", "expansions", "components"]
    expected = _set(tagging.sql_address_functions(spark, folder), cols)
    monkeypatch.setattr(inputs, "dictionary", lambda *_: large_dictionary)
    assert _set(tagging.sql_address_functions(spark, folder), cols) == expected


def test_stream_parse_equals_batch(spark, folder, staged, scratch):
    model = tagging.model_tables(spark, folder)
    got = fs.stream_parse(spark, _stream(spark, staged), model, *_paths(scratch))
    expected = tag(inputs.deliveries(spark, folder), "addr_text", model).select(
        "feed_seq", component_map(F.col("pairs")).alias("components")
    )
    assert _set(got, ["feed_seq", "components"]) == _set(expected, ["feed_seq", "components"])
