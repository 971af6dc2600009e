"""Profiles of spellings, places and components against plain Python over the rows they summarise."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from placewise.functions.labels import LABELS
from placewise.plans import tagging
from placewise.sources.tables import read_table
from placewise.streaming import feed_stream as fs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def maps(spark, odd):
    return {r.record_key: r.components or {} for r in tagging.parse_address_map(spark, odd).collect()}


def test_completeness_and_lookup_keys(spark, odd, maps):
    complete = {r.record_key: tuple(r)[1:] for r in tagging.address_completeness(spark, odd).collect()}
    keys = {r.record_key: r.geo_key for r in tagging.geocode_keys(spark, odd).collect()}
    assert complete.keys() == keys.keys() == maps.keys()
    for record, m in maps.items():
        has = ("house_number" in m or "po_box" in m, "road" in m, "postcode" in m, "city" in m)
        assert complete[record] == (*has, sum(has))
        parts = [m[x] for x in ("house_number", "road", "postcode", "city", "country") if x in m]
        anchored = m.keys() & {"house_number", "road", "postcode"}
        assert keys[record] == (" | ".join(parts) if anchored else None)


def test_frequent_values_of_each_label(spark, odd):
    held = defaultdict(set)
    for r in tagging.parse_address_components_long(spark, odd).collect():
        held[r.label, r.value].add(r.record_key)
    expected = set()
    for label in LABELS:
        values = sorted((-len(keys), value) for (own, value), keys in held.items() if own == label)
        expected |= {(label, k, value, -n) for k, (n, value) in enumerate(values[:10], 1)}
    assert {tuple(r) for r in tagging.component_value_frequencies(spark, odd).collect()} == expected


def test_rows_behind_the_watermark_are_dropped(spark, scratch):
    # Made-up deliveries, one file each in this order: (number, submission, counted).
    rows = [(1, "10:10", True), (2, "10:50", True), (3, "14:30", True), (3, "14:30", False), (4, "10:20", False), (5, "13:10", True)]
    source = os.path.join(scratch, "feed")
    for k, (n, at, _) in enumerate(rows):
        row = spark.createDataFrame([(n, "web", f"2026-01-05 {at}:00")], "feed_seq long, source string, submitted_at string")
        row.withColumn("submitted_at", F.to_timestamp("submitted_at")).coalesce(1).write.parquet(f"{source}/{k}")
    stream = fs.read_feed_stream(spark, f"{source}/*", files_per_trigger=1)
    got = fs.stream_hourly_counts_with_watermark(spark, stream, "2 hours", f"{scratch}/sink", f"{scratch}/checkpoint")
    hours = Counter(at[:2] for _, at, counted in rows if counted)
    assert {r.window_start.strftime("%H"): r.deliveries for r in got.collect()} == hours
