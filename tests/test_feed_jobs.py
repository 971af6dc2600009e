"""Feed jobs against their DuckDB reference SQL, and the merge/history laws."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from placewise.operators import deliveries as dl
from placewise.plans import feed
from placewise.sources.tables import SchemaMismatch, read_table

TABLES = ["address_feed", "accounts", "partner_sites", "abbreviations", "labelled_docs", "labelled_tokens"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def test_schema_mismatch_is_rejected(spark, scratch):
    bad = os.path.join(scratch, "address_feed.parquet")
    spark.createDataFrame([(1, "x")], "feed_seq string, record_key string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "address_feed")


def _current_rows(standing):
    current, seen = standing
    rows = sorted(tuple(r) for r in current.select("record_key", "feed_seq", "addr_text", "version_count").collect())
    return rows, sorted(tuple(r) for r in seen.collect())


def test_merge_is_order_free_and_idempotent(spark, data_root):
    feed_df = read_table(spark, os.path.join(data_root, "odd"), "address_feed")
    at_once = _current_rows(dl.merge_current(None, feed_df))
    cut = F.lit(dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)).cast("timestamp")
    early, late = feed_df.where(F.col("ingested_at") < cut), feed_df.where(F.col("ingested_at") >= cut)
    forward = dl.merge_current(dl.merge_current(None, early), late)
    backward = dl.merge_current(dl.merge_current(None, late), early)
    twice = dl.merge_current(forward, late)
    assert _current_rows(forward) == at_once
    assert _current_rows(backward) == at_once
    assert _current_rows(twice) == at_once


def test_history_append_equals_full_history(spark, data_root):
    feed_df = read_table(spark, os.path.join(data_root, "odd"), "address_feed")
    cut = F.lit(dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    full = dl.append_history(None, feed_df)
    step = dl.append_history(dl.append_history(None, feed_df.where(F.col("ingested_at") < cut)),
                             feed_df.where(F.col("ingested_at") >= cut))
    cols = ["record_key", "version", "feed_seq", "valid_from", "valid_to", "is_current"]
    assert sorted(map(tuple, full.select(cols).collect()), key=repr) == sorted(
        map(tuple, step.select(cols).collect()), key=repr
    )
    per_key = full.groupBy("record_key").agg(
        F.count_if("is_current").alias("c"), F.max("version").alias("m"), F.count("*").alias("n")
    )
    assert per_key.where((F.col("c") != 1) | (F.col("m") != F.col("n"))).count() == 0


def test_ingest_never_drops_a_delivery(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = feed.ingest_address_feed(spark, folder)
    distinct = read_table(spark, folder, "address_feed").select("feed_seq").distinct().count()
    assert out.count() == distinct
    assert set(r.status for r in out.select("status").distinct().collect()) <= {
        "ok", "null_text", "no_tokens", "too_long"
    }


def test_review_sample_sizes_and_seed(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a = feed.review_sample_by_source(spark, folder)
    sizes = {r.source: r.n for r in a.groupBy("source").agg(F.count("*").alias("n")).collect()}
    cur = {r.source: r.n for r in feed.upsert_standardized_addresses(spark, folder).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert sizes == {s: min(50, n) for s, n in cur.items()}
    b = feed.review_sample_by_source(spark, folder)
    assert sorted(r.record_key for r in a.collect()) == sorted(r.record_key for r in b.collect())


def test_sketches_within_their_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    toks = feed.tokenize_address_text(spark, folder)
    total = toks.count()
    exact = {r.token: r.n for r in toks.groupBy("token").agg(F.count("*").alias("n")).collect()}
    approx = feed.approx_top_tokens(spark, folder).collect()
    assert len(approx) == 100
    for r in approx:
        assert abs(r.approx_count - exact[r.token]) <= 0.001 * total
    shown = {r.token for r in approx}
    assert all(t in shown for t, n in exact.items() if n > 0.01 * total)
    q = feed.approx_value_quantiles_by_source(spark, folder).collect()
    assert len(q) == 5 and all(r.p25 <= r.p50 <= r.p75 for r in q)
    d = feed.approx_distinct_addresses_by_account(spark, folder).collect()
    assert all(r.approx_texts <= r.deliveries * 1.06 for r in d)


def test_history_range_split_equals_window(spark):
    import random

    # Made-up deliveries: one key with hundreds of versions (undated rows and
    # equal submission times included) and a few ordinary keys.
    rnd = random.Random(7)
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    seq = 0
    for key, n in [("HOT", 400), ("a", 3), ("b", 1), ("c", 5)]:
        for _ in range(n):
            seq += 1
            sub = None if rnd.random() < 0.1 else base + dt.timedelta(hours=rnd.randrange(50))
            ing = base + dt.timedelta(hours=rnd.randrange(60))
            rows.append((seq, key, f"text {seq}", sub, ing))
    df = spark.createDataFrame(
        rows, "feed_seq bigint, record_key string, addr_text string, submitted_at timestamp, ingested_at timestamp"
    ).repartition(5)
    cols = ["record_key", "version", "feed_seq", "addr_text", "valid_from", "valid_to", "is_current", "ingested_at"]
    window = sorted(map(tuple, dl.history_versions(df).select(cols).collect()), key=repr)
    split = dl.history_versions(df, share=0.01, min_rows=1, partitions=7)
    got = sorted(map(tuple, split.select(cols).collect()), key=repr)
    assert got == window
    assert dict(split.groupBy("record_key").count().collect())["HOT"] == 400


def test_accounts_are_estimated_once_wherever_they_are_gathered(spark):
    rows = [(a, f"{i} main street") for a in (None, 1, 2, 3) for i in range(5)] + [(1, "0 main street")]
    texts = spark.createDataFrame(rows, "account_id long, text string")
    for frequent in ([], [1], [None, 1]):
        found = feed._estimated_texts(texts, frequent).collect()
        assert {(r.account_id, r.deliveries, r.approx_texts) for r in found} == {(None, 5, 5), (1, 6, 5), (2, 5, 5), (3, 5, 5)}
        assert len(found) == 4
