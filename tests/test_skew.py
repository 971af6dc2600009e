"""Skew helpers: hot-key selection, salted joins and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import functions as F

from placewise.operators.skew import broadcast_if_small, hot_keys, salted_join


def _skewed(spark):
    # One key holds most rows; a few rows have NULL keys.
    rows = [(i, "hub") for i in range(300)] + [(1000 + i, f"k{i % 7}") for i in range(70)]
    rows += [(5000, None), (5001, None)]
    return spark.createDataFrame(rows, "id int, k string")


def test_hot_keys_respect_share_and_minimum(spark):
    df = _skewed(spark)
    assert hot_keys(df, "k", share=0.1, min_rows=1) == ["hub"]
    assert hot_keys(df, "k", share=0.1, min_rows=1000) == []
    assert sorted(hot_keys(df, "k", share=0.01, min_rows=1)) == ["hub"] + [f"k{i}" for i in range(7)]


def test_salted_join_equals_plain_join(spark):
    big = _skewed(spark)
    other = spark.createDataFrame(
        [("hub", "a"), ("hub", "b"), ("k1", "c"), ("zz", "d"), (None, "e")], "k string, v string"
    )
    for how in ("inner", "left"):
        plain = sorted(map(tuple, big.join(other, "k", how).select("id", "k", "v").collect()), key=repr)
        salted = salted_join(big, other, "k", spread_by=["id"], how=how, salts=5, share=0.1, min_rows=1)
        got = sorted(map(tuple, salted.select("id", "k", "v").collect()), key=repr)
        assert got == plain, how
        assert "_salt" not in salted.columns


def test_broadcast_if_small_checks_the_row_bound(spark, capsys):
    small = spark.range(10)
    large = spark.range(1000)
    assert broadcast_if_small(small, 10) is not small
    assert broadcast_if_small(large, 10) is large
    joined = large.join(broadcast_if_small(small, 10), "id")
    assert joined.count() == 10
    joined.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_versions_of_a_hot_key_have_no_gaps(spark, scratch):
    """Few samples per range make Spark's boundaries differ from one plan to the next."""
    from placewise.operators.deliveries import history_versions

    rows = spark.range(4000).select(
        F.lit("K").alias("record_key"), F.col("id").alias("feed_seq"), F.lit("a").alias("addr_text"),
        F.timestamp_seconds(F.pmod(F.hash("id"), F.lit(100_000))).alias("submitted_at"),
        F.timestamp_seconds("id").alias("ingested_at"),
    )
    name = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, 3)
    try:
        history_versions(rows, share=0.01, min_rows=1, partitions=7).write.parquet(scratch + "/history")
    finally:
        spark.conf.set(name, before)
    versions = sorted(r.version for r in spark.read.parquet(scratch + "/history").select("version").collect())
    assert versions == list(range(1, 4001))
