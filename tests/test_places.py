"""Near matches, the place master and refreshed places against brute force."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from placewise.plans import feed
from placewise.sources.store import Store
from placewise.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def best_scores(left, right, least=0.6):
    def sets(expansions):
        return {frozenset(e.split(" ")) for e in expansions or []}

    def numbers(words):
        return frozenset(w for w in words if any(c.isdecimal() for c in w))

    by_numbers = {}
    for key, expansions in right:
        for s in sets(expansions):
            by_numbers.setdefault(numbers(s), []).append((key, s))
    out = {}
    for key, expansions in left:
        for s in sets(expansions):
            for other, t in by_numbers.get(numbers(s), []) if numbers(s) else []:
                score = len(s & t) / len(s | t)
                if score >= least:
                    out[key, other] = max(out.get((key, other), 0), score)
    return out


LEFT = [
    ("order", ["12 main street", "12 main st"]), ("none", None), ("empty", []), ("wordy", ["main street"]),
    ("far", ["12 a b c d e"]), ("numbers", ["12 7 9 x"]), ("repeat", ["5 5 hill hill road"]), ("again", ["12 main street"]),
]
RIGHT = [
    (1, ["main street 12"]), (2, ["13 main street"]), (3, ["12 main street uk", "12 main"]), (4, ["12 7 9 y"]),
    (5, ["road hill 5"]), (6, None), (7, ["12 a b c x y"]), (8, ["main street"]), (9, ["12 a b c d"]),
]


def components(members):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for name, expansions in members:
        for e in expansions:
            a, b = sorted((find(("m", name)), find(("e", e))), reverse=True)
            parent[a] = b
    groups = {}
    for name, _ in members:
        groups.setdefault(find(("m", name)), []).append(name)
    return {min(g): g for g in groups.values()}


def labels(store):
    return {r.record_key: r.cluster_id for r in store.read("members").collect()}


def test_a_commit_that_breaks_off_leaves_the_tables(spark, scratch):
    store = Store(spark, scratch)
    assert store.read("a") is None
    store.commit({"a": spark.range(2), "b": spark.range(5)})
    broken = spark.range(3).select(F.raise_error(F.lit("broken off")).alias("id"))
    with pytest.raises(Exception, match="broken off"):
        store.commit({"a": spark.range(9), "b": broken})
    assert (store.read("a").count(), store.read("b").count()) == (2, 5)
    store.commit({"a": store.read("a").where("id = 1")})
    assert (store.read("a").count(), store.read("b").count()) == (1, 5)


MERGE = """
import sys
from pyspark.sql import SparkSession
from placewise.plans import feed
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC").config("spark.sql.shuffle.partitions", "4").getOrCreate())
feed.upsert_standardized_addresses(spark, sys.argv[1], sys.argv[2] + "/current")
feed.address_history_versions(spark, sys.argv[1], sys.argv[2] + "/history")
"""


def test_a_later_application_merges_into_stored_tables(spark, odd, scratch):
    """The first half of the feed is merged by an application of its own."""
    whole = read_table(spark, odd, "address_feed")
    cut = F.col("ingested_at") < F.lit("2026-03-01").cast("timestamp")
    for name, part in (("early", cut), ("late", ~cut)):
        whole.where(part).write.parquet(f"{scratch}/{name}/address_feed.parquet")
    subprocess.run([sys.executable, "-c", MERGE, f"{scratch}/early", scratch], check=True, timeout=300)
    for _ in range(2):  # repeating a batch changes nothing
        current = feed.upsert_standardized_addresses(spark, f"{scratch}/late", f"{scratch}/current")
        history = feed.address_history_versions(spark, f"{scratch}/late", f"{scratch}/history")
        assert current.exceptAll(feed.upsert_standardized_addresses(spark, odd)).isEmpty()
        assert history.exceptAll(feed.address_history_versions(spark, odd)).isEmpty()
        assert current.count() == whole.select("record_key").distinct().count()
        assert history.count() == whole.select("feed_seq").distinct().count()
