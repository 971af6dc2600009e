"""Clustering and linking against brute force on hand-made and real rows."""

from __future__ import annotations

import os

from placewise.functions.text import address_words
from placewise.operators.clusters import add_batch, cluster, cluster_addresses, spelling_index, star_edges
from placewise.operators.dictionary import clean_dictionary
from placewise.operators.expand import expand
from placewise.operators.link import link_pairs

SCHEMA = "id string, expansions array<string>"


def _brute_clusters(rows):
    parent = {k: k for k, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for k, e in rows:
        for s in e or []:
            if s in owner:
                a, b = find(k), find(owner[s])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[s] = k
    comps = {}
    for k, _ in rows:
        comps.setdefault(find(k), []).append(k)
    out = {}
    for ms in comps.values():
        for k in ms:
            out[k] = (min(ms), len(ms))
    return out


CHAIN = [
    ("a", ["x", "y"]),
    ("b", ["y", "z"]),
    ("c", ["z", "w"]),  # a~b, b~c, a and c share nothing: still one cluster
    ("d", []),
    ("e", None),
    ("f", ["q"]),
    ("g", ["q", "r"]),
    ("h", ["r"]),
    ("i", ["s"]),
    ("j", ["t", "u"]),
    ("k", ["u", "v"]),
    ("l", ["v", "t"]),
]


def test_chain_is_one_cluster_and_empty_lists_stay_single(spark):
    df = spark.createDataFrame(CHAIN, SCHEMA)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in cluster(df, "id").collect()}
    assert got == _brute_clusters(CHAIN)
    assert got["c"] == ("a", 3) and got["d"] == ("d", 1) and got["e"] == ("e", 1)


def test_salted_paths_give_the_same_clusters(spark):
    # min_rows=1 and a tiny share make every spelling and node "hot".
    rows = CHAIN + [(f"m{i:03d}", ["hub", f"p{i}"]) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in cluster(df, "id", share=1e-9, min_rows=1).collect()}
    assert got == _brute_clusters(rows)


def test_long_path_converges(spark):
    rows = [(f"n{i:04d}", [f"s{i}", f"s{i + 1}"]) for i in range(300)][::-1]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in cluster(df, "id").collect()}
    assert set(got.values()) == {("n0000", 300)}


def test_incremental_equals_all_at_once(spark):
    rows = CHAIN + [("m", ["w", "q"]), ("n", ["zz"]), ("o", None)]
    first = spark.createDataFrame(CHAIN, SCHEMA)
    second = spark.createDataFrame(rows[len(CHAIN):], SCHEMA)
    labels = cluster(first, "id").select("id", "cluster_id")
    state, _ = add_batch(labels, spelling_index(first, labels, "id"), second, "id")
    got = {r.id: r.cluster_id for r in state.collect()}
    assert got == {k: v[0] for k, v in _brute_clusters(rows).items()}


def test_incremental_salted_paths_equal_all_at_once(spark):
    # min_rows=1 and a tiny share make every spelling and cluster "hot", so
    # the salted joins of the incremental step are the ones exercised.
    hub = [(f"h{i:03d}", ["hub", f"p{i}"]) for i in range(30)]
    first_rows = CHAIN + hub
    later = [("m", ["w", "q"]), ("n", ["zz"]), ("o", None), ("p", ["hub", "s"]), ("q", ["p7"])]
    first = spark.createDataFrame(first_rows, SCHEMA)
    second = spark.createDataFrame(later, SCHEMA)
    labels = cluster(first, "id", share=1e-9, min_rows=1).select("id", "cluster_id")
    state, index = add_batch(
        labels, spelling_index(first, labels, "id"), second, "id", share=1e-9, min_rows=1
    )
    got = {r.id: r.cluster_id for r in state.collect()}
    assert got == {k: v[0] for k, v in _brute_clusters(first_rows + later).items()}
    spellings = {(r.expansion, r.cluster_id) for r in index.collect()}
    assert ("hub", got["p"]) in spellings and ("s", got["p"]) in spellings


def test_link_pairs_count_shared_strings(spark):
    left = spark.createDataFrame([("r1", ["a", "b"]), ("r2", ["c"]), ("r3", []), ("r4", None)], "k string, expansions array<string>")
    right = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["b"]), (3, [])], "site_id int, expansions array<string>")
    got = {(r.k, r.site_id): r.shared for r in link_pairs(left, "k", right, "site_id", share=1e-9, min_rows=1).collect()}
    assert got == {("r1", 1): 2, ("r1", 2): 1, ("r2", 1): 1}


def _written(spark) -> int:
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names)


def test_long_spellings_are_not_written_in_full(spark):
    # 300 made-up rows of 100 spellings, over 400 characters each: 12 MB of text.
    rows = spark.range(300).selectExpr(
        "cast(id as string) as id",
        "transform(sequence(1, 100), k -> concat(repeat(sha2(cast(k + id * 99 as string), 256), 7), 'x')) as expansions",
    )
    before = _written(spark)
    got = cluster(rows, "id").collect()
    assert len(got) == 300 and {(r.cluster_id, r.cluster_size) for r in got} == {("0", 300)}
    clustered = _written(spark)
    assert clustered - before < 2_000_000
    pairs = link_pairs(rows, "id", rows.withColumnRenamed("id", "site_id"), "site_id").collect()
    assert len(pairs) == 300 + 2 * 299
    assert _written(spark) - clustered < 2_000_000


def test_records_of_equal_words_are_expanded_once(spark):
    # Made-up texts: odd letters, other separators, no words and no text.
    texts = ["1 Main St", "1, MAIN st.", "1 main street", "İki Cad. 5", "i̇ki cad 5", "ΟΔΟΣ 7", "!!!", " ", None]
    records = spark.createDataFrame([(f"{i:03d}", texts[i % len(texts)]) for i in range(90)], "k string, t string")
    words = spark.createDataFrame([("st", "street"), ("cad", "cadde")], "abbreviation string, expansion string")
    dictionary = clean_dictionary(words)
    for skew in ({}, {"share": 1e-9, "min_rows": 1}):
        found = cluster_addresses(records.select("k", address_words("t").alias("w")), "k", "w", dictionary, **skew)
        expected = cluster(expand(records, "t", dictionary, "k"), "k")
        assert found.columns == ["k", "cluster_id", "cluster_size", "has_spelling"]
        assert sorted(found.select("k", "cluster_id", "cluster_size").collect()) == sorted(expected.collect())
        assert found.where("has_spelling").count() == 60


def test_spellings_are_shuffled_once(spark):
    rows = spark.createDataFrame([(i, bytes([i % 7])) for i in range(50)], "id long, item binary")
    edges = star_edges(rows, "id", "item")
    assert {(r.u, r.v) for r in edges.collect()} == {(i, i % 7) for i in range(7, 50)}
    assert edges._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
