"""Duplicate clustering: connected components over shared spellings.

Records are linked when their expansion lists share a string; clusters are the
connected components, labelled by their smallest record key.

Texts with the same words, and lists with the same spellings, take part once, whatever the
number of records that have them.

1. Star edges.  For each spelling the smallest record key holding it is found
   by a combinable aggregate, and every holder gets one edge to it.  That is
   linear in the number of (record, spelling) rows; no pairs within a group
   are ever formed.
2. Components.  Alternating large-star and small-star rounds (Kiveris et al.,
   "Connected Components in MapReduce and Beyond", 2014) shrink every
   component to a star around its minimum in O(log n) rounds.  Each round's
   edge set is written to the session's shared checkpoint folder, so lineage
   stays short and a lost executor recomputes at most one round; earlier
   rounds are removed.
   The loop stops when every node has a single parent that is a root; if it
   has not converged after ``max_rounds`` it raises instead of returning a
   partial answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.operators.expand import expand
from placewise.operators.link import fingerprints
from placewise.operators.skew import (
    DEFAULT_MIN_ROWS,
    DEFAULT_SHARE,
    hot_keys,
    hot_keys_from_counts,
    salted_join,
)
from placewise.plans.workspace import Steps

MAX_ROUNDS = 60


class NoConvergence(RuntimeError):
    """Connected components did not converge within the allowed rounds."""


def _with_least(rows: DataFrame, group: str, value: str, least: str, share: float, min_rows: int) -> DataFrame:
    """``rows`` with the smallest ``value`` of their ``group``.

    Without hot groups one shuffle does; a hot one is reduced before the shuffle and joined
    back in many tasks.
    """
    hot = hot_keys(rows, group, share, min_rows)
    if not hot:
        return rows.withColumn(least, F.min(value).over(Window.partitionBy(group)))
    return salted_join(rows, rows.groupBy(group).agg(F.min(value).alias(least)), group, spread_by=[value], hot=hot)


def star_edges(
    rows: DataFrame,
    key: str,
    item: str,
    share: float = DEFAULT_SHARE,
    min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """Edges ``(u, v)``: each holder ``u`` of an item to the item's smallest holder ``v``."""
    return (
        _with_least(rows, item, key, "v", share, min_rows)
        .where(F.col(key) != F.col("v"))
        .select(F.col(key).alias("u"), "v")
        .distinct()
    )


def _neighbours(edges: DataFrame) -> DataFrame:
    """Both directions of every edge as ``(a, b)``."""
    return edges.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        edges.select(F.col("v").alias("a"), F.col("u").alias("b"))
    )


def _large_star(edges: DataFrame, share: float, min_rows: int) -> DataFrame:
    return (
        _with_least(_neighbours(edges), "a", "b", "mb", share, min_rows)
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("u"), F.least("a", "mb").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame, share: float, min_rows: int) -> DataFrame:
    # Orient every edge from the larger node to the smaller one.
    oriented = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    # The edge to the smallest neighbour stays; the other neighbours are tied to it.
    return (
        _with_least(oriented, "u", "v", "mu", share, min_rows)
        .select(F.when(F.col("v") == F.col("mu"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("mu").alias("v"))
        .distinct()
    )


def _unsettled(edges: DataFrame) -> int:
    """Nodes with several parents, or that are both a child and a parent.

    Zero means every edge points at a root: the edge set is a forest of
    stars.  Computed as one combinable aggregate per node, so a root holding
    a large share of all edges is reduced map-side rather than joined.
    """
    roles = edges.select(
        F.col("u").alias("node"), F.lit(1).alias("child"), F.lit(0).alias("parent")
    ).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("child"), F.lit(1).alias("parent"))
    )
    per_node = roles.groupBy("node").agg(
        F.sum("child").alias("c"), F.max("parent").alias("p")
    )
    return per_node.where((F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1))).count()


def connected_components(
    edges: DataFrame,
    max_rounds: int = MAX_ROUNDS,
    share: float = DEFAULT_SHARE,
    min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """``(node, root)`` for every node that appears in an edge; root = component minimum.

    Requires a reliable checkpoint folder on the session (see
    ``placewise.plans.workspace.checkpoint_dir``).
    """
    steps = Steps(edges.sparkSession, "components")
    e = steps.save(
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    for _ in range(max_rounds):
        if _unsettled(e) == 0:
            break
        e = steps.save(_large_star(e, share, min_rows))
        e = steps.save(_small_star(e, share, min_rows))
        steps.drop_before_last()
    else:
        raise NoConvergence(f"components did not converge in {max_rounds} rounds")
    roots = e.select(F.col("v").alias("node")).distinct().withColumn("root", F.col("node"))
    return e.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _marked(expanded: DataFrame, key: str, items: Column) -> DataFrame:
    """``(key, items, list)``: ``list`` is a fingerprint of all items, NULL where there are none."""
    return expanded.select(key, items.alias("items")).select(
        key, "items", F.when(F.size("items") > 0, F.unhex(F.md5(F.array_join(F.transform("items", F.hex), " ")))).alias("list")
    )


def _distinct_lists(marked: DataFrame, key: str) -> DataFrame:
    """Each list once, with its smallest key and the number of keys that have it."""
    return marked.where("list is not null").groupBy("list").agg(
        F.min(key).alias("first"), F.count("*").alias("n"), F.first("items").alias("items")
    )


def _list_clusters(lists: DataFrame, max_rounds: int, share: float, min_rows: int) -> DataFrame:
    """``(list, n, cluster_id, cluster_size)`` of distinct ``(list, first, n, items)``."""
    steps = Steps(lists.sparkSession, "clusters")
    lists = steps.save(lists.withColumn("id", F.monotonically_increasing_id()))
    edges = star_edges(lists.select("id", F.explode("items").alias("item")), "id", "item", share, min_rows)
    labels = connected_components(edges, max_rounds, share, min_rows).withColumnRenamed("node", "id")
    rooted = steps.save(
        lists.select("id", "list", "first", "n").join(labels, "id", "left").withColumn("root", F.coalesce("root", "id")).drop("id")
    )
    clusters = rooted.groupBy("root").agg(F.min("first").alias("cluster_id"), F.sum("n").alias("cluster_size"))
    named = salted_join(rooted, clusters, "root", spread_by=["list"], share=share, min_rows=min_rows)
    return steps.save(named.select("list", "n", "cluster_id", "cluster_size"))


def _by_list(rows: DataFrame, key: str, named: DataFrame, share: float, min_rows: int) -> DataFrame:
    """``rows`` that have a ``list``, with what ``named`` says of it."""
    hot = hot_keys_from_counts(named, "list", "n", rows.count(), share, min_rows)
    return salted_join(rows.where("list is not null"), named.drop("n"), "list", spread_by=[key], hot=hot)


def cluster(
    expanded: DataFrame,
    key: str,
    max_rounds: int = MAX_ROUNDS,
    share: float = DEFAULT_SHARE,
    min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """``(key, cluster_id, cluster_size)`` for every row of ``expanded``.

    ``key`` must be unique.  Rows with NULL or empty ``expansions`` are
    clusters of their own.  ``expanded`` should be materialised (it is read twice).
    """
    marked = _marked(expanded, key, fingerprints("expansions"))
    named = _list_clusters(_distinct_lists(marked, key), max_rounds, share, min_rows)
    joined = _by_list(marked.select(key, "list"), key, named, share, min_rows)
    alone = marked.where("list is null").select(key, F.col(key).alias("cluster_id"), F.lit(1).cast("long").alias("cluster_size"))
    return joined.select(key, "cluster_id", "cluster_size").unionByName(alone)


def cluster_addresses(
    records: DataFrame,
    key: str,
    words: str,
    clean_dict: DataFrame,
    max_rounds: int = MAX_ROUNDS,
    share: float = DEFAULT_SHARE,
    min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """``records`` with ``cluster_id``, ``cluster_size`` and ``has_spelling``.

    ``words`` names the column with the records' ``address_words``, which is not returned.
    The clusters are those that ``cluster`` finds for the records' expansions.  The words of
    a text settle its expansions, so each sequence of words is expanded and compared once,
    and no list of spellings is kept for each record.
    """
    held = Steps(records.sparkSession, "records").save(records)
    mark = F.unhex(F.md5(words))
    texts = held.where(F.col(words) != "").groupBy(words).agg(F.min(key).alias("first"), F.count("*").alias("n"))
    lists = expand(texts.withColumn("list", mark), words, clean_dict, "list").select("list", "first", "n", fingerprints("expansions").alias("items"))
    named = _list_clusters(lists, max_rounds, share, min_rows)
    marked = held.withColumn("list", F.when(F.col(words) != "", mark)).drop(words)
    joined = _by_list(marked, key, named, share, min_rows).drop("list").withColumn("has_spelling", F.lit(True))
    alone = marked.where("list is null").drop("list").withColumns(
        {"cluster_id": F.col(key), "cluster_size": F.lit(1).cast("long"), "has_spelling": F.lit(False)}
    )
    return joined.unionByName(alone)


def label_sizes(
    labels: DataFrame,
    share: float = DEFAULT_SHARE,
    min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """Add ``cluster_size`` to ``(key, cluster_id)`` rows.

    The sizes are a combinable count; joining them back is salted on hot
    clusters, so a cluster holding a large share of all rows is spread over
    many tasks.  ``labels`` should be materialised (it is read three times).
    """
    key = labels.columns[0]
    sizes = labels.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    hot = hot_keys_from_counts(sizes, "cluster_id", "cluster_size", labels.count(), share, min_rows)
    joined = salted_join(labels, sizes, "cluster_id", spread_by=[key], hot=hot)
    return joined.select(key, "cluster_id", "cluster_size")


def add_batch(
    state: DataFrame,
    index: DataFrame,
    new_expanded: DataFrame,
    key: str,
    max_rounds: int = MAX_ROUNDS,
    share: float = DEFAULT_SHARE,
    min_rows: int = DEFAULT_MIN_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Assign a batch of new rows to existing clusters, merging bridged ones.

    ``state`` is ``(key, cluster_id)`` for rows clustered so far; ``index`` is
    ``(expansion, cluster_id)``, the spellings seen so far with the cluster that
    holds them.  The new rows, plus the roots of old clusters they touch, form a
    small graph whose components are computed as usual; only the touched old
    clusters are relabelled.  Returns the new ``(state, index)``.  Because the
    cluster id is the component minimum, the result equals clustering all rows
    at once.  All three tables should be materialised (they are read more than once).
    """
    steps = Steps(new_expanded.sparkSession, "batch")
    marked = _marked(new_expanded, key, F.array_distinct("expansions"))
    lists = steps.save(_distinct_lists(marked, key))
    # An old cluster holds its spellings as a new row does, so one pass ties new rows to
    # each other and to old clusters.
    holders = lists.select(F.col("first").alias("holder"), F.explode("items").alias("expansion")).unionByName(
        index.select(F.col("cluster_id").alias("holder"), "expansion")
    )
    labels = connected_components(star_edges(holders, "holder", "expansion", share, min_rows), max_rounds, share, min_rows)
    relabel = labels.withColumnRenamed("node", "cluster_id").withColumnRenamed(
        "root", "new_id"
    )
    # Every record of a touched cluster is relabelled; a cluster holding a
    # large share of all records is spread over tasks by salting.
    old_state = salted_join(
        state, relabel, "cluster_id", spread_by=[key], how="left", share=share, min_rows=min_rows
    ).select(key, F.coalesce("new_id", "cluster_id").alias("cluster_id"))
    named = steps.save(
        lists.join(labels.withColumnRenamed("node", "first"), "first", "left")
        .select("list", "n", "items", F.coalesce("root", "first").alias("cluster_id"))
    )
    new_state = _by_list(marked.select(key, "list"), key, named.drop("items"), share, min_rows).select(
        key, "cluster_id"
    ).unionByName(marked.where("list is null").select(key, F.col(key).alias("cluster_id")))
    index_old = salted_join(
        index, relabel, "cluster_id", spread_by=["expansion"], how="left",
        share=share, min_rows=min_rows,
    ).select("expansion", F.coalesce("new_id", "cluster_id").alias("cluster_id"))
    index_new = named.select(F.explode("items").alias("expansion"), "cluster_id")
    return old_state.unionByName(new_state), index_old.unionByName(index_new).distinct()


def spelling_index(expanded: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """``(expansion, cluster_id)`` for clustered rows: the incremental state."""
    rows = expanded.select(key, "expansions").join(labels.select(key, "cluster_id"), key)
    return rows.select(F.explode("expansions").alias("expansion"), "cluster_id").distinct()
