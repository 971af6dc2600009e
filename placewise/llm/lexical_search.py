"""Ranked search for the documents that share the most telling terms with each item.

Terms and documents span a grid whose cells hold a term's impact on a document's
score.  A quadtree compresses the grid: each node halves both sides, keeps only its
quarters that hold something, and knows the greatest impact below it.  An item has a
path down the tree for each of its terms.  The paths descend together over ranges of
documents: the sum of their greatest impacts bounds the score of any document in the
range, so the search opens the most promising ranges first and stops when no other
can hold a better document.

Documents are read once to count the terms that items ask for, which gives each
term's weight, and the counts are written.  Tasks then build a tree for each range of
documents and report its best ones, and the best of all are chosen from these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewise.llm.text import documents, saved, text_blocks, words

BEST = 50
#: Distinct terms of items that are looked up in one pass over the documents.
PASS_TERMS = 1_000_000
#: Grid cells of one tree, and how many ranges of documents a search opens at once.
TREE_CELLS = 2_000_000
OPENED = 512

#: Bytes between terms: all ASCII characters except digits and letters.
GAP = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

#: Number of quarters that hold something before the ``q``-th one, for every set of quarters.
_BEFORE = np.array([[(held & ((1 << q) - 1)).bit_count() for q in range(4)] for held in range(16)])


def item_terms(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``(item_id, terms)``: hashes of the distinct terms of each row's text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, text):
            found = words(data, offsets, GAP)
            ends = np.searchsorted(found.row, np.arange(rows.num_rows + 1))
            terms = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.hash.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column(item_id), terms], [item_id, "terms"])

    kind = items.schema[item_id].dataType.simpleString()
    return items.select(item_id, text).mapInArrow(read, f"`{item_id}` {kind}, terms array<long>")


def term_counts(docs: DataFrame, terms: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n, terms, counts)`` of every document with a term.

    ``n`` counts all its terms with repeats; ``terms`` are the places in the sorted
    hashes ``terms`` of those that it holds, and ``counts`` how often.
    """
    asked = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = asked.value
        for rows, data, offsets in text_blocks(batches, text):
            found = words(data, offsets, GAP)
            n = np.bincount(found.row, minlength=rows.num_rows)
            place = np.searchsorted(known, found.hash)
            place[place == len(known)] = 0
            own = known[place] == found.hash if len(known) else np.zeros(len(place), bool)
            cell, times = np.unique((found.row[own] << 32) | place[own], return_counts=True)
            ends = pa.array(np.searchsorted(cell >> 32, np.arange(rows.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(doc_id), pa.array(n, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(cell & 0xFFFFFFFF, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())),
                ],
                [doc_id, "n", "terms", "counts"],
            ).filter(pa.array(n > 0))

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.where(F.col(doc_id).isNotNull()).select(doc_id, text).mapInArrow(
        count, f"`{doc_id}` {kind}, n long, terms array<int>, counts array<int>"
    )


class ImpactTree:
    """Quadtree of the greatest impacts over a grid of terms and documents.

    A level lists its nodes in the order of their places on a Z-shaped curve, so the
    quarters of a node stand together.  For each node it keeps the greatest impact, the
    set of quarters that hold something, and where the first of them stands.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.depth = max(1, int(max(row.max(), column.max())).bit_length())
        place = np.zeros(len(row), np.int64)
        for k in range(self.depth):
            place |= ((row >> k & 1) << 2 * k + 1) | ((column >> k & 1) << 2 * k)
        order = np.argsort(place)
        place, best = place[order], impact[order]
        self.levels = [(best, None, None)]
        for _ in range(self.depth):
            first = np.flatnonzero(np.r_[True, place[1:] >> 2 != place[:-1] >> 2])
            held = np.bitwise_or.reduceat(1 << (place & 3), first)
            place, best = place[first] >> 2, np.maximum.reduceat(best, first)
            self.levels.append((best, held, first))

    def search(self, rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """``(column, score)`` of the ``most`` columns with the greatest sums over ``rows``.

        Equal sums go to the smaller column; columns without an impact are not found.
        """
        rows = rows[rows >> self.depth == 0]  # the others are in no document here
        level = np.array([self.depth])
        start = np.array([0])  # first column of each open range
        paths = np.zeros((1, len(rows)), np.int64)  # node of each row's path in it, or -1
        bound = np.array([self.levels[-1][0][0] * len(rows)])
        columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(level):
            if len(scores) == most:  # the last one found is the one to beat
                ahead = (bound > scores[-1]) | ((bound == scores[-1]) & (start < columns[-1]))
                level, start, paths, bound = level[ahead], start[ahead], paths[ahead], bound[ahead]
            order = np.lexsort((start, -bound))
            now, later = order[:OPENED], order[OPENED:]
            opened = [(level[later], start[later], paths[later], bound[later])]
            for deep in np.unique(level[now]):
                own = now[level[now] == deep]
                _, held, first = self.levels[deep]
                best = self.levels[deep - 1][0]
                node, down = paths[own], rows >> (deep - 1) & 1
                for right in (0, 1):
                    quarter = 2 * down + right
                    some = (node >= 0) & (held[node] >> quarter & 1 == 1)
                    below = np.where(some, first[node] + _BEFORE[held[node], quarter], -1)
                    total = np.where(some, best[below], 0).sum(1)
                    column = start[own] + (right << (deep - 1))
                    use = total > 0
                    if deep > 1:
                        opened.append((np.full(use.sum(), deep - 1), column[use], below[use], total[use]))
                    else:
                        columns, scores = np.r_[columns, column[use]], np.r_[scores, total[use]]
            top = np.lexsort((columns, -scores))[:most]
            columns, scores = columns[top], scores[top]
            level, start, paths, bound = (np.concatenate(x) for x in zip(*opened, strict=True))
        return columns, scores


def _best_in_ranges(
    counts: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, most: int
) -> DataFrame:
    """``(item, doc_id, score, piece)``: the best documents of each range, for items by number."""
    asked = counts.sparkSession.sparkContext.broadcast((items, weights))

    def search(doc: pa.Array, n: np.ndarray, sizes: np.ndarray, term: np.ndarray, times: np.ndarray):
        items, weights = asked.value
        order = np.argsort(doc.to_numpy(zero_copy_only=False), kind="stable")
        column = np.empty(len(order), np.int64)
        column[order] = np.arange(len(order))
        long = 50 + 50 * n * n_docs // n_terms
        at = np.repeat(np.arange(len(n)), sizes)
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * long[at]))
        use = impact > 0
        if not use.any():
            return
        tree = ImpactTree(term[use], column[at[use]], impact[use])
        for item, rows in enumerate(items):
            if len(rows):
                columns, scores = tree.search(rows, most)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(columns), item), pa.int32()), doc.take(pa.array(order[columns])),
                     pa.array(scores)],
                    ["item", "doc_id", "score"],
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found():
            table = pa.Table.from_batches(held).combine_chunks()
            terms, times = table["terms"].chunk(0), table["counts"].chunk(0)
            return search(
                table["doc_id"].chunk(0), table["n"].to_numpy(), np.diff(terms.offsets.to_numpy()),
                terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64),
            )

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(len(b.column("terms").flatten()) for b in held) >= TREE_CELLS:
                yield from found()
                held = []
        if held:
            yield from found()

    kind = counts.schema["doc_id"].dataType.simpleString()
    return counts.mapInArrow(read, f"item int, doc_id {kind}, score long")


def _first(found: DataFrame, most: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def search(
    docs: DataFrame,
    items: DataFrame,
    most: int = BEST,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``most`` documents with the highest scores for each item.

    Terms are runs of digits, letters and non-ASCII characters, A-Z lower-cased.  A score
    adds up the weights of the item's distinct terms in the document, more for rare terms,
    for repeated ones and in short documents.  Equal scores go to the smaller ``doc_id``; a
    score of 0 is not found.  Rows with the same item id are one item with the terms of all.
    Null texts have no terms, and rows without an id are left out.  A document row that
    repeats counts, and is found, as often as it occurs.  Terms are compared by 64-bit hashes.
    """
    asked = saved(
        item_terms(items.where(F.col(item_id).isNotNull()), item_id, text)
        .select(F.col(item_id).alias("item_id"), F.explode("terms").alias("term")).distinct(),
        "item-terms",
    )
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    passes = max(1, -(-asked.count() // PASS_TERMS))
    parts = [
        _search_pass(source, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k), most)
        for k in range(passes)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.col("item_id").alias(item_id), "rank", F.col("doc_id").alias(doc_id), "score")


def _search_pass(docs: DataFrame, asked: DataFrame, most: int) -> DataFrame:
    """``search`` for items with a bounded number of terms, which every task holds."""
    rows = asked.groupBy("item_id").agg(F.collect_list("term").alias("terms")).orderBy("item_id").collect()
    hashes = [np.array(r.terms, np.int64).view(np.uint64) for r in rows]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    counts = saved(term_counts(docs, terms), "term-counts")
    n_docs, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(terms), np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    numbered = [np.searchsorted(terms, h) for h in hashes]
    found = _best_in_ranges(counts, numbered, weights, n_docs, n_terms, most)
    found = saved(found.withColumn("task", F.spark_partition_id()), "best-of-ranges")
    tasks = (found.agg(F.max("task")).first()[0] or 0) + 1
    group = F.col("task") % math.isqrt(tasks)
    best = _first(_first(found.withColumn("task", group), most, "item", "task"), most, "item")
    names = docs.sparkSession.createDataFrame(
        [(k, r.item_id) for k, r in enumerate(rows)], f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}"
    )
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(
        "item_id", "rank", F.col("doc_id").cast("long").alias("doc_id"), "score"
    )
