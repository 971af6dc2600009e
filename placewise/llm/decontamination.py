"""Finding benchmark items inside documents.

Every window of a document that is as long as a benchmark item gets a SimHash
fingerprint of its word shingles.  Two fingerprints within the search radius must
come close in at least one of their blocks, so looking up each block and the
values near it misses none of them.  What is found is then compared exactly, by
the weighted share of common shingles.

A window can only be similar enough if most of its shingles occur in some item;
the others are passed over before a fingerprint is made.  The benchmark is read in
bounded blocks of items, and the documents are scanned once for each block.

Items too short for a shingle are looked up as whole sequences of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.text import LOWER, Rolling, Words, documents, mix, saved, shingles, text_blocks, word_spans

SHINGLE_WORDS = 5
#: Shorter items turn up in any text, so they match only a text that is nothing else.
TELLING_WORDS = 3
SIMILARITY = 0.8
BITS, BLOCKS = 128, 8
BLOCK_BITS = BITS // BLOCKS
#: Fingerprints of windows with similarity 0.8 differ in 19 of 128 bits on average, with
#: a standard deviation of 4.
RADIUS = 31
ITEMS_AT_ONCE = 5_000
FILTER_BITS = 24

#: Words are runs of letters and digits, so punctuation and layout don't hide a copy.
GAP = np.arange(256) < 0x80
GAP[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = False

#: First bytes of the characters of Chinese and Japanese, which puts no spaces between words;
#: for Thai and Lao the second byte tells, too.  Each has three bytes and counts as a word.
UNSPACED = (0xE3, 0xE9)
UNSPACED_SECOND = (0xE0, 0xB8, 0xBB)

FOUND = "item_id long, first_word int, n_words int, similarity double"


def item_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of a block, where each character of an unspaced script is one."""
    start, end = word_spans(data, offsets, GAP)
    alone = (data >= UNSPACED[0]) & (data <= UNSPACED[1])
    first, low, high = UNSPACED_SECOND
    alone[:-1] |= (data[:-1] == first) & (data[1:] >= low) & (data[1:] <= high)
    at = np.flatnonzero(alone)
    if len(at):
        cut = np.unique(np.r_[at, at + 3])
        word = np.searchsorted(start, cut, side="right") - 1
        cut = cut[(cut > start[word]) & (cut < end[word])]
        start, end = np.sort(np.r_[start, cut]), np.sort(np.r_[end, cut])
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(Rolling(LOWER[data]).spans(start, end), row, start, end)


def _signs(value: np.ndarray) -> np.ndarray:
    """Plus or minus one for each shingle and bit."""
    halves = np.stack([mix(value), mix(value ^ np.uint64(0xA5A5A5A5A5A5A5A5))], 1).astype("<u8")
    bits = np.unpackbits(halves.view(np.uint8), axis=1, bitorder="little")
    return bits.astype(np.float32) * 2 - 1


def _blocks(bits: np.ndarray) -> np.ndarray:
    """Fingerprint blocks of rows of 128 truth values."""
    return np.packbits(bits, axis=1, bitorder="little").view("<u2")


class Items:
    """A block of benchmark items, indexed for the search.

    ``shared`` holds the shingles that several items of the whole benchmark have, in
    ascending order, and ``holders`` how many have each.
    """

    def __init__(self, ids: list[int], texts: list[str], shared: np.ndarray, holders: np.ndarray):
        self.shared, self.shared_weight = shared, 1.0 / holders
        raw = [t.encode() for t in texts]
        offsets = np.cumsum([0, *map(len, raw)])
        found = item_words(np.frombuffer(b"".join(raw), np.uint8), offsets)
        value, row = shingles(found, SHINGLE_WORDS)
        self.words = np.bincount(found.row, minlength=len(ids))
        long_enough = self.words[row] >= SHINGLE_WORDS
        value, row = value[long_enough], row[long_enough]
        self.ids = np.array(ids, np.int64)
        self.short: dict[int, dict[int, list[int]]] = {}  # by number of words, the items of each sequence
        for n in range(1, SHINGLE_WORDS):
            for sequence, item in zip(*shingles(found, n), strict=True):
                if self.words[item] == n:
                    self.short.setdefault(n, {}).setdefault(int(sequence), []).append(ids[item])
        self.shingle = np.unique(value)
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[(self.shingle >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
        ends = np.searchsorted(row, np.arange(len(ids) + 1))
        self.bags = [np.sort(value[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.sizes = np.unique(self.words[self.words >= SHINGLE_WORDS])
        prints = np.zeros((len(ids), BLOCKS), np.uint16)
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            if b > a:
                total = (_signs(value[a:b]) * self.weights(value[a:b])[:, None]).sum(0)
                prints[i] = _blocks(total[None] > 0)[0]
        self.prints = prints
        self._index(np.flatnonzero(np.diff(ends)))

    def _index(self, usable: np.ndarray) -> None:
        """For every block and value, the items whose block is at most ``RADIUS // BLOCKS`` bits away."""
        near = [0]
        for n in range(1, RADIUS // BLOCKS + 1):
            near += [sum(1 << b for b in c) for c in combinations(range(BLOCK_BITS), n)]
        near = np.array(near, np.uint16)
        self.starts, self.items = [], []
        for k in range(BLOCKS):
            key = (self.prints[usable, k][:, None] ^ near).ravel().astype(np.int64)
            order = np.argsort(key, kind="stable")
            self.items.append(np.repeat(usable, len(near))[order].astype(np.int32))
            self.starts.append(np.searchsorted(key[order], np.arange((1 << BLOCK_BITS) + 1)))

    def weights(self, value: np.ndarray) -> np.ndarray:
        """Weight of each shingle: less if several items of the benchmark share it, else 1."""
        if not len(self.shared):
            return np.ones(len(value))
        at = np.minimum(np.searchsorted(self.shared, value), len(self.shared) - 1)
        return np.where(self.shared[at] == value, self.shared_weight[at], 1.0)

    def known(self, value: np.ndarray) -> np.ndarray:
        maybe = self.present[(value >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
        at = np.flatnonzero(maybe)
        if len(at):
            place = np.minimum(np.searchsorted(self.shingle, value[at]), len(self.shingle) - 1)
            maybe[at] = self.shingle[place] == value[at]
        return maybe

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(window, item)`` for all fingerprints at most ``RADIUS`` bits apart, nearest first."""
        pairs = []
        for k in range(BLOCKS):
            value = prints[:, k].astype(np.int64)
            a, n = self.starts[k][value], self.starts[k][value + 1] - self.starts[k][value]
            window = np.repeat(np.arange(len(prints)), n)
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            pairs.append(window * len(self.ids) + self.items[k][np.repeat(a, n) + inside])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))
        apart = np.bitwise_count(prints[window] ^ self.prints[item]).sum(1)
        order = np.argsort(apart, kind="stable")
        order = order[apart[order] <= RADIUS]
        return window[order], item[order]

    def similarity(self, own: np.ndarray, item: int) -> float:
        """Weighted common part of two bags of shingles, from 0 to 1."""
        value = np.concatenate([own, self.bags[item]])
        shingle, at = np.unique(value, return_inverse=True)
        a = np.bincount(at[: len(own)], minlength=len(shingle))
        b = np.bincount(at[len(own) :], minlength=len(shingle))
        weight = self.weights(shingle)
        return float((weight * np.minimum(a, b)).sum() / (weight * np.maximum(a, b)).sum())

    def search_short(self, found: Words) -> Iterator[tuple[int, int, int, int, float]]:
        """``(row, item id, first word, words, 1.0)`` where a block of texts first has each short item."""
        counts = np.bincount(found.row)
        for n, items in self.short.items():
            value, row = shingles(found, n)
            hit = np.isin(value, np.fromiter(items, np.uint64, len(items)))
            if n < TELLING_WORDS:
                hit &= counts[row] == n
            seen = set()
            for at in np.flatnonzero(hit):
                r = int(row[at])
                for item in items[int(value[at])]:
                    if (r, item) not in seen:
                        seen.add((r, item))
                        yield r, item, int(at - np.searchsorted(row, r)), n, 1.0

    def search(self, value: np.ndarray, least: float) -> dict[int, tuple[float, int, int]]:
        """Best ``(similarity, first word, words)`` of each item found in one document's shingles."""
        weight = self.weights(value)
        known = np.r_[0.0, np.cumsum(np.where(self.known(value), weight, 0.0))]
        total = np.r_[0.0, np.cumsum(weight)]
        spans = []
        for size in self.sizes:
            n = min(int(size) - SHINGLE_WORDS + 1, len(value))
            enough = (known[n:] - known[:-n]) >= least * (total[n:] - total[:-n]) - 1e-9
            start = np.flatnonzero(enough)
            spans.append(np.stack([start, np.full(len(start), n)], 1))
        span = np.unique(np.concatenate(spans), axis=0)
        best: dict[int, tuple[float, int, int]] = {}
        for at in range(0, len(span), 20_000):
            part = span[at : at + 20_000]
            low, high = part[:, 0].min(), part.sum(1).max()
            sums = np.zeros((high - low + 1, BITS), np.float64)
            np.cumsum(_signs(value[low:high]) * weight[low:high, None], axis=0, out=sums[1:])
            bits = sums[part.sum(1) - low] - sums[part[:, 0] - low] > 1e-9
            for w, item in zip(*self.within_radius(_blocks(bits)), strict=True):
                if item in best and best[item][0] >= 1:
                    continue  # no window can be closer
                start, n = part[w]
                found = (self.similarity(value[start : start + n], item), -int(start), int(n))
                if found[0] >= least and found > best.get(item, (0.0, 0, 0)):
                    best[int(item)] = found
        return best


def _shared_shingles(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several items have, in ascending order, and how many items have each."""

    def each_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            found = item_words(data, offsets)
            value, row = shingles(found, SHINGLE_WORDS)
            long_enough = np.bincount(found.row, minlength=rows.num_rows)[row] >= SHINGLE_WORDS
            order = np.lexsort((value[long_enough], row[long_enough]))
            value, row = value[long_enough][order], row[long_enough][order]
            new = np.ones(len(value), bool)
            new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(value[new].view(np.int64))], ["shingle"])

    counts = items.select("text").mapInArrow(each_once, "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))
    found = counts.where("n > 1").toArrow()
    shingle = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], found["n"].to_numpy()[order]


def _item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Items]:
    """The benchmark's items, a bounded number at a time."""
    items = saved(
        benchmark.where(F.col(text).isNotNull() & F.col(item_id).isNotNull())
        .select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text")).distinct(),
        "benchmark",
    )
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    shared, holders = _shared_shingles(items)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        if rows:
            yield Items([r.id for r in rows], [r.text for r in rows], shared, holders)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    least: float = SIMILARITY,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``(doc_id, item_id, first_word, n_words, similarity)``: the best window for each item found.

    Words are runs of letters and digits; in scripts without spaces each character is
    one.  Items of three or four words match where they occur word for word, shorter
    ones only a text that holds nothing else.  Documents that hold no item have no row,
    and null and empty texts on either side match nothing.  Repeated rows of ``docs``
    each give their matches.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, {FOUND}"
    rows = docs.select(doc_id, text)

    def scan(items: Items) -> DataFrame:
        held = docs.sparkSession.sparkContext.broadcast(items)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = held.value
            for batch, data, offsets in text_blocks(batches, text):
                found = item_words(data, offsets)
                value, row = shingles(found, SHINGLE_WORDS)
                out = [*items.search_short(found)]
                for r in np.unique(row[items.known(value)]):
                    a, b = np.searchsorted(row, [r, r + 1])
                    for item, (alike, start, n) in sorted(items.search(value[a:b], least).items()):
                        out.append((r, int(items.ids[item]), -start, n + SHINGLE_WORDS - 1, alike))
                if out:
                    at, *rest = zip(*out, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(doc_id).take(pa.array(at, pa.int64())),
                            *(pa.array(v, t) for v, t in zip(
                                rest, (pa.int64(), pa.int32(), pa.int32(), pa.float64()), strict=True
                            )),
                        ],
                        [doc_id, "item_id", "first_word", "n_words", "similarity"],
                    )

        return rows.mapInArrow(find, schema)

    scans = [scan(items) for items in _item_blocks(benchmark, item_id, item_text)]
    if not scans:
        return docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, scans)


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; columns are those of ``docs``."""
    found = benchmark_matches(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return benchmark_matches(documents(spark, data_dir), benchmark)
