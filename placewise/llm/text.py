"""Helpers shared by the corpus operators: written tables and vectorised text work.

Python tasks read Arrow batches and cut them into blocks of about one megabyte
of text, so a task's memory depends on the block size and on the longest single
document, never on the number of rows in a batch.  Words are maximal runs of
bytes other than ASCII white space, compared with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.plans.workspace import checkpoint_dir, new_folder

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    Cuts the lineage: a lost executor costs the tasks of one step only.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: str, of: int) -> Column:
    """Stable fold of a row from the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % of


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_STEP = 0x9E3779B97F4A7C15
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int, way: str = "up") -> np.ndarray:
    """The first ``n`` powers of the rolling hash's base, or of its inverse."""
    if len(_powers[way]) < n:
        base = _STEP if way == "up" else pow(_STEP, -1, 1 << 64)
        out = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        out[0] = 1
        _powers[way] = np.multiply.accumulate(out)
    return _powers[way][:n]


class Rolling:
    """Hashes of any byte span of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[data] * powers(len(data)), out=self.sums[1:])
        self.inverse = powers(len(data) + 1, "down")

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def text_blocks(
    batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """``(rows, bytes, offsets)`` of about ``limit`` bytes of text each; null reads as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        _, at, body = column.buffers()
        ends = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
        start = 0
        while start < len(column):
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            stop = min(len(column), max(start + 1, stop))
            yield (
                batch.slice(start, stop - start),
                data[ends[start] : ends[stop]],
                ends[start : stop + 1] - ends[start],
            )
            start = stop


class Words(NamedTuple):
    """Words of a block: hash, row in the block, and byte span."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def word_spans(
    data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a row's edge also ends a word."""
    word = ~gap[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first], ends[last] = word[first], word[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = SPACE) -> Words:
    """Words between bytes that ``gap`` marks, by default white space."""
    start, end = word_spans(data, offsets, gap)
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(Rolling(LOWER[data]).spans(start, end), row, start, end)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hash, row)`` of every run of ``size`` words, in order.

    A row with fewer words has one shingle, its whole sequence; a row without
    words has none.
    """
    if not len(w.hash):
        return w.hash, w.row
    weight = mix(np.arange(1, size + 1, dtype=np.uint64))
    weight |= np.uint64(1)
    counts = np.bincount(w.row)
    firsts = np.cumsum(counts) - counts
    n = len(w.hash) - size + 1
    if n > 0:
        total = w.hash[:n] * weight[0]
        for k in range(1, size):
            total += w.hash[k : k + n] * weight[k]
        whole = w.row[:n] == w.row[size - 1 :]
        out, row = mix(total[whole]), w.row[:n][whole]
    else:
        out, row = np.zeros(0, np.uint64), np.zeros(0, w.row.dtype)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        single = np.array(
            [
                (w.hash[firsts[r] : firsts[r] + counts[r]] * weight[: counts[r]]).sum() + counts[r]
                for r in short
            ],
            np.uint64,
        )
        out, row = np.concatenate([out, mix(single)]), np.concatenate([row, short])
        order = np.argsort(row, kind="stable")
        out, row = out[order], row[order]
    return out, row
