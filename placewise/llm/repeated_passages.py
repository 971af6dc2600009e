"""Removal of long byte strings that repeat, by a sparse suffix array.

A string of ``length`` bytes is found by the anchor in it: the place with the
smallest hash among those at which a whole leading token still fits.  Equal strings
have equal anchors, so only suffixes around equal leading tokens can match, and a
text has one anchor for some 150 of its suffixes.

1. Anchors are counted by their leading token and by their whole surroundings.
   A token that occurs once settles all its suffixes, and so do surroundings that
   occur twice or more.
2. One copy of all other surroundings is range-partitioned by leading token, with
   splitters that Spark samples.  Each range sorts its suffixes by multikey
   quicksort and finds equal neighbours.
3. A token with very many surroundings is cut into parts of bounded size, which may
   lie in several ranges.  Only their suffixes are compared across the boundaries,
   by a count over all ranges to which each part sends one string of a kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.groups import grouped
from placewise.llm.text import Rolling, documents, mix, saved, text_blocks

LENGTH = 400
TOKENS = 4
GRAM = 16
#: Surroundings that are compared at once.  Each of their strings takes some 200 bytes of memory meanwhile.
CONTEXT_BYTES = 1 << 19
#: Surroundings of one leading token that are compared at once; about ``CONTEXT_BYTES``.
PART_KINDS = 1000
#: Documents whose surroundings are cut out together, and strings that are handed on together.
CUT_DOCUMENTS, SENT_STRINGS = 256, 1 << 16


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(anchor, first, last)``: each anchor with the run of string starts that it stands for."""
    lead = length // TOKENS
    width = length - lead + 1
    size = np.diff(offsets)
    if not len(size) or size.max() < length:
        return (np.zeros(0, np.int64),) * 3
    place = np.arange(len(data) - GRAM + 1)
    low = np.uint64((1 << 27) - 1)  # a block of text is far shorter than this
    key = (Rolling(data).spans(place, place + GRAM) & ~low) | place.astype(np.uint64)
    blocks = -(-(len(key) + width) // width) * width
    padded = np.full(blocks, np.iinfo(np.uint64).max)
    padded[: len(key)] = key
    rows = padded.reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - length + 1
    anchor = (np.minimum(onward[:n], upto[width - 1 : width - 1 + n]) & low).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    long = size >= length
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - length + 1] -= 1
    start = np.flatnonzero(np.cumsum(inside[:n]))
    anchor = anchor[start]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (np.diff(start) > 1)])
    return anchor[new], start[new], start[np.r_[new[1:], len(start)] - 1]


def anchors(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, first, last, lead, whole)``: hashes of the leading token and of the surroundings."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, text):
            anchor, first, last = _anchors(data, offsets, length)
            if not len(anchor):
                continue
            spans = Rolling(data).spans
            row = np.searchsorted(offsets, first, side="right") - 1
            whole = mix(spans(first, last + length) + (anchor - first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(doc_id).take(pa.array(row)).cast(pa.int64()),
                    pa.array(first - offsets[row], pa.int32()),
                    pa.array(last - offsets[row], pa.int32()),
                    pa.array(spans(anchor, anchor + length // TOKENS).view(np.int64)),
                    pa.array(whole.view(np.int64)),
                ],
                ["doc", "first", "last", "lead", "whole"],
            )

    return docs.select(doc_id, text).mapInArrow(find, "doc long, first int, last int, lead long, whole long")


def _surroundings(docs: DataFrame, open_anchors: DataFrame, length: int, doc_id: str, text: str) -> DataFrame:
    """The bytes around each anchor that is still open."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, CUT_DOCUMENTS) for b in batches for i in range(0, b.num_rows, CUT_DOCUMENTS)):
            out: list[tuple] = []
            for doc, body, found in zip(*(batch.column(c) for c in ("doc", text, "open")), strict=True):
                raw = body.as_py().encode()
                for r in found.as_py():
                    out.append((doc.as_py(), r["first"], r["lead"], r["part"], raw[r["first"] : r["last"] + length]))
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc", "first", "lead", "part", "context"],
            )

    by_doc = open_anchors.groupBy("doc").agg(
        F.collect_list(F.struct("first", "last", "lead", "part")).alias("open")
    )
    return (
        docs.select(F.col(doc_id).cast("long").alias("doc"), text).join(by_doc, "doc")
        .mapInArrow(cut, "doc long, first int, lead long, part int, context binary")
    )


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Order of rows of tokens: three-way partition by one token, equal rows by the next.

    Parts that are small enough are sorted by all tokens left at once.
    """
    order = np.arange(len(tokens))
    todo = [(0, len(tokens), 0)]
    while todo:
        a, b, depth = todo.pop()
        if b - a < 2 or depth == tokens.shape[1]:
            continue
        if b - a <= 1 << 16:
            order[a:b] = order[a:b][np.lexsort(tokens[order[a:b], depth:].T[::-1])]
            continue
        own = tokens[order[a:b], depth]
        pivot = np.median(own[:: max(1, len(own) // 99)][:99]).astype(own.dtype)
        parts = [order[a:b][own < pivot], order[a:b][own == pivot], order[a:b][own > pivot]]
        order[a:b] = np.concatenate(parts)
        low, high = a + len(parts[0]), b - len(parts[2])
        todo += [(a, low, depth), (low, high, depth + 1), (high, b, depth)]
    return order


def _suffixes(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(tokens, doc, start)`` of every string that begins in the surroundings."""
    context = table.column("context").to_pylist()
    size = np.array([len(c) for c in context])
    begin = np.cumsum(size) - size
    count = size - length + 1
    row = np.repeat(np.arange(len(size)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    spans, at = Rolling(np.frombuffer(b"".join(context), np.uint8)).spans, begin[row] + step
    cuts = [length * k // TOKENS for k in range(TOKENS + 1)]
    # Two tokens of half a string each: all that a comparison needs, in half the steps.
    tokens = np.stack([spans(at + a, at + b) for a, b in zip(cuts[:-2:2], cuts[2::2], strict=True)], 1)
    return tokens, table.column("doc").to_numpy()[row], table.column("first").to_numpy()[row] + step


def _runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive starts of one document as ``(doc, first, last)``."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero(np.r_[len(doc) > 0, (doc[1:] != doc[:-1]) | (np.diff(start) != 1)])
    last = np.r_[new[1:], len(doc)] - 1
    return doc[new], start[new], start[last[: len(new)]]


def _equal_neighbours(contexts: DataFrame, length: int) -> DataFrame:
    """``(doc, first, last, a, b)``: repeated starts, and with ``a`` and ``b`` those of tokens in several parts."""

    def batch(doc: np.ndarray, first: np.ndarray, last: np.ndarray, tokens: np.ndarray | None) -> pa.RecordBatch:
        edge = [pa.nulls(len(doc), pa.int64())] * 2
        if tokens is not None:
            edge = [pa.array(np.ascontiguousarray(tokens[:, k]).view(np.int64)) for k in (0, 1)]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32()), *edge],
            ["doc", "first", "last", "a", "b"],
        )

    def equal(tables: list[pa.Table], edge: bool = False) -> Iterator[pa.RecordBatch]:
        tokens, doc, start = _suffixes(pa.concat_tables(tables), length)
        order = multikey_quicksort(tokens)
        same = (tokens[order[1:]] == tokens[order[:-1]]).all(1)
        again = np.unique(np.r_[order[1:][same], order[:-1][same]])
        yield batch(*_runs(doc[again], start[again]), None)
        if edge:  # one of each kind stands for all of them in the other parts
            one = order[np.r_[len(order) > 0, ~same]] if len(order) else order
            for part in (one[i : i + SENT_STRINGS] for i in range(0, len(one), SENT_STRINGS)):
                yield batch(doc[part], start[part], start[part], tokens[part])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for table in grouped(batches, ["lead", "part"]):
            if table.column("part")[0].as_py():
                yield from equal([table], edge=True)
                continue
            held.append(table)
            size += table.nbytes
            if size > CONTEXT_BYTES:
                yield from equal(held)
                held, size = [], 0
        if held:
            yield from equal(held)

    return (
        contexts.repartitionByRange("lead", "part").sortWithinPartitions("lead", "part")
        .mapInArrow(compare, "doc long, first int, last int, a long, b long")
    )


def repeated_starts(
    docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc, first, last)``: runs of places at which a string starts that also starts elsewhere."""
    found = saved(anchors(docs, length, doc_id, text), "anchors")
    kinds = found.groupBy("lead", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "first")).alias("one")
    )
    leads = kinds.groupBy("lead").agg(F.sum("n").alias("all"), F.count("*").alias("kinds")).where(F.col("all") > 1)
    repeated = saved(kinds.join(leads.select("lead", "kinds"), "lead"), "repeated-leads")
    settled = found.join(repeated.where("n > 1").select("lead", "whole"), ["lead", "whole"], "left_semi")
    # Part 0 holds all of a token's surroundings; those of a frequent one go to parts 1, 2, ...
    part = F.when(F.col("kinds") > PART_KINDS, 1 + F.pmod("whole", F.ceil(F.col("kinds") / PART_KINDS))).otherwise(0)
    one = repeated.where("kinds > 1").select("one.doc", "one.first", part.cast("int").alias("part"))
    still = found.join(one, ["doc", "first"])
    compared = saved(
        _equal_neighbours(saved(_surroundings(docs, still, length, doc_id, text), "surroundings"), length), "equal"
    )
    edge = compared.where("a is not null")
    twice = edge.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b")
    return (
        settled.select("doc", "first", "last")
        .unionByName(compared.where("a is null").select("doc", "first", "last"))
        .unionByName(edge.join(twice, ["a", "b"], "left_semi").select("doc", "first", "last"))
    )


def _merged(runs: list[dict], length: int) -> list[tuple[int, int]]:
    """Byte spans that the strings of all runs cover."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last + length))
        else:
            out.append((first, last + length))
    return out


def without_repeated_passages(
    docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for every row of ``docs``.

    ``removed`` are the byte spans of the UTF-8 text covered by strings of
    ``length`` bytes that start at two or more places, in whatever documents;
    ``kept`` is what remains, as bytes, since a cut may fall within a character.
    Null and empty texts have no bytes.  Ids must be unique whole numbers.
    """
    spans = repeated_starts(docs, length, doc_id, text).groupBy("doc").agg(
        F.collect_list(F.struct("first", "last")).alias("runs")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, text):
            removed, kept = [], []
            for a, b, runs in zip(offsets[:-1], offsets[1:], rows.column("runs").to_pylist(), strict=True):
                gone = _merged(runs or [], length)
                raw, at, parts = data[a:b].tobytes(), 0, []
                for first, end in gone:
                    parts.append(raw[at:first])
                    at = end
                removed.append([{"start": x, "stop": y} for x, y in gone])
                kept.append(b"".join([*parts, raw[at:]]))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc"), pa.array(np.diff(offsets)), pa.array(removed, kind), pa.array(kept, pa.binary())],
                [doc_id, "n_bytes", "removed", "kept"],
            )

    return (
        docs.select(F.col(doc_id).cast("long").alias("doc"), text).join(spans, "doc", "left")
        .mapInArrow(cut, f"`{doc_id}` long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")
    )


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when repeated strings of 400 bytes are removed."""
    cut = without_repeated_passages(documents(spark, data_dir))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda s, r: s + r.stop - r.start)
    return cut.select(
        "doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
