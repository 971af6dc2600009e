"""Exact comparison of all pairs within groups of any size.

A group is cut into blocks of bounded size, and every two blocks meet in one task.
Tasks report only what is needed: each member once for its group, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_meetings(placed: DataFrame, member: str) -> DataFrame:
    """Every member once for each two blocks of its family that it takes part in.

    ``placed`` has the member, its ``family`` and the family's number of ``blocks``.
    Adds the blocks ``a`` and ``b`` that meet, and the member's ``own``.
    """
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    meet = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.struct(F.least(k, "own").alias("a"), F.greatest(k, "own").alias("b")),
    )
    return (
        placed.withColumn("own", own)
        .withColumn("meet", F.explode(meet))
        .select("*", "meet.a", "meet.b")
        .drop("meet", "blocks")
    )


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        starts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def member_links(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links with the same components as those among ``ids``: each member with its smallest id.

    Such stars take the search for components far fewer rounds than chains do.
    """
    free, found = np.ones(len(ids), bool), []
    for start in range(len(ids)):
        if not free[start]:
            continue
        free[start] = False
        group = [start]
        for i in group:  # grows while it is read
            near = np.flatnonzero(linked[i] & free)
            free[near] = False
            group += near.tolist()
        own = ids[group]
        first = int(own.min())
        found += [(x, first) for x in own.tolist() if x != first]
    return found


def link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["u", "v"]
    )


def gathered(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same components as ``(u, v)``: each member with its smallest id."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for a, b in zip(u.tolist(), v.tolist(), strict=True):
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    members = np.array([*parent], np.int64)
    first = np.array([root(x) for x in members.tolist()], np.int64)
    return members[members != first], first[members != first]
