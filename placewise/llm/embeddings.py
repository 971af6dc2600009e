"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction on the sphere; a vector belongs to it when it lies in the
cap around that direction.  Close vectors share caps, others rarely do.  The
directions form a product code: after a random rotation each half of a vector is
compared with ``CODES`` random codewords, and a filter is one codeword of either
half.  Sorting the products of one half gives all filters over the threshold
without looking at the other million.

Vectors that share a filter are compared exactly where few do; where many do, they
form one family.  Inside each family all pairs are compared in blocks, which gives
the number of links of every vector and their connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.groups import block_meetings, grouped, link_batch, member_links
from placewise.llm.text import saved
from placewise.operators.clusters import connected_components

CODES = 1024
#: Shorter vectors are filled up with zeros, which changes no cosine.
LEAST_SIZE = 64
#: Height of a cap, in standard deviations of a random direction's product: a vector
#: lies in about 50 of the million caps.  One that is in fewer than ``LEAST_CAPS``
#: takes the next nearest, so that every vector meets those close to it.
HEIGHT = 3.9
LEAST_CAPS = 96
BLOCK_VECTORS = 2_000


@cache
def _code(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random rotation and the codewords of both halves, the same in every task."""
    rng = np.random.default_rng(size)
    rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
    half = (size + 1) // 2
    words = rng.standard_normal((2, CODES, half)) / np.sqrt(size)
    return rotation, words[0], words[1][:, : size - half]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, filter)`` for every cap that holds a vector."""
    vectors = np.pad(vectors, ((0, 0), (0, max(0, LEAST_SIZE - vectors.shape[1]))))
    size = vectors.shape[1]
    rotation, left, right = _code(size)
    turned = _unit(vectors) @ rotation
    half = left.shape[1]
    a, b = turned[:, :half] @ left.T, turned[:, half:] @ right.T
    order = np.argsort(-b, axis=1)
    top_a = -np.sort(-a, axis=1)[:, :LEAST_CAPS]
    top_b = np.take_along_axis(b, order[:, :LEAST_CAPS], 1)
    i, j = np.divmod(np.arange(LEAST_CAPS**2), LEAST_CAPS)
    i, j = i[(i + 1) * (j + 1) <= LEAST_CAPS], j[(i + 1) * (j + 1) <= LEAST_CAPS]  # the largest sums are among these
    nearest = -np.partition(-(top_a[:, i] + top_b[:, j]), LEAST_CAPS - 1, axis=1)[:, LEAST_CAPS - 1]
    least = np.minimum(HEIGHT / np.sqrt(size), nearest) - 1e-12
    rows, found = [], []
    for r in range(len(vectors)):
        falling = b[r, order[r]]
        use = np.flatnonzero(a[r] + falling[0] >= least[r])
        n = np.searchsorted(-falling, a[r, use] - least[r], side="right")
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        rows.append(np.full(len(inside), r))
        found.append(np.repeat(use, n) * CODES + order[r, inside])
    return np.concatenate(rows), np.concatenate(found)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _comparable(vectors: DataFrame, vec_id: str, embedding: str, label: str) -> DataFrame:
    """``(id, label, size, v)`` of the vectors that may link with any."""
    v = F.col(embedding).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(
        F.col(label).isNotNull() & F.col(embedding).isNotNull() & finite & F.exists(v, lambda x: x != 0)
    ).select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
        F.size(v).alias("size"), v.alias("v"),
    )


def _in_caps(vectors: DataFrame) -> DataFrame:
    """``(id, cap)``; a cap also fixes the label and the length of its vectors."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                for start in range(0, own.num_rows, 1000):
                    part = own.slice(start, 1000)
                    row, found = _filters(_matrix(part.column("v")))
                    at = pa.array(row)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(at), part.column("label").take(at),
                         part.column("size").take(at), pa.array(found, pa.int32())],
                        ["id", "label", "size", "filter"],
                    )

    rows = vectors.mapInArrow(decode, "id long, label string, size int, filter int")
    return rows.select("id", F.xxhash64("label", "size", "filter").alias("cap"))


def _links_in_caps(vectors: DataFrame, caps: DataFrame, least: float) -> DataFrame:
    """Links that join what belongs together, from the caps that a task can hold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["cap"]):
            unit = _unit(_matrix(table.column("v")))
            links = member_links(table.column("id").to_numpy(), unit @ unit.T >= least)
            if links:
                yield link_batch(links)

    return (
        caps.join(vectors.select("id", "v"), "id")
        .repartition("cap")
        .sortWithinPartitions("cap")
        .mapInArrow(compare, "u long, v long")
    )


def _compare_families(vectors: DataFrame, families: DataFrame, least: float) -> DataFrame:
    """``(id, n, u, v)``: numbers of linked vectors, to be summed, and links, in separate rows."""
    sizes = families.groupBy("family").agg(F.count("*").alias("n"))
    placed = families.join(sizes, "family").select(
        "id", "family", F.ceil(F.col("n") / BLOCK_VECTORS).cast("int").alias("blocks")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["family", "a", "b"]):
            ids, own = table.column("id").to_numpy(), table.column("own").to_numpy()
            label = table.column("label").to_numpy(zero_copy_only=False)
            size = table.column("size").to_numpy()
            linked = np.zeros((len(ids), len(ids)), bool)
            for kind in {*zip(label, size, strict=True)}:
                at = np.flatnonzero((label == kind[0]) & (size == kind[1]))
                unit = _unit(_matrix(table.column("v").take(pa.array(at))))
                linked[np.ix_(at, at)] = unit @ unit.T >= least
            np.fill_diagonal(linked, False)
            first = table.column("a")[0].as_py(), table.column("b")[0].as_py()
            if first[0] != first[1]:  # pairs within a block are counted where it meets itself
                linked &= own[:, None] != own[None, :]
            links = member_links(ids, linked)
            n, none = len(links), [None] * len(links)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*ids.tolist(), *none], pa.int64()),
                    pa.array([*linked.sum(1).tolist(), *none], pa.int64()),
                    pa.array([None] * len(ids) + [x[0] for x in links], pa.int64()),
                    pa.array([None] * len(ids) + [x[1] for x in links], pa.int64()),
                ],
                ["id", "n", "u", "v"],
            )

    return (
        vectors.join(block_meetings(placed, "id"), "id")
        .repartition("family", "a", "b")
        .sortWithinPartitions("family", "a", "b")
        .mapInArrow(compare, "id long, n long, u long, v long")
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    least: float = 0.93,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors of equal label and length link when their cosine, in double
    precision, is at least ``least``.  A component is named by its smallest id,
    and that vector is ``kept``.  Vectors without a label, null or zero vectors
    and those with null or non-finite components link with nothing.  Ids must be
    unique whole numbers.
    """
    usable = saved(_comparable(vectors, vec_id, embedding, label), "vectors")
    caps = saved(_in_caps(usable), "caps")
    held = caps.groupBy("cap").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    shared = saved(caps.join(held, "cap"), "shared-caps")
    few = shared.where(F.col("n") <= BLOCK_VECTORS).select("id", "cap")
    crowded = shared.where(F.col("n") > BLOCK_VECTORS).select(F.col("id").alias("u"), F.col("first").alias("v"))
    links = saved(_links_in_caps(usable, few, least).unionByName(crowded).distinct(), "cap-links")
    families = saved(
        connected_components(links).select(F.col("node").alias("id"), F.col("root").alias("family")), "families"
    )
    found = saved(_compare_families(usable, families, least), "family-links")
    counts = found.where("id is not null").groupBy("id").agg(F.sum("n").alias("n_links"))
    components = connected_components(found.where("u is not null").select("u", "v"))
    return (
        vectors.select(F.col(vec_id).cast("long").alias("id"))
        .join(counts, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(vec_id) == F.col("component_id"))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
