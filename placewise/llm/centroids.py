"""Clustering vectors around centroids, in whole numbers and with incremental distances.

Each vector keeps its exact dot product with every centroid.  A round of clustering
moves few components of few centroids by small whole steps once the clusters settle,
so the products are brought up to date from the components that moved and never
computed anew.  The nearest centroid follows from the products and the lengths of the
centroids.  All numbers are integers, so the result does not depend on how the rows
are spread over the cluster.

The vectors with their products are a table that every round writes.  Only the
centroids and their sums, a few numbers for each cluster, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.text import saved

#: Whole components beyond this could overflow a squared distance in 64 bits.
LARGEST = 1 << 26

STATE = "x array<int>, norm long, dots array<long>, cluster int, distance long"


def whole_vectors(
    vectors: DataFrame, size: int, scale: int, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """``(vec_id, x)``: the vectors with ``size`` finite components, each as ``floor(scale * component)``."""
    v = F.col(embedding).cast("array<double>")
    whole = F.transform(v, lambda c: F.floor(c * F.lit(float(scale))))
    usable = F.forall(
        v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= F.lit(LARGEST / scale))
    )
    return vectors.where((F.size(v) == size) & usable).select(
        F.col(vec_id).alias("vec_id"), whole.cast("array<int>").alias("x")
    )


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def moved(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """``state`` with products, nearest centroid and squared distance for the centroids ``after``."""
    steps = after - before
    changed = [(c, np.flatnonzero(steps[c])) for c in np.flatnonzero(steps.any(1))]
    lengths = (after * after).sum(1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, dots = _rows(batch.column("x"), np.int64), _rows(batch.column("dots"), np.int64)
            for c, at in changed:
                dots[:, c] += x[:, at] @ steps[c, at]
            away = lengths - 2 * dots
            cluster = away.argmin(1)  # the first of equals
            norm = batch.column("norm").to_numpy()
            starts = pa.array(np.arange(0, dots.size + 1, dots.shape[1]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"), batch.column("x"), batch.column("norm"),
                    pa.ListArray.from_arrays(starts, pa.array(dots.ravel())),
                    pa.array(cluster, pa.int32()),
                    pa.array(norm + away[np.arange(len(x)), cluster]),
                ],
                ["vec_id", "x", "norm", "dots", "cluster", "distance"],
            )

    kind = state.schema["vec_id"].dataType.simpleString()
    return state.mapInArrow(update, f"vec_id {kind}, {STATE}")


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's componentwise ``floor(sum / count)``; an empty cluster keeps its centroid."""
    out = centroids.copy()
    sums = [F.sum(F.col("x")[k]).alias(f"s{k}") for k in range(centroids.shape[1])]
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        out[row.cluster] = [row[f"s{k}"] // row.n for k in range(centroids.shape[1])]
    return out


def clustered(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    size: int = 64,
    scale: int = 64,
    seed: int = 1,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, x, norm, dots, cluster, distance)`` of each vector, and the centroids.

    A vector counts if it has ``size`` components, none null or non-finite; components
    beyond ``LARGEST / scale`` are out of range, and such vectors are left out too.  The
    first centroids are the vectors with the smallest checksums of ``seed:vec_id``; with
    fewer vectors there are fewer clusters.  Ties go to the smaller cluster number.  Rows
    that repeat count as often as they occur; those without an id start no cluster.
    """
    whole = whole_vectors(vectors, size, scale, vec_id, embedding)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.where("vec_id is not null").orderBy(draw, "x").limit(clusters).collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(-1, size)
    if not first:
        none = whole.select(
            "vec_id", "x", F.lit(0).cast("long").alias("norm"), F.array().cast("array<long>").alias("dots"),
            F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
        )
        return none.where("false"), centroids
    square = F.aggregate("x", F.lit(0).cast("long"), lambda total, c: total + c.cast("long") * c)
    start = whole.select(
        "vec_id", "x", square.alias("norm"),
        F.array_repeat(F.lit(0).cast("long"), len(first)).alias("dots"),
    )
    state = saved(moved(start, np.zeros_like(centroids), centroids), "centroid-distances")
    for _ in range(rounds):
        before, centroids = centroids, means(state, centroids)
        state = saved(moved(state, before, centroids), "centroid-distances")
    return state, centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding, with how closely its cluster and all clusters fit."""
    state, centroids = clustered(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    within = {r.cluster: r.d for r in state.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    rows = [
        (c, within.get(c, 0), sum(within.values()), hashlib.sha256(",".join(map(str, x)).encode()).hexdigest())
        for c, x in enumerate(centroids.tolist())
    ]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
