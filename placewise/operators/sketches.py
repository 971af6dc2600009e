"""Bounded-memory summaries: heavy hitters, distinct counts, quantiles, samples.

Heavy hitters use mergeable Misra-Gries summaries (Agarwal et al., 2012): each
partition keeps at most ``k`` counters, summaries are added per item and pruned
again, and every estimate undercounts by at most ``N / (k + 1)``.  Distinct
counts and quantiles use Spark's own HyperLogLog++ and Greenwald-Khanna
aggregates, which combine map-side like any other aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _prune(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {t: c - cut for t, c in counts.items() if c > cut}


def heavy_hitters(items: DataFrame, column: str, k: int) -> DataFrame:
    """Misra-Gries estimates ``(item, estimate)`` of the column's frequent values.

    Each Arrow batch is counted vectorised, folded into the partition's
    summary and pruned whenever it holds more than ``2k`` counters.  Partition
    summaries (at most ``k`` rows each) are then summed per item and pruned to
    the ``k`` largest once more, minus the ``(k+1)``-th, as the merge rule asks.
    """
    schema = T.StructType(
        [T.StructField("item", T.StringType()), T.StructField("c", T.LongType())]
    )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        for b in batches:
            vc = b.column(0).to_pandas().dropna().value_counts()
            for t, c in vc.items():
                counts[t] = counts.get(t, 0) + int(c)
            if len(counts) > 2 * k:
                counts = _prune(counts, k)
        counts = _prune(counts, k)
        yield pa.RecordBatch.from_pandas(
            pd.DataFrame({"item": list(counts.keys()), "c": list(counts.values())}),
            schema=pa.schema([("item", pa.string()), ("c", pa.int64())]),
            preserve_index=False,
        )

    partial = items.select(F.col(column).alias("item")).mapInArrow(summarise, schema)
    merged = partial.groupBy("item").agg(F.sum("c").alias("c"))
    # Keep the k + 1 largest merged counters (a bounded top-k, computed per
    # partition first); the (k+1)-th is subtracted from the others.
    top = merged.orderBy(F.desc("c"), F.asc("item")).limit(k + 1)
    whole = Window.partitionBy(F.lit(1))
    return (
        top.withColumn("n", F.count("*").over(whole))
        .withColumn("cut", F.when(F.col("n") > k, F.min("c").over(whole)).otherwise(0))
        .select("item", (F.col("c") - F.col("cut")).alias("estimate"))
        .where(F.col("estimate") > 0)
    )
