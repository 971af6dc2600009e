"""Selecting good text by importance resampling.

Two generative models count hashed byte 4-grams: one over the text known to be
good, one over all documents.  A document's weight is the ratio of its likelihoods
under the two.  Adding Gumbel noise to the log weights and keeping the largest
draws a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.text import documents, saved, text_blocks

BUCKETS = 1 << 16
#: A document counts as this many independent 4-grams, so its length doesn't decide.
EVIDENCE = 60.0
#: Known good documents that the good model is fitted on, about; their ids are broadcast.
GOOD_DOCUMENTS = 100_000


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the 4-gram at each byte and whether it lies within its row."""
    code = data.astype(np.uint32)
    for k in (1, 2, 3):
        code[:-k] |= data[k:].astype(np.uint32) << np.uint32(8 * k)
    inside = np.ones(len(data), bool)
    for k in (1, 2, 3):
        at = offsets[1:] - k
        inside[at[at >= offsets[:-1]]] = False
    return (code * np.uint32(2654435761)) >> np.uint32(16), inside


def gram_counts(docs: DataFrame, text: str, good: str) -> np.ndarray:
    """4-gram counts over the good rows and over all rows, as two lines of one array."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for rows, data, offsets in text_blocks(batches, text):
            bucket, inside = _grams(data, offsets)
            chosen = np.repeat(rows.column(good).to_numpy(zero_copy_only=False), np.diff(offsets))
            total[0] += np.bincount(bucket[inside & chosen], minlength=BUCKETS)
            total[1] += np.bincount(bucket[inside], minlength=BUCKETS)
        at = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(at, pa.int32()), pa.array(total[0, at]), pa.array(total[1, at])], ["bucket", "good", "raw"]
        )

    each = docs.select(text, good).mapInArrow(count, "bucket int, good long, raw long")
    found = each.groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("raw").alias("raw")).toPandas()
    out = np.zeros((2, BUCKETS))
    out[:, found["bucket"].to_numpy()] = found[["good", "raw"]].to_numpy().T
    return out


def importance_weights(docs: DataFrame, counts: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, log_weight)``: scaled mean log ratio of a text's 4-grams.

    A text too short for a 4-gram gives no evidence and gets the lowest weight
    that a text can have.
    """
    smooth = counts + 1.0
    share = smooth / smooth.sum(1, keepdims=True)
    ratio = np.log(share[0] / share[1])
    held = docs.sparkSession.sparkContext.broadcast((ratio.astype(np.float32), float(ratio.min())))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio, lowest = held.value
        for rows, data, offsets in text_blocks(batches, text):
            bucket, inside = _grams(data, offsets)
            sums = np.r_[0.0, np.cumsum(np.where(inside, ratio[bucket], 0), dtype=np.float64)]
            n = np.r_[0, np.cumsum(inside)]
            count = n[offsets[1:]] - n[offsets[:-1]]
            mean = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(count, 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column(doc_id), pa.array(EVIDENCE * np.where(count > 0, mean, lowest))], [doc_id, "log_weight"]
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(weigh, f"`{doc_id}` {kind}, log_weight double")


def largest(rows: DataFrame, key: str, k: int, few: int = 10_000) -> DataFrame:
    """The ``k`` rows with the largest ``key``, and those that tie with the last of them.

    The last key is found by counting in ever narrower ranges, so nothing is
    sorted in one place.
    """
    if k <= 0:
        return rows.limit(0)
    low, high, total = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    if k >= total:
        return rows
    above = 0  # rows over the range still looked at
    value = F.col(key)
    while total > few and high > low:
        width = (high - low) / 1000
        step = F.least(F.floor((value - low) / width), F.lit(999))
        counts = (
            rows.where(value.between(low, high)).groupBy(step.alias("step"))
            .agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).collect()
        )
        for part in sorted(counts, key=lambda r: -r.step):
            if above + part.n >= k:
                break
            above += part.n
        low, high, total = part.low, part.high, part.n
    if high > low:
        near = sorted((r[0] for r in rows.where(value.between(low, high)).select(key).collect()), reverse=True)
        low = near[k - above - 1]
    return rows.where(value >= low)


def resample(
    docs: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    seed: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    quality: str = "quality",
    good_documents: int = GOOD_DOCUMENTS,
) -> DataFrame:
    """``(doc_id, log_weight, sample_key)`` of the sampled documents.

    ``labels`` marks known good text with ``quality`` 1.  The good model is fitted on
    all of it, or on a sample of about ``good_documents`` where there is more; the
    model of all text counts every document.  ``share`` is the part of
    the documents to keep; by default it is the good part of the labelled ones.
    The draw depends only on ``seed`` and the ids.  Null and empty texts get the
    lowest weight; without any label every document is kept.
    """
    marks = labels.where(F.col(quality).isNotNull()).groupBy(doc_id).agg(F.max(quality).alias("_quality"))
    if share is None:
        share = marks.agg(F.avg((F.col("_quality") == 1).cast("int"))).first()[0]
        share = 1.0 if share is None else share
    good = marks.where("_quality = 1")
    part = good_documents / max(1, good.count())
    if part < 1:
        good = good.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) < int(part * (1 << 30)))
    # At most some megabytes of ids, so the texts are never shuffled.
    marked = docs.select(doc_id, text).join(F.broadcast(good), doc_id, "left").withColumn(
        "_good", F.col("_quality").isNotNull()
    )
    weights = importance_weights(docs, gram_counts(marked, text, "_good"), doc_id, text)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = saved(weights.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))), "sample-keys")
    return largest(drawn, "sample_key", round(share * drawn.count()))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the documents, drawn by their likeness to text labelled as good."""
    return resample(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
