"""Structured Streaming jobs over the address feed.

Sources are Parquet folders read with the feed's declared schema.  Every job
keeps its progress in a checkpoint folder, so a stopped query resumes where it
left off.  Redelivered copies share ``feed_seq``; they are dropped by a stateful
de-duplication without a time limit, so no delivery is lost however late its file
arrives.  Its state holds one number per delivery; a large feed should keep it on
disk with the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).

Sinks are exactly-once: the Parquet file sink through its commit log, and the
``foreachBatch`` sinks by writing each micro-batch to a folder named by its
batch id with overwrite, so a replayed batch replaces its own output.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewise.functions.text import normalize
from placewise.operators.decode import component_map, tag
from placewise.operators.deliveries import winning_deliveries
from placewise.operators.expand import expand, with_alternatives
from placewise.operators.link import spelling_rows
from placewise.operators.skew import salted_join
from placewise.plans.workspace import Steps
from placewise.sources import files
from placewise.sources.tables import SCHEMAS

HOUR = "1 hour"


def read_feed_stream(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """The feed under ``path`` as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS["address_feed"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def unique_deliveries(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies, in whatever order they arrive."""
    return stream.dropDuplicates(["feed_seq"])


def run_available(query_builder, checkpoint: str) -> None:
    """Start a query over everything available now and wait for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def to_files(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a stream to a Parquet file sink (exactly-once) until caught up."""
    run_available(df.writeStream.format("parquet").option("path", sink), checkpoint)


def read_files(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)


def _batch_writer(sink: str, transform):
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch, batch_id).write.mode("overwrite").parquet(
            os.path.join(sink, f"batch={batch_id:012d}")
        )

    return write


def to_batches(df: DataFrame, sink: str, checkpoint: str, transform, mode: str = "append") -> None:
    """Write each micro-batch, transformed, to its own folder (idempotent on replay)."""
    run_available(
        df.writeStream.outputMode(mode).foreachBatch(_batch_writer(sink, transform)), checkpoint
    )


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)


# --- jobs -------------------------------------------------------------------


def stream_expand(
    spark: SparkSession, stream: DataFrame, clean_dict: DataFrame, sink: str, checkpoint: str
) -> DataFrame:
    """Expansions of every delivery as it arrives, each ``feed_seq`` once.

    Each micro-batch is expanded like a table at rest, so the dictionary may have any size.
    """

    def per_batch(batch: DataFrame, _batch_id: int) -> DataFrame:
        return expand(batch, "addr_text", clean_dict, "feed_seq").drop("addr_text", "full_count")

    to_batches(unique_deliveries(stream).select("feed_seq", "addr_text"), sink, checkpoint, per_batch)
    return read_batches(spark, sink).select("feed_seq", "expansions", "expansions_truncated")


def stream_parse(
    spark: SparkSession, stream: DataFrame, model_tables: dict, sink: str, checkpoint: str
) -> DataFrame:
    """Component maps of every delivery as it arrives, with a broadcast model."""
    tagged = tag(unique_deliveries(stream).select("feed_seq", "addr_text"), "addr_text", model_tables)
    to_files(
        tagged.select("feed_seq", component_map(F.col("pairs")).alias("components")),
        sink,
        checkpoint,
    )
    return read_files(spark, sink)


def stream_link(
    spark: SparkSession,
    stream: DataFrame,
    sites_expanded: DataFrame,
    clean_dict: DataFrame,
    sink: str,
    checkpoint: str,
) -> DataFrame:
    """Each delivery's matching partner sites, written once per pair.

    The sites' spellings are written once and joined to every micro-batch, salted on
    spellings that very many deliveries share.
    """
    site_rows = Steps(spark, "site-spellings").save(spelling_rows(sites_expanded, "site_id"))

    def per_batch(batch: DataFrame, _batch_id: int) -> DataFrame:
        rows = spelling_rows(expand(batch, "addr_text", clean_dict, "feed_seq"), "feed_seq").checkpoint()
        return salted_join(rows, site_rows, "expansion", spread_by=["feed_seq"]).select("feed_seq", "site_id").distinct()

    to_batches(unique_deliveries(stream).select("feed_seq", "addr_text"), sink, checkpoint, per_batch)
    return read_batches(spark, sink).select("feed_seq", "site_id")


def _hour_window(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("submitted_at").isNotNull()).groupBy(
        F.window("submitted_at", HOUR)["start"].alias("window_start"), "source"
    )


def stream_hourly_counts(
    spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str
) -> DataFrame:
    """Deliveries and value per UTC hour of submission and source, nothing dropped.

    No watermark: every window stays updatable, so late rows still count.  The
    state holds one row per (hour, source).  Each batch writes the windows it
    changed; the final table keeps the newest row per window.
    """
    counts = _hour_window(unique_deliveries(stream)).agg(
        F.count("*").alias("deliveries"), F.sum("declared_value").alias("value")
    )

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.withColumn("_batch", F.lit(batch_id))

    to_batches(counts, sink, checkpoint, per_batch, mode="update")
    return latest_rows(read_batches(spark, sink), ["window_start", "source"]).select(
        "window_start", "source", "deliveries", "value"
    )


def stream_hourly_counts_with_watermark(
    spark: SparkSession, stream: DataFrame, delay: str, sink: str, checkpoint: str
) -> DataFrame:
    """Hourly counts where rows later than ``delay`` behind the watermark are dropped."""
    # One watermark, on submission time: copies share it, so the copy removal
    # and the windowed count are both bounded by it.
    counts = (
        stream.where(F.col("submitted_at").isNotNull())
        .withWatermark("submitted_at", delay)
        .dropDuplicates(["feed_seq", "submitted_at"])
        .groupBy(F.window("submitted_at", HOUR)["start"].alias("window_start"), "source")
        .agg(F.count("*").alias("deliveries"))
    )

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.withColumn("_batch", F.lit(batch_id))

    to_batches(counts, sink, checkpoint, per_batch, mode="update")
    return latest_rows(read_batches(spark, sink), ["window_start", "source"]).select(
        "window_start", "source", "deliveries"
    )


def latest_rows(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row per key across batch outputs (a combinable max, no sort)."""
    other = [c for c in batches.columns if c not in keys and c not in ("_batch", "batch")]
    return batches.groupBy(*keys).agg(
        F.max(F.struct("_batch", *other)).alias("_w")
    ).select(*keys, *[F.col("_w")[c].alias(c) for c in other])


def stream_first_seen(
    spark: SparkSession,
    stream: DataFrame,
    clean_dict: DataFrame,
    bound: str,
    sink: str,
    checkpoint: str,
) -> DataFrame:
    """Drop deliveries whose address was already seen within ``bound`` before.

    The address key takes each token's greatest spelling in code-point order,
    which is seldom the abbreviation, so abbreviated and spelled-out forms of an
    address share it.  (An ambiguous abbreviation counts as one of its spellings
    only.)  Each micro-batch writes the first and last sighting of its addresses per
    day, and they are combined when the answer is read; a day's first delivery passes when
    the address was last seen more than ``bound`` (a day or longer) earlier.
    The answer is the same in whatever batches and order the files arrive, and
    a redelivered copy changes nothing.  The stream keeps no state.
    """
    first, last = F.min(F.struct("ingested_at", "feed_seq", "record_key")), F.max("ingested_at")

    def per_batch(batch: DataFrame, _batch_id: int) -> DataFrame:
        one = batch.dropDuplicates(["feed_seq"])
        alternatives = with_alternatives(one, "addr_text", clean_dict, "feed_seq").where(F.size("_alts") > 0)
        key = F.array_join(F.transform("_alts", F.array_max), " ")
        return alternatives.groupBy(key.alias("address_key"), F.date_trunc("day", "ingested_at").alias("day")).agg(
            first.alias("first"), last.alias("last")
        )

    to_batches(stream.select("feed_seq", "record_key", "addr_text", "ingested_at"), sink, checkpoint, per_batch)
    days = read_batches(spark, sink).groupBy("address_key", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    seen_before = F.lag("last").over(Window.partitionBy("address_key").orderBy("day"))
    return (
        days.withColumn("seen_before", seen_before)
        .where(
            F.col("seen_before").isNull()
            | (F.col("seen_before") + F.expr(f"INTERVAL {bound}") < F.col("first.ingested_at"))
        )
        .select("first.feed_seq", "first.record_key", "address_key", "first.ingested_at")
    )


#: Micro-batches after which the latest addresses are merged into one table.
COMPACT_AFTER = 50


def stream_latest(
    spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str, compact_after: int = COMPACT_AFTER
) -> DataFrame:
    """The latest address of every ``record_key``, upserted micro-batch by micro-batch.

    A micro-batch writes the winning deliveries among its own rows, so it costs what it
    brings and not what the table holds.  Reading merges these with the last compacted
    table; every ``compact_after`` batches a new one is written.  The greatest
    ``(submitted_at, ingested_at, feed_seq)`` wins, so a late delivery with an older
    submission never replaces a newer one, and a replayed batch changes nothing.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        winning_deliveries(batch).write.mode("overwrite").parquet(_part(sink, "batch", batch_id))
        if (batch_id + 1) % compact_after == 0:
            merged = _latest(batch.sparkSession, sink, batch_id)
            merged.write.mode("overwrite").parquet(_part(sink, "table", batch_id))

    run_available(stream.writeStream.foreachBatch(upsert), checkpoint)
    return _latest(spark, sink).select("record_key", "feed_seq", "addr_text", "submitted_at")


def _part(sink: str, kind: str, batch_id: int) -> str:
    return os.path.join(sink, f"{kind}={batch_id:012d}")


def _latest(spark: SparkSession, sink: str, upto: int | None = None) -> DataFrame:
    """The last table compacted before batch ``upto``, merged with all batches after it."""
    parts: dict[str, list[int]] = {"table": [], "batch": []}
    for name in files.child_names(spark, sink):
        kind, _, number = name.partition("=")
        if number and files.exists(spark, os.path.join(sink, name, "_SUCCESS")):
            parts[kind].append(int(number))
    last = max((n for n in parts["table"] if upto is None or n < upto), default=-1)
    paths = [_part(sink, "batch", n) for n in parts["batch"] if n > last and (upto is None or n <= upto)]
    if last >= 0:
        paths.append(_part(sink, "table", last))
    if not paths:
        return winning_deliveries(spark.createDataFrame([], SCHEMAS["address_feed"]))
    return winning_deliveries(spark.read.parquet(*paths))


def normalized_feed(stream: DataFrame) -> DataFrame:
    """The restartable normalising job's rows."""
    return unique_deliveries(stream).select(
        "feed_seq", "record_key", normalize("addr_text").alias("normalized_text"), "ingested_at"
    )


def stop_and_resume(
    spark: SparkSession,
    make_stream,
    sink: str,
    checkpoint: str,
    stop_after_batches: int = 1,
    timeout_s: float = 600.0,
) -> DataFrame:
    """Run the normalising stream, stop it after some batches, then resume it.

    ``make_stream()`` builds the source stream (one file per trigger gives
    several batches).  The second run restarts from the checkpoint and must
    finish the rest without loss or repeats.
    """
    first = (
        normalized_feed(make_stream())
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    deadline = time.time() + timeout_s
    while first.isActive and time.time() < deadline:
        done = [p for p in first.recentProgress if p.get("numInputRows", 0) >= 0]
        if len(done) >= stop_after_batches:
            break
        time.sleep(0.2)
    first.stop()
    to_files(normalized_feed(make_stream()), sink, checkpoint)
    return read_files(spark, sink)
