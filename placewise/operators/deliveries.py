"""Feed deliveries: redelivery removal, validation, current record and history.

A delivery is identified by ``feed_seq``; a redelivered row repeats every value,
so any one copy stands for the delivery.  A ``record_key`` may be delivered in
several versions; the current version is the one with the greatest
``submitted_at`` (undated lowest), then ``ingested_at``, then ``feed_seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placewise.functions.text import normalize, tokenize
from placewise.operators.skew import DEFAULT_MIN_ROWS, DEFAULT_SHARE, hot_keys
from placewise.plans.workspace import checkpoint_dir

MAX_TEXT_CHARS = 1000

CURRENT_COLUMNS = (
    "feed_seq",
    "account_id",
    "source",
    "addr_text",
    "submitted_at",
    "ingested_at",
)


def distinct_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``feed_seq`` (map-side combined aggregation on the key)."""
    return feed.dropDuplicates(["feed_seq"])


def delivery_status(text: Column | str = "addr_text") -> Column:
    """Validation outcome of one delivery's text.

    ``null_text``, ``no_tokens`` (empty, blank or punctuation only),
    ``too_long`` (normalised text over 1000 characters) or ``ok``.
    """
    t = F.col(text) if isinstance(text, str) else text
    n = normalize(t)
    return (
        F.when(t.isNull(), "null_text")
        .when(F.size(tokenize(n)) == 0, "no_tokens")
        .when(F.length(n) > MAX_TEXT_CHARS, "too_long")
        .otherwise("ok")
    )


def validate_deliveries(feed: DataFrame) -> DataFrame:
    """Distinct deliveries with a ``status`` column; nothing is dropped."""
    return distinct_deliveries(feed).withColumn("status", delivery_status("addr_text"))


def _rank_key() -> Column:
    # Undated deliveries rank below every dated one; the boolean leads so the
    # ordering never depends on how NULL sorts inside a struct.
    return F.struct(
        F.col("submitted_at").isNotNull().alias("dated"),
        F.col("submitted_at"),
        F.col("ingested_at"),
        F.col("feed_seq"),
    )


def _winner_struct(columns: tuple[str, ...]) -> Column:
    return F.struct(_rank_key().alias("rank"), *[F.col(c) for c in columns])


def _standing_winner(current: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The ranking struct rebuilt from a standing current table's columns."""
    return current.select("record_key", _winner_struct(columns).alias("w"))


def merge_current(
    standing: tuple[DataFrame, DataFrame] | None,
    batch: DataFrame,
    columns: tuple[str, ...] = CURRENT_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of deliveries into a standing current-record table.

    The standing state is two tables: ``current``, one row per
    ``record_key`` with the winning delivery's columns and ``version_count``,
    and ``seen``, the distinct ``(record_key, feed_seq)`` merged so far.
    Merging is a set union of ``seen``, a ``max`` of the ranking struct per key
    and a count per key, so it is commutative, associative and idempotent:
    any split of the feed into batches, in any order, and re-merging a batch,
    give the same tables.  Every step is a combinable aggregate (partial
    aggregation map-side), and nothing per key is gathered into one value, so
    a key holding a large share of the feed never lands whole in one task.
    Returns ``(current, seen)``.
    """
    seen = batch.select("record_key", "feed_seq")
    winners = batch.select("record_key", _winner_struct(columns).alias("w"))
    if standing is not None:
        old_current, old_seen = standing
        seen = seen.unionByName(old_seen.select("record_key", "feed_seq"))
        winners = winners.unionByName(_standing_winner(old_current, columns))
    seen_out = seen.distinct()
    counts = seen_out.groupBy("record_key").agg(F.count("*").alias("version_count"))
    best = winners.groupBy("record_key").agg(F.max("w").alias("w"))
    current = best.join(counts, "record_key").select(
        "record_key",
        *[F.col("w")[c].alias(c) for c in columns],
        F.col("version_count").cast(T.LongType()).alias("version_count"),
    )
    return current, seen_out


def current_records(
    feed: DataFrame, columns: tuple[str, ...] = CURRENT_COLUMNS
) -> DataFrame:
    """One row per ``record_key``: its winning delivery plus ``version_count``.

    Both are combinable aggregates: ``max`` of the ranking struct (copies of a
    delivery are equal, so they cannot change it) and a distinct count of
    ``feed_seq``, which Spark first reduces per ``(record_key, feed_seq)`` and
    then per key, each with map-side partial aggregation.  A key or a group
    of copies holding a large share of the feed is therefore reduced on the
    map side and never gathered in one task.
    """
    agg = feed.groupBy("record_key").agg(
        F.max(_winner_struct(columns)).alias("w"),
        F.count_distinct("feed_seq").alias("version_count"),
    )
    return agg.select(
        "record_key",
        *[F.col("w")[c].alias(c) for c in columns],
        F.col("version_count").cast(T.LongType()).alias("version_count"),
    )


def winning_deliveries(
    deliveries: DataFrame, columns: tuple[str, ...] = ("feed_seq", "addr_text", "submitted_at", "ingested_at")
) -> DataFrame:
    """The winning delivery of every ``record_key``, without the number of versions.

    Winners of parts of a feed may be put together and reduced again: the outcome is
    that of the whole feed.  ``columns`` must hold ``feed_seq`` and both times.
    """
    best = deliveries.groupBy("record_key").agg(F.max(_winner_struct(columns)).alias("w"))
    return best.select("record_key", *[F.col("w")[c].alias(c) for c in columns])


_HISTORY_COLUMNS = ("record_key", "feed_seq", "addr_text", "submitted_at", "ingested_at")


def _version_order() -> list[Column]:
    return [
        F.col("submitted_at").asc_nulls_first(),
        F.col("ingested_at").asc(),
        F.col("feed_seq").asc(),
    ]


def _history_rows(rows: DataFrame, version: Column, next_sub: Column, last: Column) -> DataFrame:
    return rows.select(
        "record_key",
        version.alias("version"),
        "feed_seq",
        "addr_text",
        F.col("submitted_at").alias("valid_from"),
        next_sub.alias("valid_to"),
        last.alias("is_current"),
        "ingested_at",
    )


def _windowed_versions(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("record_key").orderBy(*_version_order())
    return _history_rows(
        rows,
        F.row_number().over(w),
        F.lead("submitted_at").over(w),
        F.lead("feed_seq").over(w).isNull(),
    )


def _range_split_versions(rows: DataFrame, partitions: int) -> DataFrame:
    """Versions of keys too large for one task.

    Rows are range-partitioned on ``(record_key, order)``, so one key's
    versions may span several consecutive partitions, each bounded in size.
    Versions are numbered inside each (partition, key) piece; a table of
    piece sizes and first rows supplies each piece's offset and the row that
    follows its last one.  Pieces are consecutive ranges of one sort order, so
    only a key crossing a partition boundary has more than one: the table has
    at most ``keys + partitions`` rows and is broadcast.

    Spark samples the range boundaries each time it plans them, so the split rows
    are checkpointed before both uses read them.
    """
    checkpoint_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(
        partitions, F.col("record_key"), *_version_order()
    ).withColumn("_p", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_p", "record_key").orderBy(*_version_order())
    local = ranged.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.lead("submitted_at").over(w).alias("_next_sub"),
        F.lead("feed_seq").over(w).alias("_next_seq"),
    )
    pieces = ranged.groupBy("record_key", "_p").agg(
        F.count("*").alias("_n"),
        F.min(
            F.struct(
                F.col("submitted_at").isNotNull().alias("dated"),
                "submitted_at",
                "ingested_at",
                "feed_seq",
            )
        ).alias("_first"),
    )
    by_key = Window.partitionBy("record_key").orderBy("_p")
    offsets = pieces.select(
        "record_key",
        "_p",
        F.coalesce(F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.lead("_first").over(by_key).alias("_following"),
    )
    joined = local.join(F.broadcast(offsets), ["record_key", "_p"])
    piece_end = F.col("_next_seq").isNull()
    return _history_rows(
        joined,
        (F.col("_offset") + F.col("_rn")).cast(T.IntegerType()),
        F.when(piece_end, F.col("_following.submitted_at")).otherwise(F.col("_next_sub")),
        piece_end & F.col("_following").isNull(),
    )


def history_versions(
    deliveries: DataFrame,
    share: float = DEFAULT_SHARE,
    min_rows: int = DEFAULT_MIN_ROWS,
    partitions: int | None = None,
) -> DataFrame:
    """Type-2 history: every delivery of a key with its validity interval.

    ``deliveries`` must already hold one row per ``feed_seq``.  Versions are
    ordered by ``submitted_at`` (undated first), ``ingested_at``, ``feed_seq``;
    a version is valid until the next version's ``submitted_at``.  The stored
    table keeps ``ingested_at`` so later batches can be ordered against it.

    Ordinary keys are numbered by a window per key.  Keys holding more than
    ``share`` of the rows (and at least ``min_rows``; at most ``1 / share``
    such keys) are numbered by range partitioning instead, so no single task
    sorts a hot key's whole history; ``partitions`` defaults to the session's
    shuffle partition count.
    """
    rows = deliveries.select(*_HISTORY_COLUMNS)
    hot = hot_keys(rows, "record_key", share, min_rows)
    if not hot:
        return _windowed_versions(rows)
    if partitions is None:
        partitions = int(deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col("record_key").isin(*hot)
    return _windowed_versions(rows.where(~is_hot)).unionByName(
        _range_split_versions(rows.where(is_hot), partitions)
    )


def append_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add a batch of deliveries to a history table, closing open versions.

    Only keys present in the batch are renumbered; other keys' rows pass
    through untouched.  A delivery already in the history is not added twice,
    so re-appending a batch changes nothing.
    """
    new = distinct_deliveries(batch).select(
        "record_key", "feed_seq", "addr_text", "submitted_at", "ingested_at"
    )
    if history is None:
        return history_versions(new)
    touched = new.select("record_key").distinct()
    untouched = history.join(touched, "record_key", "left_anti")
    old = history.join(touched, "record_key", "left_semi").select(
        "record_key",
        "feed_seq",
        "addr_text",
        F.col("valid_from").alias("submitted_at"),
        "ingested_at",
    )
    rows = old.unionByName(new).dropDuplicates(["feed_seq"])
    return untouched.unionByName(history_versions(rows))
