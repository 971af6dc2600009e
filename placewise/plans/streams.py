"""Streaming jobs over a folder's feed table, run until caught up.

Each function streams the feed table of ``data_dir`` (one file or a folder of part
files, read with its declared schema), writes to a fresh sink with its own checkpoint under the session's
checkpoint folder, and returns the sink's final contents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from placewise.plans import inputs
from placewise.plans.linkage import _expanded_sites
from placewise.plans.sqltext import CURRENT_FEED, DISTINCT_FEED
from placewise.plans.tagging import model_tables
from placewise.plans.workspace import new_folder
from placewise.streaming import feed_stream as fs

# A stream reads folders; with the star the pattern fits a single file as well.
FEED_FILES = "address_feed.parquet*"
LATE_DELAY = "2 hours"
FIRST_SEEN_BOUND = "7 days"


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_folder(spark, os.path.join("streams", name))
    return os.path.join(base, "sink"), os.path.join(base, "checkpoint")


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.read_feed_stream(spark, os.path.join(data_dir, FEED_FILES))


def stream_expand_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand deliveries as they stream in, each once, dictionary as side input."""
    sink, ckpt = _paths(spark, "expand")
    return fs.stream_expand(
        spark, feed_stream(spark, data_dir), inputs.dictionary(spark, data_dir), sink, ckpt
    )


def stream_parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag deliveries into component maps as they stream in."""
    sink, ckpt = _paths(spark, "parse")
    return fs.stream_parse(
        spark, feed_stream(spark, data_dir), model_tables(spark, data_dir), sink, ckpt
    )


def stream_link_partner_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming deliveries against the static partner sites."""
    sink, ckpt = _paths(spark, "link")
    return fs.stream_link(
        spark,
        feed_stream(spark, data_dir),
        _expanded_sites(spark, data_dir),
        inputs.dictionary(spark, data_dir),
        sink,
        ckpt,
    )


def stream_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and declared value per submission hour and source."""
    sink, ckpt = _paths(spark, "hourly")
    return fs.stream_hourly_counts(spark, feed_stream(spark, data_dir), sink, ckpt)


# The same counts over the table at rest: once the stream has caught up with
# nothing dropped, its windows equal a plain hourly aggregate.
STREAM_COUNTS_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', submitted_at) AS window_start, source,
       count(*) AS deliveries, sum(declared_value) AS value
FROM {DISTINCT_FEED}
WHERE submitted_at IS NOT NULL
GROUP BY ALL
"""


def stream_late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts with a two-hour watermark on submission time."""
    sink, ckpt = _paths(spark, "hourly-watermarked")
    return fs.stream_hourly_counts_with_watermark(
        spark, feed_stream(spark, data_dir), LATE_DELAY, sink, ckpt
    )


def stream_dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose address was not seen in the seven days before their ingestion."""
    sink, ckpt = _paths(spark, "first-seen")
    return fs.stream_first_seen(
        spark,
        feed_stream(spark, data_dir),
        inputs.dictionary(spark, data_dir),
        FIRST_SEEN_BOUND,
        sink,
        ckpt,
    )


def stream_latest_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest address per record key, upserted micro-batch by micro-batch."""
    sink, ckpt = _paths(spark, "latest")
    return fs.stream_latest(spark, feed_stream(spark, data_dir), sink, ckpt)


# After the whole feed has streamed, the upserted sink is the current record
# of every key, whatever the batch split.
STREAM_LATEST_ADDRESS_SQL = f"""
SELECT record_key, feed_seq, addr_text, submitted_at FROM {CURRENT_FEED}
"""
