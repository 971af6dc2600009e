"""Shared inputs of the feed jobs, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placewise.operators.deliveries import CURRENT_COLUMNS, current_records, distinct_deliveries
from placewise.operators.dictionary import clean_dictionary
from placewise.operators.expand import expand
from placewise.sources.tables import read_table


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "address_feed")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct ``feed_seq``."""
    return distinct_deliveries(feed(spark, data_dir))


def current(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = CURRENT_COLUMNS) -> DataFrame:
    """The current record of every ``record_key``; only ``columns`` of it are shuffled."""
    return current_records(feed(spark, data_dir), columns)


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_dictionary(read_table(spark, data_dir, "abbreviations"))


def expanded_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records with their expansions."""
    return expand(current(spark, data_dir), "addr_text", dictionary(spark, data_dir), "record_key")


def expanded_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct deliveries with their expansions."""
    return expand(
        deliveries(spark, data_dir), "addr_text", dictionary(spark, data_dir), "feed_seq"
    )
