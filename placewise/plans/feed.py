"""Feed jobs: ingestion, current and historical tables, and feed profiles.

Every function takes a Spark session and a folder of Parquet tables and returns
a DataFrame.  Jobs that keep a table (accepted rows, quarantine, the standing
current table, the history) write it under the session's checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placewise.functions.text import (
    blank_to_null,
    normalize,
    squeeze_whitespace,
    tokenize,
)
from placewise.operators import deliveries as dl
from placewise.operators.sketches import heavy_hitters
from placewise.operators.skew import broadcast_if_small, hot_keys
from placewise.plans import inputs
from placewise.plans.sqltext import (
    CURRENT_FEED,
    DISTINCT_FEED,
    norm_sql,
    squeeze_sql,
    strip_sql,
    tokens_sql,
)
from placewise.plans.workspace import new_folder
from placewise.sources.store import Store
from placewise.sources.tables import read_table

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def _lag_micros() -> F.Column:
    return F.unix_micros("ingested_at") - F.unix_micros("submitted_at")


def _utc_date(ts: str) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast(T.IntegerType())
    )


# --- ingestion -------------------------------------------------------------

FEED_COLUMNS = [
    "feed_seq",
    "record_key",
    "account_id",
    "source",
    "addr_text",
    "country_hint",
    "declared_value",
    "parcel_count",
    "submitted_at",
    "ingested_at",
]


def ingest_address_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every distinct delivery; accepted rows and quarantine are written.

    The feed is read with its declared schema (a mismatch is rejected),
    redeliveries are dropped by ``feed_seq``, and each delivery gets a status:
    ``ok``, ``null_text``, ``no_tokens`` or ``too_long``.  Accepted rows go to
    one table, the rest with their reason to a separate quarantine folder;
    together they hold every distinct delivery.
    """
    validated = dl.validate_deliveries(inputs.feed(spark, data_dir))
    out = new_folder(spark, "ingest")
    accepted_path = os.path.join(out, "accepted")
    quarantine_path = os.path.join(out, "quarantine")
    validated.where(F.col("status") == "ok").write.parquet(accepted_path)
    validated.where(F.col("status") != "ok").withColumnRenamed(
        "status", "reason"
    ).write.parquet(quarantine_path)
    accepted = spark.read.parquet(accepted_path)
    quarantined = spark.read.parquet(quarantine_path).withColumnRenamed("reason", "status")
    return accepted.unionByName(quarantined).select(*FEED_COLUMNS, "status")


INGEST_ADDRESS_FEED_SQL = f"""
SELECT *, CASE
  WHEN addr_text IS NULL THEN 'null_text'
  WHEN len({tokens_sql('addr_text')}) = 0 THEN 'no_tokens'
  WHEN length({norm_sql('addr_text')}) > 1000 THEN 'too_long'
  ELSE 'ok' END AS status
FROM {DISTINCT_FEED}
"""


def upsert_standardized_addresses(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the feed into the standing current-record table of ``folder``.

    The table outlives the application: a later one that names the same folder merges
    its feed into what is stored.  The merge (``operators.deliveries.merge_current``) is
    order-free and idempotent.  Without a folder the table starts anew.
    """
    store = Store(spark, folder or new_folder(spark, "current"))
    current, seen = store.read("current"), store.read("seen")
    standing = None if current is None else (current, seen)
    current, seen = dl.merge_current(standing, inputs.feed(spark, data_dir))
    store.commit({"seen": seen, "current": current})
    return store.read("current").select(
        "record_key",
        "feed_seq",
        "account_id",
        "source",
        "addr_text",
        "submitted_at",
        "ingested_at",
        "version_count",
    )


UPSERT_STANDARDIZED_ADDRESSES_SQL = f"""
SELECT record_key, feed_seq, account_id, source, addr_text, submitted_at, ingested_at,
       version_count
FROM {CURRENT_FEED}
"""


def address_history_versions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Add the feed to the version history stored in ``folder``, with validity intervals.

    A stored version that was open is closed when a newer one arrives.  Without a
    folder the history starts anew.
    """
    store = Store(spark, folder or new_folder(spark, "history"))
    store.commit({"history": dl.append_history(store.read("history"), inputs.feed(spark, data_dir))})
    return store.read("history").select(
        "record_key", "version", "feed_seq", "addr_text", "valid_from", "valid_to", "is_current"
    )


ADDRESS_HISTORY_VERSIONS_SQL = f"""
SELECT record_key,
  CAST(row_number() OVER w AS INTEGER) AS version,
  feed_seq, addr_text,
  submitted_at AS valid_from,
  lead(submitted_at) OVER w AS valid_to,
  lead(feed_seq) OVER w IS NULL AS is_current
FROM {DISTINCT_FEED}
WINDOW w AS (PARTITION BY record_key ORDER BY submitted_at ASC NULLS FIRST, ingested_at, feed_seq)
"""


# --- text ------------------------------------------------------------------


def normalize_address_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's text with outer Unicode white space removed, lower-cased."""
    return inputs.deliveries(spark, data_dir).select(
        "feed_seq", normalize("addr_text").alias("normalized")
    )


NORMALIZE_ADDRESS_TEXT_SQL = f"""
SELECT feed_seq, {norm_sql('addr_text')} AS normalized FROM {DISTINCT_FEED}
"""


def tokenize_address_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered tokens of each delivery, one row per token."""
    return inputs.deliveries(spark, data_dir).select(
        "feed_seq", F.posexplode(tokenize(normalize("addr_text"))).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast(T.IntegerType()))


TOKENIZE_ADDRESS_TEXT_SQL = f"""
SELECT feed_seq, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT feed_seq, {tokens_sql('addr_text')} AS t FROM {DISTINCT_FEED})
"""


# --- feed profiles ---------------------------------------------------------


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: rows, deliveries, redeliveries, unusable, late, undated, keys.

    One pass groups by ``(source, feed_seq)`` to count copies, a second by
    ``source``; both aggregates combine map-side.
    """
    feed = inputs.feed(spark, data_dir)
    per_delivery = feed.groupBy("source", "feed_seq").agg(
        F.count("*").alias("copies"),
        F.first("addr_text").alias("addr_text"),
        F.first("record_key").alias("record_key"),
        F.first("submitted_at").alias("submitted_at"),
        F.first("ingested_at").alias("ingested_at"),
    )
    n = normalize("addr_text")
    return per_delivery.groupBy("source").agg(
        F.sum("copies").cast(T.LongType()).alias("rows"),
        F.count("*").alias("deliveries"),
        (F.sum("copies") - F.count("*")).cast(T.LongType()).alias("redelivered"),
        F.count_if(F.col("addr_text").isNull()).alias("null_text"),
        F.count_if(F.col("addr_text").isNotNull() & (F.size(tokenize(n)) == 0)).alias(
            "no_tokens"
        ),
        F.count_if(F.length(n) > 1000).alias("long_text"),
        F.count_if(_lag_micros() > _DAY_MICROS).alias("late"),
        F.count_if(F.col("submitted_at").isNull()).alias("undated"),
        F.count_distinct("record_key").alias("record_keys"),
    )


FEED_QUALITY_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM address_feed),
r AS (SELECT source, count(*) AS rows FROM address_feed GROUP BY source)
SELECT d.source, any_value(r.rows) AS rows, count(*) AS deliveries,
  any_value(r.rows) - count(*) AS redelivered,
  count(*) FILTER (WHERE addr_text IS NULL) AS null_text,
  count(*) FILTER (WHERE addr_text IS NOT NULL AND len({tokens_sql('addr_text')}) = 0) AS no_tokens,
  count(*) FILTER (WHERE length({norm_sql('addr_text')}) > 1000) AS long_text,
  count(*) FILTER (WHERE ingested_at - submitted_at > INTERVAL 24 HOURS) AS late,
  count(*) FILTER (WHERE submitted_at IS NULL) AS undated,
  count(DISTINCT record_key) AS record_keys
FROM d JOIN r USING (source) GROUP BY d.source
"""


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per UTC submission day, the late ones and the largest lag."""
    d = inputs.deliveries(spark, data_dir).where(F.col("submitted_at").isNotNull())
    return d.groupBy(_utc_date("submitted_at").alias("day")).agg(
        F.count("*").alias("deliveries"),
        F.count_if(_lag_micros() > _DAY_MICROS).alias("late"),
        (F.max(_lag_micros()) / F.lit(float(_HOUR_MICROS))).alias("max_lag_hours"),
    )


LATE_ARRIVALS_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, count(*) AS deliveries,
  count(*) FILTER (WHERE ingested_at - submitted_at > INTERVAL 24 HOURS) AS late,
  max(epoch_us(ingested_at) - epoch_us(submitted_at)) / 3600000000.0 AS max_lag_hours
FROM {DISTINCT_FEED} WHERE submitted_at IS NOT NULL GROUP BY 1
"""


def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries present more than once, with their number of copies."""
    return (
        inputs.feed(spark, data_dir)
        .groupBy("feed_seq")
        .agg(
            F.first("record_key").alias("record_key"),
            F.first("source").alias("source"),
            F.count("*").cast(T.IntegerType()).alias("copies"),
        )
        .where(F.col("copies") >= 2)
    )


REDELIVERED_ROWS_SQL = """
SELECT feed_seq, any_value(record_key) AS record_key, any_value(source) AS source,
  CAST(count(*) AS INTEGER) AS copies
FROM address_feed GROUP BY feed_seq HAVING count(*) >= 2
"""


def country_mix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per source and country hint, only case and outer space folded."""
    return (
        inputs.deliveries(spark, data_dir)
        .groupBy("source", blank_to_null("country_hint").alias("hint"))
        .agg(F.count("*").alias("deliveries"))
    )


COUNTRY_MIX_BY_SOURCE_SQL = f"""
SELECT source, nullif(upper({strip_sql('country_hint')}), '') AS hint, count(*) AS deliveries
FROM {DISTINCT_FEED} GROUP BY ALL
"""


def account_home_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and hinted country: deliveries and whether it is the home country.

    Deliveries are aggregated per ``(account_id, hint)`` before the join, so
    only one row per pair meets the accounts table.
    """
    per_hint = (
        inputs.deliveries(spark, data_dir)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id", blank_to_null("country_hint").alias("hint"))
        .agg(F.count("*").alias("deliveries"))
    )
    accounts = read_table(spark, data_dir, "accounts").select(
        "account_id", blank_to_null("home_country").alias("home")
    )
    return per_hint.join(accounts, "account_id").select(
        "account_id",
        "home",
        "hint",
        "deliveries",
        F.when(F.col("hint").isNotNull() & F.col("home").isNotNull(), F.col("hint") == F.col("home")).alias(
            "same"
        ),
    )


ACCOUNT_HOME_COUNTRY_MIX_SQL = f"""
WITH d AS (SELECT account_id, nullif(upper({strip_sql('country_hint')}), '') AS hint
           FROM {DISTINCT_FEED}),
a AS (SELECT account_id, nullif(upper({strip_sql('home_country')}), '') AS home FROM accounts)
SELECT d.account_id, any_value(a.home) AS home, d.hint, count(*) AS deliveries,
  CASE WHEN d.hint IS NULL OR any_value(a.home) IS NULL THEN NULL
       ELSE d.hint = any_value(a.home) END AS same
FROM d JOIN a ON d.account_id = a.account_id GROUP BY d.account_id, d.hint
"""


def _squeezed_text() -> F.Column:
    return squeeze_whitespace(normalize("addr_text"))


def top_repeated_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 normalised texts held by the most current records."""
    per_text = (
        inputs.current(spark, data_dir)
        .select(_squeezed_text().alias("text"), "record_key", "account_id")
        .where(F.col("text").isNotNull() & (F.col("text") != ""))
        .groupBy("text")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )
    top = per_text.orderBy(F.desc("records"), F.asc("text")).limit(20)
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.desc("records"), F.asc("text")))
        .cast(T.IntegerType())
        .alias("rank"),
        "text",
        "records",
        "accounts",
    )


TOP_REPEATED_ADDRESSES_SQL = f"""
WITH t AS (
  SELECT {squeeze_sql(norm_sql('addr_text'))} AS text, count(*) AS records,
         count(DISTINCT account_id) AS accounts
  FROM {CURRENT_FEED} WHERE addr_text IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY records DESC, text) AS INTEGER) AS rank, text, records, accounts
FROM t WHERE text <> '' ORDER BY records DESC, text LIMIT 20
"""


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences and the number of current records holding each token."""
    toks = inputs.current(spark, data_dir).select(
        "record_key", F.explode(tokenize(normalize("addr_text"))).alias("token")
    )
    per_record = toks.groupBy("token", "record_key").agg(F.count("*").alias("n"))
    return per_record.groupBy("token").agg(
        F.sum("n").cast(T.LongType()).alias("occurrences"),
        F.count("*").alias("records"),
    )


TOKEN_FREQUENCIES_SQL = f"""
SELECT token, count(*) AS occurrences, count(DISTINCT record_key) AS records
FROM (SELECT record_key, unnest({tokens_sql('addr_text')}) AS token FROM {CURRENT_FEED})
GROUP BY token
"""


# --- samples and sketches --------------------------------------------------

REVIEW_SAMPLE_SIZE = 50
REVIEW_SEED = 20260101


def review_sample_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded uniform sample of ``min(50, n)`` current records per source.

    Each record gets a hash-derived uniform number; the sample is the 50
    smallest per source.  To avoid sorting whole sources in one task, only
    rows under a per-source threshold (expected ~32x the sample) are ranked;
    a source whose candidates fall short is ranked in full, so the result is
    exact either way.
    """
    cur = inputs.current(spark, data_dir).select("source", "record_key", "addr_text")
    u = (
        F.pmod(F.xxhash64(F.lit(REVIEW_SEED), "record_key"), F.lit(1 << 53)).cast("double")
        / float(1 << 53)
    )
    scored = cur.withColumn("u", u)
    sizes = scored.groupBy("source").agg(F.count("*").alias("n"))
    thresholds = sizes.select(
        "source",
        "n",
        F.least(F.lit(1.0), F.lit(32.0 * REVIEW_SAMPLE_SIZE) / F.col("n")).alias("t"),
    )
    # One row per source: broadcast after a bounded count, so a source
    # holding a large share of the feed is never gathered by a shuffle join.
    thresholds = broadcast_if_small(thresholds)
    candidates = scored.join(thresholds, "source").where(F.col("u") < F.col("t"))
    got = candidates.groupBy("source").agg(F.count("*").alias("c"))
    short = (
        thresholds.join(got, "source", "left")
        .where(F.coalesce("c", F.lit(0)) < F.least("n", F.lit(REVIEW_SAMPLE_SIZE)))
        .select("source")
    )
    # ``short`` holds at most one row per source and is almost always empty.
    short = broadcast_if_small(short)
    full = scored.join(short, "source", "left_semi")
    ranked_from = candidates.select("source", "record_key", "addr_text", "u").join(
        short, "source", "left_anti"
    ).unionByName(full.select("source", "record_key", "addr_text", "u"))
    w = Window.partitionBy("source").orderBy("u", "record_key")
    return (
        ranked_from.withColumn("r", F.row_number().over(w))
        .where(F.col("r") <= REVIEW_SAMPLE_SIZE)
        .select("source", "record_key", "addr_text")
    )


def _estimated_texts(texts: DataFrame, frequent: list) -> DataFrame:
    """Rows of ``(account_id, text)`` and an estimate of their distinct texts, per account.

    An estimate takes some kilobytes of memory.  So that no task holds one for nearly
    every account, each account is gathered in one task first.  Only the few ``frequent``
    ones and the rows without an account, too many for one task, are summarised where they are.
    """
    counts = F.count("*").alias("deliveries"), F.approx_count_distinct("text", rsd=0.02).alias("approx_texts")
    spread = F.col("account_id").isNull() | F.col("account_id").isin([a for a in frequent if a is not None])
    gathered = texts.where(~spread).repartition("account_id").groupBy("account_id").agg(*counts)
    return gathered.unionByName(texts.where(spread).groupBy("account_id").agg(*counts))


def approx_distinct_addresses_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: exact deliveries, HyperLogLog++ estimate of distinct texts.

    Relative standard deviation 2% keeps the estimate within 5% at 95%.
    """
    d = inputs.deliveries(spark, data_dir).select(
        "account_id", _squeezed_text().alias("text")
    ).where(F.col("text").isNotNull() & (F.col("text") != ""))
    return _estimated_texts(d, hot_keys(inputs.feed(spark, data_dir).select("account_id"), "account_id"))


TOP_TOKEN_COUNTERS = 4096


def approx_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent tokens by Misra-Gries estimate (error <= N/4097)."""
    toks = inputs.deliveries(spark, data_dir).select(
        F.explode(tokenize(normalize("addr_text"))).alias("token")
    )
    est = heavy_hitters(toks, "token", TOP_TOKEN_COUNTERS)
    top = est.orderBy(F.desc("estimate"), F.asc("item")).limit(100)
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.desc("estimate"), F.asc("item")))
        .cast(T.IntegerType())
        .alias("rank"),
        F.col("item").alias("token"),
        F.col("estimate").cast(T.LongType()).alias("approx_count"),
    )


def approx_value_quantiles_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of declared value per source, rank error at most 0.01%."""
    d = inputs.deliveries(spark, data_dir).where(F.col("declared_value").isNotNull())
    q = F.percentile_approx("declared_value", [0.25, 0.5, 0.75], 10000)
    return d.groupBy("source").agg(F.count("*").alias("n"), q.alias("q")).select(
        "source",
        "n",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )
