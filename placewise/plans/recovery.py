"""Filling gaps in the feed: lost addresses and missing countries."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.functions.text import address_tokens
from placewise.operators.deliveries import CURRENT_COLUMNS, current_records, delivery_status, validate_deliveries
from placewise.operators.skew import salted_join
from placewise.operators.tagger import token_shape
from placewise.plans import inputs
from placewise.plans.feed import FEED_COLUMNS
from placewise.plans.workspace import checkpoint_dir, new_folder
from placewise.sources.store import Store
from placewise.sources.tables import read_table


# --- addresses inside overlong texts -------------------------------------------


def _with_digit(token: Column) -> Column:
    return token.rlike(r"\p{Nd}")


def recover_quarantined_addresses(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The address that notes surround in each overlong delivery, where others state it cleanly.

    Known addresses are the whole token lists of accepted deliveries with a number and a
    word.  They are looked up by their first two tokens, so only runs of an overlong text
    that start like a known address of some length are compared with it.  The longest run
    wins, then the earliest.  ``recovered``, stored in ``folder``, holds these deliveries
    with the address as their text, in the columns of the feed.

    Copies of accepted deliveries change neither the known addresses nor who confirms them,
    so copies are only dropped among overlong ones.  Addresses are compared by hashes of
    their start and their whole text.
    """
    checkpoint_dir(spark)
    feed, status, tokens = inputs.feed(spark, data_dir), delivery_status("addr_text"), address_tokens("addr_text")
    known = (
        feed.where(status == "ok").select("record_key", tokens.alias("tokens"))
        .where(F.exists("tokens", _with_digit) & F.exists("tokens", lambda t: ~_with_digit(t)))
        .groupBy(
            F.xxhash64(F.array_join(F.slice("tokens", 1, 2), " ")).alias("start"), F.size("tokens").alias("size"),
            F.xxhash64(F.array_join("tokens", " ")).alias("address"),
        )
        .agg(F.count_distinct("record_key").alias("confirmed_by"))
        .checkpoint()
    )
    starts = known.select("start", "size").distinct()
    long = validate_deliveries(feed.where(status == "too_long")).drop("status").withColumn("tokens", tokens).checkpoint()
    places = long.select("feed_seq", F.posexplode("tokens").alias("first_pos", "token"), "tokens").select(
        "feed_seq", "first_pos", F.xxhash64(F.concat_ws(" ", "token", F.get("tokens", F.col("first_pos") + 1))).alias("start")
    )
    spans = salted_join(places, starts, "start", spread_by=["feed_seq", "first_pos"])
    run = F.array_join(F.slice("tokens", F.col("first_pos") + 1, F.col("size")), " ")
    runs = (
        long.select("feed_seq", "tokens").join(spans, "feed_seq")
        .where(F.col("first_pos") + F.col("size") <= F.size("tokens"))
        .select("feed_seq", "first_pos", "start", "size", F.xxhash64(run).alias("address"))
    )
    best = runs.join(known, ["start", "size", "address"]).groupBy("feed_seq").agg(
        F.max(F.struct("size", (-F.col("first_pos")).alias("place"), "confirmed_by")).alias("best")
    ).select("feed_seq", "best.size", (-F.col("best.place")).alias("first_pos"), "best.confirmed_by")
    found = long.join(best, "feed_seq", "left").withColumn("address", run).checkpoint()
    recovered = found.where("address is not null").withColumn("addr_text", F.col("address")).select(*FEED_COLUMNS)
    Store(spark, folder or new_folder(spark, "recovered-addresses")).commit({"recovered": recovered})
    return found.select(
        "feed_seq", "record_key", "address", "first_pos", F.coalesce("confirmed_by", F.lit(0)).alias("confirmed_by")
    )


# --- missing countries -----------------------------------------------------------

COUNTRIES = ("US", "GB", "DE", "FR")
#: What sources write for each country, reduced to its letters.
COUNTRY_NAMES = {
    "us": "US", "usa": "US", "unitedstates": "US",
    "gb": "GB", "uk": "GB", "unitedkingdom": "GB",
    "de": "DE", "deutschland": "DE", "germany": "DE",
    "fr": "FR", "france": "FR",
}
#: Sites that the country model is fitted on, about; features are hashed into a fixed number.
FITTED_SITES = 200_000
FEATURES = 1 << 16


def stated_country(hint: Column) -> Column:
    """The country that a hint names, whatever its case, spaces and punctuation; else NULL."""
    letters = F.regexp_replace(F.lower(hint), r"[^\p{L}]", "")
    names = F.create_map(*[F.lit(x) for pair in COUNTRY_NAMES.items() for x in pair])
    return F.try_element_at(names, letters)


def _country_features(tokens: Column) -> Column:
    """Words, their shapes, neighbouring shapes, and how the address begins and ends."""
    shapes = F.transform(tokens, token_shape)
    following = F.slice(shapes, 2, F.size(shapes))
    return F.concat(
        F.transform(tokens, lambda t: F.concat(F.lit("w="), t)),
        F.transform(shapes, lambda s: F.concat(F.lit("s="), s)),
        F.transform(F.arrays_zip(shapes.alias("a"), following.alias("b")), lambda x: F.concat_ws(" ", F.lit("n="), x["a"], x["b"])),
        F.array(
            F.concat(F.lit("first="), F.element_at(shapes, 1)), F.concat(F.lit("last="), F.element_at(shapes, -1)),
        ),
    )


def fill_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country of every current record: as stated, or else inferred from its text.

    The partner's sites, which state their country, teach a logistic regression over the
    words of an address and their shapes.  Hints of the feed are never learned from.
    """
    sites = (
        read_table(spark, data_dir, "partner_sites").where(F.col("country_code").isin(*COUNTRIES))
        .select("site_id", address_tokens("addr_text").alias("tokens"), "country_code").where(F.size("tokens") > 0)
    )
    part = FITTED_SITES / max(1, sites.count())
    if part < 1:
        sites = sites.where(F.pmod(F.xxhash64("site_id"), F.lit(1 << 30)) < int(part * (1 << 30)))
    hasher = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    label = F.array_position(F.array(*[F.lit(c) for c in COUNTRIES]), F.col("country_code")) - 1
    checkpoint_dir(spark)
    frame = hasher.transform(
        sites.select(_country_features(F.col("tokens")).alias("words"), label.cast("double").alias("label"))
    ).select("features", "label").checkpoint()

    current = current_records(inputs.feed(spark, data_dir), (*CURRENT_COLUMNS, "country_hint"))
    tokens = F.coalesce(address_tokens("addr_text"), F.array().cast("array<string>"))
    rows = current.select("record_key", stated_country(F.col("country_hint")).alias("stated"), tokens.alias("tokens"))
    if frame.isEmpty():
        inferred = rows.withColumn("inferred", F.lit(None).cast("string"))
    else:
        model = LogisticRegression(family="multinomial", maxIter=50, regParam=1e-4, standardization=False).fit(frame)
        words = F.when(F.size("tokens") > 0, _country_features(F.col("tokens"))).otherwise(F.array().cast("array<string>"))
        guessed = model.transform(hasher.transform(rows.withColumn("words", words)))
        names = F.array(*[F.lit(c) for c in COUNTRIES])
        inferred = guessed.withColumn(
            "inferred", F.when(F.size("tokens") > 0, F.get(names, F.col("prediction").cast("int")))
        )
    return inferred.select("record_key", "stated", "inferred", F.coalesce("stated", "inferred").alias("country"))
