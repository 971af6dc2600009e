"""Checks of the partner's site list against its own declared columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.functions.postcodes import postcode_status
from placewise.functions.text import address_tokens
from placewise.operators.decode import component_map, tag
from placewise.operators.pair_model import match_probabilities
from placewise.operators.skew import salted_join
from placewise.plans.sqltext import tokens_sql
from placewise.plans.tagging import model_tables
from placewise.plans.workspace import checkpoint_dir, new_folder
from placewise.sources.store import Store
from placewise.sources.tables import read_table


def partner_postcode_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's declared postcode: absent, no text to look in, found, or missing.

    A narrow projection of ``partner_sites`` (the scan reads three columns) and
    one native expression per row; no shuffle.
    """
    sites = read_table(spark, data_dir, "partner_sites")
    return sites.select(
        "site_id",
        "partner_code",
        postcode_status("postcode", "addr_text").alias("status"),
    )


def _joined_tokens(c: Column, sep: str) -> Column:
    """Normalised tokens joined by ``sep``; NULL when there are none."""
    j = F.array_join(address_tokens(c), sep)
    return F.when(j != "", j)


def _agreement(declared: Column, tagged: Column) -> Column:
    """``agrees``/``disagrees`` when both sides exist, else which one is absent."""
    return (
        F.when(declared.isNull(), F.lit("not_declared"))
        .when(tagged.isNull(), F.lit("not_tagged"))
        .when(declared == tagged, F.lit("agrees"))
        .otherwise(F.lit("disagrees"))
    )


def partner_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose tagged postcode or city contradicts the declared column.

    Each site's address is tagged once (the model is broadcast; no shuffle)
    and compared with what the partner keyed: postcodes by their concatenated
    tokens, so spacing and case never matter, cities by their tokens joined
    with single spaces.  Only sites where at least one comparison disagrees
    are kept, with both sides shown for review.
    """
    sites = read_table(spark, data_dir, "partner_sites").select(
        "site_id", "partner_code", "addr_text", "postcode", "city"
    )
    comps = component_map(F.col("pairs"))
    tagged = tag(sites, "addr_text", model_tables(spark, data_dir)).select(
        "site_id",
        "partner_code",
        _joined_tokens(F.col("postcode"), "").alias("declared_postcode"),
        _joined_tokens(F.try_element_at(comps, F.lit("postcode")), "").alias("tagged_postcode"),
        _joined_tokens(F.col("city"), " ").alias("declared_city"),
        _joined_tokens(F.try_element_at(comps, F.lit("city")), " ").alias("tagged_city"),
    )
    checked = tagged.select(
        "*",
        _agreement(F.col("declared_postcode"), F.col("tagged_postcode")).alias("postcode_check"),
        _agreement(F.col("declared_city"), F.col("tagged_city")).alias("city_check"),
    )
    return checked.where(
        (F.col("postcode_check") == "disagrees") | (F.col("city_check") == "disagrees")
    )


# Independent statement of the rule: text tokens are unnested with running
# character offsets, and the postcode is found when some token starts at
# offset a, some token ends at a + len(postcode), and the concatenated text
# between them equals the concatenated postcode.
PARTNER_POSTCODE_CONSISTENCY_SQL = f"""
WITH s AS (
  SELECT site_id, partner_code,
         {tokens_sql('postcode')} AS pt, {tokens_sql('addr_text')} AS tt
  FROM partner_sites),
k AS (
  SELECT site_id, partner_code, pt, tt,
         array_to_string(pt, '') AS p, length(array_to_string(pt, '')) AS n,
         array_to_string(tt, '') AS c
  FROM s),
toks AS (
  SELECT site_id, i, CAST(sum(length(tok)) OVER (PARTITION BY site_id ORDER BY i) AS BIGINT) AS end_off
  FROM (SELECT site_id, unnest(tt) AS tok, generate_subscripts(tt, 1) AS i
        FROM k WHERE coalesce(len(tt), 0) > 0)),
starts AS (
  SELECT site_id, coalesce(lag(end_off) OVER (PARTITION BY site_id ORDER BY i), 0) AS start_off
  FROM toks),
hits AS (
  SELECT DISTINCT st.site_id
  FROM starts st
  JOIN k ON k.site_id = st.site_id
  JOIN toks e ON e.site_id = st.site_id AND e.end_off = st.start_off + k.n
  WHERE coalesce(len(k.pt), 0) > 0 AND substring(k.c, st.start_off + 1, k.n) = k.p)
SELECT k.site_id, k.partner_code,
  CASE WHEN coalesce(len(k.pt), 0) = 0 THEN 'no_postcode'
       WHEN coalesce(len(k.tt), 0) = 0 THEN 'no_text'
       WHEN h.site_id IS NOT NULL THEN 'found'
       ELSE 'missing' END AS status
FROM k LEFT JOIN hits h ON h.site_id = k.site_id
"""


# --- sites listed more than once ---------------------------------------------

SITE_FIELDS = ("postcode", "city", "country_code", "numbers", "words")


def _site_fields(sites: DataFrame) -> DataFrame:
    """``(site_id, postcode, city, country_code, numbers, words)``; NULL where a field has no token."""
    tokens = F.array_sort(F.array_distinct(address_tokens("addr_text")))
    numbers = F.filter(tokens, lambda t: t.rlike(r"\p{Nd}"))
    return sites.select(
        "site_id", _joined_tokens(F.col("postcode"), "").alias("postcode"),
        *[_joined_tokens(F.col(c), " ").alias(c) for c in ("city", "country_code")],
        F.when(F.size(numbers) > 0, F.array_join(numbers, " ")).alias("numbers"),
        F.filter(tokens, lambda t: ~t.rlike(r"\p{Nd}")).alias("words"),
    ).withColumn("words", F.when(F.size("words") > 0, F.col("words")))


def site_pairs(sites: DataFrame) -> DataFrame:
    """``(site_a, site_b)`` and whether each field agrees, for sites with equal postcode or numbers.

    Hot postcodes are salted.  Pairs that meet in both ways are formed by the postcode only.
    """
    fields = _site_fields(sites).checkpoint()
    a, b = (fields.select(*[F.col(c).alias(f"{c}_{side}") for c in fields.columns]) for side in "ab")

    def meeting(field: str) -> DataFrame:
        left = a.where(F.col(f"{field}_a").isNotNull()).withColumn("key", F.col(f"{field}_a"))
        right = b.where(F.col(f"{field}_b").isNotNull()).withColumn("key", F.col(f"{field}_b"))
        return salted_join(left, right, "key", spread_by=["site_id_a"]).where("site_id_a < site_id_b").drop("key")

    by_postcode = meeting("postcode")
    by_numbers = meeting("numbers").where(~F.coalesce(F.col("postcode_a") == F.col("postcode_b"), F.lit(False)))
    shared = F.size(F.array_intersect("words_a", "words_b"))
    same = {f: F.col(f"{f}_a") == F.col(f"{f}_b") for f in SITE_FIELDS}
    same["words"] = F.when(
        F.col("words_a").isNotNull() & F.col("words_b").isNotNull(),
        2 * shared >= F.size(F.array_union("words_a", "words_b")),
    )
    return by_postcode.unionByName(by_numbers).select(
        F.col("site_id_a").alias("site_a"), F.col("site_id_b").alias("site_b"), *[c.alias(f) for f, c in same.items()]
    )


def score_duplicate_partner_sites(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Pairs of partner sites that may be one site listed twice, with the probability that they are.

    The probability is learned from the pairs themselves, without labels.  ``estimates``,
    stored in ``folder``, tell how often each field agrees among matches and others.
    """
    checkpoint_dir(spark)
    pairs = site_pairs(read_table(spark, data_dir, "partner_sites")).checkpoint()
    scored, estimates = match_probabilities(pairs, SITE_FIELDS)
    Store(spark, folder or new_folder(spark, "duplicate-sites")).commit({"estimates": estimates})
    return scored.select("site_a", "site_b", "probability")
