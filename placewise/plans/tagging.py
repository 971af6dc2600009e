"""Tagger jobs: corpus checks, training, evaluation and component analytics."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placewise.functions.labels import LABELS, address_labels
from placewise.functions.text import address_tokens
from placewise.operators import tagger as tg
from placewise.operators.deliveries import CURRENT_COLUMNS, current_records
from placewise.operators.decode import (
    component_map,
    long_components,
    tag,
    wide_components,
)
from placewise.operators.memm import MemmModel, context_rows, train_memm
from placewise.plans import inputs
from placewise.plans.sqltext import tokens_sql
from placewise.plans.workspace import checkpoint_dir, new_folder
from placewise.sources import files
from placewise.sources.store import Store
from placewise.sources.tables import read_table, table_path

_model_cache: dict[str, dict | MemmModel] = {}


def _labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "labelled_tokens"),
        read_table(spark, data_dir, "labelled_docs"),
    )


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    h = hashlib.sha256()
    for name in ("labelled_tokens", "labelled_docs"):
        h.update(files.signature(spark, table_path(data_dir, name)).encode())
    return h.hexdigest()[:16]


def _trained(
    spark: SparkSession, data_dir: str, kind: str, complete: Callable[[str], bool], train: Callable[[str], object]
) -> str:
    """The folder of a finished model for a labelled corpus, trained on first use.

    Models are keyed by the corpus files' identity, so every tagging job over
    the same corpus loads the same model instead of training again.
    """
    base = checkpoint_dir(spark)
    base = base[len("file:") :] if base.startswith("file:") else base
    models = os.path.join(base, "placewise", "models", f"{kind}-{_fingerprint(spark, data_dir)}")
    for name in sorted(files.child_names(spark, models)):
        if complete(os.path.join(models, name)):
            return os.path.join(models, name)
    # A new folder each time: an interrupted training never stands in the way of the next.
    path = os.path.join(models, uuid.uuid4().hex)
    train(path)
    return path


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """The first tagger's model folder for a labelled corpus."""
    return _trained(
        spark, data_dir, "hmm",
        lambda path: tg.model_exists(spark, path),
        lambda path: tg.train_hmm(_train_rows(spark, data_dir), path),
    )


def model_tables(spark: SparkSession, data_dir: str) -> dict:
    path = model_dir(spark, data_dir)
    if path not in _model_cache:
        _model_cache[path] = tg.read_model_tables(spark, path)
    return _model_cache[path]


# --- corpus checks ----------------------------------------------------------


def unknown_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the corpus outside the 20-label vocabulary (exact match)."""
    tokens, _ = _labelled(spark, data_dir)
    return (
        tokens.where(~tg.known_label(F.col("label")))
        .groupBy("label")
        .agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("docs"))
    )


_LABELS_SQL = ", ".join(f"'{x}'" for x in LABELS)

UNKNOWN_TRAINING_LABELS_SQL = f"""
SELECT label, count(*) AS rows, count(DISTINCT doc_id) AS docs
FROM labelled_tokens WHERE label NOT IN ({_LABELS_SQL}) GROUP BY label
"""

_TRAIN_ROWS_SQL = f"""
(SELECT DISTINCT t.* FROM labelled_tokens t JOIN labelled_docs d USING (doc_id)
 WHERE d.split = 'train' AND t.label IN ({_LABELS_SQL}))
"""


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens, docs = _labelled(spark, data_dir)
    return tg.training_rows(tokens, docs)


def tagger_label_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each label starts a training document."""
    return tg.label_priors(_train_rows(spark, data_dir))


TAGGER_LABEL_PRIORS_SQL = f"""
SELECT label, count(*) AS docs FROM (
  SELECT doc_id, arg_min(label, pos) AS label FROM {_TRAIN_ROWS_SQL} GROUP BY doc_id)
GROUP BY label
"""


def tagger_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-to-label transitions between neighbouring training tokens."""
    return tg.transition_counts(_train_rows(spark, data_dir))


TAGGER_TRANSITION_COUNTS_SQL = f"""
SELECT label AS from_label, nxt AS to_label, count(*) AS n FROM (
  SELECT label, lead(label) OVER (PARTITION BY doc_id ORDER BY pos) AS nxt FROM {_TRAIN_ROWS_SQL})
WHERE nxt IS NOT NULL GROUP BY ALL
"""


def tagger_emission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per (label, token, comma flag)."""
    return tg.emission_counts(_train_rows(spark, data_dir))


TAGGER_EMISSION_COUNTS_SQL = f"""
SELECT label, token, comma_after, count(*) AS n FROM {_TRAIN_ROWS_SQL} GROUP BY ALL
"""


def training_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and documents per (split, format, label), labels as stored."""
    tokens, docs = _labelled(spark, data_dir)
    return (
        tokens.dropDuplicates()
        .join(docs.select("doc_id", "split", "format"), "doc_id")
        .groupBy("split", "format", "label")
        .agg(F.count("*").alias("tokens"), F.count_distinct("doc_id").alias("docs"))
    )


TRAINING_LABEL_DISTRIBUTION_SQL = """
SELECT d.split, d.format, t.label, count(*) AS tokens, count(DISTINCT t.doc_id) AS docs
FROM (SELECT DISTINCT * FROM labelled_tokens) t JOIN labelled_docs d USING (doc_id)
GROUP BY ALL
"""


def training_text_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose stored tokens differ from the tokens of their raw text."""
    tokens, docs = _labelled(spark, data_dir)
    stored = (
        tokens.dropDuplicates()
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("st"))
    )
    expected = docs.select("doc_id", address_tokens("raw_text").alias("ex"))
    j = expected.join(stored, "doc_id", "left")
    n_stored = F.coalesce(F.array_size("st"), F.lit(0))
    st_tokens = F.transform("st", lambda x: x["token"])
    st_pos = F.transform("st", lambda x: x["pos"])
    positions_ok = F.coalesce(
        st_pos == F.sequence(F.lit(0), F.greatest(F.size("st") - 1, F.lit(0))), F.lit(True)
    ) | (n_stored == 0)
    same = F.coalesce(st_tokens, F.array().cast("array<string>")) == F.col("ex")
    return j.where(~(same & positions_ok)).select(
        "doc_id",
        F.size("ex").cast(T.IntegerType()).alias("n_expected"),
        n_stored.cast(T.IntegerType()).alias("n_stored"),
    )


TRAINING_TEXT_CONSISTENCY_SQL = f"""
WITH st AS (SELECT doc_id, list(token ORDER BY pos) AS toks, list(pos ORDER BY pos) AS ps
            FROM (SELECT DISTINCT * FROM labelled_tokens) GROUP BY doc_id),
ex AS (SELECT doc_id, {tokens_sql('raw_text')} AS e FROM labelled_docs)
SELECT ex.doc_id, CAST(len(e) AS INTEGER) AS n_expected,
       CAST(coalesce(len(toks), 0) AS INTEGER) AS n_stored
FROM ex LEFT JOIN st USING (doc_id)
WHERE (toks IS NULL AND len(e) > 0) OR coalesce(toks, []) <> e
   OR coalesce(ps, []) <> coalesce(range(0, len(ps)), [])
"""


def train_address_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or reuse) the tagger and report its training support per label."""
    model_dir(spark, data_dir)
    return tg.train_summary(_train_rows(spark, data_dir))


TRAIN_ADDRESS_TAGGER_SQL = f"""
SELECT label, count(*) AS train_tokens, count(DISTINCT doc_id) AS train_docs
FROM {_TRAIN_ROWS_SQL} GROUP BY label
"""


# --- evaluation -------------------------------------------------------------


def truth_components(tokens: DataFrame, docs: DataFrame, split: str = "test") -> DataFrame:
    """``(doc_id, pos, label, value)``: runs of consecutive positions with one label."""
    rows = tg.training_rows(tokens, docs, split)
    w = Window.partitionBy("doc_id").orderBy("pos")
    starts = rows.withColumn(
        "_new",
        (
            F.lag("label").over(w).isNull()
            | (F.lag("label").over(w) != F.col("label"))
            | (F.lag("pos").over(w) != F.col("pos") - 1)
        ).cast("int"),
    ).withColumn("_run", F.sum("_new").over(w))
    return starts.groupBy("doc_id", "_run").agg(
        F.first("label").alias("label"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))), lambda x: x["token"]),
            " ",
        ).alias("value"),
        F.min("pos").alias("pos"),
    ).drop("_run")


def score_components(truth: DataFrame, predicted: DataFrame) -> DataFrame:
    """Per-label tp, fp, fn, precision and recall of component matches.

    A component matches when the other side has one with the same document,
    label and value, however often either side repeats it.
    """
    same = ["doc_id", "label", "value"]
    t = truth.groupBy(same).agg(F.count("*").alias("in_t"))
    p = predicted.groupBy(same).agg(F.count("*").alias("in_p"))
    no_t, no_p = F.col("in_t").isNull(), F.col("in_p").isNull()
    agg = t.join(p, same, "full_outer").groupBy("label").agg(
        F.sum(F.when(no_t | no_p, 0).otherwise(F.col("in_t"))).alias("tp"),
        F.sum(F.when(no_t, F.col("in_p")).otherwise(0)).alias("fp"),
        F.sum(F.when(no_p, F.col("in_t")).otherwise(0)).alias("fn"),
    )
    return agg.select(
        "label",
        "tp",
        "fp",
        "fn",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias(
            "precision"
        ),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias(
            "recall"
        ),
    )


def evaluate_address_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the tagger per label on the held-out test documents."""
    return held_out_scores(*_labelled(spark, data_dir), model_tables(spark, data_dir))


# --- tagging the feed ------------------------------------------------------


def tag_with(
    spark: SparkSession, data_dir: str, df: DataFrame, text: str, tagger: str = "hmm"
) -> DataFrame:
    """``df`` plus component ``pairs`` of ``text`` from the chosen tagger.

    ``hmm`` is the first tagger and ``memm`` the discriminative one, both trained on the
    corpus of ``data_dir``.  Anything else is the folder in which
    ``retrain_tagger_more_styles`` keeps the tagger in service.  All give the same column,
    so every job downstream works with each.
    """
    if tagger == "hmm":
        return tag(df, text, model_tables(spark, data_dir))
    if tagger == "memm":
        return tag(df, text, memm_model(spark, data_dir))
    weights = Store(spark, tagger).read("tagger")
    if weights is None:
        raise ValueError(f"no tagger is in service in {tagger!r}")
    return tag(df, text, MemmModel(weights))


def tagged_current(spark: SparkSession, data_dir: str, tagger: str = "hmm") -> DataFrame:
    """Current records with their component pairs."""
    cur = inputs.current(spark, data_dir).select(
        "record_key", "feed_seq", "account_id", "source", "addr_text"
    )
    return tag_with(spark, data_dir, cur, "addr_text", tagger)


def parse_address_components_long(
    spark: SparkSession, data_dir: str, tagger: str = "hmm"
) -> DataFrame:
    """Ordered (label, value) component rows of every current address."""
    return long_components(tagged_current(spark, data_dir, tagger), ["record_key"])


def _mapped(spark: SparkSession, data_dir: str, tagger: str = "hmm") -> DataFrame:
    return tagged_current(spark, data_dir, tagger).withColumn(
        "components", component_map(F.col("pairs"))
    )


def parse_address_map(spark: SparkSession, data_dir: str, tagger: str = "hmm") -> DataFrame:
    """A label -> value map per current address (later runs win)."""
    return _mapped(spark, data_dir, tagger).select("record_key", "components")


def _extract(label: str):
    def job(spark: SparkSession, data_dir: str, tagger: str = "hmm") -> DataFrame:
        return _mapped(spark, data_dir, tagger).select(
            "record_key", F.try_element_at("components", F.lit(label)).alias("value")
        )

    job.__name__ = f"extract_{label}"
    job.__doc__ = f"The {label} component of every current address, NULL when absent."
    return job


extract_house_number = _extract("house_number")
extract_road = _extract("road")
extract_unit = _extract("unit")
extract_city = _extract("city")
extract_state = _extract("state")
extract_postcode = _extract("postcode")
extract_country = _extract("country")


def standardize_address_feed(spark: SparkSession, data_dir: str, tagger: str = "hmm") -> DataFrame:
    """Write the wide standardised table: one column per label, one parse per row."""
    m = _mapped(spark, data_dir, tagger)
    wide = m.select(
        "record_key", "feed_seq", "account_id", "addr_text", *wide_components(F.col("components"))
    )
    path = os.path.join(new_folder(spark, "standardized"), "table")
    wide.write.parquet(path)
    return spark.read.parquet(path)


def standardize_partner_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner sites in the 20 component columns, keeping their declared postcode."""
    sites = read_table(spark, data_dir, "partner_sites").select(
        "site_id", "partner_code", F.col("postcode").alias("declared_postcode"), "addr_text"
    )
    tagged = tag(sites, "addr_text", model_tables(spark, data_dir))
    return tagged.select(
        "site_id",
        "partner_code",
        "declared_postcode",
        *wide_components(component_map(F.col("pairs"))),
    )


def unknown_parsed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels emitted by tagging that are outside the vocabulary (expected: none)."""
    long = parse_address_components_long(spark, data_dir)
    return (
        long.join(F.broadcast(address_labels(spark)), "label", "left_anti")
        .groupBy("label")
        .agg(F.count("*").alias("rows"))
    )


def audit_long_vs_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record, label) pairs where the long rows and the map disagree (expected: none)."""
    last = (
        parse_address_components_long(spark, data_dir)
        .groupBy("record_key", "label")
        .agg(F.max_by("value", "pos").alias("long_value"))
    )
    from_map = parse_address_map(spark, data_dir).select(
        "record_key", F.explode("components").alias("label", "map_value")
    )
    j = last.join(from_map, ["record_key", "label"], "full_outer")
    return j.where(
        F.col("long_value").isNull()
        | F.col("map_value").isNull()
        | (F.col("long_value") != F.col("map_value"))
    ).select("record_key", "label", "long_value", "map_value")


def component_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and label: records, records with the label, fill rate.

    One aggregation pass computes all 20 conditional counts; the result is
    then unpivoted, so no per-label job runs.
    """
    m = _mapped(spark, data_dir)
    aggs = [F.count("*").alias("n")] + [
        F.count_if(F.coalesce(F.map_contains_key("components", F.lit(x)), F.lit(False))).alias(x)
        for x in LABELS
    ]
    per = m.groupBy("source").agg(*aggs)
    stacked = per.select(
        "source",
        "n",
        F.explode(
            F.array(*[F.struct(F.lit(x).alias("label"), F.col(x).alias("n_present")) for x in LABELS])
        ).alias("s"),
    )
    return stacked.select(
        "source",
        F.col("s.label").alias("label"),
        "n",
        F.col("s.n_present").alias("n_present"),
        F.when(F.col("n") > 0, F.col("s.n_present") / F.col("n")).alias("fill_rate"),
    )


def components_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components and distinct labels per current record, zero included."""
    t = tagged_current(spark, data_dir)
    pairs = F.coalesce(F.col("pairs"), F.array().cast(t.schema["pairs"].dataType))
    return t.select(
        "record_key",
        F.size(pairs).cast(T.IntegerType()).alias("components"),
        F.size(F.array_distinct(F.transform(pairs, lambda x: x["label"])))
        .cast(T.IntegerType())
        .alias("distinct_labels"),
    )


def bucket_value_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, parcels and declared value per tagged postcode (NULL its own bucket)."""
    cur = current_records(
        inputs.feed(spark, data_dir), (*CURRENT_COLUMNS, "parcel_count", "declared_value")
    ).select("addr_text", "parcel_count", "declared_value")
    postcode = F.try_element_at(component_map(F.col("pairs")), F.lit("postcode"))
    return (
        tag(cur, "addr_text", model_tables(spark, data_dir))
        .groupBy(postcode.alias("postcode"))
        .agg(
            F.count("*").alias("records"),
            F.sum("parcel_count").cast(T.LongType()).alias("parcels"),
            F.sum("declared_value").alias("value"),
        )
    )


def address_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which core delivery components each current address has, and a 0-4 score."""
    m = _mapped(spark, data_dir)

    def has(label: str) -> F.Column:
        return F.coalesce(F.map_contains_key("components", F.lit(label)), F.lit(False))

    flags = m.select(
        "record_key",
        (has("house_number") | has("po_box")).alias("has_number"),
        has("road").alias("has_road"),
        has("postcode").alias("has_postcode"),
        has("city").alias("has_city"),
    )
    return flags.withColumn(
        "score",
        (
            F.col("has_number").cast("int")
            + F.col("has_road").cast("int")
            + F.col("has_postcode").cast("int")
            + F.col("has_city").cast("int")
        ).cast(T.IntegerType()),
    )


def component_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of each label over current records."""
    long = parse_address_components_long(spark, data_dir)
    per = (
        long.select("label", "value", "record_key")
        .distinct()
        .groupBy("label", "value")
        .agg(F.count("*").alias("records"))
    )
    w = Window.partitionBy("label").orderBy(F.desc("records"), F.asc("value"))
    return (
        per.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))
        .where(F.col("rank") <= 10)
        .select("label", "rank", "value", "records")
    )


def city_state_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurring (city, state) values with their share of the city's records."""
    pairs = (
        _mapped(spark, data_dir)
        .groupBy(
            F.try_element_at("components", F.lit("city")).alias("city"),
            F.try_element_at("components", F.lit("state")).alias("state"),
        )
        .agg(F.count("*").alias("records"))
        .where(F.col("city").isNotNull())
    )
    # Records without a state count towards their city, so they go only afterwards.
    of_city = F.sum("records").over(Window.partitionBy("city"))
    return (
        pairs.withColumn("share", F.col("records") / of_city)
        .where(F.col("state").isNotNull())
        .select("city", "state", "records", "share")
    )


def geocode_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A lookup key per current address from its number, road, postcode, city, country."""
    m = _mapped(spark, data_dir)
    parts = [F.try_element_at("components", F.lit(x)) for x in ("house_number", "road", "postcode", "city", "country")]
    key = F.concat_ws(" | ", *parts)
    anchor = parts[0].isNotNull() | parts[1].isNotNull() | parts[2].isNotNull()
    return m.select("record_key", F.when(anchor, key).alias("geo_key"))


def sql_lateral_parse_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner sites tagged through SQL: a table function joined laterally."""
    from placewise.sql import register

    register(spark, model_tables(spark, data_dir))
    read_table(spark, data_dir, "partner_sites").createOrReplaceTempView("partner_sites")
    return spark.sql(
        """
        SELECT s.site_id, c.pos, c.label, c.value
        FROM partner_sites s, LATERAL parse_address_components(s.addr_text) c
        """
    )


def sql_address_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label vocabulary with the number of training tokens that teach each label."""
    from placewise.sql import register_labels

    register_labels(spark)
    read_table(spark, data_dir, "labelled_tokens").distinct().createOrReplaceTempView("training_tokens")
    return spark.sql(
        """
        SELECT v.label, coalesce(t.tokens, 0) AS tokens
        FROM address_labels() v
        LEFT JOIN (SELECT label, count(*) AS tokens FROM training_tokens GROUP BY label) t
          ON t.label = v.label
        """
    )


SQL_ADDRESS_LABELS_SQL = f"""
SELECT v.label, count(t.label) AS tokens
FROM (SELECT unnest({list(LABELS)}) AS label) v
LEFT JOIN (SELECT DISTINCT * FROM labelled_tokens) t ON t.label = v.label
GROUP BY v.label
"""


def sql_address_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current feed addresses through the SQL scalar functions.

    Registers the functions and a view of the current records, then asks SQL
    for each record's component map, its spellings and the seven extracted
    components.  The components are read from one ``parse_address`` call per
    row (a subquery), the way a SQL user avoids parsing a text seven times.  Spellings
    from a dictionary too large for a function come from a view.
    """
    from placewise.operators.dictionary import load_spellings
    from placewise.sql import expansion_view, register

    dictionary = inputs.dictionary(spark, data_dir)
    current = inputs.current(spark, data_dir).select("record_key", "addr_text")
    spellings = load_spellings(dictionary)
    register(spark, model_tables(spark, data_dir), spellings)
    if spellings is None:
        expansion_view(current, "addr_text", "record_key", dictionary, "current_addresses")
        expansions = "expansions"
    else:
        current.createOrReplaceTempView("current_addresses")
        expansions = "expand_address(addr_text)"
    return spark.sql(
        f"""
        SELECT record_key, components, expansions,
               components['house_number'] AS house_number, components['road'] AS road,
               components['unit'] AS unit, components['city'] AS city,
               components['state'] AS state, components['postcode'] AS postcode,
               components['country'] AS country
        FROM (SELECT record_key, parse_address(addr_text) AS components,
                     {expansions} AS expansions
              FROM current_addresses)
        """
    )


# --- the discriminative tagger ----------------------------------------------


def _train_tokens(tokens: DataFrame, docs: DataFrame) -> DataFrame:
    return tokens.join(docs.where(F.col("split") == "train").select("doc_id"), "doc_id", "left_semi")


def _context_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return context_rows(_train_tokens(*_labelled(spark, data_dir)))


def memm_dir(spark: SparkSession, data_dir: str) -> str:
    """The discriminative tagger's model folder for a labelled corpus."""
    return _trained(
        spark, data_dir, "memm",
        lambda path: files.exists(spark, os.path.join(path, "_SUCCESS")),
        lambda path: train_memm(_context_rows(spark, data_dir), path),
    )


def memm_model(spark: SparkSession, data_dir: str) -> MemmModel:
    path = memm_dir(spark, data_dir)
    if path not in _model_cache:
        _model_cache[path] = MemmModel(spark.read.parquet(path))
    return _model_cache[path]


def held_out_scores(tokens: DataFrame, docs: DataFrame, model) -> DataFrame:
    """Per label, how a tagger's components match those of the test documents."""
    test_docs = docs.where(F.col("split") == "test").select("doc_id", "raw_text")
    predicted = long_components(tag(test_docs, "raw_text", model), ["doc_id"])
    return score_components(truth_components(tokens, docs, "test"), predicted)


def f1() -> Column:
    """F1 from the matched and unmatched components of ``score_components``."""
    return 2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))


def train_memm_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the discriminative tagger; per label its support and held-out F1."""
    scores = held_out_scores(*_labelled(spark, data_dir), memm_model(spark, data_dir))
    support = _train_rows(spark, data_dir).groupBy("label").agg(F.count("*").alias("support"))
    return support.join(scores.select("label", f1().alias("f1")), "label", "left").select(
        "label", "support", F.coalesce("f1", F.lit(0.0)).alias("f1")
    )


def train_memm_tagger_features(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The table of all that the discriminative tagger may learn from, one row per token.

    The table is written first, and the tagger is fitted on it and nothing else.  The
    features and the held-out F1 of each label (``scores``) are stored in ``folder``, so
    scores can be compared from one version of the tagger to the next.
    """
    store = Store(spark, folder or new_folder(spark, "memm-features"))
    store.commit({"features": _context_rows(spark, data_dir)})
    features = store.read("features")
    model = MemmModel(train_memm(features, new_folder(spark, "memm")))
    scores = held_out_scores(*_labelled(spark, data_dir), model)
    store.commit({"scores": scores.withColumn("f1", f1())})
    return features


# --- deciding between taggers -------------------------------------------------


def compare_taggers_on_feed(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """What would change, per label, if the discriminative tagger replaced the first one.

    Every current record counts once per label: the value stays the same, changes, is
    lost, is gained, or is absent from both.  Each value that changes, gets lost or is
    gained is stored in ``folder`` as ``differences``, with its record and both values.
    """
    store = Store(spark, folder or new_folder(spark, "tagger-comparison"))
    current = inputs.current(spark, data_dir).select("record_key", "addr_text")
    first = tag(current, "addr_text", model_tables(spark, data_dir), out="first")
    both = tag(first, "addr_text", memm_model(spark, data_dir), out="second").select(
        "record_key", component_map(F.col("first")).alias("first"), component_map(F.col("second")).alias("second")
    ).checkpoint()
    values = [
        F.struct(
            F.lit(x).alias("label"), F.try_element_at("first", F.lit(x)).alias("old_value"),
            F.try_element_at("second", F.lit(x)).alias("new_value"),
        )
        for x in LABELS
    ]
    old, new = F.col("old_value"), F.col("new_value")
    outcome = (
        F.when(old.isNull() & new.isNull(), "absent").when(new.isNull(), "lost").when(old.isNull(), "gained")
        .when(old == new, "same").otherwise("changed")
    )
    compared = both.select("record_key", F.inline(F.array(*values))).withColumn("outcome", outcome)
    store.commit({"differences": compared.where(~F.col("outcome").isin("same", "absent"))})
    kinds = ("same", "changed", "lost", "gained", "absent")
    counts = compared.groupBy("label").agg(
        F.count("*").alias("records"), *[F.count_if(F.col("outcome") == kind).alias(kind) for kind in kinds]
    )
    return address_labels(spark).select("label").join(counts, "label", "left").fillna(0)


LEAST_F1 = 0.85


def _named(df: DataFrame, corpus: str) -> DataFrame:
    """``df`` with document ids that differ from those of other corpora."""
    return df.withColumn("doc_id", F.concat(F.lit(f"{corpus}:"), F.col("doc_id").cast("string")))


def retrain_tagger_more_styles(
    spark: SparkSession, data_dir: str, folder: str | None = None, least: float = LEAST_F1
) -> DataFrame:
    """Train the tagger on a second corpus too, and put it in service if it proves itself.

    Per corpus and label: the held-out F1 of the discriminative tagger trained on the
    first corpus alone and of the one trained on both.  ``folder`` keeps the tagger in
    service, at first the old one; tagging jobs take the folder as their ``tagger``.  The
    new one replaces it in a single commit, and only if its F1 over all labels is at
    least ``least`` on each corpus.
    """
    corpora = {
        "base": _labelled(spark, data_dir),
        "more": (
            read_table(spark, data_dir, "labelled_tokens_more"), read_table(spark, data_dir, "labelled_docs_more")
        ),
    }
    service = Store(spark, folder or new_folder(spark, "tagger-in-service"))
    if service.read("tagger") is None:
        service.commit({"tagger": spark.read.parquet(memm_dir(spark, data_dir))})
    base, more = (_named(_train_tokens(*corpus), name) for name, corpus in corpora.items())
    trained = train_memm(context_rows(base.unionByName(more)), new_folder(spark, "memm-more-styles"))
    old, new = memm_model(spark, data_dir), MemmModel(trained)

    per_corpus = []
    for name, corpus in corpora.items():
        before, after = (held_out_scores(*corpus, model) for model in (old, new))
        per_corpus.append(
            after.join(before.select("label", f1().alias("old_f1")), "label", "left")
            .select(F.lit(name).alias("corpus"), "*", f1().alias("new_f1"))
        )
    scores = per_corpus[0].unionByName(per_corpus[1]).checkpoint()
    overall = scores.groupBy("corpus").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn")]).select(f1().alias("f1"))
    if all((r.f1 or 0) >= least for r in overall.collect()):
        service.commit({"tagger": trained})
    return scores.where(F.col("tp") + F.col("fn") > 0).select(
        "corpus", "label", (F.col("tp") + F.col("fn")).alias("support"),
        F.coalesce("old_f1", F.lit(0.0)).alias("old_f1"), "new_f1",
    )
