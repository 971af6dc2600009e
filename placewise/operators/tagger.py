"""Training the address tagger from a labelled token table.

The tagger is a first-order hidden Markov model over the 20 component labels
(Rabiner, 1989).  Training is a handful of distributed counts:

* initial labels (first token of each document), transitions between
  neighbouring tokens, and final labels (an end state, so labels that close
  an address, like postcode or country, are learned as such);
* emissions of an observation per label, where the observation is the token
  itself when it is a known word (seen in at least ``min_docs`` training
  documents) and otherwise its shape (letters, digits, length), so unseen
  street and city names are tagged by form and context;
* whether a comma follows the token, per label.

The model is stored as small Parquet tables.  Their size is bounded by
``max_docs``, the number of labelled documents that it is fitted on; of a larger
corpus, an even sample of about that many is taken.
"""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass

import regex

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewise.functions.labels import LABELS
from placewise.functions.text import TOKEN_PATTERN, normalize
from placewise.sources import files

MIN_DOCS = 3
MAX_DOCS = 200_000


# --- features shared by training and tagging --------------------------------


def token_shape(token: Column) -> Column:
    """Shape class of a token: letters as ``a``, digits as ``9``.

    Tokens up to four characters keep their full pattern (``99a``, ``a9``,
    ``aa``); longer ones collapse repeated classes and add the length capped
    at eight (``a:8``, ``9:5``, ``9a:6``).
    """
    s = F.regexp_replace(F.regexp_replace(token, r"\p{N}", "9"), r"[\p{L}\p{M}]", "a")
    collapsed = F.regexp_replace(s, r"(.)\1+", "$1")
    return F.when(F.length(token) <= 4, s).otherwise(
        F.concat(collapsed, F.lit(":"), F.least(F.length(token), F.lit(8)).cast("string"))
    )


_PY_DIGIT = regex.compile(r"\p{N}")
_PY_LETTER = regex.compile(r"[\p{L}\p{M}]")
_PY_REPEAT = regex.compile(r"(.)\1+")


@functools.lru_cache(maxsize=200_000)
def py_token_shape(token: str) -> str:
    """Python twin of ``token_shape``, for decoding inside Python workers.

    Cached per worker: the same house numbers and postcodes recur constantly.
    """
    s = _PY_LETTER.sub("a", _PY_DIGIT.sub("9", token))
    if len(token) <= 4:
        return s
    return f"{_PY_REPEAT.sub(r'\1', s)}:{min(len(token), 8)}"


_TOKEN_AND_GAP = f"({TOKEN_PATTERN})([^\\p{{L}}\\p{{M}}\\p{{N}}]*)"


def tokens_and_commas(text: Column) -> tuple[Column, Column]:
    """``(tokens, comma_after)`` arrays of raw address text.

    Tokens are those of ``functions.text.address_tokens``; ``comma_after`` is
    true when a comma directly follows the token.
    """
    n = normalize(text)
    tokens = F.regexp_extract_all(n, F.lit(_TOKEN_AND_GAP), 1)
    gaps = F.regexp_extract_all(n, F.lit(_TOKEN_AND_GAP), 2)
    commas = F.transform(gaps, lambda g: F.startswith(g, F.lit(",")))
    return tokens, commas


# --- cleaning the labelled corpus -------------------------------------------


def known_label(label: Column) -> Column:
    return label.isin(*LABELS)


def training_rows(tokens: DataFrame, docs: DataFrame, split: str = "train") -> DataFrame:
    """Token rows of one split: exact repeats once, unknown labels dropped.

    Documents of other splits are removed by a semi join before anything else,
    so their rows are never used.
    """
    chosen = docs.where(F.col("split") == split).select("doc_id")
    return (
        tokens.join(chosen, "doc_id", "left_semi")
        .dropDuplicates()
        .where(known_label(F.col("label")))
    )


def label_priors(rows: DataFrame) -> DataFrame:
    """Documents whose first remaining token carries each label."""
    first = rows.groupBy("doc_id").agg(F.min(F.struct("pos", "label")).alias("f"))
    return first.groupBy(F.col("f.label").alias("label")).agg(F.count("*").alias("docs"))


def _with_next(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("doc_id").orderBy("pos")
    return rows.withColumn("next_label", F.lead("label").over(w))


def transition_counts(rows: DataFrame) -> DataFrame:
    """Label-to-label transitions between neighbouring rows of a document."""
    return (
        _with_next(rows)
        .where(F.col("next_label").isNotNull())
        .groupBy(F.col("label").alias("from_label"), F.col("next_label").alias("to_label"))
        .agg(F.count("*").alias("n"))
    )


def emission_counts(rows: DataFrame) -> DataFrame:
    """Rows per ``(label, token, comma_after)`` exactly as stored."""
    return rows.groupBy("label", "token", "comma_after").agg(F.count("*").alias("n"))


# --- model tables -----------------------------------------------------------


@dataclass(frozen=True)
class ModelPaths:
    root: str

    @property
    def vocab(self) -> str:
        return os.path.join(self.root, "vocab")

    @property
    def emissions(self) -> str:
        return os.path.join(self.root, "emissions")

    @property
    def transitions(self) -> str:
        return os.path.join(self.root, "transitions")

    @property
    def states(self) -> str:
        return os.path.join(self.root, "states")


def sample_documents(rows: DataFrame, max_docs: int) -> DataFrame:
    """Rows of about ``max_docs`` documents, chosen by a hash of their id; all rows if there are fewer."""
    docs = rows.select("doc_id").distinct().count()
    if docs <= max_docs:
        return rows
    scale = 1 << 30
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < int(max_docs / docs * scale))


def train_hmm(
    rows: DataFrame,
    model_dir: str,
    min_docs: int = MIN_DOCS,
    max_docs: int = MAX_DOCS,
) -> ModelPaths:
    """Count the model tables from clean training rows and write them.

    Tables: ``vocab(token)``; ``emissions(label, obs, n)``;
    ``transitions(from_label, to_label, n)`` with ``to_label`` NULL for the
    end state; ``states(label, tokens, commas, first)``.
    """
    paths = ModelPaths(model_dir)
    rows = sample_documents(rows, max_docs)
    vocab = (
        rows.groupBy("token")
        .agg(F.count_distinct("doc_id").alias("docs"))
        .where(F.col("docs") >= min_docs)
        .select("token")
    )
    vocab.write.parquet(paths.vocab)
    vocab = rows.sparkSession.read.parquet(paths.vocab)
    known = vocab.withColumn("_known", F.lit(True))
    obs = (
        rows.join(known, "token", "left")
        .withColumn(
            "obs",
            F.when(F.col("_known"), F.concat(F.lit("w:"), "token")).otherwise(
                F.concat(F.lit("s:"), token_shape(F.col("token")))
            ),
        )
    )
    obs.groupBy("label", "obs").agg(F.count("*").alias("n")).write.parquet(paths.emissions)
    nxt = _with_next(rows)
    nxt.groupBy(F.col("label").alias("from_label"), F.col("next_label").alias("to_label")).agg(
        F.count("*").alias("n")
    ).write.parquet(paths.transitions)
    firsts = label_priors(rows).withColumnRenamed("docs", "first")
    per_label = rows.groupBy("label").agg(
        F.count("*").alias("tokens"),
        F.count_if(F.col("comma_after")).alias("commas"),
    )
    per_label.join(firsts, "label", "left").fillna(0, ["first"]).write.parquet(paths.states)
    return paths


def model_exists(spark: SparkSession, model_dir: str) -> bool:
    paths = ModelPaths(model_dir)
    return all(
        files.exists(spark, os.path.join(p, "_SUCCESS"))
        for p in (paths.vocab, paths.emissions, paths.transitions, paths.states)
    )


def train_summary(rows: DataFrame) -> DataFrame:
    """Per label present in training: token rows and documents."""
    return rows.groupBy("label").agg(
        F.count("*").alias("train_tokens"), F.count_distinct("doc_id").alias("train_docs")
    )


def read_model_tables(spark: SparkSession, model_dir: str) -> dict:
    """Load the (bounded) model tables to the driver as plain Python lists."""
    paths = ModelPaths(model_dir)
    return {
        "vocab": [r[0] for r in spark.read.parquet(paths.vocab).collect()],
        "emissions": [tuple(r) for r in spark.read.parquet(paths.emissions).collect()],
        "transitions": [tuple(r) for r in spark.read.parquet(paths.transitions).collect()],
        "states": [
            tuple(r)
            for r in spark.read.parquet(paths.states)
            .select("label", "tokens", "commas", "first")
            .collect()
        ],
    }

