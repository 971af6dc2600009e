"""Removal of line runs that repeat across documents, in DataFrame operations only.

A text is a sequence of line ids.  Prefix doubling names every run of 1, 2, 4, ...
lines: two runs have the same name exactly if they hold the same lines, so the
runs of one name are an interval of the suffix array over all documents whose
common prefix has at least that length.  Runs that occur once are settled and
drop out, so each round is smaller than the one before.

A repeated run counts when it has at least ``min_words`` words.  Every such run is
covered by its shortest stretches of that weight, each looked up by two
overlapping names.  A lighter run counts when it stands in more than
``MANY_DOCUMENTS`` documents; then so does each of its lines, so those are looked at
one by one.  The first copy, by document id and line, stays; the lines of later
copies are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewise.llm.text import documents, saved

MIN_WORDS = 10
#: A line that so many documents share is no coincidence, however short it is.
MANY_DOCUMENTS = 6
#: White space, or two characters of a script that puts none between words: about a word.
GAP = "[\\s\\p{Z}]|[\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}]{2}"


def line_ids(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, pos, a, b, words, says)``: a 128-bit hash and the word count of every line.

    ``says`` is false for lines without a letter or digit, such as braces and rules.
    """
    lines = docs.where(F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc"), F.posexplode(F.split(text, "\n")).alias("pos", "line")
    )
    trimmed = F.btrim("line", F.lit(" \t\r"))
    ascii_gaps = 2 * F.length(trimmed) - sum(F.length(F.replace(trimmed, F.lit(c), F.lit(""))) for c in " \t")
    gaps = F.when(F.octet_length(trimmed) == F.length(trimmed), ascii_gaps).otherwise(
        F.regexp_count(trimmed, F.lit(GAP))
    )
    return lines.select(
        "doc", "pos", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"),
        F.when(trimmed == "", 0).otherwise(gaps + 1).cast("long").alias("words"),
        F.col("line").rlike("[\\p{L}\\p{N}]").alias("says"),
    )


def _named(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` occur more than once, with the first such place as ``name``."""
    groups = (
        runs.groupBy(*keys)
        .agg(F.min(F.struct("doc", "pos")).alias("name"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return runs.join(groups, keys)


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """Shortest stretches of repeated lines with ``min_words`` words, from each start and to each end."""
    in_order = Window.partitionBy("doc").orderBy("pos")
    island = Window.partitionBy("doc", "island")
    rows = (
        lines.withColumn("island", F.col("pos") - F.row_number().over(in_order))
        .withColumn("upto", F.sum("words").over(island.orderBy("pos")))
        .withColumn("before", F.col("upto") - F.col("words"))
        .withColumn("low", F.min("pos").over(island))
        .withColumn("high", F.max("pos").over(island))
        .withColumn("total", F.sum("words").over(island))
    )
    far = Window.unboundedFollowing
    ahead = F.min("pos").over(island.orderBy("before").rangeBetween(min_words, far)) - 1
    behind = F.max("pos").over(island.orderBy("upto").rangeBetween(-far - 1, -min_words)) + 1
    last = F.coalesce(ahead, F.when(F.col("total") - F.col("before") >= min_words, F.col("high")))
    first = F.coalesce(behind, F.when(F.col("upto") >= min_words, F.col("low")))
    both = F.array(
        F.struct(F.col("pos").alias("pos"), F.col("last").alias("last")),
        F.struct(F.col("first").alias("pos"), F.col("pos").alias("last")),
    )
    return (
        rows.select("doc", "pos", first.alias("first"), last.alias("last"))
        .select("doc", F.explode(both).alias("s"))
        .where("s.pos is not null and s.last is not null")
        .select("doc", "s.pos", (F.col("s.last") - F.col("s.pos") + 1).alias("length"))
        .distinct()
    )


def _widespread(names: DataFrame, min_words: int) -> DataFrame:
    """``(doc, pos, length)``: later copies of light lines that stand in many documents."""
    light = names.where(F.col("says") & (F.col("words") < min_words))
    many = light.groupBy("name").agg(F.count_distinct("doc").alias("n")).where(F.col("n") > MANY_DOCUMENTS)
    return light.join(many.select("name"), "name").where(F.struct("doc", "pos") != F.col("name")).select(
        "doc", "pos", F.lit(1).cast("long").alias("length")
    )


def later_copies(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc, pos, length)``: repeated lines and stretches that are not the first of their kind."""
    names = saved(_named(lines, ["a", "b"]).select("doc", "pos", "words", "says", "name"), "line-names")
    found = _widespread(names, min_words)
    stretches = saved(_stretches(names, min_words), "stretches")
    longest = stretches.agg(F.max("length")).first()[0] or 0
    names, span = names.select("doc", "pos", "name"), 1
    while span <= longest:
        mine = stretches.where((F.col("length") >= span) & (F.col("length") < 2 * span))
        tail = names.select("doc", F.col("pos").alias("end"), F.col("name").alias("right"))
        runs = (
            mine.join(names.withColumnRenamed("name", "left"), ["doc", "pos"])
            .withColumn("end", F.col("pos") + F.col("length") - span)
            .join(tail, ["doc", "end"])
            .select("doc", "pos", "length", "left", "right")
        )
        copies = _named(runs, ["length", "left", "right"]).where(
            F.struct("doc", "pos") != F.col("name")
        ).select("doc", "pos", "length")
        found = found.unionByName(copies)
        if 2 * span <= longest:
            pairs = names.withColumnRenamed("name", "left").join(
                tail.select("doc", (F.col("end") - span).alias("pos"), "right"), ["doc", "pos"]
            )
            names = saved(_named(pairs, ["left", "right"]).select("doc", "pos", "name"), "run-names")
        span *= 2
    return found


def _kept(text: Column, removed: Column) -> Column:
    lines = F.split(text, "\n")
    return F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(removed, i)), "\n")


def without_repeated_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of ``text``.

    Adds ``removed_lines``, the positions of the deleted lines from 0 (empty where
    nothing was deleted).  Null texts stay null, and a text whose lines are all
    later copies becomes empty.  Rows are never dropped.  Ids should be unique:
    rows that repeat an id lose the lines that any of them loses.
    """
    lines = saved(line_ids(docs, doc_id, text), "lines")
    copies = later_copies(lines, min_words)
    removed = (
        copies.select("doc", F.explode(F.sequence("pos", F.col("pos") + F.col("length") - 1)).alias("line"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(F.col("line").cast("int"))).alias("removed_lines"))
        .withColumnRenamed("doc", doc_id)
    )
    kept = [F.col(c) for c in docs.columns if c not in (text, "removed_lines")]
    return (
        docs.select(*kept, text)
        .join(removed, doc_id, "left")
        .select(
            *kept,
            F.when(F.col("removed_lines").isNull(), F.col(text))
            .otherwise(_kept(F.col(text), F.col("removed_lines")))
            .alias(text),
            F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        )
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier document already has."""
    return without_repeated_lines(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", F.size("removed_lines").alias("n_removed"), "removed_lines", "text"
    )
