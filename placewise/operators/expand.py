"""Abbreviation expansion: every normalised spelling of an address.

Each token's alternatives are the token itself plus its dictionary spellings.
An address's expansions are all choices of one alternative per token, joined
by single spaces, distinct and sorted by code point, cut to the first
``cap`` (256) strings with a flag when more exist.

Plan.  The clean dictionary is small and its size is checked before it is
inlined as a hashed constant, so the lookup is a per-row expression with no
shuffle.  An address whose tokens have one spelling each (a third of a
typical feed) gets its single string natively.  The others go, as Arrow
batches of per-token alternatives, to a small Python helper, which finds the
first ``cap + 1`` strings in sorted order (long texts such as delivery notes
can have astronomically many) without listing the rest.  Measured on a 126,000-address feed, this is about
twice as fast as building the product with nested higher-order functions,
whose lambdas Spark interprets row by row.  When the dictionary is too large
to inline, tokens are joined to it instead and regrouped per row.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placewise.functions.text import address_tokens
from placewise.operators.dictionary import constant_lookup, load_spellings, spellings_by_token
from placewise.operators.skew import (
    DEFAULT_MIN_ROWS,
    DEFAULT_SHARE,
    broadcast_if_small,
    salted_join,
)

CAP = 256
#: Text of the spellings that a Python worker holds before it hands them on.
BATCH_CHARACTERS = 1 << 22
# Largest dictionary (distinct abbreviations) the join plan broadcasts.
JOIN_PLAN_BROADCAST_ROWS = 1_000_000
_MAX_LONG = 9223372036854775807


def smallest_spellings(alternatives: Sequence[Sequence[str]], k: int) -> list[str]:
    """The ``k`` smallest distinct space-joined choices, in code-point order.

    Built from the last token to the first: whatever comes before them, the smallest
    strings end in one of the ``k`` smallest endings, so no more are ever kept.  As long
    as no alternative continues another, their order alone sorts the strings, and once
    there are ``k`` endings only the first alternative counts.
    """
    if not alternatives or not all(alternatives) or k <= 0:
        return []
    ends = sorted(set(alternatives[-1]))[:k]
    lead = ""  # what all strings begin with, added only when they part
    for choices in reversed(alternatives[:-1]):
        if len(choices) == 1:
            lead = f"{choices[0]} {lead}"
            continue
        words = sorted({a + " " for a in choices})
        in_order = not any(b.startswith(a) for a, b in itertools.pairwise(words))
        if in_order:
            words = words[: -(-k // len(ends))]
        if len(words) == 1:
            lead = words[0] + lead
            continue
        strings = [w + lead + end for w in words for end in ends]
        ends, lead = (strings if in_order else sorted(set(strings)))[:k], ""
    return [lead + end for end in ends] if lead else ends


def in_small_batches(lists: Iterable[list[str] | None]) -> Iterator[pa.Array]:
    """The lists as Arrow arrays of about ``BATCH_CHARACTERS`` of text each.

    A batch of addresses can have thousands of times its own size in spellings.
    """
    kind = pa.list_(pa.string())
    held, size = [], 0
    for found in lists:
        held.append(found)
        size += sum(map(len, found)) if found else 0
        if size > BATCH_CHARACTERS:
            yield pa.array(held, kind)
            held, size = [], 0
    if held:
        yield pa.array(held, kind)


def _first_spellings_udf(cap: int):
    @F.arrow_udf(T.ArrayType(T.StringType()))
    def spellings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for alts in batches:
            yield from in_small_batches(
                None if a is None else smallest_spellings(a, cap + 1) for a in alts.to_pylist()
            )

    return spellings


def alternatives_from_map(tokens: Column, spellings: dict[str, list[str]]) -> Column:
    """``array<array<string>>``: per token, itself plus its spellings, distinct."""
    known = constant_lookup(spellings, "array<string>")
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return F.transform(
        tokens,
        lambda t: F.array_distinct(F.concat(F.array(t), F.coalesce(known(t), empty))),
    )


def combination_count(alts: Column) -> Column:
    """Product of the alternative counts, saturating at the largest bigint."""
    top = F.lit(_MAX_LONG).cast(T.LongType())
    return F.aggregate(
        alts,
        F.lit(1).cast(T.LongType()),
        lambda acc, a: F.coalesce(F.try_multiply(acc, F.size(a).cast(T.LongType())), top),
    )


def _single_spelling(alts: Column) -> Column:
    """The one string of an address whose tokens each have one alternative."""
    return F.array(F.array_join(F.transform(alts, lambda a: F.get(a, 0)), " "))


def expansion_columns(alts: Column, cap: int = CAP) -> tuple[Column, Column, Column]:
    """``(expansions, expansions_truncated, full_count)`` from alternatives."""
    count = combination_count(alts)
    empty = F.array().cast(T.ArrayType(T.StringType()))
    searched = _first_spellings_udf(cap)(F.when(count > 1, alts))
    first = (
        F.when(F.size(alts) == 0, empty)
        .when(count == 1, _single_spelling(alts))
        .otherwise(searched)
    )
    return (
        F.slice(first, 1, cap),
        F.when(first.isNotNull(), F.size(first) > cap),
        count,
    )


def with_alternatives(
    df: DataFrame,
    text: str,
    clean_dict: DataFrame,
    key: str | None = None,
    alts_col: str = "_alts",
    share: float = DEFAULT_SHARE,
    min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """Add per-token alternatives of ``text`` as ``alts_col``.

    Uses the inlined map when the dictionary fits the checked bound; otherwise
    explodes tokens, joins them to the dictionary and regroups by ``key``
    (which must then identify rows uniquely).  That join broadcasts the
    dictionary when a bounded count shows it has at most
    ``JOIN_PLAN_BROADCAST_ROWS`` rows, and is salted on hot tokens otherwise.
    """
    spellings = load_spellings(clean_dict)
    tokens = address_tokens(text)
    if spellings is not None:
        return df.withColumn(alts_col, alternatives_from_map(tokens, spellings))
    if key is None:
        raise ValueError("a unique row key is needed to expand with a large dictionary")
    by_token = spellings_by_token(clean_dict).withColumnRenamed("abbreviation", "_tok")
    exploded = df.select(key, F.posexplode(tokens).alias("_pos", "_tok"))
    small = broadcast_if_small(by_token, JOIN_PLAN_BROADCAST_ROWS)
    if small is not by_token:
        looked_up = exploded.join(small, "_tok", "left")
    else:
        # Common tokens ("st", "rd") hold a large share of all token rows:
        # their rows are spread over tasks by salting.
        looked_up = salted_join(
            exploded, by_token, "_tok", spread_by=[key, "_pos"], how="left",
            share=share, min_rows=min_rows,
        )
    per_token = (
        looked_up
        .select(
            key,
            "_pos",
            F.array_distinct(
                F.concat(
                    F.array("_tok"),
                    F.coalesce("spellings", F.array().cast(T.ArrayType(T.StringType()))),
                )
            ).alias("_a"),
        )
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct("_pos", "_a"))).alias("_pa"))
        .select(key, F.transform("_pa", lambda x: x["_a"]).alias(alts_col))
    )
    empty = F.array().cast(T.ArrayType(T.ArrayType(T.StringType())))
    return df.join(per_token, key, "left").withColumn(
        alts_col,
        F.when(F.col(text).isNull(), F.lit(None)).otherwise(F.coalesce(alts_col, empty)),
    )


def expand(
    df: DataFrame,
    text: str,
    clean_dict: DataFrame,
    key: str | None = None,
    cap: int = CAP,
    share: float = DEFAULT_SHARE,
    min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """Add ``expansions``, ``expansions_truncated`` and ``full_count``.

    NULL text gives NULL expansions and flag; text without tokens an empty
    list and ``False``.
    """
    with_alts = with_alternatives(df, text, clean_dict, key, share=share, min_rows=min_rows)
    exps, truncated, count = expansion_columns(F.col("_alts"), cap)
    return (
        with_alts.withColumn("expansions", exps)
        .withColumn("expansions_truncated", truncated)
        .withColumn("full_count", F.when(F.col("_alts").isNotNull(), count))
        .drop("_alts")
    )


def expand_long(expanded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (keys..., expansion); NULL and empty lists give no rows.

    Spark filters the lists before a plain ``explode``, which would run the Python search
    for spellings twice.  The outer one gives a NULL for such lists, dropped afterwards.
    """
    rows = expanded.select(*keys, F.explode_outer("expansions").alias("expansion"))
    return rows.where(F.col("expansion").isNotNull())
