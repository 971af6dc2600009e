"""The abbreviation dictionary: cleaning and lookup structures.

The raw table is dirty (mixed case, outer and inner white space, trailing
periods, repeated rows, blank or NULL expansions, multi-token abbreviations).
The clean form maps one token to one normalised spelling per row.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placewise.functions.text import normalize, squeeze_whitespace, tokenize

# Largest clean dictionary (token -> spellings rows) that is shipped to every
# task as a constant of some ten megabytes.  Beyond it, expansion switches to a
# join plan whose memory does not depend on the dictionary size.
MAP_LITERAL_LIMIT = 200_000


def clean_dictionary(abbreviations: DataFrame) -> DataFrame:
    """``(abbreviation, expansion)`` pairs, distinct.

    Keeps rows whose expansion is non-blank and whose normalised abbreviation
    is exactly one token; ``'St'``, ``' st '`` and ``'St.'`` all become ``st``.
    The expansion is normalised with inner white-space runs squeezed to one
    space.  ``lang`` and ``kind`` are not used for lookup.
    """
    toks = tokenize(normalize("abbreviation"))
    exp = squeeze_whitespace(normalize("expansion"))
    return (
        abbreviations.select(toks.alias("toks"), exp.alias("expansion"))
        .where(F.col("expansion").isNotNull() & (F.col("expansion") != ""))
        .where(F.size("toks") == 1)
        .select(F.col("toks")[0].alias("abbreviation"), "expansion")
        .distinct()
    )


def ambiguous_abbreviations(clean: DataFrame) -> DataFrame:
    """Abbreviations with two or more distinct spellings, sorted lists."""
    return (
        clean.groupBy("abbreviation")
        .agg(F.array_sort(F.collect_set("expansion")).alias("expansions"))
        .where(F.size("expansions") >= 2)
        .select(
            "abbreviation",
            F.size("expansions").cast(T.IntegerType()).alias("n_expansions"),
            "expansions",
        )
    )


def spellings_by_token(clean: DataFrame) -> DataFrame:
    """One row per abbreviation with its sorted, distinct spellings."""
    return clean.groupBy("abbreviation").agg(
        F.array_sort(F.collect_set("expansion")).alias("spellings")
    )


def load_spellings(clean: DataFrame, limit: int = MAP_LITERAL_LIMIT) -> dict | None:
    """The dictionary as a driver-side ``{token: [spellings]}``, or ``None``.

    Only ``limit + 1`` rows are ever fetched, so the driver never holds more
    than the bound; ``None`` tells callers the dictionary is too large to
    inline and the join plan must be used.
    """
    rows = spellings_by_token(clean).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return {r["abbreviation"]: list(r["spellings"]) for r in rows}


def constant_lookup(values: dict[str, object], kind: str) -> Callable[[Column], Column]:
    """Look up strings in ``values``, shipped as one constant; NULL for unknown ones.

    The constant is an array of small maps, and a string's checksum tells which of
    them may hold it, so the time does not depend on the number of values.  ``kind``
    is the Spark type of a value.
    """
    buckets: list[dict[str, object]] = [{} for _ in range(max(1, len(values)))]
    for key, value in values.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    table = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{kind}>>", {"mode": "FAILFAST"})
    n = len(buckets)
    return lambda t: F.try_element_at(F.get(table, (F.crc32(t) % n).cast("int")), t)
