"""Linking address tables through shared normalised spellings.

Two addresses match when their expansion lists share a string.  Lists are
exploded to ``(key, expansion)`` rows and joined on the string's fingerprint, then reduced to
one row per key pair; NULL and empty lists produce no rows and never match.
The join is salted on hot spellings so one frequent string never lands in a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placewise.operators.skew import DEFAULT_MIN_ROWS, DEFAULT_SHARE, salted_join
from placewise.plans.workspace import Steps


def spelling_rows(expanded: DataFrame, key: str) -> DataFrame:
    """Distinct ``(key, expansion)`` rows of an expanded table with a unique key.

    ``expansion`` is the string's fingerprint.  De-duplication is done inside each row's
    list, so no shuffle is needed.
    """
    return expanded.select(key, F.explode(fingerprints("expansions")).alias("expansion"))


def fingerprint(text: Column) -> Column:
    """12 bytes of the string's SHA-256."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 24))


def fingerprints(expansions: str) -> Column:
    """The fingerprints of the distinct strings of a list column.

    Spellings of long texts take hundreds of bytes, and a text can have 256 of them.
    Fingerprints are equal when the strings are: among a billion different spellings the
    chance that any two share one is below one in 10^10.
    """
    return F.transform(F.array_distinct(expansions), fingerprint)


def link_pairs(
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    share: float = DEFAULT_SHARE,
    min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """One row per matching ``(left_key, right_key)`` with ``shared`` strings.

    ``left`` and ``right`` carry an ``expansions`` column.  ``shared`` counts
    distinct strings in both lists.  The left spelling rows are written
    once (the session needs a reliable checkpoint folder): the hot-key count
    and the join then read them instead of expanding the left table again.
    The right ones are written too: Spark takes exploded lists for far smaller
    than they are, and would broadcast large ones.
    """
    steps = Steps(left.sparkSession, "links")
    lrows = steps.save(spelling_rows(left, left_key))
    rrows = steps.save(spelling_rows(right, right_key))
    joined = salted_join(
        lrows, rrows, "expansion", spread_by=[left_key], share=share, min_rows=min_rows
    )
    return joined.groupBy(left_key, right_key).agg(
        F.count("*").cast(T.IntegerType()).alias("shared")
    )


def overlap(a: str, b: str) -> F.Column:
    """For two list columns of one row: true when they share a string, false
    when both are non-empty and share nothing, NULL when either is NULL or empty."""
    both = (
        F.col(a).isNotNull()
        & F.col(b).isNotNull()
        & (F.size(a) > 0)
        & (F.size(b) > 0)
    )
    return F.when(both, F.arrays_overlap(a, b))
