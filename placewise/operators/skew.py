"""Skew-safe equi-joins by salting hot keys.

A key is hot when it holds more than ``share`` of the rows of the large side
(and at least ``min_rows``).  There can be at most ``1 / share`` such keys, so
the hot-key list has a proven size bound; it is fetched to the driver (never
more than that bound plus one row) and used as a literal.  Rows of hot keys on
the large side are spread over ``salts`` buckets by a hash of other columns;
the matching rows of the other side are replicated once per bucket.  Other
keys join exactly as before, and with no hot key the join is a plain join, so
the result always equals the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SHARE = 0.001
DEFAULT_MIN_ROWS = 100_000
DEFAULT_SALTS = 32
#: Keys are first counted together in so many groups.
KEY_GROUPS = 1 << 16


def hot_keys_from_counts(
    counts: DataFrame,
    key: str,
    count_col: str,
    total: int,
    share: float = DEFAULT_SHARE,
    min_rows: int = DEFAULT_MIN_ROWS,
) -> list:
    """Keys whose count exceeds ``max(share * total, min_rows)`` (at most 1/share)."""
    limit = max(share * total, float(min_rows))
    if total <= limit:
        # No group can hold more rows than there are in total.
        return []
    bound = int(1 / share) + 1
    rows = counts.where(F.col(count_col) > F.lit(limit)).select(key).limit(bound).collect()
    return [r[0] for r in rows]


def hot_keys(
    df: DataFrame,
    key: str,
    share: float = DEFAULT_SHARE,
    min_rows: int = DEFAULT_MIN_ROWS,
) -> list:
    """Keys holding more than ``share`` of ``df``'s rows (and over ``min_rows``).

    A plain row count comes first.  Then keys are counted in ``KEY_GROUPS`` groups, which
    shuffles a few rows however many keys there are.  A hot key makes its group large, so
    single keys are counted only within large groups.
    """
    total = df.count()
    limit = max(share * total, float(min_rows))
    if total <= limit:
        return []
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))
    large = df.groupBy(group.alias("_group")).agg(F.count("*").alias("_n")).where(F.col("_n") > limit).collect()
    if not large:
        return []
    counts = df.where(group.isin(*[r[0] for r in large])).groupBy(key).agg(F.count("*").alias("_n"))
    return hot_keys_from_counts(counts, key, "_n", total, share, min_rows)


def salted_join(
    large: DataFrame,
    other: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    hot: list | None = None,
    salts: int = DEFAULT_SALTS,
    share: float = DEFAULT_SHARE,
    min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """``large.join(other, key, how)`` with hot keys salted.

    ``how`` is ``inner`` or ``left`` (rows of ``large`` kept).  ``spread_by``
    names columns of ``large`` hashed to pick a bucket, so the split is
    deterministic and survives recomputation.
    """
    if hot is None:
        hot = hot_keys(large, key, share, min_rows)
    if not hot:
        return large.join(other, key, how)
    is_hot = F.col(key).isin(*hot)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts))
    big = large.withColumn("_salt", F.when(is_hot, bucket).otherwise(F.lit(0)).cast("int"))
    small = other.withColumn(
        "_salt",
        F.explode(
            F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        ),
    ).withColumn("_salt", F.col("_salt").cast("int"))
    return big.join(small, [key, "_salt"], how).drop("_salt")


DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it costs little even
    when the side turns out large; a large side is returned unmarked and the
    join falls back to Spark's own size-based choice (a shuffle join).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
