"""Match probabilities for pairs of records, learned from how their fields agree.

The two-class model of record linkage (Fellegi and Sunter, 1969): pairs are matches or
not, and within each class fields agree independently.  Nobody labels a pair; the
shares are estimated by expectation maximisation.  All that matters about a pair is
which of its fields agree, disagree or are missing.  Spark counts these patterns, at
most 3 to the power of the number of fields, and the estimation runs on the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 100
NEAREST = 1e-6


def estimate(agree: np.ndarray, count: np.ndarray, rounds: int = ROUNDS) -> tuple[float, np.ndarray, np.ndarray]:
    """``(share, rates, probability)`` from patterns of agreement and how many pairs show each.

    ``agree`` has a row for each pattern: 1 where a field agrees, 0 where it does not,
    NaN where it is missing.  ``rates`` are the shares of agreeing pairs among matches
    and among the others for each field, ``probability`` that of a match per pattern.
    """
    known, same = ~np.isnan(agree), np.nan_to_num(agree)
    share, rates = 0.5, np.stack([np.full(agree.shape[1], 0.9), np.full(agree.shape[1], 0.1)])

    def probability() -> np.ndarray:
        match, other = (np.where(known, same * np.log(r) + (1 - same) * np.log(1 - r), 0).sum(1) for r in rates)
        return 1 / (1 + np.exp(other - match) * (1 - share) / share)

    for _ in range(rounds if count.sum() else 0):
        match = probability()
        share = float(np.clip(count @ match / count.sum(), NEAREST, 1 - NEAREST))
        for k, part in enumerate((count * match, count * (1 - match))):
            pairs = part @ known
            found = np.divide(part @ (same * known), pairs, out=rates[k].copy(), where=pairs > 0)
            rates[k] = np.where(pairs > 0, np.clip(found, NEAREST, 1 - NEAREST), rates[k])
    return share, rates, probability()


def match_probabilities(pairs: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``pairs`` with the ``probability`` of a match, and the estimates behind it.

    Each of ``fields`` is a boolean column, NULL where the field is missing on either
    side.  The estimates are rows of ``(field, among_matches, among_others)``; the row
    without a field holds the share of matches among all pairs.  ``pairs`` is read twice.
    """
    spark = pairs.sparkSession
    seen = pairs.groupBy(*fields).agg(F.count("*").alias("n")).collect()
    agree = np.array([[np.nan if r[f] is None else float(r[f]) for f in fields] for r in seen]).reshape(-1, len(fields))
    share, rates, found = estimate(agree, np.array([r.n for r in seen], float))

    def pattern(values: list) -> str:
        return "".join("?" if v is None else str(int(v)) for v in values)

    own = F.concat(*[F.coalesce(F.col(f).cast("int").cast("string"), F.lit("?")) for f in fields])
    known = spark.createDataFrame(
        [(pattern([r[f] for f in fields]), float(p)) for r, p in zip(seen, found, strict=True)],
        "pattern string, probability double",
    )
    scored = pairs.withColumn("pattern", own).join(F.broadcast(known), "pattern").drop("pattern")
    estimates = spark.createDataFrame(
        [(None, share, 1 - share), *zip(fields, rates[0].tolist(), rates[1].tolist(), strict=True)],
        "field string, among_matches double, among_others double",
    )
    return scored, estimates
