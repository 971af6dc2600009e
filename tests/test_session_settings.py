"""Operators give the same answer whatever the caller's ANSI setting.

``size(NULL)`` is -1 with ANSI off and NULL with it on, out-of-range array
access raises only with it on; the operators must not depend on either.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from placewise.functions.postcodes import postcode_status
from placewise.operators.decode import component_map, long_components, tag, wide_components
from placewise.operators.deliveries import current_records, delivery_status
from placewise.operators.expand import expand
from placewise.operators.link import link_pairs
from placewise.plans import inputs, tagging

# Hand-made odd texts: NULL, empty, blank, punctuation only, accents, a
# repeated abbreviation with many combinations.
ODD = [
    None,
    "",
    "  \t",
    "!!! ??? ###",
    "12 N Main St Apt 4, Springfield IL 62701",
    "Marienplatz 1, 80331 München",
    "st st st st st st st st st st",
]


def _with_ansi(spark, value, fn):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", value)
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_operators_ignore_ansi_setting(spark, data_root):
    folder = os.path.join(data_root, "odd")
    clean = inputs.dictionary(spark, folder)
    model = tagging.model_tables(spark, folder)
    odd = spark.createDataFrame(
        [(f"k{i}", t, t) for i, t in enumerate(ODD)], "k string, text string, postcode string"
    )

    def run():
        exp = expand(odd, "text", clean, "k")
        tagged = tag(odd.select("k", "text"), "text", model)
        out = {
            "expand": _rows(exp.select("k", "expansions", "expansions_truncated", "full_count")),
            "status": _rows(odd.select("k", delivery_status("text"), postcode_status("postcode", "text"))),
            "long": _rows(long_components(tagged, ["k"])),
            "wide": _rows(tagged.select("k", *wide_components(component_map(F.col("pairs"))))),
            "link": _rows(link_pairs(exp.select("k", "expansions"), "k",
                                     exp.select(F.col("k").alias("j"), "expansions"), "j",
                                     share=1e-9, min_rows=1)),
            "current": _rows(current_records(inputs.feed(spark, folder))),
        }
        return out

    on = _with_ansi(spark, "true", run)
    off = _with_ansi(spark, "false", run)
    assert on == off
    by_key = dict((r[0], r[1:]) for r in on["expand"])
    assert by_key["k0"] == (None, None, None)
    assert by_key["k1"][0] == [] and by_key["k1"][1] is False
    assert by_key["k6"][1] == (by_key["k6"][2] > 256) and len(by_key["k6"][0]) > 1
