"""Partner site checks: the postcode-in-text rule against a brute-force statement."""

from __future__ import annotations

import os

import duckdb

from placewise.functions.postcodes import postcode_status, py_postcode_status
from placewise.plans import partners

# Hand-made (postcode, text) pairs covering splits, joins, partial tokens,
# blanks, punctuation and accents.
PAIRS = [
    ("SW1A 2AA", "10 Downing St, London SW1A 2AA"),
    ("sw1a2aa", "10 downing st london sw1a 2aa"),
    ("SW1A-2AA", "london SW1A2AA uk"),
    ("SW1A 2AA", "london sw1 a2aa"),
    ("SW1A 2AA", "london xsw1a 2aa"),
    ("SW1A 2AA", "london sw1a 2aab"),
    ("12345", "1 main st springfield 12345-6789"),
    ("12345", "1 main st springfield 123456"),
    ("75001", "12 rue de rivoli 75001 paris"),
    ("80331", "Marienplatz 1\n80331 München"),
    ("80331", "Marienplatz 1, 8033 1 München"),
    ("   ", "1 main st"),
    (None, "1 main st"),
    ("!!", "1 main st"),
    ("12345", None),
    ("12345", ""),
    ("12345", " \t　"),
    ("12345", "!!! ??? ###"),
    ("é1", "rue é 1"),
    ("1", "1"),
    ("1 1", "1 11"),
    ("11", "1 1"),
    ("a", "b a"),
    ("ab", "a b"),
    ("ab", "b a"),
    ("ab", "ba"),
    ("ÖSTRA", "östra 5"),
]


def test_postcode_status_equals_brute_force(spark):
    df = spark.createDataFrame(
        [(i, p, t) for i, (p, t) in enumerate(PAIRS)], "id int, postcode string, text string"
    )
    got = {r.id: r.status for r in df.select("id", postcode_status("postcode", "text").alias("status")).collect()}
    expected = {i: py_postcode_status(p, t) for i, (p, t) in enumerate(PAIRS)}
    assert got == expected
    assert expected[0] == expected[1] == expected[2] == expected[3] == "found"
    assert expected[4] == expected[5] == expected[7] == "missing"
    assert expected[11] == expected[12] == expected[13] == "no_postcode"
    assert expected[14] == expected[15] == expected[16] == expected[17] == "no_text"


def test_partner_postcode_consistency_equals_reference_sql(spark, data_root):
    for scale in ["sf0.001", "odd"]:
        folder = os.path.join(data_root, scale)
        got = sorted(tuple(r) for r in partners.partner_postcode_consistency(spark, folder).collect())
        con = duckdb.connect()
        path = os.path.join(folder, "partner_sites.parquet")
        con.execute(f"CREATE VIEW partner_sites AS SELECT * FROM read_parquet('{path}')")
        expected = sorted(con.execute(partners.PARTNER_POSTCODE_CONSISTENCY_SQL).fetchall())
        assert got == expected
        ids = [r[0] for r in got]
        assert len(ids) == len(set(ids))


def _py_joined(text, sep):
    from placewise.functions.text import py_tokens

    toks = py_tokens(text) or []
    return sep.join(toks) or None


def _py_check(declared, tagged):
    if declared is None:
        return "not_declared"
    if tagged is None:
        return "not_tagged"
    return "agrees" if declared == tagged else "disagrees"


def test_partner_site_quality_keeps_exactly_the_disagreeing_sites(spark, data_root):
    from placewise.plans import tagging

    folder = os.path.join(data_root, "sf0.001")
    got = {r.site_id: r for r in partners.partner_site_quality(spark, folder).collect()}
    wide = tagging.standardize_partner_sites(spark, folder).select("site_id", "postcode", "city")
    sites = {
        r.site_id: r
        for r in spark.read.parquet(os.path.join(folder, "partner_sites.parquet")).collect()
    }
    expected = {}
    for r in wide.collect():
        s = sites[r.site_id]
        pc = _py_check(_py_joined(s.postcode, ""), _py_joined(r.postcode, ""))
        cc = _py_check(_py_joined(s.city, " "), _py_joined(r.city, " "))
        if "disagrees" in (pc, cc):
            expected[r.site_id] = (pc, cc)
    assert {k: (v.postcode_check, v.city_check) for k, v in got.items()} == expected
    assert len(expected) < len(sites)
