"""Mined abbreviations, duplicate sites, recovered addresses and inferred countries against brute force."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from placewise.functions.text import py_tokens
from placewise.plans import inputs, partners, recovery
from placewise.plans.feed import FEED_COLUMNS, ingest_address_feed
from placewise.sources.store import Store
from placewise.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def has_digit(token):
    return any(c.isdecimal() for c in token)


def site_fields(site):
    def joined(value, by):
        return by.join(py_tokens(value) or []) or None

    tokens = set(py_tokens(site.addr_text) or [])
    return {
        "postcode": joined(site.postcode, ""), "city": joined(site.city, " "), "country": joined(site.country_code, " "),
        "numbers": frozenset(t for t in tokens if has_digit(t)) or None,
        "words": frozenset(t for t in tokens if not has_digit(t)) or None,
    }


def test_duplicate_sites_equal_brute_force(spark, odd, scratch):
    sites = sorted((r.site_id, site_fields(r)) for r in read_table(spark, odd, "partner_sites").collect())
    pairs = {}
    for i, (a, x) in enumerate(sites):
        for b, y in sites[i + 1 :]:
            same = {f: None if x[f] is None or y[f] is None else x[f] == y[f] for f in x}
            if same["words"] is not None:
                same["words"] = 2 * len(x["words"] & y["words"]) >= len(x["words"] | y["words"])
            if same["postcode"] or same["numbers"]:
                pairs[a, b] = same
    share, match, other = 0.5, dict.fromkeys(sites[0][1], 0.9), dict.fromkeys(sites[0][1], 0.1)

    def probability(same):
        m, o = share, 1 - share
        for f, s in same.items():
            if s is not None:
                m *= match[f] if s else 1 - match[f]
                o *= other[f] if s else 1 - other[f]
        return m / (m + o)

    def kept(x):
        return min(max(x, 1e-6), 1 - 1e-6)

    for _ in range(100):
        found = [(same, probability(same)) for same in pairs.values()]
        share = kept(sum(p for _, p in found) / len(found))
        for f in match:
            for rates, weight in ((match, lambda p: p), (other, lambda p: 1 - p)):
                total = sum(weight(p) for same, p in found if same[f] is not None)
                if total:
                    rates[f] = kept(sum(weight(p) for same, p in found if same[f]) / total)
    got = {(r.site_a, r.site_b): r.probability for r in partners.score_duplicate_partner_sites(spark, odd, scratch).collect()}
    assert got.keys() == pairs.keys() and len(got) > 10
    assert all(math.isclose(got[k], probability(same), abs_tol=1e-6) for k, same in pairs.items())
    estimates = {r.field: r.among_matches for r in Store(spark, scratch).read("estimates").collect()}
    assert math.isclose(estimates[None], share, abs_tol=1e-6) and len(estimates) == 6


def test_recovered_addresses_equal_brute_force(spark, odd, scratch):
    feed = ingest_address_feed(spark, odd).collect()
    known = defaultdict(set)
    for r in feed:
        tokens = tuple(py_tokens(r.addr_text) or ())
        if r.status == "ok" and any(map(has_digit, tokens)) and not all(map(has_digit, tokens)):
            known[tokens].add(r.record_key)
    sizes = sorted({len(t) for t in known}, reverse=True)
    expected = {}
    for r in feed:
        if r.status == "too_long":
            tokens = tuple(py_tokens(r.addr_text))
            runs = ((i, tokens[i : i + n]) for n in sizes for i in range(len(tokens) - n + 1))
            at, run = next(((i, run) for i, run in runs if run in known), (None, None))
            expected[r.feed_seq] = (r.record_key, run and " ".join(run), at, len(known[run]) if run else 0)
    got = recovery.recover_quarantined_addresses(spark, odd, scratch)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected
    assert any(address for _, address, _, _ in expected.values())
    recovered = Store(spark, scratch).read("recovered")
    assert recovered.columns == FEED_COLUMNS
    assert {r.feed_seq: r.addr_text for r in recovered.collect()} == {k: v[1] for k, v in expected.items() if v[1]}


def test_only_overlong_deliveries_are_searched_for_copies(spark, odd, scratch, monkeypatch):
    """All texts are made up; every delivery comes twice."""
    notes = "ring the bell and wait " * 50
    texts = [
        ("a", "12 Elm St"), ("b", "12, elm st."), ("b", "12 ELM ST"), (None, "12 elm st"), (None, "9 Oak Rd"), ("c", "12 Elm St Apt 4"),
        ("d", None), ("e", ""), ("f", "?!"), ("g", "12 34"), ("h", "Elm St"),
        ("x", f"{notes} 12 Elm St {notes} 12 Elm St"), ("y", f"9 oak rd 12 elm st apt 4 {notes}"), ("z", f"{notes} 12 34"),
        (None, f"{notes} 9 Oak Rd"),
    ]
    feed = read_table(spark, odd, "address_feed")
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(texts)] * 2, "feed_seq long, record_key string, addr_text string")
    rows.select(
        *[F.col(c) if c in rows.columns else F.lit(None).cast(feed.schema[c].dataType).alias(c) for c in feed.columns]
    ).write.parquet(f"{scratch}/address_feed.parquet")
    compared, validate = [], recovery.validate_deliveries
    monkeypatch.setattr(recovery, "validate_deliveries", lambda df: compared.append(df) or validate(df))
    got = recovery.recover_quarantined_addresses(spark, scratch, f"{scratch}/store").collect()
    assert sorted(map(tuple, got)) == [
        (11, "x", "12 elm st", 250, 2), (12, "y", "12 elm st apt 4", 3, 1), (13, "z", None, None, 0), (14, None, "9 oak rd", 250, 0),
    ]
    assert sorted(r.feed_seq for df in compared for r in df.collect()) == [11, 11, 12, 12, 13, 13, 14, 14]


def test_countries_are_inferred_from_the_text(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = recovery.fill_missing_country(spark, folder)
    both = rows.where("stated is not null and inferred is not null")
    assert both.where("stated = inferred").count() >= 0.95 * both.count() > 1000
    texts = inputs.current(spark, folder).select("record_key", "addr_text")
    per_text = rows.join(texts, "record_key").groupBy("addr_text").agg(F.count_distinct("inferred").alias("n"), F.count("*").alias("all"))
    assert per_text.where("n > 1").isEmpty()
    for r in rows.join(texts, "record_key").collect():
        assert (r.inferred is None) == (not py_tokens(r.addr_text))
        assert r.country == (r.stated or r.inferred)


def test_stated_countries_are_read_from_their_letters(spark):
    hints = {" U.S.A. ": "US", "United Kingdom": "GB", "de ": "DE", "FR": "FR", "": None, "Spain": None, None: None}
    rows = spark.createDataFrame([(h,) for h in hints], "hint string")
    got = {r.hint: r.c for r in rows.select("hint", recovery.stated_country(F.col("hint")).alias("c")).collect()}
    assert got == hints
