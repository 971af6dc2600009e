"""Normalisation and tokenisation agree with Python's str.strip / str.lower."""

from __future__ import annotations

import regex
from placewise.functions.text import (
    TOKEN_PATTERN,
    blank_to_null,
    normalize,
    squeeze_whitespace,
    tokenize,
)

WHITESPACE = [chr(c) for c in range(0x110000) if chr(c).isspace()]
NOT_WHITESPACE = ["​", "﻿", "᠎", "\x00"]


def test_strip_matches_python_for_every_whitespace_character(spark):
    assert len(WHITESPACE) == 29
    texts = [w + "a b" + w for w in WHITESPACE] + [n + "a b" + n for n in NOT_WHITESPACE]
    texts += ["  ABC\n", "ÀÉ ß Σ", "", "   ", "\t　\xa0", None, "München  Straße"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    got = {r.i: r.n for r in df.select("i", normalize("x").alias("n")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (None if t is None else t.strip().lower()), repr(t)


def test_normalize_is_idempotent_and_case_blind(spark):
    df = spark.createDataFrame([("  Flat 12B, 48 N Velmor Rd ",), ("FLAT 12b, 48 n velmor RD",)], "x string")
    rows = df.select(normalize("x").alias("a"), normalize(normalize("x")).alias("b")).collect()
    assert all(r.a == r.b for r in rows)
    assert rows[0].a == rows[1].a


def test_tokens_example_and_edge_rows(spark):
    texts = ["  Flat 12B, 48 N Velmor Rd ", "!!! ??? ###", "", "   ", None, "Hauptstraße 5, 80331 München"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    got = {r.i: r.t for r in df.select("i", tokenize(normalize("x")).alias("t")).collect()}
    assert got[0] == ["flat", "12b", "48", "n", "velmor", "rd"]
    assert got[1] == [] and got[2] == [] and got[3] == []
    assert got[4] is None
    assert got[5] == ["hauptstraße", "5", "80331", "münchen"]
    rx = regex.compile(TOKEN_PATTERN)
    for i, t in enumerate(texts):
        if t is not None:
            assert got[i] == rx.findall(t.strip().lower())


def test_squeeze_and_hint_folding(spark):
    df = spark.createDataFrame([("a 　\t b",), (" us ",), ("\xa0",), (None,)], "x string")
    rows = df.select(squeeze_whitespace("x").alias("s"), blank_to_null("x").alias("h")).collect()
    assert rows[0].s == "a b"
    assert [r.h for r in rows] == ["A 　\t B", "US", None, None]
