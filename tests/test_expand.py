"""Expansion against a brute-force cross product, including the 256 cap."""

from __future__ import annotations

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from placewise.functions.text import py_squeeze
from placewise.operators.dictionary import ambiguous_abbreviations, clean_dictionary
from placewise.operators.expand import (
    BATCH_CHARACTERS,
    CAP,
    expand,
    expand_long,
    in_small_batches,
    smallest_spellings,
)

ALTS = st.lists(
    st.lists(st.sampled_from(["a", "ab", "a b", "b", "ba", "c", "b c", "x y z", "z"]), min_size=1, max_size=3),
    min_size=1,
    max_size=6,
)


@settings(max_examples=200, deadline=None)
@given(ALTS, st.integers(min_value=1, max_value=20))
def test_smallest_spellings_is_sorted_prefix_of_full_product(alts, k):
    full = sorted({" ".join(c) for c in itertools.product(*alts)})
    assert smallest_spellings(alts, k) == full[:k]


RAW_DICTIONARY = [
    ("St", "Street", "en", "street_type"),
    (" st ", "saint", "en", "title"),
    ("St.", "Street", "en", "street_type"),
    ("n", "north", "en", "direction"),
    ("N", "NORTH", "en", "direction"),
    ("nw", "north   west", None, "direction"),
    ("nw", "northwest", None, "direction"),
    ("ave", "avenue ", "en", "street_type"),
    ("", "street", "en", "street_type"),
    ("p o", "post office", "en", "po_box"),
    ("inc", None, "en", "other"),
    ("gdns", "  ", "en", "street_type"),
]


def _brute(text, spellings):
    if text is None:
        return None, None
    import regex

    toks = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.strip().lower())
    if not toks:
        return [], False
    alts = [sorted({t, *spellings.get(t, [])}) for t in toks]
    full = sorted({" ".join(c) for c in itertools.product(*alts)})
    return full[:CAP], len(full) > CAP


def test_clean_dictionary_rules(spark):
    df = spark.createDataFrame(RAW_DICTIONARY, "abbreviation string, expansion string, lang string, kind string")
    clean = {(r.abbreviation, r.expansion) for r in clean_dictionary(df).collect()}
    assert clean == {
        ("st", "street"),
        ("st", "saint"),
        ("n", "north"),
        ("nw", "north west"),
        ("nw", "northwest"),
        ("ave", "avenue"),
    }
    amb = {r.abbreviation: list(r.expansions) for r in ambiguous_abbreviations(clean_dictionary(df)).collect()}
    assert amb == {"st": ["saint", "street"], "nw": ["north west", "northwest"]}
    assert py_squeeze("north   west") == "north west"


def test_expand_matches_brute_force_with_odd_rows(spark):
    dictionary = spark.createDataFrame(RAW_DICTIONARY, "abbreviation string, expansion string, lang string, kind string")
    clean = clean_dictionary(dictionary)
    spellings = {}
    for r in clean.collect():
        spellings.setdefault(r.abbreviation, []).append(r.expansion)
    long_note = "12 N St, " + " ".join(["st n nw ave"] * 12)
    texts = [
        "120 N Main St",
        "  120 NORTH MAIN STREET ",
        None,
        "",
        "   ",
        "!!! ??? ###",
        "nw nw nw nw nw",
        long_note,
        "St St St St St St St St St",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r.id: r for r in expand(df, "t", clean, "id").collect()}
    for i, t in enumerate(texts):
        exp, trunc = _brute(t, spellings) if i != 7 else (None, None)
        if i == 7:
            # too many combinations to enumerate: check the prefix property instead
            assert got[i].expansions_truncated is True
            assert len(got[i].expansions) == CAP
            assert got[i].expansions == sorted(got[i].expansions)
            assert got[i].full_count > CAP
            continue
        assert got[i].expansions == exp, t
        assert got[i].expansions_truncated == trunc, t
    assert got[8].expansions_truncated is True


def test_join_plan_equals_map_plan(spark, monkeypatch):
    from placewise.operators import expand as ex

    dictionary = spark.createDataFrame(RAW_DICTIONARY, "abbreviation string, expansion string, lang string, kind string")
    clean = clean_dictionary(dictionary)
    texts = ["120 N Main St", None, "", "nw ave 5", "St St St St St St St St St"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    a = {r.id: (r.expansions, r.expansions_truncated) for r in ex.expand(df, "t", clean, "id").collect()}
    monkeypatch.setattr(ex, "load_spellings", lambda clean_dict: None)
    b = {r.id: (r.expansions, r.expansions_truncated) for r in ex.expand(df, "t", clean, "id").collect()}
    assert a == b
    # Past the broadcast bound the token join is salted; every token is "hot"
    # with these thresholds.
    monkeypatch.setattr(ex, "JOIN_PLAN_BROADCAST_ROWS", 0)
    c = {r.id: (r.expansions, r.expansions_truncated)
         for r in ex.expand(df, "t", clean, "id", share=1e-9, min_rows=1).collect()}
    assert a == c


def test_search_does_not_repeat_positions():
    from placewise.operators.expand import smallest_spellings

    found = smallest_spellings([["a", "a a"]] * 40, 5)
    assert found == [" ".join(["a"] * n) for n in range(40, 45)]


def test_large_dictionary_gives_the_same_spellings_in_batch_and_sql(spark):
    from placewise.operators.dictionary import load_spellings
    from placewise.sql import py_expansions

    # Made-up abbreviations beside the known ones.
    more = spark.range(25_000).selectExpr(
        "concat('w', id) AS abbreviation", "concat('word ', id) AS expansion", "'en' AS lang", "'other' AS kind"
    )
    known = spark.createDataFrame(RAW_DICTIONARY, "abbreviation string, expansion string, lang string, kind string")
    clean = clean_dictionary(known.unionByName(more))
    spellings = load_spellings(clean)
    texts = ["12 N Main St", "w7 w24999 W25000", None, "", *(f"{i} w{i} nw é" for i in range(2_000))]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    got = {r.id: r.expansions for r in expand(df, "t", clean).collect()}
    assert got == {i: py_expansions(t, spellings) for i, t in enumerate(texts)}
    assert got[1] == ["w7 w24999 w25000", "w7 word 24999 w25000", "word 7 w24999 w25000", "word 7 word 24999 w25000"]


def test_spellings_are_handed_on_in_small_batches():
    lists = [None, [], *[[str(i) * 1000] * CAP for i in range(100)]]
    batches = list(in_small_batches(lists))
    assert [x for b in batches for x in b.to_pylist()] == lists
    assert max(b.nbytes for b in batches) < 2 * BATCH_CHARACTERS


def test_long_spellings_are_searched_once(spark):
    dictionary = spark.createDataFrame(RAW_DICTIONARY, "abbreviation string, expansion string, lang string, kind string")
    texts = [(1, "5 N St"), (1, "5 N St"), (2, None), (3, ""), (4, "?!"), (None, "7 Elm"), (None, None)]
    rows = spark.createDataFrame(texts, "id int, t string")
    long = expand_long(expand(rows, "t", clean_dictionary(dictionary)), ["id"])
    found = ["5 n saint", "5 n st", "5 n street", "5 north saint", "5 north st", "5 north street"]
    assert sorted(map(tuple, long.where("id is not null").collect())) == sorted([(1, x) for x in found] * 2)
    assert [tuple(r) for r in long.where("id is null").collect()] == [(None, "7 elm")]
    assert long._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
