"""Tagger: held-out accuracy, NULL/empty rules, map/long agreement, SQL function."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from placewise.functions.labels import LABELS
from placewise.operators.decode import DECODED_TOKENS, component_map, last_wins, long_components, tag, tag_batch
from placewise.operators.memm import CONTEXT_COLUMNS
from placewise.operators.tagger import sample_documents
from placewise.plans import tagging
from placewise.sources.store import Store


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def tables(spark, folder):
    return tagging.model_tables(spark, folder)


def test_held_out_f1_meets_bar(spark, folder):
    ev = tagging.evaluate_address_tagger(spark, folder).collect()
    tp = sum(r.tp for r in ev)
    fp = sum(r.fp for r in ev)
    fn = sum(r.fn for r in ev)
    assert 2 * tp / (2 * tp + fp + fn) >= 0.85
    assert all(r.label in LABELS for r in ev)


def test_truth_components_fixed_by_data(spark, folder):
    ev = tagging.evaluate_address_tagger(spark, folder).collect()
    tokens, docs = tagging._labelled(spark, folder)
    truth = tagging.truth_components(tokens, docs, "test").count()
    assert sum(r.tp + r.fn for r in ev) == truth


ROWS = [
    (1, "781 Franklin Ave, Brooklyn, NY 11216"),
    (2, None),
    (3, ""),
    (4, "   "),
    (5, "!!! ??? ###"),
    (6, "Hauptstraße 5, 80331 München, Deutschland"),
    (7, "Apt 5B, 120 E 96th St, New York, NY 10128"),
]


def test_null_empty_and_accents(spark, tables):
    df = spark.createDataFrame(ROWS, "id int, t string")
    got = {r.id: r for r in tag(df, "t", tables).withColumn("m", component_map(F.col("pairs"))).collect()}
    assert got[2].pairs is None and got[2].m is None
    for i in (3, 4, 5):
        assert got[i].pairs == [] and got[i].m == {}
    assert got[1].m.get("house_number") == "781"
    assert got[1].m.get("postcode") == "11216"
    assert any("münchen" in v for v in got[6].m.values())
    for r in got.values():
        if r.pairs:
            toks = " ".join(p.value for p in r.pairs).split(" ")
            assert all(p.label in LABELS for p in r.pairs)
            assert toks == [t for t in toks if t == t.lower()]


def test_repeated_label_last_wins(spark):
    # a hand-made pairs column with a repeated label
    df = spark.createDataFrame(
        [(1, [("road", "a st"), ("city", "x"), ("road", "b rd")]), (2, []), (3, None)],
        "id int, pairs array<struct<label:string,value:string>>",
    )
    rows = {r.id: r for r in df.select("id", component_map(F.col("pairs")).alias("m"), last_wins(F.col("pairs")).alias("l")).collect()}
    assert rows[1].m == {"city": "x", "road": "b rd"}
    assert rows[2].m == {} and rows[3].m is None
    longs = long_components(df, ["id"]).collect()
    assert [(r.pos, r.label) for r in longs if r.id == 1] == [(0, "road"), (1, "city"), (2, "road")]


def test_feed_laws(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert tagging.audit_long_vs_map(spark, folder).count() == 0
    assert tagging.unknown_parsed_labels(spark, folder).count() == 0
    cur = tagging.parse_address_map(spark, folder).count()
    cov = tagging.component_coverage(spark, folder).collect()
    assert len(cov) == 20 * len({r.source for r in cov})
    per = tagging.components_per_address(spark, folder)
    assert per.count() == cur
    buckets = tagging.bucket_value_by_postcode(spark, folder).collect()
    assert sum(r.records for r in buckets) == cur
    wide = tagging.standardize_address_feed(spark, folder)
    assert wide.count() == cur and all(x in wide.columns for x in LABELS)


def test_sql_table_function_equals_dataframe_job(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    sql_rows = tagging.sql_lateral_parse_components(spark, folder)
    sites = tagging.read_table(spark, folder, "partner_sites").select("site_id", "addr_text")
    df_rows = long_components(tag(sites, "addr_text", tagging.model_tables(spark, folder)), ["site_id"])
    a = sorted(tuple(r) for r in sql_rows.collect())
    b = sorted(tuple(r) for r in df_rows.select("site_id", "pos", "label", "value").collect())
    assert a == b
    assert spark.sql("SELECT count(*) FROM address_labels").first()[0] == 20
    assert spark.sql("SELECT * FROM parse_address_components(CAST(NULL AS STRING))").count() == 0


def test_memm_meets_bar_and_first_tagger(spark, folder):
    memm = tagging.train_memm_tagger(spark, folder).collect()
    ev = tagging.evaluate_address_tagger(spark, folder).collect()
    tp, fp, fn = (sum(getattr(r, k) for r in ev) for k in ("tp", "fp", "fn"))
    hmm_f1 = 2 * tp / (2 * tp + fp + fn)
    support = {r.label: r.support for r in memm}
    rows = tagging._train_rows(spark, folder)
    assert support == {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    model = tagging.memm_model(spark, folder)
    scores = tagging.held_out_scores(*tagging._labelled(spark, folder), model).collect()
    tp, fp, fn = (sum(getattr(r, k) for r in scores) for k in ("tp", "fp", "fn"))
    memm_f1 = 2 * tp / (2 * tp + fp + fn)
    assert memm_f1 >= 0.85 and memm_f1 >= hmm_f1 - 0.01


# Public example addresses with stable expectations: (text, equals, contains).
GOLDEN_PARSE = [
    ("781 Franklin Ave Crown Heights Brooklyn NY 11216",
     {"house_number": "781", "state": "ny", "postcode": "11216"}, {"road": "franklin ave"}),
    ("10 Downing Street, London SW1A 2AA, United Kingdom",
     {"country": "united kingdom", "city": "london"}, {}),
    ("Hauptstraße 5, 80331 München, Deutschland", {"postcode": "80331"}, {}),
    ("781 Franklin Ave, Brooklyn, NY 11216",
     {"house_number": "781", "state": "ny", "postcode": "11216"}, {"road": "franklin ave"}),
    ("1600 Pennsylvania Ave NW, Washington, DC 20500",
     {"house_number": "1600", "city": "washington", "road": "pennsylvania ave nw",
      "state": "dc", "postcode": "20500"}, {}),
    ("Apt 5B, 120 E 96th St, New York, NY 10128", {"unit": "apt 5b", "house_number": "120"}, {}),
    ("10 Downing St, London SW1A 2AA, United Kingdom", {"country": "united kingdom"}, {}),
]


def test_golden_parse_vectors(spark, tables):
    df = spark.createDataFrame(list(enumerate(t for t, _, _ in GOLDEN_PARSE)), "id int, t string")
    got = {r.id: r.m for r in tag(df, "t", tables).select("id", component_map(F.col("pairs")).alias("m")).collect()}
    for i, (text, equals, contains) in enumerate(GOLDEN_PARSE):
        m = got[i]
        for label, value in equals.items():
            assert m.get(label) == value, (text, label, m)
        for label, part in contains.items():
            assert part in (m.get(label) or ""), (text, label, m)
    assert "country" not in got[3] and len(got[3]) >= 4
    assert any("münchen" in v for v in got[2].values())
    one_word = tag(spark.createDataFrame([(1, "Brooklyn")], "id int, t string"), "t", tables).first()
    assert len(one_word.pairs) >= 1


def test_golden_expand_vectors(spark, folder):
    from placewise.operators.expand import expand
    from placewise.plans import inputs

    df = spark.createDataFrame([(1, "120 E 96th St"), (2, ""), (3, "   "), (4, None)], "id int, t string")
    got = {r.id: r.expansions for r in expand(df, "t", inputs.dictionary(spark, folder), "id").collect()}
    assert "120 east 96th street" in got[1]
    assert any("east" in e for e in got[1]) and any("street" in e for e in got[1])
    assert all(e == e.lower() for e in got[1])
    assert got[2] == [] and got[3] == [] and got[4] is None


def test_memm_serves_the_tagging_jobs(spark, folder):
    memm = {r.record_key: r.components for r in tagging.parse_address_map(spark, folder, tagger="memm").collect()}
    hmm = {r.record_key: r.components for r in tagging.parse_address_map(spark, folder).collect()}
    assert set(memm) == set(hmm)
    assert all((m is None) == (hmm[k] is None) for k, m in memm.items())
    assert all(m == {} for k, m in memm.items() if hmm[k] == {})
    long = tagging.parse_address_components_long(spark, folder, tagger="memm")
    assert long.where(~F.col("label").isin(*LABELS)).count() == 0
    city = {r.record_key: r.value for r in tagging.extract_city(spark, folder, tagger="memm").collect()}
    assert city == {k: (None if m is None else m.get("city")) for k, m in memm.items()}


def test_repeated_components_match_by_value(spark):
    schema = "doc_id long, pos int, label string, value string"
    truth = spark.createDataFrame([(1, 0, "road", "a"), (1, 3, "road", "a"), (1, 5, "city", "b")], schema)
    predicted = spark.createDataFrame([(1, 0, "road", "a"), (1, 4, "city", "c"), (2, 0, "city", "b")], schema)
    got = {r.label: (r.tp, r.fp, r.fn) for r in tagging.score_components(truth, predicted).collect()}
    assert got == {"road": (2, 0, 0), "city": (0, 2, 1)}


def test_a_large_corpus_is_sampled_by_whole_documents(spark):
    rows = spark.range(4000).selectExpr("id div 2 as doc_id", "id % 2 as pos")
    assert sample_documents(rows, 2000).count() == 4000
    sizes = [r["count"] for r in sample_documents(rows, 500).groupBy("doc_id").count().collect()]
    assert set(sizes) == {2} and 400 < len(sizes) < 600


def test_component_jobs_agree_with_the_parsed_map(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert tagging.audit_long_vs_map(spark, folder).count() == 0
    maps = [r.components or {} for r in tagging.parse_address_map(spark, folder).collect()]
    cities = Counter(m["city"] for m in maps if "city" in m)
    pairs = Counter((m["city"], m["state"]) for m in maps if "city" in m and "state" in m)
    got = {(r.city, r.state): (r.records, r.share) for r in tagging.city_state_pairs(spark, folder).collect()}
    assert got == {k: (n, n / cities[k[0]]) for k, n in pairs.items()}
    buckets = {r.postcode: r.records for r in tagging.bucket_value_by_postcode(spark, folder).collect()}
    assert buckets == Counter(m.get("postcode") for m in maps)


def test_context_table_is_all_the_discriminative_tagger_learns_from(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    tokens, docs = tagging._labelled(spark, folder)
    train = {r.doc_id for r in docs.where("split = 'train'").collect()}
    by_doc = {}
    for r in set(tokens.collect()):
        if r.doc_id in train:
            by_doc.setdefault(r.doc_id, []).append(r)
    expected = Counter()
    for rows in by_doc.values():
        rows.sort(key=lambda r: r.pos)
        for before, r, after in zip([None, *rows], rows, [*rows[1:], None]):
            if r.label not in LABELS:
                continue
            shape = "".join("9" if c.isdecimal() else "a" if unicodedata.category(c)[0] in "LM" else c for c in r.token)
            previous = before.label if before and before.label in LABELS else None
            expected[
                r.doc_id, r.pos, r.label, r.token, shape, r.comma_after, before and before.token,
                before and before.comma_after, previous, after and after.token,
            ] += 1
    got = tagging.train_memm_tagger_features(spark, folder, scratch)
    assert got.columns == list(CONTEXT_COLUMNS)
    assert Counter(tuple(r) for r in got.collect()) == expected
    scores = Store(spark, scratch).read("scores").collect()
    tp, fp, fn = (sum(getattr(r, k) for r in scores) for k in ("tp", "fp", "fn"))
    assert 2 * tp / (2 * tp + fp + fn) >= 0.85


def test_comparison_counts_each_record_once_per_label(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    first = {r.record_key: r.components or {} for r in tagging.parse_address_map(spark, folder).collect()}
    second = {r.record_key: r.components or {} for r in tagging.parse_address_map(spark, folder, "memm").collect()}
    rows = tagging.compare_taggers_on_feed(spark, folder, scratch).collect()
    assert [r.label for r in sorted(rows, key=lambda r: LABELS.index(r.label))] == list(LABELS)
    differences = set()
    for r in rows:
        pairs = [(k, m.get(r.label), second[k].get(r.label)) for k, m in first.items()]
        assert r.records == len(first) == r.same + r.changed + r.lost + r.gained + r.absent
        assert r.same == sum(a is not None and a == b for _, a, b in pairs)
        assert r.changed == sum(a is not None and b is not None and a != b for _, a, b in pairs)
        assert r.lost == sum(a is not None and b is None for _, a, b in pairs)
        assert r.gained == sum(a is None and b is not None for _, a, b in pairs)
        differences |= {(k, r.label, a, b) for k, a, b in pairs if a != b}
    written = Store(spark, scratch).read("differences")
    got = {(r.record_key, r.label, r.old_value, r.new_value) for r in written.collect()}
    assert got == differences and written.count() == len(differences) > 0


def test_retrained_tagger_serves_only_if_it_proves_itself(spark, folder, scratch):
    examples = spark.createDataFrame(
        [("postcode", "10 Downing St, London SW1A 2AA, UK"), ("city", "Apt 5B 120 E 96th St New York NY 10128")],
        "label string, t string",
    )

    def found():
        tagged = tagging.tag_with(spark, folder, examples, "t", scratch)
        return {r.label: component for r in tagged.collect() for component in [dict(r.pairs).get(r.label)]}

    with pytest.raises(ValueError, match="no tagger is in service"):
        found()
    tagging.retrain_tagger_more_styles(spark, folder, scratch, least=1.01)
    old = tag(examples, "t", tagging.memm_model(spark, folder)).collect()
    assert found() == {r.label: dict(r.pairs).get(r.label) for r in old}
    assert found() != {"postcode": "sw1a 2aa", "city": "new york"}

    rows = tagging.retrain_tagger_more_styles(spark, folder, scratch).collect()
    assert found() == {"postcode": "sw1a 2aa", "city": "new york"}
    for corpus in ("base", "more"):
        own = [r for r in rows if r.corpus == corpus]
        assert sum(r.new_f1 * r.support for r in own) / sum(r.support for r in own) >= 0.95
    assert sum(r.support for r in rows if r.corpus == "base") == tagging.truth_components(*tagging._labelled(spark, folder)).count()
    cities = tagging.extract_city(spark, folder, tagger=scratch)  # tagging jobs take the tagger in service
    assert cities.where("value like '% %'").count() > 0


def test_few_tokens_are_decoded_at_once():
    sizes = []

    class Roads:
        def paths(self, tokens, commas):
            sizes.append(len(tokens) * max(map(len, tokens)))
            return [[LABELS.index("road")] * len(row) for row in tokens]

    texts = [["a"] * n for n in (3, 600, 900) for _ in range(200)]
    found = tag_batch(Roads(), texts, [[False] * len(t) for t in texts])
    assert [p[0]["value"] for p in found] == [" ".join(t) for t in texts]
    assert max(sizes) <= DECODED_TOKENS
