"""SQL scalar functions agree with the DataFrame jobs they stand for."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from placewise.operators.decode import component_map, long_components, tag
from placewise.operators.dictionary import load_spellings
from placewise.operators.expand import expand
from placewise.plans import inputs, tagging
from placewise.sql import EXTRACTED_LABELS, register

# Hand-made texts: NULL, empty, blank, punctuation only, accents, repeats.
ODD_TEXTS = [
    None,
    "",
    " \t　",
    "!!! ??? ###",
    "12 N Main St, Springfield, IL 62701",
    "Flat 3, 10 Downing St, London SW1A 2AA",
    "Marienplatz 1, 80331 München",
    "st st st st st st st st st st",
    "5 rue de la Paix 75002 Paris France",
]


def test_sql_functions_equal_dataframe_jobs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    model = tagging.model_tables(spark, folder)
    clean = inputs.dictionary(spark, folder)
    register(spark, model, load_spellings(clean))
    cur = inputs.current(spark, folder).select("record_key", "addr_text")
    odd = spark.createDataFrame(
        [(f"odd-{i}", t) for i, t in enumerate(ODD_TEXTS)], "record_key string, addr_text string"
    )
    rows = cur.unionByName(odd)
    rows.createOrReplaceTempView("addresses")
    extract_cols = ", ".join(f"address_{x}(addr_text) AS {x}" for x in EXTRACTED_LABELS)
    via_sql = spark.sql(
        f"SELECT record_key, parse_address(addr_text) AS m, expand_address(addr_text) AS e, "
        f"{extract_cols} FROM addresses"
    )
    got = {r.record_key: r for r in via_sql.collect()}

    mapped = tag(rows, "addr_text", model).select(
        "record_key", component_map(F.col("pairs")).alias("m")
    )
    want_m = {r.record_key: r.m for r in mapped.collect()}
    want_e = {
        r.record_key: r.expansions
        for r in expand(rows, "addr_text", clean, "record_key").collect()
    }
    assert set(got) == set(want_m) == set(want_e)
    for k, r in got.items():
        assert r.m == want_m[k], k
        assert r.e == want_e[k], k
        for label in EXTRACTED_LABELS:
            assert getattr(r, label) == (None if r.m is None else r.m.get(label)), (k, label)
    assert got["odd-0"].m is None and got["odd-0"].e is None
    assert got["odd-1"].m == {} and got["odd-1"].e == []
    assert got["odd-2"].m == {} and got["odd-3"].e == []
    assert got["odd-3"].city is None


def test_sql_address_functions_job(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = tagging.sql_address_functions(spark, folder)
    assert out.columns[:3] == ["record_key", "components", "expansions"]
    rows = out.collect()
    assert len(rows) == inputs.current(spark, folder).count()
    for r in rows:
        for label in EXTRACTED_LABELS:
            assert getattr(r, label) == (None if r.components is None else r.components.get(label))


def test_label_table_function_lists_the_vocabulary(spark, data_root):
    import duckdb

    folder = os.path.join(data_root, "odd")
    got = {r.label: r.tokens for r in tagging.sql_address_labels(spark, folder).collect()}
    assert set(got) == {r.label for r in spark.sql("SELECT label FROM address_labels").collect()}
    con = duckdb.connect()
    con.sql(f"CREATE VIEW labelled_tokens AS FROM '{folder}/labelled_tokens.parquet'")
    assert got == dict(con.sql(tagging.SQL_ADDRESS_LABELS_SQL).fetchall())


def test_table_function_decodes_batches_and_takes_any_tagger(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "id int, addr_text string")
    rows.createOrReplaceTempView("odd_addresses")
    for model in (tagging.model_tables(spark, folder), tagging.memm_model(spark, folder)):
        register(spark, model)
        got = spark.sql("SELECT a.id, c.* FROM odd_addresses a, LATERAL parse_address_components(a.addr_text) c")
        expected = long_components(tag(rows, "addr_text", model), ["id"])
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" in plan and "UDTF" not in plan and "Join" not in plan
    one = spark.sql("SELECT label, value FROM parse_address_components('781 Franklin Ave, Brooklyn, NY 11216')")
    assert ("postcode", "11216") in [tuple(r) for r in one.collect()]
