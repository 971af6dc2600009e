"""The whole cleaning pipeline on a small corpus with one case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n, syllables):
    """Invented words; each language has syllables of its own."""
    return " ".join("".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n))


def corpus(rng):
    """Clean documents of two languages, then one case for each stage, made up for the test."""
    kinds = {"aa": ["tha", "ren", "ist", "ou", "wer", "ly"], "bb": ["ció", "que", "za", "rro", "lla", "y"]}
    docs = [(i, prose(rng, 80, kinds["aa" if i % 2 else "bb"]), "aa" if i % 2 else "bb") for i in range(60)]
    copy = docs[1][1].split()
    copy[40] = "changed"
    line = prose(rng, 20, kinds["aa"])
    item = prose(rng, 30, kinds["bb"])
    docs += [
        (100, " ".join(copy), "aa"),
        (101, f"{line}\n{prose(rng, 60, kinds['aa'])}", "aa"),
        (102, f"{prose(rng, 60, kinds['aa'])}\n{line}", "aa"),
        (103, f"{prose(rng, 50, kinds['bb'])} {item}", "bb"),
        (104, None, None), (105, "", "aa"), (106, "123 456 !!!", None), (107, docs[2][1], "bb"),
    ]
    return docs, line, item


def test_each_stage_removes_its_case_and_keeps_clean_documents(spark, scratch):
    docs, line, item = corpus(random.Random(9))
    rows = [(i, t, lang, "web", len(t or "")) for i, t, lang in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "language", "repeated lines", "near duplicates", "benchmark", "packing"
    ]
    gone = {"language": {104, 105, 106}, "repeated lines": {107}, "near duplicates": {100}, "benchmark": {103}}
    stage_docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = {i for i, _, _ in docs}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_docs = stage(spark, stage_docs, scratch).checkpoint()
        left -= gone[name]
        assert {r.doc_id for r in stage_docs.collect()} == left, name
        assert stage_docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        if name == "repeated lines":
            texts = {r.doc_id: r.text for r in stage_docs.collect()}
            assert line in texts[101] and line not in texts[102]
            assert all(texts[i] == t for i, t, _ in docs[:60])

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == left
    for sequence in {r.sequence_id for r in packed}:
        at = 0
        for r in sorted((r for r in packed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096


def test_an_empty_corpus_packs_nothing(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert not corpus_pipeline.run(spark, scratch).collect()
