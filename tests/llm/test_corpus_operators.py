"""The corpus operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placewise.llm import (
    context_mixing,
    decontamination,
    embeddings,
    language,
    near_duplicates,
    packing,
    quality,
    repeated_lines,
    repeated_passages,
    toxicity,
)

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def rng():
    return random.Random(7)


def prose(rng, n, letters="abcdefghij"):
    """Invented words."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def odd_rows(rng):
    """Null, empty, blank and repeated texts, one very long text, and ties."""
    long = prose(rng, 30_000)
    return [None, "", " \n\t", "x", "x", long, long, "é ß ü", "!!! ???"]


def collect(df, key):
    return {r[key]: r for r in df.collect()}


def shingle_set(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def components(ids, linked):
    name = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            if name[a] != low or name[b] != low:
                name[a] = name[b] = low
                changed = True
    return name


def near_copies(rng, groups=6, size=8):
    out = []
    for _ in range(groups):
        base = prose(rng, 120).split()
        for k in range(size):
            words = list(base)
            for _ in range(k):
                words[rng.randrange(len(words))] = prose(rng, 1)
            out.append(" ".join(words))
    return out


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, rng, size, percent):
    texts = [*near_copies(rng), *odd_rows(rng)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("id", F.lit("clash"))
    got = collect(near_duplicates.near_duplicates(docs, size, percent), "doc_id")
    sets = [shingle_set(t, size) for t in texts]
    linked = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    name = components(range(len(sets)), linked)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), name[i], name[i] == i) for i, s in enumerate(sets)
    }


def test_repeated_lines_keep_the_first_copy_only(spark):
    long = "one two three four five six seven eight nine ten eleven"
    rows = [
        (1, f"first\n{long}\nend"), (2, f"second\n{long}"), (3, long),
        (4, "a b c d\ne f g h\ni j k l\nown"), (5, "x\na b c d\ne f g h\ni j k l"),
        (6, "a b c d\nnew line"), (7, None), (8, ""), (9, f"{long}\n{long}"),
    ]
    docs = spark.createDataFrame(rows, DOCS).withColumn("pos", F.lit(1))
    got = repeated_lines.without_repeated_lines(docs)
    assert got.columns == ["doc_id", "pos", "text", "removed_lines"]
    assert {r.doc_id: r.text for r in got.collect()} == {
        1: f"first\n{long}\nend", 2: "second", 3: "", 4: rows[3][1], 5: "x", 6: rows[5][1], 7: None, 8: "", 9: "",
    }


def test_short_lines_in_many_documents_are_removed(spark):
    texts = [f"own {i}\nAll rights reserved.\n}}\n\n" + "Page two\n" * (i < 6) + f"end {i}" for i in range(7)]
    got = repeated_lines.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), DOCS))
    assert {r.doc_id: r.text for r in got.collect()} == {
        i: t if i == 0 else t.replace("All rights reserved.\n", "") for i, t in enumerate(texts)
    }


@pytest.mark.parametrize("line", ["\t".join("abcdefghijk"), "本网站的所有内容均受版权保护未经许可不得转载", "\u3000".join("éabcdefghij")])
def test_lines_without_plain_spaces_are_weighed(spark, line):
    docs = spark.createDataFrame([(1, f"one\n{line}"), (2, f"two\n{line}")], DOCS)
    assert collect(repeated_lines.without_repeated_lines(docs), "doc_id")[2].text == "two"


def brute_passages(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for b in raw:
        for i in range(len(b) - length + 1):
            seen[b[i : i + length]] = seen.get(b[i : i + length], 0) + 1
    out = []
    for b in raw:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(bytes(np.frombuffer(b, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize("part_kinds", [repeated_passages.PART_KINDS, 5])
def test_repeated_passages_equal_brute_force(spark, rng, monkeypatch, part_kinds):
    monkeypatch.setattr(repeated_passages, "PART_KINDS", part_kinds)  # 5 cuts the shared tokens into parts
    shared = [prose(rng, n) for n in (12, 20, 60)]
    texts = [None, "", "short", "ab" * 300, "é" * 120, "é" * 90]
    for _ in range(40):
        texts.append(" ".join([prose(rng, rng.randint(0, 30)), rng.choice(shared), prose(rng, 15), rng.choice(shared)]))
    texts += texts[-2:]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("doc", F.lit("clash"))
    got = collect(repeated_passages.without_repeated_passages(docs, length=64), "doc_id")
    assert [bytes(got[i].kept) for i in range(len(texts))] == brute_passages(texts, 64)


def test_multikey_quicksort_orders_rows():
    tokens = np.random.default_rng(1).integers(0, 300, (200_000, 2)).astype(np.uint64)
    got = tokens[repeated_passages.multikey_quicksort(tokens)]
    assert (got == tokens[np.lexsort(tokens.T[::-1])]).all()


def test_benchmark_items_are_found_and_clean_text_is_not(spark, rng):
    items = [prose(rng, n) for n in (15, 30, 59)]
    changed = items[1].split()
    changed[1] = "other"
    texts = [
        f"{prose(rng, 40)} {items[0].upper()}, {prose(rng, 9)}", f"{prose(rng, 3)} {' '.join(changed)} {prose(rng, 50)}",
        items[2], prose(rng, 300), " ".join(items[2].split()[:20]), *odd_rows(rng),
    ]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "two words")], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("item_id", F.lit("clash"))
    got = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 0), (1, 1), (2, 2)}
    assert {r.doc_id: r.first_word for r in got} == {0: 40, 1: 3, 2: 0}
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_benchmark_similarity_does_not_depend_on_blocks(spark, monkeypatch):
    rng = random.Random(3)
    own, task = [prose(rng, 80) for _ in range(10)], prose(rng, 12)
    benchmark = spark.createDataFrame([(i, f"{t} {task}") for i, t in enumerate(own)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{t} {prose(rng, 12)}") for i, t in enumerate(own)], DOCS)
    for at_once in (5_000, 2):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
        got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_matches(docs, benchmark, 0.75).collect()}
        assert sorted(got) == [(i, i) for i in range(10)]
        assert min(got.values()) >= 76 / (76 + 16 + 0.8) - 1e-9


def test_pieces_round_trip_and_fill_sequences(spark, rng):
    from tokenizers import Tokenizer

    file = packing.tokenizer_file()
    texts = [*odd_rows(rng), "It's l'été, 12.5% <|endoftext|> ÀÉ́\r\nÆon", *(prose(rng, rng.randint(1, 900)) for _ in range(80))]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("length", F.lit(1))
    rows = packing.packed(docs, file).collect()
    tokenizer, found = Tokenizer.from_file(file), {}
    for r in rows:
        found.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        parts = sorted(found[i], key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in parts] == [
            (k, len(ids[k : k + 4096]), zlib.crc32(ids[k : k + 4096].tobytes())) for k in range(0, len(ids), 4096)
        ]
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
    assert len(by_sequence) <= 1.1 * sum(r.length for r in rows) / 4096 + 2


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(3).integers(1, 70, 500)
    for by in ("norm", "dot"):
        bins, _ = packing.best_fit(lengths, 100, 3, 5_000, (1.0, 0.5, 0.5), by)
        assert np.bincount(bins, lengths).max() <= 100
        assert np.bincount(bins).max() <= 3
        assert np.bincount(bins, lengths**2).max() <= 5_000
    with pytest.raises(ValueError, match="capacity"):
        packing.best_fit(np.array([101]), 100, 3, 20_000)


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = np.repeat(rng.standard_normal((40, 24)), 5, axis=0)
    vectors = (base + 0.22 * rng.standard_normal(base.shape)).tolist()
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [None] * 24, 1), (904, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("clash"))
    got = collect(embeddings.near_duplicate_vectors(table), "vec_id")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    linked &= np.equal.outer(np.arange(len(unit)) % 2, np.arange(len(unit)) % 2)
    np.fill_diagonal(linked, False)
    name = components(range(len(unit)), np.argwhere(linked).tolist())
    assert linked.any()
    assert [(got[i].n_links, got[i].component_id) for i in range(len(unit))] == [
        (int(linked[i].sum()), name[i]) for i in range(len(unit))
    ]
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_language_shares_of_mixed_text(spark, rng):
    kinds = {"one": "aeioubcd", "two": "uvwxyzkl"}  # two invented languages
    rows = [(i, prose(rng, 60, kinds[lang]), lang) for i, lang in enumerate(["one", "two"] * 40)]
    model = language.train_language_model(spark.createDataFrame(rows, f"{DOCS}, lang string"))
    mixed = f"{prose(rng, 60, kinds['one'])} {prose(rng, 30, kinds['two'])}"
    docs = spark.createDataFrame([(1, rows[0][1]), (2, mixed), (3, None), (4, ""), (5, "12 !? €"), (5, "12 !? €")], DOCS)
    got = collect(language.identify_languages(docs, model), "doc_id")
    assert (got[1].lang_pred, got[1].languages) == ("one", ["one"])
    assert got[2].languages == ["one", "two"]
    assert abs(got[2].score - 2 / 3) < 0.1
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (3, 4, 5))


def test_context_mixing_scores(spark, rng):
    texts = [prose(rng, 80, "abc") for _ in range(30)] + [None, "", None, "zzz qqq"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = collect(context_mixing.language_model_scores(docs, F.col("doc_id") % 2 == 0), "doc_id")

    def token(t):
        return [*(t or "").split(), None]

    train = [w for i, t in enumerate(texts) if i % 2 == 0 for w in token(t)]
    for i, t in enumerate(texts):
        logs = sum(np.log10((train.count(w) + 1) / (len(train) + len(set(train)) + 1)) for w in token(t))
        assert got[i].base_score == pytest.approx(logs)
        assert (got[i].n_tokens, got[i].n_known) == (len(token(t)), sum(w in train for w in token(t)))
        assert got[i].score <= 0
    held_out = [got[i].bits_per_byte for i in range(1, 30, 2)]
    assert max(held_out) < 3 < got[33].bits_per_byte


def test_frequent_contexts_keep_their_whole_counts(spark):
    docs = spark.range(9).select(F.expr("repeat('a', 2000000)").alias("text"))
    short = context_mixing.short_contexts(context_mixing.byte_runs(docs, F.lit(True)))
    assert short.seen.max() >= 9 * 1_999_999  # "a" after "a"


def test_every_context_has_counts_of_its_own(spark):
    letters = np.random.default_rng(5).integers(ord("a"), ord("z") + 1, (40, 50_000), np.uint8)
    texts = [t.tobytes().decode() for t in letters]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    runs = context_mixing.byte_runs(docs, F.col("doc_id") < 39)
    expected: dict[bytes, int] = {}
    for t in letters[:39]:
        padded = b"\xff" * 5 + t.tobytes() + b"\xff"
        for i in range(len(padded) - 5):
            expected[padded[i : i + 5]] = expected.get(padded[i : i + 5], 0) + 1

    def longest(key, uses, seen):
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(seen[-1, 0])], ["key", "n"])

    short = context_mixing.short_contexts(runs)
    got = context_mixing._by_context(runs, short, longest, "key long, n long").toArrow()
    contexts = [k.to_bytes(6, "big")[:5] for k in got["key"].to_pylist()]
    assert len(set(contexts)) > 1_500_000
    assert got["n"].to_pylist() == [expected.get(c, 0) for c in contexts]


def test_rare_runs_are_scored_like_frequent_ones(spark, rng, monkeypatch):
    docs = spark.createDataFrame([*enumerate(prose(rng, 80) for _ in range(30)), (30, None), (31, "é")], DOCS)

    def scores():
        return collect(context_mixing.language_model_scores(docs, F.col("doc_id") % 2 == 0), "doc_id")

    whole = scores()
    for limit in (0, 500):
        monkeypatch.setattr(context_mixing, "FREQUENT_RUNS", limit)
        assert {i: r.score for i, r in scores().items()} == pytest.approx({i: r.score for i, r in whole.items()})


def test_the_mixer_gives_a_probability(rng):
    text = prose(rng, 200)
    raw = np.frombuffer(text.encode(), np.uint8)
    known, n = np.unique(context_mixing._keys(raw, np.array([0, len(raw)]))[0], return_counts=True)
    key = np.arange(256, dtype=np.uint64) | np.uint64(0x6162636465 << 8)

    def seen(run, n):
        return np.stack([context_mixing._seen(context_mixing._last(run, k), n) for k in range(2, 7)])

    lessons = context_mixing.learn([(known, n, n, seen(known, n + 20))])
    refine = np.log((lessons.sums[1] + 0.4) / (lessons.sums[0] + 0.4))
    mixer = context_mixing.Mixer(lessons.weight, refine)
    follows = seen(key, np.random.default_rng(1).integers(0, 50, 256))
    assert (2.0 ** -mixer.bits(key, follows)).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_labels_are_predicted_on_held_out_documents(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    toxic = scored.toxic == 1
    assert scored.score[toxic].median() > scored.score[~toxic].quantile(0.95)
    langs = language.document_languages(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id"
    )
    assert langs.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    kept = labels.join(quality.good_documents(spark, folder), "doc_id", "left").groupBy("quality").agg(
        (F.count("sample_key") / F.count("*")).alias("share")
    )
    share = {r.quality: r.share for r in kept.collect()}
    assert share[1] > 0.85 > share[0]


def test_largest_finds_the_exact_cut(spark):
    rows = spark.range(50_000).select("id", (F.pmod(F.hash("id"), F.lit(9_000)) / 7).alias("key"))
    keys = sorted((r.key for r in rows.collect()), reverse=True)
    for k in (1, 777, 49_999):
        assert quality.largest(rows, "key", k, few=100).count() == sum(x >= keys[k - 1] for x in keys)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], f"{DOCS}, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        near_duplicates.near_duplicates(docs), repeated_lines.without_repeated_lines(docs),
        repeated_passages.without_repeated_passages(docs), packing.packed(docs, packing.tokenizer_file()),
        language.identify_languages(docs, language.train_language_model(docs)), quality.resample(docs, labels),
        toxicity.toxicity_scores(docs, labels), context_mixing.language_model_scores(docs, F.lit(True)),
        embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_the_mixer_learns_from_all_training_text(spark, rng):
    docs = spark.createDataFrame([*enumerate(prose(rng, 20) for _ in range(900))], DOCS)
    runs = context_mixing.byte_runs(docs, F.col("doc_id") % 3 != 0).cache()
    learned = runs.agg(F.sum("n")).first()[0]

    def teach(parts):
        yield pa.RecordBatch.from_pydict({"n": [int(context_mixing.learn(parts).sums[:, 0].sum())]})

    short = context_mixing.short_contexts(runs)
    assert context_mixing._by_task(runs, short, teach, "n long").agg(F.sum("n")).first()[0] == learned
    mixer = context_mixing.fitted_mixer(runs, short)
    assert np.isfinite(mixer.weight).all() and mixer.weight[:, :, 1:].std() > 0
