"""Ranked search, centroid clustering and piece encoding against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from placewise.llm import centroids, lexical_search, near_duplicates, piece_encoding

DOCS = "doc_id long, text string"
VECTORS = "vec_id long, embedding array<double>"


@pytest.fixture
def rng():
    return random.Random(11)


def syllables(rng, n):
    """Invented words, few enough to occur in many texts."""
    return " ".join("".join(rng.choices(["th", "er", "on", "é", "x9"], k=rng.randint(1, 3))) for _ in range(n))


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(docs, items, most):
    held = [(i, Counter(terms_of(t))) for i, t in docs if i is not None and terms_of(t)]
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms_of(text))
    out = set()
    for item, terms in asked.items():
        found = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms & c.keys()
            )
            if score > 0:
                found.append((-score, i))
        out |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(found)[:most])}
    return out


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len({r[:2] for r in rows})
    return set(rows)


def test_search_equals_scoring_every_document(spark, rng):
    docs = [(i, syllables(rng, rng.randint(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(70)]  # copies: ties beyond the last rank
    docs += [(2000, None), (2001, ""), (2002, " .,!"), (2003, syllables(rng, 40_000)), (None, "th er")]
    rng.shuffle(docs)
    items = [(i, syllables(rng, rng.randint(1, 12))) for i in range(20)]
    items += [(20, docs[3][1]), (21, None), (22, "nowhere"), (None, "th"), (3, "ERth on-er"), (3, "ERth on-er")]
    table = spark.createDataFrame(docs, DOCS).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert found(lexical_search.search(table, asked, 10)) == ranked(docs, items, 10)


def test_search_in_many_passes_and_small_ranges(spark, rng, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 10)
    monkeypatch.setattr(lexical_search, "OPENED", 3)
    docs = [(i, syllables(rng, 20)) for i in range(150)]
    items = [(i, syllables(rng, 5)) for i in range(12)]
    table = spark.createDataFrame(docs, DOCS).repartition(9)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert found(lexical_search.search(table, asked, 4)) == ranked(docs, items, 4)


def test_search_with_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 5, "c")], DOCS + ", score long, item string")
    items = spark.createDataFrame([(1, "b", 7)], "item_id long, text string, rank int")
    assert [r.doc_id for r in lexical_search.search(docs, items).collect()] == [1]
    assert not lexical_search.search(docs.limit(0), items).collect()
    assert not lexical_search.search(docs, items.limit(0)).collect()


def clusters_of(rows, k, rounds):
    kept = [
        (i, [math.floor(64 * c) for c in v]) for i, v in rows
        if v is not None and len(v) == 64 and all(c is not None and math.isfinite(c) for c in v)
    ]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]
    means = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(means))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for c in range(len(means)):
            inside = [v for (_, v), o in zip(kept, own) if o == c]
            if inside:
                means[c] = [sum(x) // len(inside) for x in zip(*inside)]
    return {(i, nearest(v)[1], nearest(v)[0]) for i, v in kept}, means


def test_clusters_equal_plain_rounds(spark):
    own = np.random.default_rng(5)
    rows = [(i, (own.standard_normal(64) / 4).tolist()) for i in range(300)]
    rows += [(300 + i, rows[4][1]) for i in range(40)]
    rows += [(400, None), (401, [0.0] * 64), (402, [0.1] * 63), (403, []), (404, [math.nan] + [0.1] * 63)]
    rows += [(405, [None] + [0.1] * 63), (406, [math.inf] + [0.1] * 63), (407, [5000.0] * 64)]
    state, means = centroids.clustered(spark.createDataFrame(rows, VECTORS).repartition(6), clusters=7)
    expected, expected_means = clusters_of(rows, 7, 3)
    assert {(r.vec_id, r.cluster, r.distance) for r in state.collect()} == expected
    assert means.tolist() == expected_means
    for r in state.limit(20).collect():  # the products that the rounds kept up to date
        assert r.dots == (means @ np.array(r.x)).tolist()


def test_clusters_of_odd_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert not centroids.clustered(empty)[0].collect()
    rows = [(None, [0.5] * 64, 1), (1, [0.5] * 64, 2), (1, [0.5] * 64, 3), (2, [1e300] * 64, 4)]
    state, means = centroids.clustered(spark.createDataFrame(rows, VECTORS + ", cluster int"))
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in state.collect()) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert len(means) == 2


def odd_texts(rng, pieces):
    yield from (None, "", " ", "  ", "\x00", "▁", " ▁ a", "<s>", "<0x41>", "é", "é", "漢字かな", "🙂🏽", "ﬁ　x")
    yield syllables(rng, 30_000)
    yield "thenosoin" * 20_000
    yield " " * 5_000 + "a" * 5_000
    for _ in range(400):
        yield "".join(rng.choices(pieces, k=rng.randint(1, 12))).replace("▁", " ")
        yield "".join(rng.choices("abn e  i\n\t.=-▁", k=rng.randint(0, 40)))
        yield "".join(chr(rng.choice([rng.randint(1, 0x2FF), rng.randint(0x4E00, 0x9FFF)])) for _ in range(15))


def test_pieces_equal_the_vocabularys_own_encoder(spark, rng):
    file = piece_encoding.model_file()
    model = piece_encoding.encoder(file).model
    texts = list(odd_texts(rng, [model.id_to_piece(i) for i in range(259, model.get_piece_size())]))
    rows = [(i, t, [1], "x") for i, t in enumerate(texts)] + [(None, "a", [1], "x"), (None, "a", [1], "x")]
    docs = spark.createDataFrame(rows, DOCS + ", ids array<int>, decoded string")
    out = piece_encoding.decoded(piece_encoding.encoded(docs, file), file).collect()
    assert len(out) == len(rows)
    for r in out:
        expected = model.encode("a" if r.doc_id is None else texts[r.doc_id] or "")
        assert r.ids == expected
        assert r.decoded == model.decode(expected)
    assert not piece_encoding.encoded(docs.limit(0), file).collect()


def test_encoding_digests_read_every_document(spark, data_root):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=piece_encoding.model_file())
    folder = os.path.join(data_root, "sf0.001")
    out = {r.doc_id: r for r in piece_encoding.encoding_digests(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert len(out) == len(docs)
    for d in docs:
        ids = model.encode(d.text or "")
        assert out[d.doc_id].n_tokens == len(ids)
        assert out[d.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert out[d.doc_id].decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()


def test_bitmap_holds_every_member_and_few_others(spark):
    members = spark.range(0, 3_000_000, 30).withColumnRenamed("id", "member")
    test = near_duplicates._may_be_in(members, "member")
    passed = spark.range(3_000_000).where(test("id"))
    assert members.join(passed, members.member == passed.id, "left_anti").count() == 0
    assert passed.count() < 110_000
