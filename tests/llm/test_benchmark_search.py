"""The search for benchmark items against comparing every window of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

from placewise.llm.decontamination import benchmark_matches

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def words_of(text):
    return re.findall(r"[぀-鿿฀-๿]|[0-9a-z\x80-⿿]+", (text or "").lower())


def bag(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def every_window(docs, items, least=0.8):
    """``(doc, item)`` pairs with the similarity of the closest window."""
    holders = Counter(s for _, t in items for s in bag(words_of(t)))
    sizes = {len(words_of(t)) for _, t in items if len(words_of(t)) >= 5}
    out = {}
    for doc, text in docs:
        own = words_of(text)
        for item, wanted in items:
            target = words_of(wanted)
            if not target or not own:
                continue
            if len(target) < 5:
                n = len(target)
                same = any(own[i : i + n] == target for i in range(len(own) - n + 1))
                if same and (n >= 3 or len(own) == n):
                    out[doc, item] = 1.0
                continue
            other = bag(target)
            for size in sizes:
                for i in range(max(1, len(own) - size + 1)):
                    mine = bag(own[i : i + size])
                    both = mine.keys() | other.keys()
                    share = [(1 / max(1, holders[s]), mine[s], other[s]) for s in both]
                    alike = sum(w * min(a, b) for w, a, b in share) / sum(w * max(a, b) for w, a, b in share)
                    if alike >= least:
                        out[doc, item] = max(out.get((doc, item), 0), alike)
    return out


def prose(rng, n, letters="abcdef"):
    """Invented words."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 6))) for _ in range(n))


def test_search_equals_every_window(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, n)) for i, n in enumerate((6, 9, 14, 20, 20, 33, 4, 3, 2, 1))]
    items += [(20, "今日は天気がいいですね"), (21, "何時"), (22, "สวัสดีครับ"), (23, None), (24, "")]
    docs = []
    for i in range(60):
        _, text = items[i % 10]
        copy = text.split()
        for _ in range(i % 3):
            copy[rng.randrange(len(copy))] = prose(rng, 1)
        docs.append((i, f"{prose(rng, rng.randint(0, 30))} {' '.join(copy)} {prose(rng, rng.randint(0, 30))}"))
    docs += [(100 + i, text) for i, text in items]
    docs += [(200, "Ja, 今日は天気がいいですね。"), (201, "何時ですか"), (202, "何時"), (203, "ก สวัสดีครับ ข"), (204, "今日は雨ですね")]
    got = {
        (r.doc_id, r.item_id): round(r.similarity, 6)
        for r in benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    }
    assert got == {k: round(v, 6) for k, v in every_window(docs, items).items()}
    assert {(200, 20), (202, 21), (203, 22)} <= got.keys() and (201, 21) not in got
    assert not benchmark_matches(spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS)).collect()
