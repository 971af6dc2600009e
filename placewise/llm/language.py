"""Language identification of documents that may mix languages.

Training counts letter trigrams per language over all labelled documents.  A
document is then read as a mixture: each word has a likelihood under every
language, and expectation-maximisation finds the share of each language in the
document.  A language enters the document's set only if it raises the
likelihood by more than a penalty that grows with the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.text import LOWER, documents, fold, text_blocks

BUCKETS = 1 << 16
ROUNDS = 8
UNDETERMINED = "und"

#: Letters keep their (lower-cased) byte, everything else reads as a gap between words.
LETTER = np.where(np.arange(256) >= 0x80, np.arange(256), 0).astype(np.uint8)
LETTER[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
LETTER = LETTER[LOWER]


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram that ends at each byte, and which bytes belong to words."""
    letters = LETTER[data].astype(np.uint32)
    code = letters.copy()
    code[1:] |= letters[:-1] << 8
    code[2:] |= letters[:-2] << 16
    for k, mask in ((0, 0xFF), (1, 0xFFFF)):  # nothing reaches into the row before
        at = offsets[:-1] + k
        at = at[at < offsets[1:]]
        code[at] &= mask
    return (code * np.uint32(2654435761)) >> np.uint32(16), letters > 0


def trigram_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, bucket, n)`` over every row with a text and a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for rows, data, offsets in text_blocks(batches, text):
            bucket, inside = _trigrams(data, offsets)
            langs = np.array(rows.column(lang).to_pylist(), object)
            of_byte = np.repeat(np.arange(len(langs)), np.diff(offsets))
            for name in set(langs):
                mine = inside & (langs == name)[of_byte]
                found.setdefault(name, np.zeros(BUCKETS, np.int64))
                found[name] += np.bincount(bucket[mine], minlength=BUCKETS)
        for name, n in found.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([name] * len(at), pa.string()), "bucket": at.astype(np.int32), "n": n[at]}
            )

    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, lang)
    each = labelled.mapInArrow(count, "lang string, bucket int, n long")
    return each.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log-likelihood of each trigram bucket under each language."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        table = np.full((BUCKETS, len(self.languages)), 0.5)
        for k, name in enumerate(self.languages):
            own = counts[counts["lang"] == name]
            table[own["bucket"].to_numpy(), k] += own["n"].to_numpy()
        self.table = np.log(table / table.sum(0)).astype(np.float32)


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Model from all labelled rows; its size is languages times buckets, whatever the corpus."""
    return LanguageModel(trigram_counts(docs, text, lang).toPandas())


def _mixture(
    like: np.ndarray, row: np.ndarray, allowed: np.ndarray, rounds: int = ROUNDS
) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages per row, and the log-likelihood they give.

    ``like`` holds each word's likelihood under each language, scaled to a
    largest value of one; words are sorted by row and every row has some.
    """
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    local = np.cumsum(np.r_[False, row[1:] != row[:-1]])
    share = allowed / allowed.sum(1, keepdims=True)
    count = np.diff(np.r_[first, len(row)])[:, None]
    for _ in range(rounds):
        part = like * share[local]
        part /= part.sum(1, keepdims=True)
        share = np.add.reduceat(part, first) / count
    total = np.log((like * share[local]).sum(1))
    return share, np.add.reduceat(total, first)


def _predict(
    model: LanguageModel, data: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Share of every language per row, zero outside the selected set, and which rows have words."""
    n, k = len(offsets) - 1, len(model.languages)
    shares = np.zeros((n, k))
    bucket, inside = _trigrams(data, offsets)
    at = np.flatnonzero(inside)
    if not len(at) or not k:
        return shares, np.zeros(n, bool)
    row = np.searchsorted(offsets, at, side="right") - 1
    first = np.flatnonzero(np.r_[True, (np.diff(at) > 1) | (np.diff(row) > 0)])
    score = np.add.reduceat(model.table[bucket[at]], first).astype(np.float64)
    row = row[first]
    like = np.exp(np.maximum(score - score.max(1, keepdims=True), -60))
    found, local = np.unique(row, return_inverse=True)
    words = np.bincount(local)
    cost = penalty * np.log(words + 1)

    alone = np.add.reduceat(np.log(like), np.flatnonzero(np.r_[True, np.diff(local) > 0]))
    best = alone.argmax(1)
    chosen = np.eye(k)[best]
    value = alone.max(1)
    if k > 1:
        full, top = _mixture(like, local, np.ones((len(found), k)))
        ranks = np.argsort(np.argsort(-full, axis=1), axis=1)
        # No subset can beat the likelihood of the full set, so the other rows are settled.
        still = top - value > cost
        for size in range(2, k + 1):
            rows = np.flatnonzero(still)
            if not len(rows):
                break
            mine = still[local]
            share, total = _mixture(like[mine], local[mine], (ranks[rows] < size).astype(float))
            better = total - cost[rows] * (size - 1) > value[rows]
            value[rows[better]] = (total - cost[rows] * (size - 1))[better]
            chosen[rows[better]] = share[better]
    shares[found] = chosen
    filled = np.zeros(n, bool)
    filled[found] = True
    return shares, filled


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    doc_id: str = "doc_id",
    text: str = "text",
    penalty: float = 2.0,
) -> DataFrame:
    """``(doc_id, lang_pred, score, languages, shares)`` for every row.

    ``languages`` is the selected set, largest share first; ``lang_pred`` is its
    first and ``score`` that share.  A null text, one without a letter, or an
    untrained model gives ``und``, score 0 and an empty set.  Repeated rows get
    one result each.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for rows, data, offsets in text_blocks(batches, text):
            shares, filled = _predict(model, data, offsets, penalty)
            ascii_letter = np.r_[0, np.cumsum((LETTER[data] > 0) & (data < 0x80))]
            unsure = filled & (ascii_letter[offsets[1:]] == ascii_letter[offsets[:-1]])
            for r in np.flatnonzero(unsure):
                word = data[offsets[r] : offsets[r + 1]].tobytes().decode("utf-8", "replace")
                filled[r] = any(map(str.isalpha, word))
            out: dict[str, list] = {"lang_pred": [], "score": [], "languages": [], "shares": []}
            for share, known in zip(shares, filled, strict=True):
                order = [i for i in np.argsort(-share, kind="stable") if share[i] > 0] if known else []
                out["languages"].append([model.languages[i] for i in order])
                out["shares"].append([min(1.0, float(share[i])) for i in order])
                out["lang_pred"].append(model.languages[order[0]] if order else UNDETERMINED)
                out["score"].append(out["shares"][-1][0] if order else 0.0)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(doc_id),
                    pa.array(out["lang_pred"], pa.string()),
                    pa.array(out["score"], pa.float64()),
                    pa.array(out["languages"], pa.list_(pa.string())),
                    pa.array(out["shares"], pa.list_(pa.float64())),
                ],
                [doc_id, "lang_pred", "score", "languages", "shares"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        predict,
        f"`{doc_id}` {kind}, lang_pred string, score double, languages array<string>, shares array<double>",
    )


def with_known_language(docs: DataFrame, labelled: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Rows of ``docs`` in which one language holds at least ``min_share`` of the words.

    The model is trained on the rows of ``labelled`` that have a text and a
    language.  Columns are those of ``docs``.
    """
    model = train_language_model(labelled)
    found = identify_languages(docs, model).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_share)
    )
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def held_out(doc_id: str = "doc_id") -> Column:
    return fold(doc_id, 5) == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fifth."""
    docs = documents(spark, data_dir)
    model = train_language_model(docs.where(~held_out()))
    found = identify_languages(docs, model)
    return found.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages", "shares"
    )
