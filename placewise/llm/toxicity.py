"""Toxicity scores by weak supervision.

Voters look at a text and either raise a hand or abstain: some hold a lexicon,
learned as the words that toxic documents have far more often than others, and
some look for a pattern.  No voter is trusted as such.  A generative label model
estimates from the agreement of all votes over all documents how often each voter
is right, and counts voters that echo each other for less.  A linear classifier is
then trained on the label model's posteriors, and it scores the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.decontamination import GAP
from placewise.llm.text import documents, fold, saved, text_blocks, words

LEXICONS = 8
PATTERNS = 3
#: Words in all lexicons together, and toxic documents that a word must occur in.
TERMS = 400
SUPPORT = 3
#: Words whose surroundings are looked at before the lexicons are chosen.
CANDIDATES = 5_000
#: Documents whose posteriors train the classifier.
SAMPLE = 20_000
THRESHOLD = 0.3
#: Labelled documents that the lexicons and the label model's start are learned from, about.
LABELLED_DOCUMENTS = 100_000


class Lexicon(NamedTuple):
    """Word hashes in ascending order; each belongs to one voter."""

    term: np.ndarray
    voter: np.ndarray


def _patterns(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per row: mostly capitals; many doubled exclamation or question marks; masked words."""

    def share(hit: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(hit)]
        count = np.r_[0, np.cumsum(of)]
        return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(1, count[offsets[1:]] - count[offsets[:-1]])

    upper = (data >= ord("A")) & (data <= ord("Z"))
    letter = upper | ((data >= ord("a")) & (data <= ord("z")))
    mark = (data == ord("!")) | (data == ord("?"))
    doubled, masked = np.zeros(len(data), bool), np.zeros(len(data), bool)
    doubled[1:] = mark[1:] & mark[:-1]
    masked[1:] = (data[1:] == ord("*")) & letter[:-1]
    return np.stack([share(upper, letter) > 0.5, share(doubled, letter) > 0.02, share(masked, letter) > 0], 1)


def _terms_present(data: np.ndarray, offsets: np.ndarray, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """``(row, index of the term)``, each once."""
    w = words(data, offsets, GAP)
    if not len(lexicon.term) or not len(w.hash):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(lexicon.term, w.hash), len(lexicon.term) - 1)
    hit = lexicon.term[at] == w.hash
    row, term = np.divmod(np.unique(w.row[hit] * len(lexicon.term) + at[hit]), len(lexicon.term))
    return row, term


def _places(docs: DataFrame, terms: np.ndarray, text: str) -> dict[int, int]:
    """After how many different words each term occurs.

    The words of a text that was copied many times always follow the same word; an
    abusive word turns up anywhere.
    """
    wanted = np.sort(terms.view(np.uint64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches, text):
            value = words(data, offsets, GAP).hash
            at = np.flatnonzero(np.isin(value[1:], wanted)) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(value[at].view(np.int64)), pa.array(value[at - 1].view(np.int64))], ["term", "before"]
            )

    pairs = docs.select(text).mapInArrow(find, "term long, before long")
    counts = pairs.groupBy("term").agg(F.count_distinct("before").alias("n")).collect()
    return {r.term: r.n for r in counts}


def learn_lexicon(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> Lexicon:
    """The ``TERMS`` words whose presence speaks most clearly for a toxic label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, text, 4 << 20):
            w = words(data, offsets, GAP)
            label = rows.column(toxic).to_numpy(zero_copy_only=False) == 1
            order = np.lexsort((w.row, w.hash))
            value, row = w.hash[order], w.row[order]
            new = np.ones(len(value), bool)
            new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
            value, row = value[new], row[new]
            if not len(value):
                continue
            first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(value[first].view(np.int64)),
                    pa.array(np.add.reduceat(label[row].astype(np.int64), first)),
                    pa.array(np.diff(np.r_[first, len(value)])),
                ],
                ["term", "toxic", "n"],
            )

    totals = labelled.agg(F.sum((F.col(toxic) == 1).cast("long")), F.count("*")).first()
    bad, good = (totals[0] or 0) + 1.0, totals[1] - (totals[0] or 0) + 1.0
    counts = saved(
        labelled.select(text, toxic).mapInArrow(count, "term long, toxic long, n long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .where(F.col("n") >= SUPPORT),
        "term-counts",
    )
    by_chance = float(np.log(counts.count() + 1))  # what the best of so many words reaches by luck
    odds = F.log((F.col("toxic") + 0.5) / bad) - F.log((F.col("n") - F.col("toxic") + 0.5) / good)
    clear = odds * F.col("toxic")
    likely = (
        counts.where((odds > 1) & (clear > by_chance)).select("term", odds.alias("odds"))
        .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(CANDIDATES).collect()
    )
    places = _places(labelled.where(F.col(toxic) == 1), np.array([r.term for r in likely], np.int64), text)
    found = [
        (r.odds * np.sqrt(places[r.term]), r.term) for r in likely
        if r.odds * places.get(r.term, 0) > 2 * by_chance
    ]
    best = [term for _, term in sorted(found, reverse=True)[:TERMS]]
    term = np.array(best, np.int64).view(np.uint64)
    voter = np.arange(len(best)) % LEXICONS
    order = np.argsort(term)
    return Lexicon(term[order], voter[order])


def votes(docs: DataFrame, lexicon: Lexicon, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, votes, terms)``: voters that raise a hand, as bits, and the terms found."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, text):
            row, term = _terms_present(data, offsets, lexicon)
            raised = np.zeros((rows.num_rows, LEXICONS + PATTERNS), bool)
            raised[row, lexicon.voter[term]] = True
            raised[:, LEXICONS:] = _patterns(data, offsets)
            ends = np.searchsorted(row, np.arange(rows.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(doc_id),
                    pa.array(raised @ (1 << np.arange(LEXICONS + PATTERNS)), pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(term, pa.int32())),
                ],
                [doc_id, "votes", "terms"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(vote, f"`{doc_id}` {kind}, votes int, terms array<int>")


def label_model(pattern: np.ndarray, count: np.ndarray, known: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability of a toxic label for each pattern of votes.

    ``count`` is how many documents show each pattern and ``known`` how many of
    those are labelled clean and toxic, which only sets the start and the prior.
    Expectation-maximisation estimates each voter's rate of raising a hand under
    either label.  Voters that agree more than their rates explain are correlated
    and share their weight.
    """
    raised = (pattern[:, None] >> np.arange(LEXICONS + PATTERNS) & 1).astype(float)
    prior = (known[:, 1].sum() + 1) / (known.sum() + 2)
    rate = np.stack([(known[:, y] @ raised + 0.1) / (known[:, y].sum() + 1) for y in (0, 1)])
    weight = np.ones(raised.shape[1])
    posterior = np.full(len(pattern), prior)
    for _ in range(rounds):
        evidence = raised * np.log(rate[1] / rate[0]) + (1 - raised) * np.log((1 - rate[1]) / (1 - rate[0]))
        posterior = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + evidence @ weight)))
        shared = np.zeros((len(weight), len(weight)))
        for y, part in enumerate((count * (1 - posterior), count * posterior)):
            rate[y] = (part @ raised + known[:, y] @ raised + 0.1) / (part.sum() + known[:, y].sum() + 1)
            rate[y] = rate[y].clip(1e-4, 1 - 1e-4)
            apart = raised - rate[y]
            cov = (apart * part[:, None]).T @ apart / max(part.sum(), 1)
            shared += np.abs(cov) / np.sqrt(np.outer(rate[y] * (1 - rate[y]), rate[y] * (1 - rate[y]))) / 2
        np.fill_diagonal(shared, 0)
        weight = 1 / (1 + np.minimum(shared, 1).sum(1))
    return posterior


def fit_classifier(features: np.ndarray, target: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the intercept."""
    x = np.c_[features, np.ones(len(features))]
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + ridge * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        w -= np.linalg.solve(curve, slope)
    return w


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    labelled_documents: int = LABELLED_DOCUMENTS,
) -> DataFrame:
    """``(doc_id, score, predicted, votes)`` for every row of ``docs``.

    ``labels`` holds the only labels that are learned from: all of them, or an even
    sample of about ``labelled_documents`` where there are more.  Null and empty texts
    raise no vote and get the score of such a text; without labels every score is
    the same.
    """
    marks = labels.where(F.col(toxic).isNotNull()).groupBy(doc_id).agg(F.max(toxic).alias("_toxic"))
    part = labelled_documents / max(1, marks.count())
    if part < 1:
        marks = marks.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) < int(part * (1 << 30)))
    marks = F.broadcast(marks)  # a few megabytes of ids, so the texts are never shuffled
    labelled = docs.select(doc_id, text).join(marks, doc_id)
    lexicon = learn_lexicon(labelled, text, "_toxic")
    cast = saved(votes(docs, lexicon, doc_id, text), "votes")
    seen = (
        cast.join(marks, doc_id, "left").groupBy("votes")
        .agg(
            F.count("*").alias("n"),
            F.count(F.when(F.col("_toxic") == 0, 1)).alias("clean"),
            F.count(F.when(F.col("_toxic") == 1, 1)).alias("toxic"),
        ).toPandas()
    )
    posterior = label_model(
        seen["votes"].to_numpy(), seen["n"].to_numpy(float), seen[["clean", "toxic"]].to_numpy(float)
    )
    believed = dict(zip(seen["votes"].tolist(), posterior.tolist(), strict=True))

    sample = cast.orderBy(F.xxhash64(doc_id), doc_id).limit(SAMPLE).select("votes", "terms").collect()
    raised = np.arange(LEXICONS, LEXICONS + PATTERNS)

    def features(rows: list) -> np.ndarray:
        x = np.zeros((len(rows), len(lexicon.term) + PATTERNS + 2))
        for i, r in enumerate(rows):
            x[i, r.terms] = 1
            x[i, len(lexicon.term) : -2] = r.votes >> raised & 1
            x[i, -2:] = len(r.terms) > 0, min(len(r.terms), 8)
        return x

    weight = fit_classifier(features(sample), np.array([believed[r.votes] for r in sample]))
    each, rest = weight[: len(lexicon.term)], weight[len(lexicon.term) :]
    of_term = F.array(*[F.lit(float(v)) for v in each]) if len(each) else F.array().cast("array<double>")
    found = F.size("terms")
    total: Column = F.aggregate("terms", F.lit(float(rest[-1])), lambda s, t: s + F.get(of_term, t))
    for k in range(PATTERNS):
        total += F.when(F.col("votes").bitwiseAND(1 << (LEXICONS + k)) != 0, float(rest[k])).otherwise(0.0)
    total += F.when(found > 0, float(rest[PATTERNS])).otherwise(0.0) + F.least(found, F.lit(8)) * float(rest[PATTERNS + 1])
    scored = cast.select(doc_id, (1 / (1 + F.exp(-total))).alias("score"), "votes")
    return scored.select(doc_id, "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "votes")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    held_out = fold("doc_id", 4) == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    return toxicity_scores(documents(spark, data_dir), labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "votes"
    )
