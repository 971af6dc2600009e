"""Language-model scores by context mixing.

A text is predicted bit by bit.  For the last one to five bytes it is known how
often a 0 or a 1 followed them in the training text; each of these contexts gives a
prediction and how sure it is.  An online logistic mixer adds up the predictions
with weights gated by the bit's place in its byte and by how sure each context is,
and a last table corrects the mixed probability where it was off before.  The sum
over all bits is the text's probability.

What follows a context depends on the last five bytes only, so each distinct run of
six bytes in the corpus is counted and predicted once.  These runs are rows of a
table that grows with the text, and every context has counts of its own.

Beside it stands a base score from word frequencies with add-one smoothing.  Words
that are frequent in training are looked up in a bounded table, all others by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.text import LOWER, documents, fold, saved, text_blocks, words

ORDERS = 5
#: Contexts of up to so many bytes are few enough for every task to know them all.
SHORT = 2
LEVELS = 6
FREQUENT_WORDS = 200_000
FREQUENT_RUNS = 4_000_000
#: Runs that a task adds up before it passes them on.
RUNS_HELD = 750_000
#: Bytes of text that are counted, and looked up, at once.
BLOCK = 1 << 20
LOOKED_UP = 1 << 18
#: Ends a text and stands before it; no UTF-8 text contains this byte.
END = 0xFF
STEPS = 24
#: Runs that the mixer learns from at once.
TURN = 2_000


def _keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last five bytes and the next one for every position, ends included, and their rows."""
    n = len(offsets) - 1
    gap = np.full(ORDERS, END, np.uint8)
    spaced = np.full(len(data) + n * (ORDERS + 1), END, np.uint8)
    row = np.repeat(np.arange(n), np.diff(offsets))
    spaced[np.arange(len(data)) + ORDERS + row * (ORDERS + 1)] = LOWER[data]
    key = np.zeros(len(spaced) - len(gap), np.uint64)
    for k in range(ORDERS + 1):
        key <<= np.uint64(8)
        key |= spaced[k : k + len(key)]
    keep = np.ones(len(key), bool)  # drop positions that only hold the next row's start
    starts = offsets[1:-1] + np.arange(1, n) * (ORDERS + 1)
    keep[(starts[:, None] - 1 - np.arange(ORDERS)).ravel()] = False
    return key[keep], np.repeat(np.arange(n), np.diff(offsets) + 1)


def _last(key: np.ndarray, size: int) -> np.ndarray:
    return key & np.uint64((1 << 8 * size) - 1)


def _seen(run: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often each run's context and the first 0 to 8 bits of its last byte occur, from all ``run`` given."""
    distinct, at = np.unique(run, return_inverse=True)
    each = np.zeros(len(distinct), np.int64)
    np.add.at(each, at, n)
    out = np.zeros((9, len(distinct)), np.int64)
    for bits in range(9 if len(distinct) else 0):
        node = distinct >> np.uint64(8 - bits)
        new = np.r_[True, node[1:] != node[:-1]]
        out[bits] = np.add.reduceat(each, np.flatnonzero(new))[np.cumsum(new) - 1]
    return out[:, at]


def _added(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """One row for each run, with the sums of its counts."""
    run, *counts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(run, kind="stable")
    run = run[order]
    first = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
    return run[first], *(np.add.reduceat(c[order], first) for c in counts)


def byte_runs(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """``(key, n, uses)``: every run of six bytes, how often training texts have it, and all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for rows, data, offsets in text_blocks(batches, text, BLOCK):
            key, row = _keys(data, offsets)
            known = rows.column("_training").to_numpy(zero_copy_only=False)[row]
            for part, learned in ((key[known], 1), (key[~known], 0)):
                run, n = np.unique(part, return_counts=True)
                held.append((run.view(np.int64), n * learned, n))
            if sum(len(run) for run, *_ in held) > RUNS_HELD:
                held = [_added(held)]
                if len(held[0][0]) > RUNS_HELD // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in held.pop()], ["key", "n", "uses"])
        if any(len(run) for run, *_ in held):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _added(held)], ["key", "n", "uses"])

    marked = docs.select(text, F.coalesce(training, F.lit(False)).alias("_training"))
    return marked.mapInArrow(count, "key long, n long, uses long").groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("uses").alias("uses")
    )


class Short(NamedTuple):
    """What followed the short contexts, for every run of three bytes in ascending order."""

    run: np.ndarray
    seen: np.ndarray


def short_contexts(runs: DataFrame) -> Short:
    """Of text, whose characters are few, this stays small: it has at most one entry for three bytes."""
    found = runs.groupBy(F.col("key").bitwiseAND((1 << 8 * (SHORT + 1)) - 1).alias("run")).agg(F.sum("n").alias("n"))
    table = found.toArrow().sort_by("run")
    run, n = table["run"].to_numpy().view(np.uint64), table["n"].to_numpy()
    return Short(run, np.stack([_seen(_last(run, k + 1), n) for k in range(1, SHORT + 1)]))


def _by_context(runs: DataFrame, short: Short, use: Callable, schema: str) -> DataFrame:
    """What ``use(key, uses, seen)`` makes of all runs; ``seen`` has the counts of every order."""
    return _by_task(runs, short, lambda parts: (use(key, uses, seen) for key, _, uses, seen in parts), schema)


def _by_task(runs: DataFrame, short: Short, use: Callable, schema: str) -> DataFrame:
    """What ``use`` makes of the parts ``(key, n, uses, seen)`` of each task.

    Longer contexts with the same last three bytes meet in one task, some thousand
    runs at a time, so their counts are whole and no table has to hold them all.
    """
    held = runs.sparkSession.sparkContext.broadcast(short)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        def ready(key: np.ndarray, n: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, ...]:
            at = np.searchsorted(held.value.run, _last(key, SHORT + 1))
            long = [_seen(_last(key, k + 1), n) for k in range(SHORT + 1, ORDERS + 1)]
            return key, n, uses, np.concatenate([held.value.seen[:, :, at], np.stack(long)])

        rest = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            rest = [np.r_[a, batch.column(c).to_numpy()] for a, c in zip(rest, ("context", "key", "n", "uses"), strict=True)]
            whole = int(np.searchsorted(rest[0], rest[0][-1])) if len(rest[0]) else 0
            if whole:
                yield ready(rest[1][:whole].view(np.uint64), rest[2][:whole], rest[3][:whole])
                rest = [a[whole:] for a in rest]
        if len(rest[0]):
            yield ready(rest[1].view(np.uint64), *rest[2:])

    context = F.shiftright("key", 8).bitwiseAND((1 << 8 * (SHORT + 1)) - 1)
    dealt = runs.select(context.alias("context"), "key", "n", "uses").repartition("context")
    return dealt.sortWithinPartitions("context").mapInArrow(lambda batches: use(follow(batches)), schema)


def _stretch(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.05) / (zeros + 0.05)).astype(np.float32)


def _level(total: np.ndarray) -> np.ndarray:
    """How sure a context is, from never seen to seen often."""
    return np.searchsorted([1, 3, 8, 32, 256], total, side="right").astype(np.int8)


def _evidence(key: np.ndarray, seen: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bit itself, and each order's prediction of it and how sure that is."""
    one = (key >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
    same, total = seen[:, bit + 1], seen[:, bit]
    ones = np.where(one, same, total - same)
    return one, _stretch(total - ones, ones), _level(total)


class Mixer(NamedTuple):
    """Trained predictor: gated weights and the last correction."""

    weight: np.ndarray
    refine: np.ndarray

    def logit(self, bit: int, stretch: np.ndarray, level: np.ndarray) -> np.ndarray:
        return (self.weight[bit, np.arange(ORDERS)[:, None], level] * stretch).sum(0)

    def bits(self, key: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Code length in bits of the last byte of each key after the five before it."""
        total = np.zeros(len(key))
        for bit in range(8):
            one, stretch, level = _evidence(key, seen, bit)
            mixed = self.logit(bit, stretch, level)
            final = (mixed + self.refine[bit, level[-1], _step(mixed)]) / 2
            total += np.logaddexp(0, np.where(one, -final, final)) / np.log(2)
        return total


def _step(logit: np.ndarray) -> np.ndarray:
    return np.clip((logit + 12) * (STEPS / 24), 0, STEPS - 1).astype(np.int8)


class Lessons(NamedTuple):
    """What one task learned: its weights, how much text each saw, and outcomes by mixed prediction."""

    weight: np.ndarray
    seen: np.ndarray
    sums: np.ndarray


def _first_weights() -> np.ndarray:
    """Weights without training; a context never seen has none."""
    weight = np.full((8, ORDERS, LEVELS), 0.3, np.float32)
    weight[:, :, 0] = 0
    return weight


def learn(parts: Iterator[tuple[np.ndarray, ...]], rate: float = 0.1) -> Lessons:
    """Weights learned online over all training runs, each predicted without one occurrence of its own."""
    weight = _first_weights()
    mixer = Mixer(weight, np.zeros((8, LEVELS, STEPS), np.float32))
    squares, uses, sums = np.full(weight.shape, 1e-3), np.zeros(weight.shape), np.zeros((2, 8, LEVELS, STEPS))
    for key, n, _, seen in parts:
        known = np.flatnonzero(n)
        turns = -(-len(known) // TURN)
        for turn in range(turns):  # neighbours share their contexts, so each turn takes runs from everywhere
            at = known[turn::turns]
            part, own, others = key[at], n[at], seen[:, :, at] - 1
            for bit in range(8):
                one, stretch, level = _evidence(part, others, bit)
                mixed = mixer.logit(bit, stretch, level)
                miss = one - 1 / (1 + np.exp(-mixed))
                np.add.at(sums, (one.astype(int), bit, level[-1], _step(mixed)), own)
                for k in range(ORDERS):
                    slope = np.bincount(level[k], miss * stretch[k] * own, LEVELS) / TURN
                    squares[bit, k] += slope**2
                    uses[bit, k] += np.bincount(level[k], own, LEVELS)
                    weight[bit, k] += rate * slope / np.sqrt(squares[bit, k])
    return Lessons(weight, uses, sums)


def fitted_mixer(runs: DataFrame, short: Short) -> Mixer:
    """A mixer trained on all training text of ``runs``.

    Every task learns from its own runs; their weights are averaged by the text they saw.
    """

    def teach(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        lessons = learn(parts)
        yield pa.RecordBatch.from_pydict({f: [x.astype(np.float64).tobytes()] for f, x in lessons._asdict().items()})

    seen = np.full((8, ORDERS, LEVELS), 1e-6)
    weight = _first_weights() * seen
    sums = np.full((2, 8, LEVELS, STEPS), 0.4)
    centre = (np.arange(STEPS) + 0.5) * (24 / STEPS) - 12
    sums[0] *= 1 / (1 + np.exp(centre))
    sums[1] *= 1 / (1 + np.exp(-centre))
    for r in _by_task(runs, short, teach, "weight binary, seen binary, sums binary").collect():
        n = np.frombuffer(r.seen).reshape(seen.shape)
        weight += np.frombuffer(r.weight).reshape(seen.shape) * n
        seen += n
        sums += np.frombuffer(r.sums).reshape(sums.shape)
    return Mixer((weight / seen).astype(np.float32), np.log(sums[1] / sums[0]).astype(np.float32))


def code_lengths(runs: DataFrame, short: Short, mixer: Mixer) -> DataFrame:
    """``(key, uses, bits)``: code length of the last byte of every run."""

    def predict(key: np.ndarray, uses: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(uses), pa.array(mixer.bits(key, seen))], ["key", "uses", "bits"]
        )

    return _by_context(runs, short, predict, "key long, uses long, bits double")


def _mixed_scores(docs: DataFrame, lengths: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(doc_id, bits, n_bytes)`` of whole texts, their end included.

    The most used runs are looked up in a bounded table, all others by a join.
    """
    size, cut, total = F.floor(16 * F.log2("uses")), 0, 0
    for r in sorted(lengths.groupBy(size.alias("size")).count().collect(), reverse=True):
        total += r["count"]
        if total > FREQUENT_RUNS:
            cut = r["size"] + 1
            break
    top = lengths.where(size >= cut).select("key", F.col("bits").cast("float")).toArrow()
    key, bits = top["key"].to_numpy(), top["bits"].to_numpy()
    del top
    order = np.argsort(key)
    held = docs.sparkSession.sparkContext.broadcast((key[order], bits[order]))
    del key, bits, order

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, bits = held.value
        for rows, data, offsets in text_blocks(batches, text, LOOKED_UP):
            key, row = _keys(data, offsets)
            distinct, at = np.unique(key.view(np.int64), return_inverse=True)
            place = np.minimum(np.searchsorted(frequent, distinct), max(len(frequent) - 1, 0))
            hit = frequent[place] == distinct if len(frequent) else np.zeros(len(distinct), bool)
            each = np.zeros(len(distinct))
            each[hit] = bits[place[hit]]
            summed, ids = np.bincount(row, each[at], minlength=rows.num_rows), rows.column(doc_id)
            rare = np.flatnonzero(~hit[at]) if not hit.all() else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([ids, ids.take(pa.array(row[rare]))]),
                    pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(distinct[at[rare]])]),
                    pa.concat_arrays([pa.array(summed), pa.nulls(len(rare), pa.float64())]),
                    pa.concat_arrays([pa.array(np.diff(offsets)), pa.nulls(len(rare), pa.int64())]),
                ],
                [doc_id, "key", "bits", "n_bytes"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    looked = docs.select(doc_id, text).mapInArrow(look_up, f"`{doc_id}` {kind}, key long, bits double, n_bytes long")
    if not cut:
        return looked.drop("key")
    looked = saved(looked, "runs-looked-up")
    rare = (
        looked.where("key is not null").select(doc_id, "key").join(lengths.where(size < cut), "key")
        .groupBy(doc_id).agg(F.sum("bits").alias("more_bits"))
    )
    return looked.where("key is null").join(rare, doc_id, "left").select(
        doc_id, (F.col("bits") + F.coalesce("more_bits", F.lit(0.0))).alias("bits"), "n_bytes"
    )


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: how often each word occurs, as a 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches, text, 2 << 20):
            word, n = np.unique(words(data, offsets).hash, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_scores(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score)`` from word frequencies."""
    counts = saved(word_counts(training, text), "word-counts")
    texts = training.count()
    distinct, total = counts.agg(F.count("*"), F.sum("n")).first()
    total = (total or 0) + texts
    vocabulary = distinct + (texts > 0)
    below = float(np.log10(total + vocabulary + 1))
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas().sort_values("word")
    held = docs.sparkSession.sparkContext.broadcast((top["word"].to_numpy(), np.log10(top["n"].to_numpy() + 1.0)))
    end, end_known = float(np.log10(texts + 1)), int(texts > 0)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, logs = held.value
        for rows, data, offsets in text_blocks(batches, text):
            w = words(data, offsets)
            value, n = w.hash.view(np.int64), rows.num_rows
            at = np.minimum(np.searchsorted(frequent, value), max(len(frequent) - 1, 0))
            hit = frequent[at] == value if len(frequent) else np.zeros(len(value), bool)
            tokens = np.bincount(w.row, minlength=n) + 1
            known = np.bincount(w.row[hit], minlength=n) + end_known
            summed = np.bincount(w.row[hit], logs[at[hit]], minlength=n) + end
            ids, rare = rows.column(doc_id), w.row[~hit]
            more = len(rare)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([ids, ids.take(pa.array(rare))]),
                    pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(value[~hit])]),
                    *(pa.concat_arrays([pa.array(x), pa.nulls(more, pa.array(x).type)]) for x in (tokens, known, summed)),
                ],
                [doc_id, "word", "tokens", "known", "logs"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    looked = saved(
        docs.select(doc_id, text).mapInArrow(
            look_up, f"`{doc_id}` {kind}, word long, tokens long, known long, logs double"
        ), "words",
    )
    rare = (
        looked.where("word is not null").select(doc_id, "word").join(counts, "word")
        .groupBy(doc_id).agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    return looked.where("word is null").join(rare, doc_id, "left").select(
        doc_id, F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("tokens") * below).alias("base_score"),
    )


def language_model_scores(
    docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every row of ``docs``, learning from those for which ``training`` holds.

    Returns ``(doc_id, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte)``; ``score`` is the model's log10 probability of the text with
    A-Z lower-cased, its end included.  A null text reads as empty.  Ids must be
    unique.  Without training text every byte is equally likely.
    """
    runs = saved(byte_runs(docs, training, text), "byte-runs")
    short = short_contexts(runs)
    mixer = fitted_mixer(runs, short)
    lengths = saved(code_lengths(runs, short, mixer), "code-lengths")
    mixed = _mixed_scores(docs, lengths, doc_id, text)
    return word_scores(docs, docs.where(training), doc_id, text).join(mixed, doc_id).select(
        doc_id, "n_tokens", "n_known", "train_tokens", "base_score",
        (-F.col("bits") * float(np.log10(2))).alias("score"),
        (F.col("bits") / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    held_out = fold("doc_id", 7) == 2
    return language_model_scores(documents(spark, data_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score", "bits_per_byte",
    )
