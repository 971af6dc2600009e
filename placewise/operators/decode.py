"""Tagging address columns with a trained model: Viterbi over Arrow batches.

The model tables are turned into small NumPy arrays on the driver (their size
is bounded by the vocabulary cap) and broadcast once; every Python worker
deserialises them once and reuses them for all its batches.  Inside a batch,
rows of equal token count are decoded together: the recurrence loops over
token positions only, with NumPy over rows x labels x labels.

The result per row is the canonical component list ``pairs``:
``array<struct<label, value>>`` in text order, where a component is a maximal
run of tokens with one label and its value is those tokens joined by spaces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placewise.functions.labels import LABELS
from placewise.operators.tagger import py_token_shape, tokens_and_commas

SMOOTHING = 0.1
PAIR_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("label", T.StringType(), nullable=False),
            T.StructField("value", T.StringType(), nullable=False),
        ]
    ),
    containsNull=False,
)
_NEG = -1e30
#: Rows of a batch that are tagged and handed on together.
BATCH_ROWS = 2048
#: Tokens, padding included, that are decoded at once; one text may have more.
DECODED_TOKENS = 1 << 14


class HmmModel:
    """Log-probability arrays of a trained tagger."""

    def __init__(self, tables: dict):
        s = len(LABELS)
        idx = {label: i for i, label in enumerate(LABELS)}
        states = {r[0]: r for r in tables["states"]}
        tokens = np.zeros(s)
        commas = np.zeros(s)
        first = np.zeros(s)
        for label, n, c, f in states.values():
            tokens[idx[label]] = n
            commas[idx[label]] = c
            first[idx[label]] = f
        live = tokens > 0
        a = SMOOTHING
        self.live = live
        with np.errstate(divide="ignore"):
            self.log_pi = np.where(live, np.log((first + a) / (first.sum() + a * live.sum())), _NEG)
            trans = np.zeros((s, s))
            end = np.zeros(s)
            for frm, to, n in tables["transitions"]:
                if to is None:
                    end[idx[frm]] += n
                else:
                    trans[idx[frm], idx[to]] += n
            out = trans.sum(axis=1) + end
            denom = out + a * (live.sum() + 1)
            self.log_a = np.where(
                live[:, None] & live[None, :],
                np.log((trans + a) / np.maximum(denom, 1e-12)[:, None]),
                _NEG,
            )
            self.log_end = np.where(live, np.log((end + a) / np.maximum(denom, 1e-12)), _NEG)
            self.log_comma = np.stack(
                [
                    np.where(live, np.log((tokens - commas + a) / (tokens + 2 * a)), _NEG),
                    np.where(live, np.log((commas + a) / (tokens + 2 * a)), _NEG),
                ]
            )
        self.vocab = set(tables["vocab"])
        obs_names = sorted({r[1] for r in tables["emissions"]})
        self.obs_index = {o: i for i, o in enumerate(obs_names)}
        counts = np.zeros((s, len(obs_names) + 1))
        for label, o, n in tables["emissions"]:
            counts[idx[label], self.obs_index[o]] += n
        v = len(obs_names) + 1
        with np.errstate(divide="ignore"):
            self.log_b = np.where(
                live[:, None],
                np.log((counts + a) / (tokens[:, None] + a * v)),
                _NEG,
            )
        self.unseen = len(obs_names)

    def observe(self, token: str) -> int:
        """Observation index of a token: the word if known, else its shape."""
        if token in self.vocab:
            key = "w:" + token
        else:
            key = "s:" + py_token_shape(token)
        return self.obs_index.get(key, self.unseen)

    def paths(
        self, tokens: Sequence[list[str]], commas: Sequence[list[bool]]
    ) -> list[list[int]]:
        """The most likely labels of each row's tokens; no row is empty."""
        lengths = np.array([len(row) for row in tokens])
        width = int(lengths.max())
        obs = np.zeros((len(tokens), width), dtype=np.int64)
        com = np.zeros((len(tokens), width), dtype=bool)
        for r, (row, n) in enumerate(zip(tokens, lengths)):
            obs[r, :n] = [self.observe(t) for t in row]
            com[r, :n] = commas[r]
        return [path[:n].tolist() for path, n in zip(self.viterbi(obs, com, lengths), lengths)]

    def viterbi(
        self, obs: np.ndarray, commas: np.ndarray, lengths: np.ndarray | None = None
    ) -> np.ndarray:
        """Best label index per token for rows ``[B, T]``, padded past ``lengths``.

        A padded position keeps its row's scores and points back to the same
        label, so a short row decodes exactly as it would alone; ties go to
        the lowest label index.
        """
        b, t = obs.shape
        s = self.log_a.shape[0]
        emit = self.log_b[:, obs].transpose(1, 2, 0) + self.log_comma[commas.astype(int)]
        delta = self.log_pi[None, :] + emit[:, 0, :]
        stay = np.arange(s, dtype=np.int16)
        back = np.empty((b, t, s), dtype=np.int16)
        back[:, 0, :] = stay
        for i in range(1, t):
            scores = delta[:, :, None] + self.log_a[None, :, :]
            best = scores.argmax(axis=1)
            new = np.take_along_axis(scores, best[:, None, :], axis=1)[:, 0, :] + emit[:, i, :]
            if lengths is None or i < lengths.min():
                delta = new
                back[:, i, :] = best
            else:
                active = (i < lengths)[:, None]
                delta = np.where(active, new, delta)
                back[:, i, :] = np.where(active, best, stay)
        delta = delta + self.log_end[None, :]
        path = np.zeros((b, t), dtype=np.int16)
        path[:, t - 1] = delta.argmax(axis=1)
        rows = np.arange(b)
        for i in range(t - 1, 0, -1):
            path[:, i - 1] = back[rows, i, path[:, i]]
        return path


def components(tokens: Sequence[str], labels: Sequence[int]) -> list[dict]:
    """Maximal runs of one label as ``{label, value}`` in text order."""
    out: list[dict] = []
    start = 0
    for i in range(1, len(tokens) + 1):
        if i == len(tokens) or labels[i] != labels[start]:
            out.append({"label": LABELS[labels[start]], "value": " ".join(tokens[start:i])})
            start = i
    return out


def _bucket(length: int) -> int:
    """Rows are decoded together per bucket: exact up to 16 tokens, then
    powers of two, so the rare long texts share one pass of the recursion."""
    return length if length <= 16 else 1 << (length - 1).bit_length()


def tag_batch(model, tokens: list, commas: list) -> list:
    """Component pairs per row of a batch; rows of similar length decode together.

    ``model`` is any tagger with a ``paths`` method.
    """
    result: list = [None] * len(tokens)
    buckets: dict[int, list[int]] = {}
    for r, toks in enumerate(tokens):
        if toks is None:
            continue
        if len(toks) == 0:
            result[r] = []
            continue
        buckets.setdefault(_bucket(len(toks)), []).append(r)
    for length, alike in buckets.items():
        step = max(1, DECODED_TOKENS // length)
        for rows in (alike[i : i + step] for i in range(0, len(alike), step)):
            paths = model.paths([tokens[r] for r in rows], [commas[r] for r in rows])
            for r, path in zip(rows, paths):
                result[r] = components(tokens[r], path)
    return result


def tag(
    df: DataFrame,
    text: str,
    model,
    out: str = "pairs",
) -> DataFrame:
    """Add ``out`` (component pairs) for the address text column ``text``.

    ``model`` is a tagger, or the model tables of the first one.
    NULL text gives NULL; text without tokens gives an empty list.  Filters
    and projections on ``df`` should be applied before tagging: the decoding
    step is an opaque plan node that predicates cannot cross.
    """
    spark: SparkSession = df.sparkSession
    shared = spark.sparkContext.broadcast(HmmModel(model) if isinstance(model, dict) else model)
    toks, commas = tokens_and_commas(F.col(text))
    staged = df.withColumn("_tok", toks).withColumn("_comma", commas)
    names = df.columns
    schema = T.StructType(
        [f for f in df.schema.fields] + [T.StructField(out, PAIR_TYPE)]
    )
    arrow_pairs = pa.list_(
        pa.struct(
            [pa.field("label", pa.string(), nullable=False), pa.field("value", pa.string(), nullable=False)]
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for b in (b.slice(i, BATCH_ROWS) for b in batches for i in range(0, b.num_rows, BATCH_ROWS)):
            tokens = b.column("_tok").to_pylist()
            com = b.column("_comma").to_pylist()
            pairs = tag_batch(m, tokens, com)
            cols = [b.column(n) for n in names] + [pa.array(pairs, type=arrow_pairs)]
            yield pa.RecordBatch.from_arrays(cols, names=names + [out])

    return staged.mapInArrow(run, schema)


# --- component views --------------------------------------------------------


def last_wins(pairs: Column) -> Column:
    """Pairs with earlier repeats of a label removed (the later run wins)."""
    return F.filter(
        pairs,
        lambda e, i: ~F.exists(
            F.slice(pairs, i + 2, F.greatest(F.size(pairs), F.lit(1))),
            lambda x: x["label"] == e["label"],
        ),
    )


def component_map(pairs: Column) -> Column:
    """``map<label, value>``; the later run of a repeated label wins."""
    return F.map_from_entries(last_wins(pairs))


def long_components(df: DataFrame, keys: Sequence[str], pairs: str = "pairs") -> DataFrame:
    """One row per component: ``(keys..., pos, label, value)``."""
    return df.select(*keys, F.posexplode(pairs).alias("pos", "c")).select(
        *keys,
        F.col("pos").cast(T.IntegerType()).alias("pos"),
        F.col("c.label").alias("label"),
        F.col("c.value").alias("value"),
    )


def wide_components(components_map: Column) -> list[Column]:
    """One column per vocabulary label from a component map."""
    return [F.try_element_at(components_map, F.lit(label)).alias(label) for label in LABELS]
