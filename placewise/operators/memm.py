"""A discriminative tagger: a maximum-entropy Markov model (McCallum et al., 2000).

Each token's label is scored by a multinomial logistic regression over features of the
token, its neighbours and the previous label.  ``context_rows`` is the one table of what
the tagger may learn from; fitting reads nothing else, and tagging computes the same
features from the tokens of a text, with the label it chose itself as the previous one.

``pyspark.ml`` fits the regression on the gold previous label.  The model is a table of
feature weights.  A token's scores are the weights of three parts, its own, those of the
token before and those of the token after; each part is summed once and kept, because
the same tokens recur constantly.  Viterbi then adds the weight of each candidate
previous label and normalises per step, which is exactly the model's conditional
distribution, for all rows of similar length at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placewise.functions.labels import LABELS
from placewise.operators.tagger import MAX_DOCS, known_label, py_token_shape, sample_documents

#: Most features of the model, the most frequent ones.  A task sends gradients of so many
#: doubles for each label, so this bounds what reaches the driver at any corpus size.
MAX_FEATURES = 1 << 16
#: Distinct parts of contexts whose sums a Python worker keeps, of each of the three kinds.
KEPT_CONTEXTS = 1 << 15
START = "<s>"

CONTEXT_COLUMNS = (
    "doc_id", "pos", "label", "token", "shape", "comma_after", "prev_token", "prev_comma", "prev_label", "next_token",
)


def context_rows(tokens: DataFrame) -> DataFrame:
    """One row per token with a known label, with what the tagger may learn from.

    ``tokens`` are the labelled tokens of whole documents; exact repeats count once.
    Neighbours are those nearest in position, whatever their labels; a previous label
    outside the vocabulary is NULL.  ``shape`` writes letters and marks as ``a`` and
    decimal digits as ``9``.
    """
    near = Window.partitionBy("doc_id").orderBy("pos")
    shape = F.regexp_replace(F.regexp_replace("token", r"\p{Nd}", "9"), r"[\p{L}\p{M}]", "a")
    before = F.lag("label").over(near)
    return (
        tokens.dropDuplicates()
        .select(
            "*", shape.alias("shape"),
            F.lag("token").over(near).alias("prev_token"), F.lag("comma_after").over(near).alias("prev_comma"),
            F.when(known_label(before), before).alias("prev_label"), F.lead("token").over(near).alias("next_token"),
        )
        .where(known_label(F.col("label")))
        .select(*CONTEXT_COLUMNS)
    )


def _own(token: str, comma: bool, last: bool) -> list[str]:
    shape = py_token_shape(token)
    return ["bias", f"w={token}", f"s={shape}", f"c={comma}", f"sc={shape}|{comma}|{last}"]


def _before(token: str | None, comma: bool | None) -> list[str]:
    if token is None:
        return ["pw="]
    return [f"pw={token}", f"ps={py_token_shape(token)}", f"pc={comma}"]


def _after(token: str | None) -> list[str]:
    return ["nw="] if token is None else [f"nw={token}", f"ns={py_token_shape(token)}"]


def _features(rows: DataFrame) -> DataFrame:
    """``(features, label)`` for fitting, from the columns of ``context_rows``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                previous = r["prev_label"] or ("" if r["prev_token"] is not None else START)
                out.append(
                    _own(r["token"], r["comma_after"], r["next_token"] is None)
                    + _before(r["prev_token"], r["prev_comma"])
                    + _after(r["next_token"])
                    + [f"p={previous}"]
                )
            label = [float(LABELS.index(x)) for x in batch.column("label").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.list_(pa.string())), pa.array(label)], ["words", "label"])

    return rows.mapInArrow(build, "words array<string>, label double")


def train_memm(
    rows: DataFrame, model_dir: str, max_iter: int = 60, reg: float = 1e-4, max_docs: int = MAX_DOCS
) -> DataFrame:
    """Fit the model on ``context_rows`` alone, write its weights to ``model_dir`` and return them.

    Of a corpus with more than ``max_docs`` documents an even sample is used.
    """
    frame = _features(sample_documents(rows, max_docs)).checkpoint()
    vectorizer = CountVectorizer(inputCol="words", outputCol="features", vocabSize=MAX_FEATURES, binary=True)
    words = vectorizer.fit(frame)
    regression = LogisticRegression(
        family="multinomial", maxIter=max_iter, regParam=reg, elasticNetParam=0.0, standardization=False
    )
    model = regression.fit(words.transform(frame))
    weights = model.coefficientMatrix.toArray().T.tolist()
    table = [*zip(words.vocabulary, weights, strict=True), ("", model.interceptVector.tolist())]
    spark = rows.sparkSession
    spark.createDataFrame(table, "feature string, weights array<double>").write.parquet(model_dir)
    return spark.read.parquet(model_dir)


class _Part:
    """Summed weights of one part of a token's context, one row for each distinct part."""

    def __init__(self, weights: dict[str, np.ndarray], names, classes: int):
        self.weights, self.names, self.classes = weights, names, classes
        self.clear()

    def clear(self) -> None:
        self.place: dict[tuple, int] = {}
        self.rows: list[np.ndarray] = []

    def scores(self, parts: list[tuple]) -> np.ndarray:
        if len(self.rows) > KEPT_CONTEXTS:
            self.clear()
        for part in set(parts) - self.place.keys():
            known = [self.weights[n] for n in self.names(*part) if n in self.weights]
            self.place[part] = len(self.rows)
            self.rows.append(np.sum(known, axis=0) if known else np.zeros(self.classes))
        used, at = np.unique([self.place[p] for p in parts], return_inverse=True)
        return np.stack([self.rows[k] for k in used])[at]


class MemmModel:
    """A tagger from the table of weights that ``train_memm`` wrote."""

    def __init__(self, weights: DataFrame):
        table = {r.feature: np.array(r.weights) for r in weights.collect()}
        self.intercept = table.pop("")
        self.classes = classes = len(self.intercept)
        none = np.zeros(classes)
        self.start = table.get(f"p={START}", none)
        self.previous = np.stack([table.get(f"p={x}", none) for x in LABELS[:classes]])
        self.parts = [_Part(table, names, classes) for names in (_own, _before, _after)]

    def paths(self, tokens: Sequence[list[str]], commas: Sequence[list[bool]]) -> list[list[int]]:
        """The most likely labels of each row's tokens; no row is empty."""
        own, before, after = [], [], []
        for row, comma in zip(tokens, commas):
            own += [(t, c, i == len(row) - 1) for i, (t, c) in enumerate(zip(row, comma))]
            before += [(None, None), *zip(row[:-1], comma[:-1])]
            after += [(t,) for t in [*row[1:], None]]
        flat = self.intercept + sum(p.scores(x) for p, x in zip(self.parts, (own, before, after)))
        lengths = np.array([len(row) for row in tokens])
        width = lengths.max()
        filled = np.arange(width) < lengths[:, None]
        scores = np.zeros((len(tokens), width, self.classes))
        scores[filled] = flat
        first = scores[:, 0] + self.start
        best = first - np.logaddexp.reduce(first, axis=1, keepdims=True)
        back = np.tile(np.arange(self.classes, dtype=np.int16), (len(tokens), width, 1))
        for i in range(1, width):
            step = scores[:, i, None, :] + self.previous
            total = best[:, :, None] + step - np.logaddexp.reduce(step, axis=2, keepdims=True)
            going = filled[:, i, None]  # a row that has ended keeps its scores and labels
            back[:, i] = np.where(going, total.argmax(1), back[:, i])
            best = np.where(going, total.max(1), best)
        label = best.argmax(1)
        out = np.empty((len(tokens), width), np.int64)
        for i in range(width - 1, -1, -1):
            out[:, i] = label
            label = back[np.arange(len(tokens)), i, label]
        return [row[:n].tolist() for row, n in zip(out, lengths)]
