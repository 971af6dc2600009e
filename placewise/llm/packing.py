"""Packing tokenised documents into training sequences.

Each document is cut into pieces no longer than a sequence, and the pieces are
packed by vector best fit.  A sequence has three capacities: tokens, number of
pieces, and attention cost (the sum of squared piece lengths).  Pieces are
placed longest first into the open sequence that has room in every dimension and
whose weighted remainder after placing is smallest.

The pieces are dealt into groups by a hash; each group is packed by itself, so
the work is spread over the cluster and a group leaves at most a few sequences
unfilled.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.text import documents, saved

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 20_000
CACHED_CHUNKS = 600_000
END_OF_DOCUMENT = 1

PIECES = "piece int, start long, length long, ids_crc32 long"

#: Letters that Unicode normalisation leaves alone, and the marks after them.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)").fullmatch
#: Byte-level vocabularies write these bytes as themselves and the others from U+0100 on.
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_WRITTEN = {b: chr(0x100 + k) for k, b in enumerate(sorted(set(range(256)) - _PRINTED))}


class ChunkEncoder(dict):
    """Token ids, as little-endian 32-bit integers, of each chunk between spaces.

    The vocabulary drops white space and never joins tokens across it, so the
    ids of a text are those of its chunks in order.  It also ignores case and
    parts a word from the marks after it, so ``Word`` and ``word!!`` share the ids
    of ``word``.  Chunks, words and marks are each kept up to a fixed number; later
    ones are encoded each time they occur.
    """

    def __init__(self, tokenizer_file: str, kept: int = CACHED_CHUNKS):
        from tokenizers import Tokenizer

        self.tokenizer, self.kept = Tokenizer.from_file(tokenizer_file), kept
        self.tokens = self.tokenizer.model.tokenize
        self.words: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}

    def _keep(self, kept: dict[str, bytes], key: str, ids: list[int]) -> bytes:
        value = array("I", ids).tobytes()
        if len(kept) < self.kept:
            kept[key] = value
        return value

    def _whole(self, chunk: str) -> list[int]:
        return self.tokenizer.encode(chunk, add_special_tokens=False).ids

    def _word(self, word: str) -> list[int]:
        written = word if word.isascii() else word.encode().decode("latin-1").translate(_WRITTEN)
        return [t.id for t in self.tokens(written)]

    def __missing__(self, chunk: str) -> bytes:
        if not (plain := _PLAIN(chunk)):
            return self._keep(self, chunk, self._whole(chunk))
        word, marks = plain[1].lower(), plain[2]
        value = self.words.get(word) or self._keep(self.words, word, self._word(word))
        if marks:
            value += self.marks.get(marks) or self._keep(self.marks, marks, self._whole(marks))
        if len(self) < self.kept:
            self[chunk] = value
        return value

    def encode(self, text: str) -> bytes:
        chunks = text.replace("\n", " ").replace("\t", " ").split(" ")
        return b"".join(map(self.__getitem__, chunks))


_encoders: dict[str, ChunkEncoder] = {}


def encoder(tokenizer_file: str) -> ChunkEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = ChunkEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = SEQUENCE_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's tokens, cut where too long.

    Every document ends with one closing token, so a null or empty text is one
    piece of length 1.  ``tokenizer_file`` must be readable on every executor.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        for batch in batches:
            rows, out = [], []
            for row, value in enumerate(batch.column(text)):
                ids = encode(value.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at : at + 4 * max_tokens]
                    rows.append(row)
                    out.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            piece, start, length, crc = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(doc_id).take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                ],
                [doc_id, "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(cut, f"`{doc_id}` {kind}, {PIECES}")


def best_fit(
    lengths: np.ndarray,
    max_tokens: int,
    max_pieces: int,
    max_cost: int,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
    by: str = "norm",
) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of each piece, by vector best fit, longest piece first.

    ``by`` selects among the bins with room in all dimensions: ``norm`` takes
    the smallest weighted norm of what stays free, ``dot`` the largest weighted
    dot product of the piece and the room.  Ties go to the oldest bin.  A piece
    too long or too costly for an empty bin is an error.
    """
    capacity = np.array([max_tokens, max_pieces, max_cost], float)
    weight = np.array(weights, float)
    if len(lengths) and (lengths.max() > max_tokens or int(lengths.max()) ** 2 > max_cost):
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    room = np.empty((len(lengths), 3))
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    live, used = np.empty(len(lengths), np.int64), 0  # bins that can still take the shortest piece
    shortest = lengths.min() if len(lengths) else 0
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        free = room[live[:used]]
        fits = np.flatnonzero((free >= need).all(1))
        if len(fits):
            left = free[fits]
            if by == "norm":
                score = (weight * ((left - need) / capacity) ** 2).sum(1)
            else:
                score = -(weight * (need / capacity) * (left / capacity)).sum(1)
            place = int(fits[score.argmin()])
            b = live[place]
        else:
            b, place = opened, used
            room[b] = capacity
            live[used] = b
            opened, used = opened + 1, used + 1
        bins[i], offsets[i] = b, max_tokens - room[b, 0]
        room[b] -= need
        if room[b, 0] < shortest or room[b, 1] < 1:
            live[place : used - 1] = live[place + 1 : used].copy()
            used -= 1
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    max_pieces: int | None = None,
    max_cost: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
    by: str = "norm",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Without ``max_pieces`` and ``max_cost`` only the tokens limit a sequence,
    which gives the fewest sequences.  ``pieces`` should be a written table: it
    is counted before it is dealt out.
    """
    most, cost = max_pieces or max_tokens, max_cost or max_tokens**2
    groups = max(1, -(-pieces.count() // group_pieces))
    names = [f.name for f in pieces.schema]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        rows = [b for b in batches if len(b)]
        if rows:
            own = pd.concat(rows, ignore_index=True).sort_values(names, ignore_index=True)
            bins, offsets = best_fit(own["length"].to_numpy(), max_tokens, most, cost, weights, by)
            own["sequence_id"] = (TaskContext.get().partitionId() << 40) + bins
            own["offset"] = offsets
            yield own

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(groups, *names).mapInPandas(
        pack, f"{fields}, sequence_id long, offset long"
    )


def packed(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pieces of all documents with their place in a sequence."""
    return pack_pieces(saved(tokenized_pieces(docs, tokenizer_file), "pieces"))


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return packed(documents(spark, data_dir), tokenizer_file()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
        F.col("offset").cast("long").alias("offset"),
    )
