"""Encoding texts into the pieces of a SentencePiece vocabulary of the merge type, and back.

Such a vocabulary builds pieces by joining neighbours, the best-scored join first.
The encoder finds the same pieces from left to right.  An automaton gives the longest
piece that starts at each position.  A piece may follow another only if joining the
characters of both gives just these two; a row of pieces in which all neighbours
agree is the one that joining would have built.  Where no piece fits, the encoder
marks the position as failed and goes back to a shorter piece before it.

Text is cut wherever no piece of the vocabulary spans two neighbouring characters.
Most such parts are words that come again, so a worker keeps their ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.text import documents, text_blocks

SPACE_MARK = "▁"
KEPT_PARTS = 600_000
KEPT_LENGTH = 64


class PieceEncoder(dict):
    """Piece ids, as 32-bit integers, of each word with the space marks before it."""

    def __init__(self, model_file: str, kept: int = KEPT_PARTS):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model, self.kept = SentencePieceProcessor(model_file=model_file), kept
        named = [(self.model.id_to_piece(i), i) for i in range(self.model.get_piece_size())]
        self.bytes = [i for _, i in named if self.model.is_byte(i)]
        special = (self.model.is_byte, self.model.is_control, self.model.is_unknown)
        self.ids = {p: i for p, i in named if not any(f(i) for f in special)}
        self.score = {p: self.model.get_score(i) for p, i in self.ids.items()}
        self.spanned = {p[k : k + 2] for p in self.ids for k in range(len(p) - 1)}
        inside = any(b == SPACE_MARK != a for a, b in self.spanned)
        self.words = re.compile(".+" if inside else f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+", re.S).findall
        self.pieces = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) == 1 or self.joined(piece) == [piece]:  # others never come about
                self.pieces.add_word(piece, (len(piece) - 1, piece))
        self.pieces.make_automaton()
        self.shorter: dict[str, str] = {}
        self.agree: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, bytes] = {}

    def joined(self, text: str) -> list[str]:
        """The pieces of a short text, by joining the best-scored neighbours, the first of equals."""
        parts, score = list(text), self.score.get
        pairs = [score(a + b) for a, b in zip(parts, parts[1:])]
        while found := [s for s in pairs if s is not None]:
            k = pairs.index(max(found))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            if k:
                pairs[k - 1] = score(parts[k - 1] + parts[k])
            if k < len(pairs):
                pairs[k] = score(parts[k] + parts[k + 1])
        return parts

    def _agree(self, before: str, piece: str) -> bool:
        known = self.agree.get((before, piece))
        if known is None:
            known = self.joined(before + piece) == [before, piece]
            if len(self.agree) < self.kept:
                self.agree[before, piece] = known
        return known

    def _shorter(self, piece: str) -> str:
        """The longest other piece that ``piece`` starts with; empty for a single character."""
        if piece not in self.shorter:
            starts = (piece[:k] for k in range(len(piece) - 1, 0, -1))
            self.shorter[piece] = next((s for s in starts if s in self.pieces), "")
        return self.shorter[piece]

    def split(self, part: str) -> list[str]:
        """The pieces of a part all of whose characters have one."""
        longest = [""] * len(part)
        for end, (back, piece) in self.pieces.iter(part):
            longest[end - back] = piece  # later ends give longer pieces
        out: list[str] = []
        failed = bytearray(len(part) + 1)
        at, piece = 0, longest[0]
        while at < len(part):
            while piece and (failed[at + len(piece)] or (out and not self._agree(out[-1], piece))):
                piece = self._shorter(piece)
            if piece:
                out.append(piece)
                at += len(piece)
                piece = longest[at] if at < len(part) else ""
            else:
                failed[at] = 1
                piece = out.pop()
                at -= len(piece)
        return out

    def _part(self, part: str) -> bytes:
        if part in self.parts:
            return self.parts[part]
        if part[0] in self.ids:
            ids = [self.ids[p] for p in self.split(part)]
        else:  # a character without a piece is written as its bytes
            ids = [self.bytes[b] for b in part.encode()]
        value = array("i", ids).tobytes()
        if len(part) <= KEPT_LENGTH and len(self.parts) < self.kept:
            self.parts[part] = value
        return value

    def __missing__(self, word: str) -> bytes:
        cuts = [k for k in range(1, len(word)) if word[k - 1 : k + 1] not in self.spanned]
        value = b"".join(self._part(word[a:b]) for a, b in zip([0, *cuts], [*cuts, len(word)]))
        if len(word) <= KEPT_LENGTH and len(self) < self.kept:
            self[word] = value
        return value

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.words(self.model.normalize(text))))


_encoders: dict[str, PieceEncoder] = {}


def encoder(model_file: str) -> PieceEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    if model_file not in _encoders:
        _encoders[model_file] = PieceEncoder(model_file)
    return _encoders[model_file]


def encoded(
    docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, ids)``: the piece ids of every whole text, one row per row of ``docs``.

    A null or empty text has no ids.  Rows may repeat, ids may be null, and other
    columns are not read.  The vocabulary must be of the merge type, with pieces for
    single bytes, and readable on every executor as ``model_file``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model_file)
        for rows, _, _ in text_blocks(batches, text):
            found = [own.encode(value.as_py() or "") for value in rows.column(text)]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column(doc_id), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)],
                [doc_id, "ids"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(encode, f"`{doc_id}` {kind}, ids array<int>")


def decoded(encoded_docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that the vocabulary gives for ``ids``; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(model_file).model
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = [model.decode(ids.as_py() or []) for ids in rows.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "decoded"]
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded_docs.schema)
    return encoded_docs.mapInArrow(decode, f"{fields}, decoded string")


def model_file(folder: str | None = None) -> str:
    """The SentencePiece vocabulary in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pieces of every document, with checksums of its ids and of the text they give back."""
    model = model_file()
    return decoded(encoded(documents(spark, data_dir), model), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
