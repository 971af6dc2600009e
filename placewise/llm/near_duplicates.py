"""Near-duplicate documents by a forest of sorted MinHash signatures.

1. Every document gets a MinHash signature of its set of word shingles.
   Documents with the same set are one class, and only its smallest id goes on.
2. The forest: the signature is rotated to start at each of ``TREES`` places, and
   each rotation is sorted over the whole cluster.  Documents that share the
   longest prefix stand next to each other, so the nearest ``NEAREST`` rows are
   the candidates.  In a dense region they share long prefixes and in a sparse
   one short ones: the depth adapts to the region, and no group of any size is
   ever expanded into all its pairs.
3. Candidates whose signatures agree enough join documents into families.  Within
   a family all pairs are compared on their full shingle sets; a large family is
   cut into blocks that are compared two by two.  Only each
   member's link with the smallest id of its group leaves a task.
4. The connected components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.groups import block_meetings, gathered, grouped, link_batch, member_links
from placewise.llm.text import documents, mix, saved, shingles, text_blocks, words
from placewise.operators.clusters import connected_components

TREES = 24
DEPTH = 3
VALUES = TREES * DEPTH
NEAREST = 12
#: Five standard errors below the link threshold for a signature of 72 values.
SLACK = 0.22
#: Text of one side of a comparison that a task holds at once.
BLOCK_TEXT = 4 << 20
BLOCK_ROWS = 1000
#: Size of the bitmap that tells which documents may be in a family: 8 MB.
MEMBER_BITS = 1 << 26

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(VALUES + 1, 2 * VALUES + 1, dtype=np.uint64))


def _signature(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Smallest value per row and hash function, 32 bits each."""
    out = np.empty((len(first), VALUES), ">u4")
    for k in range(VALUES):
        out[:, k] = np.minimum.reduceat((values * _FACTORS[k] + _SHIFTS[k]) >> np.uint64(32), first)
    return out


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Distinct shingle hashes of each row, sorted."""
    value, row = shingles(words(data, offsets), size)
    ends = np.searchsorted(row, np.arange(len(offsets)))
    return [np.unique(value[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def signatures(docs: DataFrame, size: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, signature, bytes)``; no set hash or signature without words.

    ``set_a`` and ``set_b`` together are a 128-bit hash of the whole set.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, text):
            sets = _sets(data, offsets, size)
            count = np.array([len(s) for s in sets], np.int64)
            filled = np.flatnonzero(count)
            a, b = np.zeros((2, len(sets)), np.uint64)
            sig: list[bytes | None] = [None] * len(sets)
            if len(filled):
                values = np.concatenate([sets[i] for i in filled])
                first = np.cumsum(count[filled]) - count[filled]
                a[filled] = np.add.reduceat(mix(values), first)
                b[filled] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), first)
                for i, line in zip(filled, _signature(values, first), strict=True):
                    sig[i] = line.tobytes()
            empty = count == 0
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(doc_id).cast(pa.int64()),
                    pa.array(count),
                    pa.array(a.view(np.int64), mask=empty),
                    pa.array(b.view(np.int64), mask=empty),
                    pa.array(sig, pa.binary()),
                    pa.array(np.diff(offsets)),
                ],
                ["id", "n_shingles", "set_a", "set_b", "signature", "bytes"],
            )

    return docs.select(doc_id, text).mapInArrow(
        sign, "id long, n_shingles long, set_a long, set_b long, signature binary, bytes long"
    )


def _forest_rows(sets: DataFrame) -> DataFrame:
    """``(tree, turned, id)`` where another document shares the first values of the turned signature."""
    wide = 4 * DEPTH
    starts = saved(
        sets.select("id", F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(TREES - 1)),
            lambda t: F.xxhash64(t, F.substring("signature", t * wide + 1, F.lit(wide))),
        )).alias("tree", "start")),
        "tree-starts",
    )
    shared = starts.groupBy("start").count().where("count > 1").select("start")
    # The signatures join last: only a few documents share a start with any other.
    trees = starts.join(shared, "start", "left_semi").groupBy("id").agg(F.collect_list("tree").alias("trees"))
    at = F.col("tree") * wide
    turned = F.concat(
        F.substring("signature", at + 1, F.lit(4 * VALUES)), F.substring("signature", F.lit(1), at)
    )
    return (
        trees.join(sets.select("id", "signature"), "id")
        .select("id", "signature", F.explode("trees").alias("tree"))
        .select("tree", turned.alias("turned"), "id")
    )


def _close(tree: np.ndarray, sign: np.ndarray, ids: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the nearest rows of a sorted run whose signatures agree enough."""
    left, right = [], []
    for step in range(1, min(NEAREST + 1, len(ids))):
        near = (tree[step:] == tree[:-step]) & (sign[step:, :DEPTH] == sign[:-step, :DEPTH]).all(1)
        at = np.flatnonzero(near)
        at = at[(sign[at] == sign[at + step]).mean(1) >= least]
        left.append(ids[at])
        right.append(ids[at + step])
    none = np.zeros(0, np.int64)
    return gathered(np.concatenate([none, *left]), np.concatenate([none, *right]))


def candidate_links(sets: DataFrame, similarity: float) -> DataFrame:
    """``(u, v)``: neighbours in some sorted order whose signatures agree enough.

    Each task compares a range of one sorted order.  Rows at the ends of a range
    are compared once more across the boundary.
    """
    least = similarity - SLACK

    def columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sign = np.frombuffer(b"".join(batch.column("turned").to_pylist()), ">u4").reshape(-1, VALUES)
        return batch.column("tree").to_numpy(), sign.astype(np.uint32), batch.column("id").to_numpy()

    def result(u: np.ndarray, v: np.ndarray, edge: pa.RecordBatch | None) -> pa.RecordBatch:
        n = 0 if edge is None else edge.num_rows
        none = [None] * len(u)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([*u.tolist(), *[None] * n], pa.int64()),
                pa.array([*v.tolist(), *[None] * n], pa.int64()),
                pa.array(none + (edge.column("tree").to_pylist() if n else []), pa.int32()),
                pa.array(none + (edge.column("turned").to_pylist() if n else []), pa.binary()),
                pa.array(none + (edge.column("id").to_pylist() if n else []), pa.int64()),
            ],
            ["u", "v", "tree", "turned", "id"],
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail, first = None, True
        for batch in batches:
            for start in range(0, batch.num_rows, 4000):
                part = batch.slice(start, 4000)
                if first:
                    yield result(*[np.zeros(0, np.int64)] * 2, part.slice(0, NEAREST))
                    first = False
                both = part if tail is None else pa.concat_batches([tail, part])
                yield result(*_close(*columns(both), least), None)
                tail = both.slice(max(0, both.num_rows - NEAREST))
        if tail is not None:
            yield result(*[np.zeros(0, np.int64)] * 2, tail)

    def across(table: pa.Table) -> pa.Table:
        table = table.sort_by([("turned", "ascending"), ("id", "ascending")]).combine_chunks()
        u, v = _close(*columns(table.to_batches()[0]), least)
        return pa.table({"u": u, "v": v})

    ordered = _forest_rows(sets).repartitionByRange("tree", "turned", "id").sortWithinPartitions(
        "tree", "turned", "id"
    )
    found = saved(
        ordered.mapInArrow(compare, "u long, v long, tree int, turned binary, id long"), "neighbours"
    )
    edges = found.where("u is null").select("tree", "turned", "id").distinct()
    met = edges.groupBy("tree").applyInArrow(across, "u long, v long")
    return found.where("u is not null").select("u", "v").unionByName(met).where("u != v")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    value = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    column = np.cumsum(np.r_[False, value[1:] != value[:-1]])
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    out = np.zeros((len(sets), len(sets)), np.float32)
    if len(column):
        column = np.cumsum(np.r_[False, column[1:] != column[:-1]])
        width = 4096
        for start in range(0, int(column[-1]) + 1, width):
            a, b = np.searchsorted(column, [start, start + width])
            held = np.zeros((len(sets), width), np.float32)
            held[owner[a:b], column[a:b] - start] = 1
            out += held @ held.T
    return out


def _may_be_in(members: DataFrame, key: str) -> Callable[[str], Column]:
    """A test on an id column that holds for every ``key`` of ``members`` and for few others.

    It looks ids up in a bitmap of fixed size, so texts that meet no other need not be
    shuffled.  Ids that pass by chance only cost time.
    """

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(MEMBER_BITS))

    one_based = place(key) + 1  # as Spark's bitmap functions count
    parts = members.groupBy(F.bitmap_bucket_number(one_based).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(one_based)).alias("bits")
    )
    bits = np.zeros(MEMBER_BITS // 8, np.uint8)
    for r in parts.collect():
        start = (r.part - 1) * len(r.bits)
        bits[start : start + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    held = members.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def test(at: pd.Series) -> pd.Series:
        at = at.to_numpy()
        return pd.Series((held.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return lambda column: test(place(column))


def confirmed_links(
    docs: DataFrame, families: DataFrame, size: int, percent: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Links ``(u, v)`` that join what is similar enough within each family.

    ``families`` is ``(id, family, bytes)``.  Similar enough means
    ``100 * intersection >= percent * union`` of the full shingle sets.
    """
    sizes = families.groupBy("family").agg(F.sum("bytes").alias("total"), F.count("*").alias("n"))
    blocks = F.greatest(F.ceil(F.col("total") / BLOCK_TEXT), F.ceil(F.col("n") / BLOCK_ROWS))
    placed = families.join(sizes, "family").withColumn("blocks", blocks.cast("int"))
    meetings = block_meetings(placed, "id").select(F.col("id").alias(doc_id), "family", "a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []
        for table in grouped(batches, ["family", "a", "b"]):
            if len(table) < 2:
                continue
            sets = [s for _, data, at in text_blocks(iter(table.to_batches()), text) for s in _sets(data, at, size)]
            both = _overlaps(sets).astype(np.float64)
            count = np.array([len(s) for s in sets], float)
            union = count[:, None] + count[None, :] - both
            linked = 100 * both >= percent * union
            links += member_links(table.column(doc_id).to_numpy(), linked)
            if len(links) > 10_000:
                yield link_batch(links)
                links = []
        yield link_batch(links)

    meets = _may_be_in(families, "id")
    return (
        docs.select(F.col(doc_id).cast("long").alias(doc_id), text)
        .where(F.col(doc_id).isNotNull())
        .where(meets(doc_id))
        .join(meetings, doc_id)
        .repartition("family", "a", "b")
        .sortWithinPartitions("family", "a", "b")
        .mapInArrow(compare, "u long, v long")
    )


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked when ``100 * intersection >= percent * union`` holds for
    their sets of ``size``-word shingles; a text with fewer words is one shingle.
    A component is named by its smallest id, and that document is ``kept``.
    Null, empty and blank texts have no shingles and link with nothing.  Ids must
    be whole numbers; rows that repeat an id get equal results.
    """
    signed = saved(signatures(docs, size, doc_id, text), "signatures")
    filled = signed.where("signature is not null")
    classes = filled.groupBy("set_a", "set_b").agg(
        F.min_by("signature", "id").alias("signature"), F.min("id").alias("id"), F.max("bytes").alias("bytes")
    )
    classes = saved(classes, "classes")
    families = connected_components(candidate_links(classes, percent / 100))
    members = families.join(classes, F.col("node") == F.col("id")).select(
        "id", F.col("root").alias("family"), "bytes"
    )
    links = confirmed_links(docs, saved(members, "families"), size, percent, doc_id, text)
    components = connected_components(saved(links, "links"))
    named = classes.join(components, F.col("id") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("root", "id").alias("component_id")
    )
    return (
        signed.join(named, ["set_a", "set_b"], "left")
        .select(
            F.col("id").alias(doc_id), "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(doc_id) == F.col("component_id"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates; columns are those of ``docs``."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, data_dir), size=3, percent=85)
