"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are fitted by rounds of assigning all parts and averaging.  To
spare distances, parts lie in metric trees whose balls know their sum and
count.  A tree is built from the middle: anchors, each the farthest point from
those before it, take the points around them, are split further downwards and
joined in pairs upwards.  A ball passes on only the entries that can be nearest
to one of its points; with one entry left, the whole ball is added at once.

All arithmetic is on whole numbers, so results do not depend on how Spark cuts
or retries the work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.common import ARROW_ROWS, join_groups, stored, table

SCALE = 1024
LARGEST = 1 << 22
BLOCK = 2048
LEAF = 48
_PIECES = ("points", "balls", "places")
_TREES = T.ArrayType(T.StructType([T.StructField(name, T.BinaryType()) for name in _PIECES]))
_ARROW_TREES = pa.list_(pa.struct([(name, pa.binary()) for name in _PIECES]))


# ------------------------------------------------------------------ trees ----


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Positions of the points around each of about sqrt(n) anchors."""
    owner, anchors = np.zeros(len(points), np.int64), [0]
    away = np.linalg.norm(points - points[0], axis=1)
    while len(anchors) ** 2 < len(points) and away.max() > 0:
        new = int(away.argmax())
        # An anchor can only lose points that lie beyond half the way to the new one.
        gap = np.linalg.norm(points[anchors] - points[new], axis=1)
        exposed = np.flatnonzero(away > gap[owner] / 2)
        far = np.linalg.norm(points[exposed] - points[new], axis=1)
        won = far < away[exposed]
        owner[exposed[won]], away[exposed[won]] = len(anchors), far[won]
        anchors.append(new)
    return [g for g in (np.flatnonzero(owner == i) for i in range(len(anchors))) if len(g)]


def _split(points: np.ndarray, members: np.ndarray):
    """Nested pairs of member lists: the binary tree above the leaves."""
    if len(members) <= LEAF:
        return members
    groups = _anchors(points[members])
    if len(groups) == 1:
        return members
    balls = [_split(points, members[g]) for g in groups]
    center = np.array([points[members[g]].mean(axis=0) for g in groups])
    count = np.array([len(g) for g in groups], float)
    reach = np.array([np.linalg.norm(points[members[g]] - c, axis=1).max() for g, c in zip(groups, center)])
    width = np.linalg.norm(center[:, None] - center[None], axis=2) + reach[:, None] + reach[None]
    np.fill_diagonal(width, np.inf)
    for _ in range(len(groups) - 1):
        a, b = np.unravel_index(width.argmin(), width.shape)  # the pair that fits into the smallest ball
        balls[a], reach[a] = (balls[a], balls[b]), width[a, b] / 2
        center[a] = (center[a] * count[a] + center[b] * count[b]) / (count[a] + count[b])
        count[a] += count[b]
        width[b], width[:, b] = np.inf, np.inf
        alive = np.isfinite(width[a])
        fresh = np.linalg.norm(center - center[a], axis=1) + reach + reach[a]
        width[a, alive], width[alive, a] = fresh[alive], fresh[alive]
    return balls[a]


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points in tree order, balls in preorder, and the place each point had before.

    A ball is a row of whole numbers: its first and last point, the next ball
    after those inside it, its radius rounded up, and the sum of its points.
    """
    places, spans, size = [], [], 0
    todo = [_split(points.astype(float), np.arange(len(points)))]
    while todo:
        ball = todo.pop()
        if isinstance(ball, int):
            spans[ball][1:] = size, len(spans)
        elif isinstance(ball, tuple):
            todo += [len(spans), ball[1], ball[0]]
            spans.append([size, 0, 0])
        else:
            spans.append([size, size + len(ball), len(spans) + 1])
            places.append(ball)
            size += len(ball)
    order = np.concatenate(places)
    points = points[order]
    balls = np.zeros((len(spans), 4 + points.shape[1]), np.int64)
    for ball, (start, stop, after) in zip(balls, spans):
        inside = points[start:stop]
        total = inside.sum(axis=0)
        radius = np.linalg.norm(inside - total / len(inside), axis=1).max()
        ball[:4], ball[4:] = (start, stop, after, np.ceil(radius * (1 + 1e-9)) if radius else 0), total
    return points, balls, order


def nearest_entries(points: np.ndarray, balls: np.ndarray, entries: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """Nearest entry of every point of a tree, the first of equally near ones.

    Adds the count and sum of each entry's points to ``sums`` if given.
    """
    entries = entries.astype(float)
    apart = np.linalg.norm(entries[:, None] - entries[None], axis=2)
    square = (entries**2).sum(axis=1)
    codes = np.zeros(len(points), np.uint8)
    loose = np.zeros(len(points), bool)
    inherited = [(len(balls), np.arange(len(entries)))]
    at = 0
    while at < len(balls):
        while inherited[-1][0] <= at:
            inherited.pop()
        near = inherited[-1][1]
        start, stop, after, radius = balls[at, :4].tolist()
        away = ((entries[near] - balls[at, 4:] / (stop - start)) ** 2).sum(axis=1)
        best = away.argmin()
        # Within the ball, an entry's lead over another changes by at most twice the radius times their distance.
        lead = away - away[best]
        near = near[lead <= 2 * radius * apart[near[best], near] + 1e-9 * (away + 1)]
        if len(near) == 1:
            codes[start:stop] = near[0]
            if sums is not None:
                sums[near[0], 0] += stop - start
                sums[near[0], 1:] += balls[at, 4:]
        elif after == at + 1:
            codes[start:stop] = near[(square[near] - 2 * points[start:stop] @ entries[near].T).argmin(axis=1)]
            loose[start:stop] = True
        else:
            inherited.append((after, near))
            after = at + 1
        at = after
    if sums is not None and loose.any():
        own, rest = codes[loose].astype(np.int64), points[loose]
        sums[:, 0] += np.bincount(own, minlength=len(entries))
        for i in range(rest.shape[1]):
            sums[:, 1 + i] += np.bincount(own, rest[:, i], len(entries)).astype(np.int64)
    return codes


# ------------------------------------------------------------------- jobs ----


def _whole(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of ``floor(SCALE * x)``; components beyond ``LARGEST`` are cut to it."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    return np.clip(flat, -LARGEST, LARGEST).astype(np.int64).reshape(-1, width)


def _trees(rows: DataFrame, vector: str, width: int, parts: int) -> DataFrame:
    """One row per block of vectors: their other columns, and a tree for each part."""
    carried = T.StructType([f for f in rows.schema if f.name != vector])
    schema = T.StructType().add("carried", T.ArrayType(carried)).add("trees", _TREES)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                whole = _whole(block.column(vector), width)
                trees = [build_tree(p) for p in np.split(whole, parts, axis=1)]
                trees = [(p.astype(np.int32).tobytes(), b.tobytes(), o.astype(np.int32).tobytes()) for p, b, o in trees]
                trees = pa.array([[dict(zip(_PIECES, tree)) for tree in trees]], _ARROW_TREES)
                kept = pa.StructArray.from_arrays([block.column(f.name) for f in carried], names=carried.names)
                kept = pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept)
                yield pa.RecordBatch.from_arrays([kept, trees], names=["carried", "trees"])

    return rows.mapInArrow(build, schema)


def _opened(tree: dict, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = np.frombuffer(tree["points"], np.int32).reshape(-1, width).astype(float)
    return points, np.frombuffer(tree["balls"], np.int64).reshape(-1, 4 + width), np.frombuffer(tree["places"], np.int32)


def _improved(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round: each entry moves to the mean of its parts, rounded down; unused ones stay."""
    parts, size, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, size, 1 + width), np.int64)
        for batch in batches:
            for block in batch.column("trees"):
                for part, tree in enumerate(block.as_py()):
                    points, balls, _ = _opened(tree, width)
                    nearest_entries(points, balls, books[part], sums[part])
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], names=["place", "amount"])

    sums = np.zeros(parts * size * (1 + width), np.int64)
    for place, amount in trees.select("trees").mapInArrow(add, "place long, amount long").groupBy("place").sum("amount").collect():
        sums[place] = amount
    sums = sums.reshape(parts, size, 1 + width)
    count = sums[:, :, :1]
    return np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books)


def _coded(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """The carried columns of each vector with its ``code`` and ``error``."""
    parts, _, width = books.shape
    schema = T.StructType([*trees.schema["carried"].dataType.elementType, *T.StructType().add("code", "string").add("error", "long")])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for carried, block in zip(batch.column("carried"), batch.column("trees")):
                rows = carried.values
                codes, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
                for part, tree in enumerate(block.as_py()):
                    points, balls, places = _opened(tree, width)
                    found = nearest_entries(points, balls, books[part])
                    codes[places, part] = found
                    error[places] += ((points - books[part][found]) ** 2).sum(axis=1).astype(np.int64)
                digits = codes.tobytes().hex()
                texts = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(texts), pa.array(error)], names=schema.names)

    return trees.mapInArrow(code, schema)


@contextmanager
def _few_rows_a_batch(spark: SparkSession, rows: int = 32):
    """Blocks are large rows; Python workers take few at a time."""
    usual = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, rows)
    try:
        yield
    finally:
        spark.conf.set(ARROW_ROWS, usual)


def compress_vectors(
    df: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = 4, entries: int = 256, rounds: int = 4,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors of ``df``, and the codebooks as an array (part, entry, position).

    The rows keep their other columns and get ``code``, two hex digits a part,
    and ``error``, the squared distance to the coded vector; columns of these
    names are replaced.  Each codebook starts from the vectors with the smallest
    ``key``.  Left out are vectors that are NULL, hold NULL or non-finite
    components, or differ in length from the one with the smallest key; nothing
    is left if that length cannot be cut into ``parts``.  Repeated rows are
    coded one by one.  At most 256 entries fit a code.
    """
    spark = df.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.drop(*{"code", "error"} - {vector, key}).where((F.size(vector) > 0) & finite)
    first = rows.orderBy(F.col(key).asc_nulls_last(), vector).select(vector).limit(1).collect()
    width = len(first[0][0]) if first else parts
    rows = rows.where((F.size(vector) == width) & F.lit(width % parts == 0))
    start = rows.orderBy(F.col(key).asc_nulls_last(), vector).select(vector).limit(entries).toArrow()
    whole = _whole(start.column(0).combine_chunks(), width) if start.num_rows else np.zeros((0, parts), np.int64)
    books = np.stack(np.split(whole, parts, axis=1)) if len(whole) else np.zeros((parts, 0, 1), np.int64)
    trees = stored(_trees(rows, vector, width, parts))
    with _few_rows_a_batch(spark):
        for _ in range(rounds if len(whole) else 0):
            books = _improved(trees, books)
        return stored(_coded(trees, books)), books


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of every embedding, the error summed over its label, and a digest of the codebooks."""
    coded, books = compress_vectors(table(spark, sf_dir, "embeddings").select("vec_id", "label", "embedding"))
    labels = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_groups(coded, labels, "label", "n").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
