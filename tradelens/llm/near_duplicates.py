"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint is mapped to its bit counts per two-bit segment.  The Manhattan
distance between two such count vectors never exceeds the number of differing
bits, so a grid over the counts finds every pair in reach: with the segments
in ``distance + 3`` groups, a pair must agree on all counts of at least three
groups, hence share a cell of the grid over those three.  Inside a cell,
fingerprints are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import filter_documents, stored, table
from tradelens.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARED_GROUPS = 3
CELL_LIMIT = 50_000
SMALL_CELL = 32
_SEED = 42
_ODD_BITS = 0x5555555555555555


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of a text, lower-cased for A-Z; 0 without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.append(0, ends[:-1] + 1)
    if len(tokens) > words:
        starts, ends = starts[: 1 - words], ends[words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a (signed) long."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def _grid_masks(distance: int) -> list[int]:
    """Bits of the segments that span each grid: all choices of three segment groups."""
    groups = distance + SHARED_GROUPS
    members = [sum(3 << 2 * s for s in range(g, 32, groups)) for g in range(groups)]
    masks = [sum(chosen) for chosen in combinations(members, SHARED_GROUPS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(cell: np.ndarray, mark: np.ndarray, distance: int) -> list[np.ndarray]:
    """Pairs in reach inside the cells of sorted rows; large cells give a spanning forest of them."""
    mark = mark.view(np.uint64)
    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    size = np.diff(np.append(first, len(cell)))
    found = []
    small = np.repeat(size <= SMALL_CELL, size)
    for step in range(1, min(SMALL_CELL, len(cell))):
        left = np.flatnonzero(small[:-step] & (cell[step:] == cell[:-step]))
        if not len(left):
            break
        a, b = mark[left], mark[left + step]
        near = np.bitwise_count(a ^ b) <= distance
        found.append(np.stack([a[near], b[near]]))
    for start, n in zip(first[size > SMALL_CELL], size[size > SMALL_CELL]):
        rest, edge = mark[start : start + n], []
        while len(rest) or edge:
            if not edge:
                edge, rest = [rest[0]], rest[1:]
            one = edge.pop()
            near = np.bitwise_count(rest ^ one) <= distance
            if near.any():
                reached, rest = rest[near], rest[~near]
                found.append(np.stack([np.full_like(reached, one), reached]))
                edge.extend(reached)
    return found


def linked_fingerprints(marks: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``distance`` bits.

    A cell with very many fingerprints is cut into tiles and every pair of
    tiles is compared in a task of its own, so no task holds a whole hot cell.
    """
    mark = F.col("fingerprint")
    high, low = F.shiftrightunsigned(mark, 1).bitwiseAND(F.lit(_ODD_BITS)), mark.bitwiseAND(F.lit(_ODD_BITS))
    segment_counts = F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))
    grids = F.array(*(F.xxhash64(F.lit(i), segment_counts.bitwiseAND(F.lit(m))) for i, m in enumerate(_grid_masks(distance))))
    cells = marks.select("fingerprint", F.explode(grids).alias("cell"))
    crowded = cells.groupBy("cell").count().where(F.col("count") > CELL_LIMIT)
    crowded = stored(crowded.select("cell", F.ceil(F.col("count") / CELL_LIMIT).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    pair = lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other))
    blocks = F.when(F.col("tiles").isNull(), F.array("cell")).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), pair))
    cells = cells.join(crowded, "cell", "left").select("fingerprint", F.explode(blocks).alias("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, value = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            cell = np.append(cell, batch.column(0).to_numpy())
            value = np.append(value, batch.column(1).to_numpy())
            last = np.searchsorted(cell, cell[-1]) if len(cell) else 0  # the last cell may go on in the next batch
            yield from _edges(_links(cell[:last], value[:last], distance))
            cell, value = cell[last:], value[last:]
        yield from _edges(_links(cell, value, distance))

    sorted_cells = cells.select("cell", "fingerprint").repartition("cell").sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(compare, "a long, b long").distinct()


def _edges(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if found:
        a, b = np.concatenate(found, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def group_near_duplicates(docs: DataFrame, key: str, distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component_id``, the smallest ``key`` that links of ``distance`` bits reach, to fingerprinted rows.

    Works on the distinct fingerprints, so exact copies cost one entry however
    many there are.  A row whose key is NULL takes part; the smallest key
    ignores NULL.
    """
    marks = docs.groupBy("fingerprint").agg(F.min(key).alias("_least"))
    roots = connected_components(linked_fingerprints(marks.select("fingerprint"), distance))
    marks = marks.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    marks = marks.withColumn("root", F.coalesce("root", "fingerprint"))
    ids = marks.groupBy("root").agg(F.min("_least").alias("component_id"))
    return docs.join(marks.join(ids, "root").select("fingerprint", "component_id"), "fingerprint")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = table(spark, sf_dir, "documents").select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))
    grouped = group_near_duplicates(stored(docs), "doc_id")
    as_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select("doc_id", as_hex.alias("fingerprint"), "component_id")


def keep_first_of_groups(docs: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest ``doc_id``, of equal ones the first read.

    Columns stay as they are.  The numbered rows are written first, so that a
    retried task cannot number them anew.
    """

    def first_rows(docs: DataFrame) -> DataFrame:
        rows = stored(docs.withColumns({"_mark": fingerprint(F.col("text")), "_row": F.monotonically_increasing_id()}))
        order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")
        marks = rows.select(F.col("_mark").alias("fingerprint"), order.alias("order"))
        first = group_near_duplicates(marks, "order", distance).select(F.col("component_id._row").alias("_row")).distinct()
        return rows.join(first, "_row", "left_semi")

    return filter_documents(docs, ("doc_id", "text"), first_rows)
