"""Remove byte strings that already occur earlier in the corpus, keeping the first copy.

A string of ``length`` bytes is repeated where the longest previous factor of
its position reaches that length: somewhere in suffix order, before or after
it, stands an equally long match that starts earlier.  Sorting all suffixes of
a corpus in one place is out of reach, so suffixes are first dealt by content:

1. Every window of ``length`` bytes is keyed by the smallest hash among the
   byte grams inside it.  Equal windows have equal keys, and neighbouring
   windows mostly share one, so a run of them travels as one small row.
2. Runs with the same key and the same text: all but the earliest are repeats.
3. Only runs whose key occurs with different texts need their bytes.  Their
   windows are put in suffix order, key by key, and judged by their longest
   previous factor.
4. A key with very many texts, as at the edge of a passage that many documents
   share, is not gathered.  Its runs are dealt anywhere, and each block of them
   settles its own repeats.  Every window that is left marks a slot of a bit map
   of fixed size; only those whose slot another block marked too can be repeats,
   and these meet by their content.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.common import chunks, filter_documents, stored, table

LENGTH = 100
GRAM = 20
MAX_RUN = 81
CHUNK_BYTES = 1 << 18
SORTED_WINDOWS = 100_000
CROWDED = 1000
_BASE = 0x9E3779B97F4A7C15
_BYTE_HASHES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

RUNS = "key long, content long, doc long, tie long, first int, last int"
FOUND = "key long, doc long, tie long, first int, last int, crowded int"
JUDGED = "key long, doc long, tie long, first int, last int, left binary"
SLOTS = 1 << 25
SLOTS_A_CHUNK = 1 << 18


def _joined(left: np.ndarray, right: np.ndarray, right_size: int) -> np.ndarray:
    """Hashes of neighbouring strings put together; the right ones have ``right_size`` bytes."""
    n = min(len(left), len(right))
    return left[:n] * np.uint64(pow(_BASE, right_size, 1 << 64)) + right[:n]


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(29))


def _gram_hashes(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of the 1, 2, 4, ... 64 bytes from each position."""
    size, grams = 1, {1: _BYTE_HASHES[data]}
    while size < 64:
        grams[2 * size] = _joined(grams[size], grams[size][size:], size)
        size *= 2
    return grams


def _sliding(pick: np.ufunc, value: np.ndarray, reach: int) -> np.ndarray:
    """Smallest or largest of each ``reach`` neighbouring values."""
    span = 1
    while 2 * span <= reach:
        value = pick(value[: len(value) - span], value[span:])
        span *= 2
    return pick(value[: len(value) - (reach - span)], value[reach - span :])


def window_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one key in joined texts: owner, first and last start, key and content hash.

    Text i spans ``data[starts[i]:ends[i]]``; no window crosses its end.  The
    last start is given as ``-1 - last`` if windows of the run may equal each other.
    """
    if len(data) < LENGTH:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = _gram_hashes(data)
    mark = _mixed(_joined(grams[16], grams[4][16:], 4))
    reach = LENGTH - GRAM + 1
    lowest = _sliding(np.minimum, mark, reach)

    owner = np.repeat(np.arange(len(starts)), ends - starts)[: len(lowest)]
    inside = np.arange(len(lowest)) + LENGTH <= ends[owner]
    new = np.append(True, (lowest[1:] != lowest[:-1]) | (owner[1:] != owner[:-1]))
    first = np.flatnonzero(new)
    place = np.arange(len(lowest)) - np.repeat(first, np.diff(np.append(first, len(lowest))))
    first = np.flatnonzero(new | (place % MAX_RUN == 0))
    last = np.append(first[1:], len(lowest)) - 1
    last = np.minimum(last, ends[owner[first]] - LENGTH)
    first, last = first[inside[first]], last[inside[first]]
    extent = last - first + LENGTH
    owner_of_run, key = owner[first], lowest[first]
    content = _mixed(grams[64][first] ^ extent.astype(np.uint64))
    content = _mixed(content + grams[64][first + np.minimum(64, extent - 64)])
    content = _mixed(content * np.uint64(3) + grams[64][first + extent - 64])

    # A run repeats inside itself only if its lowest gram occurs in it twice, one reach apart at most.
    edge = np.zeros(reach - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, lowest, edge]), reach) == mark)
    twice = chosen[:-1][(mark[chosen[1:]] == mark[chosen[:-1]]) & (np.diff(chosen) <= reach)]
    inner = np.searchsorted(twice, first) < np.searchsorted(twice, last + reach)
    first, last = first - starts[owner_of_run], last - starts[owner_of_run]
    return owner_of_run, first, np.where(inner, -1 - last, last), key, content


def _earliest_and_later(key: np.ndarray, content: np.ndarray, *position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted runs: which are the earliest of their text, and which repeat it at another position.

    Runs at the position of the earliest are neither: they come from a second row of the same document.
    """
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (content[1:] != content[:-1])
    earliest = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = np.zeros(len(key), bool)
    for column in position:
        later |= column != column[earliest]
    return new, later


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    fields = [f.split() for f in names.split(", ")]
    kinds = {"long": np.int64, "int": np.int32}
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(kinds[k])) for c, (_, k) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, names=[n for n, _ in fields])


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of every text.  Of runs that are equal inside a batch the earliest goes on; the others are repeats.

    A known repeat has ``first`` below zero: ``-1 - first``.
    """
    for batch in batches:
        parts = []
        for start, end in chunks(batch.column("bytes"), CHUNK_BYTES):
            texts = [t or b"" for t in batch.column("bytes")[start:end].to_pylist()]
            sizes = np.array([len(t) for t in texts])
            ends = np.cumsum(sizes)
            owner, *rest = window_runs(np.frombuffer(b"".join(texts), np.uint8), ends - sizes, ends)
            parts.append((owner + start, *rest))
        if not parts:
            continue
        owner, first, last, key, content = (np.concatenate(c) for c in zip(*parts))
        doc, tie = (batch.column(c).to_numpy()[owner] for c in ("doc", "tie"))
        order = np.lexsort((first, tie, doc, content, key))
        earliest, later = _earliest_and_later(*(c[order] for c in (key, content, doc, tie, first)))
        again = order[later]
        first[again] = -1 - first[again]
        key[again] = _mixed((doc[again] ^ tie[again]).astype(np.uint64))  # anywhere, but spread
        rows = order[earliest | later]
        yield _batch(RUNS, *(c[rows] for c in (key, content, doc, tie, first, last)))


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats (key NULL) and, for keys with different texts, the earliest run of each text.

    Takes runs sorted by key, content and position.  Between batches it holds
    the runs of the last key; once these are over ``CROWDED``, they go on
    marked as crowded and only the last one is held, marked as told.
    """
    held = np.zeros((7, 0), np.int64)
    for batch in chain(batches, [None]):
        gone, rows = held[:, :0], held
        if batch is not None:
            new = np.stack([*(c.to_numpy().astype(np.int64) for c in batch.columns), np.zeros(batch.num_rows, np.int64)])
            known = new[4] < 0
            gone, rows = new[:, known], np.concatenate([held, new[:, ~known]], axis=1)
            gone[4] = -1 - gone[4]
        earliest, later = _earliest_and_later(*rows[:5])
        gone, rows = np.concatenate([gone, rows[:, later]], axis=1), rows[:, earliest]
        key, told = rows[0], rows[6] > 0
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        texts = np.diff(np.append(start, len(key)))
        crowded = np.repeat((texts > CROWDED) | told[start], texts)
        ready = np.ones(len(key), bool)
        held = rows[:, :0]
        if batch is not None and len(key):
            held = rows[:, start[-1] :]
            if crowded[-1]:
                held = held[:, -1:].copy()
                held[6] = 1
            else:
                ready[start[-1] :] = False
        open_ = ready & ~told & ((np.repeat(texts, texts) > 1) | (rows[5] < 0))
        out = np.concatenate([gone, rows[:, open_]], axis=1)
        last = np.where(out[5] < 0, -1 - out[5], out[5])
        mark = np.append(np.zeros(gone.shape[1], np.int64), crowded[open_])
        yield _without_key(_batch(FOUND, out[0], out[2], out[3], out[4], last, mark), np.arange(len(last)) < gone.shape[1])


def _without_key(batch: pa.RecordBatch, settled: np.ndarray) -> pa.RecordBatch:
    """The batch with key NULL in ``settled`` rows."""
    key = pa.array(batch.column("key").to_numpy(), mask=settled)
    return pa.RecordBatch.from_arrays([key, *batch.columns[1:]], names=batch.schema.names)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of rows sorted by ``place``, cut only between places."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        places = batch.column("place").to_numpy()
        cut = int(np.searchsorted(places, places[-1]))
        if cut or (held and held[-1].column("place")[-1].as_py() != places[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks().to_batches()[0] if held or cut else batch
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def repeated_windows(windows: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Which windows (rows of bytes) also start at a smaller ``position``.

    In suffix order equal windows stand together.  The previous and the next
    smaller position inside such a stretch are the only candidates for the
    longest previous factor.
    """
    order = np.argsort(np.ascontiguousarray(windows).view(f"S{windows.shape[1]}").ravel(), kind="stable")
    new = np.append(True, (windows[order[1:]] != windows[order[:-1]]).any(axis=1))
    stretch = np.cumsum(new)
    at = np.unique(position, return_inverse=True)[1][order]
    step = len(at) + 1
    before = np.minimum.accumulate(at - stretch * step) + stretch * step
    after = (np.minimum.accumulate((at + stretch * step)[::-1]))[::-1] - stretch * step
    found = np.zeros(len(order), bool)
    found[order] = (before < at) | (after < at)
    return found


def _judge_open_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the windows of runs with one place in suffix order and return the repeated ones as runs (key NULL).

    Crowded runs of one key have many places, so they are returned too, with the
    content hash of each window in ``left``, 0 for those found to be repeats.
    """
    for batch in _whole_groups(batches):
        place, key, doc, tie, first, last, crowded = (batch.column(i).to_numpy() for i in range(7))
        cuts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        total = np.append(0, np.cumsum(last - first + 1))
        begin = 0
        for end in np.append(cuts[1:], len(place)):
            if total[end] - total[begin] < SORTED_WINDOWS and end < len(place):
                continue
            rows = np.arange(begin, end)
            begin = end
            data = np.frombuffer(b"".join(batch.column("bytes")[int(i)].as_py() for i in rows), np.uint8)
            n = (last - first + 1)[rows]
            at = np.cumsum(n + LENGTH - 1) - (n + LENGTH - 1)
            run = np.repeat(np.arange(len(rows)), n)
            offset = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
            rank = np.empty(len(rows), np.int64)
            rank[np.lexsort((first[rows], tie[rows], doc[rows]))] = np.arange(len(rows))
            windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at[run] + offset]
            found = repeated_windows(windows, rank[run] * (MAX_RUN + 1) + offset)
            hit = np.flatnonzero(found)
            if len(hit):
                start = np.append(True, (np.diff(hit) != 1) | (run[hit[1:]] != run[hit[:-1]]))
                head, tail = hit[start], hit[np.append(start[1:], True)]
                own = rows[run[head]]
                yield _judged(None, doc[own], tie[own], first[own] + offset[head], first[own] + offset[tail], [None] * len(own))
            open_ = crowded[rows] > 0
            if open_.any():
                half, start = _gram_hashes(data)[64], at[run] + offset
                content = _mixed(_mixed(half[start]) * np.uint64(3) + half[start + LENGTH - 64])
                content[found] = 0
                own, ends = rows[open_], np.cumsum(n)
                left = [content[end - size : end].tobytes() for end, size in zip(ends[open_], n[open_])]
                yield _judged(key[own], doc[own], tie[own], first[own], last[own], left)


def _judged(key: np.ndarray | None, doc: np.ndarray, tie: np.ndarray, first: np.ndarray, last: np.ndarray,
            left: list[bytes | None]) -> pa.RecordBatch:
    keys = pa.nulls(len(doc), pa.int64()) if key is None else pa.array(key)
    columns = [keys, pa.array(doc), pa.array(tie), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))]
    return pa.RecordBatch.from_arrays([*columns, pa.array(left, pa.binary())], names=[f.split()[0] for f in JUDGED.split(", ")])


def _mark_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bit maps, in chunks, of the slots that the windows left here mark once or more, and twice or more."""
    marks = np.zeros(SLOTS, np.uint8)
    for batch in batches:
        content = np.frombuffer(b"".join(batch.column("left").to_pylist()), np.uint64)
        slots, times = np.unique(content[content > 0] % np.uint64(SLOTS), return_counts=True)
        marks[slots] = np.minimum(marks[slots] + np.minimum(times, 2), 2)
    for chunk, part in enumerate(marks.reshape(-1, SLOTS_A_CHUNK)):
        if part.any():
            yield pa.RecordBatch.from_pylist([{
                "chunk": chunk, "once": np.packbits(part > 0).tobytes(), "twice": np.packbits(part > 1).tobytes()}])


def _merge_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots of each chunk that were marked twice in all."""
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, twice = (np.frombuffer(row[name], np.uint8) for name in ("once", "twice"))
            if row["chunk"] in held:
                before = held[row["chunk"]]
                once, twice = before[0] | once, before[1] | twice | before[0] & once
            held[row["chunk"]] = once, twice
    for chunk, (_, twice) in held.items():
        yield pa.RecordBatch.from_pylist([{"chunk": chunk, "twice": twice.tobytes()}])


def _shared_windows(left: DataFrame) -> DataFrame:
    """The windows left in crowded runs that may equal one of another block, as runs of one window."""
    marked = left.select("left").mapInArrow(_mark_slots, "chunk long, once binary, twice binary")
    twice = np.zeros((SLOTS // SLOTS_A_CHUNK, SLOTS_A_CHUNK // 8), np.uint8)
    for row in marked.repartition("chunk").mapInArrow(_merge_slots, "chunk long, twice binary").collect():
        twice[row["chunk"]] = np.frombuffer(row["twice"], np.uint8)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, doc, tie, first = (batch.column(i).to_numpy() for i in range(4))
            parts = batch.column("left").to_pylist()
            n = np.array([len(part) // 8 for part in parts], np.int64)
            content, run = np.frombuffer(b"".join(parts), np.uint64), np.repeat(np.arange(len(n)), n)
            slot = (content % np.uint64(SLOTS)).astype(np.int64)
            met = np.flatnonzero((twice.ravel()[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1 > 0) & (content > 0))
            own = run[met]
            start = first[own] + met - (np.cumsum(n) - n)[own]
            yield _batch(RUNS, key[own], content[met], doc[own], tie[own], start, start)

    return left.mapInArrow(choose, RUNS)


def _with_position(docs: DataFrame) -> DataFrame:
    """Add ``_doc`` and ``_tie``, which order the documents.

    Rows that share a ``doc_id`` are told apart by their text; rows equal in
    both count as one document.  A NULL id comes first.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1").take(1)
    return docs.withColumns({
        "_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))),
        "_tie": F.xxhash64("text") if repeated else F.lit(0).cast("long"),
    })


def find_repeats(docs: DataFrame) -> DataFrame:
    """Per document with repeats: ``_doc``, ``_tie`` and ``spans``, byte ranges ``[first, last]`` of repeated window starts."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(F.col("_doc").alias("doc"), F.col("_tie").alias("tie"), content.alias("bytes"))
    runs = texts.mapInArrow(_runs_of_texts, RUNS).repartition("key").sortWithinPartitions("key", "content", "doc", "tie", "first")
    found = stored(runs.mapInArrow(_compare_runs, FOUND))

    wanted = found.where("key is not null").groupBy("doc", "tie").agg(F.collect_list(F.struct("key", "first", "last", "crowded")).alias("runs"))
    opened = texts.join(wanted, ["doc", "tie"]).select("doc", "tie", "bytes", F.explode("runs").alias("run"))
    place = F.when(F.col("run.crowded") > 0, F.xxhash64("doc", "tie", "run.first")).otherwise(F.col("run.key"))
    opened = opened.select(
        place.alias("place"), "run.key", "doc", "tie", "run.first", "run.last", "run.crowded",
        F.substring("bytes", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + LENGTH).alias("bytes"))
    judged = stored(opened.distinct().repartition("place").sortWithinPartitions("place").mapInArrow(_judge_open_runs, JUDGED))
    by_content = Window.partitionBy("key", "content").orderBy("doc", "tie", "first")
    met = _shared_windows(judged.where("key is not null")).withColumn("copy", F.rank().over(by_content)).where("copy > 1")
    spans = [part.select("doc", "tie", "first", "last") for part in (found.where("key is null"), judged.where("key is null"), met)]
    every = spans[0].union(spans[1]).union(spans[2])
    return every.groupBy(F.col("doc").alias("_doc"), F.col("tie").alias("_tie")).agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))


def _remaining(data: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The bytes outside all windows that start in ``spans``, and the number of separate cuts."""
    end, parts, cuts = 0, [], 0
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if first > end or not cuts:
            parts.append(data[end:first])
            cuts += 1
        end = max(end, last + LENGTH)
    return b"".join([*parts, data[end:]]), cuts


def _cut(text: Column, spans: Column) -> Column:
    @F.arrow_udf("struct<kept:binary,n_removed:long,n_spans:long>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, ranges in batches:
            for start, end in chunks(texts, CHUNK_BYTES):
                whole = texts[start:end].to_pylist()
                kept, cuts = zip(*(_remaining(t, r or ()) for t, r in zip(whole, ranges[start:end].to_pylist())))
                removed = [len(t) - len(k) for t, k in zip(whole, kept)]
                yield pa.StructArray.from_arrays(
                    [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(cuts, pa.int64())],
                    names=["kept", "n_removed", "n_spans"])

    return cut(F.coalesce(text, F.lit("")).cast("binary"), spans)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` to each row with a ``doc_id`` and ``text``.

    A byte goes if some string of 100 bytes over it also starts earlier: in a
    document with a smaller id, or before it in the same document.  All
    strings are judged on the input.  NULL and short texts lose nothing.
    """
    placed = _with_position(docs.drop("kept", "n_removed", "n_spans"))
    cut = placed.join(find_repeats(placed), ["_doc", "_tie"], "left").withColumn("_cut", _cut(F.col("text"), F.col("spans")))
    return cut.select(*[c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")], "_cut.*")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, repeated bytes and spans, and a digest of what remains."""
    docs = remove_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; texts with nothing left go.

    A character that loses some of its bytes goes whole.  Texts without a
    repeat, empty ones included, and all other columns stay as they are.
    """

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for kept in batches:
            for start, end in chunks(kept, CHUNK_BYTES):
                yield pa.array([(k or b"").decode("utf-8", "ignore") for k in kept[start:end].to_pylist()], pa.string())

    text = F.when(F.col("n_removed") > 0, decoded("kept")).otherwise(F.col("text"))
    left = (F.col("n_removed") == 0) | (F.length(F.trim(text)) > 0)
    return filter_documents(docs, ("doc_id", "text"), lambda own: remove_repeats(own).withColumn("text", text).where(left))
