"""Find passages of benchmark items inside documents.

A benchmark item is compared with every stretch of a document that has as many
words as the item.  Both get a SimHash over their word shingles; a multi-index
over eight-bit blocks returns every item within the bit radius, since of eight
blocks one must lie within an eighth of it.  Each candidate is then verified by
the exact similarity of the two weighted shingle sets.  Stretches with too few
shingles of any item to reach the threshold are skipped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import filter_documents, table

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
RADIUS = 20
BLOCK_CHARS = 20_000_000
#: Words end at white space, controls and ASCII punctuation.
_SPACED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_BYTES = np.arange(256, dtype=np.uint8)


class WordHashes(dict):
    """64-bit hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        if len(self) > 400_000:
            self.clear()
        words = (text or "").lower().encode().translate(_SPACED).split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return words[:0]
    value = np.zeros(n, np.uint64)
    for i in range(width):
        value = (value ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value


def bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over total weight of two shingle lists; a shingle weighs as often as it occurs."""
    kinds, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = (np.bincount(part, minlength=len(kinds)) for part in (at[: len(a)], at[len(a) :]))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


class ItemIndex:
    """A block of benchmark items, by their number of words."""

    def __init__(self, items: list[tuple[int, str | None]], radius: int = RADIUS):
        self.radius = radius
        hashes = WordHashes()
        by_length: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        for item_id, text in items:
            words = hashes.of(text)
            if len(words):
                by_length[len(words)].append((item_id, shingles(words, min(SHINGLE_WORDS, len(words)))))
        self.lengths = {}
        for n_words, group in by_length.items():
            marks = np.array([np.packbits(bits(s).sum(axis=0) * 2 > len(s)) for _, s in group])
            apart = np.bitwise_count(marks[:, :, None] ^ _BYTES)  # item, block, value
            self.lengths[n_words] = group, marks, (apart <= radius // 8).transpose(1, 2, 0)
        self.known = {
            width: np.unique(np.concatenate([s for n, g in by_length.items() if min(SHINGLE_WORDS, n) == width for _, s in g]))
            for width in {min(SHINGLE_WORDS, n) for n in by_length}
        }

    def matches(self, words: np.ndarray, least: float) -> Iterator[tuple[int, float, int, int]]:
        """Item, similarity, first word and number of words of the best stretch for each item found."""
        for width, known in self.known.items():
            own = shingles(words, width)
            if not len(own):
                continue
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            shared = np.flatnonzero(known[at] == own)
            if len(shared):
                for n_words, entry in self.lengths.items():
                    if min(SHINGLE_WORDS, n_words) == width:
                        yield from self._matches_of_length(own, shared, n_words, n_words - width + 1, entry, least)

    def _matches_of_length(self, own, shared, n_words, size, entry, least):
        group, marks, near = entry
        known = np.zeros(len(own) + 1, np.int32)  # shingles of any item before each place
        known[shared + 1] = 1
        np.cumsum(known, out=known)
        starts = np.arange(max(len(own) - size, 0) + 1)
        ends = np.minimum(starts + size, len(own))
        needed = least * (ends - starts + size) / (1 + least)
        starts = starts[known[ends] - known[starts] >= needed - 1e-9]
        if not len(starts):
            return
        best: dict[int, tuple[float, int]] = {}
        for part in np.array_split(starts, len(starts) // 20_000 + 1):
            low, high = part[0], min(part[-1] + size, len(own))
            ones = np.zeros((high - low + 1, 64), np.int32)
            np.cumsum(bits(own[low:high]), axis=0, out=ones[1:], dtype=np.int32)
            ends = np.minimum(part + size, len(own))
            window = np.packbits((ones[ends - low] - ones[part - low]) * 2 > (ends - part)[:, None], axis=1)
            candidate = np.zeros((len(part), len(group)), bool)
            for block in range(8):
                candidate |= near[block][window[:, block]]
            at, item = np.nonzero(candidate)
            close = np.bitwise_count(window[at] ^ marks[item]).sum(axis=1) <= self.radius
            for w, i in zip(at[close], item[close]):
                score = similarity(own[part[w] : ends[w]], group[i][1])
                if score >= least and score > best.get(i, (0.0, 0))[0]:
                    best[i] = score, int(part[w])
        for i, (score, start) in best.items():
            yield group[i][0], score, start, n_words


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str | None]]]:
    """The items in blocks of about ``block_chars`` characters, so that a long benchmark never travels whole."""
    total = benchmark.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 50)).first()[0] or 0
    blocks = total // block_chars + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for i in range(blocks):
        rows = benchmark.where(block == i).select("item_id", "text").collect()
        if rows:
            yield [tuple(r) for r in rows]


LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()),
                            ("first_word", pa.int32()), ("n_words", pa.int32())]))
LEAKS_SQL = "array<struct<item_id:long,similarity:double,first_word:int,n_words:int>>"


def _match(text: str, index: Broadcast, least: float) -> Column:
    @F.arrow_udf(LEAKS_SQL)
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, names = WordHashes(), [field.name for field in LEAKS.value_type]
        for texts in batches:
            found = (index.value.matches(hashes.of(t.as_py()), least) for t in texts)
            yield pa.array([[dict(zip(names, m)) for m in matches] for matches in found], LEAKS)

    return leaks(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Add ``leaks``: the items found in each ``text``, with similarity, first word and number of words.

    Documents pass once per block of items.  NULL and empty texts, and an
    empty benchmark, give an empty list; items without words match nothing.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    found = [_match("text", broadcast(ItemIndex(items)), least) for items in item_blocks(benchmark)]
    return docs.withColumn("leaks", F.concat(*found) if found else F.array().cast(LEAKS_SQL))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its similarity and its place."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The documents without a passage of the benchmark; their columns stay as they are."""
    return filter_documents(docs, ("text",), lambda own: find_leaks(own, benchmark, least).where(F.size("leaks") == 0))
