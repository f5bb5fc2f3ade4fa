"""Spelling variants: words one edit apart, and the common form that rare ones stand for.

Two words one edit apart agree in their first or in their last half, so words
are compared only with those that share a half.  Such a group is scanned in
sorted order: words share the rows of the edit matrix for the letters that they
have in common with the word before them, only three cells of a row can matter,
and once all three exceed one edit every word with that beginning is skipped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import stored

MIN_LENGTH = 6
MIN_COUNT = 5
LEAD = 5
GROUP_LIMIT = 4000
FLUSH_WORDS = 500_000
_LAST = "\U0010ffff"
# One byte per Latin-1 character: A-Z in lower case, other letters as they are, a space for the rest.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 192 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def letter_runs(text: str) -> list[bytes]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for the letter runs of at least ``min_length`` that occur ``min_count`` times; NULL texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for one in batch.column(0):
                found.update(w for w in letter_runs(one.as_py() or "") if len(w) >= min_length)
                if len(found) > FLUSH_WORDS:
                    yield _counted(found)
                    found.clear()
        yield _counted(found)

    words = docs.select(text).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counted(found: Counter[bytes]) -> pa.RecordBatch:
    words = pa.array([w.decode("latin-1") for w in found], pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], names=["word", "n"])


def one_edit_away(word: str, others: list[str], start: int = 0) -> Iterator[int]:
    """Places in the sorted list ``others``, from ``start``, of words exactly one edit from ``word``.

    ``rows[i]`` has the edits between the first ``i`` letters of the other word
    and the first ``i - 1``, ``i`` and ``i + 1`` of ``word``; 2 stands for more.
    """
    size = len(word)
    rows = [(2, 0, 1)]
    before, at = "", start
    while at < len(others):
        other = others[at]
        del rows[len(commonprefix((before, other))) + 1 :]
        for i in range(len(rows), len(other) + 1):
            low, same, high = rows[-1]
            letter = other[i - 1]
            left = min(low + (not 1 < i <= size + 1 or word[i - 2] != letter), same + 1) if 1 <= i <= size + 1 else 2
            here = min(same + (i > size or word[i - 1] != letter), left + 1, high + 1) if i <= size else 2
            right = min(high + (i >= size or word[i] != letter), here + 1) if i < size else 2
            rows.append((min(left, 2), min(here, 2), min(right, 2)))
            if min(rows[-1]) > 1:
                before = other[:i]
                at = bisect_left(others, before + _LAST, at)
                break
        else:
            if abs(len(other) - size) <= 1 and rows[-1][size - len(other) + 1] == 1:
                yield at
            before, at = other, at + 1


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` (``a`` before ``b``) of distinct words of two letters or more that are one edit apart, with their ``n``.

    A group of over ``GROUP_LIMIT`` words is cut into tiles, and each pair of
    tiles is compared in a group of its own.
    """
    size = F.length("word")
    halves = []
    for shorter in (size - 1, size):  # the length of the shorter word of a pair: its own, or one less
        half = F.floor(shorter / 2).cast("int")
        halves += [F.struct(F.lit(0), shorter, F.substring("word", F.lit(1), half)),
                   F.struct(F.lit(1), shorter, F.substring("word", size - half + 1, half))]
    keys = words.select("word", "n", F.explode(F.array(*(F.xxhash64(h) for h in halves))).alias("key"))
    crowded = keys.groupBy("key").count().where(F.col("count") > GROUP_LIMIT)
    crowded = stored(crowded.select("key", F.ceil(F.col("count") / GROUP_LIMIT).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    tile = lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other))
    groups = F.when(F.col("tiles").isNull(), F.array("key")).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), tile))
    keys = keys.join(crowded, "key", "left").select("word", "n", F.explode(groups).alias("key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, group = None, []
        for batch in batches:
            pairs = []
            for key, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    pairs += _pairs(group)
                    last, group = key, []
                group.append((word, n))
            yield _edges(pairs)
        yield _edges(_pairs(group))

    ordered = keys.select("key", "word", "n").repartition("key").sortWithinPartitions("key", "word")
    return ordered.mapInArrow(compare, "a string, a_n long, b string, b_n long").distinct()


def _pairs(group: list[tuple[str, int]]) -> Iterator[tuple]:
    words = [word for word, _ in group]
    for i, one in enumerate(group):
        for j in one_edit_away(one[0], words, i + 1):
            yield *one, *group[j]


def _edges(pairs: list[tuple]) -> pa.RecordBatch:
    columns = zip(*pairs) if (pairs := list(pairs)) else ([], [], [], [])
    kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["a", "a_n", "b", "b_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms, found by rounds that double the length of the steps."""
    steps = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        on = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(steps.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        steps = moved.drop("further")
        if moved.where("further IS NOT NULL").isEmpty():
            return steps


def group_spellings(words: DataFrame, lead: int = LEAD) -> DataFrame:
    """The ``form`` and ``root`` of every counted word.

    ``words`` has distinct ``word`` values with their count ``n``.  A word's form
    is the most frequent word one edit away (of equals the first in code-point
    order), if that one is at least ``lead`` times as frequent; its root is the
    end of the chain of forms, the word itself if it has none.  Also returns
    ``n_near``, the number of words one edit away, and ``form_n``.  An empty
    table gives an empty result.
    """
    words = stored(words.select("word", "n"))
    pairs = stored(near_words(words))
    both = pairs.unionByName(pairs.select(*(F.col(old).alias(new) for old, new in
                                            (("b", "a"), ("b_n", "a_n"), ("a", "b"), ("a_n", "b_n")))))
    best = F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("best")
    near = both.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), best)
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    known = stored(known.withColumn("form_n", F.when(F.col("form_n") >= lead * F.col("n"), F.col("form_n")))
                   .withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("best.b"))))
    return known.join(_roots(known.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Form and root of all words of six letters or more that the texts of ``docs`` hold five times or more."""
    return group_spellings(count_words(docs))
