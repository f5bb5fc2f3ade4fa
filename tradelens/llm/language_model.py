"""Score texts with a Katz back-off model of word pairs learned from the corpus.

Every word has an add-one probability, which leaves room for one unseen word.
Pairs of words add their Good-Turing discounted counts; what the discounts free
is spread over all other successors by a back-off weight that makes each
context sum to exactly one.

Evaluating P(w | v) token by token, the pair if it is known, else the back-off
weight of v times P(w), gives a sum of logarithms.  It is regrouped so that
every word, context and known pair adds its own amount: a text then needs one
join with the table of amounts, in which unknown entries are simply missing.

A text that the model learned from has known pairs only, so all its pairs are
first taken as seen once, and those seen more often add the difference.  Pairs
seen once, by far the most, thus need an amount only where other texts ask for
them.

Frequent words and pairs travel to the executors as lists of bounded length.
This only saves shuffling: all other words and pairs are in the tables, which
grow with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import chunks, small_batches, stored, table

FREQUENT_WORDS = 300_000
FREQUENT_PAIRS = 2_000_000
CHUNK_BYTES = 4_000_000
DISCOUNTED = 5
FLUSH_WORDS = 400_000
END = b"\n"  # no word can be white space; before the first word it stands for the start
_SEED = 42
_SIGN = -(1 << 63)
_TEXT_KEYS = 1 << 62
_ASKED = 1 << 50  # tells the keys of pairs in texts outside the training set from those inside


def words(text: bytes | None) -> list[bytes]:
    """Words of a text, A-Z lower-cased, and its end."""
    return [*(text or b"").lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and its ``total`` over one text column."""
    schema = pa.schema([("word", pa.binary()), ("total", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                seen.update(words(text.as_py()))
                if len(seen) > FLUSH_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), pa.array(seen.values(), pa.int64())], schema=schema)
                    seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), pa.array(seen.values(), pa.int64())], schema=schema)

    return stored(texts.mapInArrow(count, "word binary, total long").groupBy("word").agg(F.sum("total").alias("total")))


def least_of_most_frequent(counts: DataFrame, column: str, limit: int) -> int:
    """A count that at most ``limit`` rows reach, found from a histogram of a few hundred bars."""
    bars = counts.groupBy(F.floor(F.log2(column) * 8).alias("bar")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("least"))
    bound, rows = 1 << 62, 0
    for bar in sorted(bars.collect(), key=lambda r: -r["bar"]):
        rows += bar["n"]
        if rows > limit:
            break
        bound = bar["least"]
    return bound


class _Codes(dict):
    """Number of each frequent word; any other word gives a hash below zero."""

    def __missing__(self, word: bytes) -> int:
        return (xxhash.xxh64_intdigest(word, _SEED) | 1 << 63) - (1 << 64)

    def of(self, text: bytes | None) -> np.ndarray:
        tokens = words(text)
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


def rare_code(word: Column) -> Column:
    """The code of a word that is not among the frequent ones."""
    return F.xxhash64(word).bitwiseOR(F.lit(_SIGN))


def _before(codes: np.ndarray) -> np.ndarray:
    """The context of each token of a text; the first one's is the start."""
    return np.concatenate([[0], codes[:-1]])


def _pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    turned = after.view(np.uint64)
    return before ^ (turned << np.uint64(23) | turned >> np.uint64(41)).view(np.int64)


def pair_key(before: str, after: str) -> Column:
    """One long for a pair of codes, as ``_pair_keys`` gives it; unique for frequent words.

    The pair of a word and the end has the word's own code, so single words
    are looked up by the complement of theirs.
    """
    turned = F.shiftleft(after, 23).bitwiseOR(F.shiftrightunsigned(after, 41))
    return F.col(before).bitwiseXOR(turned)


def count_pairs(texts: DataFrame, frequent: Broadcast) -> DataFrame:
    """Pairs of neighbouring words, as codes ``before`` and ``after``, in the texts where ``learned`` holds.

    ``count`` says how often they stand there, ``asked`` whether other texts have them too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes(zip(frequent.value, range(len(frequent.value))))
        for batch in batches:
            for learned in (True, False):
                chosen = batch.filter(pc.equal(batch.column("learned"), learned)).column("text").cast(pa.binary())
                for start, end in chunks(chosen, CHUNK_BYTES):
                    own = [codes.of(text.as_py()) for text in chosen[start:end]]
                    before, after = np.concatenate([_before(c) for c in own]), np.concatenate(own)
                    _, at, counts = np.unique(_pair_keys(before, after), return_index=True, return_counts=True)
                    found = [before[at], after[at], counts * learned, np.full(len(at), int(not learned))]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, found)], names=["before", "after", "count", "asked"])

    counted = texts.mapInArrow(count, "before long, after long, count long, asked long")
    summed = counted.groupBy("before", "after").agg(F.sum("count").alias("count"), (F.sum("asked") > 0).alias("asked"))
    return stored(summed.where("count > 0"))


def with_word(pairs: DataFrame, side: str, frequent: DataFrame, rare: DataFrame) -> DataFrame:
    """Join ``pairs`` with word tables keyed by ``code``; the one of frequent words is small enough to travel whole.

    A rare word has few pairs, so the pairs that are shuffled hold no hot key.
    """
    known = pairs.where(F.col(side) >= 0).join(F.broadcast(frequent.withColumnRenamed("code", side)), side)
    return known.unionByName(pairs.where(F.col(side) < 0).join(rare.withColumnRenamed("code", side), side))


def discounts(pairs: DataFrame) -> list[float]:
    """Good-Turing factor for pairs seen 1, 2, ... times; larger counts are kept whole.

    Where too few pairs exist for a factor between 0 and 1, it is r / (r + 1).
    """
    rows = pairs.where(F.col("count") <= DISCOUNTED + 1).groupBy("count").agg(F.count(F.lit(1)).alias("n")).collect()
    n = {r["count"]: r["n"] for r in rows}
    top = (DISCOUNTED + 1) * n.get(DISCOUNTED + 1, 0) / max(n.get(1, 0), 1)
    factors = []
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * n.get(r + 1, 0) / (r * max(n.get(r, 0), 1))
        factor = (turing - top) / (1 - top) if top != 1 else 0.0
        factors.append(factor if 0 < factor < 1 else r / (r + 1))
    return factors


def score_texts(docs: DataFrame, train: Column, frequent_words: int = FREQUENT_WORDS,
                frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Score each row's ``text`` with a model learned from the rows where ``train`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (words only) and ``score`` (the model), both log10.  NULL
    and empty texts consist of their end alone; repeated rows are scored each
    for themselves.  Without training rows every word is unseen.  The two
    limits bound what travels to every executor and do not change the scores.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(train, F.lit(False)).alias("learned"))
    counts = count_words(docs.where("learned").select("text"))
    total, kinds = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.lit(1))).first()
    room = float(total + kinds + 1)

    is_end = F.col("word") == F.lit(END)
    is_frequent = is_end | (F.col("total") >= least_of_most_frequent(counts, "total", frequent_words))
    head = {END: 0} | dict(zip(*counts.where(is_frequent).toArrow().to_pydict().values()))
    own = np.fromiter(head.values(), np.int64, len(head))
    frequent = spark.sparkContext.broadcast(list(head))
    del head
    rare = counts.where(~is_frequent).select(rare_code(F.col("word")).alias("code"), F.col("total").alias("seen"))
    sizes = stored(spark.createDataFrame(pa.table({"code": np.arange(len(own)), "seen": own})))

    pairs = count_pairs(docs.select("text", "learned"), frequent)
    kept_of = discounts(pairs)
    factors = F.coalesce(F.get(F.array(*map(F.lit, kept_of)), F.col("count").cast("int") - 1), F.lit(1.0))
    once = float(np.log10(kept_of[0]))
    chances = with_word(pairs, "after", sizes, rare).withColumn("alone", (F.col("seen") + 1) / F.lit(room)).drop("seen")
    kept = chances.groupBy("before").agg(F.sum(factors * F.col("count")).alias("kept"), F.sum("alone").alias("covered"))
    free = (1 - F.col("kept") / (F.col("seen") + 1)) / (1 - F.col("covered"))
    contexts = stored(with_word(kept, "before", sizes, rare).select(
        F.col("before").alias("code"), "seen", F.log10(free).alias("backoff")))
    frequent_contexts, rare_contexts = contexts.where("code >= 0"), contexts.where("code < 0")

    gain = F.log10(factors * F.col("count"))
    key = pair_key("before", "after")
    over_backoff = gain - F.log10(F.col("seen") + 1) - F.log10("alone") - F.col("backoff")
    asked = with_word(chances.where("asked"), "before", frequent_contexts, rare_contexts).select(
        key.bitwiseXOR(F.lit(_ASKED)).alias("key"), "count", over_backoff.cast("float").alias("pair"))
    repeated = pairs.where("count > 1")
    pair_amounts = asked.unionByName(repeated.select(key.alias("key"), "count", (gain - once).cast("float").alias("pair")))
    is_common = F.col("count") >= least_of_most_frequent(repeated, "count", frequent_pairs)
    common = pair_amounts.where(is_common).select("key", "pair").toArrow().sort_by("key")
    word_amounts = rare_contexts.select(
        F.bitwise_not("code").alias("key"), F.col("backoff").cast("float").alias("pair"), F.log10(F.col("seen") + 1).alias("word"))
    amounts = pair_amounts.where(~is_common).select("key", "pair", F.lit(None).cast("double").alias("word")).unionByName(word_amounts)

    weights = frequent_contexts.select("code", "backoff").toArrow()
    backoff = np.zeros(len(own))
    backoff[weights["code"].to_numpy()] = weights["backoff"].to_numpy()
    sent = spark.sparkContext.broadcast((own, backoff, common["key"].to_numpy(), common["pair"].to_numpy()))
    schema = "row long, key long, own struct<doc_id:long,n_tokens:long,n_known:long,base:double,score:double>"
    per_token = float(np.log10(room))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes(zip(frequent.value, range(len(frequent.value))))
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                yield from _text_rows(batch.slice(begin, 500), codes, *sent.value, per_token, once)

    # Rows of texts that the model learned from have odd numbers.
    row = F.monotonically_increasing_id() * 2 + F.col("learned").cast("int")
    texts = docs.select(row.alias("row"), "doc_id", "text", "learned")
    found = texts.mapInArrow(look_up, schema).join(amounts, "key", "left").where("own is not null or pair is not null")
    in_learned = F.col("row") % 2 == 1
    more = F.when(F.col("word").isNull(), F.col("pair")).when(in_learned, -F.col("word")).otherwise(F.col("word") + F.col("pair"))
    add = lambda *columns: sum(F.coalesce(F.sum(c), F.lit(0)) for c in columns)
    summed = found.groupBy("row").agg(
        F.max("own.doc_id").alias("doc_id"), F.sum("own.n_tokens").alias("n_tokens"),
        (add("own.n_known") + F.count("word")).alias("n_known"),
        add("own.base", "word").alias("base_score"), add("own.score", more).alias("score"))
    return summed.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def _text_rows(batch: pa.RecordBatch, codes: _Codes, seen: np.ndarray, backoff: np.ndarray, common: np.ndarray,
               common_amount: np.ndarray, per_token: float, once: float) -> Iterator[pa.RecordBatch]:
    """One row with each text's ``own`` sums, then a short one for every rarer pair and word that must be looked up.

    The most frequent pairs are summed here, so no hot pair reaches the shuffle.
    """
    if not batch.num_rows:
        return
    keys, sizes, totals = [], [], []
    alone = np.log10(seen + 1.0)
    for is_learned, text in zip(batch.column("learned").to_pylist(), batch.column("text").cast(pa.binary())):
        own = codes.of(text.as_py())
        before = _before(own)
        pairs = np.sort(_pair_keys(before, own) ^ (0 if is_learned else _ASKED))
        at = np.minimum(np.searchsorted(common, pairs), max(len(common) - 1, 0))
        hit = common[at] == pairs if len(common) else np.zeros(len(pairs), bool)
        keys += [pairs[~hit], ~own[own < 0]]
        sizes.append(len(keys[-2]) + len(keys[-1]))
        inside = own[own >= 0]
        word_sum = alone[inside].sum()
        base = word_sum - len(own) * per_token
        # The contexts of a text are its own words, its end standing for the start.
        score = len(own) * once - word_sum if is_learned else base + backoff[inside].sum()
        totals.append((len(own), np.count_nonzero(seen[inside]), base, score + common_amount[at[hit]].sum(dtype=np.float64)))

    names = ["row", "key", "own"]
    rows = batch.column("row").to_numpy()
    sums = pa.StructArray.from_arrays(
        [batch.column("doc_id"), *map(pa.array, zip(*totals))], names=["doc_id", "n_tokens", "n_known", "base", "score"])
    yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(_TEXT_KEYS + rows), sums], names=names)
    asked = np.concatenate(keys)
    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(rows, sizes)), pa.array(asked), pa.nulls(len(asked), sums.type)], names=names)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them, by checksum of the id, is held out of training."""
    small_batches(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = score_texts(table(spark, sf_dir, "documents").select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
