"""Count the tokens of whole texts without producing their ids.

A word-piece model never joins characters across the start of a word, so a
text's token count is the sum over its pre-tokens.  Each distinct pre-token of
the corpus is tokenized once; documents then only look counts up.  A bounded
list of the most frequent pre-tokens travels to the executors, which keeps hot
keys out of the shuffle; the rest of each document's pre-tokens joins the
table of counts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import stored, table
from tradelens.llm.language_model import least_of_most_frequent

HEAD_WORDS = 500_000
HEAD_CHARS = 24
FLUSH_WORDS = 400_000
TOKEN_LIMIT = 4096
_SEGMENTS = re.compile(r"\n[^ \n]*| +[^ \n]*")


def pre_tokens(text: str) -> list[str]:
    """Pre-tokens of a text; the space that starts each of them is left out.

    A run of spaces belongs to the word after it.  A line break starts a
    pre-token of its own, which keeps the break as its first character.  The
    model puts one space before every text.
    """
    if not text:
        return []
    text = text.replace("▁", " ")
    if text[0] != " " and "  " not in text:
        return text.replace("\n", " \n").split(" ")
    return [s if s[0] == "\n" else s[1:] for s in _SEGMENTS.findall(" " + text)]


@lru_cache(maxsize=2)
def load_pieces(path: str) -> sentencepiece.SentencePieceProcessor:
    """One model per worker process and file; no piece of it may span a word start or a line break."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).lstrip("▁")
        if "▁" in piece or "\n" in piece:
            raise ValueError(f"piece {piece!r} spans a word start: counts per word would be wrong")
    return model


def count_pieces(words: list[str], path: str) -> list[int]:
    """Tokens of each pre-token."""
    ids = load_pieces(path).encode(words, num_threads=1)
    return [1 if not w else len(i) - (w[0] == "\n") for w, i in zip(words, ids)]


def count_distinct_words(docs: DataFrame, path: str) -> DataFrame:
    """Table of ``word``, its ``total`` in the corpus and its number of ``pieces``."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        schema = pa.schema([("word", pa.string()), ("total", pa.int64())])
        for batch in batches:
            for text in batch.column(0):
                seen.update(pre_tokens(text.as_py() or ""))
                if len(seen) > FLUSH_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(seen.values(), pa.int64())], schema=schema)
                    seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], schema=schema)

    @F.arrow_udf("int")
    def pieces(words: pa.Array) -> pa.Array:
        return pa.array(count_pieces(words.to_pylist(), path), pa.int32())

    words = docs.select("text").mapInArrow(frequencies, "word string, total long")
    return stored(words.groupBy("word").agg(F.sum("total").alias("total")).withColumn("pieces", pieces("word")))


class _Head(dict):
    """Counts of frequent words; a word that is not among them counts zero and is noted in ``rest``."""

    def __missing__(self, word: str) -> int:
        self.rest.append(word)
        return 0


def count_tokens(docs: DataFrame, path: str, head_words: int = HEAD_WORDS) -> DataFrame:
    """Add ``n_tokens`` to each row with a ``text`` and drop the text; NULL and empty texts have 0.

    The result equals tokenizing each whole text without special tokens.
    Repeated rows are counted each for themselves.
    """
    spark = docs.sparkSession
    words = count_distinct_words(docs, path)
    short = words.where(F.length("word") <= HEAD_CHARS)
    least = least_of_most_frequent(short, "total", head_words)
    head = short.where(F.col("total") >= least).select("word", "pieces").toArrow()
    frequent = spark.sparkContext.broadcast((head["word"].to_pylist(), head["pieces"].to_pylist()))

    @F.arrow_udf("struct<tokens:long,rest:array<string>>")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Head(zip(*frequent.value))
        for texts in batches:
            tokens, rests = [], []
            for text in texts:
                known.rest = []
                tokens.append(sum(map(known.__getitem__, pre_tokens(text.as_py() or ""))))
                rests.append(known.rest)
            yield pa.StructArray.from_arrays(
                [pa.array(tokens, pa.int64()), pa.array(rests, pa.list_(pa.string()))], names=["tokens", "rest"])

    docs = docs.drop("n_tokens", "_row", "_found").withColumn("_found", look_up("text")).drop("text")
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    rest = docs.select("_row", F.explode("_found.rest").alias("word")).join(words, "word")
    rest = rest.groupBy("_row").agg(F.sum("pieces").alias("_more"))
    total = F.col("_found.tokens") + F.coalesce("_more", F.lit(0))
    return docs.join(rest, "_row", "left").withColumn("n_tokens", total).drop("_row", "_found", "_more")


def default_model(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = table(spark, sf_dir, "documents").select("doc_id", size.alias("n_bytes"), "text")
    return count_tokens(docs, default_model()).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
