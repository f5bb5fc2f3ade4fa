"""Byte-level BPE: texts to token ids and back, merging many words at once.

The symbols of all new words of a batch lie in one flat array.  Each round
looks up every neighbouring pair by binary search in the sorted pair keys,
finds the lowest-ranked pair of each word and merges it everywhere in that
word; words without a known pair leave the array.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import chunks, table

#: The split pattern of the byte-level vocabulary; letters, the usual case, are tried first.
PRE_TOKENS = regex.compile(
    r" ?\p{L}++|'(?:s|t|re|ve|m|ll|d)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
)
LONG_WORD = 2_000
MAX_CACHED_WORDS = 200_000
CHUNK_BYTES = 1_000_000
_NO_RANK = np.iinfo(np.int32).max


def ragged(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated slices ``pool[start : start + length]``."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return pool[:0]
    return pool[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


def printable_bytes() -> dict[str, int]:
    """Vocabulary files write a byte as itself if it prints, else as the next free character from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for one vocabulary file of the ``tokenizers`` JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        as_byte = printable_bytes()
        self.size = len(vocab) + len(spec["added_tokens"])
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in as_byte.items():
            self.byte_ids[byte] = vocab[char]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)[order]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.special_pattern = regex.compile(f"({names})") if names else None
        spelled = {i: bytes(as_byte[c] for c in token) for token, i in vocab.items()}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        self.spelling = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self._forget()

    def _forget(self) -> None:
        self.slots = WordSlots()
        self.pool = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _encode_new_words(self) -> None:
        """Store token ids for the words that have a slot but no ids yet, in slot order."""
        new, self.slots.new = self.slots.new, []
        rare = {}
        for i, w in enumerate(new):
            if w[0] == "\0" and w[1:] in self.special:
                rare[i] = np.array([self.special[w[1:]]], np.int32)
            elif len(w) > LONG_WORD:
                rare[i] = self.merge_long(w.encode())
        ids, lengths = self.merge([b"" if i in rare else w.encode() for i, w in enumerate(new)])
        starts = len(self.pool) + np.cumsum(lengths) - lengths
        end = len(self.pool) + len(ids)
        for i, own in rare.items():
            starts[i], lengths[i], end = end, len(own), end + len(own)
        self.pool = np.concatenate([self.pool, ids, *rare.values()])
        self.starts = np.concatenate([self.starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])

    def words(self, text: str) -> list[str]:
        """Pre-tokens of a text; a special token becomes one word marked by a leading NUL and never split."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return PRE_TOKENS.findall(text)
        found: list[str] = []
        for i, part in enumerate(self.special_pattern.split(text)):
            found += ["\0" + part] if i % 2 else PRE_TOKENS.findall(part)
        return found

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and how many each word has."""
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        done_words, done_symbols = [], []
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], _NO_RANK), np.int32(_NO_RANK))
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            final = lowest == _NO_RANK
            done_words.append(word[final])
            done_symbols.append(symbols[final])
            chosen = np.flatnonzero((rank == lowest) & ~final)
            if len(chosen):  # of overlapping equal pairs, as in "aaa", every second one stays
                run = np.append(True, np.diff(chosen) != 1)
                place = np.arange(len(chosen))
                chosen = chosen[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
                symbols[chosen] = self.merged[at[chosen]]
            left = ~final
            left[chosen + 1] = False
            symbols, word = symbols[left], word[left]
        if not done_words:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        owner = np.concatenate(done_words)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(done_symbols)[order].astype(np.int32), np.bincount(owner, minlength=len(words))

    def merge_long(self, word: bytes) -> np.ndarray:
        """The same merges by a heap of pairs: time in proportion to n log n for one very long word."""
        ranks = self.rank_table
        symbols = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        heap = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] >= 0:
                key = symbols[left] * self.size + symbols[after[left]]
                if key in ranks:
                    heapq.heappush(heap, (ranks[key][0], left, key))

        for i in range(len(symbols)):
            offer(i)
        while heap:
            _, i, key = heapq.heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j < 0 or symbols[i] * self.size + symbols[j] != key:
                continue
            symbols[i], symbols[j], after[i] = ranks[key][1], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return np.array([s for s in symbols if s >= 0], np.int32)

    @cached_property
    def rank_table(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and how many each text has."""
        if len(self.slots) > MAX_CACHED_WORDS:
            self._forget()
        split = [self.words(text) for text in texts]
        ends = np.cumsum([0, *map(len, split)])
        slots = np.fromiter(map(self.slots.__getitem__, chain.from_iterable(split)), np.int64, int(ends[-1]))
        self._encode_new_words()
        lengths = self.lengths[slots]
        totals = np.append(0, np.cumsum(lengths))
        return ragged(self.pool, self.starts[slots], lengths), np.diff(totals[ends])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelling.__getitem__, ids.tolist())).decode("utf-8", "replace")


class WordSlots(dict):
    """Slot of each word seen so far; an unknown word gets the next slot and is noted in ``new``."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        slot = self[word] = len(self)
        self.new.append(word)
        return slot


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """One encoder per worker process and file."""
    return ByteBpe(path)


def encode_text(text: Column, vocab: str) -> Column:
    """Token ids of a text and the text decoded from them, as ``struct<ids:array<int>,decoded:string>``."""

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_bpe(vocab)
        for batch in batches:
            for start, end in chunks(batch, CHUNK_BYTES):
                ids, counts = bpe.encode([t or "" for t in batch[start:end].to_pylist()])
                ends = np.append(0, np.cumsum(counts)).astype(np.int32)
                texts = pa.array([bpe.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())
                yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), texts], names=["ids", "decoded"])

    return encode(text)


def default_vocab(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, vocab: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the text read back from them.

    NULL and empty texts have no tokens and decode to an empty text.  Input
    columns with the added names are replaced.
    """
    vocab = vocab or default_vocab()
    encoded = docs.drop("token_ids", "decoded").withColumn("_tokens", encode_text(F.col("text"), vocab))
    return encoded.withColumns({"token_ids": F.col("_tokens.ids"), "decoded": F.col("_tokens.decoded")}).drop("_tokens")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: number of byte-level tokens and digests of the ids and of the text decoded from them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_documents(docs).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
