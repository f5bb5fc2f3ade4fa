"""Exact copies among texts, found by ever finer keys: length, then a hash of the beginning, then a hash of it all.

The cheap keys leave most texts without a partner.  Only the others are hashed
in full.  Which keys have partners is kept in a bit map of fixed size, so the
texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import ascii_lower, join_groups, stored, table

PREFIX_CHARS = 128
MAP_WORDS = 1 << 19


def _slot(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(64 * MAP_WORDS))


def _partners(keys: DataFrame) -> DataFrame:
    """Bit map, as ``_word`` and ``_bits``, with a bit set for every key that more than one row has."""
    again = keys.groupBy(*keys.columns).count().where("count > 1").select(_slot(*map(F.col, keys.columns)).alias("_slot"))
    bit = F.expr("shiftleft(1L, int(_slot % 64))")
    return again.groupBy(F.expr("_slot div 64").alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def _with_partner(rows: DataFrame, partners: DataFrame, *keys: Column) -> DataFrame:
    """Add ``_partner``: false only if no other row has the same ``keys``."""
    slot = _slot(*keys)
    found = rows.withColumns({"_slot": slot, "_word": F.floor(slot / 64)}).join(F.broadcast(partners), "_word", "left")
    met = F.expr("coalesce(shiftright(_bits, int(_slot % 64)) & 1, 0) = 1")
    return found.withColumn("_partner", met).drop("_slot", "_word", "_bits")


def find_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row of ``docs``, but leave out its ``text``.

    Texts are equal if they are the same but for the case of A-Z; NULL counts
    as empty.  Of equal texts the row with the largest ``key`` stays, a NULL key
    only if all are NULL, and exactly one of rows that are equal in both.  A
    text without a copy is its own group.  Columns of the input named like the
    three are replaced.  Whatever the other columns hold is carried along, so
    select narrow ones.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    length = F.octet_length(body)
    start = F.xxhash64(ascii_lower(F.substring(body, 1, PREFIX_CHARS)))
    rows = docs.drop(*{"keep_id", "group_size", "kept"} - {text, key})
    first = _partners(docs.select(length.alias("length")))
    lengths = _with_partner(docs.select(text), first, length).where("_partner")
    second = stored(_partners(lengths.select(length.alias("length"), start.alias("start"))))
    rows = _with_partner(rows, second, length, start)
    rows = stored(rows.select(
        *(F.col(c) for c in rows.columns if c not in (text, "_partner")),
        F.when(F.col("_partner"), F.sha2(ascii_lower(body), 256)).alias("_hash"),
        F.monotonically_increasing_id().alias("_row"),
    ))
    alone = rows.where("_hash IS NULL").withColumns(
        {"keep_id": F.col(key), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    last = F.max(F.struct(key, "_row")).alias("_last")
    shared = rows.where("_hash IS NOT NULL")
    groups = stored(shared.groupBy("_hash").agg(last, F.count(F.lit(1)).alias("group_size")))
    copies = join_groups(shared, groups, "_hash", "group_size").withColumns(
        {"keep_id": F.col(f"_last.{key}"), "kept": F.col("_row") == F.col("_last._row")})
    return alone.unionByName(copies.drop("_last")).drop("_hash", "_row")


def copied_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of its equals, and the SHA-256 of its text in lower case."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", F.sha2(ascii_lower(text), 256).alias("text_sha256"))
    return find_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
