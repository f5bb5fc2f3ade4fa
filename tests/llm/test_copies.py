"""Exact copies against a plain grouping of the texts."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tradelens.llm import copies

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_rows(seed=3):
    """Invented texts: equal ones, ones that differ only at the end, in case or in accents, NULL, empty and long."""
    rng = random.Random(seed)
    base = ["".join(rng.choices("abc É", k=rng.choice([1, 3, 140, 300]))) for _ in range(60)]
    texts = base + rng.choices(base, k=80) + [t.upper() for t in base[:9]] + [t[:-1] + "x" for t in base[:20]]
    texts += [None, "", None, " ", "É", "é", "Straße", "STRASSE", "word " * 30_000, "Word " * 30_000] + ["hot"] * 300
    rng.shuffle(texts)
    return list(enumerate(texts))


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    return {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


@pytest.fixture(scope="module")
def rows():
    return made_rows()


def test_query_equals_a_plain_grouping(spark, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id long, text string").repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    got = copies.copied_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    assert {r[0]: tuple(r[1:]) for r in got} == expected(rows)


def test_a_full_bit_map_only_costs_more_hashes(spark, rows, monkeypatch):
    monkeypatch.setattr(copies, "MAP_WORDS", 1)
    got = copies.find_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got} == {i: v[:3] for i, v in expected(rows).items()}


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    rows = [(1, "A"), (1, "a"), (None, "a"), (None, None), (None, ""), (7, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"kept": F.lit("mine"), "lang": F.lit("en")})
    got = copies.find_copies(docs)
    assert set(got.columns) == {"doc_id", "lang", "keep_id", "group_size", "kept"}
    kept = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"]) for r in got.where("kept").collect())
    assert kept == [(0, None, 2), (1, 1, 3), (7, 7, 1)] and got.count() == 6


def test_empty_table(spark):
    assert copies.find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
