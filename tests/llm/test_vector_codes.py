"""Vector codes against plain rounds over all distances."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_rows(seed=1, n=3000, width=16):
    """Invented vectors in groups, with repeated, constant, far and unusable ones."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(12, width))
    data = (centers[rng.integers(12, size=n)] + rng.normal(size=(n, width)) * 0.05).astype(np.float32)
    data[40:140] = data[39]
    data[200:210] = 0
    data[300] *= 500
    rows = [(i, v.tolist(), int(i % 5) if i % 7 else None) for i, v in enumerate(data)]
    bad = [None, [], [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [1.0] * (width - 4)]
    return rows[::-1] + [(n + i, v, 1) for i, v in enumerate(bad)]


def expected(rows, parts=4):
    width = len(next(v for i, v, _ in rows if i == 0))
    good = sorted((i, v, c) for i, v, c in rows if v and len(v) == width and None not in v and np.isfinite(v).all())
    whole = np.floor(np.array([v for _, v, _ in good], np.float32).astype(float) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(whole, parts, axis=1):
        book = part[:256].copy()
        for turn in range(5):
            away = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            own = away.argmin(axis=1)
            for entry in range(len(book) if turn < 4 else 0):
                if (own == entry).any():
                    book[entry] = part[own == entry].sum(axis=0) // (own == entry).sum()
        codes.append(own)
        errors = errors + away.min(axis=1)
        books.append(book)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    by_label = {}
    for (_, _, label), error in zip(good, errors):
        by_label[label] = by_label.get(label, 0) + int(error)
    return {i: ("".join(f"{c[at]:02x}" for c in codes), int(errors[at]), by_label[label], digest)
            for at, (i, _, label) in enumerate(good)}


@pytest.mark.parametrize("block", [2048, 300])
def test_query_equals_plain_rounds(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    rows = made_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r[0]: tuple(r[1:]) for r in vector_codes.embedding_codes(spark, str(tmp_path)).collect()}
    assert got == expected(rows)


def test_tree_balls_hold_their_points():
    points = np.random.default_rng(2).integers(-900, 900, size=(1000, 4))
    ordered, balls, places = vector_codes.build_tree(points)
    assert (ordered == points[places]).all() and sorted(places) == list(range(1000)) and len(balls) > 20
    for start, stop, after, radius, *total in balls:
        inside = ordered[start:stop]
        assert (inside.sum(axis=0) == total).all() and after > 0
        assert np.linalg.norm(inside - inside.mean(axis=0), axis=1).max() <= radius


def test_a_ball_with_one_entry_left_is_added_whole():
    points = np.concatenate([np.random.default_rng(3).integers(0, 9, size=(500, 4)) + at for at in (0, 5000)])
    ordered, balls, _ = vector_codes.build_tree(points)
    sums = np.zeros((2, 5), np.int64)
    seen = np.full_like(ordered, 10**6)  # points that no leaf may look at
    codes = vector_codes.nearest_entries(seen, balls, np.array([[4] * 4, [5004] * 4]), sums)
    assert sums[:, 0].tolist() == [500, 500] and sums[:, 1:].sum() == points.sum()
    assert (codes == (ordered[:, 0] > 1000)).all()


def test_odd_tables(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0
    assert vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 7, 1)], SCHEMA))[0].count() == 0
    rows = spark.createDataFrame([(1, [1.0] * 8, 1)] * 3 + [(None, [2.0] * 8, None)], SCHEMA)
    coded, books = vector_codes.compress_vectors(rows.withColumn("code", F.lit("mine")))
    assert coded.columns == ["vec_id", "label", "code", "error"] and books.shape == (4, 4, 2)
    assert sorted(r["code"] for r in coded.collect()) == ["00000000"] * 3 + ["03030303"]
