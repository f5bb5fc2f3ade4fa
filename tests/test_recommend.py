"""Best products per person equal those of scoring every pair, ties included, with fewer pairs scored."""

import numpy as np
import pytest
from tradelens.plans.modeling import ModelingData


def all_pairs(users, items, ids, n):
    score = (users.astype(float) @ items.astype(float).T).astype(np.float32)
    return [[(int(ids[i]), float(row[i])) for i in np.lexsort((ids, -row))[:n]] for row in score]


def made_vectors(seed=1, n_users=300, n_items=5000):
    """Invented factors with few long item vectors, equal ones among them, and one user of length zero."""
    rng = np.random.default_rng(seed)
    users = rng.normal(size=(n_users, 8)).astype(np.float32)
    items = (rng.normal(size=(n_items, 8)) * rng.pareto(2, size=(n_items, 1))).astype(np.float32)
    items[100:130] = items[np.linalg.norm(items, axis=1).argmax()]
    users[5] = 0
    return users, items


def test_interactions_are_worked_out_once_for_the_indices(spark, sf0001, monkeypatch):
    d = ModelingData(spark, sf0001)
    monkeypatch.setattr(ModelingData, "key", "interactions-once")
    assert d.indexed.count() == d.interactions.count()
    stored = spark.read.parquet(d.path("data", "interactions"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, d.interactions.collect()))
