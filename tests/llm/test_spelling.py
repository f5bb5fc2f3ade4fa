"""Spelling variants against plain edit distances over all pairs of words."""

import random
import re
from collections import Counter

import pytest

from tradelens.llm import spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def altered(rng, word, letters):
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at + rng.randint(0, 1) :]])


def made_words(seed=4, n=60, letters="abé"):
    """Invented words of few letters, with variants one and two edits away."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(6, 12))) for _ in range(n)]
    for _ in range(4 * n):
        words.append(altered(rng, rng.choice(words), letters))
    return sorted({w for w in words if len(w) >= 6})


def test_scan_of_a_sorted_list_equals_all_pairs():
    words = sorted({*made_words(), "a", "b", "ab", "ba", "abc", "", "aaaaaa", "aaaaaaa", "\xff" * 6, "\xff" * 7})
    for word in words:
        assert [words[i] for i in spelling.one_edit_away(word, words)] == [w for w in words if one_edit(word, w)], word


@pytest.mark.parametrize("limit", [4000, 7])
def test_groups_equal_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "GROUP_LIMIT", limit)
    rng = random.Random(limit)
    count = {w: rng.choice([5, 6, 30, 150, 900, 5000]) for w in made_words(seed=limit)}
    got = {r["word"]: tuple(r[1:]) for r in spelling.group_spellings(spark.createDataFrame(list(count.items()), "word string, n long")).collect()}
    near = {w: [o for o in count if one_edit(w, o)] for w in count}
    form = {w: min(near[w], key=lambda o: (-count[o], o), default=None) for w in count}
    form = {w: f if f and count[f] >= 5 * count[w] else None for w, f in form.items()}
    for word in count:
        root = word
        while form[root]:
            root = form[root]
        assert got[word] == (form[word], root, count[word], len(near[word]), count.get(form[word])), word
    assert len(got) == len(count)


def test_words_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FLUSH_WORDS", 3)
    texts = [None, "", "Señora SEÑORA señora", "x" * 50_000, "naïveté naïveté,naïvetéćnaïveté_naïveté9", "kurz kurz kurz kurz kurz",
             "Łukaszek łukaszek", "wörter" * 2, "straße×÷", "🙂wörter🙂wörter", *["Common words"] * 9]
    want = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for least in (1, 5):
        got = {r["word"]: r["n"] for r in spelling.count_words(docs, min_count=least).collect()}
        assert got == {w: n for w, n in want.items() if len(w) >= 6 and n >= least}


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
