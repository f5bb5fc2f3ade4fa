"""Text operators against plain brute-force versions, on small rows with odd ones among them."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import (
    byte_bpe, components, decontamination, language_model, licenses, near_duplicates, quality_rules, repeats, sharding,
    token_counts, url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_texts(n=150, seed=5):
    """Invented texts that share passages, with blank, NULL, repetitive and very long ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdéñ", k=rng.randint(1, 7))) for _ in range(200)]
    passages = [" ".join(rng.choices(words, k=60)) for _ in range(4)]
    texts = []
    for _ in range(n):
        own = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(3)]
        texts.append("\n".join([*own, rng.choice(passages)] if rng.random() < 0.4 else own))
    odd = [None, "", "  \n\t ", "a", "A" * 300, "no " * 400, texts[0], texts[0], "🙂 <|endoftext|> </s>", " ".join(words * 40)]
    return texts + odd


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def repeated(spark):
    return spark.createDataFrame([(1, "x y", "en", "s", 1)] * 3 + [(None, None, None, None, None)] * 2, SCHEMA)


def test_every_operator_takes_empty_tables_repeated_rows_and_clashing_columns(spark, none, repeated):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    jobs = {
        "sharding": lambda d: sharding.assign_shards(d.withColumns({"slot": F.lit("x"), "shard": F.lit(1)}), "doc_id", 3),
        "quality": lambda d: quality_rules.judge_quality(quality_rules.measure_quality(d.withColumn("n_words", F.lit("x")))),
        "tokens": lambda d: token_counts.count_tokens(d.withColumn("n_tokens", F.lit("x")), token_counts.default_model()),
        "encoding": lambda d: byte_bpe.encode_documents(d.withColumn("token_ids", F.lit("x"))),
        "leaks": lambda d: decontamination.find_leaks(d.withColumn("leaks", F.lit("x")), benchmark),
        "repeats": lambda d: repeats.remove_repeats(d.withColumn("kept", F.lit("x"))),
        "scores": lambda d: language_model.score_texts(d, F.lit(True)),
    }
    for name, job in jobs.items():
        assert job(none).count() == 0, name
        assert job(repeated).count() == 5, name
    assert near_duplicates.keep_first_of_groups(none).count() == 0
    assert near_duplicates.keep_first_of_groups(repeated).count() == 2


def test_jump_hash_moves_rows_only_into_the_new_shard(spark):
    rows = sharding.assign_shards(spark.range(4000).withColumnRenamed("id", "doc_id"), "doc_id", 8).collect()
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    assert 300 < sum(r["grown_shard"] == 8 for r in rows) < 600
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 400 < len(slots) < 600


def test_url_verdicts(spark):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme/path": ("", "", None, "allow"),
        "http://WWW.Example.ORG/en/12?x=1": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2#a": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://casino.net/": ("casino.net", "/", None, "block"),
        "http://casinos.net/": ("casinos.net", "/", None, "allow"),
        "http://cheap.net/": ("cheap.net", "/", None, "allow"),
        "http://cheap-pills.net": ("cheap-pills.net", "", None, "block"),
        "http://a.org?b://c": ("a.org", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert got == cases


def bits_apart(a, b):
    return (a ^ b).bit_count()


def test_near_duplicate_groups_equal_all_pairs(spark, docs, texts):
    rng = random.Random(1)
    marks = [rng.getrandbits(64) for _ in range(60)] + [near_duplicates.simhash(t) for t in texts]
    for _ in range(300):
        mark = rng.choice(marks)
        for bit in rng.sample(range(64), rng.randint(0, 6)):
            mark ^= 1 << bit
        marks.append(mark)
    center = rng.getrandbits(64)
    marks += [center ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(200)]
    group = list(range(len(marks)))
    for i, a in enumerate(marks):
        for j in range(i):
            if bits_apart(a, marks[j]) <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    signed = [(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(marks)]
    rows = spark.createDataFrame(signed, "doc_id long, fingerprint long")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.group_near_duplicates(rows, "doc_id").collect()}
    assert got == dict(enumerate(group))


def test_crowded_cells_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_LIMIT", 20)
    rows = spark.createDataFrame([(i, (1 << i) | (1 << 62 - i)) for i in range(31)], "doc_id long, fingerprint long")
    assert near_duplicates.group_near_duplicates(rows, "doc_id").agg(F.max("component_id")).first()[0] == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components.connected_components(edges)
    assert found.count() == 200 and found.where("root <> 0").count() == 0


def check_against_all_windows(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone[start : start + 100] = True
            seen.add(window)
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want[i] = left, int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in repeats.remove_repeats(docs).collect()}
    assert got == want


def test_repeated_bytes_equal_a_scan_of_all_windows(docs, texts):
    check_against_all_windows(docs, texts)


def test_a_passage_in_very_many_documents(spark):
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh ", k=150))
    texts = [f"{rng.choice('xyz') * 60}{rng.random()}{passage}{rng.random()}{rng.choice('xyz') * 70}" for _ in range(2500)]
    check_against_all_windows(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6), texts)


def test_runs_of_a_crowded_key_are_not_gathered():
    taken = []

    def batches():
        for i in range(20):
            taken.append(i)
            n = np.arange(500 * i, 500 * i + 500)
            yield repeats._batch(repeats.RUNS, 0 * n + 5, n, n, 0 * n, 0 * n, 0 * n + 9)

    found = repeats._compare_runs(batches())
    first = next(b for b in found if b.num_rows)
    assert len(taken) < 5 and set(first.column("crowded").to_pylist()) == {1}
    assert first.num_rows + sum(b.num_rows for b in found) == 10_000


def test_windows_sent_on_are_few_however_many_share_a_passage(spark):
    rng = random.Random(6)
    passage, digits = "".join(rng.choices("abcdefgh ", k=60)), lambda: "".join(rng.choices("0123456789", k=40))
    for n in (900, 9000):
        runs = [(i // 300, 1, i, 0, 0, 40, 1, f"{digits()}{passage}{digits()}".encode()) for i in range(n)]
        rows = spark.createDataFrame(runs, "place long, key long, doc long, tie long, first int, last int, crowded int, bytes binary")
        judged = rows.repartition("place").sortWithinPartitions("place").mapInArrow(repeats._judge_open_runs, repeats.JUDGED)
        assert judged.count() == n
        assert repeats._shared_windows(judged.where("key is not null")).count() < 0.5 * n


@pytest.mark.parametrize("doc_id", [7, None])
def test_rows_equal_in_id_and_text_count_as_one_document(spark, doc_id):
    text, later = " ".join(str(i) for i in range(90)), " ".join(str(i) for i in range(500, 590))
    rows = spark.createDataFrame([(doc_id, text)] * 3 + [(8, later + text)], "doc_id long, text string")
    for parts in (1, 4):
        left = sorted(r["text"] for r in repeats.drop_repeated_text(rows.repartition(parts)).collect())
        assert left == sorted([text] * 3 + [later])


def test_byte_bpe_round_trip_and_library_ids(docs, texts):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(byte_bpe.default_vocab())
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    rows = byte_bpe.encode_documents(docs).collect()
    assert {r["doc_id"]: r["token_ids"] for r in rows} == want
    assert all(r["decoded"] == (r["text"] or "") for r in rows)


def test_long_words_merge_alike():
    bpe = byte_bpe.ByteBpe(byte_bpe.default_vocab())
    word = "".join(random.Random(2).choices("abcdefgh", k=1500)).encode()
    assert bpe.merge([word])[0].tolist() == bpe.merge_long(word).tolist()


def test_token_counts_equal_the_library(docs, texts):
    model = token_counts.load_pieces(token_counts.default_model())
    want = {i: len(model.encode(t or "")) for i, t in enumerate(texts)}
    for head in (10, 100_000):
        rows = token_counts.count_tokens(docs.select("doc_id", "text"), token_counts.default_model(), head).collect()
        assert {r["doc_id"]: r["n_tokens"] for r in rows} == want


def test_benchmark_passages_are_found_and_others_left_alone(spark, texts):
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew a strange green potion in the old cellar"
    changed = item.replace("green", "blue")
    rows = [(0, texts[1] + " " + item.upper() + ", " + texts[2]), (1, changed.replace("fox", "cat").replace("potion", "tea")),
            (2, " ".join(reversed(item.split()))), (3, None), (4, item), (5, texts[3])]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {r["doc_id"]: [m["item_id"] for m in r["leaks"]] for r in found} == {0: [7], 1: [], 2: [], 3: [], 4: [7], 5: []}
    words = decontamination.WordHashes()
    assert decontamination.similarity(words.of("a b b"), words.of("b b c")) == 0.5


def test_pair_model_equals_token_by_token_backoff(docs, texts):
    tokens = {i: language_model.words((t or "").encode()) for i, t in enumerate(texts)}
    train = [t for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    count = Counter(w for t in train for w in t)
    total, room = sum(count.values()), sum(count.values()) + len(count) + 1
    pairs = lambda t: zip([b"start", *t[:-1]], t)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    seen = Counter(p for t in train for p in pairs(t))
    kinds = Counter(seen.values())
    top = 6 * kinds[6] / max(kinds[1], 1)
    keep = {}
    for r in range(1, 6):
        factor = ((r + 1) * kinds[r + 1] / (r * max(kinds[r], 1)) - top) / (1 - top) if top != 1 else 0
        keep[r] = factor if 0 < factor < 1 else r / (r + 1)
    alone = lambda w: (count[w] + 1) / room
    contexts = count | {b"start": count[language_model.END]}
    known = {p: keep.get(n, 1) * n / (contexts[p[0]] + 1) for p, n in seen.items()}
    spent, covered = Counter(), Counter()
    for (a, b), chance in known.items():
        spent[a] += chance
        covered[a] += alone(b)
    freed = lambda a: (1 - spent[a]) / (1 - covered[a])
    for a in spent:  # the successors of a context, one unseen word included, add up to one
        rest = sum(alone(w) for w in count if (a, w) not in known) + 1 / room
        assert math.isclose(spent[a] + freed(a) * rest, 1)
    for frequent in ((0, 0), (60, 100), (100_000, 100_000)):
        rows = language_model.score_texts(docs, ~held_out, *frequent).collect()
        assert len(rows) == len(texts)
        for r in rows:
            own = tokens[r["doc_id"]]
            score = sum(math.log10(known.get((a, b)) or freed(a) * alone(b)) for a, b in pairs(own))
            assert (r["n_tokens"], r["train_tokens"]) == (len(own), total)
            assert r["n_known"] == sum(count[w] > 0 for w in own)
            assert math.isclose(r["base_score"], sum(math.log10(alone(w)) for w in own), rel_tol=1e-9)
            assert math.isclose(r["score"], score, rel_tol=1e-5)


def test_license_model_on_held_out_variants(spark):
    model = licenses.train_license_model(spark)
    rng = random.Random(99)
    cases = [(c, " ".join(w)) for c, group in licenses.NOTICES.items() for s in group for w in licenses._variants(s, 6, rng)]
    right = sum((model.judge(line) or ("none",))[0] == family for family, line in cases)
    assert right >= 0.9 * len(cases)
    assert not any(model.judge(s) for s in licenses.OTHER[licenses.NONE])
    rows = spark.createDataFrame([(1, "a b\nAll rights reserved.\n"), (2, None), (3, "")], "doc_id long, text string")
    found = {r["doc_id"]: [(n["line"], n["family"]) for n in r["notices"]] for r in licenses.scan_licenses(rows, model).collect()}
    assert found == {1: [(1, "all-rights-reserved")], 2: [], 3: []}


def test_license_notices_wrapped_over_lines(spark):
    model = licenses.train_license_model(spark)
    ordinary = "The river runs past the old mill and the boats go out at dawn"
    for family, group in licenses.NOTICES.items():
        for sentence in group:
            words = sentence.split()
            for mark in ("", " * ", "# "):
                for at in range(1, len(words)):
                    lines = [ordinary + ".", "", " ".join(words[:at]), " ".join(words[at:]), "", ordinary]
                    assert [n[:2] for n in model.notices("\n".join(mark + line for line in lines))] == [(2, family)], lines
    apache, mit = licenses.NOTICES["apache"][0], licenses.NOTICES["mit"][0]
    long = f"{ordinary}. " * 30 + f"{apache} {mit} " + f"{ordinary}. " * 30
    assert [n[1] for n in model.notices(long)] == ["apache", "mit"]
    assert [n[:2] for n in model.notices(f"{ordinary}\n{mit[:-1]}\nAll rights reserved\n{ordinary}")] == [
        (1, "mit"), (2, "all-rights-reserved")]


def test_quality_counts_equal_a_plain_count(docs, texts):
    for r in quality_rules.judge_quality(quality_rules.measure_quality(docs)).collect():
        text = texts[r["doc_id"]] or ""
        own = text.encode().split()
        windows = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        covered = {j for i in range(len(own) - 7) if windows[tuple(own[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert r["n_words"] == len(own) and r["n_repeat_words"] == len(covered)
        assert r["word_chars"] == sum(len(w.decode()) for w in own)
        assert r["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["base_failed"] == (len(own) < 20 or 100 * len(covered) > 30 * len(own))
        assert not (r["kept"] and r["base_failed"])


def test_quality_limits_do_not_jump_as_a_source_grows(spark):
    def share(source, n, worst):  # the same spread of values at every size
        return [("en", source, worst * (i * 7919 % n) / n if i % 5 < 3 or source == "clean" else 0.9) for i in range(n)]

    limits = {}
    for n in (50, 195, 205, 2000):
        rows = spark.createDataFrame(share("clean", 8000, 0.1) + share("mixed", n, 0.1), "lang string, source string, value double")
        found = quality_rules.adaptive_limits(rows.select("lang", "source", *(F.col("value").alias(m) for m in quality_rules.MEASURES)))
        limits[n] = found.where("_source = 'mixed'").first()["max_symbol_share"]
    assert all(0.1 < limit < 0.9 for limit in limits.values())
    assert abs(limits[195] - limits[205]) < 0.05

    sizes = {}
    for n in (195, 205):
        rows = spark.createDataFrame(share("clean", 8000, 0.4) + [("en", "plain", 0.0)] * n, "lang string, source string, value double")
        found = quality_rules.adaptive_limits(rows.select("lang", "source", *(F.col("value").alias(m) for m in quality_rules.MEASURES)))
        sizes[n] = found.where("_source = 'plain'").first()["max_symbol_share"]
    assert abs(sizes[195] - sizes[205]) < 0.05


def test_quality_labels(spark, sf001):
    judged = quality_rules.document_quality(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id")
    rows = judged.where("not base_failed").groupBy("quality", "kept").count().collect()
    count = {(r["quality"], r["kept"]): r["count"] for r in rows}
    assert count[1, True] >= 0.98 * (count[1, True] + count.get((1, False), 0))
    assert count[0, False] >= 0.9 * (count[0, False] + count.get((0, True), 0))
