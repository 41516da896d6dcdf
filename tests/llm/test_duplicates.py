"""Joins and searches over texts and vectors against brute force, on rows built here."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rolloutkit.llm import decontamination, lines, neighbours, similarity


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, items, pool, times):
    items = list(items)
    for _ in range(times):
        at = rng.randrange(len(items))
        items[at: at + rng.randint(0, 1)] = rng.choices(pool, k=rng.randint(0, 1))
        items = items or [pool[0]]
    return items


@pytest.mark.parametrize("most", [1, 2])
def test_near_lines_go(spark, most):
    rng, pool = random.Random(most), "abcdé 🙂"
    base = ["".join(rng.choices(pool, k=rng.randint(8, 30))) for _ in range(40)]
    docs = [(i, "\n".join("".join(changed(rng, rng.choice(base), pool, rng.randint(0, 3))) for _ in range(3)))
            for i in range(90)]
    seen, expected = [], {None: None, 900: ""}
    for i, text in docs:
        stay = []
        for line in text.split("\n"):
            if len(line) < 10 or all(edits(line, other) > most for other in seen):
                stay.append(line)
            if len(line) >= 10:
                seen.append(line)
        expected[i] = "\n".join(stay)
    frame = spark.createDataFrame([*docs, (None, None), (900, "")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(frame, most, 10).collect()} == expected


def test_short_lines_go_only_if_repeated_exactly(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\nYes.\n保留所有权利，未经许可不得转载。"),
                                  (2, "All rights reserved.\nYes.\nAll rights reserved!\n保留所有权利，未经许可不得转载。")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {1: "All rights reserved.\nYes.\n保留所有权利，未经许可不得转载。", 2: "Yes.\nAll rights reserved!"}


def test_long_lines_may_differ_by_a_tenth(spark):
    rng = random.Random(5)
    long = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(100)]
    word, third = [*long[:50], "replacement", *long[51:]], [x if i % 3 else x[::-1] + "xyz" for i, x in enumerate(long)]
    chinese = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(80))
    texts = [" ".join(long), " ".join(word), " ".join(third), chinese, chinese[:30] + "一二三四五" + chinese[35:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_dropped for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 0, 4: 1}


def test_near_copies_of_lines_from_one_template(spark):
    """The lines share 80 of 100 words; each has a copy with one word changed."""
    rng = random.Random(6)
    some = lambda n: ["".join(rng.choices("abcdefghijklm", k=6)) for _ in range(n)]
    template, rows = some(100), []
    for i in range(300):
        words = list(template)
        for at, word in zip(rng.sample(range(100), 20), some(20)):
            words[at] = word
        copy = list(words)
        copy[rng.randrange(100)] = "changed"
        rows += [(i, " ".join(words)), (1000 + i, " ".join(copy))]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    dropped = [r.doc_id for r in found.filter("n_dropped = 1").collect()]
    assert min(dropped) >= 1000 and len(dropped) >= 285


@pytest.mark.parametrize("k,similar", [(4, (85, 100)), (5, (80, 100))])
def test_components_of_similar_documents(spark, k, similar):
    rng, pool = random.Random(k), [f"w{i}" for i in range(300)] + ["the"] * 60
    base = [rng.choices(pool, k=rng.choice([1, 3, 6, 12, 40, 150, 400])) for _ in range(40)]
    texts = [" ".join(changed(rng, words, pool, rng.randint(0, max(1, len(words) // 40)))) for words in base for _ in range(5)]
    texts += ["", None, " \n", texts[0], texts[0].upper()]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i: i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and similar[1] * len(a & b) >= similar[0] * len(a | b) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.link_documents(docs, k, similar).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_tree_compares_parts_of_a_large_block(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PART_ROWS", 10)
    words = [f"w{i}" for i in range(120)]
    docs = [(i, " ".join([*words[:i], f"x{i}", *words[i + 1:]])) for i in range(45)]
    out = similarity.link_documents(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.component_id for r in out.collect()} == {0}


def test_benchmark_passages(spark):
    rng, pool = random.Random(3), [f"w{i}" for i in range(200)]
    items = [(i, " ".join(rng.choices(pool, k=n))) for i, n in enumerate([1, 5, 13, 14, 40, 60, 0])] + [(7, None)]
    docs = [" ".join(rng.choices(pool, k=rng.randint(0, 80)) + rng.choice(items[2:6])[1].split()[: rng.randint(5, 60)]
                     + rng.choices(pool, k=rng.randint(0, 2000))) for _ in range(40)] + [None, "", "É " + items[4][1].upper()]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        found = word.findall((text or "").lower())
        for i in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[i: i + 13]), set()).add(str(item))
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    out = decontamination.find_passages(frame, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: r for r in out.collect()}
    for i, text in enumerate(docs):
        found, hit, names = word.findall((text or "").replace("É", "é").lower()), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(found) - size + 1):
                if tuple(found[at: at + size]) in windows:
                    hit.update(range(at, at + size))
                    names |= windows[tuple(found[at: at + size])]
        assert (got[i].n_words, got[i].n_hit, got[i].n_items) == (len(found), len(hit), len(names))
        assert got[i].items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(found))


def test_passages_of_items_without_an_id_count(spark):
    text = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([(None, text)], "item_id long, text string")).first()
    assert (found.n_hit, found.n_items, found.contaminated) == (15, 0, True)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 12)).astype(np.float32).round(1)
    vectors[7] = vectors[200] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [0.0] * 12), (1200, [float("nan")] * 12), (1300, [1.0, None]), (1400, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert sorted(got) == [0, 100, 200, 300]
    exact = vectors.astype(float)
    for query, found in got.items():
        far = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        expected = sorted((d, i) for i, d in enumerate(far) if i != query)[:10]
        assert [i for _, i in found] == [i for _, i in expected]
        assert np.allclose([d for d, _ in found], [d for d, _ in expected], rtol=1e-12)
