"""Resampling and whitening against plain versions, on rows built here."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from rolloutkit.llm import resampling, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [" ".join(words[i: i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in found]


def resampled(docs, target, percent, min_words):
    source, wanted = (Counter(b for text in texts for b in runs(text)[1]) for texts in ([t for _, t in docs], target))
    s_all, t_all = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for i, text in docs:
        n, found = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n])
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): k for k, r in enumerate(able[: len(able) * percent // 100], 1)}
    return sorted(((*r[:4], ranks.get(id(r))) for r in rows), key=str)


def test_runs_of_words_go_on_over_parts_of_a_text(monkeypatch):
    text = " ".join(f"W{i} -- É{i}" for i in range(100)) + " "
    monkeypatch.setattr(resampling, "STEP", 50)
    parts = list(resampling.run_buckets(text.encode(), 10_000, 3))
    assert len(parts) > 5 and sum(n for n, _ in parts) == 200
    assert Counter(np.concatenate([found for _, found in parts]).tolist()) == Counter(runs(text)[1])


def test_resampling(spark):
    rng, pool = random.Random(2), [f"w{i}" for i in range(60)] + ["É", "Über-Maß", "X1", "保留"]
    docs = [(i, " ".join(rng.choices(pool, k=rng.choice([0, 1, 2, 3, 25, 60])))) for i in range(120)]
    docs += [(None, docs[4][1]), (7, docs[7][1]), (7, docs[7][1]), (500, None), (2**62 + 1, " ".join(pool * 40))]
    target = [" ".join(rng.choices(pool[:20], k=30)) for _ in range(10)] + [None]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string")
    found = resampling.resample_documents(frame, spark.createDataFrame([(t,) for t in target], "text string"), 30, 3)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == resampled(docs, target, 30, 3)


def test_ties_and_repeats_are_drawn_to_the_exact_number(spark):
    frame = spark.createDataFrame([(3, "a b c")] * 10, "doc_id long, text string")
    found = resampling.resample_documents(frame, frame.limit(0), 50, 3).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5] and len(found) == 10
    assert resampling.resample_documents(frame.limit(0), frame).count() == 0


def test_nth_value(spark):
    values = [5, 5, 5, -2**63, 2**63 - 1, 0, 7, 7]
    frame = spark.createDataFrame([(v,) for v in values], "v long")
    for n, value in enumerate(sorted(values), 1):
        assert resampling.nth_value(frame, "v", n) == (value, sum(v < value for v in values))


@pytest.mark.parametrize("size", [3, 12])
def test_whitening(spark, size):
    rng = np.random.default_rng(size)
    vectors = (rng.normal(size=(300, size)) @ rng.normal(size=(size, size))).astype(np.float32)
    odd = [(None, vectors[0].tolist()), (2**62 + 1, vectors[1].tolist()), (901, None), (902, [float("nan")] * size), (903, []),
           (904, [1.0] * (size + 1)), (905, [None, *[1.0] * (size - 1)]), (906, [float("inf")] * size)]
    frame = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in whitening.whiten(frame).collect()}
    used = np.concatenate([vectors, vectors[:2]])
    x = np.floor(used.astype(float) * 1024).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert sorted(found, key=str) == sorted([*range(300), None, 2**62 + 1], key=str)
    for i, row in zip([*range(300), None, 2**62 + 1], x):
        assert (found[i].n, int(found[i].deviation)) == (n, ((n * row - total) ** 2).sum())
        plain = ((row - total / n) @ directions / np.sqrt(values))[::-1][:8]
        assert np.allclose(np.abs(found[i].whitened), np.abs(plain), atol=1e-7)
    assert np.allclose(found[0].explained, values[::-1][:8] / values.sum()) and found[0].identity_error < 1e-9


def test_whitening_without_variance(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0**39]), (1, [3.0, 2.0**39])], "vec_id long, embedding array<double>")
    found = whitening.whiten(frame).collect()
    assert [r.whitened for r in found] in ([[-1.0, None], [1.0, None]], [[1.0, None], [-1.0, None]])
    assert [int(r.deviation) for r in found] == [2048**2] * 2 and found[0].explained == [1.0, 0.0]
    assert whitening.whiten(frame.limit(0)).count() == 0
    alone = whitening.whiten(frame.limit(1)).first()
    assert alone.whitened == [None, None] and int(alone.deviation) == 0
