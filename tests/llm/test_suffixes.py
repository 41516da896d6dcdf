"""Removal of repeated strings against brute force, on texts built here."""

import random
from collections import Counter

import pytest

from rolloutkit.llm import suffixes


def plain(texts, length):
    """Per text, the remaining bytes and the removed runs."""
    raw = [(t or "").encode() for t in texts]
    count = Counter(t[i: i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i: i + length]] > 1:
                gone[i: i + length] = b"\1" * length
        edges = [i for i in range(len(t) + 1) if (i and gone[i - 1]) != (i < len(t) and gone[i])]
        out.append((bytes(b for b, g in zip(t, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def build(rng, length):
    """Texts that share passages a little shorter and longer than `length`, with other bytes around them."""
    def some(n):
        return "".join(rng.choices("abcdefgh é", k=n))
    passages = [some(length + rng.randint(-6, 30)) for _ in range(12)] + [some(length * 5)]
    texts = ["".join(rng.choice([some(rng.randint(0, 60)), p[rng.randint(0, 4):], p[: len(p) - rng.randint(0, 9)]])
                     for p in rng.choices(passages, k=rng.randint(0, 6))) for _ in range(120)]
    return [*texts, None, "", "x" * (length * 3), "ab" * length, texts[3], texts[3], passages[-1][:-1] + "!"]


@pytest.mark.parametrize("surroundings", [suffixes.MOST_SURROUNDINGS, 2])
def test_repeated_strings_go(spark, monkeypatch, surroundings):
    monkeypatch.setattr(suffixes, "MOST_SURROUNDINGS", surroundings)
    monkeypatch.setattr(suffixes, "BUCKET_SUFFIXES", 100)
    texts = build(random.Random(1), 40)
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in suffixes.drop_repeated_strings(frame, 40).collect()}
    for i, (kept, runs) in enumerate(plain(texts, 40)):
        assert (bytes(found[i].kept), [tuple(s) for s in found[i].spans]) == (kept, runs), i
        assert found[i].n_bytes == len((texts[i] or "").encode())


def test_rows_without_or_with_large_ids(spark):
    text = "".join(random.Random(2).choices("abcdef", k=500))
    frame = spark.createDataFrame([(None, text), (2**62 + 1, text[:450] + "?")], "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept) for r in suffixes.drop_repeated_strings(frame).collect()}
    assert found == {None: text[450:].encode(), 2**62 + 1: b"?"}
    assert suffixes.drop_repeated_strings(frame.limit(0)).count() == 0


def test_anchors_in_parts_of_a_text(monkeypatch):
    """Every string has one anchor, and equal strings have it in the same place."""
    text = "".join(random.Random(3).choices("abcd", k=700)).encode() * 2
    for step in (1 << 21, 64):
        monkeypatch.setattr(suffixes, "STEP", step)
        place = {at - d: d for at, near, far in suffixes.find_anchors(text, 50) for d in range(near, far + 1)}
        assert sorted(place) == list(range(len(text) - 49))
        assert all(place[i] == place[i + 700] for i in range(651))


def test_merged_runs_are_sorted():
    rng = random.Random(4)
    for count in (1, 2, 3, 5, 8):
        runs = []
        for _ in range(count):
            strings = sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 30)))
            runs.append(([0, *(suffixes.common(a, b, 0) for a, b in zip(strings, strings[1:]))][: len(strings)], strings))
        out = list(suffixes.merge_runs(runs))
        strings = [runs[k][1][i] for k, i, _ in out]
        assert strings == sorted(s for _, run in runs for s in run)
        assert [n for *_, n in out][1:] == [suffixes.common(a, b, 0) for a, b in zip(strings, strings[1:])]
