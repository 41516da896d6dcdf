"""Archives, URL rules, licenses and classifiers on small built rows."""

import base64
import hashlib
import random

import numpy as np
import pandas as pd
import pytest

from rolloutkit.llm import licenses, minhash, quality, queries, storage, urls, warc


def test_archives_give_back_every_page(spark):
    rows = [(i, f"http://h.org/{i}", text) for i, text in enumerate(
        ["<p>a</p>" * 900, "b", None, "", "b", "<p>ü</p>\r\n\r\nx", "<p>a</p>" * 900] + [f"page {i} " * 50 for i in range(60)])]
    pages = spark.createDataFrame(rows + [(99, None, "b")], "page_id long, url string, html string")
    manifest = warc.write_archives(warc.plan_records(pages), storage.workspace(spark, "warc-test"))
    got = {int(r.id): r for r in warc.read_archives(manifest).collect()}
    assert len(got) == len(rows) + 1
    assert {i: int(r.refers_to) for i, r in got.items() if r.record_type == "revisit"} == {3: 2, 4: 1, 6: 0, 99: 1}
    for i, _, text in rows:
        payload = (text or "").encode()
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i].record_type == "revisit" or got[i].payload == payload


def test_no_pages_give_no_archives(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, id string")
    manifest = warc.write_archives(warc.plan_records(pages), storage.workspace(spark, "warc-test"))
    assert warc.read_archives(manifest).count() == 0


def test_longest_url_rule_wins_over_hosts(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    cases = {"http://Example.ORG/es/1": "example.org/es/", "https://a.example.org/en/12?x": "example.org/en/1",
             "https://example.org/en/2": "org/", "http://notexample.org/es/": "org/", "http://x.org": None,
             "http://m.bad.com/org/": None, None: None, "no url": None, "http://bad.com#org/": None}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: r for r in urls.filter_urls(pages, rules, ["bad.com"]).collect()}
    assert [got[i].rule for i in range(len(cases))] == list(cases.values())
    assert [got[i].verdict for i in range(len(cases))] == ["block", "block", "allow", "allow", "allow", "block", "allow",
                                                           "allow", "block"]


def test_blocked_hosts_come_from_a_list_file(spark, scratch):
    # The hosts are made up for the test.
    with open(f"{scratch}/hosts.txt", "w") as out:
        out.write("# gambling\n0.0.0.0 Casino-Win.example.net\n\nbets.test # all of it\n")
    pages = [(1, "http://casino-win.example.net/a"), (2, "http://www.bets.test/"), (3, "http://good.test/")]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: r.verdict for r in queries.page_verdicts(spark, scratch, f"{scratch}/hosts.txt").collect()}
    assert got == {1: "block", 2: "block", 3: "allow"}


def test_licenses_are_found_anywhere_in_a_text(spark):
    filler = "some words that say nothing about it at all " * 40
    long_text = licenses.TEMPLATES["MIT-text"]
    texts = [filler + "\nReleased under the MIT License.\n" + filler, long_text.upper(), filler, None, "",
             filler + long_text.replace("free of charge", "at no cost") + filler, "Released under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs).collect()}
    assert got == {0: ["MIT"], 1: ["MIT-text"], 2: [], 3: [], 4: [], 5: ["MIT-text"], 6: ["MIT"]}


def test_license_texts_and_reworded_notices(spark):
    bsd, gpl = licenses.TEMPLATES["BSD-3-Clause-text"], licenses.TEMPLATES["GPL-3.0-text"]
    cases = {
        "Licensed under the MIT License": ["MIT"], "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "You may use it under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation; either version 2.1 of the License, or any later version.": ["LGPL-2.1"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"], "Text is available under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "They lost their driving license at MIT.": [], "words before " * 30 + gpl: ["GPL-3.0-text"],
        bsd.replace("copyright holder nor", "Example Company nor"): ["BSD-3-Clause-text"],
        licenses.TEMPLATES["BSD-2-Clause-text"]: ["BSD-2-Clause-text"],
        licenses.TEMPLATES["GFDL-1.2-text"] + "\nReleased under the ISC license": ["GFDL-1.2-text", "ISC"]}
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs).collect()}
    assert [sorted(set(got[i])) for i in range(len(cases))] == [sorted(x) for x in cases.values()]


def test_bands_retrieve_what_an_exhaustive_search_finds():
    """Templates in random texts, with words changed or put in until only 0.8 of their shingles are left or fewer."""
    rng, share = random.Random(5), 0.8
    known = licenses.Templates(licenses.TEMPLATES, share)
    filler = [f"w{i}" for i in range(3000)]
    texts = [None, "", "a b"]
    for text in licenses.TEMPLATES.values():
        for rate in (0.0, 0.02, 0.035, 0.04, 0.1):
            words = [rng.choice(filler) if rng.random() < rate else word for word in text.split()]
            texts.append(" ".join(rng.choices(filler, k=rng.randrange(400)) + words + rng.choices(filler, k=rng.randrange(400))))
    got = known.matches(texts)
    # The same search over all pairs of a text and a template.
    for index in known.indexes.values():
        index.candidates = lambda values, bounds: [(t, n) for t in range(len(bounds) - 1) for n in range(len(known.sets[5]))]
    every = known.matches(texts)
    assert got == every and 0.8 <= min(match[-1] for match in every) < 0.83
    assert len({match[0] for match in every}) > 2.5 * len(licenses.TEMPLATES)


def test_bands_collide_as_often_as_stated():
    similar = minhash.least_similarity(0.8)
    assert similar == pytest.approx(4 / 11)
    assert (1 - similar ** minhash.BAND_ROWS) ** minhash.bands_for(0.8) <= minhash.MISSED
    rng = np.random.default_rng(3)
    missed = 0
    for _ in range(400):
        # Two thirds of a piece, spread over a window with other shingles.
        piece, window = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (32, 48))
        window[rng.permutation(40)[:22]] = rng.permutation(piece)[:22]
        missed += not minhash.PieceIndex([piece], 0.8).candidates(window, np.array([0, 48]))
    assert missed <= 3


def test_short_templates_are_found(spark):
    docs = spark.createDataFrame([(None, "x y All rights reserved. z", 1), (2**62 + 1, "ALL rights", 2), (3, None, 3), (3, "free software", 4)],
                                 "doc_id long, text string, licenses int")
    found = licenses.scan_licenses(docs, {"reserved": "all rights reserved", "free": "Free software", "none": ""})
    assert {(r.doc_id, *r.licenses) for r in found.collect()} == {(None, "reserved"), (2**62 + 1,), (3,), (3, "free")}


@pytest.mark.parametrize("module,label", [(quality, "quality")])
def test_held_out_accuracy(spark, medium, module, label):
    docs = pd.read_parquet(f"{medium}/documents.parquet").merge(pd.read_parquet(f"{medium}/labels.parquet"), on="doc_id")
    docs = docs[docs.text.str.len() > 0]
    truth, held = docs[label].to_numpy(np.float32), np.arange(len(docs)) % 4 == 0
    model = module.train(docs.text[~held].tolist(), truth[~held])
    right = (module.score(model, docs.text[held].tolist()) >= 0.5) == (truth[held] > 0)
    assert right.mean() > 0.88
