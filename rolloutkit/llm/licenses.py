"""Finding license texts and license notices in documents.

Whole license texts are found by their word shingles: MinHash bands over overlapping
windows of a document retrieve the templates that it may hold, and a template is
found where enough of its shingles really lie close together. Notices such as "released under the MIT License"
are found by the license's name near words that grant it, whatever else they say.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolloutkit.llm.minhash import PieceIndex
from rolloutkit.llm.wordhash import ALPHANUMERIC, hash_words, shingles

#: License texts by name. The folder `license_texts` holds the others, one file each.
TEMPLATES = {
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                "furnished to do so, subject to the following conditions:",
} | {f"{f.name.removesuffix('.txt')}-text": f.read_text("utf-8")
     for f in files("rolloutkit.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")}

#: Words in a shingle, and in one of a template of fewer than SHORT_WORDS words, where each changed word counts for more.
SHINGLE_WORDS, SHORT_SHINGLE_WORDS, SHORT_WORDS = 5, 2, 30

_GNU = r"(?:the )?(?:gnu )?"
_VERSION = r"(?: [a-z]\w*){0,12}? (?:version |v )?"
#: Names of licenses in lower-case words with single spaces; `{}` stands for the version in the license's name.
_FAMILIES = [
    ("AGPL-{}", ["3.0"], _GNU + r"(?:affero general public licen[cs]e|agpl)(?: v ?|" + _VERSION + ")"),
    ("LGPL-{}", ["2.0", "2.1", "3.0"], _GNU + r"(?:(?:lesser|library) general public licen[cs]e|lgpl)(?: v ?|" + _VERSION + ")"),
    ("GPL-{}", ["1.0", "2.0", "3.0"], _GNU + r"(?<!lesser )(?<!library )(?<!affero )(?:general public licen[cs]e|gpl)(?: ?v ?|" + _VERSION + ")"),
    ("GFDL-{}", ["1.1", "1.2", "1.3"], _GNU + r"(?:free documentation licen[cs]e|gfdl)(?: v ?|" + _VERSION + ")"),
    ("MPL-{}", ["1.1", "2.0"], r"(?:mozilla public licen[cs]e|mpl)(?: v ?| version | v | )"),
    ("Apache-{}", ["1.1", "2.0"], r"apache (?:software )?(?:licen[cs]e )?(?:version |v ?)?"),
    ("EPL-{}", ["1.0", "2.0"], r"(?:eclipse public licen[cs]e|epl) (?:version |v ?)?"),
]
_CC = {"BY": "attribution", "BY-SA": "attribution share ?alike", "BY-NC": "attribution non ?commercial",
       "BY-ND": "attribution no ?deriv(?:ative)?s?(?: works)?",
       "BY-NC-SA": "attribution non ?commercial share ?alike",
       "BY-NC-ND": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"}


def _names() -> dict[str, str]:
    """A pattern for the name of each license."""
    alone = r"(?:(?<=identifier )|(?<=license )|(?<=under )|(?<=under the ))"
    names = {"MIT": rf"(?:mit|expat)(?: style)? licen[cs]e|{alone}mit(?= |$)",
             "ISC": rf"isc licen[cs]e|{alone}isc(?= |$)",
             "BSD-2-Clause": r"(?:simplified bsd|bsd 2 clause|(?:2|two) clause bsd)",
             "BSD-3-Clause": r"(?:(?:new|modified|revised) bsd|bsd 3 clause|(?:3|three) clause bsd)",
             "BSD": r"(?<!clause )bsd(?: style)? licen[cs]e(?! (?:2|3) clause)", "Zlib": r"zlib(?: libpng)? licen[cs]e",
             "Artistic": r"artistic licen[cs]e", "Unlicense": r"the unlicense",
             "CC0-1.0": r"(?:cc0|cc zero|creative commons zero)"}
    for name, versions, words in _FAMILIES:
        for version in versions:
            major, minor = version.split(".")
            number = f"{major}(?: 0)?(?! ?[1-9] )" if minor == "0" else f"{major} {minor}"
            names[name.format(version)] = f"{words}{number}(?= |$)"
    for short, long in _CC.items():
        name = f"(?:cc {short.lower().replace('-', ' ')}|creative commons {long})"
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{short}-{version}"] = f"{name}(?: international| unported| generic| licen[cs]e| version| v)* ?{version.replace('.', ' ')}(?= |$)"
    return names


#: Only texts with one of these can hold a notice.
_HINTS = ("licen", "spdx", "gpl", "creative commons", "under cc", "under mit", "under the mit", "under apache", "under bsd")
_GRANT = re.compile(r"\b(?:under|licen[cs]ed?|identifier|subject to|terms of|covered by|governed by)(?= )")
#: Characters from a grant on in which the license's name must begin, and those looked at.
_REACH, _LOOK = 80, 320
_NOTICES = {name: re.compile(rf"(?<= )(?:{pattern})") for name, pattern in _names().items()}
_LICENSED = re.compile(r"\b(mit|isc|bsd) licen[cs]ed\b")
_SEPARATORS = re.compile(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def find_notices(text: str | None) -> list[tuple[str, int]]:
    """License and number of the first word of each notice in a text."""
    lower = (text or "").lower()
    if not any(hint in lower for hint in _HINTS):
        return []
    words = _SEPARATORS.sub(" ", lower).strip()
    found = {(m.start(), m[1].upper()) for m in _LICENSED.finditer(words)}
    for grant in _GRANT.finditer(words):
        part = words[grant.start(): grant.end() + _LOOK]
        for name, pattern in _NOTICES.items():
            match = pattern.search(part)
            if match and match.start() <= _REACH:
                found.add((grant.start() + match.start(), name))
    return [(name, words.count(" ", 0, at)) for at, name in sorted(found)]


class Templates:
    """Templates by the size of their shingles, with an index of their pieces. `share` is the least part to be found."""

    def __init__(self, texts: dict[str, str], share: float):
        self.share = share
        ordered: dict[int, dict[str, np.ndarray]] = {}
        for name, text in texts.items():
            words, bounds = hash_words([text], ALPHANUMERIC)
            k = SHINGLE_WORDS if len(words) >= SHORT_WORDS else SHORT_SHINGLE_WORDS
            own = shingles(words, bounds, k)[0]
            if len(own):
                ordered.setdefault(k, {})[name] = own
        self.sets = {k: [(name, np.unique(own)) for name, own in sets.items()] for k, sets in ordered.items()}
        self.indexes = {k: PieceIndex(list(sets.values()), share) for k, sets in ordered.items()}

    def matches(self, texts: list[str | None]) -> list[tuple[int, str, int, int, float]]:
        """Text number, template, first and last shingle and containment of each template found.

        Where templates overlap, as versions of one license do, the one with the most shingles there is meant.
        """
        found = []
        words, word_bounds = hash_words(texts, ALPHANUMERIC)
        for k, sets in self.sets.items():
            values, bounds = shingles(words, word_bounds, k)
            for text, number in self.indexes[k].candidates(values, bounds):
                name, own = sets[number]
                inside = values[bounds[text]: bounds[text + 1]]
                places = np.flatnonzero(own[np.minimum(np.searchsorted(own, inside), len(own) - 1)] == inside)
                found += [(held, held / len(own), text, name, first, last)
                          for held, first, last in _dense(places, inside[places], len(own), self.share)]
        kept: dict[int, list[tuple]] = {}
        for row in sorted(found, key=lambda r: (-r[0], -r[1], r[2:])):
            others = kept.setdefault(row[2], [])
            if all(row[4] > other[5] or row[5] < other[4] for other in others):
                others.append(row)
        return sorted((text, name, first, last, held) for rows in kept.values() for _, held, text, name, first, last in rows)


def _dense(places: np.ndarray, values: np.ndarray, size: int, share: float) -> Iterator[tuple[int, int, int]]:
    """Where at least `share` of `size` different values lie within a quarter more places: how many, first and last place."""
    if len(places) < size * share:
        return
    reach, inside, begin, best = size + max(size // 4, 2), Counter(), 0, None
    for end, (place, value) in enumerate(zip(places.tolist(), values.tolist())):
        if best and place - best[1] >= reach:
            yield best
            inside, begin, best = Counter(), end, None
        inside[value] += 1
        while place - places[begin] >= reach:
            inside[int(values[begin])] -= 1
            if not inside[int(values[begin])]:
                del inside[int(values[begin])]
            begin += 1
        if len(inside) >= size * share and (best is None or len(inside) > best[0]):
            best = len(inside), int(places[begin]), place
    if best:
        yield best


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, share: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the licenses in every document: one row per document row.

    Returns the id, licenses (sorted names), n_matches and matches, an array with
    each match's license, first_word and containment. A whole license text is named
    like `MIT-text`; its containment is the share of the template's word shingles
    found there (at least `share`). A text that holds just so much can be missed with
    a probability of one in a thousand; fuller copies are practically always found. A notice outside such a text is named like
    `MIT`, with containment 1.
    With `templates`, only these texts are looked for. Case and punctuation do not
    matter. Null and empty texts hold no licenses; repeated rows and rows without an
    id are scanned alike.
    """
    # Ids go through the workers as text: pandas would turn numbers next to nulls into floats.
    source = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    known, notices = Templates(TEMPLATES if templates is None else templates, share), templates is None

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at: at + 256]
                texts = part["text"].tolist()
                found = [[] for _ in texts]
                for text, *match in known.matches(texts):
                    found[text].append(match)
                rows = [[{"license": name, "first_word": first, "containment": held} for name, first, _, held in own]
                        + [{"license": name, "first_word": word, "containment": 1.0}
                           for name, word in (find_notices(text) if notices else [])
                           if not any(first <= word <= last for _, first, last, _ in own)]
                        for text, own in zip(texts, found)]
                yield pd.DataFrame({"id": part["id"], "licenses": [sorted({m["license"] for m in r}) for r in rows],
                                    "n_matches": [len(r) for r in rows], "matches": rows})

    kind = docs.select(id_col).schema[0].dataType
    schema = ("id string, licenses array<string>, n_matches long, "
              "matches array<struct<license: string, first_word: long, containment: double>>")
    return source.mapInPandas(scan, schema).withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
