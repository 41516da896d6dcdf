"""Finding which known texts a window of another text resembles, by MinHash bands.

Known texts are cut into short pieces, and other texts into overlapping windows half
as long again. A piece and a window that share much of their shingles have the same
smallest hashes in at least one band with high probability, wherever in a long text
the window lies.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np

from rolloutkit.llm.wordhash import mix

#: Shingles in a piece at most. Pieces of shorter texts are the largest power of two that fits.
PIECE = 32
#: Smallest hashes in a band, and the largest probability with which a text that holds enough of a known one may be missed.
BAND_ROWS, MISSED = 2, 0.001


def least_similarity(share: float) -> float:
    """Jaccard similarity of some piece and some window, at least, if a text holds `share` of a known text's shingles.

    The shingles held may take up a quarter more places than in the known text. If the last two pieces overlap, what is
    missing can lie where they do and count twice, so the best piece is only sure to keep share / (2 - share).
    """
    kept = share / (2 - share)
    return kept / (1 + 1.5 - kept)


def bands_for(share: float) -> int:
    """Bands needed to find a text that holds `share` of a known one but for a probability of MISSED."""
    return ceil(log(MISSED) / log(1 - least_similarity(share) ** BAND_ROWS))


class PieceIndex:
    """The pieces of known texts by their bands. `known` has each text's shingles in order."""

    def __init__(self, known: list[np.ndarray], share: float):
        self.bands = bands_for(share)
        self.factors = mix(np.arange(self.bands * BAND_ROWS) + 0x3C6EF372FE94F82B) | np.uint64(1)
        pieces: dict[int, list[tuple[int, np.ndarray]]] = {}
        for number, values in enumerate(known):
            size = min(PIECE, 1 << (len(values).bit_length() - 1))
            starts = [*range(0, len(values) - size, size), len(values) - size]
            pieces.setdefault(size, []).extend((number, values[at: at + size]) for at in starts)
        #: For each size of pieces: their owners and, for each band, the sorted keys and whose they are.
        self.tables = {}
        for size, rows in pieces.items():
            owners = np.array([number for number, _ in rows])
            stacked = np.stack([values for _, values in rows])
            self.tables[size] = []
            for band in range(self.bands):
                keys = self._key([(stacked * factor).min(axis=1) for factor in self._band(band)])
                order = np.argsort(keys)
                self.tables[size].append((keys[order], owners[order]))

    def _band(self, band: int) -> np.ndarray:
        return self.factors[band * BAND_ROWS: (band + 1) * BAND_ROWS]

    @staticmethod
    def _key(smallest: list[np.ndarray]) -> np.ndarray:
        key = smallest[0]
        for other in smallest[1:]:
            key = mix(key) + other
        return key

    def candidates(self, values: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
        """(text, known text) for all that have a band in common. `values` and `bounds` are as `shingles` returns them."""
        found: set[tuple[int, int]] = set()
        for size, tables in self.tables.items():
            step = max(size // 4, 1)
            # Windows are runs of blocks of `step` shingles; a run ends with its text.
            counts = -(-np.diff(bounds) // step)
            texts = np.repeat(np.arange(len(counts)), counts)
            if not len(texts):
                continue
            ends = np.cumsum(counts)
            at = np.arange(len(texts))
            starts = (at - (ends - counts)[texts]) * step + bounds[texts]
            last, reach, runs = (ends - 1)[texts], ceil(size * 1.5 / step), []
            while (covered := 1 + sum(move for move, _ in runs)) < reach:
                move = min(covered, reach - covered)
                runs.append((move, np.minimum(at + move, last)))
            for band, (keys, owners) in enumerate(tables):
                smallest = []
                for factor in self._band(band):
                    least = np.minimum.reduceat(values * factor, starts)
                    for _, further in runs:
                        least = np.minimum(least, least[further])
                    smallest.append(least)
                probes = self._key(smallest)
                begin = np.searchsorted(keys, probes)
                for i in np.flatnonzero(keys[np.minimum(begin, len(keys) - 1)] == probes):
                    end = np.searchsorted(keys, probes[i], side="right")
                    found.update((int(texts[i]), int(owner)) for owner in owners[begin[i]: end])
        return sorted(found)
