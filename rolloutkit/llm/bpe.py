"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece has exactly one encoding, so it is enough to store that
encoding's last token per prefix. A token can end a prefix if it is compatible
with the last token of what stands before it, which is known by then. Appending
bytes only adds entries, and an edit only invalidates the entries after it.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries kept in each of an encoder's caches; a full cache is emptied.
CACHE_SIZE = 400_000


def read_ranks(raw: bytes) -> dict[bytes, int]:
    """Parse a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, raw.splitlines()) if token}


class Encoder:
    """Encodes pieces and texts with the given merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self._longest = max(map(len, ranks))
        # By left token, then by right one, which takes less room than a key for each pair.
        self._fits: defaultdict[int, dict[int, bool]] = defaultdict(dict)
        self._fits_held = 0
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._pieces: dict[str, bytes] = {}
        self._reachable = {data: token for data, token in ranks.items() if len(data) == 1 or self._halves_of(token)}

    def _halves_of(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; none for a single byte or a token that merging never makes."""
        if token not in self._halves:
            data = self.tokens[token]
            parts = [data[i: i + 1] for i in range(len(data))]
            while len(parts) > 2:
                best, at = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if best == 1 << 62:
                    break
                parts[at: at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[token]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these neighbours as they are.

        Undoes the merges next to the boundary from the last one back. The parts
        that then meet must not have a merge that would have come before.
        """
        pair, before = (left, right), 1 << 62
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < before:
                known = False
                break
            a, b = self._halves_of(left), self._halves_of(right)
            if a and (not b or left > right):
                left, before = a[1], left
            elif b:  # of equal merges the left one comes first
                right, before = b[0], right + 1
            else:
                known = True
                break
        if self._fits_held >= CACHE_SIZE:
            self._fits.clear()
            self._fits_held = 0
        self._fits[pair[0]][pair[1]] = known
        self._fits_held += 1
        return known

    def extend(self, data: bytes, last: list[int]) -> None:
        """Add the last tokens of the prefixes of `data` that `last` lacks (`last[0]` stands for the empty prefix)."""
        get, fits = self._reachable.get, self._fits
        for end in range(len(last), len(data) + 1):
            for start in range(max(0, end - self._longest), end):
                token = get(data[start:end])
                if token is None:
                    continue
                known = fits[last[start]].get(token) if start else True
                if known or known is None and self._compatible(last[start], token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends at byte {end}: the ranks lack single bytes")

    def walk(self, last: list[int]) -> list[int]:
        """The token ids that a finished table of last tokens stands for."""
        ids, at = [], len(last) - 1
        while at > 0:
            ids.append(last[at])
            at -= len(self.tokens[last[at]])
        return ids[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one piece. A piece that is a token itself is that token."""
        if data in self.ranks:
            return [self.ranks[data]]
        last = [-1]
        self.extend(data, last)
        return self.walk(last)

    def _piece_ids(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            if len(self._pieces) >= CACHE_SIZE:
                self._pieces.clear()
            ids = np.array(self.encode_piece(piece.encode()), dtype="<u4").tobytes()
            if len(piece) <= 64:
                self._pieces[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        return np.frombuffer(b"".join(map(self._piece_ids, self.split.findall(text))), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class EditableText:
    """A text with its tokens that stays encoded while it grows or changes.

    Pieces wholly before a change keep their tokens. Pieces behind it are reused
    from where the new cuts meet the old ones. Within a changed piece, the last
    tokens of the common prefix are kept.
    """

    def __init__(self, encoder: Encoder, text: str = ""):
        self.encoder = encoder
        self.text = ""
        self._pieces: list[tuple[int, bytes, list[int]]] = []  # start, bytes, last tokens
        self.replace(0, 0, text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put `new` in place of the characters from `start` to `end`."""
        old, shift = self._pieces, len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        # Where a piece ends can depend on the two characters behind it.
        first = max(0, bisect_left(old, start - 1, key=lambda piece: piece[0]) - 1)
        later = {begin + shift: i for i, (begin, _, _) in enumerate(old) if begin >= end}
        kept, at = old[:first], old[first][0] if first < len(old) else 0
        reuse = old[first] if first < len(old) else None
        for match in self.encoder.split.finditer(self.text, at):
            begin = match.start()
            if begin >= start + len(new) and begin in later:
                kept += [(b + shift, data, last) for b, data, last in old[later[begin]:]]
                break
            data, last = match.group().encode(), [-1]
            if reuse:
                same = next((i for i, (a, b) in enumerate(zip(data, reuse[1])) if a != b),
                            min(len(data), len(reuse[1])))
                last, reuse = reuse[2][: same + 1], None
            self.encoder.extend(data, last)
            kept.append((begin, data, last))
        self._pieces = kept

    def ids(self) -> list[int]:
        ranks = self.encoder.ranks
        return [i for _, data, last in self._pieces
                for i in ([ranks[data]] if data in ranks else self.encoder.walk(last))]


#: A worker's encoders by the broadcast ranks they are for. Spark drops those at the first task without them, and the encoder goes too.
_encoders: WeakKeyDictionary[Broadcast[bytes], Encoder] = WeakKeyDictionary()


def _encoder_for(shared: Broadcast[bytes]) -> Encoder:
    """The worker's encoder with these ranks, for all of its tasks that use them."""
    if shared not in _encoders:
        _encoders[shared] = Encoder(read_ranks(shared.value))
    return _encoders[shared]


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Encode and decode every text; one row per document.

    Returns the id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 and, with `with_ids`, the ids themselves as
    binary. A null or empty text has no tokens. Repeated rows and null ids are
    returned as they come; other columns are not read.
    """
    with open(rank_file, "rb") as f:
        raw = f.read()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(raw)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder_for(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):  # a few texts at a time, as they take room outside the batch
                part, rows = batch.slice(at, 512), []
                for text in part.column("text").to_pylist():
                    ids = encoder.encode(text or "")
                    row = [len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                           hashlib.sha256(encoder.decode(ids)).hexdigest()]
                    rows.append(row + [ids.tobytes()] if with_ids else row)
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, zip(*rows))], names=names)

    names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * with_ids
    source = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    kind = docs.select(id_col).schema[0].dataType
    schema = "id string, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids binary" * with_ids
    return source.mapInArrow(encode, schema).withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
