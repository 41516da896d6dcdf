"""WARC archives with dictionary-compressed records.

Each archive begins with a skippable Zstandard frame that holds a dictionary
trained on the archive's own records. Every record is a frame of its own, so a
reader can start at any record once it has the dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolloutkit.llm.storage import open_fs, stored

#: First four bytes of the frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of records that a dictionary is trained on, its size, and the size at which a task begins a new archive.
SAMPLE_BYTES, DICTIONARY_BYTES, ARCHIVE_BYTES = 4 << 20, 64 << 10, 256 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row, date: str) -> bytes:
    """One WARC record. A revisit repeats the headers but not the payload."""
    revisit = row.refers_to is not None
    digest = base64.b32encode(bytes.fromhex(row.sha1)).decode()
    block = _HTTP % row.payload_bytes + (b"" if revisit else row.payload)
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in row.url or "urn:none")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:record:{row.id}>",
            f"WARC-Target-URI: {url}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:record:{row.refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary for the records, or none if they are too few to train on."""
    pieces = [r[i: i + 4096] for r in records for i in range(0, len(r), 4096)]
    size = min(DICTIONARY_BYTES, sum(map(len, pieces)) // 8)
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes() if size >= 1024 and len(pieces) > 8 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records (id, url, payload, payload_bytes, sha1, refers_to) as archives, one or more a task.

    Returns path and records of each archive. Names are new for each attempt of
    a task, and only the archives of finished tasks are listed, so a lost
    executor leaves at most an unlisted file.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(first: list[bytes], rest: Iterator[bytes]) -> tuple[str, int]:
        """Write `first` and then of `rest` what an archive has room for."""
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, local = open_fs(path)
        files.create_dir(local.rsplit("/", 1)[0], recursive=True)
        dictionary, size, count = train_dictionary(first), 0, 0
        packer = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        with files.open_output_stream(local) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for source in (first, rest):
                for record in source:
                    frame = packer.compress(record)
                    out.write(frame)
                    size, count = size + len(frame), count + 1
                    if size >= ARCHIVE_BYTES and source is rest:
                        return path, count
        return path, count

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source = (_record(row, date) for batch in batches for row in batch.astype(object).where(
            batch.notna(), None).itertuples(index=False))
        while True:
            first, size = [], 0
            for record in source:
                first.append(record)
                size += len(record)
                if size >= SAMPLE_BYTES:
                    break
            if not first:
                return
            path, count = archive(first, source)
            yield pd.DataFrame({"path": [path], "records": [count]})

    return stored(records.mapInPandas(write, "path string, records long"), "warc-manifest")


def _frames(path: str) -> Iterator[bytes]:
    """The decompressed records of an archive, one at a time."""
    files, local = open_fs(path)
    with files.open_input_stream(local) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not begin with a dictionary frame")
        dictionary = source.read(size)
        unpacker = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        data = source.read(1 << 20)
        while data:
            frame, parts = unpacker.decompressobj(), []
            while not frame.eof:
                if not data:
                    raise ValueError(f"{path} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else source.read(1 << 20)
            yield b"".join(parts)
            data = data or source.read(1 << 20)


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda key: fields[key][len("<urn:record:"): -1] or None if key in fields else None
    return {"id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_bytes": int(http.rsplit(b": ", 1)[1]), "payload_digest": digest,
            "refers_to": number("WARC-Refers-To"), "payload": payload}


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the listed archives, checking each payload against its digest."""
    names = ["id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to"] + ["payload"] * payloads

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows, size = [], 0
                for record in _frames(path):
                    rows.append(_parse(record))
                    size += len(record) if payloads else 200
                    if not payloads:
                        del rows[-1]["payload"]
                    if size >= 8 << 20:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    schema = ("id string, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to string" + ", payload binary" * payloads)
    return manifest.select("path").repartition(F.col("path")).mapInPandas(read, schema)


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
                 min_revisit_bytes: int = 0) -> DataFrame:
    """Decide for each page whether its payload is stored or refers to an equal one.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the
    smallest id keeps the payload; rows that repeat that id keep it too. A null
    text is an empty payload. Rows without an id always keep theirs, and have none when they are read back.
    """
    payload = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).select(
        "*", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("sha1"))
    firsts = rows.filter(F.col("payload_bytes") >= min_revisit_bytes).groupBy("sha1").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    revisit = F.col("id") != F.col("first")
    return rows.join(firsts, "sha1", "left").select(
        # As text, since pandas would turn numbers next to nulls into floats; a record without an id has an empty one.
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"), "payload_bytes",
        "sha1", F.when(revisit, F.col("first")).cast("string").alias("refers_to"))
