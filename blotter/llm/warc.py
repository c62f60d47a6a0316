"""Web archives compressed record by record with a shared Zstandard dictionary.

Each archive begins with a skippable frame that holds a dictionary built from
its own records; every record is then a frame of its own, small and readable
on its own.  Pages whose payload equals that of an earlier page are written as
revisits that name it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize, scratch_path

#: Begins the skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
MANIFEST = "path string, records long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_uri(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit has the payload's headers but not the payload."""
    revisit = refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else "about:blank"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{page_uri(page_id)}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                     f"WARC-Refers-To: <{page_uri(refers_to)}>"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes], size: int = 64 << 10) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on evenly spread records; of few records, their own text."""
    step = max(1, sum(map(len, records)) // (40 * size))
    sample = [r[:16 << 10] for r in records[::step]]
    try:
        return zstandard.train_dictionary(size, sample, d=6, k=200, steps=1, accel=10)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(sample)[:size], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def compress_archive(records: list[bytes], level: int = 3) -> bytes:
    """An archive's bytes: the dictionary in a skippable frame, then one frame for each record."""
    dictionary = build_dictionary(records)
    compressor = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=True)
    raw = dictionary.as_bytes()
    return b"".join([struct.pack("<II", DICTIONARY_MAGIC, len(raw)), raw, *map(compressor.compress, records)])


def read_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an archive, one after another, with digests taken from the payloads read."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary")
    raw = stream.read(size)
    kind = zstandard.DICT_TYPE_FULLDICT if raw[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw, dict_type=kind))
    text = io.BufferedReader(decompressor.stream_reader(stream, read_across_frames=True), 1 << 20)
    while text.readline().startswith(b"WARC/"):
        head = {}
        while line := text.readline().strip():
            name, _, value = line.decode().partition(": ")
            head[name] = value
        http, _, payload = text.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
        text.read(4)
        revisit = head["WARC-Type"] == "revisit"
        number = [re.fullmatch(r"<urn:page:(-?\d*)>", head.get(h, "<urn:page:>"))[1] for h in ("WARC-Record-ID", "WARC-Refers-To")]
        yield {"page_id": int(number[0]) if number[0] else None, "url": head["WARC-Target-URI"],
               "record_type": head["WARC-Type"], "refers_to": int(number[1]) if number[1] else None,
               "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
               "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
               "payload": None if revisit else payload}


def _locate(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def write_archives(pages: DataFrame, folder: str | None = None, archive_bytes: int = 32 << 20,
                   date: str = "2000-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` as archives of about ``archive_bytes`` before compression.

    Returns the manifest: one row (``path``, ``records``) for each archive.
    Of pages with equal payloads of ``least_bytes`` or more, that with the
    smallest id is a response and the others revisit it.  Null html is an empty
    payload; pages without an id are archived without one and nothing revisits
    them.  A task gives its files names of their own, and only those of tasks
    that finished are in the manifest, so a repeated task does no harm.
    """
    folder = folder or scratch_path(pages.sparkSession, "archives")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"),
                        F.unhex(F.sha1(payload)).alias("digest"))
    first = (rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id")))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    rows = rows.join(first, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _locate(folder)
        records: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            files.create_dir(root, recursive=True)
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(compress_archive(records))
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(records)]})

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to"))):
                page_id, url, html, refers_to = (v.as_py() for v in row)
                records.append(encode_record(page_id, url, html, refers_to, date))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield flush()
                    records, size = [], 0
        if records:
            yield flush()

    return materialize(rows.mapInArrow(run, MANIFEST), "archive-manifest")


def read_archives(manifest: DataFrame, with_payload: bool = True, per_task: int = 32) -> DataFrame:
    """All records of the archives in a manifest; a task reads up to ``per_task`` archives, one after the other.

    Length and digest of a response come from the payload read back; those of a
    revisit, which has no payload, from its headers.
    """
    schema = RECORD if with_payload else RECORD.removesuffix(", payload binary")
    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("payload", pa.binary())][:None if with_payload else -1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            files, name = _locate(path)
            rows, size = [], 0
            with files.open_input_stream(name) as stream:
                for record in read_records(stream):
                    rows.append(record)
                    size += record["payload_bytes"] if with_payload else 256
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kind)

    archives = manifest.count()
    # Fewer archives than that go to a task only while there are cores to spare.
    tasks = max(-(-archives // per_task), min(archives, manifest.sparkSession.sparkContext.defaultParallelism), 1)
    return manifest.select("path").repartition(tasks).mapInArrow(run, schema)
