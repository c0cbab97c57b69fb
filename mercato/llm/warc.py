"""Web archives (WARC) in seekable Zstandard files.

Records are bundled into frames that can be decompressed alone.  Each file
ends with a seek table in the format of Zstandard's seekable files, and an
index maps every record to its frame and its offset in it.  A page whose
payload another page already carries becomes a revisit record without it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import checkpoint_root

FRAME_BYTES = 1 << 20
# Magic numbers of skippable frames and of the seek table, from the published format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, file string, frame int, offset long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record if ``refers_to`` names the page that has the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _name(page_id)),
               ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url is not None:
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f%]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to is None:
        block += payload
    else:
        headers += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _name(refers_to))]
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, offset: int) -> dict:
    """The record that starts at ``offset`` of a decompressed frame."""
    end = data.index(b"\r\n\r\n", offset)
    headers = dict(line.split(": ", 1) for line in data[offset:end].decode().split("\r\n")[1:])
    block = data[end + 4:end + 4 + int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    is_response = headers["WARC-Type"] == "response"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
    url = headers.get("WARC-Target-URI")
    return {"page_id": _number(headers["WARC-Record-ID"]), "record_type": headers["WARC-Type"],
            "url": url and re.sub("%([0-9A-F]{2})", lambda c: chr(int(c[1], 16)) if int(c[1], 16) in (*range(33), 37, 127) else c[0], url),
            "refers_to": _number(headers.get("WARC-Refers-To")),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "payload": payload if is_response else None}


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write one file for this task and yield the index of its records."""
    task = TaskContext.get()
    # A repeated attempt writes a file of its own; the index names only files of tasks that ended well.
    name = f"{folder}/pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.zst"
    store, path = fs.FileSystem.from_uri(name)
    schema = pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("frame", pa.int32()), ("offset", pa.int64())])
    compressor = zstandard.ZstdCompressor(level=3)
    out, sizes, frame, places = None, [], bytearray(), []

    def flush() -> pa.RecordBatch:
        packed = compressor.compress(bytes(frame))
        out.write(packed)
        rows = [(page, name, len(sizes), offset) for page, offset in places]
        sizes.append((len(packed), len(frame)))
        frame.clear()
        places.clear()
        return pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for page, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
            if out is None:
                store.create_dir(path.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(path, compression=None)
            places.append((page.as_py(), len(frame)))
            frame += warc_record(page.as_py(), url.as_py(), html.as_py() or b"", refers_to.as_py(), date)
            if len(frame) >= FRAME_BYTES:
                yield flush()
    if places:
        yield flush()
    if out is not None:
        table = b"".join(struct.pack("<II", *size) for size in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
        out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        out.close()


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and packed size of each frame of a seekable file."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    packed = [x[0] for x in struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count))]
    starts = [0]
    for length in packed:
        starts.append(starts[-1] + length)
    return list(zip(starts, packed))


def _read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Look up records by file, frame and offset; rows of the same frame follow each other."""
    at, file, table, data = (None, None), None, [], b""
    for batch in batches:
        found, held = [], 0
        for row in batch.to_pylist():
            if row["file"] != at[0]:
                store, path = fs.FileSystem.from_uri(row["file"])
                file = store.open_input_file(path)
                table = seek_table(file)
            if (row["file"], row["frame"]) != at:
                start, size = table[row["frame"]]
                data = zstandard.ZstdDecompressor().decompress(file.read_at(size, start))
                at = (row["file"], row["frame"])
            found.append(parse_record(data, row["offset"]))
            held += found[-1]["payload_bytes"]
            if held >= 16 * FRAME_BYTES:
                yield pa.RecordBatch.from_pylist(found, schema)
                found, held = [], 0
        yield pa.RecordBatch.from_pylist(found, schema)


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives below ``folder``; return the index of all records.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest ``page_id`` becomes a response and the others revisit it; all
    smaller ones become responses.  A null ``html`` is an empty payload.
    ``folder`` must be a place that all executors reach, local or remote.
    ``date`` is the time of capture.  Rows that repeat the largest ``page_id``
    are responses, too.
    """
    checkpoint_root(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("n"))
    keepers = (digests.where(F.col("n") >= least_bytes).groupBy("digest")
               .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1"))
    revisits = (digests.where(F.col("n") >= least_bytes).join(keepers, "digest").where("page_id != refers_to")
                .select("page_id", "digest", "refers_to").distinct().alias("r"))
    same = (F.col("p.page_id") == F.col("r.page_id")) & (F.sha1(F.coalesce("p.html", F.lit(""))) == F.col("r.digest"))
    rows = pages.select("page_id", "url", "html").alias("p").join(revisits, same, "left")
    return (rows.select("p.page_id", "url", F.col("html").cast("binary").alias("html"), "refers_to")
            .mapInArrow(lambda batches: _write(batches, folder, date), INDEX).checkpoint())


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` (all of it or any part) points to; revisits have no ``payload`` of their own."""
    empty = index.sparkSession.createDataFrame([], RECORDS)
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.dataType.simpleString()])
                        for f in empty.schema])
    return (index.repartition("file", "frame").sortWithinPartitions("file", "frame", "offset")
            .mapInArrow(lambda batches: _read(batches, schema), RECORDS))
