"""Convert legacy ARC archives to WARC files, and read WARC files.

An ARC file opens with a record that declares its version and the fields of
every header line: five in version 1, ten in version 2.  The last field is the
length of what follows.  Each record becomes a WARC record with an identifier
made from its archive and place, the capture time as a UTC timestamp, a type, and
digests of its block and payload.

Of several captures with equal payloads one stays a full response; the others
become revisits that refer to it.  Output files depend on their input alone, so
a task that runs again writes the same bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.files import make_folder, write_file
from logtide.llm.store import stored

#: Fields of a header line by archive version; the URL is first and may hold spaces.
FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Capture(NamedTuple):
    """One record of an ARC file; ``head`` holds HTTP headers where there are any."""
    offset: int
    fields: dict[str, str]
    head: bytes
    payload: bytes


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC files note it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def timestamp(date: str) -> str:
    """A legacy date of 8 to 14 digits as a WARC timestamp; missing digits count as the earliest time."""
    date = date[:14] + "00000101000000"[len(date):]
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def read_arc(content: bytes, name: str = "archive") -> Iterator[Capture]:
    """Every record of an uncompressed or gzipped ARC file, the version record first."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    names, at = FIELDS[1], 0
    while at < len(content):
        line_end = content.find(b"\n", at)
        line = content[at:line_end].decode("utf-8", "replace").rstrip("\r") if line_end >= 0 else ""
        if not at and line:
            version = content[line_end + 1:line_end + 2]
            names = FIELDS[int(version)] if version in (b"1", b"2") else names
        parts = line.rsplit(" ", len(names) - 1)
        if len(parts) != len(names) or not parts[-1].isdecimal():
            raise ValueError(f"{name}: no header line at byte {at}")
        fields, first = dict(zip(names, parts)), line_end + 1
        block = content[first:first + int(fields["length"])]
        if len(block) < int(fields["length"]):
            raise ValueError(f"{name}: the record at byte {at} is cut off")
        split = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
        head = block[:split.end()] if split else b""
        yield Capture(at, fields, head, block[len(head):])
        at = first + len(block)
        while content[at:at + 1] in (b"\n", b"\r"):
            at += 1


def http_header(head: bytes, name: str) -> str | None:
    """The first value of an HTTP header field."""
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb"[ \t]*:[ \t]*([^\r\n]*)", head)
    return found[1].decode("latin-1").strip() if found else None


def record_id(archive: str, offset: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}>"


def warc_record(archive: str, capture: Capture, original: tuple[str, str, str] | None) -> bytes:
    """One gzipped WARC record; ``original`` has id, URL and time of the response that a revisit refers to."""
    fields, head = capture.fields, capture.head
    if not capture.offset:
        kind, media, block = "warcinfo", "application/warc-fields", f"software: archive converter\r\nisPartOf: {archive}\r\n".encode()
    elif original:
        kind, media, block = "revisit", "application/http; msgtype=response", head
    elif head:
        kind, media, block = "response", "application/http; msgtype=response", head + capture.payload
    else:
        kind, media, block = "resource", fields["type"], capture.payload
    lines = {"WARC-Type": kind, "WARC-Record-ID": record_id(archive, capture.offset), "WARC-Date": timestamp(fields["date"])}
    if capture.offset:
        lines |= {"WARC-Target-URI": fields["url"], "WARC-IP-Address": fields["ip"], "WARC-Payload-Digest": f"sha1:{digest(capture.payload)}"}
    if original:
        lines |= dict(zip(("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"), original)) | {"WARC-Profile": SAME_PAYLOAD}
    lines |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": media, "Content-Length": str(len(block))}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    return gzip.compress(text.encode("utf-8") + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def warc_name(archive: str) -> str:
    """Name of the WARC file that an archive becomes."""
    return re.sub(r"(\.arc)?(\.gz)?$", "", archive.rsplit("/", 1)[-1]) + ".warc.gz"


def _indexed(order_header: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("archive").to_pylist(), batch.column("content")):
                rows = []
                for c in read_arc(content.as_py(), name):
                    if not c.offset:
                        rows.append((name, 0, None, warc_name(name), None, None, None))
                    elif c.head:
                        order = http_header(c.head, order_header) or ""
                        rows.append((name, c.offset, int(order) if re.fullmatch(r"-?[0-9]{1,18}", order) else None, c.fields["url"],
                                     timestamp(c.fields["date"]), digest(c.payload), len(c.payload)))
                columns = list(zip(*rows)) or [()] * 7
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(columns, kinds)], ["archive", "offset", "order", "url", "date", "digest", "bytes"])
    return run


def _converted(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, name in enumerate(batch.column("archive").to_pylist()):
                revisits = {r["offset"]: (record_id(r["archive"], r["first"]), r["url"], r["date"])
                            for r in batch.column("revisits")[i].as_py() or ()}
                records = [warc_record(name, c, revisits.get(c.offset)) for c in read_arc(batch.column("content")[i].as_py(), name)]
                file = warc_name(name)
                write_file(folder, file, b"".join(records))
                yield pa.RecordBatch.from_pydict({"file": [file], "records": [len(records)], "revisits": [len(revisits)]})
    return run


def convert_archives(archives: DataFrame, folder: str, order_header: str = "Date-Order", least_bytes: int = 1) -> DataFrame:
    """Convert ``archives(archive, content)``, one row per ARC file, to WARC files in ``folder``.

    Of responses with equal payloads of at least ``least_bytes``, the one with
    the highest whole number in the HTTP header ``order_header`` stays a full
    response; then the latest capture, then archive name and place decide.
    Returns the plan of one row per file (file, records, revisits); the files are
    written when it runs.  A broken header line, a cut-off record and two archives
    that would become the same file raise an error.  Without archives there are no
    files, and an archive without content becomes an empty one.
    """
    make_folder(folder)
    index = stored(archives.mapInArrow(
        _indexed(order_header), "archive string, offset long, order long, url string, date string, digest string, bytes long"), "arc-index")
    twice = index.where("offset = 0").groupBy("url").count().where("count > 1").first()
    if twice:
        raise ValueError(f"{twice['count']} archives would become the file {twice['url']}")
    place = F.struct("order", "date", "archive", "offset", "url")
    kept = index.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = index.where(F.col("bytes") >= least_bytes).join(kept, "digest").where(
        (F.col("archive") != F.col("kept.archive")) | (F.col("offset") != F.col("kept.offset")))
    revisits = copies.groupBy("archive").agg(F.collect_list(F.struct(
        F.col("offset"), F.col("kept.archive").alias("archive"), F.col("kept.offset").alias("first"),
        F.col("kept.url").alias("url"), F.col("kept.date").alias("date"))).alias("revisits"))
    return archives.join(revisits, "archive", "left").select("archive", "content", "revisits").mapInArrow(
        _converted(folder), "file string, records long, revisits long")


def warc_members(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of a WARC file with one gzip member per record."""
    while content:
        member = zlib.decompressobj(31)
        data = member.decompress(content) + member.flush()
        content = member.unused_data
        head, _, rest = data.partition(b"\r\n\r\n")
        lines = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
        yield lines, rest[:int(lines["Content-Length"])]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("record_id", "record_type", "url", "date", "refers_to", "payload_digest", "payload_bytes", "http_headers")
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for lines, block in warc_members(content.as_py()):
                split = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
                payload = block[split.end():] if split else block
                full = lines["WARC-Type"] != "revisit"
                rows.append((lines["WARC-Record-ID"], lines["WARC-Type"], lines.get("WARC-Target-URI"), lines["WARC-Date"],
                             lines.get("WARC-Refers-To"), digest(payload) if full else lines["WARC-Payload-Digest"].removeprefix("sha1:"),
                             len(payload) if full else None, block[:split.end()].decode("latin-1") if split else None))
            kinds = [pa.string()] * 6 + [pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * 8, kinds)], list(names))


def read_warcs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the gzipped WARC files in ``folder``.

    Returns record_id, record_type, url, date, refers_to, payload_digest,
    payload_bytes (null for revisits, which hold no payload) and http_headers.  A
    folder without files gives no rows.
    """
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        _read, "record_id string, record_type string, url string, date string, refers_to string, payload_digest string, "
               "payload_bytes long, http_headers string")


def with_originals(records: DataFrame) -> DataFrame:
    """``records`` of ``read_warcs`` with payload sizes for revisits too, and ``original_headers``.

    A revisit has the payload of the response that it refers to; original_headers
    are that response's HTTP headers, and null for other records.
    """
    full = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes"), F.col("http_headers").alias("original_headers"))
    return records.join(full, "refers_to", "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes")
