"""Web pages as WARC records in ZIP packages, written and read by many tasks.

A package stores an archive of separately compressed records and an index of their places, both
uncompressed as ZIP members.  Readers find the members through the ZIP directories and then read
records by their byte ranges; nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from itertools import chain
from types import SimpleNamespace
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satpulse.llm import arrow_text
from satpulse.llm.zip_members import stored_members
from satpulse.sources import tables

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of an archive that one task reads.
RANGE_BYTES = 32 << 20
#: Smaller payloads are always written in full.
LEAST_REVISIT_BYTES = 1000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or a URI as Hadoop writes it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/*", "/", path)))


def _uri(url: str | None) -> str:
    """``url`` on one line, without spaces."""
    return re.sub(r"[\s\x00-\x1f\x7f]", lambda m: quote(m[0]), url or "")


def _record(page: dict, date: str) -> bytes:
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    own = "" if page["page_id"] is None else page["page_id"]
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{own}>",
        "WARC-Date": date,
        "WARC-Target-URI": _uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else "",
        "WARC-Profile": _REVISIT if revisit else "",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    own, other = (fields.get(name, "")[len("<urn:page:") : -1] for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return {
        "page_id": int(own) if own else None,
        "url": fields.get("WARC-Target-URI"),
        "payload": None if revisit else payload,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex() if revisit else hashlib.sha1(payload).hexdigest(),
        "record_type": fields["WARC-Type"],
        "refers_to": int(other) if other else None,
    }


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` with ``refers_to``: of equal payloads, the page with the largest id is written in
    full and the others refer to it.  Null for pages written in full."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.withColumn("_sha1", F.when(F.octet_length(payload) >= LEAST_REVISIT_BYTES, F.sha1(payload)))
    full = keyed.where("_sha1 is not null").groupBy("_sha1").agg(F.max("page_id").alias("_full"), F.count("*").alias("_n"))
    joined = keyed.join(tables.materialize(full.where("_n > 1"), "repeated-payloads"), "_sha1", "left")
    return joined.withColumn("refers_to", F.when(F.col("_full") != F.col("page_id"), F.col("_full"))).drop("_sha1", "_full", "_n")


def write_packages(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as packages, one for each task.

    Returns ``package``, ``records`` and ``bytes`` of the archive, stored: a task that is run again writes a new package,
    and only the packages listed count.  Null html is an empty payload.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        name = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, path = _open(name)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        index, at = [], 0
        with system.open_output_stream(path) as out:
            plain = SimpleNamespace(write=out.write, flush=out.flush)
            with zipfile.ZipFile(plain, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    for piece in arrow_text.slices(chain([first], batches), "html"):
                        for page in piece.to_pylist():
                            record = gzip.compress(_record(page, date), 1, mtime=0)
                            archive.write(record)
                            place = json.dumps({"offset": at, "length": len(record)})
                            index.append(f"{_uri(page['url']) or '-'} {place}")
                            at += len(record)
                package.writestr(INDEX, "\n".join(index))
        counts = {"records": pa.array([len(index)], pa.int64()), "bytes": pa.array([at], pa.int64())}
        yield pa.RecordBatch.from_pydict({"package": [name]} | counts)

    kept = with_revisits(pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")))
    return tables.materialize(
        kept.select("page_id", "url", "html", "refers_to").mapInArrow(write, "package string, records long, bytes long"), "packages"
    )


def read_packages(packages: DataFrame) -> DataFrame:
    """The records of the listed packages: ``page_id``, ``url``, ``payload`` (null for revisits),
    ``payload_bytes``, ``payload_digest`` (SHA-1 in hex), ``record_type`` and ``refers_to``."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                system, path = _open(name)
                with system.open_input_file(path) as file:
                    members = {m.name: m for m in stored_members(file, file.size())}
                    file.seek(members[INDEX].offset)
                    lines = file.read(members[INDEX].size).decode().splitlines()
                found = [json.loads(line[line.rindex("{") :]) for line in lines]
                start = members[ARCHIVE].offset
                yield pa.RecordBatch.from_pydict(
                    {
                        "package": [name] * len(found),
                        "offset": pa.array([start + x["offset"] for x in found], pa.int64()),
                        "length": pa.array([x["length"] for x in found], pa.int64()),
                    }
                )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for piece in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                rows = []
                for place in piece.to_pylist():
                    if place["package"] != name:
                        name = place["package"]
                        system, path = _open(name)
                        file = system.open_input_file(path)
                    file.seek(place["offset"])
                    rows.append(_parsed(gzip.decompress(file.read(place["length"]))))
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    # The rows dealt out are small, so the number of tasks follows from the bytes that they lead to.
    tasks = 1 + (packages.agg(F.sum("bytes")).first()[0] or 0) // RANGE_BYTES
    found = packages.select("package").repartition(tasks, "package").mapInArrow(places, "package string, offset long, length long")
    ranged = found.repartition(tasks, "package", F.floor(F.col("offset") / RANGE_BYTES))
    ranged = ranged.sortWithinPartitions("package", "offset")
    return ranged.mapInArrow(
        records,
        "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )


_RECORD = pa.schema(
    [
        ("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ]
)
