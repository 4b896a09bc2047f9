"""Web archives in ZIP packages, read in place.

A package holds gzip-compressed WARC records, one compressed member after the other, as
``archive/data.warc.gz`` and an index of them as ``indexes/index.jsonl``. Both are stored
without ZIP compression, so any record can be read by its offset in the package. The reader
finds the stored members through the ZIP central directory (or its 64-bit form) and fetches
single ranges; nothing is unpacked.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.session import scratch_root
from marketspark.sources.lake import cut_lineage

#: Payloads of fewer bytes are written in full even when they repeat.
LEAST_SHARED_BYTES = 1000
DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_PACKAGE_BYTES = 128 << 20


class Member(NamedTuple):
    """A stored member: where its bytes begin in the package, and how many there are."""

    start: int
    length: int


def _member_start(read: Callable[[int, int], bytes], header: int) -> int:
    names = struct.unpack("<HH", read(header + 26, 4))
    return header + 30 + sum(names)


def stored_members(read: Callable[[int, int], bytes], size: int) -> dict[str, Member]:
    """Members of a ZIP package by name, from its central directory.

    ``read(offset, length)`` returns bytes of the package, ``size`` is its length. Sizes and
    offsets of 4 GiB and more are taken from the ZIP64 records. Compressed members raise."""
    tail_at = max(0, size - 65557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP package")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        if end < 20 or tail[end - 20 : end - 16] != b"PK\x06\x07":
            raise ValueError("the ZIP64 locator is missing")
        (at,) = struct.unpack("<Q", tail[end - 12 : end - 4])
        count, length, start = struct.unpack("<QQQ", read(at + 32, 24))
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        method, packed, full, name_len, extra_len, comment_len = struct.unpack("<10xH8xIIHHH", directory[at : at + 34])
        (header,) = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + name_len].decode()
        extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method:
            raise ValueError(f"member {name} is compressed and cannot be read in place")
        members[name] = Member(_member_start(read, header), packed)
        at += 46 + name_len + extra_len + comment_len
    return members


def warc_record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record. A revisit names the record it repeats and has no payload."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": str(len(payload)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = payload if refers_to is None else b""
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(head.encode() + block + b"\r\n\r\n") + squeeze.flush()


def parse_record(packed: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of one compressed record."""
    raw = zlib.decompress(packed, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def write_package(out: BinaryIO, records: Iterator[tuple[int, bytes]]) -> int:
    """Write ``(page_id, compressed record)`` rows as one package; returns their number."""
    lines, at = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA, "w", force_zip64=True) as data:
            for page_id, record in records:
                data.write(record)
                lines.append(json.dumps({"page_id": page_id, "offset": at, "length": len(record)}))
                at += len(record)
        package.writestr(INDEX, "\n".join(lines))
    return len(lines)


def archive_pages(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_shared: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Write all pages to ZIP-packaged archives; returns ``(package, records)`` rows.

    Among pages with equal payloads of at least ``least_shared`` bytes, the one with the
    largest id keeps the payload and the others revisit it. All records carry the time of this
    call. A null page is empty; rows with
    a null id are left out. Packages go to ``folder``, by default a fresh one under the shared checkpoint
    directory. A task that runs again writes packages of other names; only those that the
    result names are complete and belong to it."""
    spark, date = pages.sparkSession, f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    folder = (folder or scratch_root(spark, "packages")).rstrip("/")
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    source = pages.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), payload.alias("payload"))
    large = F.octet_length("payload") >= least_shared
    source = source.withColumn("digest", F.when(large, F.sha1("payload")))
    digests = source.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    # The choice is made on digests and ids alone; one digest may hold a third of all pages.
    revisits = source.select("page_id", "digest").join(digests, "digest").where("page_id < kept").select("page_id", "digest", "kept").distinct()
    marked = source.join(revisits, ["page_id", "digest"], "left").drop("digest")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith(("/", "file:")) else f"/{folder}")
        store.create_dir(root, recursive=True)

        def records(first: tuple, left: int) -> Iterator[tuple[int, bytes]]:
            for row in chain([first], rows):
                digest = hashlib.sha1(row.payload).hexdigest()
                record = warc_record(row.page_id, row.url, row.payload, digest, None if pd.isna(row.kept) else int(row.kept), date)
                left -= len(record)
                yield row.page_id, record
                if left <= 0:
                    return

        rows = (row for frame in frames for row in frame.itertuples(index=False))
        while (first := next(rows, None)) is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{root}/{name}") as out:
                n = write_package(out, records(first, _PACKAGE_BYTES))
            yield pd.DataFrame({"package": [f"{folder}/{name}"], "records": [n]})

    return cut_lineage(marked.mapInPandas(run, "package string, records long"))


def read_archives(packages: DataFrame) -> DataFrame:
    """Read the records of ``packages`` (column ``package``) back.

    Returns ``(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload)``
    per record; a revisit has the length and digest of the payload it repeats, and no payload."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["package"]:
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as package:
                    read = lambda at, n, package=package: package.read_at(n, at)
                    members = stored_members(read, package.size())
                    index = [json.loads(line) for line in read(*members[INDEX]).decode().splitlines()] if members[INDEX].length else []
                    for lo in range(0, len(index), 200):
                        yield pd.DataFrame([_row(read(members[DATA].start + x["offset"], x["length"])) for x in index[lo : lo + 200]], columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]).astype({"refers_to": "Int64"})

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    # One task per package: their paths are so short that they would end in a single task.
    number = max(1, packages.count())
    return packages.select("package").repartitionByRange(number, "package").mapInPandas(run, columns)


def _row(packed: bytes) -> tuple:
    fields, block = parse_record(packed)
    page = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and hashlib.sha1(block).hexdigest() != digest:
        raise ValueError(f"page {page('WARC-Record-ID')}: the payload does not match its digest")
    return page("WARC-Record-ID"), fields["WARC-Target-URI"], int(fields["X-Payload-Length"]), digest, fields["WARC-Type"], page("WARC-Refers-To"), None if revisit else block
