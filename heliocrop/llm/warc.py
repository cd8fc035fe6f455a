"""Web pages as WARC archives: written in segments, and put together again.

Pages are written as gzipped WARC 1.1 files with HTTP responses in chunked
transfer framing.  A record longer than ``SEGMENT_BYTES`` continues in further
records, which may lie in other files.  A payload that an earlier page already
has becomes a revisit record, which refers to that page and has no payload.

Reading groups continuation records by the record they continue, orders them by
segment number, checks the total length, and decodes the chunked framing.  A
record holds at most ``SEGMENT_BYTES`` and a file ``RECORDS_PER_FILE`` of them,
so a task never holds more than that at once, besides one page.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
RECORDS_PER_FILE = 4_000
#: Shorter payloads are stored again: a revisit record would not be smaller.
LEAST_REVISITED = 100

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_BAD_IN_URI = re.compile(r"[\x00-\x20<>\x7f]")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP chunks, ended by an empty one."""
    parts = (payload[at : at + size] for at in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; ``ValueError`` if its framing is broken."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        at = line + 2 + size
        if not size:
            return b"".join(out)
        if body[at : at + 2] != b"\r\n":
            raise ValueError("chunk without its line end")
        out.append(body[line + 2 : at])
        at += 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """One record without its last line feed, which the text writer adds."""
    head = "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": len(block)}.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r"


def _page_records(page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> Iterator[bytes]:
    name = f"<urn:page:{quote(page, safe='')}>"
    common = {"WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}"}
    target = url and _BAD_IN_URI.sub(lambda m: quote(m[0]), url)
    first = {"WARC-Record-ID": name, "WARC-Target-URI": target, "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        origin = f"<urn:page:{quote(refers_to, safe='')}>"
        yield _record({"WARC-Type": "revisit", **first, **common, "WARC-Profile": profile, "WARC-Refers-To": origin}, _HTTP + b"\r\n")
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield _record({"WARC-Type": "response", **first, **common}, block)
        return
    for number, at in enumerate(range(0, len(block), SEGMENT_BYTES), 1):
        part = block[at : at + SEGMENT_BYTES]
        if number == 1:
            fields = {"WARC-Type": "response", **first}
        else:
            total = len(block) if at + SEGMENT_BYTES >= len(block) else None
            own = {"WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Segment-Origin-ID": name}
            fields = {"WARC-Type": "continuation", **own, "WARC-Segment-Total-Length": total}
        yield _record({**fields, **common, "WARC-Segment-Number": number}, part)


def write_archive(pages: DataFrame, path: str, page: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes one response or revisit record per row below ``path``.

    The payload is the page's text in UTF-8, null as empty.  Of equal payloads of
    at least ``LEAST_REVISITED`` bytes, the least page id has the response.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(page).alias("page"), F.col(url).cast("string").alias("url"), payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    large = F.octet_length("payload") >= LEAST_REVISITED
    first = rows.filter(large).groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n"))
    rows = rows.join(first.filter("n > 1").drop("n"), "digest", "left")
    refers_to = F.when(F.col("first") != F.col("page"), F.col("first").cast("string"))
    rows = rows.select(
        F.coalesce(F.col("page").cast("string"), F.lit("")), "url", F.col("payload").cast("binary"), "digest", refers_to
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                fields = zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True)
                records = [record for row in fields for record in _page_records(*row, date)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # The text writer puts bytes down as they are, and a line feed after each record.
    records = rows.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    records.write.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and block of each record of a WARC file, gzipped as a whole, per record, or not at all."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    data, at = b"".join([*parts, data]), 0
    while at < len(data):
        split = data.index(b"\r\n\r\n", at)
        lines = data[at:split].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        end = split + 4 + int(fields["Content-Length"])
        yield fields, data[split + 4 : end]
        at = end + 4


def _page_of(record_id: str | None) -> str | None:
    return record_id and unquote(record_id.removeprefix("<urn:page:").removesuffix(">"))


_RECORDS = "page string, type string, digest string, refers_to string, number int, total long, block binary"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page, with the whole payload.

    Returns ``page_id`` (string), ``record_type``, ``payload`` (null for revisits),
    ``payload_digest`` and ``refers_to``.  A record with missing segments, a wrong
    total length or a payload that does not match its digest raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.string(),) * 4 + (pa.int32(), pa.int64(), pa.binary())
        names = [field.split()[0] for field in _RECORDS.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_records(content.as_py()):
                    name = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
                    number, total = (fields.get(f"WARC-Segment-{x}") for x in ("Number", "Total-Length"))
                    rows.append((
                        _page_of(name), fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                        _page_of(fields.get("WARC-Refers-To")), number and int(number), total and int(total), block,
                    ))
                columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(read, _RECORDS)
    whole = records.filter("number is null").select("page", "type", "digest", "refers_to", "block")
    return whole.union(_reassembled(records.filter("number is not null"))).select(
        F.col("page").alias("page_id"),
        F.col("type").alias("record_type"),
        F.when(F.col("type") != "revisit", _payload("block", "digest")).alias("payload"),
        F.col("digest").alias("payload_digest"),
        "refers_to",
    )


def _reassembled(segments: DataFrame) -> DataFrame:
    """Joins the segments of each record; a page archived several times comes out as often."""
    part = F.struct("number", "block")
    groups = segments.groupBy("page", "digest").agg(
        F.array_sort(F.collect_set(part)).alias("parts"),
        F.max("total").alias("total"),
        F.count_if(F.col("number") == 1).alias("copies"),
    )
    block = F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p["block"]))
    complete = (F.octet_length("block") == F.col("total")) & (F.element_at("parts", -1)["number"] == F.size("parts"))
    groups = groups.withColumn("block", block)
    checked = F.when(complete, F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("incomplete segments of page "), "page")).cast("binary")
    )
    return groups.select(
        "page", F.lit("response").alias("type"), "digest", F.lit(None).cast("string").alias("refers_to"),
        checked.alias("block"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")


@F.pandas_udf(T.BinaryType())
def _payload(blocks: pd.Series, digests: pd.Series) -> pd.Series:
    """The payload in an HTTP response, checked against its digest."""
    out = []
    for block, digest in zip(blocks, digests, strict=True):
        head, _, body = bytes(block).partition(b"\r\n\r\n")
        payload = unchunked(body) if b"\r\nTransfer-Encoding: chunked" in head else body
        out.append(payload)
        if body and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"payload does not match digest {digest}")
    return pd.Series(out, dtype=object)
