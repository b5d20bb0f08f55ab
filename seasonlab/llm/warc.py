"""Web archives (WARC 1.0): writing captures, reading records, joining them to captures again.

A capture is one exchange with a web server. The archive holds it as separate
records for the request, the response and what the crawler noted, which name
each other by WARC-Concurrent-To. A page whose body was stored before becomes a
revisit: a record without the body that refers to the response that has it.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from io import BufferedReader, BytesIO, RawIOBase
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonlab.session import cut_lineage

_END = "\r\n"
_PRIMARY = ("response", "revisit", "resource")
_COMPANIONS = ("request", "metadata")
_RECORD = ("type string, record_id string, uri string, date string, concurrent_to array<string>, refers_to string, "
           "payload_bytes long, payload_digest string, fields map<string, string>")


@F.pandas_udf(T.StringType())
def _base32(digest: pd.Series) -> pd.Series:
    return pd.Series([b32encode(x).decode() for x in digest], dtype=object)


def _record_id(capture: Column, kind: str) -> Column:
    """A record's name, the same in every run."""
    h = F.md5(F.concat(F.lit(kind + ":"), F.coalesce(capture.cast("string"), F.lit(""))))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """A record as text, without the two line ends after it; null headers are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value))
             for name, value in headers.items()]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(_END, F.lit("WARC/1.0"), *lines, size), F.lit(_END * 2), block)


def write_captures(captures: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Writes captures to compressed archives in a new folder.

    ``captures`` has columns capture_id (unique), uri, date (a timestamp), payload
    (text; null counts as empty), request (the request as sent) and metadata
    (lines ``name: value``); others are not read. Each capture gives a response
    record, and a request and a metadata record where those columns aren't null.

    Of captures with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest capture_id is the response, and the others refer to
    it. A row that repeats another's id and payload is written once. Line breaks
    in a uri are written as %0D and %0A.

    Payloads are moved once, by their capture's id, so that a body that many
    pages share does not gather in one file.
    """
    rows = captures.select("capture_id", "uri", "date", F.coalesce("payload", F.lit("")).alias("payload"), "request",
                           "metadata")
    digests = rows.select("capture_id", F.unhex(F.sha1("payload")).alias("digest"),
                          F.octet_length("payload").alias("size")).distinct()
    owners = digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "size").agg(
        F.max("capture_id").alias("owner"))
    key = lambda digest: F.concat(F.coalesce(F.col("capture_id").cast("string"), F.lit("")), F.lit(":"), digest)
    roles = digests.join(owners, ["digest", "size"], "left").select(
        key(F.lower(F.hex("digest"))).alias("key"), _base32("digest").alias("sha1"),
        F.when(~F.col("capture_id").eqNullSafe(F.col("owner")), F.col("owner")).alias("owner"))
    # One key for both steps, so that payloads move once.
    found = rows.withColumn("key", key(F.sha1("payload"))).join(roles, "key").dropDuplicates(["key"])

    uri = F.replace(F.replace("uri", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    response = _record_id(F.col("capture_id"), "response")
    general = {"WARC-Date": F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC-Target-URI": uri}
    again = F.col("owner").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(_END * 2))
    body = _record({
        "WARC-Type": F.when(again, "revisit").otherwise("response"), "WARC-Record-ID": response, **general,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("sha1")),
        "WARC-Refers-To": F.when(again, _record_id(F.col("owner"), "response")),
        "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        "Content-Type": "application/http; msgtype=response"}, F.when(again, http).otherwise(F.concat(http, "payload")))

    def companion(kind: str, content_type: str) -> Column:
        return F.when(F.col(kind).isNotNull(), _record({
            "WARC-Type": kind, "WARC-Record-ID": _record_id(F.col("capture_id"), kind), **general,
            "WARC-Concurrent-To": response, "Content-Type": content_type}, F.col(kind)))

    records = F.concat_ws(_END * 2, companion("request", "application/http; msgtype=request"), body,
                          companion("metadata", "application/warc-fields"))
    found.select(records.alias("value")).write.option("lineSep", _END * 2).option("compression", "gzip").text(folder)


class _Parts(RawIOBase):
    """An archive of which one part is in memory at a time."""

    def __init__(self, parts: Iterator[bytes]):
        self.parts, self.held = parts, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if not self.held:
            self.held = memoryview(next(self.parts, b""))
        size = min(len(buffer), len(self.held))
        buffer[:size], self.held = self.held[:size], self.held[size:]
        return size


def _headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Header lines up to the empty line; names in lower case."""
    found = []
    while (line := stream.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found.append((name.strip().lower(), value.strip()))
    return found


def _records(stream: BinaryIO, with_payload: bool) -> Iterator[tuple]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            if version.strip():
                raise ValueError(f"a record should begin here: {version[:40]!r}")
            continue
        headers = _headers(stream)
        first = dict(reversed(headers))
        if not first.get("content-length", "").isdigit():
            raise ValueError(f"record {first.get('warc-record-id')} doesn't state its length")
        block = stream.read(int(first["content-length"]))
        if len(block) < int(first["content-length"]):
            raise ValueError(f"the archive ends within record {first.get('warc-record-id')}")
        payload, fields = block, {}
        if first.get("content-type", "").startswith("application/http"):
            inner = BytesIO(block)
            inner.readline()
            fields = dict(_headers(inner))
            payload = block[inner.tell():]
        elif first.get("content-type", "").startswith("application/warc-fields"):
            fields = dict(_headers(BytesIO(block)))
        size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
        if first.get("warc-type") == "revisit":
            size = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else None
            digest = first.get("warc-payload-digest", "").rpartition(":")[2] or None
        yield (first.get("warc-type"), first.get("warc-record-id"), first.get("warc-target-uri"), first.get("warc-date"),
               [v for k, v in headers if k == "warc-concurrent-to"], first.get("warc-refers-to"), size, digest,
               list(fields.items()), *([payload] if with_payload else []))


def read_records(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record of all archives in a folder, compressed (``*.gz``) or not.

    Returns type, record_id, uri, date, concurrent_to, refers_to, payload_bytes,
    payload_digest (base-32 SHA-1), fields (HTTP headers or metadata, names in
    lower case) and, if asked for, the payload. Size and digest of a revisit are
    those of the payload it refers to. A compressed archive passes through one task
    in parts, so that only single records have to fit into memory; others are read
    as a whole. An archive that breaks off fails the query.
    """
    schema = _RECORD + (", payload binary" if with_payload else "")
    kinds = [pa.string()] * 4 + [pa.list_(pa.string()), pa.string(), pa.int64(), pa.string(),
                                pa.map_(pa.string(), pa.string())] + [pa.binary()] * with_payload
    names = [part.split()[0] for part in _RECORD.replace("map<string, string>", "map").split(", ")]
    names += ["payload"] * with_payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for _, parts in groupby(_file_parts(batches), itemgetter(0)):
            archive = BufferedReader(_Parts(part for _, part in parts), 1 << 20)
            held = []
            for record in _records(archive, with_payload):
                held.append(record)
                if len(held) == 500:
                    yield batch_of(held)
                    held = []
            if held:
                yield batch_of(held)

    file = F.xxhash64("_metadata.file_path").alias("file")
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.gz").text(folder)
    whole = spark.read.format("binaryFile").option("pathGlobFilter", "*[!z]").load(folder)
    return lines.select(file, F.col("value").cast("binary").alias("content")).mapInArrow(run, schema).union(
        whole.select(file, "content").mapInArrow(run, schema))


def _file_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """The lines of each batch and file as one piece, with a line end after each."""
    for batch in batches:
        files = batch["file"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(files)) + 1).tolist(), len(files)]
        for start, end in pairwise(cuts):
            if end > start:
                yield files[start], b"\n".join(batch["content"][start:end].to_pylist()) + b"\n"


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: response (or revisit or resource), requests and metadata.

    Records belong together if one names the other as concurrent, or if both
    lead to the same response over one record between them. Of several requests
    the one with the smallest id is ``request`` and the rest, by id, are in the
    array ``other_requests``; metadata is an array. A request or metadata record
    that leads to no response is a capture without one. Records of other types,
    such as ``warcinfo``, belong to no capture.
    """
    records = cut_lineage(records)
    primary = records.where(F.col("type").isin(*_PRIMARY))
    others = records.where(F.col("type").isin(*_COMPANIONS))
    named = others.select(F.col("record_id").alias("other"), F.explode("concurrent_to").alias("to"))
    heads = primary.select(F.col("record_id").alias("capture"))
    direct = named.join(heads, F.col("to") == F.col("capture")).select("other", "capture").union(
        primary.select(F.explode("concurrent_to").alias("other"), F.col("record_id").alias("capture")))
    over = named.join(direct.withColumnRenamed("other", "between"), F.col("to") == F.col("between")).select(
        "other", "capture")
    links = direct.union(over).distinct()
    row = F.struct(*[F.col(c) for c in ("record_id", *[c for c in records.columns if c != "record_id"])])
    companions = others.select("record_id", "type", row.alias("record")).join(
        links, F.col("record_id") == F.col("other"), "left").select(
        F.coalesce("capture", "record_id").alias("capture"), "type", "record")
    by_id = lambda a, b: F.when(a["record_id"] < b["record_id"], -1).when(a["record_id"] > b["record_id"], 1).otherwise(0)
    grouped = companions.groupBy("capture").agg(
        F.array_sort(F.collect_list(F.when(F.col("type") == "request", F.col("record"))), by_id).alias("requests"),
        F.collect_list(F.when(F.col("type") == "metadata", F.col("record"))).alias("metadata"))
    return primary.select(F.col("record_id").alias("id"), row.alias("response")).join(
        grouped, F.col("id") == F.col("capture"), "full").select(
        F.coalesce("id", "capture").alias("capture_id"), "response", F.get("requests", F.lit(0)).alias("request"),
        F.coalesce(F.filter("requests", lambda _, i: i > 0), F.array()).alias("other_requests"),
        F.coalesce("metadata", F.array()).alias("metadata"))
