"""Web archives: records with equal payloads kept once, the others written as revisits.

Only headers (id, digest, length) are shuffled to find equal payloads. Archives are written
by Spark's own text writer, one gzip stream of WARC 1.1 records per file, so any storage
Spark can write to will do; they are read back record by record by their Content-Length.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.sources.tables import cut_lineage

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 4_000
HEADERS = "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, payload_digest string"
_LINE_END = "\r\n"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archives write it: forty bits at a time, eight characters each."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(record_id, payload_digest, refers_to) of every record that repeats an earlier payload.

    Of records with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest id is the response; the others revisit it. Rows that repeat that id stay
    responses too, and so do records without an id.
    """
    known = headers.where(F.col("record_id").isNotNull() & (F.col("payload_bytes") >= min_bytes))
    first = known.groupBy("payload_digest").agg(F.min("record_id").alias("refers_to"), F.count("*").alias("_n")).where(
        F.col("_n") > 1).drop("_n")
    return known.join(first, "payload_digest").where(F.col("record_id") != F.col("refers_to")).select(
        "record_id", "payload_digest", "refers_to").distinct()


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line breaks inside the value are escaped."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(name + ": "), safe, F.lit(_LINE_END)), F.lit(""))


def _urn(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record_id.cast("string"), F.lit(">"))


def write_archives(records: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write records (record_id, target_uri, payload binary) to ``path`` with equal payloads kept once.

    Every record gets fresh headers. A revisit has no payload, but keeps the HTTP header
    with the payload's length and names the response it repeats. A null payload is empty.
    """
    full = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    known = records.select("record_id", "target_uri", full.alias("payload")).withColumn(
        "payload_bytes", F.octet_length("payload")).withColumn("payload_digest", payload_digest(F.col("payload")))
    revisits = cut_lineage(
        resolve_revisits(known.select("record_id", "payload_digest", "payload_bytes"), min_bytes), "revisits")
    resolved = known.join(revisits, ["record_id", "payload_digest"], "left")
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE_END}"), _header("Content-Length", F.col("payload_bytes")),
                    F.lit(_LINE_END))
    head = F.concat(
        F.lit(f"WARC/1.1{_LINE_END}"),
        _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _urn(F.col("record_id"))),
        _header("WARC-Date", F.date_format(
            F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("target_uri")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _header("WARC-Profile", F.when(again, PROFILE)),
        _header("WARC-Refers-To", F.when(again, _urn(F.col("refers_to")))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(http) + F.when(again, 0).otherwise(F.col("payload_bytes"))),
        F.lit(_LINE_END), http)
    body = F.when(again, F.lit("")).otherwise(F.col("payload").cast("string"))
    resolved.select(F.concat(head, body).alias("value")).write.option("lineSep", 2 * _LINE_END).option(
        "compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def records_of(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, block) of each record of an unpacked archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _id_of(urn: str | None) -> str | None:
    return urn.removeprefix("<urn:record:").removesuffix(">") if urn else None


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """The records of all archives under ``path``: ids, type, target, length and digest, and the payload if asked.

    Length and digest of a response are computed from its payload and must agree with its
    headers; those of a revisit are the ones its headers keep.
    """
    schema = HEADERS + (", payload binary" if with_payload else "")

    def parse(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in schema.split(", ")]
        for content in (c for f in files for c in f["content"]):
            rows = []
            size = 0
            for headers, block in records_of(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))):
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
                length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                if headers["warc-type"] == "response":
                    own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    if (own, len(payload)) != (digest, length):
                        raise ValueError(f"damaged record {headers.get('warc-record-id')}")
                rows.append((_id_of(headers.get("warc-record-id")), headers["warc-type"],
                             _id_of(headers.get("warc-refers-to")),
                             headers.get("warc-target-uri"), length, digest, payload)[: len(names)])
                size += len(payload) if with_payload else 0
                if len(rows) >= 10_000 or size >= 2**24:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, schema)
