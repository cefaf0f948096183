"""Conversion of legacy ARC web archives to WARC, and reading of WARC archives.

An ARC archive opens with a version block, which says what the fields of its record headers mean: five in
version 1, ten in version 2. A record is one header line and as many bytes as the line declares. Conversion
writes each as a WARC record with an identifier, timestamp, type and digests made from it. Of records with equal
payloads, all but one become ``revisit`` records, which name the one that holds the payload.

Archives are read as a stream of chunks in file order and cut by the declared lengths, so no task holds a whole
archive. They must reach one task whole: gzip archives do, plain ones only if smaller than a split.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from base64 import b32decode, b32encode
from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racemart.sources.saved import saved

END = "\r\n\r\n"
#: Fields of a record's header line, by the version that its archive declares.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "file", "length"),
}
ARC_RECORD = "record_id string, type string, uri string, ip string, date string, content_type string, http binary, payload binary, payload_bytes long, digest string"
WARC_RECORD = "record_id string, type string, uri string, date string, refers_to string, http string, payload binary, payload_bytes long, payload_digest string"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Revisits of one payload are dealt to so many tasks.
SALTS = 32
#: Takes the bytes read so far, where to begin and whether the archive ends there; gives a record and its end, or None.
Cut = Callable[[bytes, int, bool], tuple[dict, int] | None]


def _records(spark: SparkSession, path: str, separator: str, start: Callable[[str], Cut], schema: str) -> DataFrame:
    """The records that ``start(name of an archive)`` cuts from each archive under ``path``."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def chunks() -> Iterator[tuple[str, bytes]]:
            for frame in frames:
                if (frame["block"] < frame["size"]).any():
                    raise ValueError(f"{frame['path'].iloc[0]} is too large to be read as a plain file; compress it with gzip")
                for name, part in frame.groupby("path", sort=False):
                    yield name, end.join(part["value"])

        end = separator.encode()
        for name, parts in groupby(chunks(), key=lambda chunk: chunk[0]):
            cut, rest = start(name.rsplit("/", 1)[-1]), None
            for _, part in parts:
                rest, at, found = part if rest is None else rest + end + part, 0, []
                while (record := cut(rest, at, False)) is not None:
                    found.append(record[0])
                    at = record[1]
                rest = rest[at:]
                yield pd.DataFrame([row for row in found if row], columns=names)
            last = cut(rest, 0, True)
            yield pd.DataFrame([last[0]] if last and last[0] else [], columns=names)

    text = spark.read.option("lineSep", separator).text(path)
    chunked = text.select(F.col("value").cast("binary").alias("value"), *[
        F.col(f"_metadata.{field}").alias(name) for field, name in (("file_path", "path"), ("file_block_length", "block"), ("file_size", "size"))])
    return chunked.mapInPandas(run, schema)


def _arc_records(payloads: bool) -> Callable[[str], Cut]:
    def start(name: str) -> Cut:
        fields, number = ARC_FIELDS["1"], 0

        def cut(data: bytes, at: int, ends: bool) -> tuple[dict, int] | None:
            nonlocal fields, number
            while data[at : at + 1] in (b"\n", b"\r"):  # the line break that closes the record before
                at += 1
            line = data.find(b"\n", at)
            if line < 0:
                return None
            header = data[at:line].decode("utf-8", "replace").rstrip("\r")
            opens = header.startswith("filedesc:")
            values = header.rsplit(" ", len(ARC_FIELDS["1"] if opens else fields) - 1)  # an address may hold spaces
            if not values[-1].isdigit() or not opens and len(values) < len(fields):
                raise ValueError(f"{name}: no record header in {header[:200]!r}")
            stop = line + 1 + int(values[-1])
            if stop > len(data) and not ends:
                return None
            body, number = data[line + 1 : stop], number + 1
            if opens:
                version = body[:1].decode("ascii", "replace")
                if version not in ARC_FIELDS:
                    raise ValueError(f"{name}: unknown archive version {body[:20]!r}")
                fields = ARC_FIELDS[version]
                return {}, stop
            named = dict(zip(fields, values, strict=True))
            split = body.find(END.encode()) + len(END) if body.startswith(b"HTTP/") and END.encode() in body else 0
            payload = body[split:]
            return {
                "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number} {header}').urn}>", "type": "response" if split else "resource",
                "uri": named["url"], "ip": named["ip"], "date": named["date"], "content_type": named["content_type"], "http": body[:split],
                "payload": payload if payloads else b"", "payload_bytes": len(payload), "digest": "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode(),
            }, stop

        return cut

    return start


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per ARC record under ``path``, with its WARC identifier and type; payloads are empty unless asked for.

    The type is ``response`` where the record holds an HTTP response, whose headers are in ``http``, else
    ``resource``. A record cut short by the end of its archive has the bytes that are there. A line that is no
    record header raises an error.
    """
    return _records(spark, path, "\n", _arc_records(payloads), ARC_RECORD)


def _iso(date: Column) -> Column:
    """A 14-digit date as WARC writes it; a date that can't be read becomes the epoch, since the field is required."""
    read = F.coalesce(F.try_to_timestamp(date, F.lit("yyyyMMddHHmmss")), F.timestamp_seconds(F.lit(0)))
    return F.date_format(read, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def _with_originals(records: DataFrame, narrow: DataFrame, preferred: Column, least_bytes: int) -> DataFrame:
    """Adds ``original``, the record that keeps the payload of several, to all others with that payload."""
    source = F.struct("record_id", "uri", "date")
    shared = narrow.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(
        F.max_by(source, F.struct(preferred, "record_id")).alias("original"), F.count("*").alias("n")).where("n > 1")
    dealt = shared.select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = records.withColumn("salt", F.pmod(F.xxhash64("record_id"), F.lit(SALTS)).cast("int"))
    return salted.join(dealt, ["digest", "salt"], "left").drop("salt").withColumn(
        "original", F.when(F.col("original.record_id") != F.col("record_id"), F.col("original")))


def convert(spark: SparkSession, arc_path: str, warc_path: str, preferred: Column | None = None, least_bytes: int = 1000) -> None:
    """Write all ARC records under ``arc_path`` as WARC archives into the new folder ``warc_path``.

    Of records with equal payloads of at least ``least_bytes``, the one with the greatest ``preferred`` (an
    expression over the columns of ``read_arc``; the date by default) keeps the payload and the others become
    revisits of it. Smaller payloads are all kept. Ties go to the greater record identifier.
    """
    preferred = F.col("date") if preferred is None else preferred
    records = _with_originals(read_arc(spark, arc_path), read_arc(spark, arc_path, payloads=False), preferred, least_bytes)
    again = F.col("original").isNotNull()
    block = F.when(again, F.col("http")).otherwise(F.concat("http", "payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    kind = F.when(again, "revisit").otherwise(F.col("type"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Target-URI", F.col("uri")), line("WARC-Date", _iso(F.col("date"))), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.col("digest")),
        F.when(again, F.concat(
            line("WARC-Profile", F.lit(REVISIT)), line("WARC-Refers-To", F.col("original.record_id")),
            line("WARC-Refers-To-Target-URI", F.col("original.uri")), line("WARC-Refers-To-Date", _iso(F.col("original.date"))),
            line("Original-Payload-Length", F.col("payload_bytes").cast("string")))).otherwise(""),
        line("Content-Type", F.when(F.col("type") == "response", "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # Text files with this line separator are archives: each record ends with it.
    records.select(F.concat(header.cast("binary"), block).cast("string")).write.option("lineSep", END).text(warc_path, compression="gzip")


FIELD = re.compile(rb"([^\r\n:]+):[ \t]*([^\r\n]*)\r\n")


def _warc_records(payloads: bool) -> Callable[[str], Cut]:
    def start(name: str) -> Cut:
        def cut(data: bytes, at: int, ends: bool) -> tuple[dict, int] | None:
            while data[at : at + 1] in (b"\n", b"\r"):
                at += 1
            line = data.find(END.encode(), at)
            if line < 0:
                return None
            if not data.startswith(b"WARC/", at):
                raise ValueError(f"{name}: no record header in {data[at : at + 200]!r}")
            fields = {k.decode().lower(): v.decode("utf-8", "replace") for k, v in FIELD.findall(data, at, line + 2)}
            begin = line + len(END)
            stop = begin + int(fields["content-length"])
            if stop > len(data) and not ends:
                return None
            block = data[begin:stop]
            split = block.find(END.encode()) + len(END) if block.startswith(b"HTTP/") else 0
            payload, again = block[split:], fields["warc-type"] == "revisit"
            digest = b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex() if "warc-payload-digest" in fields else None
            if not again and digest not in (None, hashlib.sha1(payload).hexdigest()):
                raise ValueError(f"{name}: the payload of {fields['warc-record-id']} does not match its digest")
            return {
                "record_id": fields["warc-record-id"], "type": fields["warc-type"], "uri": fields.get("warc-target-uri"), "date": fields["warc-date"],
                "refers_to": fields.get("warc-refers-to"), "http": block[:split].decode("latin-1"), "payload": payload if payloads else b"",
                "payload_bytes": int(fields.get("original-payload-length", 0)) if again else len(payload), "payload_digest": digest,
            }, stop

        return cut

    return start


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per WARC record under ``path``; ``refers_to`` names the record that holds a revisit's payload.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hexadecimal digits) describe the full payload, of revisits
    too. A payload that does not match its digest raises an error, as does a malformed header.
    """
    return _records(spark, path, END, _warc_records(payloads), WARC_RECORD)


def revisited(records: DataFrame, key: Column) -> DataFrame:
    """The rows of ``read_warc`` with ``original``, the ``key`` of the record that a revisit refers to, else null."""
    records = saved(records)
    wanted = records.where("refers_to is not null").select(F.col("refers_to").alias("record_id")).distinct()
    dealt = records.select("record_id", key.alias("original")).join(wanted, "record_id").select(
        F.col("record_id").alias("refers_to"), "original", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = records.withColumn("salt", F.pmod(F.xxhash64("record_id"), F.lit(SALTS)).cast("int"))
    return salted.join(dealt, ["refers_to", "salt"], "left").drop("salt")
