"""Legacy archives made up for the test, converted and read back."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from racemart.llm.archives import convert, read_arc, read_warc, revisited

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length",
          2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def archive(folder, name, version, records, packed=True):
    """An ARC file of (address, date, type, body) records, each compressed on its own as crawlers do."""
    more = " 200 abc - 0 x.arc" if version == 2 else ""
    block = f"{version} 0 Crawler\n{FIELDS[version]}\n".encode()
    parts = [f"filedesc://x.arc 0.0.0.0 20080101000000 text/plain{more} {len(block)}\n".encode() + block + b"\n"]
    parts += [f"{url} 192.0.2.1 {date} {kind}{more} {len(body)}\n".encode() + body + b"\n" for url, date, kind, body in records]
    folder.mkdir(exist_ok=True)
    (folder / (name + ".arc" + ".gz" * packed)).write_bytes(b"".join(map(gzip.compress, parts)) if packed else b"".join(parts))


def test_both_versions_convert_and_read_back(spark, tmp_path):
    large = b"<p>same</p>\r\n\r\n" * 100
    bodies = {
        "http://a/1": HTTP + large, "http://a/2": HTTP + large, "http://a/3": HTTP + large, "http://a/with space": HTTP,
        "http://b/1": HTTP + b"small", "http://b/2": HTTP + b"small", "http://b/bytes": HTTP + bytes(range(256)) * 9 + b"\r\n\r\r\n\r\n",
        "http://b/fake": HTTP + b"\nhttp://c/ 192.0.2.1 20080101000000 text/html 5\nWARC/1.1\r\n\r\n", "dns:a": b"192.0.2.1",
    }
    rows = [(url, f"2008010{i + 1}000000", "text/dns" if url == "dns:a" else "text/html", body) for i, (url, body) in enumerate(bodies.items())]
    archive(tmp_path / "arc", "one", 1, rows[:4])
    archive(tmp_path / "arc", "two", 2, rows[4:])
    convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    read = {r["uri"]: r for r in revisited(read_warc(spark, str(tmp_path / "warc")), F.col("uri")).collect()}
    payloads = {url: body.removeprefix(HTTP) for url, body in bodies.items()}
    assert read.keys() == bodies.keys()
    for url, row in read.items():
        assert row["payload_bytes"] == len(payloads[url]) and row["payload_digest"] == hashlib.sha1(payloads[url]).hexdigest()
        assert row["payload"] == (b"" if url in ("http://a/1", "http://a/2") else payloads[url])
    assert {u: (r["type"], r["original"]) for u, r in read.items() if r["type"] != "response"} == {
        "http://a/1": ("revisit", "http://a/3"), "http://a/2": ("revisit", "http://a/3"), "dns:a": ("resource", None)}
    assert read["http://a/2"]["date"] == "2008-01-02T00:00:00Z" and len({r["record_id"] for r in read.values()}) == 9


def test_cut_plain_empty_and_broken_archives(spark, tmp_path):
    archive(tmp_path / "cut", "x", 1, [("http://a/", "bad date", "text/html", HTTP + b"whole")], packed=False)
    file = tmp_path / "cut" / "x.arc"
    file.write_bytes(file.read_bytes()[:-3])
    assert [(r["payload"], r["uri"]) for r in read_arc(spark, str(tmp_path / "cut")).collect()] == [(b"who", "http://a/ 192.0.2.1")]
    archive(tmp_path / "none", "x", 2, [])
    convert(spark, str(tmp_path / "none"), str(tmp_path / "none-warc"))
    assert read_warc(spark, str(tmp_path / "none-warc")).collect() == []
    (tmp_path / "none" / "y.arc").write_text("no header here\nnor here\n")
    with pytest.raises(Exception, match="no record header"):
        read_arc(spark, str(tmp_path / "none")).collect()
