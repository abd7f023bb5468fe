import base64
import gzip
import hashlib
import random
from pathlib import Path

from pyspark.sql import functions as F

from quire.llm.warc import page_archive_records, read_warc, record_number, with_revisits, write_warc
from quire.session import new_run_folder

SCHEMA = "record_id long, url string, payload binary"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip_of_awkward_payloads(spark):
    rng = random.Random(1)
    payloads = [None, b"", b"\r\n", b"\n", b"\r", b"a\r", b"\r\n\r\n0\r\n\r\nWARC/1.1\r\n", b"\xff\x00\xe9", "é€".encode() * 20]
    payloads += [bytes(rng.choice(b"\r\nab") for _ in range(rng.randrange(40))) for _ in range(200)] + [b"x" * 5_000_000]
    rows = [(i, "http://a.example/ \r\nb", p) for i, p in enumerate(payloads)]
    path = new_run_folder(spark, "warc-test")
    write_warc(spark.createDataFrame(rows, SCHEMA).withColumn("refers_to", F.lit(None).cast("long")), path, chunk_bytes=7 * 1000)
    chunks = {}
    for r in read_warc(spark, path).withColumn("record_id", record_number("record_id")).collect():
        chunks.setdefault(r.record_id, {})[r.chunk_no] = r
    for i, payload in enumerate(p or b"" for p in payloads):
        parts = [chunks[i][n] for n in range(len(chunks[i]))]
        assert b"".join(p.data for p in parts) == payload
        done = b""
        for p in parts:
            done += p.data
            assert (p.payload_bytes, p.payload_digest) == (len(done), digest(done))
        assert [p.is_last for p in parts] == [False] * (len(parts) - 1) + [True]


def test_content_length_covers_the_block(spark):
    path = new_run_folder(spark, "warc-test")
    rows = [(1, None, b"abc\r\ndef" * 100), (2, "u", b"x"), (3, "u", b"x")]
    write_warc(with_revisits(spark.createDataFrame(rows, SCHEMA)), path, chunk_bytes=100)
    records = 0
    for file in Path(path.removeprefix("file:")).glob("part-*"):
        rest = gzip.decompress(file.read_bytes())
        while rest:
            head, _, rest = rest.partition(b"\r\n\r\n")
            length = int(head.rpartition(b"Content-Length: ")[2])
            assert head.startswith(b"WARC/1.1\r\n") and rest[length : length + 4] == b"\r\n\r\n"
            rest, records = rest[length + 4 :], records + 1
    assert records == 3


def test_archives_of_other_tools(spark, tmp_path):
    # A made-up archive with one gzip member per record, as crawlers write them.
    def record(kind, number, block, content_type, *more):
        lines = [
            "WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:00000000-0000-0000-0000-{number:012d}>",
            f"Content-Type: {content_type}", *more, f"Content-Length: {len(block)}",
        ]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = "application/http; msgtype=response"
    large = b"\x00\r\n\n" * 50_000
    records = [
        ("warcinfo", b"software: none\r\n", "application/warc-fields", b"software: none\r\n"),
        ("request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", "application/http; msgtype=request", b""),
        ("response", b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\nplain\r\n\r\n", http, b"plain\r\n\r\n"),
        ("response", b"HTTP/1.1 200 OK\n\nbare line ends\n", http, b"bare line ends\n"),
        ("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;x=y\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n", http, b"abc0123456789"),
        ("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n<p>decoded\r\nbefore", http, b"<p>decoded\r\nbefore"),
        ("response", b"HTTP/1.1 304 Not Modified", http, b""),
        ("resource", large, "image/png", large),
        ("metadata", b"", "application/warc-fields", b""),
    ]
    members = [record(kind, i, block, content, "WARC-Target-URI: http://a.example/") for i, (kind, block, content, _) in enumerate(records)]
    members.append(record("revisit", 99, b"", http, "WARC-Refers-To: <urn:uuid:00000000-0000-0000-0000-000000000002>"))
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    found = {}
    for r in sorted(read_warc(spark, str(tmp_path)).collect(), key=lambda r: r.chunk_no):
        found.setdefault(int(r.record_id[-12:]), []).append(r)
    again = found.pop(99)[0]
    assert (again.record_type, again.refers_to[-2:], again.payload_bytes, again.payload_digest) == ("revisit", "02", None, None)
    assert len(found) == len(records) and len(found[7]) == 4
    for i, (kind, _, _, payload) in enumerate(records):
        assert b"".join(r.data for r in found[i]) == payload
        last = found[i][-1]
        assert (last.record_type, last.payload_bytes, last.payload_digest, last.is_last) == (kind, len(payload), digest(payload), True)
        assert last.url == "http://a.example/"


def test_revisits(spark):
    rows = [(1, "u", b"x"), (2, "u", b"x"), (2, "v", b"x"), (None, "u", b"x"), (3, "u", None), (4, "u", b""), (5, "u", b"y")]
    got = with_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.record_id or 0, r.refers_to or 0) for r in got) == [(0, 2), (1, 2), (2, 0), (2, 0), (3, 4), (4, 0), (5, 0)]
    longer = with_revisits(spark.createDataFrame(rows, SCHEMA), min_bytes=1).collect()
    assert {r.record_id: r.refers_to for r in longer}[3] is None
    assert with_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_all_pages(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    last = {}
    for p in pages:
        last[p.html or ""] = max(p.page_id, last.get(p.html or "", p.page_id))
    want = sorted(
        (p.page_id, len((p.html or "").encode()), digest((p.html or "").encode()))
        + (("response", -1) if last[p.html or ""] == p.page_id else ("revisit", last[p.html or ""]))
        for p in pages
    )
    got = page_archive_records(spark, odd).collect()
    assert sorted((*r[:4], -1 if r.refers_to is None else r.refers_to) for r in got) == want
