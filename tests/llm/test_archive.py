import base64
import hashlib
from datetime import datetime, timedelta, timezone

import pytest

from hosplink.llm import archive


def test_records_come_back_exactly(spark, scratch):
    html = ["<p>é</p>", "", None, "<p>é</p>", "x" * 100_000, "line\r\nWARC-Type: revisit\r\n", "<p>é</p>"]
    rows = [(10 - i, f"http://a/{i}" if i else None, h, "z") for i, h in enumerate(html)]
    rows.append((20, "http://b/\r\nWARC-Type: revisit", "only", "z"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    noon = datetime(2024, 2, 29, 12, tzinfo=timezone(timedelta(hours=9)))
    archive.write_archive(pages, f"{scratch}/a", date=noon)
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 5
    got = {r.id: r for r in archive.read_archive(spark, f"{scratch}/a").collect()}
    assert len(got) == len(rows)
    for key, url, h, _ in rows:
        r, data = got[key], (h or "").encode()
        first = min(k for k, _, x, _ in rows if (x or "") == (h or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = "response" if first == key else "revisit"
        assert (r.payload, r.payload_bytes, r.payload_digest, r.record_type) == (data, len(data), digest, kind)
        assert r.refers_to == (None if first == key else first)
        lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{key}>", "WARC-Date: 2024-02-29T03:00:00Z"]
        lines += [f"WARC-Target-URI: {' '.join(url.split())}"] if url else []
        if first != key:
            lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
        own = data if first == key else b""
        lines += [f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(own)}", "", ""]
        assert r.record == "\r\n".join(lines).encode() + own + b"\r\n\r\n"


def test_damaged_payloads_are_noticed_and_empty_tables_archived(spark, scratch):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    archive.write_archive(empty, f"{scratch}/e")
    assert archive.read_archive(spark, f"{scratch}/e").count() == 0
    bad = spark.createDataFrame([("0" * 64, b"changed")], "digest string, payload binary")
    bad.write.parquet(f"{scratch}/b/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_payloads(spark, f"{scratch}/b").collect()
