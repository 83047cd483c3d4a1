import base64
import gzip
import hashlib

from retailstar.llm import warc


def sha(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_pages_survive_the_archives(spark, tmp_path):
    html = {
        5: "<p>same</p>", 2: "<p>same</p>", 9: "<p>same</p>", 3: None, 4: "", 6: "WARC/1.1\r\nWARC-Type: request\r\n\r\n",
        7: "é\r\n\r\n\r\n\r\n", 8: "x" * 500_000, 10: "\n",
    }
    urls = {i: f"http://example.org/{i}" for i in html} | {4: None, 7: "http://a b\r\nX: y"}
    pages = spark.createDataFrame([(i, urls[i], html[i], "n") for i in html], "page_id long, url string, html string, digest string")
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    rows = {int(bytes(r.metadata).decode().split()[1]): r for r in warc.captures(warc.read_records(spark, path)).collect()}
    assert rows.keys() == html.keys()
    first = {}
    for i in sorted(html):
        payload, r = (html[i] or "").encode(), rows[i].response
        assert (r.payload_bytes, r.payload_digest) == (len(payload), sha(payload))
        assert bytes(rows[i].request) == b""
        if payload in first:
            assert r.type == "revisit" and r.refers_to == rows[first[payload]].record_id
        else:
            assert r.type == "response" and bytes(r.body) == payload
            first[payload] = i
    warc.write_archives(pages, path + "-long", least_revisit_bytes=100)
    assert warc.read_records(spark, path + "-long").where("type = 'revisit'").count() == 0
    warc.write_archives(pages.limit(0), path + "-none")
    assert warc.captures(warc.read_records(spark, path + "-none")).count() == 0


def test_repeated_pages_and_pages_without_id(spark, tmp_path):
    rows = [(1, "http://a", "x"), (1, "http://a", "x"), (2, "http://b", "x"), (None, "http://c", "x"), (None, None, "y")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = [(r.response.type, r.response.payload_bytes) for r in warc.captures(warc.read_records(spark, path)).collect()]
    assert sorted(found) == [("response", 1)] * 3 + [("revisit", 1)] * 2


def test_records_of_other_writers(spark, tmp_path):
    # Made up for the test: one gzip member per record, metadata before its response, one without a response.
    def record(kind, name, block, **headers):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"Content-Length: {len(block)}"]
        lines += [f"{k.replace('_', '-')}: {v}" for k, v in headers.items()]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    (tmp_path / "a.warc.gz").write_bytes(
        record("warcinfo", "i", b"software: x") + record("metadata", "m1", b"later", WARC_Concurrent_To="<r>")
        + record("metadata", "m0", b"sooner", WARC_Concurrent_To="<r>") + record("metadata", "m2", b"lost", WARC_Concurrent_To="<q>")
    )
    (tmp_path / "b.warc.gz").write_bytes(record("response", "r", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nhello"))
    (row,) = warc.captures(warc.read_records(spark, str(tmp_path))).collect()
    assert (bytes(row.response.body), bytes(row.metadata), row.request) == (b"hello", b"sooner", None)
