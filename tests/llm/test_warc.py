import base64
import gzip
import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from terrace.llm.warc import page_records, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, first string, sha1 int"

# Pages made up for these tests.
PAGES = [(i, f"https://example.org/{i}", f"<p>page {i % 7}</p>" * (i % 7 + 1), None, None) for i in range(40)]
PAGES += [(100, None, None, "x", 1), (101, "https://example.org/a\r\nWARC-Type: fake", "", None, None), (102, "ü", "ü" * 300_000, None, None), (None, "no id", "<p>page 0</p>", None, None), (103, "crlf", "a\r\n\r\nb", None, None)]


def expected(pages, least=0):
    groups = defaultdict(list)
    for page_id, _, html, *_ in pages:
        groups[(html or "").encode()].append(page_id)
    rows = []
    for payload, ids in groups.items():
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = min((i for i in ids if i is not None), default=None)
        for page in ids:
            revisit = page is not None and page != first and len(payload) >= least
            name = None if page is None else f"<urn:page:{page}>"
            rows.append((name, "revisit" if revisit else "response", f"<urn:page:{first}>" if revisit else None, digest, len(payload), None if revisit else payload))
    return sorted(rows, key=repr)


def read_back(spark, folder):
    columns = ["record_id", "type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    return read_archives(spark, folder, columns)


@pytest.mark.parametrize("least", [0, 20])
def test_round_trip(spark, scratch, least):
    write_archives(page_records(spark.createDataFrame(PAGES, SCHEMA), least), scratch, file_bytes=2000)
    rows = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in read_back(spark, scratch).collect()]
    assert sorted(rows, key=repr) == expected(PAGES, least)
    assert read_archives(spark, scratch).where("target_uri like '%fake'").count() == 1


def test_filters_reach_the_reader(spark, scratch):
    write_archives(page_records(spark.createDataFrame(PAGES, SCHEMA)), scratch)
    records = read_back(spark, scratch)
    wanted = records.where((F.col("type") == "revisit") & F.col("refers_to").isin("<urn:page:1>", "<urn:page:2>"))
    assert sorted(r.record_id for r in wanted.collect()) == sorted(r[0] for r in expected(PAGES) if r[2] in ("<urn:page:1>", "<urn:page:2>"))
    assert "Filter " not in wanted._jdf.queryExecution().executedPlan().toString()


def test_appended_and_foreign_archives(spark, scratch):
    records = page_records(spark.createDataFrame(PAGES, SCHEMA))
    write_archives(records, scratch)
    write_archives(records, scratch)
    assert read_archives(spark, scratch).count() == 2 * len(PAGES)


def test_archive_of_another_tool(spark, tmp_path):
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 5\r\n\r\na: b\n\r\n\r\n"
    (tmp_path / "made-up.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(info))
    assert [(r.type, r.payload_bytes, bytes(r.payload)) for r in read_archives(spark, str(tmp_path)).collect()] == [("warcinfo", 5, b"a: b\n")] * 2


def test_empty_table(spark, scratch):
    write_archives(page_records(spark.createDataFrame([], SCHEMA)), scratch)
    assert read_archives(spark, scratch).count() == 0
