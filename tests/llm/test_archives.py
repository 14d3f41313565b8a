"""Pages come back from the archives, and the same table gives the same files."""

import gzip
import hashlib
import os
import uuid

from pyspark.sql import functions as F

from scorecraft.llm.archives import parse, read_archives, write_archives
from scorecraft.storage import storage_root


def pages(spark):
    """Made-up pages: large and small copies, an empty one, null columns, header-like text, a very long one."""
    large = "<p>é " + "long text " * 200
    html = [large, large, "small", "small", None, "", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n", "x" * 3_000_000, large, *[f"<b>{i}</b>" * 90 for i in range(40)]]
    return spark.createDataFrame([(i * 3, None if i == 5 else f"http://a.example/{i} b\n", h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")


def test_round_trip(spark):
    path = f"{storage_root(spark)}/{uuid.uuid4().hex}"
    table = pages(spark)
    manifest = write_archives(table, path, shard_pages=16, file_bytes=2000)
    found = {r.page_id: r for r in read_archives(manifest, path).collect()}
    rows = {r.page_id: (r.html or "").encode() for r in table.collect()}
    assert found.keys() == rows.keys() and manifest.count() > 5
    for page, html in rows.items():
        response = max(p for p, h in rows.items() if h == html) if len(html) >= 1000 else page
        row = found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if response == page else ("revisit", response))
        assert row.html is None if response != page else bytes(row.html) == html


def test_same_table_same_files(spark):
    files = []
    for parts in (1, 5):
        path = f"{storage_root(spark)}/{uuid.uuid4().hex}"
        manifest = write_archives(pages(spark).repartition(parts), path, shard_pages=16, file_bytes=2000)
        assert not [f for f in os.listdir(path) if f.endswith(".tmp")]
        files.append({r.file: open(f"{path}/{r.file}", "rb").read() for r in manifest.collect()})
        with gzip.open(f"{path}/{manifest.first().file}") as stream:
            assert all("WARC-Record-ID" in headers for headers, _ in parse(stream))
    assert files[0] == files[1]


def test_empty_table(spark):
    path = f"{storage_root(spark)}/{uuid.uuid4().hex}"
    assert read_archives(write_archives(pages(spark).where(F.lit(False)), path), path).collect() == []
