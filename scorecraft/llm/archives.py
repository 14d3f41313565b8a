"""Web archives (WARC 1.1) written in parallel, the same bytes on every run.

Pages are sorted by page_id within shards that are ranges of ids. Each shard's records go
to gzip files that are closed once they reach a compressed size. A file is written under a
temporary name and then renamed, so a task that is lost or run twice leaves either nothing
or the same file. The manifest, written last, names the files that count.

Of equal payloads only one is stored, as a response record; the others become revisit
records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.staging import small_batches, staged

MANIFEST = "file string, shard int, n_records long, n_bytes long, first_page long, last_page long"


def record(page_id: int, url: str | None, html: bytes, digest: str, response: int, date: str) -> bytes:
    """One WARC record; ``response`` is the page whose record holds the payload."""
    revisit = response != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if revisit else http + html
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url) if url else f"urn:page:{page_id}"
    base32 = lambda raw: "sha1:" + base64.b32encode(raw).decode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": base32(bytes.fromhex(digest)),
        "WARC-Block-Digest": base32(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:page:{response}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _writer(path: str, file_bytes: int, date: str):
    """Write sorted pages to files. A row without html comes before its page and has its digest and response."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(path)
        done, data, pages, shard, part = [], bytearray(), [], None, 0

        def close() -> None:
            nonlocal data, pages, part
            if pages:
                name = f"pages-{shard:06d}-{part:04d}.warc.gz"
                temporary = f"{folder}/{name}.{uuid.uuid4().hex}.tmp"
                with fs.open_output_stream(temporary, compression=None) as out:
                    out.write(data)
                fs.move(temporary, f"{folder}/{name}")
                done.append((name, shard, len(pages), len(data), pages[0], pages[-1]))
                data, pages, part = bytearray(), [], part + 1

        for batch in batches:
            for row in batch.to_pylist():
                if row["html"] is None:
                    digest, response = row["digest"], row["response"]
                    continue
                if row["shard"] != shard:
                    close()
                    shard, part = row["shard"], 0
                data += gzip.compress(record(row["page_id"], row["url"], row["html"], digest, response, date), 4, mtime=0)
                pages.append(row["page_id"])
                if len(data) >= file_bytes:
                    close()
        close()
        kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done) if done else [[]] * 6, kinds)],
                                         ["file", "shard", "n_records", "n_bytes", "first_page", "last_page"])

    return run


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, file_bytes: int = 64 << 20, shard_pages: int = 4096,
                   date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page to the folder ``path`` and return the manifest.

    ``pages`` has page_id (unique; rows that repeat a page are written as often), url and html. Of equal payloads of at least
    ``least_bytes`` bytes the page with the largest page_id is the response and the others
    refer to it; smaller payloads are all stored. Null html is an empty payload, a null or
    empty url becomes urn:page:<id>, and white space in a url is escaped. Rows without a
    page_id are left out. Other columns are ignored. No rows give a manifest without files.

    ``path`` must be a folder that all executors reach, as a URI or an absolute path. Shards
    hold about ``shard_pages`` pages each, cut at every 16th of the ids that a hash draws, so equal tables
    give equal files whatever the cluster.
    """
    spark = pages.sparkSession
    small_batches(spark)
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    known = pages.where("page_id is not null").select(F.col("page_id").cast("long"), "url", html.alias("html"))
    payloads = staged(known.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size")), "payloads")
    drawn = payloads.where(F.pmod(F.xxhash64("page_id"), F.lit(max(1, shard_pages // 16))) == 0).select("page_id").distinct()
    cuts = np.array(sorted(r.page_id for r in drawn.collect())[15::16], np.int64)

    def shard(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(), "right").astype(np.int32))

    large = F.col("size") >= least_bytes
    stored = payloads.where(large).groupBy("digest", "size").agg(F.max("page_id").alias("stored"))
    plan = payloads.join(stored, ["digest", "size"], "left").select("page_id", "digest", F.coalesce("stored", "page_id").alias("response"))
    fs, folder = FileSystem.from_uri(path)
    fs.create_dir(folder)
    # Pages and what is known of them meet by sorting, so html moves only once.
    rows = (known.unionByName(plan, allowMissingColumns=True).withColumn("shard", F.arrow_udf(shard, "int")("page_id"))
            .repartition("shard").sortWithinPartitions("shard", "page_id", F.col("html").isNotNull()))
    manifest = rows.select("page_id", "url", "html", "digest", "response", "shard").mapInArrow(_writer(path, file_bytes, date), MANIFEST)
    manifest.write.parquet(f"{path}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{path}/manifest")


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut short")
        yield headers, block


def read_archives(manifest: DataFrame, path: str) -> DataFrame:
    """The records of all files in the manifest, each checked against its digests.

    Columns: page_id, url, record_type, refers_to (page_id of the stored payload, for
    revisits), payload_bytes, payload_digest (SHA-1 in hex; both of the full payload) and
    html (null for revisits).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(path)
        page = lambda uri: int(uri.rpartition(":")[2].rstrip(">"))
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("html", pa.binary())])
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with fs.open_input_stream(f"{folder}/{name}", compression=None) as file, gzip.GzipFile(fileobj=file) as stream:
                    for headers, block in parse(stream):
                        digest = lambda kind: base64.b32decode(headers[f"WARC-{kind}-Digest"].removeprefix("sha1:"))
                        head, _, html = block.partition(b"\r\n\r\n")
                        stored = headers["WARC-Type"] == "response"
                        if hashlib.sha1(block).digest() != digest("Block") or stored and hashlib.sha1(html).digest() != digest("Payload"):
                            raise ValueError(f"{name}: record {headers['WARC-Record-ID']} does not match its digest")
                        rows.append({
                            "page_id": page(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
                            "refers_to": None if stored else page(headers["WARC-Refers-To"]),
                            "payload_bytes": int(head.rpartition(b"Content-Length: ")[2]), "payload_digest": digest("Payload").hex(),
                            "html": html if stored else None})
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html binary")
