"""Web archives: writing pages as WARC records and reading archives back as a Spark data source.

Writing goes through Spark's own text writer, one record per line with the record's closing blank lines
as the line end, so archives can be written to any store Spark reaches.  Reading is a Python data source
(format ``warc``) that plans one partition per group of files and evaluates filters on record headers
before it touches a payload.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, IsNotNull
from pyspark.sql.types import StructType

from starsift.llm.tables import read
from starsift.session import run_dir

# Shorter payloads are stored again rather than referred to: a revisit record would save nothing.
REVISIT_BYTES = 1000
RECORD_END = "\r\n\r\n"
HTTP_TYPE = "application/http; msgtype=response"
# Columns taken from record headers; filters on them are decided before a payload is read.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SCHEMA = ("record_type string, record_id string, target_uri string, date string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


# ---------------------------------------------------------------- writing

def write_pages(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z", files: int | None = None) -> None:
    """Write ``pages`` (page_id, url, html) to gzipped WARC files under ``path``, one record per row.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest page_id is
    stored as a response and the others as revisits of it; shorter payloads are always stored.  A null
    page is an empty payload.  Rows that repeat the largest page_id are each stored; a null page_id counts
    as the smallest.  An empty table writes no record.

    Only digests are grouped, with counts combined before the shuffle, and Spark splits the join on a
    payload that very many pages share.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    page = pages.select(F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                        html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html).alias("digest"))
    shared = (page.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    page = page.join(shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def record_id(column: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_id("page_id"),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"), F.lit(f"\r\nWARC-Date: {captured}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                       "\r\nWARC-Refers-To: "), record_id("first"))).otherwise(""),
        F.lit(f"\r\nContent-Type: {HTTP_TYPE}\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)
    out = page.select(record.alias("value"))
    (out.repartition(files) if files else out).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


# ---------------------------------------------------------------- reading

def _file_system(path: str):
    """The file system of a path and the path within it; a bare path or ``file:`` is local."""
    from pyarrow import fs

    parts = urlparse(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(path)


def read_headers(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """The next block of ``Name: value`` lines, names in lower case; None at the end of the stream.

    Blank lines before the block are skipped.  The first line (a version or status) is kept under ``""``.
    """
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    found, last = {"": line.decode("utf-8", "replace").strip()}, ""
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and last:  # a folded value goes on
            found[last] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            last = name.strip().lower()
            found[last] = value.strip()
    return found


def read_records(stream: io.BufferedIOBase, accept, with_payload: bool) -> Iterator[tuple]:
    """Records of one archive whose header columns satisfy ``accept``; other blocks are passed over unparsed."""
    while (header := read_headers(stream)) is not None:
        if not header[""].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {header['']!r}")
        length = int(header.get("content-length") or 0)
        row = {column: header.get(name) for column, name in HEADERS.items()}
        if not accept(row):
            stream.seek(length, io.SEEK_CUR)
            continue
        end, size = stream.tell() + length, length
        if header.get("content-type", "").startswith("application/http") and length:
            size = int(read_headers(stream).get("content-length", end - stream.tell()))
        payload = stream.read(end - stream.tell()) if with_payload and row["record_type"] != "revisit" else None
        stream.seek(end)
        yield (*row.values(), size, payload)


class ArchiveFiles(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class ArchiveReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.path, self.columns = options["path"], schema.names
        self.partition_bytes = int(options.get("partitionbytes", 64 << 20))
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        """Take equality and membership tests on header columns; leave the rest to Spark."""
        for test in filters:
            name = test.attribute[0] if hasattr(test, "attribute") else None
            if name in HEADERS and isinstance(test, (EqualTo, In)):
                values = {test.value} if isinstance(test, EqualTo) else set(test.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            elif not (name == "record_type" and isinstance(test, IsNotNull)):  # every record has a type
                yield test

    def partitions(self):
        """Files in name order, grouped until a partition holds about ``partitionBytes``."""
        from pyarrow import fs

        system, root = _file_system(self.path)
        found = system.get_file_info(fs.FileSelector(root, recursive=True)) if system.get_file_info(root).type == fs.FileType.Directory \
            else [system.get_file_info(root)]
        groups, held = [[]], 0
        for file in sorted((x for x in found if x.is_file and not x.base_name.startswith(("_", "."))), key=lambda x: x.path):
            if groups[-1] and held + file.size > self.partition_bytes:
                groups.append([])
                held = 0
            groups[-1].append(file.path)
            held += file.size
        return [ArchiveFiles(g) for g in groups]

    def read(self, partition):
        system, _ = _file_system(self.path)
        schema = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string()) for c in self.columns])
        places = [[*HEADERS, "payload_bytes", "payload"].index(c) for c in self.columns]
        accept = lambda row: all(row[name] in values for name, values in self.wanted.items())
        rows, held = [], 0
        for path in partition.paths:
            with system.open_input_stream(path, compression=None) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BytesIO(raw.read())
                for record in read_records(stream, accept, "payload" in self.columns):
                    rows.append(record)
                    held += 200 + len(record[-1] or b"")
                    if held > 8 << 20:
                        yield self._batch(rows, places, schema)
                        rows, held = [], 0
        if rows:
            yield self._batch(rows, places, schema)

    @staticmethod
    def _batch(rows: list[tuple], places: list[int], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in zip(places, schema)], schema=schema)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: one row per record of the archives in a folder.

    Give a schema with fewer columns to leave the payload undecoded.  Files may be plain or gzipped, as a
    whole or record by record.
    """

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return ArchiveReader(schema, {k.lower(): v for k, v in self.options.items()})


def read_archives(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """Records of the archives under ``path`` with the given columns; payloads are decoded only if asked for."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).load(path)


def index_pages(records: DataFrame) -> DataFrame:
    """Page, payload size and SHA-1, record type and page referred to, for the pages in ``records``.

    Size and SHA-1 are those of the payload read; a revisit has none and keeps what its headers say.
    """
    page = lambda column: F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    revisit = F.col("record_type") == "revisit"
    return records.filter(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"), F.when(revisit, F.col("payload_bytes")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def archive_pages(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Archive all pages as WARC files and return the index of what the archives hold.

    ``path`` is the archive's folder, by default a new one in the session's shared folder.  The index is
    read back from the files: page, full payload size and SHA-1, record type, and for a revisit the page whose
    record holds the payload.
    """
    path = path or run_dir(spark, "archive")
    write_pages(read(spark, folder, "pages", "page_id", "url", "html"), path)
    return index_pages(read_archives(spark, path))
