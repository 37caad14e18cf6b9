"""Web archives (WARC 1.1) as a Spark data source.

``spark.read.format("warc")`` plans one partition per archive file. Filters on
``record_type`` and on any header column are applied while reading: headers are
parsed first, and payloads that aren't wanted are skipped without decoding.
``df.write.format("warc")`` writes one archive per task; only files of tasks
that succeeded are listed in the folder's index, which readers follow.

Payloads are identical when they have the same SHA-1. Of identical payloads one
is stored; the other records are revisits that refer to it.
"""

from __future__ import annotations

import io
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from larder.session import work_dir
from larder.sources.raw import raw_table
from larder.sources.stores import open_store

MIN_REVISIT_BYTES = 1000
INDEX = "_archives"
#: Column, header and whether the value is a number.
HEADERS = {
    "record_type": ("WARC-Type", False), "record_id": ("WARC-Record-ID", False), "target_uri": ("WARC-Target-URI", False),
    "payload_digest": ("WARC-Payload-Digest", False), "refers_to": ("WARC-Refers-To", False),
    "date": ("WARC-Date", False), "payload_bytes": ("X-Payload-Length", True),
}
SCHEMA = (
    "record_type string, record_id string, target_uri string, payload_digest string, refers_to string, "
    "date string, payload_bytes long, payload binary"
)
#: What a revisit record must say of itself: its payload is that of another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_bytes(row: dict) -> bytes:
    """One record, compressed by itself, so that archives can be cut between
    records. Control characters in header values become spaces."""
    body = HTTP + bytes(row["payload"]) if row["payload"] is not None else HTTP
    lines = ["WARC/1.1", "Content-Type: application/http; msgtype=response"]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    for column, (header, _) in HEADERS.items():
        if row[column] is not None:
            lines.append(f"{header}: " + "".join(c if c.isprintable() else " " for c in str(row[column])))
    lines.append(f"Content-Length: {len(body)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


class _Unpacked(io.RawIOBase):
    """The content of a file of gzip members; memory holds one chunk."""

    def __init__(self, file):
        self.file, self.raw, self.inflate = file, b"", zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        while True:
            if self.inflate.eof:
                self.raw, self.inflate = self.inflate.unused_data or self.raw, zlib.decompressobj(31)
            self.raw = self.raw or self.file.read(1 << 18)
            if not self.raw:
                return 0
            data = self.inflate.decompress(self.raw, len(into))
            self.raw = self.inflate.unconsumed_tail
            if data:
                into[: len(data)] = data
                return len(data)


def read_records(file, wanted, with_payload: bool) -> Iterator[tuple]:
    """The records of an archive whose header values ``wanted`` accepts. The
    bodies of other records are passed over."""
    data = io.BufferedReader(_Unpacked(file), 1 << 18)
    while line := data.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := data.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        left = int(headers.get("content-length", 0))
        row = {c: headers.get(h.lower()) for c, (h, _) in HEADERS.items()}
        row |= {c: int(row[c]) for c, (_, number) in HEADERS.items() if number and row[c] is not None}
        payload = None
        if wanted(row):
            if with_payload and row["record_type"] != "revisit":
                payload = data.read(left).partition(b"\r\n\r\n")[2]
                left = 0
            yield (*row.values(), payload)
        while left:
            left -= len(data.read(min(left, 1 << 18))) or left


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.tests: list[tuple[str, tuple | None]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality, IN and not-null tests of header columns; leave others to Spark."""
        for one in filters:
            column = one.attribute[0] if isinstance(one, (EqualTo, In, IsNotNull)) and len(one.attribute) == 1 else None
            if column in HEADERS:
                self.tests.append((column, None if isinstance(one, IsNotNull) else one.value if isinstance(one, In) else (one.value,)))
            else:
                yield one

    def partitions(self) -> list[InputPartition]:
        store, root = open_store(self.path)
        with store.open_input_stream(f"{root}/{INDEX}") as file:
            return [Archive(name) for name in json.loads(file.read())]

    def read(self, partition: Archive | None) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        store, root = open_store(self.path)

        def wanted(row: dict) -> bool:
            return all(row[c] is not None and (values is None or row[c] in values) for c, values in self.tests)

        order = [[*HEADERS, "payload"].index(c) for c in self.columns]
        with store.open_input_stream(f"{root}/{partition.path}", compression=None) as file:
            for row in read_records(file, wanted, "payload" in self.columns):
                yield tuple(row[i] for i in order)


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, rows: Iterator) -> Written:
        store, root = open_store(self.path)
        store.create_dir(root, recursive=True)
        name, file = f"{uuid.uuid4().hex}.warc.gz", None
        for row in rows:
            file = file or store.open_output_stream(f"{root}/{name}", compression=None)
            file.write(record_bytes(row.asDict()))
        if file is None:
            return Written(None)
        file.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        """List the archives of the tasks that succeeded; others are ignored."""
        store, root = open_store(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{INDEX}") as file:
            file.write(json.dumps(sorted(m.name for m in messages if m and m.name)).encode())


class WarcSource(DataSource):
    """Option ``path``: a folder of archives, as a path or URI every node reaches."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def archive_records(
    pages: DataFrame, page_id: Column, url: Column, payload: Column, min_bytes: int = MIN_REVISIT_BYTES, fetched_at: Column | None = None
) -> DataFrame:
    """One archive record per page. Of equal payloads of ``min_bytes`` or more,
    that of the largest page_id is stored and the others revisit it. Rows that
    repeat the largest page_id are stored too. Null payloads are empty. Records
    carry the time of the fetch, or that of this run where it is null or not given."""
    date = F.current_timestamp() if fetched_at is None else F.coalesce(fetched_at, F.current_timestamp())
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    date = F.date_format(F.to_utc_timestamp(date, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    records = pages.select(
        page_id.cast("string").alias("id"), page_id.alias("page"), url.alias("target_uri"), date.alias("date"), body.alias("payload")
    ).withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    keepers = records.filter(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(
        F.max("page").alias("keeper"), F.count("*").alias("copies")
    ).filter("copies > 1").drop("copies")
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    revisit = F.col("keeper").isNotNull() & ~F.col("page").eqNullSafe(F.col("keeper"))
    return records.join(keepers, "payload_digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), urn(F.col("id")).alias("record_id"), "target_uri",
        F.concat(F.lit("sha1:"), F.col("payload_digest")).alias("payload_digest"),
        F.when(revisit, urn(F.col("keeper"))).alias("refers_to"), "date", "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records below ``path``. Lets Spark hand filters to Python sources
    from here on in this session, which this source needs."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(path)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back: size and SHA-1 of each
    payload, and which page holds it if this one's record is a revisit."""
    path = f"{work_dir(spark, 'warc')}/archives"
    pages = raw_table(spark, tables_dir, "pages")
    write_archives(archive_records(pages, F.col("page_id"), F.col("url"), F.col("html")), path)
    page = lambda c: F.regexp_extract(c, "<urn:page:(.*)>", 1).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )
