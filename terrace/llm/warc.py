"""A Spark data source for WARC web archives: `spark.read.format("warc")` and `df.write.format("warc")`.

Reading plans one partition per archive file. Record headers are parsed first;
a record whose type or other header fields fail the query's filters is passed
over, and its payload is never built. Nor is any payload when the requested
schema has no `payload` column.

Writing puts every record in its own gzip member and starts a new file once one
is large enough. Files count only after the job has listed them in a manifest,
so what lost or repeated tasks leave behind is never read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage

from terrace.llm.frames import stored, whole_text
from terrace.operators.bit_filter import filter_of_repeated, with_maybe

SCHEMA = "record_id string, type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: Compressed bytes after which a task starts another file.
FILE_BYTES = 256 << 20
#: Says that a revisit record's payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADERS = {"record_id": "WARC-Record-ID", "type": "WARC-Type", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
_CHUNK = 1 << 16


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def record(row: dict, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP header of its response, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http + (row["payload"] if row["type"] == "response" else b"")
    head = {"WARC-Date": date, "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head |= {name: row[column] for column, name in _HEADERS.items() if row[column] is not None}
    if row["type"] == "revisit":
        head["WARC-Profile"] = SAME_PAYLOAD
    lines = "".join(f"{name}: {_header_value(value)}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _header_value(value: str) -> str:
    """Control characters, which would end a header line, are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda found: f"%{ord(found[0]):02X}", value)


class _Member:
    """The bytes of one gzip member, inflated only as far as they are asked for."""

    def __init__(self, file: pa.NativeFile, rest: bytes) -> None:
        self._file, self._inflate, self._out = file, zlib.decompressobj(31), b""
        self._in = rest

    def _more(self) -> bytes:
        while not self._inflate.eof:
            self._in = self._in or self._inflate.unconsumed_tail or self._file.read(_CHUNK)
            if not self._in:
                raise EOFError("the archive ends within a record")
            part = self._inflate.decompress(self._in, _CHUNK)
            self._in = b""
            if part:
                return part
        return b""

    def until(self, mark: bytes) -> bytes:
        """What stands before `mark`, which is passed over."""
        while mark not in self._out:
            part = self._more()
            if not part:
                raise EOFError("a record's header has no end")
            self._out += part
        found, _, self._out = self._out.partition(mark)
        return found

    def take(self, size: int) -> bytes:
        parts, held = [self._out], len(self._out)
        while held < size and (part := self._more()):
            parts.append(part)
            held += len(part)
        whole = b"".join(parts)
        self._out = whole[size:]
        return whole[:size]

    def skip(self) -> bytes:
        """Drops the rest of the member; returns what was read beyond it."""
        self._out = b""
        while self._more():
            pass
        return self._inflate.unused_data


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class WarcReader(DataSourceReader):
    path: str
    columns: list[str]
    allowed: dict[str, set] = field(default_factory=dict)
    required: set[str] = field(default_factory=set)

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over equality, IN and IS NOT NULL tests of header columns; Spark keeps the rest."""
        for test in filters:
            column = test.attribute[0] if isinstance(test, EqualTo | In | IsNotNull) else None
            if column in _HEADERS and isinstance(test, IsNotNull):
                self.required.add(column)
            elif column in _HEADERS:
                values = set(test.value) if isinstance(test, In) else {test.value}
                self.allowed[column] = self.allowed.get(column, values) & values
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        """One for each file that a manifest lists, or for each archive in a folder without manifests."""
        system, path = _open(self.path)
        if system.get_file_info(path).type == fs.FileType.File:
            return [ArchiveFile(self.path)]
        names = [info.base_name for info in system.get_file_info(fs.FileSelector(path))]
        manifests = [name for name in names if name.startswith("_manifest-")]
        if manifests:
            names = [name for manifest in manifests for name in system.open_input_stream(f"{path}/{manifest}").read().decode().split()]
        return [ArchiveFile(f"{self.path}/{name}") for name in sorted(names) if name.endswith(".warc.gz")] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if not partition.path:
            return
        system, path = _open(partition.path)
        with system.open_input_stream(path, compression=None) as file:
            rest = file.read(_CHUNK)
            while rest:
                member = _Member(file, rest)
                head = _fields(member.until(b"\r\n\r\n"))
                row = {column: head.get(name.lower()) for column, name in _HEADERS.items()}
                if all(row[column] in values for column, values in self.allowed.items()) and all(row[column] is not None for column in self.required):
                    http = member.until(b"\r\n\r\n") if head.get("content-type", "").startswith("application/http") else b""
                    size = int(head.get("content-length", 0)) - (len(http) + 4 if http else 0)
                    row["payload_bytes"] = int(_fields(http).get("content-length", size))
                    row["payload"] = member.take(size) if "payload" in self.columns and row["type"] != "revisit" else None
                    yield tuple(row[column] for column in self.columns)
                rest = member.skip() or file.read(_CHUNK)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(DataSourceArrowWriter):
    path: str
    file_bytes: int
    job: str = field(default_factory=lambda: uuid.uuid4().hex)
    date: str = field(default_factory=lambda: datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        system, path = _open(self.path)
        system.create_dir(path, recursive=True)
        names, file, size = [], None, 0
        for batch in batches:
            for row in range(batch.num_rows):
                if file is None or size >= self.file_bytes:
                    if file is not None:
                        file.close()
                    names.append(f"{self.job}-{uuid.uuid4().hex}.warc.gz")
                    file, size = system.open_output_stream(f"{path}/{names[-1]}", compression=None), 0
                deflate = zlib.compressobj(6, wbits=31)
                values = {name: batch.column(place)[row].as_py() for place, name in enumerate(batch.schema.names)}
                part = deflate.compress(record(values, self.date)) + deflate.flush()
                file.write(part)
                size += len(part)
        if file is not None:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, path = _open(self.path)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/_manifest-{self.job}") as file:
            file.write("\n".join(name for message in messages if message for name in message.names).encode())

    def abort(self, messages: list[Written | None]) -> None:
        system, path = _open(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.delete_file(f"{path}/{name}")


class WarcSource(DataSource):
    """Options: `path`, and for writing `file_bytes`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: T.StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: T.StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to; write to a new folder instead")
        return WarcWriter(self.options["path"], int(self.options.get("file_bytes", FILE_BYTES)))


def read_archives(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of the archives in a folder, with only `columns` if given. Switches on the session's filter pushdown for Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    schema = T.StructType.fromDDL(SCHEMA)
    return spark.read.format("warc").schema(T.StructType([schema[name] for name in columns or schema.names])).load(path)


def page_records(pages: DataFrame, min_bytes: int = 0, id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Web pages as WARC records.

    Of pages with equal payloads of at least `min_bytes` bytes, the one with the
    smallest id is a response and the others are revisits of it. Pages whose
    payload surely occurs once are not shuffled. NULL html is an empty payload.
    A page without an id is a response, as are all rows that repeat the smallest id.
    """
    payload = whole_text(html).cast("binary")
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    counted = rows.where((F.octet_length("payload") >= min_bytes) & F.col("page_id").isNotNull()).select("sha1", "page_id")
    tested = with_maybe(rows, F.col("sha1"), stored(filter_of_repeated(counted, F.col("sha1"))), "maybe_repeated")
    firsts = stored(counted.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    repeated = tested.where("maybe_repeated").join(firsts, "sha1", "left")
    known = tested.where("not maybe_repeated").withColumn("first", F.lit(None).cast(pages.schema[id_column].dataType)).unionByName(repeated)
    revisit = (F.col("first") != F.col("page_id")) & (F.octet_length("payload") >= min_bytes)
    name = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    return known.select(
        name(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, name(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), _base32(F.col("sha1"))).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
    )


def _base32(hexadecimal: Column) -> Column:
    """The 40 hexadecimal digits of a SHA-1 as base32, five digits into four letters at a time."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, start, 5), 16, 32), 4, "0") for start in range(1, 40, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Adds records with the columns of SCHEMA to the archives in a folder."""
    records.sparkSession.dataSource.register(WarcSource)
    records.select(*T.StructType.fromDDL(SCHEMA).names).write.format("warc").option("file_bytes", file_bytes).mode("append").save(path)
